"""How customers buy: what they take together and how they come back."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import exprs as X
from emporia.session import materialize


def bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products in the same order, with confidence both ways and lift.

    An order counts once per pair. Orders have a few lines, so each one's
    pairs are formed from its own small set of products.
    """
    baskets = materialize(fact.groupBy("order_number").agg(F.array_sort(F.collect_set("product_key")).alias("products")))
    orders = F.lit(baskets.count()).cast("double")
    names = fact.groupBy("product_key").agg(F.min("product_name").alias("name"))
    sold = materialize(baskets.select(F.explode("products").alias("product_key")).groupBy("product_key").agg(
        F.count(F.lit(1)).alias("orders")).join(names, "product_key"))
    pairs = (baskets.select("products", F.posexplode("products").alias("at", "product_a"))
             .select("product_a", F.explode(F.slice("products", F.col("at") + 2, F.size("products"))).alias("product_b"))
             .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")))
    both = F.col("orders_together")
    return (pairs.join(sold.toDF("product_a", "orders_a", "name_a"), "product_a")
            .join(sold.toDF("product_b", "orders_b", "name_b"), "product_b")
            .select("product_a", "product_b", "name_a", "name_b", "orders_together", "orders_a", "orders_b",
                    (both / F.col("orders_a")).alias("confidence_ab"), (both / F.col("orders_b")).alias("confidence_ba"),
                    (both * orders / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift")))


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Customers by the month of their first order: how many return in each later month, and what they spend.

    Every cohort has a row for each month up to the last order month. Lines
    without an order date or a customer key are left out.
    """
    months = materialize(fact.where("order_month IS NOT NULL AND customer_key IS NOT NULL").groupBy("customer_key", "order_month")
                         .agg(F.sum(F.col("revenue_usd").cast(X.CENTS)).alias("revenue")))
    first = months.groupBy("customer_key").agg(F.min("order_month").alias("cohort_month"))
    since = F.months_between("order_month", "cohort_month").cast("int").alias("months_since")
    active = months.join(first, "customer_key").groupBy("cohort_month", since).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    last = fact.agg(F.max("order_month").alias("last"))  # one row
    every = first.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size")).crossJoin(last).select(
        "cohort_month", "cohort_size", F.explode(F.sequence(F.lit(0), F.months_between("last", "cohort_month").cast("int")))
        .alias("months_since"))
    back = F.coalesce("active_customers", F.lit(0)).cast("long")
    return every.join(active, ["cohort_month", "months_since"], "left").select(
        "cohort_month", "months_since", "cohort_size", back.alias("active_customers"), (back / F.col("cohort_size")).alias("retention"),
        F.coalesce(F.round("revenue", 2).cast("double"), F.lit(0.0)).alias("revenue"))
