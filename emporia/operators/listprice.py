"""Exploratory reports at catalogue list price, without currency conversion.

These follow the exploration of the raw tables: revenue is quantity times
list price in dollars, nothing is filtered by revenue and NULL group keys are
dropped where the exploration grouped with pandas.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import exprs as X

from emporia.operators.ordered import global_order

DEC = "decimal(38,6)"


def list_price_kpis(lp: DataFrame) -> DataFrame:
    """Headline KPIs at list price, unrounded."""
    g = lp.agg(
        F.sum("_rev").alias("_r"), F.sum("_profit").alias("_p"),
        X.unrounded_avg(F.col("margin_pct").cast(DEC)).alias("_m"),
        F.countDistinct("order_number").alias("total_orders"),
        F.count(F.lit(1)).alias("total_line_items"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.countDistinct("product_key").alias("distinct_products"))
    return g.select(
        F.col("_r").cast("double").alias("total_revenue"),
        F.col("_p").cast("double").alias("total_profit"),
        F.col("_m").cast("double").alias("avg_margin_pct"),
        "total_orders",
        F.try_divide(F.col("_r").cast("double"), F.col("total_orders")).alias("avg_order_value"),
        "total_line_items", "total_units", "distinct_products")


def sales_trend(lp: DataFrame, grain: str = "month") -> DataFrame:
    """Revenue, distinct orders and line count per month or year."""
    if grain not in ("month", "year"):
        raise ValueError("grain must be 'month' or 'year'")
    return (lp.where(F.col("order_date").isNotNull())
            .groupBy(F.trunc("order_date", grain).alias("period"))
            .agg(F.sum("_rev").cast("double").alias("revenue"),
                 F.countDistinct("order_number").alias("orders"),
                 F.count(F.lit(1)).alias("lines"))
            .select(F.lit(grain).alias("grain"), "period", "revenue", "orders", "lines")
            .orderBy("period"))


def category_breakdown(lp: DataFrame) -> DataFrame:
    """Per category: revenue, profit, orders, units, mean margin and revenue share."""
    total = lp.agg(F.sum("_rev").alias("_total"))
    g = lp.where(F.col("category").isNotNull()).groupBy("category").agg(
        F.sum("_rev").alias("_r"), F.sum("_profit").alias("_p"),
        F.countDistinct("order_number").alias("orders"),
        F.sum("quantity").cast("long").alias("units"),
        X.unrounded_avg(F.col("margin_pct").cast(DEC)).alias("_m"))
    # the total is one row, so this cross join is a broadcast of a single row
    return g.crossJoin(F.broadcast(total)).select(
        "category",
        F.round("_r", 2).cast("double").alias("revenue"),
        F.round("_p", 2).cast("double").alias("profit"),
        "orders", "units",
        F.round("_m", 2).cast("double").alias("avg_margin"),
        F.round(F.try_divide(F.col("_r") * 100, F.col("_total")), 1).cast("double").alias("revenue_share_pct"),
    ).orderBy(F.desc("revenue"), "category")


def seasonality_pivot(lp: DataFrame) -> DataFrame:
    """Year by month revenue in millions; months without lines are NULL."""
    p = (lp.where(F.col("year").isNotNull() & F.col("month").isNotNull())
         .groupBy("year").pivot("month", list(range(1, 13))).agg(F.sum("_rev")))
    return p.select("year", *[(F.col(str(m)).cast("double") / 1_000_000).alias(f"m{m:02d}") for m in range(1, 13)]) \
            .orderBy("year")


def top_products_list_price(lp: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest list revenue, product key breaking ties."""
    g = (lp.where(F.col("product_name").isNotNull() | F.col("category").isNotNull())
         .groupBy("product_key", "product_name", "category").agg(F.sum("_rev").alias("_r"))
         .where(F.col("_r").isNotNull()))
    w = Window.orderBy(F.desc("_r"), F.asc("product_key"))
    return (g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("rank", "product_key", "product_name", "category", F.col("_r").cast("double").alias("revenue")))


def annual_growth(lp: DataFrame) -> DataFrame:
    """Yearly revenue and percent change from the previous existing year."""
    g = lp.where(F.col("year").isNotNull()).groupBy("year").agg(F.sum("_rev").alias("_r"))
    prev = F.lag("_r").over(Window.orderBy("year"))
    return g.select("year", F.col("_r").cast("double").alias("revenue"),
                    F.try_divide((F.col("_r") - prev).cast("double") * 100, prev.cast("double")).alias("growth_pct")).orderBy("year")


def pareto_share(lp: DataFrame, fraction: float = 0.2) -> DataFrame:
    """Cumulative revenue share at position floor(n * fraction) + 1 of the product ranking."""
    per = lp.where(F.col("_rev").isNotNull()).groupBy("product_key").agg(F.sum("_rev").alias("_r"))
    ranked = global_order(per, [("_r", False, True)], "product_key", value="_r", prefix="_o")
    k = F.floor(F.col("_on") * F.lit(fraction)).cast("long")
    picked = ranked.where(F.col("_orn") == k + 1)
    return picked.select(
        F.lit(fraction).cast("double").alias("fraction"),
        F.col("_on").cast("long").alias("products"),
        k.alias("reported_count"), (k + 1).alias("actual_count"),
        (F.col("_orunning").cast("double") / F.col("_ototal").cast("double") * 100).alias("cumulative_share_pct"))


def store_list_performance(lp: DataFrame, stores: DataFrame) -> DataFrame:
    """Per staged store: list revenue, orders, units and lifetime revenue per m²."""
    g = lp.groupBy("store_key").agg(
        F.sum("_rev").alias("_r"), F.countDistinct("order_number").alias("orders"),
        F.sum("quantity").cast("long").alias("units"))
    j = stores.select("store_key", "country", "state", "square_meters").join(g, "store_key", "left")
    return j.select(
        "store_key", "country", "state", "square_meters",
        F.col("_r").cast("double").alias("revenue"), "orders", "units",
        F.round(F.try_divide(F.col("_r"), F.nullif(F.col("square_meters").cast(DEC), F.lit(0))), 2)
        .cast("double").alias("revenue_per_sqm"))


def top_stores_list_price(perf: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` stores with the highest list revenue, NULL revenue last."""
    w = Window.orderBy(F.desc_nulls_last("revenue"), F.asc("store_key"))
    return (perf.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("rank", "store_key", "country", "state", "square_meters", "revenue", "orders", "revenue_per_sqm"))
