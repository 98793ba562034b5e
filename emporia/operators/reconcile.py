"""Account for what lies between the raw sales rows and the sales fact."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import exprs as X
from emporia.operators.joins import MAX_BROADCAST_REPEATS, bounded_broadcast, split_repeats
from emporia.plans.staging import LINE_FIELDS, LINE_KEYS, NEWEST_BY, typed_lines
from emporia.session import materialize


def revenue_bridge(list_lines: DataFrame, stores: DataFrame, fact: DataFrame) -> DataFrame:
    """List-price revenue against the fact's dollar revenue, per store country.

    The gap splits into lines the fact leaves out and the effect of currency
    conversion. Lines of unknown stores form one row without a country.
    """
    sold = fact.select(*LINE_KEYS, F.col("revenue_usd").cast(X.CENTS).alias("usd"), F.lit(True).alias("in_fact"))
    country = stores.select("store_key", F.col("country").alias("store_country"))
    lines = list_lines.select(*LINE_KEYS, "store_key", "_rev").join(sold, LINE_KEYS, "left").join(country, "store_key", "left")
    left_out = F.col("in_fact").isNull()

    def total(c: F.Column) -> F.Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,4)")

    sums = lines.groupBy("store_country").agg(
        F.count(F.lit(1)).alias("lines"), total(F.col("_rev")).alias("listed"), F.count_if(left_out).alias("excluded_lines"),
        total(F.when(left_out, F.col("_rev"))).alias("excluded"), total(F.col("usd")).alias("usd"))

    def cents(c: F.Column) -> F.Column:
        return F.round(c, 2).cast("double")

    return sums.select(
        "store_country", "lines", cents(F.col("listed")).alias("list_revenue"), "excluded_lines",
        cents(F.col("excluded")).alias("excluded_revenue"),
        cents(F.col("usd") - (F.col("listed") - F.col("excluded"))).alias("conversion_effect"), cents(F.col("usd")).alias("revenue_usd"))


def quarantine_sales_lines(raw: DataFrame, price: Callable[[DataFrame], DataFrame], products: DataFrame, customers: DataFrame,
                           stores: DataFrame) -> DataFrame:
    """Raw sales rows that never reach the fact, and those that do with an unknown customer or store.

    Each carries the first ``reason`` that fits: missing_key, superseded,
    repeat, unknown_product, no_quantity, no_price, no_revenue,
    unknown_customer, unknown_store. Only the last two are ``in_fact``.
    ``price`` gives typed lines their dollar amount ``_rev``. Rows are judged
    where they lie; only lines that came more than once are brought together.
    """
    has_key = " AND ".join(f"{k} IS NOT NULL" for k in LINE_KEYS)
    alone, repeated = split_repeats(raw.where(has_key), LINE_KEYS)
    # numbered once and stored, so that one of several equal copies is the kept one in every later step
    rows = materialize(repeated.withColumn("_id", F.monotonically_increasing_id())).withColumn("_copy", F.struct(*NEWEST_BY, *LINE_FIELDS))
    compared = rows.join(rows.groupBy(*LINE_KEYS).agg(F.max(F.struct("_copy", "_id")).alias("_kept")), LINE_KEYS)
    is_kept = F.col("_id") == F.col("_kept._id")
    kept = compared.where(is_kept).select(*raw.columns)
    why_not = F.when(F.col("_copy").eqNullSafe(F.col("_kept._copy")), "repeat").otherwise("superseded")
    out = raw.where(f"NOT ({has_key})").withColumn("reason", F.lit("missing_key")).unionByName(
        compared.where(~is_kept).select(*raw.columns, why_not.alias("reason"))).withColumn("in_fact", F.lit(False))

    lines = (kept if alone is None else alone.unionByName(kept)).withColumn("_raw", F.struct(*raw.columns))
    judged = price(typed_lines(lines, keep=["_raw"])).select("_raw", "customer_key", "store_key", "product_key", "quantity", "_price_dec", "_rev")
    for table, key in ((products, "product_key"), (stores, "store_key"), (customers, "customer_key")):
        unknown = materialize(raw.select(key).distinct().join(table.select(key), key, "left_anti")).withColumn(f"_no_{key}", F.lit(True))
        judged = judged.join(bounded_broadcast(unknown, MAX_BROADCAST_REPEATS), judged[key].eqNullSafe(unknown[key]), "left").drop(unknown[key])
    in_fact = F.coalesce(F.col("_rev") > 0, F.lit(False))
    reason = (F.when(in_fact, F.when(F.col("_no_customer_key"), "unknown_customer").when(F.col("_no_store_key"), "unknown_store"))
              .when(F.col("_no_product_key"), "unknown_product").when(F.col("quantity").isNull(), "no_quantity")
              .when(F.col("_price_dec").isNull(), "no_price").otherwise("no_revenue"))
    return judged.select("_raw.*", reason.alias("reason"), in_fact.alias("in_fact")).where("reason IS NOT NULL").unionByName(out)
