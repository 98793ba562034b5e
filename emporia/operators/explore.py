"""Exploratory facts about the raw tables: customers, catalogue and rates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import exprs as X


def customer_ages(customers: DataFrame, as_of=dt.date(2021, 3, 1)) -> DataFrame:
    """Age as days to ``as_of`` over 365, rounded half to even, for customers with a birthday."""
    days = F.datediff(F.lit(as_of).cast("date"), F.col("birthday"))
    return customers.where(F.col("birthday").isNotNull()).select(
        "customer_key", F.bround(days / 365.0, 0).cast("double").alias("age"))


def customer_age_stats(customers: DataFrame, as_of=dt.date(2021, 3, 1)) -> DataFrame:
    """Count, median and mean of customer age.

    Ages take few distinct values, so the exact ``percentile`` aggregate keeps
    a small value-count map per task whatever the number of customers.
    """
    a = customer_ages(customers, as_of)
    return a.agg(F.count(F.lit(1)).alias("customers_with_age"),
                 F.percentile("age", 0.5).cast("double").alias("median_age"),
                 F.avg("age").cast("double").alias("mean_age"))


def list_margin_by_category(products: DataFrame) -> DataFrame:
    """Unweighted mean catalogue margin per product category."""
    return (products.where(F.col("category").isNotNull()).groupBy("category")
            .agg(F.count(F.lit(1)).alias("products"),
                 F.avg("list_margin_pct").cast("double").alias("avg_list_margin_pct")))


def inactive_customers(customers_raw: DataFrame, sales_raw: DataFrame) -> DataFrame:
    """Customers never seen in the (unfiltered) sales lines, and their share."""
    cust = customers_raw.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    active = sales_raw.where(F.col("customer_key").isNotNull()).select("customer_key").distinct()
    inactive = cust.join(active, "customer_key", "left_anti")
    t = cust.agg(F.count(F.lit(1)).alias("total_customers"))
    a = active.agg(F.count(F.lit(1)).alias("active_customers"))
    i = inactive.agg(F.count(F.lit(1)).alias("inactive_customers"))
    # three single-row aggregates side by side
    return t.crossJoin(a).crossJoin(i).select(
        "total_customers", "active_customers", "inactive_customers",
        (F.col("inactive_customers") * 100.0 / F.nullif("total_customers", F.lit(0))).alias("inactive_pct"))


def fx_rate_trends(rates_raw: DataFrame, n: int = 6) -> DataFrame:
    """Every parsed-date rate row of the ``n`` currencies with the most records."""
    counts = rates_raw.where(F.col("Currency").isNotNull()).groupBy("Currency").count()
    top = counts.orderBy(F.desc("count"), F.asc("Currency")).limit(n).select("Currency")
    rows = rates_raw.join(top, "Currency", "left_semi")
    d = X.parse_mdy("Date")
    return (rows.where(d.isNotNull())
            .select(F.col("Currency").alias("currency"), d.alias("rate_date"),
                    X.parse_number("Exchange").cast("double").alias("rate"))
            .orderBy("currency", "rate_date"))
