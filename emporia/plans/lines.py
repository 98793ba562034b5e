"""Priced sales lines: the base relation of every mart.

``sales_lines`` prices each staged line at list price, converts it to US
dollars at the day's rate, keeps lines with positive revenue and adds
profit, margin, delivery speed and order-date parts. ``list_price_lines``
is the unconverted, unfiltered variant used by the exploratory reports.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import exprs as X
from emporia.operators.joins import bounded_broadcast

SALES_LINE_COLUMNS = [
    "sale_key", "order_number", "line_item", "order_date", "delivery_date",
    "customer_key", "store_key", "product_key", "channel", "currency_code",
    "exchange_rate", "fx_rate_missing_flag", "product_name", "brand", "category",
    "category_key", "subcategory", "subcategory_key", "quantity", "unit_price_usd",
    "unit_cost_usd", "revenue_usd", "cost_usd", "profit_usd", "margin_pct",
    "delivery_days", "delivery_speed_band", "order_month", "order_quarter",
    "order_year", "order_month_num", "order_day_of_week",
]

#: Rows of the daily rate table are bounded by days x currencies, not by sales.
MAX_BROADCAST_RATE_ROWS = 2_000_000


def delivery_speed_band(days: str = "delivery_days", delivered: str = "delivery_date") -> F.Column:
    d = F.col(days)
    return (F.when(F.col(delivered).isNull(), "No Delivery Date")
            .when(d < 0, "Negative (Error)")
            .when(d <= 3, "Fast (≤3 days)")
            .when(d <= 7, "Standard (4-7 days)")
            .otherwise("Slow (8+ days)"))


def order_date_parts(c: str = "order_date") -> list[F.Column]:
    d = F.col(c)
    return [
        X.month_start(d).alias("order_month"),
        X.quarter_start(d).alias("order_quarter"),
        F.year(d).cast("int").alias("order_year"),
        F.month(d).cast("int").alias("order_month_num"),
        X.day_of_week_sun0(d).alias("order_day_of_week"),
    ]


def priced_lines(sales: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Every staged line with its product, rate and dollar amounts ``_rev`` and ``_cost``, NULL if they can't be told."""
    prod = products.select(
        "product_key", "product_name", "brand", "category", "category_key",
        "subcategory", "subcategory_key", "unit_price_usd", "unit_cost_usd",
        "_price_dec", "_cost_dec")
    fx = rates.where(F.col("rate_date").isNotNull()).select(
        F.col("rate_date").alias("order_date"), "currency_code", "rate_dec")
    priced = sales.join(prod, "product_key", "left").join(
        bounded_broadcast(fx, MAX_BROADCAST_RATE_ROWS), ["order_date", "currency_code"], "left")

    # amounts are narrowed to decimal(18,2) so the division keeps 15 decimals
    rev_list = F.round(F.col("quantity") * F.col("_price_dec"), 2).cast(X.CENTS)
    cost_list = F.round(F.col("quantity") * F.col("_cost_dec"), 2).cast(X.CENTS)
    rate = F.coalesce(F.col("rate_dec"), F.lit(1).cast(X.RATE))
    rate_nz = F.nullif(rate, F.lit(0).cast(X.RATE))
    rev = F.round(F.try_divide(rev_list, rate_nz), 2).cast(X.CENTS)
    cost = F.round(F.try_divide(cost_list, rate_nz), 2).cast(X.CENTS)
    missing = (F.col("rate_dec").isNull() & F.col("currency_code").isNotNull()
               & (F.col("currency_code") != "USD"))

    return priced.select(
        "*",
        rate.cast("double").alias("exchange_rate"),
        F.coalesce(missing, F.lit(False)).alias("fx_rate_missing_flag"),
        rev.alias("_rev"),
        cost.alias("_cost"),
    )


def sales_lines(sales: DataFrame, products: DataFrame, rates: DataFrame, keep_exact: bool = False,
                keep: Sequence[str] = ()) -> DataFrame:
    """Price, convert and enrich staged sales lines.

    ``sales`` is ``stage_sales``; ``products`` is ``stage_products(keep_exact=True)``
    and ``rates`` is ``stage_exchange_rates(keep_exact=True)``. Money is exact
    decimal arithmetic rounded half away from zero at each step: list amount,
    converted amount, then profit and margin. With ``keep_exact`` the decimal
    revenue, cost and profit are kept as ``_rev``, ``_cost``, ``_profit``.
    ``keep`` names further columns of ``sales`` to keep.
    """
    money = priced_lines(sales, products, rates).where(F.col("_rev") > 0)
    profit = (F.col("_rev") - F.col("_cost")).cast(X.CENTS)
    margin = F.round(((F.col("_rev") - F.col("_cost")) * 100).cast("decimal(20,2)")
                     / F.col("_rev").cast(X.CENTS), 2)
    days = F.datediff(F.col("delivery_date"), F.col("order_date"))
    out = money.select(
        "*",
        profit.alias("_profit"),
        F.col("_rev").cast("double").alias("revenue_usd"),
        F.col("_cost").cast("double").alias("cost_usd"),
        profit.cast("double").alias("profit_usd"),
        margin.cast("double").alias("margin_pct"),
        days.cast("int").alias("delivery_days"),
        *order_date_parts(),
    ).withColumn("delivery_speed_band", delivery_speed_band())
    cols = SALES_LINE_COLUMNS + (["_rev", "_cost", "_profit"] if keep_exact else [])
    return out.select(*cols, *keep)


def list_price_lines(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Every staged line valued at catalogue list price, unconverted, unfiltered.

    Amounts are exact and unrounded; NULL when any factor is NULL.
    """
    prod = products.select("product_key", "product_name", "category", "_price_dec", "_cost_dec")
    j = sales.join(prod, "product_key", "left")
    rev = F.col("quantity") * F.col("_price_dec")
    cost = F.col("quantity") * F.col("_cost_dec")
    margin = F.round(F.try_divide((rev - cost) * 100, F.nullif(rev, F.lit(0))), 2)
    return j.select(
        "order_number", "line_item", "order_date", "customer_key", "store_key",
        "product_key", "product_name", "category", "quantity",
        rev.cast("double").alias("revenue"),
        cost.cast("double").alias("cost"),
        (rev - cost).cast("double").alias("profit"),
        margin.cast("double").alias("margin_pct"),
        F.year("order_date").cast("int").alias("year"),
        F.month("order_date").cast("int").alias("month"),
        rev.alias("_rev"),
        (rev - cost).alias("_profit"),
    )
