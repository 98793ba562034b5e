"""Staging: raw text tables to typed, cleaned relations.

Each function takes the raw DataFrame with its declared schema and returns a
lazy DataFrame; Catalyst prunes the columns that later steps do not read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.functions import exprs as X
from emporia.operators.joins import split_repeats

DEFAULT_AS_OF = dt.date(2021, 3, 1)


def _as_of(as_of) -> F.Column:
    return F.lit(as_of or DEFAULT_AS_OF).cast("date")


#: What names a sales line, and what decides between its copies: the newest load wins, then the greater text.
LINE_KEYS = ["order_number", "line_item"]
NEWEST_BY = ["loaded_at", "quantity"]
LINE_FIELDS = ["order_date", "delivery_date", "customer_key", "store_key", "product_key", "currency_code"]


def latest_copy(df: DataFrame, keys: list[str], order: list[str], payload: list[str]) -> DataFrame:
    """Keep one row per key: the one that is greatest by ``order``, then payload.

    Ties are broken by the remaining columns, which makes the choice
    deterministic. NULL sorts lowest. Most rows have no copy, so first only a
    hash of each key is shuffled; rows whose hash is seen once stay where they
    are, and the others are compared. With too many of those, all are.
    """
    columns = [*order, *[c for c in payload if c not in order]]
    alone, repeated = split_repeats(df.select(*keys, *columns), keys)
    newest = _greatest(repeated, keys, columns)
    return newest if alone is None else alone.unionByName(newest)


def _greatest(df: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row per key, the greatest by ``columns`` in their order."""
    packed = F.max(F.struct(*columns)).alias("_w")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in columns])


def stage_sales(raw: DataFrame) -> DataFrame:
    """Typed sales lines, one per (order_number, line_item), newest copy winning.

    Lines without order number or line item are dropped. Among copies of a
    line the latest ``loaded_at`` wins, then the quantity text that sorts
    last; exact repeats collapse to one.
    """
    base = raw.where(F.col("order_number").isNotNull() & F.col("line_item").isNotNull())
    return typed_lines(latest_copy(base, LINE_KEYS, NEWEST_BY, LINE_FIELDS))


def named_by(sale_key: F.Column | None = None) -> dict[str, F.Column]:
    """The columns of a typed line that follow from its other ones."""
    key = F.md5(F.concat_ws("-", F.col("order_number").cast("string"), F.col("line_item").cast("string")))
    return {"channel": F.when(F.col("store_key") == 0, "Online").otherwise("In-Store"), "sale_key": key if sale_key is None else sale_key}


def typed_lines(newest: DataFrame, sale_key: F.Column | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Raw sales lines with their fields as numbers, dates and clean text, and a key made of order number and line item by default.

    ``keep`` names further columns to keep.
    """
    return newest.select(
        "order_number",
        "line_item",
        X.parse_mdy("order_date").alias("order_date"),
        X.parse_mdy("delivery_date").alias("delivery_date"),
        "customer_key",
        "store_key",
        "product_key",
        X.parse_int_half_up("quantity").alias("quantity"),
        F.trim("currency_code").alias("currency_code"),
        *[c.alias(name) for name, c in named_by(sale_key).items()],
        *keep,
    )


def _title(c: str) -> F.Column:
    return F.initcap(F.lower(F.trim(F.col(c))))


def stage_customers(raw: DataFrame, as_of=None) -> DataFrame:
    """Trimmed customers with normalized gender, parsed birthday, age and band."""
    birthday = X.parse_mdy("birthday")
    age = (F.year(_as_of(as_of)) - F.year(birthday)).cast("int")
    return raw.select(
        "customer_key",
        _title("gender").alias("gender"),
        F.trim("name").alias("customer_name"),
        F.trim("city").alias("city"),
        F.coalesce(F.trim("state_code"), F.lit("UNKNOWN")).alias("state_code"),
        F.trim("state").alias("state"),
        F.trim("zip_code").alias("zip_code"),
        F.trim("country").alias("country"),
        F.trim("continent").alias("continent"),
        birthday.alias("birthday"),
        age.alias("customer_age_years"),
    ).withColumn("age_band", age_band("customer_age_years"))


def age_band(c: str) -> F.Column:
    a = F.col(c)
    return (F.when(a < 35, "Under 35").when(a < 50, "35-49").when(a < 65, "50-64")
            .otherwise("65+"))


def stage_products(raw: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Trimmed products with prices parsed from dollar text and list margin.

    With ``keep_exact`` the exact decimal prices are kept as ``_cost_dec`` and
    ``_price_dec`` for money arithmetic downstream.
    """
    cost = X.parse_money("unit_cost_usd")
    price = X.parse_money("unit_price_usd")
    margin = F.round(F.try_divide((price - cost) * 100, price), 2)
    cols = [
        "product_key",
        F.trim("product_name").alias("product_name"),
        F.trim("brand").alias("brand"),
        F.trim("color").alias("color"),
        cost.cast("double").alias("unit_cost_usd"),
        price.cast("double").alias("unit_price_usd"),
        "subcategory_key",
        F.trim("subcategory").alias("subcategory"),
        "category_key",
        F.trim("category").alias("category"),
        margin.cast("double").alias("list_margin_pct"),
    ]
    if keep_exact:
        cols += [cost.alias("_cost_dec"), price.alias("_price_dec")]
    return raw.select(*cols)


def size_band(area: str, key: str = "store_key") -> F.Column:
    a = F.col(area)
    return (F.when(F.col(key) == 0, "Online")
            .when(a < 500, "Small (<500 sqm)")
            .when(a < 1000, "Medium (500-1000 sqm)")
            .when(a < 1500, "Large (1000-1500 sqm)")
            .otherwise("XLarge (1500+ sqm)"))


def stage_stores(raw: DataFrame, as_of=None) -> DataFrame:
    """Stores with type, parsed area and open date, age and size band."""
    opened = X.parse_mdy("open_date")
    online = F.col("store_key") == 0
    return raw.select(
        "store_key",
        F.trim("country").alias("country"),
        F.trim("state").alias("state"),
        X.parse_number("square_meters").cast("double").alias("square_meters"),
        opened.alias("open_date"),
        F.when(online, "Online").otherwise("Physical").alias("store_type"),
        F.when(~online, (F.year(_as_of(as_of)) - F.year(opened)).cast("int")).alias("store_age_years"),
    ).withColumn("size_band", size_band("square_meters"))


def stage_exchange_rates(raw: DataFrame, keep_exact: bool = False) -> DataFrame:
    """One rate per (day, currency); the highest non-NULL rate wins.

    Rows without a date or currency text are dropped; rows whose date does not
    parse group together under a NULL date per currency. ``usd_per_unit`` is
    the inverse rate rounded to 6 places, NULL for a zero or missing rate.
    """
    parsed = raw.where(F.col("Date").isNotNull() & F.col("Currency").isNotNull()).select(
        X.parse_mdy("Date").alias("rate_date"),
        F.trim("Currency").alias("currency_code"),
        X.parse_number("Exchange", X.RATE).alias("rate_dec"),
    )
    one = parsed.groupBy("rate_date", "currency_code").agg(F.max("rate_dec").alias("rate_dec"))
    inverse = F.round(F.try_divide(F.lit(1).cast("decimal(20,0)"), F.nullif(F.col("rate_dec"), F.lit(0))), 6)
    cols = [
        "rate_date",
        "currency_code",
        F.col("rate_dec").cast("double").alias("exchange_rate_vs_usd"),
        inverse.cast("double").alias("usd_per_unit"),
    ]
    if keep_exact:
        cols.append("rate_dec")
    return one.select(*cols)
