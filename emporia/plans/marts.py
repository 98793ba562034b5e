"""The six marts: sales fact, customer, product, store and date dimensions,
and the monthly executive summary.

Aggregates are computed before joining attributes, distinct counts are
pre-aggregated at order grain where that avoids an ``Expand``, and global
orderings (RFM quintiles, ABC running share) go through ``global_order`` so
no step funnels all customers or products into one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import exprs as X
from emporia.operators.joins import bounded_broadcast, coded, decoded, salted_left_join
from emporia.operators.ordered import global_order, ntile_from_position
from emporia.plans.staging import DEFAULT_AS_OF

FACT_COLUMNS = [
    "sale_key", "order_number", "line_item", "order_date", "delivery_date", "order_month",
    "order_quarter", "order_year", "order_month_num", "order_day_of_week", "customer_key",
    "store_key", "product_key", "customer_name", "gender", "customer_country", "continent",
    "age_band", "store_country", "store_state", "store_type", "store_size_band", "channel",
    "product_name", "brand", "category", "category_key", "subcategory", "subcategory_key",
    "currency_code", "exchange_rate", "fx_rate_missing_flag", "quantity", "unit_price_usd",
    "unit_cost_usd", "revenue_usd", "cost_usd", "profit_usd", "margin_pct", "delivery_days",
    "delivery_speed_band",
]

#: Stores are a fixed list of physical shops plus the web shop.
MAX_BROADCAST_STORES = 100_000


#: Few customers differ in these.
CUSTOMER_GROUPS = ["gender", "customer_country", "continent", "age_band"]
CUSTOMER_ATTRIBUTES = ["customer_name", *CUSTOMER_GROUPS]


def customer_attributes(customers: DataFrame) -> DataFrame:
    """What a sales line says of its customer, by customer key."""
    return customers.withColumnRenamed("country", "customer_country").select("customer_key", *CUSTOMER_ATTRIBUTES)


def with_customers(lines: DataFrame, customers: DataFrame, hot_customers: list | None = None, partitions: int = 200) -> DataFrame:
    """``lines`` with the attributes of their customers, NULL for unknown ones.

    Customer keys listed in ``hot_customers`` (key, share) are salted in the join.
    """
    return salted_left_join(lines, customer_attributes(customers), "customer_key", hot_customers or [], partitions)


def with_stores(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """``lines`` with the attributes of their stores, NULL for unknown ones."""
    store = stores.select(
        "store_key", F.col("country").alias("store_country"), F.col("state").alias("store_state"),
        "store_type", F.col("size_band").alias("store_size_band"))
    return lines.join(bounded_broadcast(store, MAX_BROADCAST_STORES), "store_key", "left")


def sales_fact(lines: DataFrame, customers: DataFrame, stores: DataFrame,
               hot_customers: list | None = None, partitions: int = 200) -> DataFrame:
    """The 41-column sales fact: priced lines with customer and store attributes."""
    return with_stores(with_customers(lines, customers, hot_customers, partitions), stores).select(*FACT_COLUMNS)


# --------------------------------------------------------------------------- customers

RFM_SEGMENTS = [
    "Champions", "Loyal", "Potential Loyalist", "New Customer", "At Risk",
    "Cannot Lose Them", "Lost", "Hibernating", "Needs Attention",
]


def customer_metrics(lines: DataFrame, as_of=None) -> DataFrame:
    """Lifetime metrics per customer key, unknown keys included.

    Lines are first reduced to one row per (customer, order), so order counts
    and per-channel order counts are plain counts, not distinct aggregates.
    """
    as_of = F.lit(as_of or DEFAULT_AS_OF).cast("date")
    per_order = lines.groupBy("customer_key", "order_number").agg(
        F.sum("_rev").alias("rev"), F.sum("_profit").alias("profit"),
        F.sum(F.col("margin_pct").cast(X.CENTS)).alias("msum"), F.count("margin_pct").alias("mcnt"),
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.min("order_date").alias("first"), F.max("order_date").alias("last"),
        F.max((F.col("channel") == "Online").cast("int")).alias("online"),
        F.max((F.col("channel") == "In-Store").cast("int")).alias("instore"),
    )
    m = per_order.groupBy("customer_key").agg(
        F.sum("rev").alias("_rev_total"),
        F.round(F.sum("profit"), 2).alias("_profit_total"),
        F.round(F.sum("msum") / F.sum("mcnt"), 2).cast("double").alias("avg_margin_pct"),
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("lines").cast("long").alias("total_line_items"),
        F.sum("units").cast("long").alias("total_units"),
        F.min("first").alias("first_order_date"),
        F.max("last").alias("last_order_date"),
        F.sum("online").cast("long").alias("online_orders"),
        F.sum("instore").cast("long").alias("instore_orders"),
    )
    return m.select(
        "customer_key",
        F.round("_rev_total", 2).alias("_rev_total"),
        F.round("_rev_total", 2).cast("double").alias("total_revenue_usd"),
        F.col("_profit_total").cast("double").alias("total_profit_usd"),
        "avg_margin_pct", "total_orders", "total_line_items", "total_units",
        F.round(F.col("_rev_total") / F.col("total_orders"), 2).cast("double").alias("avg_order_value_usd"),
        "last_order_date", "first_order_date",
        F.datediff(as_of, F.col("last_order_date")).cast("int").alias("days_since_last_order"),
        F.datediff(F.col("last_order_date"), F.col("first_order_date")).cast("int").alias("customer_active_days"),
        "online_orders", "instore_orders",
    )


def rfm_scores(metrics: DataFrame, best_high: bool = False) -> DataFrame:
    """Quintile scores for recency, frequency and monetary value.

    By default 1 is best (most recent, most orders, most revenue first), which
    is how the warehouse has always scored. ``best_high`` reverses every
    direction so 5 is best. Ties are broken by customer key ascending.
    """
    if best_high:
        orders = {"r": ("days_since_last_order", False, False),
                  "f": ("total_orders", True, False),
                  "m": ("_rev_total", True, False)}
    else:
        orders = {"r": ("days_since_last_order", True, True),
                  "f": ("total_orders", False, True),
                  "m": ("_rev_total", False, True)}
    out = metrics
    for name, spec in orders.items():
        out = global_order(out, [spec], "customer_key", prefix=f"_{name}")
        out = out.withColumn(f"{name}_score", ntile_from_position(f"_{name}rn", f"_{name}n")) \
                 .drop(f"_{name}rn", f"_{name}n")
    return out


def rfm_segment(best_high: bool = False) -> F.Column:
    """Segment label from r, f, m scores; first matching rule wins.

    With ``best_high`` the "Cannot Lose Them" rule is tested before "At Risk",
    so it can be reached.
    """
    r, f, m = F.col("r_score"), F.col("f_score"), F.col("m_score")
    rules = [
        ((r >= 4) & (f >= 4) & (m >= 4), "Champions"),
        ((r >= 3) & (f >= 3) & (m >= 3), "Loyal"),
        ((r >= 3) & (f >= 2), "Potential Loyalist"),
        ((r >= 4) & (f <= 2), "New Customer"),
        ((r <= 2) & (f >= 3) & (m >= 3), "At Risk"),
        ((r <= 2) & (f >= 4) & (m >= 4), "Cannot Lose Them"),
        ((r <= 2) & (f <= 2) & (m <= 2), "Lost"),
        ((r <= 3) & (f <= 2), "Hibernating"),
    ]
    if best_high:
        rules[4], rules[5] = rules[5], rules[4]
    expr = F
    for cond, label in rules:
        expr = expr.when(cond, label)
    return F.when(r.isNull() | f.isNull() | m.isNull(), None).otherwise(expr.otherwise("Needs Attention"))


DIM_CUSTOMER_COLUMNS = [
    "customer_key", "customer_name", "gender", "city", "state", "country", "continent", "birthday",
    "customer_age_years", "age_band", "total_revenue_usd", "total_profit_usd", "avg_margin_pct",
    "total_orders", "total_line_items", "total_units", "avg_order_value_usd", "last_order_date",
    "first_order_date", "days_since_last_order", "customer_active_days", "online_orders",
    "instore_orders", "r_score", "f_score", "m_score", "rfm_score", "rfm_total", "rfm_segment",
    "has_orders",
]


def dim_customer(customers: DataFrame, lines: DataFrame, as_of=None, best_high: bool = False) -> DataFrame:
    """Every staged customer with lifetime metrics, RFM scores and segment.

    Customers without orders keep NULL metrics and scores and
    ``has_orders = false``. Scores rank all customer keys seen in the lines.
    """
    scored = rfm_scores(customer_metrics(lines, as_of), best_high)
    scored = scored.select(
        "*",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                 F.col("m_score").cast("string")).alias("rfm_score"),
        (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_total"),
        rfm_segment(best_high).alias("rfm_segment"),
    ).drop("_rev_total")
    joined = customers.join(scored, "customer_key", "left")
    return joined.withColumn("has_orders", F.col("total_orders").isNotNull()).select(*DIM_CUSTOMER_COLUMNS)


# --------------------------------------------------------------------------- products

ABC_A, ABC_B, ABC_C = "A — Top (70%)", "B — Mid (20%)", "C — Tail (10%)"

DIM_PRODUCT_COLUMNS = [
    "product_key", "product_name", "brand", "color", "category", "category_key", "subcategory",
    "subcategory_key", "unit_cost_usd", "unit_price_usd", "list_margin_pct", "total_revenue_usd",
    "total_profit_usd", "total_units_sold", "total_orders", "abc_class", "cumulative_revenue_pct",
]


def product_metrics(lines: DataFrame) -> DataFrame:
    """Revenue, profit, units and distinct orders per product key.

    Amounts are summed apart from the orders, so only the numbers of product
    and order are shuffled for every line.
    """
    sums = lines.groupBy("product_key").agg(
        F.sum("_rev").alias("_rev_total"), F.sum("_profit").alias("_profit_total"), F.sum("quantity").cast("long").alias("total_units_sold"))
    orders = lines.select(F.col("product_key").alias("_product"), "order_number").distinct().groupBy("_product").agg(
        F.count(F.lit(1)).alias("total_orders"))
    return sums.join(orders, F.col("product_key").eqNullSafe(F.col("_product"))).drop("_product")


def dim_product(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Every staged product with lifetime sales and its ABC revenue class.

    Sold products are ordered by revenue descending (product key ascending on
    ties); the running share of revenue, rounded to 2 places before the
    comparison, gives class A up to 70, B up to 90, else C. Unsold products
    get zeros, class C and a NULL share.
    """
    sold = global_order(product_metrics(lines), [("_rev_total", False, True)], "product_key",
                        value="_rev_total", prefix="_o")
    share = F.round(F.col("_orunning") * 100 / F.col("_ototal"), 2)
    sold = sold.select("product_key", "_rev_total", "_profit_total", "total_units_sold", "total_orders",
                       share.cast("double").alias("cumulative_revenue_pct"))
    p = products.join(sold, "product_key", "left")
    pct = F.col("cumulative_revenue_pct")
    return p.select(
        "*",
        F.coalesce(F.round("_rev_total", 2).cast("double"), F.lit(0.0)).alias("total_revenue_usd"),
        F.coalesce(F.round("_profit_total", 2).cast("double"), F.lit(0.0)).alias("total_profit_usd"),
        F.when(pct <= 70, ABC_A).when(pct <= 90, ABC_B).otherwise(ABC_C).alias("abc_class"),
    ).fillna(0, ["total_units_sold", "total_orders"]).select(*DIM_PRODUCT_COLUMNS)


# --------------------------------------------------------------------------- stores

DIM_STORE_COLUMNS = [
    "store_key", "country", "state", "store_type", "square_meters", "open_date", "store_age_years",
    "size_band", "total_revenue_usd", "total_profit_usd", "avg_margin_pct", "total_orders",
    "total_units", "unique_customers", "avg_order_value_usd", "first_sale_date", "last_sale_date",
    "annualized_revenue_usd", "revenue_per_sqm", "revenue_rank",
]


def store_metrics(lines: DataFrame) -> DataFrame:
    """Sales metrics per store key, with annualized revenue."""
    m = lines.groupBy("store_key").agg(
        F.sum("_rev").alias("rev"), F.sum("_profit").alias("profit"),
        F.avg(F.col("margin_pct").cast(X.CENTS)).alias("margin"),
        F.countDistinct("order_number").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.countDistinct("customer_key").alias("unique_customers"),
        F.min("order_date").alias("first_sale_date"), F.max("order_date").alias("last_sale_date"),
    )
    span = F.datediff("last_sale_date", "first_sale_date")
    return m.select(
        "store_key",
        F.round("rev", 2).cast("double").alias("total_revenue_usd"),
        F.round("profit", 2).cast("double").alias("total_profit_usd"),
        F.round("margin", 2).cast("double").alias("avg_margin_pct"),
        "total_orders", "total_units", "unique_customers",
        F.round(F.col("rev") / F.col("total_orders"), 2).cast("double").alias("avg_order_value_usd"),
        "first_sale_date", "last_sale_date",
        F.round(F.try_divide(F.col("rev") * 365, F.nullif(span, F.lit(0)).cast("decimal(10,0)")), 2)
        .alias("_annualized"),
    )


def dim_store(stores: DataFrame, lines: DataFrame, nulls_first: bool = True) -> DataFrame:
    """Every staged store with sales metrics, revenue per square metre and rank.

    The rank has gaps and orders revenue descending with stores without sales
    first (they share rank 1); ``nulls_first=False`` ranks them last instead.
    The store list is a small fixed dimension, so one global window is fine.
    """
    s = stores.join(store_metrics(lines), "store_key", "left")
    sqm = F.col("square_meters")
    per_sqm = F.when((F.col("store_type") == "Physical") & (sqm > 0),
                     F.round(F.col("_annualized").cast("double") / sqm, 2))
    order = F.desc_nulls_first("total_revenue_usd") if nulls_first else F.desc_nulls_last("total_revenue_usd")
    return s.select(
        "*",
        F.col("_annualized").cast("double").alias("annualized_revenue_usd"),
        F.round(F.try_divide(F.col("_annualized"), sqm.cast("decimal(20,6)")), 2).cast("double").alias("_psqm"),
    ).withColumn("revenue_per_sqm", F.when(per_sqm.isNotNull(), F.col("_psqm"))) \
     .withColumn("revenue_rank", F.rank().over(Window.orderBy(order)).cast("int")) \
     .select(*DIM_STORE_COLUMNS)


# --------------------------------------------------------------------------- calendar

def date_spine(spark, start=dt.date(2015, 1, 1), end=dt.date(2022, 12, 31)) -> DataFrame:
    """Every day from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("full_date"))


def dim_date(spine: DataFrame, as_of=None) -> DataFrame:
    """Calendar attributes of each day; ``as_of`` stands in for today."""
    today = F.lit(as_of or dt.date.today()).cast("date")
    d = F.col("full_date")
    return spine.select(
        d.alias("date_key"), d,
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_int"),
        F.year(d).cast("int").alias("year"),
        F.quarter(d).cast("int").alias("quarter_num"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_label"),
        F.month(d).cast("int").alias("month_num"),
        F.date_format(d, "MMM").alias("month_name"),
        F.date_format(d, "MMM yyyy").alias("month_label"),
        F.trunc(d, "month").alias("month_start"),
        F.weekofyear(d).cast("int").alias("week_of_year"),
        F.date_trunc("week", d).cast("date").alias("week_start"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        X.day_of_week_sun0(d).alias("day_of_week"),
        F.date_format(d, "EEE").alias("day_name"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        F.dayofweek(d).isin(1, 7).alias("is_weekend"),
        F.year(d).cast("int").alias("fiscal_year"),
        (d == today).alias("is_today"),
        (d <= today).alias("is_past_or_today"),
    )


# --------------------------------------------------------------------------- summary

EXEC_COLUMNS = [
    "year", "month_num", "month_start", "store_country", "category", "channel", "revenue_usd",
    "profit_usd", "cost_usd", "margin_pct", "total_orders", "total_units", "unique_customers",
    "avg_order_value_usd", "prior_year_revenue_usd", "prior_month_revenue_usd", "yoy_growth_pct",
    "mom_growth_pct",
]


def monthly_kpis(fact: DataFrame) -> DataFrame:
    """KPIs per (month, store country, category, channel); NULLs are groups too."""
    cell = ["month_start", "store_country", "category", "channel"]
    lines, cells = coded(fact.withColumnRenamed("order_month", "month_start").select(
        *cell, "revenue_usd", "profit_usd", "cost_usd", "order_number", "quantity", "customer_key"), cell)
    g = lines.groupBy(*(cell if cells is None else ["_code"])).agg(
        F.sum(F.col("revenue_usd").cast(X.CENTS)).alias("rev"),
        F.sum(F.col("profit_usd").cast(X.CENTS)).alias("profit"),
        F.sum(F.col("cost_usd").cast(X.CENTS)).alias("cost"),
        F.countDistinct("order_number").alias("total_orders"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.countDistinct("customer_key").alias("unique_customers"),
    )
    return decoded(g, cells).select(
        F.year("month_start").cast("int").alias("year"),
        F.month("month_start").cast("int").alias("month_num"),
        "month_start", "store_country", "category", "channel",
        F.col("rev").cast("double").alias("revenue_usd"),
        F.col("profit").cast("double").alias("profit_usd"),
        F.col("cost").cast("double").alias("cost_usd"),
        F.round(F.try_divide(F.col("profit") * 100, F.nullif("rev", F.lit(0))), 2).cast("double").alias("margin_pct"),
        "total_orders", "total_units", "unique_customers",
        F.round(F.try_divide(F.col("rev"), F.col("total_orders").cast("decimal(20,0)")), 2)
        .cast("double").alias("avg_order_value_usd"),
        F.col("rev").alias("_rev"),
    )


def executive_summary(fact: DataFrame) -> DataFrame:
    """Monthly KPIs with prior-year and prior-month revenue and growth.

    The prior values come from the previous *existing* row of the same cell
    (a gap is bridged to an earlier month); sales without a date sort last, so
    they are never the month before a dated one.
    Cells are few (months x countries x categories x channels), so the
    windows run on a small aggregate.
    """
    k = monthly_kpis(fact)
    yw = Window.partitionBy("month_num", "store_country", "category", "channel").orderBy("year")
    mw = Window.partitionBy("store_country", "category", "channel").orderBy(F.col("month_start").asc_nulls_last())
    k = k.withColumn("_py", F.lag("_rev").over(yw)).withColumn("_pm", F.lag("_rev").over(mw))

    def growth(prior: str) -> F.Column:
        return F.round(F.try_divide((F.col("_rev") - F.col(prior)) * 100, F.nullif(prior, F.lit(0))), 2).cast("double")

    return k.select(
        "*",
        F.col("_py").cast("double").alias("prior_year_revenue_usd"),
        F.col("_pm").cast("double").alias("prior_month_revenue_usd"),
        growth("_py").alias("yoy_growth_pct"),
        growth("_pm").alias("mom_growth_pct"),
    ).select(*EXEC_COLUMNS)
