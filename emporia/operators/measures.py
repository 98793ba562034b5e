"""Dashboard measures and the tables behind the dashboard pages.

Measures are aggregates evaluated under slicers: ``where`` filters apply to
fact rows first, then ``by`` groups. Calendar comparisons join an aggregate
to itself shifted by whole months, so a missing month is never bridged.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import exprs as X

DEC = X.CENTS


def _slice(fact: DataFrame, where: dict | None) -> DataFrame:
    for c, v in (where or {}).items():
        fact = fact.where(F.col(c) == F.lit(v))
    return fact


def _rev(c: str = "revenue_usd") -> F.Column:
    return F.sum(F.col(c).cast(DEC))


def _ratio(part, whole) -> F.Column:
    """``part / whole`` of exact amounts with all places of a double; null if ``whole`` is zero."""
    return F.try_divide(X.col(part).cast("double"), F.nullif(X.col(whole).cast("double"), F.lit(0.0)))


def core_measures(fact: DataFrame, by=("order_year", "category"), where: dict | None = None) -> DataFrame:
    """Revenue, gross profit, margin ratio, order value, units, orders, customers."""
    g = _slice(fact, where).groupBy(*by).agg(
        _rev().alias("_r"), _rev("profit_usd").alias("_p"),
        F.sum("quantity").cast("long").alias("units"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"))
    return g.select(
        *by, F.col("_r").cast("double").alias("revenue"), F.col("_p").cast("double").alias("gross_profit"),
        F.coalesce(_ratio("_p", "_r"), F.lit(0.0)).alias("gross_margin_ratio"),
        _ratio("_r", "orders").alias("avg_order_value"),
        "units", "orders", "customers",
        _ratio("_r", "customers").alias("revenue_per_customer"))


def _monthly(fact: DataFrame, dim: str) -> DataFrame:
    return (fact.where(F.col("order_month").isNotNull())
            .groupBy(F.col("order_month").alias("month_start"), dim).agg(_rev().alias("_r")))


def calendar_yoy(fact: DataFrame, dim: str = "category") -> DataFrame:
    """Revenue against the same calendar month one year earlier, per ``dim``."""
    m = _monthly(fact, dim)
    prior = m.select(F.add_months("month_start", 12).alias("month_start"), F.col(dim).alias("_d"),
                     F.col("_r").alias("_pr"))
    j = m.join(prior, (m["month_start"] == prior["month_start"]) & m[dim].eqNullSafe(prior["_d"]), "left")
    growth = F.coalesce(_ratio(F.col("_r") - F.col("_pr"), "_pr"), F.lit(0.0))
    return j.select(m["month_start"], m[dim], F.col("_r").cast("double").alias("revenue"),
                    F.col("_pr").cast("double").alias("prior_year_revenue"),
                    growth.alias("yoy_growth_ratio"))


def calendar_mom(fact: DataFrame, dim: str = "store_country") -> DataFrame:
    """Revenue against the immediately preceding calendar month, per ``dim``."""
    m = _monthly(fact, dim)
    prior = m.select(F.add_months("month_start", 1).alias("month_start"), F.col(dim).alias("_d"),
                     F.col("_r").alias("_pr"))
    j = m.join(prior, (m["month_start"] == prior["month_start"]) & m[dim].eqNullSafe(prior["_d"]), "left")
    change = F.col("_r") - F.col("_pr")
    growth = F.coalesce(_ratio(change, "_pr"), F.lit(0.0))
    return j.select(m["month_start"], m[dim], F.col("_r").cast("double").alias("revenue"),
                    F.col("_pr").cast("double").alias("prior_month_revenue"),
                    change.cast("double").alias("change"), growth.alias("mom_growth_ratio"))


def top_n_revenue(fact: DataFrame, n: int = 10) -> DataFrame:
    """Per year: combined revenue of the ``n`` best product names, ties at the cut included."""
    per = (fact.where(F.col("order_year").isNotNull())
           .groupBy("order_year", "product_name").agg(_rev().alias("_r")))
    w = Window.partitionBy("order_year").orderBy(F.desc("_r"))
    totals = per.groupBy("order_year").agg(F.sum("_r").alias("_t"))
    top = (per.withColumn("_k", F.rank().over(w)).where(F.col("_k") <= n)
           .groupBy("order_year").agg(F.count(F.lit(1)).alias("names_counted"), F.sum("_r").alias("_top")))
    j = top.join(totals, "order_year")
    return j.select("order_year", F.lit(n).cast("int").alias("n"), "names_counted",
                    F.col("_top").cast("double").alias("top_n_revenue"),
                    F.col("_t").cast("double").alias("total_revenue"),
                    F.try_divide(F.col("_top").cast("double"), F.col("_t").cast("double")).alias("share"))


def customer_kpis(dim_customer: DataFrame) -> DataFrame:
    """Per customer country and overall: value, recency, inactive and repeat rates."""
    g = dim_customer.rollup("country").agg(
        F.grouping("country").alias("_all"),
        F.count(F.lit(1)).alias("customers"),
        X.unrounded_avg(F.when(F.col("has_orders"), F.col("total_revenue_usd").cast(DEC))).alias("avg_clv"),
        X.unrounded_avg(F.when(F.col("has_orders"), F.col("days_since_last_order")))
        .alias("avg_recency_days"),
        (F.count_if(~F.col("has_orders")) / F.count(F.lit(1))).alias("inactive_rate"),
        (F.count_if(F.col("total_orders") > 1) / F.count(F.lit(1))).alias("repeat_rate"))
    return g.select(F.when(F.col("_all") == 1, None).otherwise(F.col("country")).alias("country"),
                    "customers", "avg_clv", "avg_recency_days", "inactive_rate", "repeat_rate")


def order_baskets(fact: DataFrame, top: int = 20) -> DataFrame:
    """Lines, units and revenue per order; the ``top`` orders by revenue."""
    per = fact.groupBy("order_number").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("long").alias("units"),
        X.money_sum("revenue_usd").alias("revenue"))
    w = Window.orderBy(F.desc("revenue"), F.asc("order_number"))
    return (per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select("rank", "order_number", "lines", "units", "revenue"))


def delivery_kpis(fact: DataFrame, by: str = "store_country") -> DataFrame:
    """Lines with a delivery time, mean delivery days and outliers (< 0 or > 90 days)."""
    d = F.col("delivery_days")
    return fact.groupBy(by).agg(
        F.count(d).alias("lines_with_delivery"), F.avg(d).cast("double").alias("avg_delivery_days"),
        F.count_if((d < 0) | (d > 90)).alias("outliers"))


def revenue_matrix(fact: DataFrame, years=range(2016, 2022)) -> DataFrame:
    """Category by year revenue with explicit year columns; empty cells NULL."""
    years = list(years)
    p = (fact.where(F.col("order_year").isin(years)).groupBy("category")
         .pivot("order_year", years).agg(F.round(_rev(), 2)))
    cats = fact.select("category").distinct()
    j = cats.join(p, cats["category"].eqNullSafe(p["category"]), "left").drop(p["category"])
    return j.select("category", *[F.col(str(y)).cast("double").alias(f"y{y}") for y in years])


def category_tree_share(fact: DataFrame) -> DataFrame:
    """Revenue and share by category and subcategory, with subtotals and the total."""
    g = fact.rollup("category", "subcategory").agg(
        _rev().alias("_r"), F.grouping_id("category", "subcategory").alias("_gid"))
    total = g.where(F.col("_gid") == 3).select(F.col("_r").alias("_t"))
    # the grand total is one row
    j = g.crossJoin(F.broadcast(total))
    level = F.when(F.col("_gid") == 0, "subcategory").when(F.col("_gid") == 1, "category").otherwise("total")
    out = j.select(level.alias("level"), "category", "subcategory", F.col("_r").cast("double").alias("revenue"),
                   _ratio("_r", "_t").alias("share"), "_r")
    w = Window.partitionBy("level").orderBy(F.desc("_r"), F.asc_nulls_first("category"))
    top = (F.col("level") == "category") & (F.row_number().over(w) == 1)
    return out.withColumn("is_top_category", top).drop("_r")


def rolling_30d_store_revenue(fact: DataFrame) -> DataFrame:
    """Per store and selling day: the day's revenue and the 30-day rolling total."""
    daily = (fact.where(F.col("order_date").isNotNull())
             .groupBy("store_key", "order_date").agg(_rev().alias("_r")))
    w = Window.partitionBy("store_key").orderBy(F.unix_date("order_date")).rangeBetween(-29, 0)
    return daily.select("store_key", "order_date", F.col("_r").cast("double").alias("day_revenue"),
                        F.sum("_r").over(w).cast("double").alias("rolling_30d_revenue"))


def segment_revenue(fact: DataFrame, dim_customer: DataFrame, country: str | None = None,
                    year: int | None = None) -> DataFrame:
    """Revenue, customers and orders per RFM segment under country and year slicers."""
    f = fact
    if year is not None:
        f = f.where(F.col("order_year") == year)
    if country is not None:
        f = f.where(F.col("customer_country") == country)
    j = f.join(dim_customer.select("customer_key", "rfm_segment"), "customer_key", "left")
    return j.groupBy("rfm_segment").agg(
        F.countDistinct("customer_key").alias("customers"), F.countDistinct("order_number").alias("orders"),
        X.money_sum("revenue_usd").alias("revenue"))


def top_customers(dim_customer: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` best customers by lifetime revenue in each country."""
    w = Window.partitionBy("country").orderBy(F.desc("total_revenue_usd"), F.asc("customer_key"))
    return (dim_customer.where(F.col("has_orders"))
            .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("country", "rank", "customer_key", "customer_name", "total_revenue_usd", "total_orders",
                    "rfm_segment"))


def customer_geography(customers: DataFrame) -> DataFrame:
    """Customers per country and city."""
    return customers.groupBy("country", "city").agg(F.count(F.lit(1)).alias("customers"))


def product_league(dim_product: DataFrame) -> DataFrame:
    """Every product with revenue, realized margin and rank within its category."""
    w = Window.partitionBy("category").orderBy(F.desc("total_revenue_usd"))
    return dim_product.select(
        "product_key", "category", "total_revenue_usd",
        F.try_divide(F.col("total_profit_usd").cast(DEC), F.nullif(F.col("total_revenue_usd").cast(DEC), F.lit(0)))
        .cast("double").alias("realized_margin_ratio"),
        F.rank().over(w).cast("int").alias("category_rank"))


def abc_mix(dim_product: DataFrame) -> DataFrame:
    """Products, revenue and revenue share per ABC class."""
    g = dim_product.groupBy("abc_class").agg(F.count(F.lit(1)).alias("products"),
                                             _rev("total_revenue_usd").alias("_r"))
    share = _ratio("_r", F.sum("_r").over(Window.partitionBy(F.lit(1))))
    return g.select("abc_class", "products", F.round("_r", 2).cast("double").alias("revenue"),
                    share.alias("revenue_share"))


def store_kpis(dim_store: DataFrame) -> DataFrame:
    """Per country and store type: stores, revenue, revenue per m² and mean age."""
    return dim_store.groupBy("country", "store_type").agg(
        F.count(F.lit(1)).alias("stores"), _rev("total_revenue_usd").cast("double").alias("revenue"),
        F.avg("revenue_per_sqm").alias("avg_revenue_per_sqm"),
        F.avg("store_age_years").cast("double").alias("avg_store_age_years"))


def fx_impact(fact: DataFrame) -> DataFrame:
    """Per currency and year: revenue before and after conversion and share of the year."""
    listed = F.round(F.col("quantity") * F.col("unit_price_usd").cast(X.MONEY), 2)
    g = fact.groupBy("currency_code", "order_year").agg(F.sum(listed).alias("_l"), _rev().alias("_r"))
    year_total = F.sum("_r").over(Window.partitionBy("order_year"))
    return g.select("currency_code", "order_year", F.col("_l").cast("double").alias("list_revenue"),
                    F.col("_r").cast("double").alias("revenue_usd"),
                    (F.col("_r") - F.col("_l")).cast("double").alias("fx_difference"),
                    _ratio("_r", year_total).alias("year_share"))


def fx_gaps(lines: DataFrame) -> DataFrame:
    """(day, currency) pairs sold without a rate, with the lines and revenue affected."""
    return (lines.where(F.col("fx_rate_missing_flag"))
            .groupBy("order_date", "currency_code")
            .agg(F.count(F.lit(1)).alias("lines"), X.money_sum("revenue_usd").alias("revenue_usd")))


def running_revenue(fact: DataFrame, year: int | None = None, channel: str | None = None,
                    dim: str = "category") -> DataFrame:
    """Running monthly revenue per ``dim``; the year slicer applies after the running sum."""
    f = fact if channel is None else fact.where(F.col("channel") == channel)
    m = _monthly(f, dim)
    w = Window.partitionBy(dim).orderBy("month_start").rowsBetween(Window.unboundedPreceding, 0)
    out = m.select("month_start", dim, F.col("_r").cast("double").alias("revenue"),
                   F.sum("_r").over(w).cast("double").alias("running_revenue"))
    if year is not None:
        out = out.where((F.col("month_start") >= F.make_date(F.lit(year), F.lit(1), F.lit(1)))
                        & (F.col("month_start") < F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))))
    return out


def dashboard_matrices(fact: DataFrame, year: int | None = None, country: str | None = None) -> DataFrame:
    """Monthly revenue by category, store and store country, one row per cell.

    The fact is summed once to month, category and store; the three matrices
    come from that small result. Lines without an order month are left out.
    """
    kept = fact.where("order_month IS NOT NULL")
    if year is not None:
        kept = kept.where(F.col("order_year") == year)
    if country is not None:
        kept = kept.where(F.col("store_country") == country)
    sums = kept.groupBy("order_month", "category", "store_key", "store_country").agg(_rev().alias("revenue"))
    month = F.date_format("order_month", "yyyy-MM")
    shapes = {"month_category": (month, F.col("category")), "store_month": (F.col("store_key").cast("string"), month),
              "country_month": (F.col("store_country"), month)}
    cells = F.explode(F.array(*[F.struct(F.lit(name).alias("matrix"), row.alias("row_item"), column.alias("column_item"))
                                for name, (row, column) in shapes.items()])).alias("cell")
    return sums.select(cells, "revenue").groupBy("cell").agg(F.round(F.sum("revenue"), 2).cast("double").alias("revenue")).select(
        "cell.*", "revenue")


def dashboard_cube(fact: DataFrame) -> DataFrame:
    """The core measures for every setting of the slicers year, store country and category.

    A slicer that is not filtered has its ``all_`` flag set. Sums roll up from
    one small aggregate; orders and customers are counted exactly, each from
    its own distinct keys. All rows of a key lie in one partition, so its
    copies for the eight kinds of setting are reduced where they arise.
    """
    slicers = {"order_year": "all_years", "store_country": "all_countries", "category": "all_categories"}
    flags = [F.grouping(c).cast("boolean").alias(flag) for c, flag in slicers.items()]
    settings = F.array(*[F.struct(*[F.when(F.lit(not free), F.col(c)).alias(c) for c, free in zip(slicers, unfiltered)],
                                  *[F.lit(free).alias(flag) for flag, free in zip(slicers.values(), unfiltered)])
                         for unfiltered in product([True, False], repeat=len(slicers))])
    sums = fact.groupBy(*slicers).agg(_rev().alias("r"), _rev("profit_usd").alias("p"), F.sum("quantity").alias("u"))
    parts = [sums.cube(*slicers).agg(*flags, F.sum("r").alias("r"), F.sum("p").alias("p"), F.sum("u").alias("units"))]
    for name, key in {"orders": "order_number", "customers": "customer_key"}.items():
        own = fact.select(*slicers, key).distinct().repartition(key).select(key, F.explode(settings).alias("s")).select(key, "s.*").distinct()
        parts.append(own.groupBy(*slicers, *slicers.values()).agg(F.count(key).alias(name)))
    cells = parts[0].unionByName(parts[1], True).unionByName(parts[2], True).groupBy(*slicers, *slicers.values()).agg(
        *[F.max(c).alias(c) for c in ("r", "p", "units", "orders", "customers")])
    revenue, profit = F.col("r").cast("double"), F.col("p").cast("double")
    return cells.select(
        *slicers, *slicers.values(), revenue.alias("revenue"), profit.alias("gross_profit"),
        F.try_divide(profit, revenue).alias("gross_margin_ratio"), "orders", "units", "customers",
        F.try_divide(revenue, F.col("orders")).alias("avg_order_value"),
        F.try_divide(revenue, F.col("customers")).alias("revenue_per_customer"))
