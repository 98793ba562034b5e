"""Business KPIs over the marts: the report inputs and fixed questions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import exprs as X


def revenue_by_category(lines: DataFrame) -> DataFrame:
    """Revenue, profit, mean line margin, orders and units per category."""
    return (lines.groupBy("category").agg(
        X.money_sum("revenue_usd").alias("revenue"),
        X.money_sum("profit_usd").alias("profit"),
        X.exact_avg("margin_pct").alias("avg_margin"),
        F.countDistinct("order_number").alias("orders"),
        F.sum("quantity").cast("long").alias("units"))
        .orderBy(F.desc("revenue"), F.asc("category")))


def overall_kpis(fact: DataFrame) -> DataFrame:
    """One row of headline KPIs over the whole fact."""
    g = fact.agg(
        F.countDistinct("order_number").alias("total_orders"),
        F.sum(F.col("revenue_usd").cast(X.CENTS)).alias("_rev"),
        X.money_sum("profit_usd").alias("total_profit"),
        X.exact_avg("margin_pct").alias("avg_margin_pct"),
        F.sum("quantity").cast("long").alias("total_units"),
        F.countDistinct("customer_key").alias("unique_customers"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"))
    return g.select(
        "total_orders",
        F.round("_rev", 2).cast("double").alias("total_revenue"),
        "total_profit", "avg_margin_pct", "total_units", "unique_customers",
        F.round(F.try_divide(F.col("_rev"), F.col("total_orders").cast("decimal(20,0)")), 2)
        .cast("double").alias("avg_order_value"),
        "first_order_date", "last_order_date")


def revenue_by_year(fact: DataFrame) -> DataFrame:
    """Revenue, orders and customers per order year."""
    return fact.groupBy(F.col("order_year").alias("year")).agg(
        X.money_sum("revenue_usd").alias("revenue"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers")).orderBy("year")


def revenue_by_country(fact: DataFrame) -> DataFrame:
    """Revenue, orders, customers and mean line margin per store country."""
    return fact.groupBy(F.col("store_country").alias("country")).agg(
        X.money_sum("revenue_usd").alias("revenue"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
        X.exact_avg("margin_pct").alias("avg_margin")).orderBy(F.desc("revenue"), "country")


def channel_split(lines: DataFrame) -> DataFrame:
    """Revenue, orders and average order value per channel."""
    g = lines.groupBy("channel").agg(
        F.sum(F.col("revenue_usd").cast(X.CENTS)).alias("_rev"),
        F.countDistinct("order_number").alias("orders"))
    return g.select(
        "channel", F.round("_rev", 2).cast("double").alias("revenue"), "orders",
        F.round(F.col("_rev") / F.col("orders").cast("decimal(20,0)"), 2).cast("double").alias("avg_order_value"),
    ).orderBy(F.desc("revenue"))


def rfm_summary(dim_customer: DataFrame) -> DataFrame:
    """Customers with orders per RFM segment: count, mean value, orders, recency."""
    return (dim_customer.where(F.col("has_orders") & F.col("rfm_segment").isNotNull())
            .groupBy("rfm_segment").agg(
                F.count(F.lit(1)).alias("customer_count"),
                X.exact_avg("total_revenue_usd").alias("avg_clv"),
                X.exact_avg("total_orders").alias("avg_orders"),
                X.exact_avg("days_since_last_order", 0).alias("avg_recency_days"))
            .orderBy(F.desc("customer_count"), "rfm_segment"))


def yoy_summary(executive_summary: DataFrame) -> DataFrame:
    """Per year, over cells with a growth value: revenue and unweighted mean growth."""
    return (executive_summary.where(F.col("yoy_growth_pct").isNotNull())
            .groupBy("year").agg(
                X.money_sum("revenue_usd").alias("revenue"),
                X.exact_avg("yoy_growth_pct").alias("avg_yoy_growth"))
            .orderBy("year"))


def top_products(dim_product: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` best sellers by revenue, with category, units, list margin, class."""
    w = Window.orderBy(F.desc("total_revenue_usd"), F.asc("product_key"))
    return (dim_product.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("rank", "product_key", "product_name", "category",
                    F.col("total_revenue_usd").alias("revenue"),
                    F.col("total_units_sold").alias("units"),
                    F.round("list_margin_pct", 2).alias("margin_pct"), "abc_class"))


def top_store_groups(dim_store: DataFrame, n: int = 8) -> DataFrame:
    """Top ``n`` (country, store type) groups by revenue; a NULL total ranks first."""
    g = dim_store.groupBy("country", "store_type").agg(
        F.count(F.lit(1)).alias("store_count"),
        X.money_sum("total_revenue_usd").alias("total_revenue"),
        X.exact_avg("revenue_per_sqm").alias("avg_rev_per_sqm"))
    return g.orderBy(F.desc_nulls_first("total_revenue"), "country", "store_type").limit(n)


def dimension_values(fact: DataFrame) -> DataFrame:
    """Sorted distinct filter options of category, store country and channel."""
    parts = [fact.select(F.lit(name).alias("dimension"), F.col(c).alias("value"))
             for name, c in (("category", "category"), ("store_country", "store_country"), ("channel", "channel"))]
    u = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("dimension").orderBy(F.col("value").cast("binary"))
    out = u.withColumn("position", F.row_number().over(w).cast("int"))
    total = fact.sparkSession.createDataFrame([("total", "total", 1)], "dimension string, value string, position int")
    return out.unionByName(total)


def _rows_to_long(df: DataFrame, section: str, item: F.Column, numeric: list[str], text: list[str]) -> DataFrame:
    """Unpivot one result into (section, item, metric, value, value_text) in one pass."""
    cells = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"),
                      F.lit(None).cast("string").alias("value_text")) for m in numeric]
    cells += [F.struct(F.lit(m).alias("metric"), F.lit(None).cast("double").alias("value"),
                       (F.date_format(m, "yyyy-MM-dd") if dict(df.dtypes)[m] == "date" else F.col(m).cast("string"))
                       .alias("value_text")) for m in text]
    return df.select(F.lit(section).alias("section"), item.alias("item"), F.explode(F.array(*cells)).alias("c")) \
             .select("section", "item", "c.metric", "c.value", "c.value_text")


def business_snapshot(fact: DataFrame, lines: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                      dim_store: DataFrame, summary: DataFrame) -> DataFrame:
    """The nine report inputs stacked into one long table."""
    def s(c: str) -> F.Column:
        return F.col(c).cast("string")

    parts = [
        _rows_to_long(overall_kpis(fact), "overall_kpis", F.lit(""),
                      ["total_orders", "total_revenue", "total_profit", "avg_margin_pct", "total_units",
                       "unique_customers", "avg_order_value"], ["first_order_date", "last_order_date"]),
        _rows_to_long(revenue_by_year(fact), "revenue_by_year", s("year"), ["revenue", "orders", "customers"], []),
        _rows_to_long(revenue_by_category(lines), "revenue_by_category", s("category"),
                      ["revenue", "profit", "avg_margin", "orders", "units"], []),
        _rows_to_long(revenue_by_country(fact), "revenue_by_country", s("country"),
                      ["revenue", "orders", "customers", "avg_margin"], []),
        _rows_to_long(channel_split(lines), "channel_split", s("channel"), ["revenue", "orders", "avg_order_value"], []),
        _rows_to_long(rfm_summary(dim_customer), "rfm_summary", s("rfm_segment"),
                      ["customer_count", "avg_clv", "avg_orders", "avg_recency_days"], []),
        _rows_to_long(top_products(dim_product), "top_products", s("rank"),
                      ["product_key", "revenue", "units", "margin_pct"], ["product_name", "category", "abc_class"]),
        _rows_to_long(top_store_groups(dim_store), "top_store_groups",
                      F.concat(s("country"), F.lit(" | "), s("store_type")),
                      ["store_count", "total_revenue", "avg_rev_per_sqm"], []),
        _rows_to_long(yoy_summary(summary), "yoy_summary", s("year"), ["revenue", "avg_yoy_growth"], []),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def business_questions(fact: DataFrame, dim_customer: DataFrame, dim_product: DataFrame,
                       dim_store: DataFrame, years: tuple[int, int] = (2019, 2020)) -> DataFrame:
    """The eight standard questions, each a fixed query, as (question, rank, label, value).

    Ties take the smallest label.
    """
    def ranked(df: DataFrame, q: int, label: F.Column, value: F.Column, top: int | None,
               order: list | None = None) -> DataFrame:
        base = df.select(label.cast("string").alias("label"), value.cast("double").alias("value"))
        w = Window.orderBy(*(order or [F.desc("value"), F.asc("label")]))
        out = base.withColumn("rank", F.row_number().over(w).cast("int"))
        if top:
            out = out.where(F.col("rank") <= top)
        return out.select(F.lit(q).alias("question"), "rank", "label", "value")

    rev = X.money_sum("revenue_usd")
    y0, y1 = years
    q1 = fact.agg(rev.alias("value")).select(F.lit(1).alias("question"), F.lit(1).alias("rank"),
                                             F.lit("").alias("label"), "value")
    q2 = ranked(fact.where(F.col("category").isNotNull()).groupBy("category").agg(rev.alias("v")),
                2, F.col("category"), F.col("v"), 1)
    q3 = ranked(fact.where(F.col("store_country").isNotNull()).groupBy("store_country")
                .agg(F.countDistinct("order_number").alias("v")), 3, F.col("store_country"), F.col("v"), 1)
    q4 = ranked(dim_product, 4, F.col("product_name"), F.col("total_revenue_usd"), 5)
    q5 = dim_customer.where(F.col("rfm_segment") == "Champions").agg(F.count(F.lit(1)).cast("double").alias("value")) \
        .select(F.lit(5).alias("question"), F.lit(1).alias("rank"), F.lit("Champions").alias("label"), "value")
    q6 = ranked(fact.where(F.col("order_year").isin(y0, y1)).groupBy("order_year").agg(rev.alias("v")),
                6, F.col("order_year"), F.col("v"), None, [F.asc("label")])
    q7 = ranked(dim_store.where(F.col("revenue_per_sqm").isNotNull()), 7, F.col("store_key"),
                F.col("revenue_per_sqm"), 1)
    q8 = ranked(fact.groupBy("channel").agg(rev.alias("v")), 8, F.col("channel"), F.col("v"), None)
    out = q1
    for q in (q2, q3, q4, q5, q6, q7, q8):
        out = out.unionByName(q)
    return out.select(F.col("question").cast("int"), F.col("rank").cast("int"), "label", "value")
