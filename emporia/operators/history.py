"""How reported figures and customers' standing changed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.functions import exprs as X
from emporia.plans import marts as M
from emporia.plans.lines import sales_lines
from emporia.plans.staging import LINE_FIELDS, LINE_KEYS, NEWEST_BY, latest_copy, typed_lines
from emporia.session import materialize


def revenue_restatements(raw: DataFrame, products: DataFrame, rates: DataFrame) -> DataFrame:
    """Each order month's revenue and lines whenever they changed from one month's report to the next.

    A report on the first of a month knows the copies of the ``raw`` sales
    lines loaded before that day. A line's copy counts from the report that
    first knows it to the one that knows a newer copy. So every copy is priced
    once and adds its revenue at one report and takes it away at another; no
    report is built anew.
    """
    known = F.add_months(F.trunc("loaded_at", "month"), 1)
    named = raw.where(" AND ".join(f"{k} IS NOT NULL" for k in LINE_KEYS)).withColumn("known", known)
    copies = latest_copy(named, [*LINE_KEYS, "known"], NEWEST_BY, LINE_FIELDS)
    until = F.lead("known").over(Window.partitionBy(*LINE_KEYS).orderBy("known"))
    copies = copies.withColumn("until", until)
    # pricing hands a line's key on unchanged, so the key carries both reports
    span = F.concat_ws(",", F.col("known").cast("string"), F.col("until").cast("string"))
    lines = typed_lines(copies, span)
    priced = sales_lines(lines, products, rates, keep_exact=True)
    start, end = (F.split_part("sale_key", F.lit(","), F.lit(i)).try_cast("date") for i in (1, 2))
    steps = F.array(F.struct(start.alias("report_date"), F.col("_rev").alias("rev"), F.lit(1).alias("n")),
                    F.struct(end.alias("report_date"), (-F.col("_rev")).alias("rev"), F.lit(-1).alias("n")))
    moves = (priced.where("order_month IS NOT NULL").select("order_month", F.explode(steps).alias("s")).where("s.report_date IS NOT NULL")
             .groupBy("order_month", "s.report_date").agg(F.sum("s.rev").alias("rev"), F.sum("s.n").alias("n")).where("rev <> 0 OR n <> 0"))
    so_far = Window.partitionBy("order_month").orderBy("report_date").rowsBetween(Window.unboundedPreceding, 0)
    revenue, lines = F.sum("rev").over(so_far), F.sum("n").over(so_far)
    return moves.select("order_month", "report_date", revenue.cast("double").alias("revenue"), lines.alias("lines"),
                        (revenue - F.col("rev")).cast("double").alias("previous_revenue"), (lines - F.col("n")).alias("previous_lines"))


def segment_migration(customers: DataFrame, lines: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Customers by their segment at one of the ``dates`` and at the next, and what they spent in between.

    Each date scores all customers anew from the lines ordered up to it, with
    5 as the best score. Customers without such a line are in ``No Orders``.
    """
    standing = None
    for i, date in enumerate(dates):
        scored = M.dim_customer(customers, lines.where(F.col("order_date") <= date), date, best_high=True)
        segment = F.when(F.col("has_orders"), F.col("rfm_segment")).otherwise("No Orders")
        own = scored.select("customer_key", F.lit(i).alias("at"), segment.alias("from_segment"))
        standing = own if standing is None else standing.unionByName(own)
    standing = materialize(standing)
    later = standing.select("customer_key", (F.col("at") - 1).alias("at"), F.col("from_segment").alias("to_segment"))
    passed = sum((F.col("order_date") > d).cast("int") for d in dates)  # how many of the dates lie before an order
    spent = lines.where((F.col("order_date") > dates[0]) & (F.col("order_date") <= dates[-1])).groupBy(
        "customer_key", (passed - 1).alias("at")).agg(F.sum("_rev").alias("rev"))
    moved = standing.join(later, ["customer_key", "at"]).join(spent, ["customer_key", "at"], "left").groupBy("at", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("rev").alias("rev"))
    day = F.array(*[F.lit(d) for d in dates])
    everyone = F.sum("customers").over(Window.partitionBy("at", "from_segment"))
    return moved.select(F.get(day, F.col("at")).alias("from_date"), F.get(day, F.col("at") + 1).alias("to_date"), "from_segment", "to_segment",
                        "customers", (F.col("customers") / everyone).alias("share"),
                        F.coalesce(F.round("rev", 2).cast("double"), F.lit(0.0)).alias("revenue"))


def weekly_briefing(fact: DataFrame, wins: int = 3, concerns: int = 2, most_letters: int = 35) -> DataFrame:
    """Five key metrics of every week with sales, and what rose and fell most against the week before.

    Weeks start on Monday. A week without sales has no rows but counts as zero
    for the week after it.
    """
    week = F.to_date(F.date_trunc("week", "order_date"))
    dated = fact.where("order_date IS NOT NULL").withColumn("week_start", week).withColumn("_rev", F.col("revenue_usd").cast(X.CENTS))
    totals = materialize(dated.groupBy("week_start").agg(
        F.sum("_rev").alias("revenue"), F.sum(F.col("profit_usd").cast(X.CENTS)).alias("profit"),
        F.countDistinct("order_number").alias("orders"), F.countDistinct("customer_key").alias("customers")))
    names = ["revenue", "profit", "orders", "customers", "avg_order_value"]
    values = [*[F.col(c).cast("double") for c in names[:4]], F.col("revenue").cast("double") / F.col("orders")]
    own = totals.select("week_start", F.posexplode(F.array(*values)).alias("at", "value"))
    before = own.select(F.date_add("week_start", 7).alias("week_start"), "at", F.col("value").alias("previous"))
    metrics = own.join(before, ["week_start", "at"], "left").select(
        "week_start", F.lit("metric").alias("section"), (F.col("at") + 1).alias("rank"),
        F.get(F.array(*[F.lit(n) for n in names]), F.col("at")).alias("item"), "value", F.coalesce("previous", F.lit(0.0)).alias("previous"))

    # one row per week and combination feeds all three lists
    cells = materialize(dated.groupBy("week_start", "category", "store_country", "product_key").agg(
        F.sum("_rev").alias("rev"), F.min("product_name").alias("name")))
    out = metrics
    short = F.when(F.length("name") > most_letters, F.concat(F.left("name", F.lit(most_letters)), F.lit("..."))).otherwise(F.col("name"))
    for kind, column in (("category", "category"), ("country", "store_country"), ("product", "product_key")):
        per = cells.groupBy("week_start", F.col(column).alias("key")).agg(F.sum("rev").alias("rev"), F.min("name").alias("name"))
        zero = F.lit(0).cast(per.schema["rev"].dataType)
        both = per.select("week_start", "key", "name", "rev", zero.alias("old")).unionByName(
            per.select(F.date_add("week_start", 7).alias("week_start"), "key", "name", zero.alias("rev"), F.col("rev").alias("old")))
        moved = (both.groupBy("week_start", "key").agg(F.sum("rev").alias("rev"), F.sum("old").alias("old"), F.min("name").alias("name"))
                 .join(totals.select("week_start"), "week_start", "left_semi").withColumn("rise", F.col("rev") - F.col("old")))
        item = short if kind == "product" else F.col("key")
        for section, most, rise in ((f"{kind}_win", wins, F.col("rise")), (f"{kind}_concern", concerns, -F.col("rise"))):
            place = F.row_number().over(Window.partitionBy("week_start").orderBy(rise.desc(), F.asc_nulls_last("key")))
            out = out.unionByName(moved.where(rise > 0).withColumn("rank", place).where(F.col("rank") <= most).select(
                "week_start", F.lit(section).alias("section"), "rank", item.alias("item"), F.col("rev").cast("double").alias("value"),
                F.col("old").cast("double").alias("previous")))
    return out
