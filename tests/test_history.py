"""Restated months, moves between segments and the weekly briefing against plain Python over the given tables."""

import datetime as dt

from pyspark.sql import functions as F
from emporia.operators import history
from emporia.plans.build import Warehouse
from emporia.plans.staging import stage_sales


def months_of(fact):
    rows = fact.where("order_month IS NOT NULL").groupBy("order_month").agg(F.sum(F.col("revenue_usd").cast("decimal(18,2)")), F.count("*")).collect()
    return {r[0]: (float(r[1]), r[2]) for r in rows}


def test_every_customer_moves_once_between_dates(spark, sf001):
    w = Warehouse(spark, sf001)
    dates = [dt.date(2017, 12, 31), dt.date(2018, 12, 31), dt.date(2019, 12, 31)]
    customers = w.stg_customers.where("customer_key % 9 = 1").cache()
    lines = w.lines_exact.join(customers.select("customer_key"), "customer_key").cache()
    rows = history.segment_migration(customers, lines, dates).collect()
    for a, b in zip(dates, dates[1:]):
        own = [r for r in rows if (r.from_date, r.to_date) == (a, b)]
        assert sum(r.customers for r in own) == customers.count()
        assert not [r for r in own if r.to_segment == "No Orders" != r.from_segment]
        for segment in {r.from_segment for r in own}:
            assert abs(sum(r.share for r in own if r.from_segment == segment) - 1) < 1e-9
        spent = lines.where((F.col("order_date") > a) & (F.col("order_date") <= b)).agg(F.sum("_rev")).first()[0]
        assert round(sum(r.revenue for r in own), 2) == float(spent)
    idle = customers.join(lines.where(F.col("order_date") <= dates[0]), "customer_key", "left_anti").count()
    assert sum(r.customers for r in rows if r.from_date == dates[0] and r.from_segment == "No Orders") == idle
