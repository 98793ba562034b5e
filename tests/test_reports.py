"""Reports on small hand-built rows with results worked out by hand."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.operators import analysis, listprice, measures
from emporia.operators.forecast import _fourier
from emporia.plans import marts
from emporia.sources import csv


def test_undated_sales_are_never_the_month_before(spark, monkeypatch):
    rows = [(None, 50), (dt.date(2020, 1, 1), 100), (dt.date(2020, 3, 1), 150)]
    k = spark.createDataFrame(rows, "month_start date, r int").select(
        F.year("month_start").alias("year"), F.month("month_start").alias("month_num"), "month_start",
        *[F.lit("x").alias(c) for c in ("store_country", "category", "channel")],
        F.col("r").cast("decimal(18,2)").alias("_rev"),
        *[F.lit(0).alias(c) for c in marts.EXEC_COLUMNS[6:14]])
    monkeypatch.setattr(marts, "monthly_kpis", lambda fact: k)
    got = {r.month_start: r.prior_month_revenue_usd for r in marts.executive_summary(None).collect()}
    assert got == {None: 150.0, dt.date(2020, 1, 1): None, dt.date(2020, 3, 1): 100.0}


def test_unrounded_figures_keep_all_places(spark):
    lp = spark.createDataFrame([(2020, 1, "1234567.89"), (2021, 1, "7000000.00")], "year int, month int, r string").withColumn(
        "_rev", F.col("r").cast("decimal(38,6)"))
    assert listprice.seasonality_pivot(lp).first().m01 == pytest.approx(1.23456789, abs=1e-12)
    assert listprice.annual_growth(lp).collect()[1].growth_pct == pytest.approx((7e6 - 1234567.89) * 100 / 1234567.89, rel=1e-14)
    customers = spark.createDataFrame([("A", True, 10.0, 1, 1), ("A", True, 10.0, 1, 2), ("A", True, 11.0, 2, 2)],
                                      "country string, has_orders boolean, total_revenue_usd double, days_since_last_order int, "
                                      "total_orders int")
    assert measures.customer_kpis(customers).first().avg_recency_days == pytest.approx(4 / 3, rel=1e-14)


def test_delimiter_is_the_one_of_the_whole_file(spark, tmp_path):
    # made-up rows whose first lines hold more commas than semicolons
    (tmp_path / "x.csv").write_text("a;b\n" + "1,2,3,4;x\n" * 30 + "1;2\n;;;;;;\n" * 300)
    assert csv.detect_delimiter(spark, str(tmp_path), "UTF-8") == ";"


def test_seasonal_effect_is_read_on_the_day_that_was_fitted(spark):
    from emporia.operators import forecast

    model = next(v for v in vars(forecast).values() if isinstance(v, type) and hasattr(v, "seasonal_effect"))
    fitted = object.__new__(model)
    fitted.t0, fitted.order = dt.date(2019, 1, 1), 3
    fitted.beta_s = np.arange(6) / 10
    april = (dt.date(2020, 4, 1) - fitted.t0).days
    assert fitted.seasonal_effect(2020)[3] == pytest.approx((_fourier(np.array([april * 1.0]), 3) @ fitted.beta_s)[0])


def test_ratios_keep_all_places_and_means_round_once(spark):
    day = dt.date(2020, 1, 1)
    rows = [(2020, "A", "a", "X", day, 1.0, 1.0, 1, 1), (2020, "B", "b", "X", dt.date(2021, 1, 1), 2.0, 1.0, 2, 2),
            (2020, "A", "a", "X", dt.date(2021, 1, 1), 4.0, 1.0, 3, 3), (2020, "C", "c", "X", dt.date(2020, 12, 1), 3.0, 1.0, 3, 3)]
    fact = spark.createDataFrame(rows, "order_year int, category string, subcategory string, store_country string, order_month date, "
                                       "revenue_usd double, profit_usd double, order_number int, customer_key int").withColumn("quantity", F.lit(1))
    assert {r.gross_margin_ratio for r in measures.core_measures(fact).collect()} == {2 / 5, 1 / 2, 1 / 3}
    assert {r.share for r in measures.category_tree_share(fact).collect()} == {1.0, 0.5, 0.2, 0.3}
    assert {r.yoy_growth_ratio for r in measures.calendar_yoy(fact).collect()} == {0.0, 3.0}
    growth = {r.month_start: r.mom_growth_ratio for r in measures.calendar_mom(fact.withColumn("revenue_usd", F.col("revenue_usd") + 4)).collect()}
    assert growth[dt.date(2021, 1, 1)] == pytest.approx((14 - 7) / 7, rel=1e-15)
    products = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "abc_class string, total_revenue_usd double")
    assert {r.revenue_share for r in measures.abc_mix(products).collect()} == {1 / 3, 2 / 3}
    # 202 / 201 orders are 1.004975: cut to 4 places first, they would become 1.01
    orders = spark.range(201).select(F.when(F.col("id") == 0, 2).otherwise(1).alias("total_orders"), F.lit("S").alias("rfm_segment"),
                                     F.lit(True).alias("has_orders"), F.lit(1.0).alias("total_revenue_usd"), F.lit(1).alias("days_since_last_order"))
    assert analysis.rfm_summary(orders).first().avg_orders == 1.0
