"""The stored fact kept current, quarantined rows and the forecast test, on given tables and made-up changes."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F
from emporia.operators import forecast


def rows_of(df):
    return sorted(map(str, df.collect()))


def test_later_months_change_no_forecast(spark):
    months = [dt.date(2018 + m // 12, m % 12 + 1, 1) for m in range(30)]
    series = spark.createDataFrame([("total", "total", d, 100.0 + 5 * i) for i, d in enumerate(months)],
                                   "level string, dimension string, ds date, y double")
    cut = dt.date(2020, 1, 1)
    changed = series.withColumn("y", F.when(F.col("ds") >= cut, 1.0).otherwise(F.col("y")))
    first, second = [{r.month_start: r for r in forecast.forecast_backtest(s, [cut]).collect()} for s in (series, changed)]
    assert sorted(first) == months[24:30]
    for d, r in first.items():
        assert (r.predicted_revenue, r.lower_bound) == (second[d].predicted_revenue, second[d].lower_bound)
        assert r.lower_bound <= r.predicted_revenue <= r.upper_bound
        assert r.naive_revenue == r.actual_revenue - 60 and r.predicted_revenue == pytest.approx(r.actual_revenue, rel=0.1)
