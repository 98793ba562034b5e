"""Laws of the forecast and anomaly models on series the tests build."""

import datetime as dt
import math
import time

import numpy as np
from emporia.operators import forecast as FC


def _months(n, start=dt.date(2015, 1, 1)):
    out, y, m = [], start.year, start.month
    for _ in range(n):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def test_forecast_continues_trend_and_keeps_bounds(spark):
    ds = _months(60)
    ys = [(1000 + 20 * i) * (1 + 0.2 * math.sin(2 * math.pi * d.month / 12)) for i, d in enumerate(ds)]
    rows = [("total", "total", d, y) for d, y in zip(ds, ys) if d != ds[17]]
    rows += [("total", "one", ds[0], 5.0)]
    series = spark.createDataFrame(rows, "level string, dimension string, ds date, y double")
    out = FC.forecast_revenue(series).collect()
    assert {r.dimension for r in out} == {"total"}
    assert all(r.lower_bound <= r.predicted_revenue <= r.upper_bound for r in out)
    assert all(math.isfinite(v) for r in out for v in (r.lower_bound, r.predicted_revenue, r.upper_bound))
    fut = sorted((r for r in out if r.is_forecast), key=lambda r: r.date)
    assert len(fut) == 6 and fut[0].date == dt.date(2020, 1, 1)
    assert np.mean([r.predicted_revenue for r in fut]) > np.mean(ys[-12:]) * 0.95
    prof = FC.seasonal_profile(series).collect()
    assert len(prof) == 12


def test_forecast_accuracy_is_exact_for_given_fits(spark):
    series = spark.createDataFrame([("t", "t", dt.date(2020, 1, 1), 100.0), ("t", "t", dt.date(2020, 2, 1), 0.0)],
                                   "level string, dimension string, ds date, y double")
    fc = spark.createDataFrame([("t", "t", dt.date(2020, 1, 1), False, 90.0), ("t", "t", dt.date(2020, 2, 1), False, 5.0),
                                ("t", "t", dt.date(2020, 3, 1), True, 5.0)],
                               "level string, dimension string, date date, is_forecast boolean, predicted_revenue double")
    r = FC.forecast_accuracy(series, fc).collect()[0]
    assert (r.n_points, r.mae, r.mape) == (2, 7.5, 10.0)
