"""The anomaly model that a level's series share, on series the tests make up."""

import datetime as dt

import numpy as np

from emporia.operators import shared_anomaly

PANEL = "level string, dimension string, period date, revenue double, order_count long, total_units long, avg_margin double"


def series(name, months, scale, r, spike=None, level="product"):
    for i in range(months):
        n = 50 if i == spike else 1
        size = scale * (1 if spike is not None else float(r.lognormal(0, 0.5)))
        yield level, name, dt.date(2019 + i // 12, i % 12 + 1, 1), size * n, max(1, int(size / 3)) * n, max(1, int(size / 2)) * n, float(r.normal(50, 3))


def test_short_series_are_scored_and_their_spikes_found(spark):
    r = np.random.default_rng(1)
    rows = [row for i in range(60) for row in series(f"p{i}", int(r.integers(1, 40)), float(10 ** r.integers(1, 6)), r)]
    rows += [*series("tiny", 6, 3.0, r, 2), *series("short", 8, 200.0, r, 7), *series("few", 9, 10.0, r, level="store")]
    panel = spark.createDataFrame(rows, PANEL)
    got = {x[:3]: x for x in shared_anomaly.shared_anomaly_model(panel).collect()}
    assert len(got) == len(rows)
    own = [x for x in got.values() if x.level == "product"]
    assert sum(x.is_anomaly for x in own) <= 0.05 * len(own) + 1
    assert all(-1 < x.anomaly_raw < 0 for x in own)
    assert got["product", "tiny", dt.date(2019, 3, 1)].is_anomaly and got["product", "short", dt.date(2019, 8, 1)].is_anomaly
    assert got["product", "tiny", dt.date(2019, 3, 1)].series_months == 6
    assert all(x.anomaly_raw is None and not x.is_anomaly and x.severity == "Normal" for x in got.values() if x.level == "store")
    again = shared_anomaly.shared_anomaly_model(panel.repartition(7)).collect()
    assert sorted(map(str, again)) == sorted(map(str, got.values()))


def test_no_series_give_no_rows(spark):
    assert shared_anomaly.shared_anomaly_model(spark.createDataFrame([], PANEL)).collect() == []
