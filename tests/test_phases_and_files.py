"""Bends planted in series that the tests make up, and the report on stored files."""

import datetime as dt
import math
import os

import numpy as np
import pytest

from emporia.operators.phases import growth_phases
from emporia.sources.raw import load_report

MONTHS = [dt.date(2016 + i // 12, i % 12 + 1, 1) for i in range(60)]


def series(changes: dict[int, float], seed: int) -> list[float]:
    """Revenue that grows by 20 a month, and by the given amounts more from these months on, with season and noise."""
    noise = np.random.default_rng(seed).normal(0, 20, 60).tolist()
    return [(1000 + 20 * i + sum(c * max(0, i - m) for m, c in changes.items())) * (1 + 0.2 * math.sin(math.pi * i / 6)) + noise[i]
            for i in range(60)]


def test_planted_bends_are_found_and_no_others(spark):
    planted = {"steady": {}, "turned": {30: -55.0}, "dip": {20: -60.0, 40: 70.0}}
    rows = [("total", name, d, y) for k, (name, changes) in enumerate(planted.items()) for d, y in zip(MONTHS, series(changes, k + 1))]
    rows += [("total", "one", MONTHS[0], 5.0), ("total", "two", MONTHS[0], 5.0), ("total", "two", MONTHS[3], 11.0),
             ("total", "zero", MONTHS[0], 0.0), ("total", "zero", MONTHS[1], 0.0), ("total", "two", MONTHS[1], None)]
    df = spark.createDataFrame(rows, "level string, dimension string, ds date, y double")
    found = growth_phases(df).orderBy("dimension", "phase").collect()
    for name, changes in planted.items():
        own = [r for r in found if r.dimension == name]
        starts = [MONTHS.index(r.first_month) for r in own]
        assert starts == pytest.approx([0, *changes], abs=1)
        slopes = [20 + sum(list(changes.values())[:k]) for k in range(len(own))]
        assert [r.monthly_change for r in own] == pytest.approx(slopes, abs=3)
        assert [r.last_month for r in own] == [*[r.first_month for r in own[1:]], MONTHS[-1]]
    assert [(r.dimension, r.phase) for r in found if r.dimension not in planted] == [("two", 1), ("zero", 1)]
    assert sorted(growth_phases(df.repartition(5)).collect()) == sorted(found)


def test_every_stored_file_is_reported(spark, tmp_path):
    root = str(tmp_path)
    rates = spark.createDataFrame([("1/1/2020", "EUR", "0.9"), ("1/2/2020", "EUR", "0.9"), ("1/3/2020", "EUR", None)],
                                  "Date string, Currency string, Exchange string")
    rates.coalesce(1).write.parquet(f"{root}/exchange_rates.parquet")
    rates.limit(0).coalesce(1).write.mode("append").parquet(f"{root}/exchange_rates.parquet")
    got = load_report(spark, root).collect()
    stored = {f: os.path.getsize(f"{root}/exchange_rates.parquet/{f}") for f in os.listdir(f"{root}/exchange_rates.parquet")
              if f.endswith(".parquet")}
    assert {r.file_name: r.file_bytes for r in got} == stored and len(got) == 2
    assert sorted(r.row_count for r in got) == [0, 3] and {r.table_name for r in got} == {"exchange_rates"}
    assert load_report(spark, f"{root}/none").count() == 0
