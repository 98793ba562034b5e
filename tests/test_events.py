"""Effects of events planted in series that the tests make up."""

import datetime as dt
import math

import pytest

from emporia.operators.events import event_effects

MONTHS = [dt.date(2016 + i // 12, i % 12 + 1, 1) for i in range(60)]
LOCKDOWN, RECOVERY = MONTHS[50:56], MONTHS[56:60]


def revenue(i):
    return (1000 + 8 * i) * (1 + 0.2 * math.sin(2 * math.pi * i / 12))


def effects(spark, factors, reverse=False, parts=1):
    rows = [("total", name, d, revenue(i) * (a if d in LOCKDOWN else b if d in RECOVERY else 1))
            for name, (a, b) in factors.items() for i, d in enumerate(MONTHS)]
    rows += [("total", "late", d, 5.0) for d in MONTHS[49:]] + [("total", "early", d, 5.0) for d in MONTHS[:20]]
    events = [("lockdown", d) for d in LOCKDOWN] + [("recovery", d) for d in RECOVERY] + [("lockdown", LOCKDOWN[0]), (None, MONTHS[3])]
    series = spark.createDataFrame(rows, "level string, dimension string, ds date, y double").repartition(parts)
    found = event_effects(series, spark.createDataFrame(events[::-1] if reverse else events, "event string, month date"))
    return {(r.dimension, r.event): r for r in found.collect()}


def test_two_planted_events_are_both_recovered(spark):
    got = effects(spark, {"a": (0.6, 1.25), "b": (0.3, 1.25), "none": (1, 1)})
    assert set(got) == {(d, e) for d in ("a", "b", "none") for e in ("lockdown", "recovery")}  # too few months outside, or none inside
    for name, event, want in (("a", "lockdown", -0.4), ("a", "recovery", 0.25), ("b", "lockdown", -0.7), ("none", "lockdown", 0)):
        assert got[name, event].effect == pytest.approx(want, abs=0.08), (name, event, got[name, event])
    assert got["a", "recovery"].effect == pytest.approx(got["b", "recovery"].effect, abs=1e-9)
    r = got["a", "lockdown"]
    assert r.event_months == 6 and r.actual_revenue == round(sum(revenue(i) * 0.6 for i in range(50, 56)), 2)
    assert r.effect == r.actual_revenue / r.expected_revenue - 1
    assert effects(spark, {"a": (0.6, 1.25), "b": (0.3, 1.25), "none": (1, 1)}, reverse=True, parts=5) == got
