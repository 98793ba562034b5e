"""What known events cost or brought, each with an effect of its own.

A series' trend and season are fitted on the months outside all events. What
they give for an event's months is the revenue to expect without it, so one
event can't hide in the trend nor change the effect of another.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.operators import forecast
from emporia.operators.joins import bounded_broadcast
from emporia.session import ship_by_value

EFFECTS = ("level string, dimension string, event string, event_months int, actual_revenue double, expected_revenue double, effect double")


def _measure(months: pd.DataFrame) -> pd.DataFrame:
    """The effects of all events on one series (ds, y, events)."""
    months = months.sort_values("ds", ignore_index=True)
    outside = months["events"].map(len) == 0
    rows = []
    if outside.sum() >= 2 and not outside.all():
        usual = months[outside]
        model = forecast.SeriesFit(list(usual["ds"]), usual["y"].to_numpy(float), None)
        hit = months[~outside].reset_index(drop=True)
        expected = model.predict(list(hit["ds"]))
        for event in sorted({e for own in hit["events"] for e in own}):
            own = np.array([event in x for x in hit["events"]])
            actual, usually = round(float(hit["y"][own].sum()), 2), float(expected[own].sum())
            rows.append((*months.loc[0, ["level", "dimension"]], event, int(own.sum()), actual, usually,
                         actual / usually - 1 if usually > 0 else None))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in EFFECTS.split(", ")])


def event_effects(series: DataFrame, events: DataFrame) -> DataFrame:
    """The effect of each of the ``events`` (event, month) on every monthly revenue series (level, dimension, ds, y).

    ``effect`` is the actual revenue of the event's months over the expected
    one, less 1, and null where nothing was to be expected. A series without a
    month in an event has no row for it; one with fewer than two months outside
    all events has no rows. A month may belong to several events.
    """
    ship_by_value(forecast, sys.modules[__name__])
    by_month = events.where("event is not null").groupBy(F.trunc("month", "month").alias("ds")).agg(F.collect_set("event").alias("events"))
    known = series.join(bounded_broadcast(by_month, 100_000), "ds", "left")
    known = known.withColumn("events", F.coalesce("events", F.array().cast("array<string>")))
    return known.groupBy(*forecast.SERIES_KEYS).applyInPandas(_measure, EFFECTS)
