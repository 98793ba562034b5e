"""Phases of steady growth or decline in monthly revenue series.

Any month may be a bend of the trend. A Laplace prior on the bends sets most of
them to zero; what it leaves is refitted without shrinkage, and bends that
don't pay for themselves by an information criterion go or merge. Spark
shuffles by series, and each task fits its own small series.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from emporia.operators import forecast
from emporia.session import ship_by_value

PHASE_SCHEMA = ("level string, dimension string, phase int, first_month date, last_month date, start_revenue double, "
                "end_revenue double, monthly_change double")
#: Bends keep this many months from the ends of a series and from each other.
LEAST_MONTHS = 3


def _hinges(t: np.ndarray, bends: list[float]) -> np.ndarray:
    return np.column_stack([np.ones_like(t), t, *[np.maximum(t - b, 0.0) for b in bends]])


def _misfit(t: np.ndarray, y: np.ndarray, bends: list[float]) -> tuple[float, np.ndarray]:
    """The information criterion of a trend with these bends, and its values. A bend costs three parameters."""
    x = _hinges(t, bends)
    line = x @ np.linalg.lstsq(x, y, rcond=None)[0]
    noise = max(float(np.mean((y - line) ** 2)), 1e-8 * max(float(np.mean(y ** 2)), 1e-12))
    return len(y) * np.log(noise) + 3 * len(bends) * np.log(len(y)), line


def _laplace_bends(t: np.ndarray, y: np.ndarray, turns: int = 200) -> list[float]:
    """Where the most probable trend under a Laplace prior bends.

    Each turn solves a ridge regression whose penalty on a bend is one over
    the bend's last size, which leads to the Laplace prior's optimum. The
    penalty is scaled to what noise alone would give the best of all bends.
    """
    places = t[LEAST_MONTHS:-LEAST_MONTHS]
    if not len(places):
        return []
    base = _hinges(t, [])
    x = np.column_stack([np.maximum(t - p, 0.0) for p in places])
    free = np.column_stack([x, y])
    free = free - base @ np.linalg.lstsq(base, free, rcond=None)[0]  # level and slope carry no penalty
    x, rest = free[:, :-1], free[:, -1]
    norms = np.sqrt((x ** 2).sum(axis=0))
    x = x / norms
    noise = np.median(np.abs(np.diff(y, 2))) / 0.6745 / np.sqrt(6)
    penalty = max(noise, 1e-6) * np.sqrt(2 * np.log(len(places) + 1))
    size = np.abs(x.T @ rest)
    for _ in range(turns):
        root = np.sqrt(size)
        scaled = x * root  # solved for bend / root, so a bend of size zero stays zero
        bend = root * np.linalg.solve(scaled.T @ scaled + penalty * np.eye(len(root)), scaled.T @ rest)
        size = np.abs(bend)
    return [float(p) for p, s in zip(places, size) if s > penalty / 100]


def find_bends(t: np.ndarray, y: np.ndarray) -> tuple[list[float], np.ndarray]:
    """The months (values of ``t``, ascending) at which the trend of ``y`` bends, and the trend itself."""
    bends = _laplace_bends(t, y)
    cost, line = _misfit(t, y, bends)
    while bends:
        crowded = any(np.sum((t >= a) & (t < b)) < LEAST_MONTHS for a, b in zip(bends, bends[1:]))
        fewer = [bends[:i] + bends[i + 1:] for i in range(len(bends))]
        fewer += [[*bends[:i], float(m), *bends[i + 2:]] for i in range(len(bends) - 1)  # one bend in place of two
                  for m in t[(t > bends[i]) & (t < bends[i + 1])]]
        tried = [_misfit(t, y, f) for f in fewer]
        best = min(range(len(fewer)), key=lambda i: tried[i][0])
        if tried[best][0] > cost and not crowded:
            break
        bends, (cost, line) = fewer[best], tried[best]
    return bends, line


def _phases(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.dropna(subset=["ds", "y"]).sort_values("ds")
    months, y = list(pdf["ds"]), pdf["y"].to_numpy(dtype=float)
    rows = []
    if len(y) > 1:
        fit = forecast.SeriesFit(months, y, None)
        yearly = forecast._fourier(np.array([(d - months[0]).days for d in months], dtype=float), fit.order)
        t = np.array([(d.year - months[0].year) * 12 + d.month - months[0].month for d in months], dtype=float)
        season = yearly @ fit.beta_s
        for _ in range(4):  # trend and season each take up what the other leaves
            bends, line = find_bends(t, y / np.maximum(1 + season, 0.05))
            share = y / np.where(np.abs(line) < 1e-9 * fit.scale, fit.scale, line) - 1
            season = yearly @ forecast._ridge(yearly, share, np.ones(yearly.shape[1]))
        ends = [0, *[int(np.searchsorted(t, b)) for b in bends], len(t) - 1]
        for k, (a, b) in enumerate(zip(ends, ends[1:]), 1):
            rows.append((pdf["level"].iloc[0], pdf["dimension"].iloc[0], k, months[a], months[b], line[a], line[b],
                         (line[b] - line[a]) / (t[b] - t[a])))
    return pd.DataFrame(rows, columns=[c.split()[0] for c in PHASE_SCHEMA.split(", ")])


def growth_phases(series: DataFrame) -> DataFrame:
    """Each series (level, dimension, ds, y) cut where its trend bends, the yearly season taken out.

    A phase starts in the month in which the one before it ends. A series
    without a bend is one phase; one of fewer than two months has none.
    Rows without month or revenue are left out.
    """
    ship_by_value(forecast, sys.modules[__name__])
    return series.groupBy(*forecast.SERIES_KEYS).applyInPandas(_phases, PHASE_SCHEMA)
