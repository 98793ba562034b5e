"""Monthly revenue forecasts for every series at once.

``revenue_series`` builds all series (total, per category, per store country,
per channel) in one aggregation. ``forecast_revenue`` shuffles by series key
and fits each series inside its task with NumPy: a piecewise-linear trend
times (1 + yearly seasonality), after Taylor and Letham, "Forecasting at
Scale" (2018). Changepoints get a Laplace-like shrinkage (changepoint prior
0.05), the Fourier seasonal terms a ridge penalty, and the 95% interval comes
from a seeded simulation of future trend changes plus residual noise.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import sys

from emporia.functions import exprs as X
from emporia.session import ship_by_value

SERIES_KEYS = ["level", "dimension"]
FORECAST_SCHEMA = ("level string, dimension string, date date, is_forecast boolean, predicted_revenue double, "
                   "lower_bound double, upper_bound double, shock_effect double")
PROFILE_SCHEMA = "level string, dimension string, month_num int, seasonal_effect double"


def revenue_series(fact: DataFrame, before=dt.date(2021, 1, 1)) -> DataFrame:
    """Monthly revenue per series before a cut-off; empty months are absent."""
    tags = F.array(
        F.struct(F.lit("total").alias("level"), F.lit("total").alias("dimension")),
        F.struct(F.lit("category").alias("level"), F.col("category").alias("dimension")),
        F.struct(F.lit("country").alias("level"), F.col("store_country").alias("dimension")),
        F.struct(F.lit("channel").alias("level"), F.col("channel").alias("dimension")),
    )
    rows = fact.where(F.col("order_date") < F.lit(before).cast("date")).select(
        F.explode(tags).alias("t"), F.col("order_month").alias("ds"), "revenue_usd")
    return (rows.where(F.col("t.dimension").isNotNull())
            .groupBy(F.col("t.level").alias("level"), F.col("t.dimension").alias("dimension"), "ds")
            .agg(X.money_sum("revenue_usd").alias("y")))


def _fourier(days: np.ndarray, order: int) -> np.ndarray:
    x = 2 * np.pi * days / 365.25
    return np.column_stack([f(k * x) for k in range(1, order + 1) for f in (np.sin, np.cos)])


def _month_starts(last: dt.date, k: int) -> list[dt.date]:
    out, y, m = [], last.year, last.month
    for _ in range(k):
        m += 1
        if m > 12:
            y, m = y + 1, 1
        out.append(dt.date(y, m, 1))
    return out


class SeriesFit:
    """Trend x (1 + season + shock) fitted by alternating penalized least squares."""

    def __init__(self, ds: list[dt.date], y: np.ndarray, shock: np.ndarray | None,
                 changepoint_prior: float = 0.05, order: int = 10, season_ridge: float = 1.0,
                 max_changepoints: int = 25):
        self.t0 = ds[0]
        days = np.array([(d - self.t0).days for d in ds], dtype=float)
        self.span = max(days[-1], 1.0)
        self.scale = float(np.max(np.abs(y))) or 1.0
        self.order = order
        t = days / self.span
        ys = y / self.scale
        n = len(y)
        ncp = int(min(max_changepoints, max(0, int(0.8 * n) - 1)))
        self.cps = np.linspace(0, 0.8, ncp + 2)[1:-1] if ncp > 0 else np.array([])
        trend_x = self._trend_x(t)
        season_x = _fourier(days, order)
        shock = np.zeros(n) if shock is None else shock.astype(float)
        self.has_shock = bool(shock.any())
        season = np.zeros(n)
        lam_t = np.r_[1e-6, 1e-6, np.full(len(self.cps), 1.0 / changepoint_prior)] * 1e-2
        for _ in range(8):
            z = ys / np.maximum(1.0 + season, 0.05)
            self.beta_t = _ridge(trend_x, z, lam_t)
            trend = trend_x @ self.beta_t
            safe = np.where(np.abs(trend) < 1e-9, 1e-9, trend)
            resid = ys / safe - 1.0
            sx = np.column_stack([season_x, shock]) if self.has_shock else season_x
            lam_s = np.r_[np.full(season_x.shape[1], season_ridge), [1e-3] * self.has_shock]
            coef = _ridge(sx, resid, lam_s)
            self.beta_s = coef[: season_x.shape[1]]
            self.shock_effect = float(coef[-1]) if self.has_shock else 0.0
            season = sx @ coef
        fitted = trend * (1.0 + season)
        self.sigma = float(np.std(ys - fitted)) if n > 2 else float(abs(ys).mean() * 0.1)
        self.mean_delta = float(np.mean(np.abs(self.beta_t[2:]))) if len(self.cps) else 0.0
        self.cp_rate = len(self.cps) / max(n, 1)

    def _trend_x(self, t: np.ndarray) -> np.ndarray:
        cols = [np.ones_like(t), t] + [np.maximum(t - c, 0.0) for c in self.cps]
        return np.column_stack(cols)

    def predict(self, ds: list[dt.date], shock: np.ndarray | None = None) -> np.ndarray:
        days = np.array([(d - self.t0).days for d in ds], dtype=float)
        trend = self._trend_x(days / self.span) @ self.beta_t
        season = _fourier(days, self.order) @ self.beta_s
        if self.has_shock and shock is not None:
            season = season + self.shock_effect * shock
        return trend * (1.0 + season) * self.scale

    def seasonal_effect(self, ref_year: int) -> np.ndarray:
        """The season's share on the first of each month, the day that monthly series are fitted on."""
        days = np.array([(dt.date(ref_year, m, 1) - self.t0).days for m in range(1, 13)], dtype=float)
        return _fourier(days, self.order) @ self.beta_s

    def intervals(self, yhat: np.ndarray, steps_ahead: np.ndarray, seed: int = 7, sims: int = 500):
        """2.5% and 97.5% bounds from simulated trend changes and residual noise."""
        rng = np.random.default_rng(seed)
        step = 1.0 / 12.0 * 365.25 / self.span
        lo, hi = np.empty_like(yhat), np.empty_like(yhat)
        for i, (v, h) in enumerate(zip(yhat, steps_ahead)):
            drift = np.zeros(sims)
            if h > 0 and self.mean_delta > 0:
                for s in range(1, int(h) + 1):
                    jump = rng.random(sims) < self.cp_rate
                    drift += np.where(jump, rng.laplace(0.0, self.mean_delta, sims), 0.0) * (h - s + 1) * step
            noise = rng.normal(0.0, self.sigma, sims)
            draws = v + (drift + noise) * self.scale
            lo[i], hi[i] = np.percentile(draws, [2.5, 97.5])
        return np.minimum(lo, yhat), np.maximum(hi, yhat)


def _ridge(x: np.ndarray, y: np.ndarray, lam: np.ndarray) -> np.ndarray:
    a = x.T @ x + np.diag(lam)
    return np.linalg.solve(a, x.T @ y)


def _fit_group(horizon: int, shock_months: frozenset, profile: bool):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds").reset_index(drop=True)
        level, dim = pdf["level"].iloc[0], pdf["dimension"].iloc[0]
        if len(pdf) < 2:
            return pd.DataFrame(columns=PROFILE_COLUMNS if profile else FORECAST_COLUMNS)
        ds = [d if isinstance(d, dt.date) else pd.Timestamp(d).date() for d in pdf["ds"]]
        y = pdf["y"].to_numpy(dtype=float)
        shock = np.array([(d.year, d.month) in shock_months for d in ds], dtype=float) if shock_months else None
        m = SeriesFit(ds, y, shock)
        if profile:
            eff = m.seasonal_effect(ds[-1].year)
            return pd.DataFrame({"level": level, "dimension": dim, "month_num": np.arange(1, 13, dtype="int32"),
                                 "seasonal_effect": eff})
        future = _month_starts(ds[-1], horizon)
        dates = ds + future
        fshock = np.array([(d.year, d.month) in shock_months for d in dates], dtype=float) if shock_months else None
        yhat = m.predict(dates, fshock)
        ahead = np.r_[np.zeros(len(ds)), np.arange(1, horizon + 1)]
        lo, hi = m.intervals(yhat, ahead)
        return pd.DataFrame({
            "level": level, "dimension": dim, "date": dates, "is_forecast": ahead > 0,
            "predicted_revenue": yhat, "lower_bound": lo, "upper_bound": hi,
            "shock_effect": m.shock_effect if shock_months else np.nan})
    return fit


FORECAST_COLUMNS = [c.split()[0] for c in FORECAST_SCHEMA.split(", ")]
PROFILE_COLUMNS = [c.split()[0] for c in PROFILE_SCHEMA.split(", ")]


def forecast_revenue(series: DataFrame, months_ahead: int = 6, shock_months=None) -> DataFrame:
    """Fitted history and ``months_ahead`` future months for every series.

    ``shock_months`` is an iterable of (year, month) pairs that share one
    fitted relative effect; it adds the ``shock_effect`` column's value.
    """
    shocks = frozenset(tuple(x) for x in (shock_months or ()))
    ship_by_value(sys.modules[__name__])
    out = series.groupBy(*SERIES_KEYS).applyInPandas(_fit_group(months_ahead, shocks, False), FORECAST_SCHEMA)
    return out if shocks else out.drop("shock_effect")


BACKTEST_SCHEMA = ("cutoff date, level string, dimension string, month_start date, actual_revenue double, naive_revenue double, "
                   "predicted_revenue double, lower_bound double, upper_bound double, in_interval boolean")


def _test_group(months: int):
    def test(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ds")
        cutoff = pdf["cutoff"].iloc[0]
        known = {d: y for d, y in zip(pdf["ds"], pdf["y"]) if d < cutoff}
        later = {d: y for d, y in zip(pdf["ds"], pdf["y"]) if d >= cutoff}
        rows = []
        if len(known) > 1 and later:
            model = SeriesFit(list(known), np.array(list(known.values()), dtype=float), None)
            last = max(known)
            gap = (cutoff.year - last.year) * 12 + cutoff.month - last.month
            ahead = _month_starts(last, gap + months - 1)  # always all of them, so that later months change no draw
            guess = model.predict(ahead)
            low, high = model.intervals(guess, np.arange(1, len(ahead) + 1))
            for d, g, a, b in zip(ahead, guess.tolist(), low.tolist(), high.tolist()):
                if d in later:
                    rows.append((cutoff, pdf["level"].iloc[0], pdf["dimension"].iloc[0], d, later[d],
                                 known.get(d.replace(year=d.year - 1)), g, a, b, a <= later[d] <= b))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in BACKTEST_SCHEMA.split(", ")])
    return test


def forecast_backtest(series: DataFrame, cutoffs: list[dt.date], months: int = 6) -> DataFrame:
    """Forecast ``months`` months from each cut-off (the first of a month) with what was known before it.

    Each row shows the actual revenue, the forecast with its interval, and the
    revenue of the same month a year earlier.
    """
    ship_by_value(sys.modules[__name__])
    rows = series.withColumn("cutoff", F.explode(F.array(*[F.lit(c) for c in cutoffs]))).where(
        F.col("ds") < F.add_months("cutoff", months))
    return rows.groupBy("cutoff", *SERIES_KEYS).applyInPandas(_test_group(months), BACKTEST_SCHEMA)


def seasonal_profile(series: DataFrame) -> DataFrame:
    """The fitted multiplicative yearly effect of each calendar month, per series."""
    ship_by_value(sys.modules[__name__])
    return series.groupBy(*SERIES_KEYS).applyInPandas(_fit_group(0, frozenset(), True), PROFILE_SCHEMA)


def forecast_accuracy(series: DataFrame, forecast: DataFrame) -> DataFrame:
    """In-sample MAE and MAPE of each series' fitted history."""
    hist = forecast.where(~F.col("is_forecast")).select(*SERIES_KEYS, F.col("date").alias("ds"), "predicted_revenue")
    j = series.join(hist, SERIES_KEYS + ["ds"])
    err = F.abs(F.col("y") - F.col("predicted_revenue"))
    return j.groupBy(*SERIES_KEYS).agg(
        F.count(F.lit(1)).alias("n_points"), F.avg(err).alias("mae"),
        F.avg(F.when(F.col("y") > 0, err / F.col("y") * 100)).alias("mape"))


def shock_window(start=(2020, 3), end=(2020, 8)) -> list[tuple[int, int]]:
    """The (year, month) pairs from ``start`` to ``end``, both included."""
    out, (y, m) = [], start
    while (y, m) <= tuple(end):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
