"""One anomaly model per level, shared by all of the level's series.

A series of a few months can't show what is usual, but the other series of its
level can. Each month is described by how far it stands from its own series'
middle month, so a small shop and a large one look alike. An isolation forest
is fitted for each level on a bounded sample, its trees are broadcast, and
every month is scored where it lies.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators import isoforest
from emporia.operators.anomaly import severity
from emporia.operators.quantiles import exact_quantiles
from emporia.session import materialize, ship_by_value

RATIOS = ["revenue", "order_count", "total_units"]
FEATURES = [*[f"{c}_ratio" for c in RATIOS], "margin_gap"]


def relative_features(panel: DataFrame) -> DataFrame:
    """Add each month's logarithmic ratio to its series' median, and its margin's distance from the median margin.

    A hundredth of the median is added on both sides, so a month without sales
    has a ratio too. A series whose median is zero is measured by its mean.
    """
    own = Window.partitionBy("level", "dimension")
    out = panel.withColumn("series_months", F.count(F.lit(1)).over(own).cast("int"))
    for c in RATIOS:
        value = F.col(c).cast("double")
        middle = F.median(value).over(own)
        usual = F.coalesce(F.when(middle > 0, middle), F.avg(F.greatest(value, F.lit(0.0))).over(own))
        ratio = F.ln((F.greatest(value, F.lit(0.0)) + usual / 100) / (usual + usual / 100))
        out = out.withColumn(f"{c}_ratio", F.when(usual > 0, ratio).otherwise(0.0))
    return out.withColumn("margin_gap", F.col("avg_margin") - F.median("avg_margin").over(own))


def fit_levels(months: DataFrame, most_rows: int = 4096, trees: int = 100, least_rows: int = 10) -> dict[str, isoforest.Forest]:
    """A forest for each level of ``months`` that has ``least_rows`` or more.

    At most ``most_rows`` months of a level are used, chosen by their keys'
    hash, so the choice depends neither on the order of rows nor on partitions.
    """
    draw = Window.partitionBy("level").orderBy(F.xxhash64("level", "dimension", "period"), "dimension", "period")
    sample = months.withColumn("_r", F.row_number().over(draw)).where(F.col("_r") <= most_rows).select("level", "_r", *FEATURES)
    rows = sample.toPandas().sort_values(["level", "_r"])  # at most most_rows a level
    return {level: isoforest.fit(own[FEATURES].to_numpy(float), trees, in_turn=True) for level, own in rows.groupby("level") if len(own) >= least_rows}


def shared_anomaly_model(panel: DataFrame, contamination: float = 0.05) -> DataFrame:
    """Score every month of ``panel`` by its level's forest.

    ``is_anomaly`` marks months below the level's ``contamination`` quantile.
    A level of fewer than ten months has no scores and no flags.
    """
    months = materialize(relative_features(panel))
    forests = months.sparkSession.sparkContext.broadcast(fit_levels(months))
    ship_by_value(isoforest, sys.modules[__name__])

    @F.pandas_udf("double")
    def score(rows: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for level, *features in rows:
            x = np.column_stack([f.to_numpy(float) for f in features])
            raw = np.full(len(x), np.nan)
            for name in level.unique():
                if name in forests.value:
                    own = (level == name).to_numpy()
                    raw[own] = forests.value[name].scores(x[own])
            yield pd.Series(raw).astype(object).where(~np.isnan(raw), None)

    scored = materialize(months.withColumn("anomaly_raw", score("level", *FEATURES)))
    levels = sorted(forests.value)
    cuts = exact_quantiles(scored, {name: F.when(F.col("level") == name, F.col("anomaly_raw")) for name in levels}, [contamination])
    cut = F.coalesce(*[F.when(F.col("level") == name, F.lit(cuts[name][0])) for name in levels], F.lit(None).cast("double"))
    flag = F.coalesce(F.col("anomaly_raw") < cut, F.lit(False))
    return scored.select("level", "dimension", "period", "revenue", "order_count", "series_months", "anomaly_raw",
                         flag.alias("is_anomaly"), severity().alias("severity"))
