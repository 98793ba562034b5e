"""Exact quantiles against NumPy, on values the tests make up."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from emporia.operators import quantiles


@pytest.mark.parametrize("most", [20_000, 50])
def test_quantiles_equal_numpy(spark, monkeypatch, most):
    monkeypatch.setattr(quantiles, "MOST_VALUES", most)
    monkeypatch.setattr(quantiles, "ACCURACY", 100)
    r = np.random.default_rng(3)
    n = 5000
    columns = {"even": r.normal(size=n), "wide": np.exp(r.normal(size=n) * 50), "tied": r.integers(0, 3, n).astype(float),
               "one": np.full(n, 7.0), "two": np.append(np.zeros(n - 1), 1e9)}
    rows = [tuple(float(v[i]) for v in columns.values()) + (None, float(i) if i < 2 else None) for i in range(n)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in [*columns, "none", "few"])).repartition(5)
    probs = [0.0, 0.05, 0.25, 0.5, 0.75, 1.0]
    got = quantiles.exact_quantiles(df, {c: F.col(c) for c in df.columns}, probs)
    for name, values in columns.items():
        assert got[name] == pytest.approx(np.quantile(values, probs).tolist(), rel=1e-12), name
    assert got["none"] == [None] * 6 and got["few"] == [0.0, 0.05, 0.25, 0.5, 0.75, 1.0]
    assert quantiles.exact_quantiles(df.limit(0), {"even": F.col("even")}, [0.5]) == {"even": [None]}
