"""Exact quantiles of many columns at once, without sorting them.

A mergeable sketch says between which two values each quantile must lie, and a
count says how many rows lie below and between them. Each such round leaves a
few ten-thousandths of the rows, so the number of rounds grows with the
logarithm of the rows and not with the columns. The values that remain are few
enough to be sorted by the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rank error of the sketch as a share of the rows is 1 / ACCURACY.
ACCURACY = 10_000
#: So many values of a column's quantile reach the driver at most, unless they are all equal.
MOST_VALUES = 20_000


@dataclass
class Search:
    """Where the values at positions ``rank`` and ``rank + 1`` of a column lie: ``inside`` rows from ``lo`` to ``hi``."""

    value: Column
    rank: int
    inside: int
    below: int = 0
    lo: float = -math.inf
    hi: float = math.inf

    @property
    def open(self) -> bool:
        return self.inside > MOST_VALUES and self.lo < self.hi

    def within(self) -> Column:
        return self.value.between(F.lit(self.lo), F.lit(self.hi))


def _narrow(df: DataFrame, searches: list[Search]) -> None:
    """Move both bounds of every search as near to its values as the sketch allows."""
    bounds = []
    for s in searches:
        shares = [(s.rank - s.below) / s.inside - 2 / ACCURACY, (s.rank + 2 - s.below) / s.inside + 2 / ACCURACY]
        bounds.append(F.percentile_approx(F.when(s.within(), s.value), [min(1.0, max(0.0, x)) for x in shares], ACCURACY))
    found = df.agg(*[b.alias(f"b{i}") for i, b in enumerate(bounds)]).first()
    counts = df.agg(*[x.alias(f"c{i}_{j}") for i, s in enumerate(searches) for j, x in enumerate(
        (F.count_if(s.value < found[i][0]), F.count_if(s.value <= found[i][1])))]).first()
    for i, s in enumerate(searches):
        below, upto = counts[2 * i], counts[2 * i + 1]
        if below <= s.rank:
            s.lo = found[i][0]
        if upto >= s.rank + 2 or found[i][1] >= s.hi:
            s.hi = found[i][1]
        end = upto if s.hi == found[i][1] else s.below + s.inside
        s.below = below if s.lo == found[i][0] else s.below
        s.inside = end - s.below


def exact_quantiles(df: DataFrame, columns: dict[str, Column], probs: list[float]) -> dict[str, list[float | None]]:
    """The quantiles ``probs`` of each of the ``columns`` of ``df``, by linear interpolation between neighbouring values.

    Nulls and NaN don't count; a column without values has only None. ``df``
    is read twice and twice more for each round of narrowing.
    """
    if not columns:
        return {}
    values = {name: F.when(~F.isnan(c.cast("double")), c.cast("double")) for name, c in columns.items()}
    sizes = df.agg(*[F.count(v) for v in values.values()]).first()
    searches = {(name, p): Search(v, math.floor((n - 1) * p), n) for (name, v), n in zip(values.items(), sizes) if n for p in probs}
    while todo := [s for s in searches.values() if s.open]:
        before = [s.inside for s in todo]
        _narrow(df, todo)
        if before == [s.inside for s in todo]:  # what is left is one value and its neighbours
            break
    left = [F.when(s.within(), F.struct(F.lit(i).alias("i"), s.value.alias("v"))) for i, s in enumerate(searches.values())]
    found: dict[int, list[tuple[float, int]]] = {}
    if left:
        rows = df.select(F.explode(F.array_compact(F.array(*left))).alias("x")).groupBy("x.i", "x.v").count()
        for i, v, n in rows.toLocalIterator():
            found.setdefault(i, []).append((v, n))
    out = {name: [None] * len(probs) for name in columns}
    for i, ((name, p), s) in enumerate(searches.items()):
        at, pair, size = s.below, [], sizes[list(columns).index(name)]
        for v, n in sorted(found[i]):
            pair += [v] * (min(at + n, s.rank + 2) - max(at, s.rank))
            at += n
        share = (size - 1) * p - s.rank
        out[name][probs.index(p)] = pair[0] + share * (pair[1] - pair[0]) if len(pair) > 1 else pair[0]
    return out
