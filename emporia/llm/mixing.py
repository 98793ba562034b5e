"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words. Document rates are the ones
closest to 1 in relative entropy that meet the targets: exponential tilts of
document size, capped at two copies. Newton iterations on the convex dual find
each source's tilt; rates are then rounded into whole copies so that the words
taken land on the target.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.text import SPACED_WORD, columns_beside
from emporia.session import materialize, ship_by_value

MOST_COPIES = 2
#: Documents of equal source and size that are ranked together.
ROWS_PER_CELL = 500_000


def word_count(text: Column) -> Column:
    """Words between blanks and control whitespace; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(SPACED_WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float = MOST_COPIES) -> DataFrame:
    """Add ``target`` words to ``sizes`` (source, source_size), one row per source.

    ``weights`` repeat over the sources in code point order, null last; the
    whole mix holds ``share`` of all words. A target stops at ``most`` times
    its source's size; what is above is shared out again by weight. Filling in
    the order of size per weight finds the same result in one pass: a source
    is full if it stays full when all sources not yet full share the rest.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())  # one row per source
    w = F.get(F.array(*[F.lit(float(x)) for x in weights]), (F.row_number().over(by_name) - 1) % len(weights))
    full_first = Window.orderBy(F.col("_cap") / F.col("_w"), F.col("source").asc_nulls_last())
    before, rest = full_first.rowsBetween(Window.unboundedPreceding, -1), full_first.rowsBetween(0, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy())
    left = total * F.lit(share) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0))
    level = left / F.sum("_w").over(rest)
    fair = (sizes.withColumn("_w", w).withColumn("_cap", F.col("source_size") * F.lit(float(most)))
            .withColumn("_level", level).withColumn("_full", F.col("_level") * F.col("_w") >= F.col("_cap")))
    first_open = F.min(F.when(~F.col("_full"), F.struct(F.col("_cap") / F.col("_w"), "source", "_level"))).over(
        Window.partitionBy())["_level"]
    return fair.withColumn("target", F.when(F.col("_full"), F.col("_cap")).otherwise(first_open * F.col("_w"))).select(
        "source", "source_size", "target")


def _rate(tilt: Column, size: Column, mean: Column) -> Column:
    """exp(tilt * relative size), at most two copies."""
    return F.least(F.lit(float(MOST_COPIES)), F.exp(F.least(tilt * size / mean, F.lit(50.0))))


def balance(cells: DataFrame, targets: DataFrame, tolerance: float = 1e-6, most_rounds: int = 60) -> DataFrame:
    """The tilt of each source for which expected words meet its target.

    ``cells`` (source, size, n) counts documents by size. Each round sums
    words and their slope per source over all cells and takes one Newton step,
    kept inside the interval known to hold the solution.
    """
    state = materialize(targets.where("target > 0").select(
        "source", "target", (F.col("words") / F.col("docs")).alias("mean"), F.lit(0.0).alias("tilt"),
        F.lit(-float("inf")).alias("low"), F.lit(float("inf")).alias("high"), F.lit(False).alias("met")))
    for _ in range(most_rounds):
        rate = _rate(F.col("tilt"), F.col("size"), F.col("mean"))
        words = F.col("n") * F.col("size") * rate
        sums = (cells.alias("c").join(F.broadcast(state.alias("s")), F.col("c.source").eqNullSafe(F.col("s.source")))
                .groupBy(F.col("s.source").alias("source"), "target", "mean", "tilt", "low", "high").agg(
                    F.sum(words).alias("got"),
                    F.sum(F.when(rate < MOST_COPIES, words * F.col("size") / F.col("mean")).otherwise(0.0)).alias("slope")))
        over = F.col("got") - F.col("target")
        stepped = (sums.withColumn("met", F.abs(over) <= tolerance * F.col("target"))
                   .withColumn("low", F.when(over < 0, F.col("tilt")).otherwise(F.col("low")))
                   .withColumn("high", F.when(over > 0, F.col("tilt")).otherwise(F.col("high")))
                   .withColumn("newton", F.when(F.col("slope") > 0, F.col("tilt") - over / F.col("slope"))))
        inside = (F.col("newton") > F.col("low")) & (F.col("newton") < F.col("high"))
        halfway = F.when(F.col("low") == -float("inf"), F.col("high") * 2 - 1).when(
            F.col("high") == float("inf"), F.col("low") * 2 + 1).otherwise((F.col("low") + F.col("high")) / 2)
        step = F.when(F.col("met"), F.col("tilt")).when(inside, F.col("newton")).otherwise(halfway)
        state = materialize(stepped.withColumn("tilt", step).select(*state.columns))
        if state.where(~F.col("met")).isEmpty():
            break
    return state.select("source", "target", "mean", "tilt")


def _round_copies(cells: pd.DataFrame) -> pd.DataFrame:
    """Whole copies per cell of one source, large documents first, each cell making up for the error so far."""
    cells = cells.sort_values(["size", "cell"], ascending=[False, True])
    rate = cells["rate"].to_numpy()
    error, copies = 0.0, []
    for size, n, r in zip(cells["size"].tolist(), cells["n"].tolist(), rate.tolist()):
        due = n * size * r + error
        k = min(MOST_COPIES * n, max(0, math.floor(due / size + 0.5)))
        error = due - k * size
        copies.append(k)
    return cells.assign(copies=np.array(copies, dtype=np.int64))[["source", "size", "cell", "n", "copies"]]


def mix(docs: DataFrame, weights: list[float], share: float) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``docs`` (doc_id, source, size).

    One row per row of ``docs``; its other columns stay, and a column named
    like an added one is replaced. ``copies`` is how often the mix takes the
    document. Documents without words are taken once, as they cost nothing.
    Equal ids make ties, broken arbitrarily between equal rows. Copies depend
    on the rows alone, so reruns agree. One task rounds a source, over one row
    per distinct size and cell: there are at most the root of twice its words
    distinct sizes.
    """
    many = max(1, -(-docs.count() // ROWS_PER_CELL))
    rows = docs.select(*columns_beside(docs, "source_size", "target", "copies"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(many)).alias("__cell"))
    cells = materialize(rows.groupBy("source", "size", F.col("__cell").alias("cell")).agg(F.count(F.lit(1)).alias("n")))
    totals = cells.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("docs"))
    targets = materialize(source_targets(totals.select("source", "source_size"), weights, share).alias("t").join(
        totals.alias("d"), F.col("t.source").eqNullSafe(F.col("d.source"))).select(
            "t.source", "t.source_size", "target", F.col("d.source_size").alias("words"), "docs"))
    tilts = balance(cells.where("size > 0"), targets)
    full = _rate(F.col("tilt"), F.col("size"), F.col("mean"))
    rated = cells.alias("c").where("size > 0").join(F.broadcast(tilts.alias("t")), F.col("c.source").eqNullSafe(
        F.col("t.source"))).select("c.source", "size", "cell", "n", full.alias("rate"))
    rounded = rated.groupBy("source").applyInPandas(_round_copies, "source string, size long, cell long, n long, copies long")
    order = Window.partitionBy("source", "size", "__cell").orderBy(F.xxhash64("doc_id", F.lit(7)), "doc_id")
    ranked = rows.withColumn("__rank", F.row_number().over(order) - 1)
    drawn = rounded.toDF("__source", "__size", "__in", "__n", "__copies")
    same = (F.col("source").eqNullSafe(F.col("__source")) & (F.col("size") == F.col("__size")) & (F.col("__cell") == F.col("__in")))
    taken = F.floor(F.col("__copies") / F.col("__n")) + (F.col("__rank") < F.col("__copies") % F.col("__n")).cast("long")
    aims = F.broadcast(targets.select(F.col("source").alias("__of"), "source_size", "target"))
    return (ranked.join(drawn, same, "left").withColumn("copies", F.coalesce(taken, F.lit(1)).cast("long"))
            .join(aims, F.col("source").eqNullSafe(F.col("__of")))
            .select(*[F.col(f"`{c}`") for c in rows.columns if c != "__cell"], "source_size", "target", "copies"))


ship_by_value(sys.modules[__name__])
