"""Global orderings without a single-partition window.

A plain ``Window.orderBy`` (no partition) moves every row into one task.
``global_order`` instead:

1. range-partitions the rows by sort key into buckets of a fixed size, and
   checkpoints them so that every later step sees the same buckets;
2. numbers rows and runs sums inside each bucket with a partitioned window;
3. adds per-bucket offsets, computed from one row per bucket.

The sort key always ends with a unique entity key, so heavy ties in the
metric (many customers with one order) still split across buckets.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.operators.joins import bounded_broadcast
from emporia.session import materialize

#: Target rows per bucket; the number of buckets grows with the rows.
ROWS_PER_BUCKET = 200_000


def _sort_struct(df: DataFrame, order: list[tuple[str, bool, bool]], key: str) -> Column:
    """One orderable struct for ``order`` = [(column, ascending, nulls_last)] + key."""
    fields = []
    for i, (c, asc, nulls_last) in enumerate(order):
        isnull = F.col(c).isNull().cast("int")
        fields.append((isnull if nulls_last else 1 - isnull).alias(f"n{i}"))
        v = F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
        fields.append((v if asc else -v).alias(f"v{i}"))
    fields.append(F.col(key).alias("k"))
    return F.struct(*fields)


def global_order(df: DataFrame, order: list[tuple[str, bool, bool]], key: str,
                 value: str | None = None, prefix: str = "") -> DataFrame:
    """Add ``{prefix}rn`` (1-based position) and ``{prefix}n`` (row count).

    With ``value`` (an exact decimal column) also add ``{prefix}running``, the
    running sum of ``value`` up to and including the row, and
    ``{prefix}total``.
    """
    keyed = materialize(df.withColumn("_k", _sort_struct(df, order, key)))
    buckets = max(1, math.ceil(keyed.count() / ROWS_PER_BUCKET))
    base = materialize(keyed.repartitionByRange(buckets, "_k").withColumn("_b", F.spark_partition_id()))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    whole = Window.partitionBy()
    aggs = [F.count(F.lit(1)).alias("c")] + ([F.sum(value).alias("s")] if value else [])
    stats = base.groupBy("_b").agg(*aggs)
    offsets = [F.coalesce(F.sum("c").over(before), F.lit(0)).alias("_c0"), F.sum("c").over(whole).alias(f"{prefix}n")]
    if value:
        vt = base.schema[value].dataType
        offsets += [F.coalesce(F.sum("s").over(before).cast(vt), F.lit(0).cast(vt)).alias("_s0"),
                    F.sum("s").over(whole).cast(vt).alias(f"{prefix}total")]
    bucketed = base.join(bounded_broadcast(stats.select("_b", *offsets), 100_000), "_b")
    w = Window.partitionBy("_b").orderBy("_k")
    out = bucketed.withColumn(f"{prefix}rn", F.col("_c0") + F.row_number().over(w))
    if value:
        running = F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))
        out = out.withColumn(f"{prefix}running", F.col("_s0") + running)
    return out.drop("_k", "_b", "_c0", "_s0")


def ntile_from_position(rn: str, n: str, tiles: int = 5) -> Column:
    """``ntile(tiles)`` from a 1-based position and the row count.

    The first ``n % tiles`` groups hold one row more, as ``ntile`` does.
    """
    q = (F.col(n) / tiles).cast("long")
    r = F.col(n) % tiles
    i = F.col(rn)
    big = r * (q + 1)
    return F.when(i <= big, F.ceil(i / (q + 1))).otherwise(r + F.ceil((i - big) / q)).cast("int")
