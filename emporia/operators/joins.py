"""Join helpers that keep broadcast sizes proven and hot keys split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import materialize


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint ``df`` for broadcast only after counting that it has ``max_rows`` or fewer.

    Above the bound the DataFrame is returned unhinted, so Spark plans a
    shuffle join (or adaptive execution converts it when small at run time).
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(df: DataFrame, key: str, min_share: float = 0.01, limit: int = 100) -> list[tuple[object, float]]:
    """Keys holding at least ``min_share`` of the rows of ``df``, with their shares.

    At most ``1 / min_share`` keys can qualify, and the result is capped at
    ``limit``, so what reaches the driver is bounded whatever the data size.
    The count by key is a partial plus final aggregate, safe on a hot key.
    """
    total = df.count()
    if total == 0:
        return []
    rows = (df.where(F.col(key).isNotNull()).groupBy(key).count()
            .where(F.col("count") >= F.lit(max(1, int(total * min_share))))
            .orderBy(F.desc("count")).limit(limit).collect())
    return [(r[key], r["count"] / total) for r in rows]


def salted_left_join(left: DataFrame, right: DataFrame, key: str,
                     hot: list[tuple[object, float]], partitions: int) -> DataFrame:
    """Left equi-join of ``left`` to a right side with unique ``key``, hot keys salted.

    Rows of ``left`` whose key is hot get a salt spread by hash of the whole
    row; each hot right row is copied once per salt. The join then shuffles on
    ``(key, salt)``, so a key holding a third of all rows is spread over many
    tasks instead of landing in one. The right side grows by at most
    ``len(hot) * salts`` rows.
    """
    if not hot:
        return left.join(right, key, "left")
    top_share = max(s for _, s in hot)
    salts = max(2, min(partitions, int(top_share * partitions) + 1))
    keys = [k for k, _ in hot]
    is_hot = F.col(key).isin(keys)
    lsalt = F.when(is_hot, F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(salts))).otherwise(0)
    rsalt = F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    l2 = left.withColumn("_salt", lsalt.cast("int"))
    r2 = right.withColumn("_salt", rsalt)
    return l2.join(r2, [key, "_salt"], "left").drop("_salt")


#: Up to so many combinations of values are numbered and broadcast.
MAX_CODES = 100_000


def coded(df: DataFrame, columns: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with a number ``_code`` in place of ``columns``, and what each number stands for.

    Rows that repeat a few combinations of texts are shuffled in a fraction of
    their size that way. With too many combinations ``df`` stays as it is.
    """
    seen = materialize(df.select(*columns).distinct().withColumn("_id", F.monotonically_increasing_id()))
    if seen.count() > MAX_CODES:
        return df, None
    codes = seen.select(*[F.col(c).alias(f"_{c}") for c in columns], F.row_number().over(Window.orderBy("_id")).alias("_code"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in columns]
    kept = [c for c in df.columns if c not in columns]
    return df.join(F.broadcast(codes), same).select(*kept, "_code"), codes.select("_code", *[F.col(f"_{c}").alias(c) for c in columns])


def decoded(df: DataFrame, codes: DataFrame | None) -> DataFrame:
    """``df`` with the columns that ``coded`` replaced, NULL where it has no code."""
    return df if codes is None else df.join(F.broadcast(codes), "_code", "left").drop("_code")


#: Up to so many keys of repeated rows are broadcast, about 100 MB.
MAX_BROADCAST_REPEATS = 4_000_000


def split_repeats(df: DataFrame, keys: list[str]) -> tuple[DataFrame | None, DataFrame]:
    """The rows of ``df`` whose ``keys`` surely come once, and the others, which hold all rows with a repeated key.

    Only a hash of the keys is shuffled. With too many repeats to broadcast,
    the first part is None and the second all of ``df``.
    """
    rows = df.withColumn("_key", F.xxhash64(*[F.col(f"`{k}`") for k in keys]))
    repeats = materialize(rows.groupBy("_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_key"))
    if repeats.count() > MAX_BROADCAST_REPEATS:
        return None, df
    return tuple(rows.join(F.broadcast(repeats), "_key", how).select(*[F.col(f"`{c}`") for c in df.columns]) for how in ("left_anti", "left_semi"))
