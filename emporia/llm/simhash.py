"""Near duplicates by SimHash fingerprints.

Each text's word shingles vote on 64 bits; texts whose fingerprints differ in
a few bits are near duplicates. Distinct fingerprints are searched through a
hierarchical index: two fingerprints within ``d`` bits agree on at least one
of ``d + 1`` bit blocks, so each goes to the groups of its block values, and
inside a group the fingerprints are sorted by Gray rank and factored into a
tree whose upper nodes hold the bits that all their members share. Whole
groups are pruned as soon as their shared bits differ too much.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.components import connected_components
from emporia.operators.joins import bounded_broadcast, hot_keys, salted_left_join
from emporia.session import materialize, ship_by_value

BITS = 64
#: Children of an index node, and node pairs compared at a time.
FAN, PAIRS_AT_ONCE = 16, 8_192
#: Fingerprints searched by one task call, and the most that may share a block value before it is split further.
ROWS_PER_SEARCH, ROWS_PER_BLOCK = 32_768, 8_192


def _votes(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes set each bit, lowest bit first."""
    out = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        out += bits.sum(axis=0, dtype=np.int64)
    return out


def fingerprint_of(text: bytes, shingle_words: int) -> int:
    """SimHash of one UTF-8 text: bits set in more than half of its shingles' XXH64 hashes (seed 42)."""
    words = text.lower().split()  # bytes: only A-Z are lowered, only blank and \x09-\x0D split
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    k = min(shingle_words, len(words))
    starts = np.concatenate(([0], ends[:len(words) - k] + 1)).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends[k - 1:].tolist())), np.uint64, len(starts))
    set_bits = 2 * _votes(hashes) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The 64-bit fingerprint as a signed long; a text without words (or null) has 0."""
    @F.arrow_udf("long")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            prints = np.fromiter((fingerprint_of(t or b"", shingle_words) for t in batch.cast(pa.binary()).to_pylist()),
                                 np.uint64, len(batch))
            yield pa.array(prints.view(np.int64))

    return simhash(text)


def gray_rank(prints: np.ndarray) -> np.ndarray:
    """Position of each fingerprint in the reflected Gray sequence."""
    rank = prints.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _upper_nodes(pattern: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Factor runs of ``FAN`` nodes into parents: the bits all members share, and which bits those are."""
    at = np.arange(0, len(pattern), FAN)
    ones = np.bitwise_and.reduceat(pattern & mask, at)
    zeros = np.bitwise_and.reduceat(~pattern & mask, at)
    return ones, ones | zeros


def _join_roots(root: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Merge the components of the linked positions; ``root`` holds each position's least member."""
    while True:
        a, b = root[i], root[j]
        apart = a != b
        if not apart.any():
            return root
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := root[root], root):
            root = up


def near_groups(prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For Gray-sorted distinct fingerprints, each one's first member of its near group."""
    levels = [(prints, np.full(len(prints), ~np.uint64(0)))]
    while len(levels[-1][0]) > FAN:
        levels.append(_upper_nodes(*levels[-1]))
    root = np.arange(len(prints))
    top = len(levels[-1][0])
    i, j = np.triu_indices(top)
    todo = [(len(levels) - 1, i, j)]
    side = np.arange(FAN)
    while todo:  # depth first, in slices, so few pairs are held at a time
        level, i, j = todo.pop()
        pattern, mask = levels[level]
        if len(i) > PAIRS_AT_ONCE:
            todo += [(level, i[at:at + PAIRS_AT_ONCE], j[at:at + PAIRS_AT_ONCE])
                     for at in range(0, len(i), PAIRS_AT_ONCE)]
            continue
        near = np.bitwise_count((pattern[i] ^ pattern[j]) & mask[i] & mask[j]) <= max_bits
        i, j = i[near], j[near]
        if level == 0:
            root = _join_roots(root, i, j)
        elif len(i):
            a = np.repeat(i[:, None] * FAN + side, FAN, axis=1).ravel()
            b = np.tile(j[:, None] * FAN + side, FAN).ravel()
            real = (a <= b) & (b < len(levels[level - 1][0]))
            todo.append((level - 1, a[real], b[real]))
    return root


def _block_masks(taken: int, parts: int) -> list[int]:
    """``taken`` plus each of ``parts`` runs of the bits still free."""
    free = [b for b in range(BITS) if not taken >> b & 1]
    cuts = [round(k * len(free) / parts) for k in range(parts + 1)]
    return [taken | sum(1 << b for b in free[a:b]) for a, b in zip(cuts, cuts[1:])]


def _signed(x: int) -> int:
    return x - (1 << BITS) if x >> (BITS - 1) else x


def similar_fingerprints(prints: DataFrame, max_bits: int, rows_per_search: int = ROWS_PER_SEARCH,
                         rows_per_block: int = ROWS_PER_BLOCK) -> DataFrame:
    """Links (u, v) that join all distinct ``fp`` within ``max_bits`` bits, directly or through others.

    A block value held by more than ``rows_per_block`` fingerprints is split
    by blocks of the remaining bits, again one more than ``max_bits``, until
    the parts are small; no pair within reach is lost.
    """
    parts = max_bits + 1
    masks, done = [0], None
    open_rows = prints.select("fp", F.lit(0).alias("path"))
    while True:
        masks = [m for taken in masks for m in _block_masks(taken, parts)]
        table = F.array(*[F.lit(_signed(m)) for m in masks])
        open_rows = (open_rows.withColumn("path", F.explode(F.sequence(F.col("path") * parts,
                                                                       F.col("path") * parts + parts - 1)))
                     .withColumn("value", F.col("fp").bitwiseAND(F.get(table, F.col("path"))))
                     .withColumn("depth", F.lit(len(masks))))
        sizes = materialize(open_rows.groupBy("depth", "path", "value").count().where("count > 1"))
        large = sizes.where(F.col("count") > rows_per_block)
        # whole patterns are unique, so blocks that leave no bit free can't be large
        fit = open_rows.join(sizes.where(F.col("count") <= rows_per_block).drop("count"), ["depth", "path", "value"])
        done = fit if done is None else done.unionByName(fit)
        if large.isEmpty():
            break
        open_rows = materialize(open_rows.join(large.drop("count", "depth"), ["path", "value"]).select("fp", "path"))
    done = materialize(done)
    searches = max(1, math.ceil(done.count() / rows_per_search))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        own = np.unique(rows["fp"].to_numpy().view(np.uint64))
        own = own[np.argsort(gray_rank(own), kind="stable")]
        first = near_groups(own, max_bits)
        linked = first != np.arange(len(own))
        return pd.DataFrame({"u": own[linked].view(np.int64), "v": own[first[linked]].view(np.int64)})

    return (done.withColumn("search", F.pmod(F.xxhash64("depth", "path", "value"), F.lit(searches)))
            .groupBy("search").applyInPandas(search, "u long, v long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """One row (doc_id, text_key, fp, component_id) per row of ``docs`` (doc_id, text).

    ``component_id`` is the least doc_id among all texts reachable over links
    of at most ``max_bits`` differing bits; ``text_key`` is a hash of the text.
    Texts without words, empty or null, share fingerprint 0 and are linked
    like any other. Null ids never become a component's id unless it has no
    other. Repeated rows stay repeated; other columns are ignored; an empty
    table gives an empty result.
    """
    return _grouped(docs, shingle_words, max_bits).drop("root")


def _grouped(docs: DataFrame, shingle_words: int, max_bits: int, *beside: str) -> DataFrame:
    """The rows of ``near_duplicates`` with ``root``, one fingerprint for each group, and the columns ``beside``."""
    marked = materialize(docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                                     fingerprint(F.col("text"), shingle_words).alias("fp"), *beside))
    prints = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(similar_fingerprints(prints, max_bits))
    grouped = (prints.join(roots.withColumnRenamed("node", "fp"), "fp", "left")
               .withColumn("root", F.coalesce("root", "fp")))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    by_print = grouped.join(least, "root").select("fp", "component_id", "root")
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_left_join(marked, by_print, "fp", hot_keys(marked, "fp"), partitions)


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, max_bits: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the least doc_id, null last.

    Of rows with the same id one stays, whichever was numbered first.
    """
    numbered = materialize(docs.withColumn("__row", F.monotonically_increasing_id()))
    rows = materialize(_grouped(numbered, shingle_words, max_bits, "__row").select("root", "doc_id", "__row"))
    firsts = (rows.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "__row")).alias("first"))
              .where("n > 1").select("root", F.col("first.__row").alias("__first")))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = materialize(salted_left_join(rows, firsts, "root", hot_keys(rows, "root"), partitions)
                         .where("__row <> __first").select(F.col("__row").alias("__other")))
    return numbered.join(bounded_broadcast(others, 1_000_000), F.col("__row") == F.col("__other"), "left_anti").drop("__row")


ship_by_value(sys.modules[__name__])
