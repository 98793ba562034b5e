"""Conversations that start alike, as a tree of shared prefixes.

Conversations are sorted by their turns, each turn standing as a 128-bit
digest. How many turns neighbours share says where every prefix begins and
ends: a sparse table holds the least shared length of each run of 2^k
neighbours, and every prefix binary-searches the rows to its left and right
that still share it. No prefix waits for another, so there is no stack and no
tree in memory, and all of a block's prefixes are searched at once.

A block is a batch of sorted rows. What a block says about a prefix adds up
over blocks, because each row only counts what it adds to the row before it.
Prefixes that reach a block's edge are summed afterwards, at most two paths a
block, so neither a popular opening nor thousands of equal conversations meet
in one task.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.session import materialize, scratch_path, ship_by_value

#: Bytes of a turn's digest.
WIDTH = 16
#: What one block says about one prefix. ``node`` and ``parent`` name prefixes that may go on in another block.
PART = pa.schema({"node": pa.binary(), "parent": pa.binary(), "depth": pa.int64(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(),
                  "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
                  "ends": pa.string(), "ends_sha256": pa.string()})
PART_TYPES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
              "n_leaves long, saved_tokens long, ends string, ends_sha256 string")
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]


def sequences(turns: DataFrame) -> DataFrame:
    """One row (conv_id, marks, sizes) per conversation of ``turns`` (conv_id, turn, role, text).

    ``marks`` are the turns' digests in hexadecimal, in the order of ``turn``
    (null first, ties by digest), ``sizes`` the code points of their texts. A
    null role or text is empty. Rows without a conversation id are left out,
    and repeated rows are turns of their own. A conversation is one row of
    about 40 bytes a turn.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    mark = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    turn = F.struct("turn", mark.alias("mark"), F.length(text).alias("size"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    found = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("t"))  # nulls come first inside structs
    return found.select("conv_id", F.col("t.mark").alias("marks"), F.col("t.size").alias("sizes"))


def _key(marks: Column) -> Column:
    """Bytes that sort longer conversations before the ones they start with."""
    return F.unhex(F.concat(F.array_join(marks, ""), F.lit("F" * 2 * WIDTH)))


def shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two keys have in common, their end marks not counted."""
    n = min(len(a), len(b)) // WIDTH - 1
    apart = np.frombuffer(a, f"V{WIDTH}", n) != np.frombuffer(b, f"V{WIDTH}", n)
    return int(apart.argmax()) if apart.any() else n


def sparse_table(values: np.ndarray) -> list[np.ndarray]:
    """Level k holds the least of each run of 2^k values."""
    levels = [values]
    while len(levels[-1]) > (step := 1 << len(levels) - 1):
        levels.append(np.minimum(levels[-1][:-step], levels[-1][step:]))
    return levels


def least(levels: list[np.ndarray], lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
    """The least value from ``lo`` to ``hi``, both included."""
    k = np.frexp(hi - lo + 1)[1] - 1
    out = np.empty(len(lo), levels[0].dtype)
    for level in np.unique(k):
        own = k == level
        out[own] = np.minimum(levels[level][lo[own]], levels[level][hi[own] + 1 - (1 << level)])
    return out


def extent(levels: list[np.ndarray], row: np.ndarray, depth: np.ndarray, side: int) -> np.ndarray:
    """The farthest row to the right (``side`` 1) or left (-1) that shares its first ``depth`` turns with ``row``.

    ``levels`` is the sparse table of the turns that each row shares with the
    row before it.
    """
    at = row.copy()
    for k in reversed(range(len(levels))):
        first = at + 1 if side > 0 else at - (1 << k) + 1  # of the 2^k neighbourhoods to pass
        inside = (first >= 1) & (first < len(levels[k]))
        passes = inside & (levels[k][np.where(inside, first, 0)] >= depth)
        at = np.where(passes, at + side * (1 << k), at)
    return at


def block_nodes(conv: np.ndarray, keys: list[bytes], sizes: list[np.ndarray], before: int) -> dict[str, list | np.ndarray]:
    """Every prefix of a block of sorted conversations, as columns of ``PART``.

    ``before`` is the number of turns that the first row shares with the row
    before the block, or -1 if there is none.
    """
    n = len(keys)
    turns = np.array([len(x) for x in sizes])
    shared = np.array([before, *(shared_turns(a, b) for a, b in pairwise(keys))])
    known = shared.clip(0)
    start = np.concatenate([[0], np.cumsum(turns)])
    chars = np.concatenate([[0], np.cumsum(np.concatenate([*sizes, np.empty(0, np.int64)]))]).astype(np.int64)
    levels, ids = sparse_table(shared), sparse_table(conv)

    # the prefixes that a row is the first in the block to have; the first row has all of its own
    fresh = np.append(0, shared[1:] + 1)
    each = turns - fresh + 1
    at = np.concatenate([[0], np.cumsum(each)])
    row = np.repeat(np.arange(n), each)
    depth = np.arange(at[-1]) - at[row] + fresh[row]
    hi = extent(levels, row, depth, 1)
    goes_back = (row == 0) & (depth <= before)

    above = np.flatnonzero(depth > 0)
    top = extent(levels, row[above], depth[above] - 1, -1)
    parent = np.full(len(row), -1)
    parent[above] = at[top] + depth[above] - 1 - fresh[top]

    def total(value: np.ndarray) -> np.ndarray:
        """Sum over the prefix's rows that share it with the row before them."""
        sums = np.concatenate([[0], np.cumsum(value)])
        return sums[hi + 1] - sums[row + ~goes_back]

    many = hi - row + 1
    above_chars = chars[start[row] + np.maximum(depth - 1, 0)] - chars[start[row]]
    leaves = shared < turns  # no later row goes on from the deepest prefix that a row adds
    saved = total(chars[start[:-1] + known] - chars[start[:-1]]) - (many - ~goes_back) * above_chars
    born = above[~goes_back[above]]
    out = {"depth": depth, "conv_id": least(ids, row, hi), "n_convs": many, "saved_tokens": saved,
           "n_children": np.bincount(parent[born], minlength=len(row)), "n_leaves": total(leaves) + ~goes_back}
    out["parent_conv_id"] = [int(out["conv_id"][p]) if p >= 0 else None for p in parent]

    # equal conversations lie side by side in the order of their ids and end at the same prefix
    ends: list[str | None] = [None] * len(row)
    firsts = np.flatnonzero(np.append(True, (shared[1:] < turns[1:]) | (turns[1:] != turns[:-1])))
    tops = extent(levels, firsts, turns[firsts], -1)
    for a, b, lo in zip(firsts, np.append(firsts[1:], n), tops):
        ends[at[lo] + turns[a] - fresh[lo]] = ",".join(map(str, conv[a:b].tolist()))

    # only what reaches the block's edges may go on beyond it
    is_open = goes_back | (hi == n - 1)
    names: list[bytes | None] = [None] * len(row)
    for r in np.unique(row[is_open]):
        digest, done = hashlib.md5(), 0
        for i in np.flatnonzero(is_open & (row == r)):
            digest.update(keys[r][done * WIDTH:depth[i] * WIDTH])
            done = depth[i]
            names[i] = digest.digest()
    out["node"] = names
    out["parent"] = [names[p] if p >= 0 else None for p in parent]
    out["ends"] = [e if o else None for e, o in zip(ends, is_open)]
    out["ends_sha256"] = [None if o else hashlib.sha256((e or "").encode()).hexdigest() for e, o in zip(ends, is_open)]
    return out


def _block_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first and the last key of a partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            first = first or batch.column("key")[0].as_py()
            last = batch.column("key")[-1].as_py()
    if first:
        yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "first": [first], "last": [last]})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per prefix of id lists that arrive sorted by prefix and id; a list is never held whole."""
    node = digest = None
    for batch in batches:
        for own, ids in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if own != node:
                if node is not None:
                    yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})
                node, digest = own, hashlib.sha256(ids.encode())
            else:
                digest.update(f",{ids}".encode())
    if node is not None:
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every distinct prefix of ``conversations`` (conv_id, marks, sizes; see ``sequences``).

    Returns one row per prefix, the empty one included: its length ``depth``,
    the least id ``conv_id`` of the conversations that start with it and that
    of the prefix one turn shorter, ``n_convs`` such conversations, prefixes
    one turn longer (``n_children``), prefixes from here on that none continues
    (``n_leaves``), the characters that storing repeated turns once would save
    from here on (``saved_tokens``), and ``ends_sha256``, a digest of the
    comma-joined ids of the conversations that end here.

    A conversation without turns has the empty prefix only. Conversations with
    equal ids count one by one. No conversation gives no row.
    """
    spark = conversations.sparkSession
    keyed = conversations.select("conv_id", F.col("sizes").cast("array<long>").alias("sizes"), _key(F.col("marks")).alias("key"))
    keyed = materialize(keyed.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id"))
    edges = keyed.select("key").mapInArrow(_block_edges, "part long, first binary, last binary").orderBy("part")
    before, last = {}, None
    for edge in edges.toLocalIterator():  # the driver keeps one number a partition
        before[edge.part] = -1 if last is None else shared_turns(last, edge.first)
        last = edge.last

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared, last = before.get(TaskContext.get().partitionId(), -1), None
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch.column("key").to_pylist()
            shared = shared if last is None else shared_turns(last, keys[0])
            sizes = [np.array(x, np.int64) for x in batch.column("sizes").to_pylist()]
            yield pa.RecordBatch.from_pydict(block_nodes(batch.column("conv_id").to_numpy(), keys, sizes, shared), PART)
            last = keys[-1]

    path = scratch_path(spark, "prefixes")
    keyed.mapInArrow(search, PART_TYPES).write.parquet(f"{path}/parts")
    parts = spark.read.parquet(f"{path}/parts")
    ends = parts.where("ends is not null").select("node", F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("first"), "ends")
    ends = ends.repartition("node").sortWithinPartitions("node", "first").select("node", "ends").mapInArrow(
        _hash_ends, "node binary, ends_sha256 string")
    whole = parts.where("node is not null").groupBy("node").agg(
        F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in SUMS])
    whole.join(ends, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256))).write.parquet(
        f"{path}/whole")
    whole = spark.read.parquet(f"{path}/whole")

    # a prefix inside a block may hang from one that goes on, whose least id is known only now
    inner = parts.where("node is null")
    hanging = inner.where("parent is not null").select("parent", *[c for c in NODE if c != "parent_conv_id"])
    hanging = hanging.unionByName(whole.where("parent is not null").select(hanging.columns))
    above = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (inner.where("parent is null").select(*NODE).unionByName(hanging.join(above, "parent").select(*NODE))
            .unionByName(whole.where("parent is null").withColumn("parent_conv_id", F.lit(None).cast("long")).select(*NODE)))


ship_by_value(sys.modules[__name__])
