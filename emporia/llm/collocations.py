"""Phrases whose words belong together, mined as relations of occurrences.

Set-oriented mining after Houtsma and Swami: the occurrences of all words are
stored sorted by piece of text and position. Merging the relation with itself
at the next position gives the occurrences of pairs; counting them by group
and keeping only frequent groups gives the relation that the next length is
merged from. A phrase of k + 1 words is thus two frequent phrases of k words,
one position apart.

The stored relation comes in blocks: the occurrences in order, as numbers into
the block's own list of groups. So the merge is a shift by one inside a block,
each group leaves its block as one counted row however often it occurs, and
the frequent ones come back to the blocks they are in through a join.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporia.session import scratch_path, ship_by_value

#: Words of a block; a block grows beyond it only to hold its last text whole.
WORDS_PER_BLOCK = 1 << 22
#: Bytes of a text that are cut into words at once.
BYTES_AT_ONCE = 1 << 22
#: Pieces of text end at these characters. The byte that stands for them is in no text.
PIECE_ENDS, END = b".,;:!?\n\x0b\x0c\r", b"\xff"
LETTERS = bytes(range(ord("A"), ord("Z") + 1))
PLAIN = bytes.maketrans(LETTERS + PIECE_ENDS, LETTERS.lower() + END * len(PIECE_ENDS))
#: A group's place is its block's number followed by its own in ITEM_BITS bits; a task has up to 2^BLOCK_BITS blocks.
ITEM_BITS, BLOCK_BITS = 31, 12
#: A block's occurrences are one row with packed ``items``, its groups one row each.
WORD_ROWS = pa.schema({"place": pa.int64(), "items": pa.binary(), "lang": pa.string(), "word": pa.binary(), "n": pa.int64()})
WORD_TYPES = "place long, items binary, lang string, word binary, n long"
PAIR_ROWS = pa.schema({"place": pa.int64(), "items": pa.binary(), "left": pa.int64(), "right": pa.int64(), "n": pa.int64()})
PAIR_TYPES = "place long, items binary, left long, right long, n long"


class Numbers(dict):
    """Numbers the words of one language as they come; all languages of a block share one list."""

    def __init__(self, lang: str, words: list[tuple[str, bytes]]):
        super().__init__({END: -1})
        self.lang, self.words = lang, words

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append((self.lang, word))
        return number


def _slices(text: bytes) -> Iterator[bytes]:
    """``text`` in parts that end between words."""
    at = 0
    while at < len(text):
        cut = text.find(b" ", at + BYTES_AT_ONCE)
        cut = len(text) if cut < 0 else cut
        yield text[at:cut]
        at = cut


def _block(block: int, items: np.ndarray, schema: pa.Schema, groups: list[pa.Array]) -> Iterator[pa.RecordBatch]:
    """The rows of one block: its occurrences, then its groups."""
    yield pa.RecordBatch.from_pylist([{"place": block << ITEM_BITS, "items": zlib.compress(items.astype(np.int32), 1)}], schema)
    size = len(groups[0])
    yield pa.RecordBatch.from_arrays([pa.array((block << ITEM_BITS) + np.arange(size)), pa.nulls(size, pa.binary()), *groups], schema=schema)


def word_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of ``WORD_ROWS`` from texts (lang, text)."""
    count, words, known, parts, size = 0, [], {}, [], 0

    def done() -> Iterator[pa.RecordBatch]:
        items = np.concatenate(parts)
        n = np.bincount(items[items >= 0], minlength=len(words))
        groups = [pa.array([w[0] for w in words], pa.string()), pa.array([w[1] for w in words], pa.binary()), pa.array(n)]
        yield from _block(TaskContext.get().partitionId() << BLOCK_BITS | count, items, WORD_ROWS, groups)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
            numbers = known.get(lang) or known.setdefault(lang, Numbers(lang, words))
            for part in _slices((text.as_py() or b"").translate(PLAIN).replace(END, b" " + END + b" ")):
                found = part.split()
                parts.append(np.fromiter(map(numbers.__getitem__, found), np.int32, len(found)))
                size += len(found)
            parts.append(np.array([-1], np.int32))
            if size >= WORDS_PER_BLOCK:
                yield from done()
                count, words, known, parts, size = count + 1, [], {}, [], 0
    if parts:
        yield from done()


def merge_neighbours(items: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Merge a block's sorted occurrences with those one position on.

    ``frequent`` lists the items to keep. Returns the occurrences of pairs,
    -1 between pieces and where a neighbour is missing, and for each distinct
    pair the places of both items in ``frequent`` and its count.
    """
    place = np.full(max(items.max(initial=-1), frequent.max(initial=-1)) + 2, -1, np.int32)  # the last stands for -1
    place[frequent] = np.arange(len(frequent))
    at = place[items]
    both = (at[:-1] >= 0) & (at[1:] >= 0)
    pairs, distinct = pd.factorize(at[:-1][both] * np.int64(len(frequent)) + at[1:][both])
    out = np.full(len(both), -1, np.int32)
    out[both] = pairs
    left, right = np.divmod(distinct, max(1, len(frequent)))
    gap = (out < 0) & np.append(True, out[:-1] < 0)  # one gap says as much as many
    return out[~gap], left, right, np.bincount(pairs, minlength=len(distinct))


def pair_occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of ``PAIR_ROWS`` from blocks (block, items, known), ``known`` being the places and ids of frequent groups."""
    for batch in batches:
        for block, items, known in zip(*(batch.column(c) for c in ("block", "items", "known"))):
            place, ids = (known.values.field(i).to_numpy() for i in (0, 1))
            own = np.frombuffer(zlib.decompress(items.as_py()), np.int32)
            pairs, left, right, n = merge_neighbours(own, place & (1 << ITEM_BITS) - 1)
            yield from _block(block.as_py(), pairs, PAIR_ROWS, [pa.array(ids[left]), pa.array(ids[right]), pa.array(n)])


def frequent_phrases(docs: DataFrame, most_words: int = 5, least: int = 100) -> tuple[list[DataFrame], DataFrame]:
    """All phrases of up to ``most_words`` words that occur ``least`` times or more in a language of ``docs`` (lang, text).

    Returns one table a length, (lang, phrase, a) and for the phrases without
    their last or first word ``left``, ``left_n``, ``right`` and ``right_n``,
    and the count ``n`` of all words by language.
    """
    spark, path = docs.sparkSession, scratch_path(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text"))
    texts.mapInArrow(word_occurrences, WORD_TYPES).write.option("compression", "zstd").parquet(f"{path}/occurrences-1")
    levels: list[DataFrame] = []
    for size in range(1, most_words + 1):
        stored = spark.read.schema(WORD_TYPES if size == 1 else PAIR_TYPES).parquet(f"{path}/occurrences-{size}")
        groups = stored.where("items is null")
        keys = ["lang", "word"] if size == 1 else ["left", "right"]
        # counted and sent back to the blocks in one shuffle; a group has one row a block, and its first place is its id
        own = Window.partitionBy(*keys)
        groups.select(*keys, "place", F.sum("n").over(own).alias("a"), F.min("place").over(own).alias("id")).where(
            F.col("a") >= least).write.parquet(f"{path}/places-{size}")
        places = spark.read.schema(groups.select(*keys, "place", F.col("n").alias("a"), F.col("n").alias("id")).schema).parquet(
            f"{path}/places-{size}")
        often = places.where("place = id").drop("place")
        if size == 1:
            totals = groups.groupBy("lang").agg(F.sum("n").alias("n"))
            named = often.withColumn("phrase", F.col("word").cast("string"))
        else:
            left, right = (levels[-1].select(F.col("id").alias(side), F.col("phrase").alias(f"{side}_phrase"), F.col("a").alias(f"{side}_n"),
                                             *(["lang"] if side == "left" else [])) for side in ("left", "right"))
            last = F.substring_index("right_phrase", " ", -1)
            named = often.join(left, "left").join(right, "right").withColumn("phrase", F.concat_ws(" ", "left_phrase", last))
        named.write.parquet(f"{path}/frequent-{size}")
        levels.append(spark.read.schema(named.schema).parquet(f"{path}/frequent-{size}"))
        if size < most_words:
            block = F.shiftright("place", ITEM_BITS).alias("block")
            known = places.groupBy(block).agg(F.collect_list(F.struct("place", "id")).alias("known"))
            stored.where("items is not null").select(block, "items").join(known, "block").mapInArrow(
                pair_occurrences, PAIR_TYPES).write.option("compression", "zstd").parquet(f"{path}/occurrences-{size + 1}")
    return levels, totals


def collocations(docs: DataFrame, most_words: int = 5, least: int = 100) -> DataFrame:
    """Phrases of ``docs`` (lang, text) whose parts occur together more often than apart.

    A-Z count as a-z; a phrase doesn't cross punctuation or a line's end.
    Candidates have 2 to ``most_words`` words and ``least`` or more
    occurrences ``a`` in their language (a null one is ``und``), overlapping
    ones included; those that never occur outside a longer candidate are left
    out. Cut into two parts that occur ``l`` and ``r`` times, a phrase among
    ``n`` words scores 1000 * a * n / (l * r), rounded down; the cut with the
    lowest score counts, the earliest of equal ones. Returns (lang, phrase, a,
    l, r, n, score). Null and empty texts hold no phrase; repeated rows count
    each time.
    """
    levels, totals = frequent_phrases(docs, most_words, least)
    counts = levels[0].select("lang", "phrase", "a")
    candidates = covered = None
    for size, level in enumerate(levels[1:], 2):
        own = level.select("lang", "phrase", "a", F.lit(size).alias("size"))
        parts = F.array(*[F.when(F.col("a") >= F.col(f"{side}_n"), F.col(f"{side}_phrase")) for side in ("left", "right")])
        inside = level.select("lang", F.explode(parts).alias("phrase")).where("phrase is not null")
        candidates = own if candidates is None else candidates.unionByName(own)
        covered = inside if covered is None else covered.unionByName(inside)
        counts = counts.unionByName(own.drop("size"))
    cuts = candidates.join(covered, ["lang", "phrase"], "left_anti").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', cut)")).withColumn(
        "rest", F.expr("substring_index(phrase, ' ', cut - size)"))
    for part, n in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(n)), ["lang", part])
    exact = {c: f"cast({c} as decimal(19, 0))" for c in ("a", "n", "l", "r")}
    score = F.expr(f"(cast(1000 * {exact['a']} as decimal(19, 0)) * {exact['n']}) div ({exact['l']} * {exact['r']})")
    lowest = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("low"))
    return lowest.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score")


def strongest(found: DataFrame, most: int) -> DataFrame:
    """The ``most`` best collocations of each language, ranked by score, then count, then phrase."""
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return found.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most)


ship_by_value(sys.modules[__name__])
