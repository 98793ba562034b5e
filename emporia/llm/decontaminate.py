"""Benchmark decontamination: find test passages in training text.

The benchmark's word windows form a set that is broadcast to every task; each
document's own windows are looked up in it by hash and verified word by word.
Words inside any verified window are hit. Everything runs on built-in
DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.text import let, row_key
from emporia.operators.joins import bounded_broadcast
from emporia.session import materialize

#: A word is a run of ASCII letters, digits and characters beyond ASCII; all other ASCII characters part words.
SEPARATORS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
RAW_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Benchmark windows broadcast at a time; a larger benchmark is searched in blocks of this size.
WINDOWS_PER_BLOCK = 1_000_000


def _words(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    spaced = F.translate(F.coalesce(text, F.lit("")), SEPARATORS + ascii_uppercase, " " * len(SEPARATORS) + ascii_lowercase)
    return F.array_remove(F.split(spaced, " "), "")


def benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows (window, n, h, items) of ``benchmark`` (item_id, text).

    An item with fewer than ``window_words`` words is one window; one without
    words has none.
    """
    def cut(words: Column) -> Column:
        n = F.least(F.size(words), F.lit(window_words))
        starts = F.when(n > 0, F.sequence(F.lit(1), F.size(words) - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.slice(words, i, n))

    return (benchmark.select("item_id", F.explode(let(_words(F.col("text")), cut)).alias("window"))
            .groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))
            .select("window", F.size("window").alias("n"), "items"))


def _hash_of(words: str, start: Column | int, n: int) -> Column:
    """Hash of ``n`` words from a place; plain element access keeps it in generated code."""
    return F.xxhash64(*[F.get(F.col(words), start + F.lit(k)) for k in range(n)])


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = 10,
                  windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """Verified hits per document: (_row, spans, items).

    ``_row`` is the key of doc_id and text; ``spans`` are the sorted distinct
    (start, end) word ranges of the windows found, ``items`` the item ids.
    """
    windows = materialize(benchmark_windows(benchmark, window_words))
    sizes = {r["n"]: r["count"] for r in windows.groupBy("n").count().collect()}  # at most window_words lengths
    texts = docs.select(row_key(F.col("doc_id"), F.xxhash64("text")).alias("_row"), _words(F.col("text")).alias("words"))
    scanned = texts.select("_row", "words", F.posexplode_outer("words").alias("start", "_word"))
    found = []
    for n, count in sorted(sizes.items()):
        own = windows.where(F.col("n") == n).select("window", "items", _hash_of("window", F.lit(0), n).alias("h"))
        blocks = -(-count // windows_per_block)
        for block in range(blocks):
            part = own.where(F.pmod("h", F.lit(blocks)) == block)
            # inside coalesce the comparison is no join key, so only rows with an equal hash are compared
            same = F.coalesce(F.slice("words", F.col("start") + 1, n) == F.col("window"), F.lit(False))
            found.append(scanned.join(F.broadcast(part), (_hash_of("words", F.col("start"), n) == F.col("h")) & same)
                         .select("_row", F.struct("start", (F.col("start") + n).alias("end")).alias("span"), "items"))
    if not found:
        return texts.limit(0).select("_row", F.array(F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")))
                                     .alias("spans"), F.array(F.lit("")).alias("items"))
    return (reduce(DataFrame.unionByName, found).groupBy("_row")
            .agg(F.sort_array(F.collect_set("span")).alias("spans"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))


def _covered(spans: Column) -> Column:
    """Words inside the union of sorted spans."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(a["end"], s["start"]))).alias("n"),
        F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"])


def contamination(docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """One row (doc_id, n_words, n_hit, items) per row of ``docs`` (doc_id, text).

    A null or empty text has no words and no hits. Repeated rows each get
    their own full result, null ids included. An empty benchmark hits nothing.
    """
    hits = find_passages(docs, benchmark, window_words)
    counted = docs.select("doc_id", row_key(F.col("doc_id"), F.xxhash64("text")).alias("_row"),
                          F.coalesce(F.regexp_count("text", F.lit(RAW_WORD)), F.lit(0)).cast("long").alias("n_words"))
    return counted.join(hits, "_row", "left").select(
        "doc_id", "n_words", F.coalesce(_covered(F.col("spans")), F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def _without(text: Column, spans: Column) -> Column:
    """``text`` less the words inside ``spans`` and the separators after them."""
    words = F.regexp_extract_all(text, F.lit(RAW_WORD), F.lit(0))
    gaps = F.split(text, RAW_WORD)
    pieces = F.transform(F.arrays_zip(words.alias("w"), F.slice(gaps, 2, F.size(words)).alias("g")), lambda p, i: F.when(
        ~F.exists(spans, lambda s: (i >= s["start"]) & (i < s["end"])), F.concat(p["w"], p["g"])).otherwise(F.lit("")))
    return F.concat(gaps[0], F.array_join(pieces, ""))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window_words: int = 10, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages, with the columns it came with.

    ``remove="documents"`` drops each document that holds a window;
    ``remove="spans"`` keeps it and cuts the hit words out of its text.
    """
    hits = bounded_broadcast(materialize(find_passages(docs, benchmark, window_words)), 100_000)
    own = row_key(docs["doc_id"], F.xxhash64(docs["text"])) == hits["_row"]
    if remove == "documents":
        return docs.join(hits, own, "left_anti")
    cut = F.when(hits["spans"].isNull(), docs["text"]).otherwise(_without(docs["text"], hits["spans"]))
    return docs.join(hits, own, "left").select(*[cut.alias(c) if c == "text" else docs[f"`{c}`"] for c in docs.columns])
