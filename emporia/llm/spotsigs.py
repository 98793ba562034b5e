"""Document fingerprints from spot signatures.

A signature is the chain of content words that follows a common word. Common
words are spread over running text but rare in menus and tables, so prose has
the most signatures. Where no common word is near, as in tables, code and
other languages, chains start at words chosen by their hash, so every part of
a text counts. Everything runs on built-in DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emporia.llm.text import SPACED_WORD, columns_beside, let
from emporia.operators.joins import bounded_broadcast
from emporia.session import materialize

#: Frequent words of English, German, French and Spanish.
ANCHORS = [
    "a", "an", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "of", "on", "or", "that", "the",
    "this", "to", "was", "with",
    "als", "auch", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist", "mit", "nicht", "sich",
    "und", "von", "zu",
    "avec", "dans", "de", "du", "en", "est", "et", "la", "le", "les", "par", "pas", "pour", "que", "qui", "sur", "un", "une",
    "con", "del", "el", "los", "las", "para", "por", "se", "su", "y",
]
CHAIN = 3
#: Marks that may enclose or follow a common word.
MARKS = ".,;:!?\"'()[]{}<>*_`-\u2013\u2014\u2026\u00ab\u00bb\u2018\u2019\u201c\u201d\u201e"
#: Documents put in order by one task.
ROWS_PER_RUN = 4_096
MOST_RANGES = 256
#: Sets that share a signature and are compared by one task.
SETS_PER_SEARCH = 10_000
#: Guards bounds against rounding; set sizes differ by far more.
SLACK = 1e-9


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """The sorted set of hashed signatures of a whole text.

    The start of the text counts as an anchor, so any text with a content
    word has a signature; at its end chains are shorter. Content words that no
    anchor's chain reaches start one themselves where their hash is the least
    among the two words on either side. Texts of anchors only have their whole
    sequence as the one signature; without words (or null) the set is empty.
    """
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(SPACED_WORD), F.lit(0))

    def spots(w: Column) -> Column:
        at = F.filter(F.transform(w, lambda x, i: F.when(~F.btrim(x, F.lit(MARKS)).isin(ANCHORS), i)), lambda i: i.isNotNull())

        def chains(c: Column) -> Column:
            def least(i: Column) -> Column:
                near = [F.when(F.get(w, i + n).isNotNull(), F.xxhash64(F.get(w, i + n))) for n in (-2, -1, 1, 2)]
                return F.xxhash64(F.get(w, i)) <= F.least(*near)

            def spot(i: Column, k: Column) -> Column:
                before = F.coalesce(F.when(k > 0, F.get(c, k - 1)), F.lit(-1))
                out_of_reach = F.when(k >= chain, i - F.get(c, k - chain) == chain).otherwise(False)
                follow = [F.get(w, F.get(c, k + n)) for n in range(1, chain)]
                return F.when((k == 0) | (i - before > 1) | (out_of_reach & least(i)),
                              F.xxhash64(F.when(i > 0, F.get(w, i - 1)), F.get(w, i), *follow))
            found = F.filter(F.transform(c, spot), lambda h: h.isNotNull())
            return F.when((F.size(w) > 0) & (F.size(c) == 0), F.array(F.xxhash64(w))).otherwise(found)
        return let(at, chains)
    return F.sort_array(F.array_distinct(let(words, spots)))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; two empty sets are alike."""
    both = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - both
    return F.when(either == 0, 1.0).otherwise(both / either)


def similar_sets(sets: DataFrame, least: float = 0.8) -> DataFrame:
    """All pairs of ``sets`` (class_id, fingerprint) with a Jaccard similarity of ``least`` or more.

    Returns (a, b, likeness), ``a`` having at most as many signatures. Two such
    sets share one of their rarest signatures, so only those are looked up,
    among sets whose sizes allow the similarity and only as long as the
    signatures that remain can still reach it. A signature of many sets is
    searched in several tasks. Class ids must be unique; empty sets have no pairs.
    """
    each = sets.select("class_id", F.size("fingerprint").alias("n"), F.explode("fingerprint").alias("sig"))
    shared = each.groupBy("sig").agg(F.count(F.lit(1)).alias("f")).where("f > 1")
    ranked = each.join(shared, "sig").groupBy("class_id", "n").agg(F.sort_array(F.collect_list(F.struct("f", "sig"))).alias("sigs"))
    k = F.size("sigs")  # a set's other signatures are its own and rarer than these
    looked_up = F.greatest(F.lit(0), k - F.ceil(F.col("n") * least - SLACK).cast("int") + 1)
    part = F.floor(F.log("n") / math.log(1 / least) + SLACK) if least < 1 else F.col("n")
    rare = materialize(ranked.select("class_id", "n", part.alias("part"), (F.col("n") - k).alias("own"), F.posexplode(
        F.slice("sigs", F.lit(1), looked_up)).alias("at", "s")).select(
        "class_id", "n", "part", (F.col("n") - F.col("own") - F.col("at")).alias("rest"), "s.sig",
        F.ceil(F.col("s.f") / SETS_PER_SEARCH).alias("tasks")))
    small = rare.select("sig", "part", F.pmod(F.xxhash64("class_id"), F.col("tasks")).alias("task"), F.col("class_id").alias("a"),
                        F.col("n").alias("n_a"), F.col("rest").alias("rest_a"))
    large = rare.select("sig", F.explode(F.array("part", F.col("part") - 1)).alias("part"), "tasks", F.col("class_id").alias("b"),
                        F.col("n").alias("n_b"), F.col("rest").alias("rest_b")).withColumn(
        "task", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tasks") - 1))).drop("tasks")
    fits = (F.col("n_a") >= F.col("n_b") * least - SLACK) & (F.struct("n_a", "a") < F.struct("n_b", "b"))
    reaches = F.least("rest_a", "rest_b") >= (F.col("n_a") + F.col("n_b")) * least / (1 + least) - SLACK
    pairs = small.join(large, ["sig", "part", "task"]).where(fits & reaches).select("a", "b").distinct()
    one, other = [sets.select(F.col("class_id").alias(c), F.col("fingerprint").alias(f"__{c}")) for c in ("a", "b")]
    return pairs.join(one, "a").join(other, "b").select("a", "b", likeness(F.col("__a"), F.col("__b")).alias("likeness")).where(
        F.col("likeness") >= least)


def similar_documents(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``docs`` (text) with ``class_id``, equal for equal fingerprints, and ``n_similar``.

    ``n_similar`` counts the other rows whose fingerprints have a Jaccard
    similarity of ``least`` or more, those of the same class included. Rows
    without words (or null) form one class. Repeated rows count each.
    """
    prints = signatures(F.col("text"))
    marked = docs.select(*columns_beside(docs, "class_id", "n_similar"), F.md5(F.array_join(
        prints.cast("array<string>"), ",").cast("binary")).alias("class_id"), prints.alias("__print"))
    sets = materialize(marked.groupBy("class_id").agg(F.any_value("__print").alias("fingerprint"), F.count(F.lit(1)).alias("rows")))
    pairs = materialize(similar_sets(sets, least).select("a", "b"))
    links = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    rows = sets.select("class_id", "rows")
    more = links.join(rows.withColumnRenamed("class_id", "b"), "b").groupBy(F.col("a").alias("class_id")).agg(F.sum("rows").alias("more"))
    counts = rows.join(more, "class_id", "left").select(
        "class_id", (F.col("rows") - 1 + F.coalesce("more", F.lit(0))).alias("n_similar"))
    return marked.drop("__print").join(counts, "class_id").select(*columns_beside(docs, "class_id", "n_similar"), "class_id", "n_similar")


def with_next(rows: DataFrame, key: str, wanted: list[str]) -> DataFrame:
    """Add ``next_<c>`` for each wanted column: its value in the row with the next greater ``key``.

    The row after the last is the first. Keys are cut into runs of about
    ``ROWS_PER_RUN`` rows at approximate quantiles, and further in equal steps,
    so no task orders the whole table; each run also gets the first row of the
    next one. Equal keys follow each other in any order; null keys come first.
    """
    n = rows.count()
    if n == 0:
        return rows.select("*", *[F.col(c).alias(f"next_{c}") for c in wanted])
    runs = -(-n // ROWS_PER_RUN)
    ranges = min(runs, MOST_RANGES)
    cuts = rows.agg(F.min(key).alias("low"), F.max(key).alias("high"), F.percentile_approx(
        key, [k / ranges for k in range(1, ranges)] or [0.5], 10_000).alias("mid")).first()
    lows = sorted({cuts.low, *(cuts.mid if ranges > 1 else [])}) if cuts.low is not None else [0]
    highs = [*lows[1:], (cuts.high if cuts.high is not None else 0) + 1]
    steps = -(-runs // ranges)
    low, high = [F.array(*[F.lit(x).cast("long") for x in xs]) for xs in (lows, highs)]

    def run_of(r: Column) -> Column:
        inside = (F.col(key) - F.get(low, r)).cast("double") / (F.get(high, r) - F.get(low, r)) * steps
        return r.cast("long") * steps + F.least(F.lit(steps - 1), F.floor(inside))
    own = let(F.size(F.filter(low, lambda x: x <= F.col(key))) - 1, run_of)
    placed = rows.withColumn("__run", F.coalesce(F.when(F.col(key).isNotNull(), own), F.lit(0).cast("long")))
    firsts = placed.groupBy("__run").agg(F.min(F.struct(F.col(key).isNotNull(), F.col(key).alias("k"))).alias("first"))
    in_order = Window.orderBy("__run")  # one row per run
    before = F.coalesce(F.lag("__run").over(in_order), F.max("__run").over(Window.partitionBy()))
    firsts = bounded_broadcast(materialize(firsts.select(F.col("first.k").alias("__first"), before.alias("__before"))), 1_000_000)
    guests = (placed.join(firsts, F.col(key).eqNullSafe(F.col("__first"))).withColumn("__run", F.col("__before"))
              .drop("__first", "__before").withColumn("__guest", F.lit(True)))
    order = Window.partitionBy("__run").orderBy("__guest", F.col(key).asc_nulls_first())
    return (placed.withColumn("__guest", F.lit(False)).unionByName(guests)
            .select("*", *[F.lead(c).over(order).alias(f"next_{c}") for c in wanted])
            .where(~F.col("__guest")).drop("__run", "__guest"))
