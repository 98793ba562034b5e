"""The text operators applied to the stored tables of a corpus.

Each function takes a session and the folder that holds ``documents``,
``benchmark``, ``labels`` and ``pages`` as Parquet, and returns one row per
document or page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import (collocations, decontaminate, hosts, language, licenses, main_text, mixing, ngram_model, pii, quality, simhash,
                         spotsigs)
from emporia.llm.text import id_fold

#: Parameters shared with the corpus pipeline.
SHINGLE_WORDS, MAX_BITS = 3, 2
WINDOW_WORDS = 10
SOURCE_WEIGHTS, MIX_SHARE = [5.0, 2.0, 1.0], 1.5
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SimHash fingerprint and its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), SHINGLE_WORDS, MAX_BITS)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Each document's language, learned from four fifths of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", "lang")
    held_out = id_fold(F.col("doc_id"), 5) == 0
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def benchmark_hits(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    hits = decontaminate.contamination(_table(spark, root, "documents"), _table(spark, root, "benchmark"), WINDOW_WORDS)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                       (F.col("n_hit") > 0).alias("contaminated"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                 s["end"].cast("string"))), ",")


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds personal data."""
    found = pii.personal_data(_table(spark, root, "documents").select("doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(_span_list(F.col("base")), 256).alias("base_sha256"),
                        _span_list(F.col("spans")).alias("spans"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of the sources takes from each document."""
    docs = _table(spark, root, "documents").select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(docs, SOURCE_WEIGHTS, MIX_SHARE)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def edited_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """How far each document's fingerprint stands from that of an edited copy and from the next document's.

    The edited copy ends with the start of the next document in place of the
    last quarter of its own text.
    """
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, root, "documents").select("doc_id", text.alias("text"), spotsigs.signatures(text).alias("fingerprint"))
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = F.concat(F.left("text", F.length("text") - quarter), F.left("next_text", quarter))
    pairs = spotsigs.with_next(docs, "doc_id", ["text", "fingerprint"]).select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"))
    return pairs.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "next_fingerprint",
                        spotsigs.signatures(F.col("edited")).alias("edited_fingerprint")).select(
        "doc_id", "n_chars", "edited_sha256", *[F.array_join(F.col(c).cast("array<string>"), ",").alias(c) for c in (
            "fingerprint", "edited_fingerprint")],
        spotsigs.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        spotsigs.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Each document's quality, learned from two thirds of the labelled ones."""
    docs = _table(spark, root, "documents").select("doc_id", "text", (id_fold(F.col("doc_id"), 3) == 1).alias("held_out"))
    known = _table(spark, root, "labels").select("doc_id", "quality").where(id_fold(F.col("doc_id"), 3) != 1)
    measured = docs.where(~F.col("held_out")).select("doc_id", quality.statistics(F.col("text")).alias("stats"))
    model = quality.train(measured.join(known, "doc_id"))
    scored = quality.score_quality(docs, model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages to keep by rules and host reputation.

    A page address ends with the number of the document it shows; a page is
    bad if that document is labelled as of poor quality or toxic.
    """
    pages = _table(spark, root, "pages").select("page_id", "url")
    shown = F.regexp_extract(hosts.url_parts(F.col("url"))[1], r"/([0-9]{1,18})(?:\.[a-z]+)?$", 1).try_cast("long")
    bad = ((F.col("quality") == 0) | (F.col("toxic") == 1)).cast("int")
    outcomes = pages.select("url", shown.alias("doc_id")).where("doc_id is not null").join(
        _table(spark, root, "labels"), "doc_id").select("url", bad.alias("bad"))
    return hosts.filter_urls(pages, outcomes, URL_RULES).select("page_id", "host", "path", "rule", "verdict", "bad_share")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Each document's probability under a language model of four fifths of them."""
    held_out = id_fold(F.col("doc_id"), 5) == 1
    scored = ngram_model.score_texts(_table(spark, root, "documents").select("doc_id", "text", (~held_out).alias("train")))
    return scored.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_notices(spark: SparkSession, root: str) -> DataFrame:
    """License notices in each document."""
    return licenses.scan_licenses(_table(spark, root, "documents").select("doc_id", "text")).drop("text")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of each web page."""
    found = main_text.extract_text(_table(spark, root, "pages").select("page_id", "url", "html"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def phrase_ranking(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    found = collocations.collocations(_table(spark, root, "documents").select("lang", "text"))
    return collocations.strongest(found, 2000).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
