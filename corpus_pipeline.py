"""From raw documents to a training mix, one operator after the other.

Each stage takes (spark, docs, folder) and returns the documents it keeps; the
folder holds the tables beside the documents. ``run`` writes every stage as
Parquet and reads it back, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emporia.llm import decontaminate, language, mixing, pii, simhash
from emporia.llm.queries import MAX_BITS, MIX_SHARE, SHINGLE_WORDS, SOURCE_WEIGHTS, WINDOW_WORDS
from emporia.llm.text import columns_beside
from emporia.session import scratch_path


def keep_known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop texts without letters and those not spelled like any of the corpus's languages."""
    found = language.identify(docs, language.train(docs), language.learn_spelling(docs))
    return found.where(F.col("lang_pred") != language.UNKNOWN).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the least id of each near-duplicate group."""
    return simhash.drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontaminate.decontaminate(docs, spark.read.parquet(f"{root}/benchmark.parquet"), WINDOW_WORDS)


def hide_personal_data(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data and secrets in the texts by their kind."""
    return pii.redact(docs).withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; one row per copy, numbered in ``copy``."""
    sized = docs.select(*columns_beside(docs, "size", "copy"), mixing.word_count(F.col("text")).alias("size"))
    mixed = mixing.mix(sized, SOURCE_WEIGHTS, MIX_SHARE).where("copies > 0")
    return (mixed.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .drop("size", "source_size", "target", "copies"))


STAGES = [
    ("language", keep_known_language),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", hide_personal_data),
    ("mix", mix_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root`` and return the mix."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
