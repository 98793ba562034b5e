"""The corpus pipeline on made-up documents: every stage alone and all in a row."""

import random
import string

import corpus_pipeline as pipeline
import pytest
from pyspark.sql import functions as F
from samples import prose

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with documents that each stage has something to do with, and repeated and missing ids."""
    texts = [prose(i, 80) for i in range(40)]
    texts += [texts[3], texts[3] + " end", f"{prose(90)} {PASSAGE} {prose(91)}", prose(92) + " write to jo@example.org", "12 34", None]
    rows = [(i, t, "en", "ab"[i % 2], len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, prose(93), "en", "a", 9), (7, prose(94), "en", None, 9), rows[5]]
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCUMENT).write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id int, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_decisions_of_all_stages_take_effect(spark, corpus):
    got = pipeline.run(spark, corpus)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "copy"]
    rows = got.collect()
    kept = {r.doc_id for r in rows}
    assert not kept & {40, 42, 44, 45}  # a copy, a benchmark passage, no letters, no text
    assert all("@" not in r.text for r in rows)
    assert {r["copy"] for r in rows} <= {1, 2}


def test_texts_in_no_known_language_go(spark, corpus):
    # made-up languages of a few syllables each, and random letters
    parts = {"aa": ["ka", "ro", "mi", "tu", "len"], "bb": ["sch", "ung", "eit", "ver", "ol"], "cc": ["eau", "oui", "ais", "ent", "gny"]}
    r = random.Random(1)

    def text(k, words=25):
        return " ".join("".join(r.choices(parts[k], k=2)) for _ in range(words))
    rows = [(i, text(k), k) for i, k in enumerate(["aa", "bb"] * 60)]
    stay = [(200, text("aa", 1), None), (201, text("bb", 2), None), (202, f"{text('aa', 15)} {text('bb', 10)}", None)]
    go = [(300 + i, text("cc"), None) for i in range(5)]
    go += [(400 + i, " ".join("".join(r.choices(string.ascii_lowercase, k=6)) for _ in range(25)), None) for i in range(5)]
    docs = spark.createDataFrame([*rows, *stay, *go], "doc_id long, text string, lang string")
    kept = {x.doc_id for x in pipeline.keep_known_language(spark, docs, corpus).collect()}
    assert kept == {x[0] for x in [*rows, *stay]}


def test_the_mix_takes_each_row_by_itself(spark, corpus):
    docs = spark.read.parquet(f"{corpus}/documents.parquet").where("text is not null")
    mixed = pipeline.mix_sources(spark, docs, corpus)
    most = {(r.doc_id, r.text): r["count"] for r in docs.groupBy("doc_id", "text").count().collect()}
    taken = mixed.groupBy("doc_id", "text").count().collect()
    assert all(r["count"] <= 2 * most[r.doc_id, r.text] for r in taken)
    words = mixed.agg(F.sum(F.size(F.split("text", " ")))).first()[0]
    assert words == pytest.approx(1.5 * docs.agg(F.sum(F.size(F.split("text", " ")))).first()[0], rel=0.05)


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, corpus, odd_docs, no_docs, name, stage):
    docs = odd_docs.withColumn("n_chars", F.lit(None).cast("long")).withColumn("size", F.lit("x")).withColumn("copies", F.lit("y"))
    assert stage(spark, docs, corpus).count() <= 2 * docs.count()
    assert stage(spark, no_docs.withColumn("n_chars", F.lit(0).cast("long")), corpus).count() == 0
