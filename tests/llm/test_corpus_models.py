"""Trained operators: held-out accuracy, probability laws and odd rows."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from samples import prose

from emporia.llm import hosts, language, mixing, ngram_model, quality


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    parts = {"aa": ["ka", "ro", "mi", "tu"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["eau", "oui", "ais", "ent"]}
    r = random.Random(1)
    rows = [(i, " ".join("".join(r.choices(parts[k], k=3)) for _ in range(25)), k) for i, k in enumerate(list(parts) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language.identify(docs.where("doc_id >= 120"), language.train(docs.where("doc_id < 120")))
    assert found.where("lang = lang_pred and score between 0.5 and 1").count() == 60
    odd = {x.doc_id: x.lang_pred for x in language.identify(odd_docs, language.train(odd_docs)).collect()}
    assert [odd[i] for i in (0, 1, 2, 8)] == ["und"] * 4 and odd[4] == "en"
    assert language.train(no_docs) is None and language.identify(odd_docs, None).where("lang_pred = 'und'").count() == 12


def test_scores_follow_the_counts(odd_docs, odd_rows, no_docs):
    docs = odd_docs.withColumn("train", F.coalesce(F.col("doc_id") != 6, F.lit(True)))
    got = ngram_model.score_texts(docs).collect()
    tokens = {r[0]: [*(r[1] or "").encode().lower().split(), None] for r in odd_rows}
    counts = Counter(w for r in odd_rows if r[0] != 6 for w in tokens[r[0]])
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(odd_rows)
    for r in got:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(counts[w] > 0 for w in own), total)
        assert r.base_score == pytest.approx(base) and r.score < 0
    assert ngram_model.score_texts(no_docs.withColumn("train", F.lit(True))).count() == 0


def test_rare_words_are_counted_where_they_meet(spark, monkeypatch):
    docs = spark.createDataFrame([(i, prose(i), i % 5 > 0) for i in range(40)], "doc_id long, text string, train boolean")
    whole = {r.doc_id: r.score for r in ngram_model.score_texts(docs).collect()}
    monkeypatch.setattr(ngram_model, "ROWS_PER_PART", 300)
    split = {r.doc_id: r.score for r in ngram_model.score_texts(docs).collect()}
    assert split == pytest.approx(whole)


def test_pairs_of_rare_words_have_their_own_estimate(spark, monkeypatch):
    r = random.Random(3)
    names = [" ".join(f"w{r.randrange(150)}" for _ in range(4)) for _ in range(60)]
    docs = spark.createDataFrame([(i, f"{prose(i, 20)} {r.choice(names)} {prose(-i, 9)} {r.choice(names)}", i % 5 > 0) for i in range(300)],
                                 "doc_id long, text string, train boolean")
    whole = {r.doc_id: (r.n_known, r.base_score, r.score) for r in ngram_model.score_texts(docs).collect()}
    monkeypatch.setattr(ngram_model, "FREQUENT", 100)
    monkeypatch.setattr(ngram_model, "ROWS_PER_PART", 2_000)
    split = {r.doc_id: (r.n_known, r.base_score, r.score) for r in ngram_model.score_texts(docs).collect()}
    assert all(split[i] == pytest.approx(whole[i]) for i in whole)


def test_quality_rules_find_shouting(spark, odd_docs, no_docs):
    rows = [(i, prose(i) if i % 3 else prose(i).upper().replace(" ", "!! "), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    stats = docs.select("doc_id", quality.statistics(F.col("text")).alias("stats"), "quality")
    model = quality.train(stats.where("doc_id < 160"))
    scored = quality.score_quality(docs.where("doc_id >= 160"), model)
    assert scored.where("(score >= 0.5) = (quality = 1)").count() == 80
    assert quality.score_quality(odd_docs, model).where("score between 0 and 1").count() == 12
    assert quality.train(stats.limit(0)).bias == 0


def test_hosts_are_shrunk_towards_their_domain(spark):
    rules = {"net/": "block", "good.net/en/": "allow"}
    urls = ["http://A.net/x", "http://b.good.net/en/1", "http://good.net/de", None, "no scheme", "https://new.bad.org/1", "http://ok.com/?q"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = [(f"http://h{i % 9}.bad.org/{i}", 1) for i in range(900)] + [(f"http://h{i % 9}.fine.com/{i}", 0) for i in range(900)]
    got = {r.page_id: r for r in hosts.filter_urls(pages, spark.createDataFrame(seen, "url string, bad int"), rules).collect()}
    assert [got[i].rule for i in range(3)] == ["net/", "good.net/en/", "net/"]
    assert [got[i].verdict for i in range(7)] == ["block", "allow", "block", "allow", "allow", "block", "allow"]
    assert (got[0].host, got[0].path, got[6].path, got[4].host) == ("a.net", "/x", "/", "")
    assert hosts.filter_urls(pages.limit(0), pages.limit(0).withColumn("bad", F.lit(1)), rules).count() == 0


def test_sites_under_long_suffixes_are_judged_apart(spark):
    seen = [(f"http://h{i % 9}.{site}/{i}", int("bad" in site)) for site in ("bad.co.uk", "fine.co.uk", "good.co.uk", "bad.github.io",
                                                                            "fine.github.io", "good.github.io") for i in range(300)]
    hosts_asked = ["blog.bad.co.uk", "blog.fine.co.uk", "new.bad.github.io", "new.good.github.io", "co.uk"]
    pages = spark.createDataFrame([(h, f"http://{h}/1") for h in hosts_asked], "page_id string, url string")
    got = {r.page_id: r.verdict for r in hosts.filter_urls(pages, spark.createDataFrame(seen, "url string, bad int"), {"none/": "block"}).collect()}
    assert [got[h] for h in hosts_asked] == ["block", "allow", "block", "allow", "allow"]


def test_mix_meets_targets_and_reruns_agree(spark, odd_docs, no_docs):
    r = random.Random(6)
    rows = [(i, None if i % 11 == 0 else "abcde"[min(4, i % 7)], int(r.paretovariate(1) * 20)) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    first = mixing.mix(docs, [5.0, 2.0, 1.0], 1.5).collect()
    taken, target = Counter(), {}
    for x in first:
        taken[x.source] += x.copies * x["size"]
        target[x.source] = x.target
        assert 0 <= x.copies <= 2
    assert sum(target.values()) == pytest.approx(1.5 * sum(x[2] for x in rows))
    assert all(taken[s] == pytest.approx(t, rel=0.01) for s, t in target.items())
    assert sorted(map(str, first)) == sorted(map(str, mixing.mix(docs.repartition(5), [5.0, 2.0, 1.0], 1.5).collect()))
    sized = odd_docs.withColumn("size", mixing.word_count(F.col("text")))
    assert mixing.mix(sized, [1.0], 1.5).count() == 12
    assert mixing.mix(no_docs.withColumn("size", F.lit(0).cast("long")), [1.0], 1.5).count() == 0
