"""Near duplicates, benchmark passages, personal data and fingerprints against plain Python."""

import random
import re

import numpy as np
from samples import prose
from pyspark.sql import functions as F

from emporia.llm import decontaminate, licenses, pii, simhash, spotsigs
from emporia.llm.license_texts import NOTICES


def components(prints: list[int], max_bits: int) -> list[int]:
    root = list(range(len(prints)))

    def top(x):
        while root[x] != x:
            x = root[x]
        return x
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= max_bits:
                lo, hi = sorted((top(i), top(j)))
                root[hi] = lo
    return [top(i) for i in range(len(prints))]


def test_near_groups_equal_all_pairs():
    r = random.Random(4)
    base = [r.getrandbits(64) for _ in range(60)]
    prints = sorted({b ^ (1 << r.randrange(64)) ^ (1 << r.randrange(64)) for b in base for _ in range(12)} | set(base))
    own = np.array(prints, np.uint64)
    own = own[np.argsort(simhash.gray_rank(own))]
    first = simhash.near_groups(own, 2)
    want = components([int(x) for x in own], 2)
    assert first.tolist() == want


def test_split_blocks_lose_no_link(spark):
    r = random.Random(8)
    chain = [r.getrandbits(64)]
    for _ in range(150):  # one long chain: a group far larger than a block may be
        chain.append(chain[-1] ^ (1 << r.randrange(64)) ^ (1 << r.randrange(20)))
    prints = sorted(set(chain) | {r.getrandbits(64) for _ in range(50)})
    df = spark.createDataFrame([(x - (1 << 64) if x >> 63 else x,) for x in prints], "fp long")
    links = simhash.similar_fingerprints(df, 2, rows_per_search=40, rows_per_block=16).collect()
    at = {(x - (1 << 64) if x >> 63 else x): i for i, x in enumerate(prints)}
    root = list(range(len(prints)))
    for _ in prints:
        for u, v in links:
            root[at[u]] = root[at[v]] = min(root[at[u]], root[at[v]])
    assert root == components(prints, 2)


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    got = simhash.near_duplicates(odd_docs, 3, 2).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == odd_docs.count()
    assert [by_id[i].fp for i in (0, 1, 2)] == [0, 0, 0] and by_id[2].component_id == 0
    assert by_id[5].component_id == 4 and by_id[4].component_id == 4
    kept = [r.doc_id for r in simhash.drop_near_duplicates(odd_docs, 3, 2).collect()]
    assert 5 not in kept and 4 in kept and 1 not in kept
    assert simhash.near_duplicates(no_docs, 3, 2).count() == 0


def test_one_row_stays_of_each_group_whatever_its_ids(spark):
    a, b, c, d = (prose(i, 80) for i in range(20, 24))
    rows = [(1, a), (1, a), (2, a), (3, b), (3, b.upper()), (None, c), (None, c), (None, d), (3, d)]
    docs = spark.createDataFrame([*rows, (None, prose(24, 80))], "doc_id long, text string")
    kept = simhash.drop_near_duplicates(docs.repartition(3), 3, 2).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(1, a), (3, b), (0, c), (3, d), (0, prose(24, 80))])


def test_passages_are_found_and_cut(spark, odd_docs, no_docs):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda"
    bench = spark.createDataFrame([(1, item), (2, "Short ONE!"), (3, None), (4, "..."), (5, item)], "item_id int, text string")
    docs = spark.createDataFrame([(1, f"x, {item.upper()}. y"), (2, "a short-one b short one"), (3, "alpha beta gamma"),
                                  (4, None)], "doc_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in decontaminate.contamination(docs, bench).collect()}
    assert got == {1: (13, 11, ["1", "5"]), 2: (6, 4, ["2"]), 3: (3, 0, []), 4: (0, 0, [])}
    cut = {r.doc_id: r.text for r in decontaminate.decontaminate(docs, bench, remove="spans").collect()}
    assert cut == {1: "x, y", 2: "a b ", 3: "alpha beta gamma", 4: None}
    clean = decontaminate.decontaminate(odd_docs, bench)
    assert clean.columns == odd_docs.columns and clean.count() == odd_docs.count()
    assert decontaminate.contamination(no_docs, bench).count() == 0
    assert decontaminate.contamination(docs, bench.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_personal_data_matches_the_patterns(spark, odd_docs, no_docs):
    # made-up addresses, numbers and secrets
    texts = ["mail a.b+c@x-y.example.org, or d@e.f%g@h.i", "10.0.0.1 999.1.1.1 1.2.3.4.5.6.7.8", "card 4111 1111 1111 1111 and 4111-1111",
             "\U0001f600 +1 (743) 555-3824 call", "password=b7db7aa4a5fcc78305 and token = \"1beb58b8af68854f0e01b4ad40cdbb6ae7f578ae\"",
             "1" * 50_000, "plain words only", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    got = {r.doc_id: r for r in pii.personal_data(docs).collect()}
    for i, text in enumerate(texts):
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, text or "")]
            assert [(s.start, s.end) for s in got[i].base if s.kind == kind] == want
    assert [(s.kind, s.match) for s in got[1].base] == [("ip", "10.0.0.1"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8")]
    assert [s.match for s in got[2].base] == ["4111 1111 1111 1111"]
    assert [s.kind for s in got[4].spans] == ["secret", "secret"] and got[6].spans == []
    hidden = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert hidden[4] == 'password=[SECRET] and token = "[SECRET]"' and hidden[3] == "\U0001f600 [PHONE] call" and hidden[7] is None
    assert pii.personal_data(odd_docs).count() == odd_docs.count() and pii.personal_data(no_docs).count() == 0


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def test_cards_and_ips_in_runs_of_numbers(spark):
    r = random.Random(3)  # made-up numbers; more matches than are summed in one block
    texts = ["".join(r.choices("0123456789 -.,", [9] * 10 + [k, k, 1, 2], k=30_000)) for k in (2, 4, 8, 20)]
    texts += [" ".join(f"4111-1111-1111-1111, {r.randrange(300)}.1.2.{r.randrange(300)};" for _ in range(700)), "1" * 12, "0" * 19, "0" * 20]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in pii.personal_data(docs, pii.SpanClassifier(-1.0, [0.0] * 7, [])).collect():
        text, got = texts[row.doc_id], {k: [(s.start, s.end) for s in row.base if s.kind == k] for k in ("card", "ip")}
        runs = [(m.span(), re.sub("[ -]", "", m[0])) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)]
        assert got["card"] == [span for span, digits in runs if 12 <= len(digits) <= 19 and passes_luhn(digits)]
        ips = [m for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)]
        assert got["ip"] == [m.span() for m in ips if all(int(part) <= 255 for part in m[0].split("."))]


def test_signatures_and_the_next_row(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(spotsigs, "ROWS_PER_RUN", 7)
    monkeypatch.setattr(spotsigs, "MOST_RANGES", 5)
    keys = random.Random(2).sample(range(-500, 100_000), 90)
    rows = {r.k: r.next_v for r in spotsigs.with_next(spark.createDataFrame([(k, str(k)) for k in keys], "k long, v string"),
                                                     "k", ["v"]).collect()}
    order = sorted(keys)
    assert rows == {k: str(order[(i + 1) % len(order)]) for i, k in enumerate(order)}
    assert spotsigs.with_next(odd_docs, "doc_id", ["text"]).count() == odd_docs.count()
    assert spotsigs.with_next(no_docs, "doc_id", ["text"]).count() == 0
    text = prose(9, 200)
    docs = spark.createDataFrame([(text, text), (text, text + " and one more word"), (text, prose(10, 200)), ("", None), ("the of", "")],
                                 "a string, b string")
    near = [r[0] for r in docs.select(spotsigs.likeness(spotsigs.signatures(F.col("a")), spotsigs.signatures(F.col("b")))).collect()]
    assert near[0] == 1 and 0.9 < near[1] < 1 and near[2] < 0.1 and near[3:] == [1, 0]


def test_similar_documents_equal_all_pairs(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(spotsigs, "SETS_PER_SEARCH", 5)
    r = random.Random(11)
    texts = [None, "", "the", "one two"]
    for i in range(25):
        words = prose(i, r.choice([8, 30, 80, 200])).split()
        for _ in range(r.choice([1, 3, 12])):  # copies with some words changed, and some longer ones
            texts.append(" ".join(w if r.random() > r.choice([0, 0.01, 0.04]) else "changed" for w in words + words[:r.randrange(12)]))
    docs = spark.createDataFrame(list(enumerate(texts + texts[:9])), "doc_id long, text string")
    prints = [set(x[0]) for x in docs.orderBy("doc_id").select(spotsigs.signatures(F.col("text"))).collect()]
    for least in (0.5, 0.8, 1.0):
        want = [sum(len(a & b) >= least * len(a | b) for b in prints) - 1 for a in prints]
        got = spotsigs.similar_documents(docs, least).orderBy("doc_id").collect()
        assert [x.n_similar for x in got] == want and len({x.class_id for x in got}) == len(set(map(frozenset, prints)))
    assert spotsigs.similar_documents(odd_docs).count() == odd_docs.count() and spotsigs.similar_documents(no_docs).count() == 0


def test_texts_without_common_words_have_signatures_all_over(spark):
    r = random.Random(5)
    a, b = ([f"x{r.randrange(10_000)}" for _ in range(300)] for _ in range(2))
    pairs = [(a, a[:3] + b), (a, ["other", *a[1:]]), (a, a[:150] + b[150:]), (["0"] * 9, ["0"] * 3 + ["1"] * 6)]
    docs = spark.createDataFrame([(" ".join(x), " ".join(y)) for x, y in pairs], "a string, b string")
    sets = docs.select(spotsigs.signatures(F.col("a")).alias("a"), spotsigs.signatures(F.col("b")).alias("b"))
    same_start, same_rest, half, digits = (x[0] for x in sets.select(spotsigs.likeness(F.col("a"), F.col("b"))).collect())
    assert same_start < 0.1 and same_rest > 0.9 and 0.2 < half < 0.5 and digits < 1
    assert len(sets.first().a) > 40
    marked = spark.createDataFrame([("stone (the) river market",), ("stone the, river market",)], "t string")
    assert [len(x[0]) for x in marked.select(spotsigs.signatures(F.col("t"))).collect()] == [2, 2]


def test_notices_are_found_with_gaps(odd_docs, no_docs, spark):
    docs = spark.createDataFrame([(1, "é. Released under the MIT License. x"), (2, "This work is now licensed under the GNU General "
                                  "Public License, version 3"), (3, "a license to print")], "doc_id long, text string")
    got = {r.doc_id: [(x.license, x.start, x.end) for x in r.licenses] for r in licenses.scan_licenses(docs).collect()}
    assert got[1] == [("MIT", 3, 33)] and got[2][0][0] == "GPL-3.0" and got[3] == []
    assert licenses.scan_licenses(odd_docs).count() == odd_docs.count() and licenses.scan_licenses(no_docs).count() == 0


def test_every_license_text_is_found_also_with_words_changed(spark):
    r = random.Random(6)
    rows = []
    for name, texts in NOTICES.items():
        for text in texts:
            words = text.split()
            changed = [w if i % 12 or len(words) < 20 else "other" for i, w in enumerate(words, 1)]
            rows += [(name, f"{prose(1, 30)}\n{text}\n{prose(2, 30)}"), (name, " ".join(changed)),
                     (name, f"{prose(r.randrange(99), 40)} {' '.join(changed)}. Thanks!")]
    rows += [("MIT", "Released under MIT License"), ("Apache-2.0", "licensed under Apache License, Version 2.0"),
             (None, "Released under the Sunny License"), (None, "Licensed under the GNU General Public License, version 7"),
             (None, prose(7, 5_000)), (None, "the permission notice shall be included in all copies"), ("MIT", NOTICES["MIT"][2].upper())]
    docs = spark.createDataFrame(rows, "name string, text string")
    for row in licenses.scan_licenses(docs).collect():
        assert [x.license for x in row.licenses] == ([row.name] if row.name else []), (row.text, row.licenses)
        assert all(0.8 <= x.coverage <= 1 and 0 <= x.start < x.end <= len(row.text) for x in row.licenses)
    found = licenses.scan_licenses(docs.where("name = 'MIT'")).first()
    assert found.text[found.licenses[0].start:found.licenses[0].end] in NOTICES["MIT"]
