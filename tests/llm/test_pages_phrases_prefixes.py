"""Main text of pages, collocations and shared openings, against plain Python on small rows that the tests make up."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from samples import prose

from emporia.llm import collocations, main_text, prefixes

LONG = "A paragraph of running text that goes on for a while, with commas and some more words in it."


@pytest.mark.parametrize("html, want", [
    (f"<body><nav><a>Home</a></nav><article><h1>Title</h1><p>{LONG}<p>Short.<p><b>{LONG}</b></article><footer>end</footer>",
     f"Title\n{LONG}\nShort.\n{LONG}"),
    (f"<body><div id='top'><a>Home</a> <a>News</a></div><div class=text><h2>Title</h2><p>{LONG}</p><p>No.</p><p>{LONG}</p></div>"
     "<ul><li><a>a</a><li><a>b</a></ul>", f"Title\n{LONG}\nNo.\n{LONG}"),
    (f"<main>{LONG}<div class='cookie-notice'>{LONG} {LONG}</div><form>Name <input></form><p>{LONG}<section id='comments'><p>{LONG}"
     "</section><aside>more</aside></main>", f"{LONG}\n{LONG}"),
    (f"<article class='with-sidebar'><p>a &amp;amp; b&nbsp;&eacute;\n\t c<br>d<script>var p = '</p>{LONG}';</script></p></article>", "a &amp; b é c d"),
    (f"<article><section><p>{LONG}</section><section><p>x</section></article><article><p>{LONG}</article>", f"{LONG}\nx\n{LONG}"),
    ("only text", "only text"), ("<p>never closed <b>", "never closed"), ("", ""), ("<nav>menu</nav>", ""), (" <!-- no end <p>x", ""),
    ("a<![if IE]> b", "a b"), (f"<div/>{LONG}</div></p></article>{LONG}", f"{LONG}\n{LONG}"),
])
def test_main_text(html, want):
    assert main_text.main_text(html) == want


def test_odd_markup_is_read_in_linear_time():
    for piece in ("<a ", "<!--", "</", "<![", "<div>", "<p class='ad'>x", "&#", "<article>x "):
        assert isinstance(main_text.main_text(piece * 20_000), str)


def test_pages_keep_their_other_columns(spark):
    rows = [(1, "u", None, "mine"), (1, "u", None, "mine"), (None, None, "<p>x", None), (3, "u", f"<p>{'word ' * 300_000}", "m")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = main_text.extract_text(pages)
    assert got.columns == ["page_id", "url", "text"]
    assert sorted(map(len, (r.text for r in got.collect()))) == [0, 0, 1, 1_499_999]
    assert main_text.extract_text(pages.limit(0)).count() == 0


def brute_collocations(rows, least, most_words=5):
    count, total = Counter(), Counter()
    lower = {c: c + 32 for c in range(65, 91)}
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            count.update((lang or "und", tuple(words[i:i + k])) for k in range(1, most_words + 1) for i in range(len(words) - k + 1))
    candidates = {k: a for k, a in count.items() if a >= least and len(k[1]) > 1}
    inside = {(lang, p[i:j]) for (lang, p), a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
              if j - i < len(p) and a >= count[lang, p[i:j]]}
    out = set()
    for (lang, p), a in candidates.items():
        if (lang, p) not in inside:
            left, right = [[count[lang, x] for x in (p[:k], p[k:])] for k in range(1, len(p))], total[lang]
            score, _, l, r = min((1000 * a * right // (x * y), k, x, y) for k, (x, y) in enumerate(left))
            out.add((lang, " ".join(p), a, l, r, right, score))
    return out


@pytest.mark.parametrize("block", [1 << 21, 40])
def test_collocations_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(collocations, "WORDS_PER_BLOCK", block)
    monkeypatch.setattr(collocations, "BYTES_AT_ONCE", 50)
    r = random.Random(5)
    phrases = ["Red river stone", "a a a a a a", "über den Fluß; und", "one\ttwo  three!four", "x\x0by", "\x1c nbsp\xa0word"]
    rows = [(r.choice(["en", "de", None]), " ".join(r.choice([*phrases, prose(r.randrange(9), 5)]) for _ in range(12))) for _ in range(60)]
    rows += [("en", None), ("en", ""), ("fr", " \t."), rows[0], rows[0]]
    docs = spark.createDataFrame([(*x, "clash") for x in rows], "lang string, text string, word string")
    got = collocations.collocations(docs, least=6)
    assert got.columns == ["lang", "phrase", "a", "l", "r", "n", "score"]
    found = [tuple(x) for x in got.collect()]
    assert set(found) == brute_collocations(rows, 6) and len(set(found)) == len(found) > 50
    best = collocations.strongest(got, 3).where("lang = 'en'").collect()
    assert [(-x.score, -x.a, x.phrase) for x in sorted(best, key=lambda x: x["rank"])] == sorted(
        (-x[6], -x[2], x[1]) for x in found if x[0] == "en")[:3]
    assert collocations.collocations(docs.limit(0)).count() == 0


def brute_prefixes(talks):
    """Every prefix of lists of (role, text) by id, from its definition."""
    members, ends, longer = defaultdict(list), defaultdict(list), defaultdict(set)
    for c, talk in talks:
        for d in range(len(talk) + 1):
            members[talk[:d]].append(c)
            if d:
                longer[talk[:d - 1]].add(talk[:d])
        ends[talk].append(c)
    leaves, saved = Counter(), Counter()
    for p, own in members.items():
        for d in range(len(p) + 1):
            leaves[p[:d]] += not longer[p]
            saved[p[:d]] += (len(own) - 1) * len(p[-1][1]) if p else 0
    return sorted((min(own), len(p), min(members[p[:-1]]) if p else -1, len(own), len(longer[p]), leaves[p], saved[p],
                   hashlib.sha256(",".join(map(str, sorted(ends[p]))).encode()).hexdigest()) for p, own in members.items())


@pytest.mark.parametrize("rows_per_block", [10_000, 7, 1])
def test_prefixes_equal_brute_force(spark, rows_per_block):
    r = random.Random(rows_per_block)
    talks = {}
    for c in range(150):  # made-up turns: many shared openings, and one talk held by a third of all
        base = talks[r.randrange(c)] if c and r.random() < 0.7 else ()
        talks[c * 3] = talks[c] = () if c % 50 == 7 else (("user", "hello there"),) * 2 if c % 3 == 0 else (
            base[:r.randrange(4)] + tuple((r.choice(["user", "bot"]), prose(r.randrange(4), 3)) for _ in range(r.randrange(1, 4))))
    rows = [(c, i or None, role, text, "x") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth string")
    own = prefixes.sequences(turns)
    empty = spark.createDataFrame([(c, [], []) for c, talk in talks.items() if not talk], own.schema)
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_block)
    try:
        got = prefixes.prefix_tree(own.unionByName(empty)).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    found = sorted((x.conv_id, x.depth, -1 if x.parent_conv_id is None else x.parent_conv_id, *x[3:]) for x in got)
    assert found == brute_prefixes(talks.items())


def test_odd_turns(spark):
    schema = "conv_id long, turn int, role string, text string"
    rows = [(1, 2, None, None), (1, None, "user", "b"), (1, 2, None, None), (None, 1, "user", "lost"), (2, 5, "user", "b"), (2, 6, "", "")]
    got = {(x.conv_id, x.depth): x for x in prefixes.prefix_tree(prefixes.sequences(spark.createDataFrame(rows, schema))).collect()}
    assert set(got) == {(1, 0), (1, 1), (1, 2), (1, 3)}
    assert got[1, 2].n_convs == 2 and got[1, 3].n_convs == 1 and got[1, 0].saved_tokens == 1
    assert prefixes.prefix_tree(prefixes.sequences(spark.createDataFrame([], schema))).count() == 0
