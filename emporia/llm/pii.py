"""Personal data in text: fixed patterns plus spans found by weak supervision.

Emails, IP addresses, card and phone numbers follow fixed patterns with
checks. Other candidates (secrets, local phone numbers, document numbers) are
judged by labelers that look at their shape, at a gazetteer of cue words and
at their context. Expectation-maximisation over the corpus's vote patterns
estimates how reliable each labeler is, without labelled data, and its
posteriors train a logistic classifier over votes and span shape that decides.
All text work runs on built-in DataFrame functions; only the counts of vote
patterns, a few hundred at most, reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emporia.llm.text import columns_beside, let

KINDS = ["email", "ip", "card", "phone"]
#: Possessive runs and look-behinds keep the search linear on long runs and match the same leftmost spans.
#: Runs with too few or too many digits for a card are passed over at once.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][ -])(?=(?:[0-9][ -]?){11}[0-9])(?!(?:[0-9][ -]?){19}[0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: Text that holds no match has none of these; a cheap test that spares most rows the search.
NEEDS = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][ -]?[0-9]", "phone": r"\+[0-9]"}
#: Long letter-digit runs, local phone numbers and grouped document numbers.
CANDIDATE = (r"(?<![A-Za-z0-9])(?:(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{16,}+|\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}"
             r"|[0-9]{3}-[0-9]{2}-[0-9]{4})(?![A-Za-z0-9])")
#: Words that announce personal data or secrets, in the languages of the corpus.
CUES = ["account", "clave", "contraseña", "cuenta", "iban", "key", "konto", "mobile", "passport", "password", "passwort",
        "phone", "pin", "schlüssel", "secret", "ssn", "tel", "telefon", "teléfono", "téléphone", "token"]
CONTEXT_CHARS = 24
#: Matches whose offsets are summed together.
BLOCK = 256


def _digits(m: Column) -> Column:
    return F.regexp_replace(m, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """The Luhn check over a short digit string."""
    def add(total: Column, i: Column) -> Column:
        d = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 0, d * 2).otherwise(d)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, m: Column) -> Column:
    """The check a match of this kind has to pass."""
    if kind == "ip":
        return F.forall(F.split(m, r"\."), lambda p: p.cast("double") <= 255)
    n = F.length(_digits(m))
    if kind == "card":
        return F.when(n.between(12, 19), let(_digits(m), _luhn)).otherwise(F.lit(False))
    return n.between(9, 15) if kind == "phone" else F.lit(True)


SPAN = "array<struct<start:int,kind:string,end:int,match:string,left:string>>"


def _matches(text: Column, pattern: str, kind: str, needs: str, context: bool = False) -> Column:
    """Every match with its code point range, and the text just before it if ``context``.

    Offsets are summed within blocks of matches and then over the blocks:
    appending to one long array would copy it for every match.
    """
    def block(pairs: Column) -> Column:
        def step(acc: Column, p: Column) -> Column:
            begin = acc["at"] + F.length(p["gap"])
            end = begin + F.length(p["match"])
            left = F.right(p["gap"], F.lit(CONTEXT_CHARS)) if context else F.lit("")
            span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), p["match"].alias("match"),
                            left.alias("left"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))
        return F.aggregate(pairs, F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans")), step)

    def place(pairs: Column) -> Column:
        firsts = F.sequence(F.lit(1), F.greatest(F.size(pairs), F.lit(1)), F.lit(BLOCK))
        return let(F.transform(firsts, lambda i: block(F.slice(pairs, i, BLOCK))), joined)

    def joined(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda acc, b: F.concat(acc, F.array(F.element_at(acc, -1) + b["at"])))

        def moved(b: Column, by: Column) -> Column:
            return F.transform(b["spans"], lambda s: F.struct((s["start"] + by).alias("start"), s["kind"].alias("kind"), (
                s["end"] + by).alias("end"), s["match"].alias("match"), s["left"].alias("left")))
        return F.flatten(F.zip_with(blocks, F.slice(before, F.lit(1), F.size(blocks)), moved))

    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zipped = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("match"))
    pairs = F.filter(zipped, lambda p: p["match"].isNotNull())
    return F.when(F.regexp_like(text, F.lit(needs)), let(pairs, place)).otherwise(F.array().cast(SPAN))


def base_spans(text: Column) -> Column:
    """Checked emails, IPs, cards and phones, sorted by start, then kind in that order."""
    def checked(kind: str) -> Column:
        return F.filter(_matches(text, PATTERNS[kind], kind, NEEDS[kind]), lambda s: _valid(kind, s["match"]))

    return _sorted(F.concat(*[checked(k) for k in KINDS]))


def _order(kind: Column) -> Column:
    return F.coalesce(F.array_position(F.array(*[F.lit(k) for k in KINDS]), kind), F.lit(0)).cast("int")


def _sorted(spans: Column) -> Column:
    """By start, then kind as listed; found spans of other kinds never overlap those."""
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), _order(s["kind"]).alias("o"), s.alias("s")))
    return F.transform(F.array_sort(keyed), lambda k: k["s"])


def _candidates(text: Column) -> Column:
    return _matches(text, CANDIDATE, "secret", r"[0-9]", context=True)


def _votes(span: Column) -> list[Column]:
    """-1, 0 or 1 from each labeler: shape, cue words, context, character mix."""
    m, left = span["match"], span["left"]
    shape = F.when(F.regexp_like(m, F.lit(r"^(?:AKIA[0-9A-Z]{16}|[0-9a-f]{16,}|\(?[0-9]{3}\)?[ .-].*)$"))
                   & ~F.regexp_like(m, F.lit(r"^[0-9]+$")), 1).otherwise(-1)
    cue = F.when(F.regexp_extract(F.lower(left), r"(\p{L}+)[^\p{L}]*$", 1).isin(CUES), 1).otherwise(0)
    context = F.when(F.regexp_like(left, F.lit(r"[=:][ \"']*$")), 1).when(
        F.regexp_like(left, F.lit(r"[#/$€]$")), -1).otherwise(0)
    digits = F.length(_digits(m)) / F.length(m)
    mixed = F.when((digits > 0.1) & (digits < 0.95) | F.contains(m, F.lit("-")), 1).otherwise(-1)
    return [shape, cue, context, mixed]


def _shape(span: Column) -> list[Column]:
    """What the span itself looks like, as 0 or 1: long, all one case, only digits."""
    m = span["match"]
    return [(F.length(m) >= 16).cast("int"), ((F.upper(m) == m) | (F.lower(m) == m)).cast("int"),
            F.regexp_like(m, F.lit(r"^[0-9]+$")).cast("int")]


@dataclass
class SpanClassifier:
    """Logistic weights over labeler votes, then span shape; ``reliability`` is what EM found per labeler."""

    bias: float
    weights: list[float]
    reliability: list[float]

    def accepts(self, span: Column) -> Column:
        features = _votes(span) + _shape(span)
        return sum((f * w for f, w in zip(features, self.weights)), F.lit(self.bias)) > 0


def estimate_reliabilities(votes: dict[tuple, int], rounds: int = 100) -> tuple[list[float], dict[tuple, float]]:
    """EM over counted vote patterns: each labeler's accuracy when it votes, and each pattern's posterior."""
    k = len(next(iter(votes), ()))
    accuracy, prior = [0.8] * k, 0.5
    posterior: dict[tuple, float] = {}
    for _ in range(rounds):
        for v in votes:
            odds = math.log(prior / (1 - prior)) + sum(x * math.log(a / (1 - a)) for x, a in zip(v, accuracy))
            posterior[v] = 1 / (1 + math.exp(-odds))
        right, cast = [8.0] * k, [10.0] * k  # ten votes at the starting accuracy steady rare labelers
        for v, n in votes.items():
            for i, x in enumerate(v):
                if x:
                    cast[i] += n
                    right[i] += n * (posterior[v] if x > 0 else 1 - posterior[v])
        accuracy = [min(0.99, max(0.5, r / c)) for r, c in zip(right, cast)]
        prior = min(0.95, max(0.05, sum(n * posterior[v] for v, n in votes.items()) / max(1, sum(votes.values()))))
    return accuracy, posterior


def train_span_classifier(docs: DataFrame, steps: int = 400) -> SpanClassifier:
    """Learn from all candidates of ``docs`` (text), counted by votes and shape.

    Without any candidate the classifier accepts nothing.
    """
    spans = docs.select(F.explode(_candidates(F.coalesce("text", F.lit("")))).alias("s"))
    spans = spans.where(~_looks_base(F.col("s")))
    names = [f"f{i}" for i in range(7)]
    counted = (spans.select(*[c.alias(n) for c, n in zip(_votes(F.col("s")) + _shape(F.col("s")), names)])
               .groupBy(*names).count().collect())  # at most 2 * 2 * 3 * 2 votes times 8 shapes
    cells = {tuple(r[n] for n in names): r["count"] for r in counted}
    votes: dict[tuple, int] = {}
    for cell, n in cells.items():
        votes[cell[:4]] = votes.get(cell[:4], 0) + n
    if not votes:
        return SpanClassifier(-1.0, [0.0] * 7, [])
    accuracy, posterior = estimate_reliabilities(votes)
    total = sum(cells.values())
    bias, weights = 0.0, [0.0] * 7
    for _ in range(steps):
        slope = [0.001 * w for w in weights]
        shift = 0.0
        for cell, n in cells.items():
            p = 1 / (1 + math.exp(-(bias + sum(w * x for w, x in zip(weights, cell)))))
            gap = n / total * (p - posterior[cell[:4]])
            shift += gap
            slope = [s + gap * x for s, x in zip(slope, cell)]
        bias -= shift
        weights = [w - s for w, s in zip(weights, slope)]
    return SpanClassifier(bias, weights, accuracy)


def _looks_base(span: Column) -> Column:
    """Candidates that a fixed pattern already covers or follows: plain digit runs that pass as cards."""
    m = span["match"]
    return F.regexp_like(m, F.lit(r"^[0-9 -]+$")) & _valid("card", m) | F.right(span["left"], F.lit(1)).isin("+", "@", ".")


def personal_data(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """``docs`` with ``base`` and ``spans``: arrays of (start, kind, end, match, left).

    ``base`` holds the spans of the fixed patterns, ``spans`` those and the
    ones the classifier adds, never over a base span. Ranges are code points,
    end exclusive. A null text counts as empty and has no spans. Rows are
    judged one by one, so repeated rows and null ids change nothing.
    """
    classifier = classifier or train_span_classifier(docs)
    text = F.coalesce("text", F.lit(""))

    def joined(base: Column) -> Column:
        more = F.filter(_candidates(text), lambda s: classifier.accepts(s) & ~_looks_base(s) & ~F.exists(
            base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
        return F.struct(base.alias("base"), _sorted(F.concat(base, more)).alias("spans"))
    found = docs.select(*columns_beside(docs, "base", "spans"), let(base_spans(text), joined).alias("__found"))
    return found.select(*columns_beside(found, "__found"), "__found.base", "__found.spans")


def redact(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind, like ``[EMAIL]``.

    Kinds are replaced one after the other, each in a single pass over the
    text. Other columns stay as they are; a null text stays null.
    """
    classifier = classifier or train_span_classifier(docs)
    out = docs
    for kind, pattern, needs in [(k, PATTERNS[k], NEEDS[k]) for k in KINDS] + [("secret", CANDIDATE, "[0-9]")]:
        text = F.col("text")
        pairs = F.arrays_zip(F.split(text, pattern).alias("gap"),
                             F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
        hidden = F.array_join(F.transform(pairs, _hider(kind, classifier)), "")
        out = out.withColumn("text", F.when(F.regexp_like(text, F.lit(needs)), hidden).otherwise(text))
    return out


def _hider(kind: str, classifier: SpanClassifier) -> Callable[[Column], Column]:
    """Put a gap and the match after it together again, with the kind for a match that counts."""
    def hide(p: Column) -> Column:
        span = F.struct(p["match"].alias("match"), F.right(p["gap"], F.lit(CONTEXT_CHARS)).alias("left"))
        real = _valid(kind, p["match"]) if kind in KINDS else classifier.accepts(span) & ~_looks_base(span)
        return F.concat(p["gap"], F.when(p["match"].isNull(), F.lit("")).when(real, F.lit(f"[{kind.upper()}]"))
                        .otherwise(p["match"]))
    return hide
