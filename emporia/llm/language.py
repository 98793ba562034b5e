"""Language identification by sparse multinomial logistic regression.

Character n-grams are hashed into a fixed number of features and weighted by
TF-IDF. Document frequencies are counted over all training texts; weights are
learned on a bounded sample by the follow-the-regularised-leader rule with
elastic-net penalties, and a temperature fitted on held-back texts turns
scores into calibrated probabilities.

Probabilities only compare the known languages. Whether a text is in any of
them is told by its spelling: the share of its letter sequences that are
unusual in the language it seems to be in.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.text import DRAWS, columns_beside
from emporia.session import ship_by_value

FEATURE_BITS = 15
N_GRAMS = 3
#: Longest stretch of text whose n-grams are hashed at a time.
CHARS_AT_ONCE = 1_000_000
UNKNOWN = "und"
#: Letters in a sequence, and bits of its hash. A sequence is usual in a language if one in ``USUAL`` texts has it.
SEQUENCE, SEQUENCE_BITS, USUAL = 4, 20, 200
#: Unusual sequences that any text is allowed, so that a name doesn't decide about a short one.
ALLOWED = 10


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed 1- to 3-gram features of the lower-cased text, digits and ASCII punctuation read as blanks."""
    counts = np.zeros(1 << FEATURE_BITS, np.int64)
    for at in range(0, len(text), CHARS_AT_ONCE):
        part = text[max(0, at - N_GRAMS + 1):at + CHARS_AT_ONCE].lower()
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        chars[(chars < 128) & ((chars < 97) | (chars > 122))] = 32
        gram = chars
        for n in range(1, N_GRAMS + 1):
            if n > 1:
                gram = gram[:-1] * np.uint32(0x01000193) + chars[n - 1:] + np.uint32(n)
            if len(gram):
                counts += np.bincount((gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - FEATURE_BITS),
                                      minlength=1 << FEATURE_BITS)
    index = np.flatnonzero(counts)
    return index, counts[index]


def has_letter(text: str | None) -> bool:
    return bool(text) and any(c.isalpha() or unicodedata.category(c)[0] == "L" for c in text)


def _tfidf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    index, counts = ngram_counts(text)
    value = np.log1p(counts) * idf[index]
    return index, value / max(np.sqrt(value @ value), 1e-12)


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float

    def scores(self, text: str) -> np.ndarray:
        index, value = _tfidf(text, self.idf)
        return value @ self.weights[index]


def fit_ftrl(samples: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, classes: int, features: int,
             alpha: float = 0.5, beta: float = 1.0, l1: float = 0.02, l2: float = 0.02, epochs: int = 4) -> np.ndarray:
    """FTRL-proximal weights (features, classes) for softmax regression; most stay exactly 0."""
    z, n = np.zeros((features, classes)), np.zeros((features, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0.0, (np.sign(z) * l1 - z) / ((beta + np.sqrt(n)) / alpha + l2))

    order = np.random.default_rng(11)
    for _ in range(epochs):
        for s in order.permutation(len(samples)):
            index, value = samples[s]
            w = weights(z[index], n[index])
            error = _softmax(value @ w)
            error[labels[s]] -= 1
            grad = value[:, None] * error
            grown = n[index] + grad * grad
            z[index] += grad - (np.sqrt(grown) - np.sqrt(n[index])) / alpha * w
            n[index] = grown
    return weights(z, n)


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The divisor of scores with the best likelihood on held-back texts; 1 without any."""
    if not len(labels):
        return 1.0
    grid = np.exp(np.linspace(np.log(0.02), np.log(20), 200))
    loss = [-np.log(_softmax(scores / t)[np.arange(len(labels)), labels] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


def _draw(usable: DataFrame, rows: dict[str, int], texts_per_language: int) -> DataFrame:
    """About so many texts of each language, chosen by a hash of the id and text, with their place ``_at``."""
    share = F.create_map(*[x for lang in sorted(rows) for x in (F.lit(lang), F.lit(
        int(min(1.0, texts_per_language / rows[lang]) * DRAWS)))])
    return usable.withColumn("_at", F.pmod(F.xxhash64("doc_id", "text"), F.lit(DRAWS))).where(
        F.col("_at") < share[F.col("lang")])


def train(docs: DataFrame, texts_per_language: int = 1000) -> LanguageModel | None:
    """Learn from ``docs`` (doc_id, text, lang); rows without a language or letters teach nothing.

    Document frequencies cover every row. Weights and temperature use about
    ``texts_per_language`` texts of each language, chosen by a hash of the id
    and text, a fifth of them for the temperature. None if no row is usable.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))

    def frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, rows = np.zeros(1 << FEATURE_BITS, np.int64), 0
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen[ngram_counts(text)[0]] += 1
                rows += 1
        index = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(index, -1)), pa.array(np.append(seen[index], rows))],
                                         names=["feature", "docs"])

    found = (usable.select("text").mapInArrow(frequencies, "feature long, docs long").groupBy("feature")
             .agg(F.sum("docs").alias("docs")).toPandas())  # one row per feature
    rows = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not rows:
        return None
    total = int(found.loc[found.feature == -1, "docs"].sum())
    found = found[found.feature >= 0]
    idf = np.full(1 << FEATURE_BITS, np.log1p(total))
    idf[found.feature] = np.log((1 + total) / (1 + found.docs)) + 0.1
    languages = sorted(rows)
    drawn = _draw(usable, rows, texts_per_language)

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            made = [_tfidf(t, idf) for t in batch["text"]]
            yield pd.DataFrame({"at": batch["_at"], "lang": batch["lang"], "i": [m[0].astype(np.uint16).tobytes() for m in made],
                                "v": [m[1].astype(np.float32).tobytes() for m in made]})

    sample = drawn.select("_at", "lang", "text").mapInPandas(vectors, "at long, lang string, i binary, v binary").toPandas()
    sample = sample.sort_values(["at", "lang", "i"], ignore_index=True)
    x = [(np.frombuffer(i, np.uint16).astype(np.int64), np.frombuffer(v, np.float32).astype(float))
         for i, v in zip(sample["i"], sample["v"])]
    y = np.array([languages.index(lang) for lang in sample["lang"]], dtype=int)
    held = np.arange(len(x)) % 5 == 4
    weights = fit_ftrl([x[k] for k in np.flatnonzero(~held)], y[~held], len(languages), 1 << FEATURE_BITS)
    scores = np.array([x[k][1] @ weights[x[k][0]] for k in np.flatnonzero(held)]).reshape(-1, len(languages))
    return LanguageModel(languages, idf, weights, fit_temperature(scores, y[held]))


def letter_sequences(text: str) -> Iterator[np.ndarray]:
    """Hashed sequences of letters of the lower-cased text, part by part; digits and ASCII punctuation are read as one blank."""
    for at in range(0, len(text), CHARS_AT_ONCE):
        part = f" {text[at:at + CHARS_AT_ONCE].lower()} "
        chars = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        chars[(chars < 128) & ((chars < 97) | (chars > 122))] = 32
        chars = chars[np.append(True, (chars[1:] != 32) | (chars[:-1] != 32))]
        size = max(0, len(chars) - SEQUENCE + 1)
        gram = chars[:size].copy()
        for n in range(1, SEQUENCE):
            gram = gram * np.uint32(0x01000193) + chars[n:size + n]
        yield (gram * np.uint32(0x9E3779B1)) >> np.uint32(32 - SEQUENCE_BITS)


def unusual_share(text: str, usual: np.ndarray) -> float:
    """Share of the text's letter sequences that are not ``usual``, ``ALLOWED`` usual ones added."""
    size, known = ALLOWED, ALLOWED
    for gram in letter_sequences(text):
        size += len(gram)
        known += int(usual[gram].sum())
    return 1 - known / size


def learn_spelling(docs: DataFrame, texts_per_language: int = 1000) -> dict[str, tuple[bytes, float]]:
    """For each language of ``docs`` (doc_id, text, lang) its usual letter sequences, and the most unusual share of its texts.

    A fifth of the texts drawn is held back. The bound lies halfway between
    the share that 99 in 100 of those stay below and a text of unusual
    sequences only, so short and mixed texts pass. A language with too few
    texts to hold any back has no bound.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("doc_id", "text", "lang")
    rows = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not rows:
        return {}

    def learn(texts: pd.DataFrame) -> pd.DataFrame:
        texts = texts.sort_values(["_at", "text"], ignore_index=True)
        held = texts.index % 5 == 4
        seen = np.zeros(1 << SEQUENCE_BITS, np.int64)
        for text in texts["text"][~held]:
            seen[np.unique(np.concatenate(list(letter_sequences(text))))] += 1
        usual = seen >= max(1.0, (~held).sum() / USUAL)
        shares = [unusual_share(t, usual) for t in texts["text"][held]]
        most = (1 + np.quantile(shares, 0.99)) / 2 if shares else 1.0
        return pd.DataFrame({"lang": texts["lang"][:1], "usual": [np.packbits(usual).tobytes()], "most": [most]})

    found = _draw(usable, rows, texts_per_language).groupBy("lang").applyInPandas(learn, "lang string, usual binary, most double")
    return {r.lang: (bytes(r.usual), r.most) for r in found.collect()}  # one row per language


def identify(docs: DataFrame, model: LanguageModel | None, spelling: dict[str, tuple[bytes, float]] | None = None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the calibrated probability of that language.

    A text that is null or has no letter is ``und`` with score 0, as is every
    text if there is no model, and with ``spelling`` every text whose letter
    sequences are too unusual for its best language. Equal scores go to the
    first language by name.
    Only the text is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model and vars(model), spelling or {}))

    @F.arrow_udf("struct<lang:string,score:double>")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, spelling = shared.value
        known = own and LanguageModel(**own)
        spelled = {k: (np.unpackbits(np.frombuffer(usual, np.uint8)).view(bool), most) for k, (usual, most) in spelling.items()}
        for batch in batches:
            langs, scores = [], []
            for text in batch.to_pylist():
                lang, score = UNKNOWN, 0.0
                if known is not None and has_letter(text):
                    p = _softmax(known.scores(text) / known.temperature)
                    best = int(p.argmax())
                    usual, most = spelled.get(known.languages[best], (None, 1.0))
                    if usual is None or unusual_share(text, usual) <= most:
                        lang, score = known.languages[best], float(p[best])
                langs.append(lang)
                scores.append(score)
            yield pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = docs.select(*columns_beside(docs, "lang_pred", "score"), predict(F.col("text")).alias("__found"))
    return found.select(*columns_beside(found, "__found"), F.col("__found.lang").alias("lang_pred"), "__found.score")


ship_by_value(sys.modules[__name__])
