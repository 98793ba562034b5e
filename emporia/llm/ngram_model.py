"""Language-model scores by deleted interpolation.

A word is predicted from the word before it by a mix of its maximum-likelihood
estimate after that context and its share of all words. How much the context
counts depends on how often it was seen: contexts fall into frequency buckets,
and expectation-maximisation learns each bucket's weight from word pairs of
texts held back from the counts.

Word and pair counts cover every training text, and every pair of words has an
estimate of its own. Only what is seen more often than one in ``FREQUENT``
words is broadcast, so at most that many entries; occurrences of everything
rarer meet in the shuffle, are counted there and send their part of the score
back to their text. A rare word meets its own kind together with the frequent
words beside it; pairs of two rare words bring both words' counts to a second
meeting.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from emporia.session import materialize, ship_by_value

#: Words and pairs with at least a share of 1 / FREQUENT are broadcast; ids fit in ID_BITS bits.
FREQUENT, ID_BITS = 1_000_000, 20
#: Occurrences counted together by one task call, and about as much text to score.
ROWS_PER_PART, BYTES_PER_PART = 2_000_000, 12_000_000
#: Text that a task turns into arrays at once.
BYTES_AT_ONCE = 1 << 23
#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0)
#: Steps per unit of the logarithm in which held-back pairs are tallied, and the tally of pairs never seen in context.
STEPS, NEVER = 20, -100_000
#: What counting and scoring send to the parts: packed arrays of keys, of the texts they are in, and of what else belongs
#: to each key.
PART_ROW = pa.schema({"part": pa.int64(), "batch": pa.int64(), "kind": pa.int64(), "keys": pa.binary(), "docs": pa.binary(),
                      "more": pa.binary()})
#: Rare words, pairs of frequent words, texts, the first and the second words of pairs of rare words, and sums by text.
WORD, PAIR, TEXT, FIRST, SECOND, SUMS = range(6)


def word_hashes(text: bytes | None) -> np.ndarray:
    """The text's words after lower-casing A-Z, hashed, then its end."""
    words = (text or b"").lower().split()
    out = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.append(out, END)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, cut so that a slice of several texts has no more than ``BYTES_AT_ONCE`` of text."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch.column("text").cast(pa.binary())).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + BYTES_AT_ONCE, "right")))
            yield batch.slice(at, to - at)
            at = to


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for t in batch.column("text").cast(pa.binary()).to_pylist():
        yield word_hashes(t)


@dataclass
class Vocabulary:
    """Frequent words by hash, the end of a text always among them; place 0 of each count is for other words and unused."""

    tokens: int
    types: int
    hashes: np.ndarray
    counts: np.ndarray
    built: np.ndarray

    def ids(self, hashes: np.ndarray) -> np.ndarray:
        """1 and up for frequent words, 0 for others."""
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)

    def base(self, count: np.ndarray) -> np.ndarray:
        """Share of a word with this count, half a count added to each word and to all unseen ones together."""
        return (count + 0.5) / (self.tokens + 0.5 * (self.types + 1))


def _pairs(ids: np.ndarray, end: int) -> np.ndarray:
    return np.append(end, ids[:-1]).astype(np.uint64) << np.uint64(ID_BITS) | ids.astype(np.uint64)


def _parts(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(33)) % np.uint64(parts)


def _split(keys: np.ndarray, parts: int) -> Iterator[tuple[int, np.ndarray]]:
    """Positions of the keys of each part, in order."""
    part = _parts(keys, parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(parts + 1))
    for p in range(parts):
        if cuts[p] < cuts[p + 1]:
            yield p, order[cuts[p]:cuts[p + 1]]


def _planes(pairs: np.ndarray) -> bytes:
    """The first bytes of all pairs, then the second ones and so on: the many zero bytes lie together and compress."""
    return pairs.view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(packed: bytes) -> bytes:
    return np.frombuffer(packed, np.uint8).reshape(8, -1).T.tobytes()


def _pack(batch: int, kind: int, parts: int, keys: np.ndarray, docs: np.ndarray, more: np.ndarray) -> Iterator[tuple]:
    """One row for each part, in the order of ``PART_ROW``; the last axis of ``more`` runs over the keys."""
    for p, i in _split(keys, parts):
        yield p, batch, kind, _planes(keys[i]) if kind == PAIR else keys[i].tobytes(), docs[i].tobytes(), more[..., i].tobytes()


def _pack_rare(batch: int, parts: int, hashes: np.ndarray, ids: np.ndarray, end: int, marks: np.ndarray) -> Iterator[tuple]:
    """Rows for every rare word of a batch, with the ids of the words beside it, and for every pair of two rare words."""
    before, after = np.append(end, ids[:-1]), np.append(ids[1:], end)
    rare = np.flatnonzero(ids == 0)
    yield from _pack(batch, WORD, parts, hashes[rare], marks[rare], np.stack([before[rare], after[rare]]).astype(np.int32))
    first = rare[after[rare] == 0]
    links = hashes[first] * np.uint64(0xC2B2AE3D27D4EB4F) + hashes[first + 1]
    yield from _pack(batch, FIRST, parts, hashes[first], marks[first], links)
    links, one = np.unique(links, return_index=True)
    yield from _pack(batch, SECOND, parts, hashes[first[one] + 1], np.zeros(len(one), np.int32), links)  # no text is asked for


def _unpack(rows: pd.DataFrame, kind: int, more: type, width: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys, marks (twice the number of the text, plus 1 if it counts) and the rest of one kind, over all batches."""
    own = rows[rows["kind"] == kind]
    marks = [np.frombuffer(d, np.int32) + np.int64(b << 21) for b, d in zip(own["batch"], own["docs"])]
    rest = [np.frombuffer(m, more).reshape(width, -1) for m in own["more"]] if width else []
    keys = b"".join(map(_from_planes, own["keys"]) if kind == PAIR else own["keys"])
    return (np.frombuffer(keys, np.uint64), np.concatenate([np.empty(0, np.int64), *marks]),
            np.concatenate([np.empty((width, 0), more), *rest], axis=1))


@dataclass
class Met:
    """Occurrences of pairs: their marks, and how often pair, context and word were seen."""

    marks: np.ndarray
    pair: np.ndarray
    context: np.ndarray
    word: np.ndarray


def _meet(rows: pd.DataFrame, known: Vocabulary, parts: int, holding: bool) -> tuple[np.ndarray, np.ndarray, list[Met], list[tuple]]:
    """Count the rare words of one part, and their pairs with frequent words.

    Returns the marks and counts of the words' occurrences, the pairs, and
    rows for the second meeting of pairs of two rare words. With ``holding``,
    unmarked texts are left out of the counts of pairs and contexts only.
    """
    keys, marks, beside = _unpack(rows, WORD, np.int32, 2)
    words, at = np.unique(keys, return_inverse=True)
    counts = marks % 2
    as_context = np.bincount(at, weights=counts, minlength=len(words))
    as_word = np.bincount(at, minlength=len(words)) if holding else as_context
    found = []
    for side, others in enumerate(beside.astype(np.int64)):
        m = np.flatnonzero(others)
        own, other = at[m], others[m]
        _, to = np.unique(own << ID_BITS | other, return_inverse=True)
        n = np.bincount(to, weights=counts[m])[to] if len(m) else np.empty(0)
        frequent = known.built if holding and side == 0 else known.counts
        found.append(Met(marks[m], n, *((frequent[other], as_word[own]) if side == 0 else (as_context[own], frequent[other]))))
    more = []
    for kind, seen in ((FIRST, as_context), (SECOND, as_word)):
        own, in_text, links = _unpack(rows, kind, np.uint64)
        more += _pack(0, kind, parts, links[0], in_text * (kind == FIRST), seen[np.searchsorted(words, own)].astype(np.int64))
    return marks, as_word[at], found, more


def _meet_again(rows: pd.DataFrame) -> Met:
    """Count the pairs of two rare words of one part."""
    def column(kind: int, name: str) -> np.ndarray:
        return np.frombuffer(b"".join(rows.loc[rows["kind"] == kind, name]), np.int64)
    _, at = np.unique(column(FIRST, "keys"), return_inverse=True)
    marks = column(FIRST, "docs")
    links, one = np.unique(column(SECOND, "keys"), return_index=True)
    n = np.bincount(at, weights=marks % 2)[at] if len(at) else np.empty(0)
    return Met(marks, n, column(FIRST, "more"), column(SECOND, "more")[one][at])


def count_words(texts: DataFrame) -> Vocabulary:
    """Count the words of ``texts`` (text, built); ``built`` marks texts that also count for the context estimates."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            each = list(_texts(batch))
            built = np.repeat(batch.column("built").to_numpy(zero_copy_only=False), [len(x) for x in each])
            words, at, n = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n), pa.array(np.bincount(
                at, weights=built, minlength=len(words)).astype(np.int64))], names=["h", "n", "built"])

    words = materialize(texts.mapInArrow(count, "h long, n long, built long").groupBy("h")
                        .agg(F.sum("n").alias("n"), F.sum("built").alias("built")))
    total = words.agg(F.count("n").alias("types"), F.sum("n").alias("n"), F.sum("built").alias("built")).first()
    tokens = total.n or 0
    often = F.col("n") >= max(1.0, tokens / (FREQUENT - 1))
    top = words.where(often | (F.col("h") == int(END))).toPandas()  # at most FREQUENT rows
    hashes = top["h"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    counts, built = top["n"].to_numpy()[order], top["built"].to_numpy()[order]
    if not len(hashes):
        hashes, order, counts, built = np.array([END]), np.array([0]), np.array([0]), np.array([0])
    return Vocabulary(tokens, total.types, hashes[order], np.append(0, counts), np.append(0, built))


def _bucket(count: np.ndarray) -> np.ndarray:
    """Contexts seen 2^k times or more, but less than 2^(k+1), share bucket k + 1; unseen ones have 0."""
    return np.ceil(np.log2(count + 1.0)).astype(int)


def learn_weights(tally: pd.DataFrame, rounds: int = 100) -> np.ndarray:
    """EM for each bucket's context weight from ``tally`` (bucket, step, n) of held-back pairs.

    ``step`` is the logarithm of how much likelier a word is in its context
    than anywhere. A bucket without held-back pairs gives its context no weight.
    """
    weights = np.zeros(64)
    for bucket, own in tally.groupby("bucket"):
        ratio = np.where(own["step"] == NEVER, 0.0, np.exp(own["step"].to_numpy() / STEPS))
        n, w = own["n"].to_numpy(), 0.5
        for _ in range(rounds):
            w = float((n * w * ratio / (1 - w + w * ratio)).sum() / n.sum())
            w = min(w, 0.999)
        weights[int(bucket)] = w if bucket else 0.0
    return weights


def _tally(words: Vocabulary, n: np.ndarray, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> pd.DataFrame:
    """Held-back pairs, each ``n`` times, by the bucket of their context and how much likelier it makes the word."""
    ratio = pair / np.maximum(context, 1) / words.base(word)
    step = np.where(ratio > 0, np.round(STEPS * np.log(np.maximum(ratio, 1e-30))), NEVER).astype(int)
    tally = pd.DataFrame({"bucket": _bucket(context), "step": step, "n": n.astype(int)})
    return tally.groupby(["bucket", "step"], as_index=False)["n"].sum()


def _tally_met(words: Vocabulary, met: Met) -> pd.DataFrame:
    held = met.marks % 2 == 0
    return _tally(words, np.ones(held.sum()), met.pair[held], met.context[held], met.word[held])


def count_pairs(texts: DataFrame, words: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context weights, and the frequent pairs with their counts, from all pairs of ``texts`` (text, built)."""
    shared = texts.sparkSession.sparkContext.broadcast(vars(words))
    parts = max(1, math.ceil(words.tokens / ROWS_PER_PART))
    least = max(1.0, words.tokens / FREQUENT)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Vocabulary(**shared.value)
        end = int(known.ids(np.array([END]))[0])
        for batch in _slices(batches):
            each = list(_texts(batch))
            built = np.repeat(batch.column("built").to_numpy(zero_copy_only=False), [len(x) for x in each]).astype(np.int32)
            hashes = np.concatenate(each)
            ids = known.ids(hashes)
            both = (ids > 0) & (np.append(end, ids[:-1]) > 0)
            pairs, at, n = np.unique(_pairs(ids, end)[both], return_inverse=True, return_counts=True)
            in_build = np.bincount(at, weights=built[both], minlength=len(pairs)).astype(np.int32)
            rows = [*_pack(0, PAIR, parts, pairs, n.astype(np.int32), in_build), *_pack_rare(0, parts, hashes, ids, end, built)]
            yield pa.RecordBatch.from_pylist([dict(zip(PART_ROW.names, r)) for r in rows], PART_ROW)

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        known = Vocabulary(**shared.value)
        keys, times, in_build = _unpack(rows, PAIR, np.int32)
        pairs, at = np.unique(keys, return_inverse=True)
        n, built = (np.bincount(at, weights=x, minlength=len(pairs)) for x in (times, in_build[0]))
        often, held = n >= least, n > built
        context, word = _ids_of(pairs[held])
        _, _, met, more = _meet(rows, known, parts, holding=True)
        tallies = [_tally(known, (n - built)[held], built[held], known.built[context], known.counts[word]),
                   *[_tally_met(known, m) for m in met]]
        top = pd.DataFrame({"pair": pairs[often].astype(np.int64), "bucket": 0, "step": 0, "n": n[often].astype(int)})
        again = pd.DataFrame(more, columns=PART_ROW.names).assign(pair=-2, bucket=0, step=0, n=0)
        out = pd.concat([*[t.assign(pair=-1) for t in tallies], top]).assign(part=0, batch=0, kind=0, keys=None, docs=None, more=None)
        return pd.concat([out, again])[["pair", "bucket", "step", "n", *PART_ROW.names]]

    def count_again(rows: pd.DataFrame) -> pd.DataFrame:
        return _tally_met(Vocabulary(**shared.value), _meet_again(rows))

    packed = "part long, batch long, kind long, keys binary, docs binary, more binary"
    found = materialize(texts.mapInArrow(send, from_arrow_schema(PART_ROW)).groupBy("part")
                        .applyInPandas(count, f"pair long, bucket int, step int, n long, {packed}"))
    again = found.where("pair = -2").groupBy("part").applyInPandas(count_again, "bucket int, step int, n long")
    tally = (found.where("pair = -1").select("bucket", "step", "n").unionByName(again).groupBy("bucket", "step")
             .agg(F.sum("n").alias("n")).toPandas())  # buckets times steps
    top = found.where("pair >= 0").select("pair", "n").toPandas().sort_values("pair")  # at most FREQUENT rows
    return learn_weights(tally), top["pair"].to_numpy().astype(np.uint64), top["n"].to_numpy()


def _ids_of(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (pairs >> np.uint64(ID_BITS)).astype(int), (pairs & np.uint64((1 << ID_BITS) - 1)).astype(int)


def _gain(words: Vocabulary, weights: np.ndarray, pair: np.ndarray, context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """How much the context adds to a word's log10 probability, by how often pair, context and word were seen."""
    w = weights[_bucket(context)]
    return np.log10(1 - w + w * pair / np.maximum(context, 1) / words.base(word))


def score_texts(docs: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id long, text, train boolean) with a model of the rows marked ``train``.

    Returns one row (doc_id, train, n_tokens, n_known, train_tokens,
    base_score, score) per row: words and the end of the text, how many of
    them are in training texts, all training tokens, and the log10 probability
    of the text by word shares alone and by the model. A null or empty text is
    just its end. Repeated rows and null ids are scored row by row. Without
    training rows all words are equally unknown and both scores are the same.
    """
    # one in ten training texts is held back from the context estimates
    texts = docs.where("train").select("text", (F.pmod(F.xxhash64("doc_id", "text"), F.lit(10)) > 0).alias("built"))
    words = count_words(texts)
    weights, top_pairs, top_counts = count_pairs(texts, words)
    parts = max(1, math.ceil((docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / BYTES_PER_PART))
    shared = docs.sparkSession.sparkContext.broadcast((vars(words), weights, top_pairs, top_counts))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, weights, top_pairs, top_counts = shared.value
        known = Vocabulary(**own)
        end = int(known.ids(np.array([END]))[0])
        for number, batch in enumerate(_slices(batches)):
            uid = TaskContext.get().partitionId() << 20 | number
            each = list(_texts(batch))
            size = np.array([len(x) for x in each])
            train = batch.column("train").to_numpy(zero_copy_only=False).astype(np.int32)
            doc = np.repeat(np.arange(len(each), dtype=np.int32), size)
            marked = doc * 2 + train[doc]
            hashes = np.concatenate(each)
            ids = known.ids(hashes)
            pairs = _pairs(ids, end)
            common = ids > 0
            base = np.bincount(doc[common], weights=np.log10(known.base(known.counts[ids[common]])), minlength=len(each))
            seen = np.bincount(doc[common], weights=known.counts[ids[common]] > 0, minlength=len(each))
            at = np.minimum(np.searchsorted(top_pairs, pairs), max(0, len(top_pairs) - 1))
            often = top_pairs[at] == pairs if len(top_pairs) else np.zeros(len(pairs), bool)
            context, word = _ids_of(pairs[often])
            gain = np.bincount(doc[often], minlength=len(each), weights=_gain(
                known, weights, top_counts[at[often]], known.counts[context], known.counts[word]))
            rest = common & (np.append(end, ids[:-1]) > 0) & ~often
            rows = [*_pack(uid, PAIR, parts, pairs[rest], marked[rest], np.empty((0, rest.sum()), np.int32)),
                    *_pack_rare(uid, parts, hashes, ids, end, marked)]
            named = batch.column("doc_id")
            flags = np.array(named.is_valid()).astype(np.int32) * 2 + train
            rows.append((uid % parts, uid, TEXT, named.fill_null(0).to_numpy().astype(np.int64).tobytes(), flags.tobytes(),
                         np.concatenate([size, seen, base, gain]).astype(float).tobytes()))
            yield pa.RecordBatch.from_pylist([dict(zip(PART_ROW.names, r)) for r in rows], PART_ROW)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        own, weights, _, _ = shared.value
        known = Vocabulary(**own)
        keys, marks, _ = _unpack(rows, PAIR, np.int32, 0)
        pairs, at = np.unique(keys, return_inverse=True)
        context, word = _ids_of(pairs)
        value = _gain(known, weights, np.bincount(at, weights=marks % 2, minlength=len(pairs)), known.counts[context], known.counts[word])
        in_text, n, met, more = _meet(rows, known, parts, holding=False)
        gains = [(marks, value[at]), *[(m.marks, _gain(known, weights, m.pair, m.context, m.word)) for m in met]]
        texts, to = np.unique(np.concatenate([in_text, *[g[0] for g in gains]]) // 2, return_inverse=True)
        words, others = to[:len(in_text)], to[len(in_text):]
        sums = np.stack([np.bincount(words, weights=n > 0, minlength=len(texts)),
                         np.bincount(words, weights=np.log10(known.base(n)), minlength=len(texts)),
                         np.bincount(others, weights=np.concatenate([g[1] for g in gains]), minlength=len(texts))])
        more += _pack(0, SUMS, parts, texts.astype(np.uint64), texts, sums)
        return pd.concat([rows[rows["kind"] == TEXT], pd.DataFrame(more, columns=PART_ROW.names)])

    names = ["uid", "doc_id", "train", "n_tokens", "n_known", "base", "gain"]

    def finish(rows: pd.DataFrame) -> pd.DataFrame:
        own, weights, _, _ = shared.value
        out = []
        for row in rows[rows["kind"] == TEXT].itertuples():
            flags = np.frombuffer(row.docs, np.int32)
            size, seen, base, gain = np.frombuffer(row.more, float).reshape(4, -1)
            doc_id = pd.Series(np.frombuffer(row.keys, np.int64), dtype="Int64").where(flags >= 2)
            out.append(pd.DataFrame(dict(zip(names, ((row.batch << 20) + np.arange(len(size)), doc_id, flags % 2 == 1,
                                                     size.astype(int), seen.astype(int), base, gain)))))
        met = _meet_again(rows)
        sums = rows[rows["kind"] == SUMS]
        seen, base, gain = np.concatenate([np.empty((3, 0)), *[np.frombuffer(m, float).reshape(3, -1) for m in sums["more"]]], axis=1)
        late = np.zeros(len(met.marks))
        uid = np.concatenate([np.frombuffer(b"".join(sums["keys"]), np.int64), met.marks // 2])
        texts, to = np.unique(uid, return_inverse=True)
        seen, base, gain = (np.bincount(to, weights=np.append(x, y), minlength=len(texts)) for x, y in (
            (seen, late), (base, late), (gain, _gain(Vocabulary(**own), weights, met.pair, met.context, met.word))))
        out.append(pd.DataFrame({"uid": texts, "doc_id": pd.Series(pd.NA, range(len(texts)), dtype="Int64"), "train": False,
                                 "n_tokens": 0, "n_known": seen.astype(int), "base": base, "gain": gain}))
        return pd.concat(out)

    settled = (docs.select("doc_id", "text", "train").mapInArrow(send, from_arrow_schema(PART_ROW))
               .groupBy("part").applyInPandas(settle, from_arrow_schema(PART_ROW)).groupBy("part").applyInPandas(
                   finish, "uid long, doc_id long, train boolean, n_tokens long, n_known long, base double, gain double"))
    return settled.groupBy("uid").agg(
        F.max("doc_id").alias("doc_id"), F.max("train").alias("train"), F.sum("n_tokens").alias("n_tokens"),
        F.sum("n_known").alias("n_known"), F.sum("base").alias("base_score"), F.sum("gain").alias("gain")).select(
        "doc_id", "train", "n_tokens", "n_known", F.lit(words.tokens).cast("long").alias("train_tokens"), "base_score",
        (F.col("base_score") + F.col("gain")).alias("score"))


ship_by_value(sys.modules[__name__])
