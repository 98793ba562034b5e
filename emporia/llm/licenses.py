"""Find license notices in text.

Winnowed word n-grams of the notice templates form an inverted index. Where a
document shares one with a template, a banded alignment of the two tells how
much of the notice is there and where it lies.
"""

from __future__ import annotations

import re
import sys
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporia.llm.license_texts import NOTICES
from emporia.llm.text import columns_beside
from emporia.session import ship_by_value

#: Words in an indexed gram, and grams of which winnowing keeps one.
GRAM, WINDOW = 3, 3
#: Templates of fewer words are indexed by every pair of words, which any text with four fifths of them shares.
SHORT = 20
#: Words that a text may have more or fewer than the template at any place; one more for each 20 words of it.
BAND = 4
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
FOUND = "array<struct<license:string,start:int,end:int,coverage:double>>"


def winnow(grams: list[tuple], window: int) -> set[int]:
    """Positions of the least gram of each window, the last one on ties."""
    spans = range(max(1, len(grams) - window + 1)) if grams else []
    return {min(range(s, min(s + window, len(grams))), key=lambda i: (grams[i], -i)) for s in spans}


def align(template: list[int], words: list[int], band: int) -> tuple[int, int, int]:
    """Most template words matched in order by ``words``, and the range they span.

    Template word ``i`` may match words ``i`` to ``i + 2 * band``; skipped
    words on either side cost half a match.
    """
    best, cells = (0.0, 0, 0, 0), {}
    for i, t in enumerate(template):
        for j in range(i, min(len(words), i + 2 * band + 1)):
            here = [(0.0, 0, j, j), *[(c[0] - 0.5, *c[1:]) for c in (cells.get((i - 1, j)), cells.get((i, j - 1))) if c]]
            if t == words[j]:
                before = cells.get((i - 1, j - 1), (0.0, 0, j, j))
                here.append((before[0] + 1, before[1] + 1, before[2] if before[1] else j, j + 1))
            cells[i, j] = max(here)
            best = max(best, cells[i, j], key=lambda c: (c[0], c[1], -c[2]))
    return best[1:]


@dataclass
class Template:
    """A notice as word numbers; ``needed`` are words that may not be missing."""

    license: str
    words: list[int]
    needed: set[int]
    band: int


class NoticeIndex:
    """Winnowed grams of the notices, and the search of a text for them."""

    def __init__(self, notices: dict[str, list[str]], least_coverage: float):
        self.least_coverage = least_coverage
        self.ids: dict[bytes, int] = {}
        self.templates = []
        for name, text in sorted((k, v) for k, texts in notices.items() for v in texts):
            words = [self.ids.setdefault(w, len(self.ids)) for w in WORD.findall(text.encode().lower())]
            names = {w.lower() for w in WORD.findall(re.sub(r"\b[a-z]+\b", "", text[1:]).encode().lower())} - {b"license", b"version"}
            first = WORD.search(text.encode().lower())[0]
            needed = {self.ids[w] for w in names if w in self.ids and w != first} if len(words) < SHORT else set()
            self.templates.append(Template(name, words, needed, BAND + len(words) // 20))
        self.many = len(self.ids) + 1
        self.index: dict[int, dict[int, list[tuple[int, int]]]] = {2: {}, GRAM: {}}
        for k, t in enumerate(self.templates):
            size = 2 if len(t.words) < SHORT else GRAM
            grams = [tuple(t.words[i:i + size]) for i in range(len(t.words) - size + 1)]
            for at in winnow(grams, 1 if size == 2 else WINDOW):
                self.index[size].setdefault(self._code(grams[at]), []).append((k, at))
        self.codes = {size: np.array(sorted(found), dtype=np.int64) for size, found in self.index.items()}

    def _code(self, gram):
        return sum(w * self.many ** k for k, w in enumerate(gram))

    def _candidates(self, words: np.ndarray) -> dict[int, Counter]:
        """Where each template may start, with the number of grams that say so."""
        starts: dict[int, Counter] = {}
        for size, index in self.index.items():
            runs = [words[k:max(0, len(words) - size + 1) + k] for k in range(size)]
            code = np.where(np.minimum.reduce(runs) >= 0, self._code(runs), -1)
            for at in np.flatnonzero(np.isin(code, self.codes[size])).tolist():
                for k, shift in index[int(code[at])]:
                    starts.setdefault(k, Counter())[at - shift] += 1
        return starts

    def _hits(self, words: np.ndarray) -> list[tuple[int, int, str, int, int]]:
        hits = []
        for k, starts in self._candidates(words).items():
            t = self.templates[k]
            known = np.r_[0, np.cumsum(np.isin(words, t.words))]
            least, found = self.least_coverage * len(t.words), []
            for start, _ in sorted(starts.items(), key=lambda s: (-s[1], s[0])):
                a, b = start - t.band, min(len(words), start + len(t.words) + t.band)
                if known[b] - known[max(0, a)] < least or any(x <= start + len(t.words) // 2 < y for x, y in found):
                    continue  # too few of its words are there, or it is found there already
                near = [-1] * -a + words[max(0, a):b].tolist()  # room for words missing at the start of the text
                matched, x, y = align(t.words, near, t.band)
                if matched >= least and t.needed <= set(near[x:y]):
                    found.append((a + x, a + y))
                    hits.append((-matched, len(t.words), t.license, a + x, a + y))
        return sorted(hits)

    def scan(self, text: bytes) -> list[dict]:
        low = text.lower()
        words = np.array([self.ids.get(w, -1) for w in WORD.findall(low)], dtype=np.int64)
        hits = self._hits(words) if len(words) > 1 else []
        if not hits:
            return []
        places, taken, kept = [m.span() for m in WORD.finditer(low)], [], []
        for matched, length, name, a, b in hits:
            if all(b <= x or y <= a for x, y in taken):
                taken.append((a, b))
                start = len(text[:places[a][0]].decode(errors="replace"))
                end = start + len(text[places[a][0]:places[b - 1][1]].decode(errors="replace"))
                kept.append({"license": name, "start": start, "end": end, "coverage": -matched / length})
        return sorted(kept, key=lambda h: h["start"])


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, least_coverage: float = 0.8) -> DataFrame:
    """``docs`` (text) with ``licenses``: (license, start, end, coverage) of each notice found, by start.

    ``coverage`` is the share of the notice's words that the text has in
    order; ranges count code points, end exclusive. Of notices over the same
    words the one with the most words matched is kept, on ties the shorter, then
    the first by name. Null and empty texts have none. Rows are judged one by one, so
    repeated rows get equal results.
    """
    notices = NoticeIndex(notices or NOTICES, least_coverage)

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("coverage", pa.float64())]))
        for batch in batches:
            yield pa.array([notices.scan(t or b"") for t in batch.cast(pa.binary()).to_pylist()], kind)

    return docs.select(*columns_beside(docs, "licenses"), find(F.col("text")).alias("licenses"))


ship_by_value(sys.modules[__name__])
