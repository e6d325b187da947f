"""Licence notices in texts, found with a suffix automaton over the words of known licences.

One automaton holds every run of words of all licence texts and of a few short phrases.  A text is
streamed through it once; at each word the automaton knows the longest run ending there that some
licence contains.  Short phrases are read off directly.  Long runs of the same licence, in the
licence's order, are chained, and the licence is named where the chain covers enough of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from importlib import resources
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table

#: Phrases that name a licence, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Words of a run that counts towards a licence text, at least.
RUN = 6
#: Part of a licence text that its chained runs must cover.
COVERED = 0.5
#: Words of the text between two runs of a chain, at most.
GAP = 40

#: Lower-cases A-Z and turns ASCII characters other than letters and digits into blanks; all other bytes stay.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))

SCANNED = ("doc_id long, n_words long, n_base long, first_word long, last_word long, "
           "base_labels string, labels string, score double, spans array<struct<label:string,first_word:long,last_word:long,covered:double>>")


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any other characters beyond ASCII, A-Z in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


class Run(NamedTuple):
    """Words ``first`` to ``last`` of a text equal the words of ``label`` that end at ``place``."""

    label: str
    first: int
    last: int
    place: int


class LicenceAutomaton:
    """Generalised suffix automaton of licence texts and phrases, one word a step."""

    def __init__(self, texts: dict[str, str], phrases: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        #: For each state, where its runs end in each licence that holds them (the first such place).
        self.ends: list[dict[str, int]] = [{}]
        self.sizes = {}
        for label, text in texts.items():
            words = words_of(text)
            self.sizes[label] = len(words)
            self._add(words, label)
        named = []
        for phrase, label in phrases.items():
            words = words_of(phrase)
            self._add(words, None)
            named.append((words, label))
        order = sorted(range(1, len(self.next)), key=self.length.__getitem__)
        for state in reversed(order):
            for label, place in self.ends[state].items():
                above = self.ends[self.link[state]]
                above[label] = min(place, above.get(label, place))
        #: For each state, the phrases that end all its runs of at least their length.
        self.phrases: list[tuple[tuple[int, str], ...]] = [() for _ in self.next]
        for words, label in named:
            state = 0
            for word in words:
                state = self.next[state][word]
            self.phrases[state] += ((len(words), label),)
        for state in order:
            self.phrases[state] += self.phrases[self.link[state]]
        self.vocabulary = frozenset(self.next[0])

    def _state(self, length: int, follow: dict[bytes, int], link: int) -> int:
        self.next.append(follow)
        self.link.append(link)
        self.length.append(length)
        self.ends.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the runs of ``target`` that end with ``state``'s and ``word`` a state of their own."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, words: list[bytes], label: str | None) -> None:
        last = 0
        for place, word in enumerate(words):
            target = self.next[last].get(word)
            if target is None:
                state, last = last, self._state(self.length[last] + 1, {}, 0)
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = last
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][word]
                    exact = self.length[target] == self.length[state] + 1
                    self.link[last] = target if exact else self._split(state, word, target)
            else:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
            if label is not None:
                self.ends[last].setdefault(label, place)

    def scan(self, words: list[bytes], run: int = RUN) -> tuple[list[tuple[int, str]], list[Run]]:
        """Phrases (start and label, in order of their ends) and runs of ``run`` words or more that can't be extended."""
        hits, runs, state, length, before = [], [], 0, 0, -2
        follow, known = self.next, self.vocabulary

        def close() -> None:
            if length >= run:
                runs.extend(Run(label, before - length + 1, before, place) for label, place in self.ends[state].items())

        for at in [i for i, word in enumerate(words) if word in known]:
            word = words[at]
            if at != before + 1 or word not in follow[state]:
                close()
                if at != before + 1:
                    state = length = 0
                while state and word not in follow[state]:
                    state = self.link[state]
                    length = self.length[state]
            state, length, before = follow[state][word], length + 1, at
            for size, label in self.phrases[state]:
                if length >= size:
                    hits.append((at - size + 1, label))
        close()
        return hits, runs

    def spans(self, runs: list[Run], covered: float = COVERED, gap: int = GAP) -> list[tuple[str, int, int, float]]:
        """Chain the runs of each licence: label, first and last word, and the part of the licence covered."""
        found = []
        for label, size in self.sizes.items():
            first = last = place = total = None
            for r in [*(r for r in runs if r.label == label), None]:
                follows = r and total is not None and r.first - last <= gap and r.place > place
                if total is not None and not follows and total / size >= covered:
                    found.append((label, first, last, min(1.0, total / size)))
                if r and follows:
                    total += min(r.last - max(last, r.first - 1), r.place - place)
                elif r:
                    first, total = r.first, r.last - r.first + 1
                if r:
                    last, place = r.last, r.place
        return sorted(found, key=lambda span: span[1:3])


@lru_cache(maxsize=1)
def known_licences() -> LicenceAutomaton:
    """The automaton of the licence texts in ``licences/`` and of ``PHRASES``, built once per worker."""
    files = sorted(f for f in resources.files("feedwright.llm").joinpath("licences").iterdir() if f.name.endswith(".txt"))
    return LicenceAutomaton({f.name.removesuffix(".txt"): f.read_text("utf-8") for f in files}, PHRASES)


def scan_licences(docs: DataFrame) -> DataFrame:
    """Scan every whole text of ``docs`` (``doc_id``, ``text``) for licence phrases and licence texts.

    Returns for each row: its number of words; the places of phrases, the first and last start
    (null without any) and their labels; all labels, with those of covered licence texts, whose
    ``spans`` are listed; and a score, 1 with a phrase, else the largest covered part.  A null or
    empty text has no words and score 0.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        licences = known_licences()
        span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("covered", pa.float64())])
        columns = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                             ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                             ("score", pa.float64()), ("spans", pa.list_(span))])
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = words_of(text.as_py())
                hits, runs = licences.scan(words)
                spans = licences.spans(runs) if runs else []
                starts, base = [start for start, _ in hits], {label for _, label in hits}
                rows.append({
                    "doc_id": doc, "n_words": len(words), "n_base": len(hits),
                    "first_word": min(starts, default=None), "last_word": max(starts, default=None),
                    "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | {s[0] for s in spans})),
                    "score": 1.0 if hits else max([0.0, *(s[3] for s in spans)]),
                    "spans": [dict(zip(("label", "first_word", "last_word", "covered"), s, strict=True)) for s in spans],
                })
            yield pa.RecordBatch.from_pylist(rows, columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, SCANNED)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and texts in all of ``documents``."""
    return scan_licences(read_table(spark, data_dir, "documents"))
