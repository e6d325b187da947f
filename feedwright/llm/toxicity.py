"""Toxic texts by compression distance.

Two zstandard dictionaries are trained: one holds the runs of bytes that set toxic texts apart, the
other the commonest runs of ordinary text.  A window that the toxic dictionary compresses to clearly
fewer bytes than the ordinary one, measured against its own length, speaks for toxicity.  Overlapping windows cover
every word to its last byte, with blanks for punctuation, so that stems count in inflected and compound words and in
sentences written without blanks.  Windows inside a word have a threshold of their own, as syllables meet there by
chance.  The number of words with a telling window, given the text's length, is turned into a probability on texts
that the dictionaries have not seen; each distinct word is compressed once per task.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from string import punctuation
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from feedwright.config import read_table
from feedwright.llm.learning import held_out, labelled_texts

#: Training texts of each label, at most.
SAMPLE = 2500
#: Bytes of a run and of a dictionary.
RUN, DICTIONARY = 7, 4096
#: How many times as common as in the other texts a run must be to enter the toxic and the ordinary dictionary.
CONTRASTS, COMMON = (5, 8), 0.5
#: Bytes of a window.
WINDOWS = (7, 8, 9)
#: From this score on, a text counts as toxic.
TOXIC = 0.3
#: Zeros around each window: none is too short to be compressed, and matches are found up to its last byte.
_HEAD, _TAIL = b"\0" * 24, b"\0" * 16
#: Bytes that a telling window may have to save for each of its own.  Of these, the windows and the contrasts,
#: training takes those that do best on texts outside the dictionaries.
SAVINGS = tuple(n / 10 for n in range(3, 16))
#: Loss, as a multiple of the least, up to which models count as equally good.
SLACK = 1.1
_WORDS = 1_000_000
#: Bytes searched for windows at once, and texts whose new words are.
_TOGETHER, _TEXTS = 1 << 19, 32
#: Only windows that share a run of so many bytes with the toxic dictionary can tell; others save by chance, if at all.
_SHARED = 4
_BLANKS = str.maketrans(dict.fromkeys(punctuation, " "))


def _windows(text: str) -> list[str]:
    return text.lower().split()


def _bytes(word: str) -> bytes:
    if not word.isalnum():
        word = " ".join(word.translate(_BLANKS).split()) or word
    return f" {word} ".encode("utf-8", "surrogatepass")


def _spread(window: bytes) -> bytes:
    """All runs of three bytes in a row, so that a whole known word saves far more than a match costs."""
    return b"".join(window[i:i + 3] for i in range(len(window) - 2))


def _fours(data: bytes) -> np.ndarray:
    """The number that each run of ``_SHARED`` bytes makes."""
    return np.ndarray((max(0, len(data) - _SHARED + 1),), "<u4", data, strides=(1,))


def _runs(texts: list[str]) -> Counter:
    """Texts that hold each run of bytes."""
    found: Counter = Counter()
    for text in texts:
        windows = [_bytes(w) for w in set(_windows(text))]
        found.update({w[i:i + RUN] for w in windows for i in range(max(1, len(w) - RUN + 1))})
    return found


def _without_copies(texts: list[str]) -> list[str]:
    """The first of all texts that share the smallest hash of three words in a row, as near copies mostly do.

    What a passage copied into several texts says would otherwise seem to be telling.
    """
    first = {}
    for text in texts:
        words = _windows(text)
        first.setdefault(min(crc32(" ".join(words[i:i + 3]).encode("utf-8", "surrogatepass")) for i in range(max(1, len(words) - 2))), text)
    return list(first.values())


def train_dictionary(own: Counter, other: Counter, n_own: int, n_other: int, contrast: float, least: int) -> bytes:
    """The commonest runs of a dictionary's own texts, merged where they overlap, the best at its end.

    A run must be in ``least`` own texts and ``contrast`` times as common there as in the others.
    """
    telling = {}
    for run, count in own.items():
        ratio = (count + 0.5) / n_own / ((other[run] + 0.5) / n_other)
        if count >= least and ratio > contrast:
            telling[run] = count
    parts: list[bytes] = []
    for run in sorted(telling, key=lambda r: (-telling[r], r)):
        for i, part in enumerate(parts):
            if run in part:
                break
            if part.endswith(run[:-1]):
                parts[i] = part + run[-1:]
                break
            if part.startswith(run[1:]):
                parts[i] = run[:1] + part
                break
        else:
            if sum(map(len, parts)) + RUN > DICTIONARY:
                break
            parts.append(run)
    return b"".join(reversed(parts)) + b"\0" * 8


def train_dictionaries(toxic: list[str], ordinary: list[str]) -> list[tuple[bytes, bytes]]:
    """A toxic and an ordinary dictionary for each of ``CONTRASTS``."""
    bags = [_without_copies(toxic), _without_copies(ordinary)]
    runs, sizes = [_runs(bag) for bag in bags], [len(bag) for bag in bags]
    # So many toxic texts, and no others, hold one of all these runs by chance once in a hundred samples.
    least = int(np.ceil(np.log(100 * (1 + len(runs[0]))) / np.log(sum(sizes) / sizes[0])))
    common = train_dictionary(*runs[::-1], *sizes[::-1], COMMON, 2)
    return [(train_dictionary(*runs, *sizes, contrast, least), common) for contrast in CONTRASTS]


@dataclass
class ToxicityModel:
    """Dictionaries, a window's size, the bytes it must save for each of its own after a blank and inside a word, and the weights."""

    toxic: bytes
    ordinary: bytes
    window: int = 8
    saved: float = 0.5
    inside: float = 0.5
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)
    seen: set[str] = field(default_factory=set, repr=False)
    telling: set[str] = field(default_factory=set, repr=False)

    def __post_init__(self) -> None:
        self.packers = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"packers": None, "seen": set(), "telling": set()}

    def savings(self, words: list[str]) -> np.ndarray:
        """Bytes that the toxic dictionary saves over the ordinary one, for each byte of a window.

        For each word, the most of any window that begins after a blank, and of any other.
        """
        if self.packers is None:
            self.packers = [zstandard.ZstdCompressor(
                level=3, dict_data=zstandard.ZstdCompressionDict(_spread(d), dict_type=zstandard.DICT_TYPE_RAWCONTENT),
                write_content_size=False, write_checksum=False, write_dict_id=False) for d in (self.ordinary, self.toxic)]
            self.known = np.unique(_fours(self.toxic))
            self.ends = np.zeros(1 << 16, bool)  # sorts most runs out before the search for whole ones
            self.ends[self.known >> 16] = True
        most = np.zeros((len(words), 2))
        coded = [_bytes(w) for w in words]
        data, ends = b"".join(coded), np.cumsum([len(w) for w in coded])
        for at in range(0, len(data), _TOGETHER):
            runs = _fours(data[at:at + _TOGETHER + _SHARED - 1])
            shared = np.flatnonzero(self.ends[runs >> 16])
            shared = at + shared[np.isin(runs[shared], self.known)]
            start = np.unique(shared[:, None] - np.arange(self.window - _SHARED + 1))
            start = start[start >= 0]
            word = np.searchsorted(ends, start, side="right")
            start, word = (x[start + _SHARED <= ends[word]] for x in (start, word))
            inside = np.frombuffer(data, np.uint8)[start] != ord(" ")
            windows = [data[a:b] for a, b in zip(start.tolist(), np.minimum(start + self.window, ends[word]).tolist(), strict=True)]
            places = {w: i for i, w in enumerate(dict.fromkeys(windows))}
            if places:
                padded = [_HEAD + _spread(w) + _TAIL for w in places]
                ordinary, toxic = ([len(x) for x in p.multi_compress_to_buffer(padded, threads=0)] for p in self.packers)
                saved = np.subtract(ordinary, toxic) / np.array([len(w) for w in places])
                np.maximum.at(most, (word, inside.astype(int)), saved[[places[w] for w in windows]])
        return most

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Telling words and all words of each whole text."""
        split = [_windows(text or "") for text in texts]
        new = set().union(*split)
        if len(self.seen) + len(new) > _WORDS:
            self.seen.clear()
            self.telling.clear()
        new = list(new.difference(self.seen))
        after, inside = self.savings(new).T
        self.telling.update(new[i] for i in np.flatnonzero((after >= self.saved) | (inside >= self.inside)))
        self.seen.update(new)
        return np.array([(0 if self.telling.isdisjoint(words) else sum(w in self.telling for w in words), len(words)) for words in split])

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Probability of toxicity for rows of (telling words, all words)."""
        return 1 / (1 + np.exp(-np.clip(_features(counts) @ np.array(self.weights), -30, 30)))


def _features(counts: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(counts)), np.log1p(counts[:, 0]), np.log1p(counts[:, 1])])


def _fit(counts: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method, slightly damped; returns weights and the loss."""
    x, w = _features(counts), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weight * (toxic - p)) - 0.01 * w
        w = w + np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), slope)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ w, -30, 30))), 1e-9, 1 - 1e-9)
    return w, float(-(weight * np.where(toxic == 1, np.log(p), np.log(1 - p))).sum())


def train(texts: list[str], toxic: np.ndarray, share: float) -> ToxicityModel:
    """Train on labelled texts; ``share`` is the part of toxic ones among all documents.

    Two of three texts make dictionaries, on which the third chooses the windows, the thresholds and the weights.  With only
    one label, every text scores that label's share.
    """
    part = np.arange(len(texts)) % 3 < 2
    bags = [[t for t, y, p in zip(texts, toxic, part, strict=True) if p and y == label] for label in (1, 0)]
    if not bags[0] or not bags[1] or len(set(toxic[~part])) < 2:
        share = min(max(share, 1e-6), 1 - 1e-6)
        return ToxicityModel(b"\0" * 8, b"\0" * 8, WINDOWS[0], float("inf"), float("inf"), (float(np.log(share / (1 - share))), 0.0, 0.0))
    rest, own = [_windows(t) for t, p in zip(texts, part, strict=True) if not p], toxic[~part]
    places = {w: i for i, w in enumerate(sorted({w for text in rest for w in text}))}
    word, sizes = np.array([places[w] for text in rest for w in text]), np.array([len(text) for text in rest])
    text = np.repeat(np.arange(len(rest)), sizes)
    weight = np.where(own == 1, share / own.mean(), (1 - share) / (1 - own.mean()))
    tried = []
    for pair in train_dictionaries(*bags):
        for window in WINDOWS:
            model = ToxicityModel(*pair, window)
            after, within = model.savings(list(places)).T[:, word]
            for saved in SAVINGS:
                for inside in SAVINGS[SAVINGS.index(saved):]:
                    telling = (after >= saved) | (within >= inside)
                    weights, loss = _fit(np.column_stack([np.bincount(text[telling], minlength=len(rest)), sizes]), own, weight)
                    tried.append((loss, replace(model, saved=saved, inside=inside, weights=tuple(weights.tolist()))))
    least = min(loss for loss, _ in tried)
    # Few training texts may have toxic stems inside words: of models that do about as well, the one that finds most there.
    return min((x for x in tried if x[0] <= SLACK * least), key=lambda x: (x[1].inside, x[0]))[1]


def train_on(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train on a bounded sample of ``docs`` that ``labels`` (``doc_id``, ``toxic``) marks and that are not held out."""
    marked = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).filter("label IN (0, 1)")
    share = marked.filter(~held_out()).agg(F.avg("label")).first()[0] or 0.0
    sample = labelled_texts(docs, marked, SAMPLE)
    return train(sample["text"].tolist(), sample["label"].to_numpy(np.int64), share)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``toxicity``, 0 to 1, of each whole text; null and empty texts have no telling window."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = replace(shared.value, seen=set(), telling=set())  # a task's words go with it
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text"))
            counts = np.concatenate([own.count(texts[at:at + _TEXTS].to_pylist()) for at in range(0, len(texts), _TEXTS)] or [np.zeros((0, 2))])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own.score(counts), pa.float64())], names=[*batch.schema.names, "toxicity"])

    plain = docs.drop("toxicity").withColumn("text", F.col("text").cast("string"))
    return plain.mapInArrow(score, StructType([*plain.schema, StructField("toxicity", DoubleType())]))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each of ``documents``, learned from ``labels``."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, train_on(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"))
