"""Byte-level BPE by a table of ranked merges: encoding and decoding of whole texts.

A text is split into words, and each word's bytes are merged pair by pair, the pair of lowest rank
first.  Spark's higher-order functions do so for the most frequent words of the corpus, against a
literal table of ranks; tasks look these words up and merge the rare ones themselves, once each.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm.storage import stored
from feedwright.llm.tokens import tokenizer_file

#: How the vocabulary's texts are split into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"""
#: Words that Spark encodes in advance: so many of the most frequent.
FREQUENT = 1 << 17
#: Parts of the literal table, so that a look-up reads a few entries only.
BUCKETS = 8192
_WORDS = 1_000_000

_SPLIT = regex.compile(PATTERN)


@lru_cache(maxsize=2)
def read_ranks(path: str) -> dict[bytes, int]:
    """Rank, which is also the id, of each piece of bytes in a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(None, map(bytes.strip, lines)))}


def rank_table(ranks: dict[bytes, int]) -> Column:
    """The ranks as a literal: an array of small maps from hexadecimal bytes, placed by their checksum."""
    buckets: list[dict[str, int]] = [{} for _ in range(BUCKETS)]
    for piece, rank in ranks.items():
        name = piece.hex().upper()
        buckets[zlib.crc32(name.encode()) % BUCKETS][name] = rank
    return F.from_json(F.lit(json.dumps(buckets)), "array<map<string,int>>")


def merged_ids(word: Column, table: Column) -> Column:
    """Ids of ``word`` (a string): its bytes, folded by the merge of lowest rank until none is left."""

    def rank(piece: Column) -> Column:
        return F.try_element_at(F.get(table, (F.crc32(piece.cast("binary")) % BUCKETS).cast("int")), piece)

    def merge(pieces: Column, _: Column) -> Column:
        def lowest(ranks: Column) -> Column:
            at = F.array_position(ranks, F.array_min(ranks)).cast("int")
            joined = F.array(F.concat(F.get(pieces, at - 1), F.get(pieces, at)))
            return F.when(at > 0, F.concat(F.slice(pieces, 1, at - 1), joined, F.slice(pieces, at + 2, F.size(pieces)))).otherwise(pieces)

        pairs = F.transform(F.slice(pieces, 2, F.size(pieces)), lambda right, i: rank(F.concat(F.get(pieces, i), right)))
        return F.element_at(F.transform(F.array(pairs), lowest), 1)

    code = F.hex(word.cast("binary"))
    size = F.length(word.cast("binary"))
    single = F.transform(F.sequence(F.lit(1), size), lambda i: F.substring(code, 2 * i - 1, 2))
    return F.transform(F.aggregate(F.sequence(F.lit(1), size), single, merge), rank)


def merge_word(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word, merged like ``merged_ids``."""
    if word in ranks:
        return [ranks[word]]
    pieces = [word[i:i + 1] for i in range(len(word))]
    found = [ranks.get(a + b, 1 << 40) for a, b in zip(pieces, pieces[1:], strict=False)]
    while found and (least := min(found)) < 1 << 40:
        at = found.index(least)
        pieces[at:at + 2] = [pieces[at] + pieces[at + 1]]
        del found[at]
        if at:
            found[at - 1] = ranks.get(pieces[at - 1] + pieces[at], 1 << 40)
        if at < len(found):
            found[at] = ranks.get(pieces[at] + pieces[at + 1], 1 << 40)
    return [ranks[piece] for piece in pieces]


def frequent_words(texts: DataFrame) -> DataFrame:
    """The most frequent words over all ``texts``; each task counts its own and passes on those it saw twice."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def passed(found: Counter) -> pa.RecordBatch:
            often = [(w, n) for w, n in found.items() if n > 1 and len(w) <= 32]
            return pa.RecordBatch.from_pydict({"word": pa.array([w for w, _ in often], pa.string()), "uses": pa.array([n for _, n in often], pa.int64())})

        found: Counter = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(_SPLIT.findall(text.as_py() or ""))
                if len(found) > _WORDS:
                    yield passed(found)
                    found.clear()
        yield passed(found)

    uses = texts.select(F.col("text").cast("string")).mapInArrow(count, "word string, uses long")
    return uses.groupBy("word").agg(F.sum("uses").alias("uses")).orderBy(F.desc("uses"), "word").limit(FREQUENT).select("word")


def encode_and_decode(docs: DataFrame, path: str) -> DataFrame:
    """Encode each whole text by the ranks in ``path`` and decode the ids again.

    Returns ``doc_id``, ``n_tokens`` and the SHA-256 of the ids (little-endian, 32 bits) and of the
    decoded bytes.  A null or empty text has no ids.
    """
    ranks = read_ranks(path)
    words = stored(frequent_words(docs).repartition(docs.sparkSession.sparkContext.defaultParallelism), "frequent-words")
    encoded = stored(words.select("word", merged_ids(F.col("word"), rank_table(ranks)).alias("ids")), "encoded-words")
    known = encoded.toPandas()
    table = {w: np.asarray(ids, "<u4").tobytes() for w, ids in zip(known["word"], known["ids"], strict=True)}
    shared = docs.sparkSession.sparkContext.broadcast((ranks, table))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, table = shared.value
        pieces = sorted(ranks, key=ranks.get)
        rare: dict[str, bytes] = {}
        for batch in batches:
            rows = []
            for text in batch.column(1):
                parts = []
                for word in _SPLIT.findall(text.as_py() or ""):
                    ids = table.get(word) or rare.get(word)
                    if ids is None:
                        ids = np.asarray(merge_word(word.encode(), ranks), "<u4").tobytes()
                        if len(rare) >= _WORDS:
                            rare.clear()
                        if len(word) <= 64:
                            rare[word] = ids
                    parts.append(ids)
                ids = b"".join(parts)
                decoded = b"".join([pieces[i] for i in np.frombuffer(ids, "<u4").tolist()])
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.string(), pa.string())))],
                                             names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    plain = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.mapInArrow(encode, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_byte_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` encoded with the multilingual byte-level vocabulary and decoded again."""
    return encode_and_decode(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))
