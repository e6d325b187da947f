"""Best-fit decreasing packing of tokenized documents into fixed-length training sequences.

Documents longer than a window are first cut into full windows.  What remains is packed longest
first, each piece into the open sequence with the least room that still holds it.  A segment tree
over the possible amounts of room finds that sequence in a few steps.  Pieces are dealt at random
into groups of a few thousand, which are packed side by side: a group is large enough to fill its
sequences nearly completely and small enough for any task, at any size of the corpus.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm.storage import stored
from feedwright.llm.tokens import encoder, tokenizer_file

WINDOW = 4096
END_ID = 2
#: Pieces packed together, on average.
GROUP = 4096

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"
PLACED = f"{PIECES}, sequence_id long, offset long"


class OpenSequences:
    """Open sequences by the room they have left, 0 to ``window`` tokens.

    ``best`` returns one with the least room that holds ``length`` tokens.  The tree keeps, for
    each span of amounts of room, whether any sequence has such room.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def best(self, length: int) -> tuple[int, int] | None:
        """Take out the tightest sequence with room for ``length``: (sequence, room), or None."""
        tree, node = self.tree, length + self.leaves
        while not tree[node]:
            while node & 1:  # a right child: what lies further right hangs from an ancestor
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not tree[2 * node])
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            tree[node] = 0
            while node > 1:
                node >>= 1
                tree[node] = tree[2 * node] | tree[2 * node + 1]
        return sequence, room


def best_fit_decreasing(lengths: list[int], window: int) -> list[tuple[int, int]]:
    """Sequence and offset of each piece; ``lengths`` lie between 1 and ``window`` and never rise."""
    opened, placed, count = OpenSequences(window), [], 0
    for length in lengths:
        found = opened.best(length)
        if found is None:
            found, count = (count, window), count + 1
        sequence, room = found
        placed.append((sequence, window - room))
        if room > length:
            opened.add(sequence, room - length)
    return placed


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int = END_ID, window: int = WINDOW) -> DataFrame:
    """Encode each whole text, append ``end_id`` and cut it into windows; the last piece may be shorter.

    A null or empty text holds the end id alone.  Every input row counts as a document, also a
    repeated one.  Only ``doc_id`` and ``text`` are read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end = encoder(tokenizer), end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = words.encode(text.as_py()) + end
                total, view = len(ids) // 4, memoryview(ids)
                for start in range(0, total, window):
                    piece = view[4 * start:4 * (start + window)]
                    rows.append((doc, start, len(piece) // 4, zlib.crc32(piece), total))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)],
                                                 names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, PIECES)


def pack(pieces: DataFrame, window: int = WINDOW, group: int = GROUP) -> DataFrame:
    """Place pieces (``doc_id``, ``start``, ``length``, ...) in sequences of at most ``window`` tokens.

    Returns the pieces with ``sequence_id``, unique over all groups, and ``offset``; the offsets
    within a sequence leave no gap.  ``pieces`` is read twice and should be a stored table.
    """
    groups = max(1, -(-pieces.count() // group))

    def place(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["length", "doc_id", "start"], ascending=[False, True, True], ignore_index=True)
        placed = best_fit_decreasing(rows["length"].tolist(), window)
        first = int(rows["pack_group"].iloc[0]) << 32
        rows["sequence_id"] = [first + s for s, _ in placed]
        rows["offset"] = [o for _, o in placed]
        return rows.drop(columns="pack_group")

    dealt = pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups)))
    return dealt.groupBy("pack_group").applyInPandas(place, PLACED)


def pack_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode, cut and pack all ``docs``: one row for each piece (see ``token_pieces`` and ``pack``)."""
    return pack(stored(token_pieces(docs, tokenizer), "pieces"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` packed into training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
