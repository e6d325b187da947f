"""Files of token ids: Simple-8b words with a table of documents and of blocks.

A file holds the ids of consecutive documents, in parts of a few million ids:

    magic | part | part | ... | part table | its length (8 bytes) | magic

A part holds its words, its escapes, the first word of each block, and the id and number of
tokens of each document.  The table gives each part's place and sizes, so a reader can fetch one
part, or one block, by its byte range.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm import simple8b
from feedwright.llm.storage import filesystem, new_file, new_folder, stored
from feedwright.llm.tokens import encoder, tokenizer_file

MAGIC = b"TOKENS8B"
END_ID = 0
PART_BYTES = 4 << 20

FILES = "part long, path string, n_docs long, n_ids long"
DOCUMENTS = "doc_id long, start long, n_tokens long, ids_crc32 long"


class TokenFileWriter:
    """Appends documents to one file; ids are held back until a part is full."""

    def __init__(self, out, part_bytes: int = PART_BYTES):
        self.out, self.part_bytes = out, part_bytes
        self.parts: list[dict] = []
        self.held: list[bytes] = []
        self.docs: list[int] = []
        self.size, self.at, self.n_docs, self.n_ids = 0, len(MAGIC), 0, 0
        out.write(MAGIC)

    def add(self, doc_id: int, ids: bytes) -> None:
        """``ids``: little-endian unsigned 32-bit integers."""
        self.held.append(ids)
        self.docs.append(doc_id)
        self.size += len(ids)
        if self.size >= self.part_bytes:
            self.flush()

    def flush(self) -> None:
        if not self.docs:
            return
        counts = np.array([len(x) // 4 for x in self.held], dtype="<i8")
        words, blocks, escapes = simple8b.encode(np.frombuffer(b"".join(self.held), dtype="<u4"))
        arrays = [words.astype("<u8"), escapes.astype("<u8"), blocks.astype("<i8"), np.array(self.docs, "<i8"), counts]
        self.parts.append({"at": self.at, "sizes": [len(a) for a in arrays]})
        for a in arrays:
            self.out.write(a.tobytes())
            self.at += a.nbytes
        self.n_docs += len(self.docs)
        self.n_ids += int(counts.sum())
        self.held, self.docs, self.size = [], [], 0

    def close(self) -> None:
        self.flush()
        table = json.dumps(self.parts).encode()
        self.out.write(table + len(table).to_bytes(8, "little") + MAGIC)


def read_token_file(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Each part of an open file: document ids, their numbers of tokens, and all token ids."""
    end = source.size()
    tail = source.read_at(8 + len(MAGIC), end - 8 - len(MAGIC))
    if tail[8:] != MAGIC:
        raise ValueError("not a complete token file")
    length = int.from_bytes(tail[:8], "little")
    for part in json.loads(source.read_at(length, end - 8 - len(MAGIC) - length)):
        data = np.frombuffer(source.read_at(8 * sum(part["sizes"]), part["at"]), dtype="<u8")
        words, escapes, _, docs, counts = np.split(data, np.cumsum(part["sizes"])[:-1])
        yield docs.view("<i8"), counts.view("<i8"), simple8b.decode(words, escapes).astype("<u4")


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encode all ``docs`` and write their ids in ascending ``doc_id`` order, a file for each task.

    Returns the list of files in that order, with a column ``start``: the number of ids in the files
    before.  A null or empty text holds the end id alone; equal ``doc_id`` follow each other.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, end, writer = encoder(tokenizer), end_id.to_bytes(4, "little"), None
        for batch in batches:
            if writer is None and batch.num_rows:
                path = new_file(folder, ".tokens")
                system, inner = filesystem(path)
                writer = TokenFileWriter(system.open_output_stream(inner))
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                writer.add(doc, words.encode(text.as_py()) + end)
        if writer is not None:
            writer.close()
            writer.out.close()
            row = {"part": TaskContext.get().partitionId(), "path": path, "n_docs": writer.n_docs, "n_ids": writer.n_ids}
            yield pa.RecordBatch.from_pylist([row])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    files = stored(ordered.mapInArrow(write, FILES), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """Read listed files back: for each document its first id's place, its number of ids and their checksum."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder.cache_clear()  # the worker may still hold the words of a writing task
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                system, inner = filesystem(path)
                with system.open_input_file(inner) as source:
                    for docs, counts, ids in read_token_file(source):
                        ends = np.cumsum(counts)
                        data = memoryview(ids.tobytes())
                        crc = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(docs), pa.array(start + ends - counts), pa.array(counts), pa.array(crc, pa.int64())],
                            names=["doc_id", "start", "n_tokens", "ids_crc32"])
                        start += int(counts.sum())

    spread = files.select("path", "start").repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path")
    return spread.mapInArrow(read, DOCUMENTS)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all of ``documents`` as token files and account for every document from the files."""
    docs = read_table(spark, data_dir, "documents")
    return read_token_files(write_token_files(docs, tokenizer_file("byte_bpe_50k.json"), new_folder(spark, "tokens")))
