"""How text filters interact: what each removes, alone and after others, in every order and for every source.

Tasks write, for each part (source) and each range of document ids, the sorted lists of documents that fail
each filter.  What a filter removes after others is the difference between its list and theirs, and that size
depends only on which filters came before, not on their order.  So each range answers 80 questions by
galloping merges, the sizes are summed over all ranges, and all 120 orders are read from those sums.

Every row counts as one document, also where ids repeat.  A null text is empty, a null source is the empty
string, and labels other than 1 count for nothing.  A row without an id never counts as a later copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm.storage import stored

FILTERS = "ABCDE"
LEAST_WORDS = 200
#: Rows in a range of ids, on average: what one task sorts and lists.
RANGE = 1_000_000
#: Ids compared at once by a merge.
BLOCK = 4096
#: Parts whose sizes a task adds up before it passes them on.
PARTS = 10_000
#: What each range answers: how much a filter removes after the filters of a set (bits) that lacks it.
QUESTIONS = [(own, before) for own in range(5) for before in range(32) if not before >> own & 1]

_CAPITALS, _MARKS = bytes(range(65, 91)), b"#$%&*|"
#: Bytes that continue a character in UTF-8.
_FOLLOWING = bytes(range(128, 192))

FAILURES = "doc_id long, part string, digest binary, fails int"
LISTS = [*FILTERS, "good", "toxic"]
POSTINGS = "part string, total long, " + ", ".join(f"{name} binary" for name in LISTS)
SIZES = "part string, filter string, before int, removed long, good_lost long, toxic_lost long"


def _failures(data: bytes) -> int:
    """Bits 0 to 3: whether a text, in UTF-8, fails the filters A to D."""
    words = data.split()
    points = len(data.translate(None, _FOLLOWING))
    capitals = len(data) - len(data.translate(None, _CAPITALS))
    return ((len(words) < LEAST_WORDS) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 2 * points) << 2 | (len(data.translate(None, _MARKS)) < len(data)) << 3)


def text_failures(docs: DataFrame) -> DataFrame:
    """Which of the filters A to D each document fails, with a digest of its text.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 2 % capitals (A-Z).  D: any of ``#$%&*|``.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("part"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fails = pa.array([_failures(text) for text in batch.column("text").to_pylist()], pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), batch.column("digest"), fails], ["doc_id", "part", "digest", "fails"])

    return rows.select("doc_id", "part", "digest", "text").mapInArrow(judge, FAILURES)


def with_copies(failures: DataFrame) -> DataFrame:
    """Add filter E: the text is identical to that of a smaller id, anywhere in the table.

    Only the first id of each text is joined back, by id, so a text with very many copies never meets in one task.
    """
    firsts = failures.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).filter(F.col("doc_id").isNotNull())
    marked = failures.join(firsts.withColumn("first", F.lit(True)), ["doc_id", "digest"], "left")
    later = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return marked.select("doc_id", "part", F.col("fails").bitwiseOR(F.when(later, 16).otherwise(0)).alias("fails"))


def posting_lists(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part and range of ids: the documents failing each filter, and those labelled good or toxic.

    A list holds places in the order of ids, so that rows with the same id stay apart.
    """
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("bad"))
    rows = failures.join(marks, "doc_id", "left").select(
        "doc_id", "part", (F.col("fails") + F.coalesce("good", F.lit(0)) * 32 + F.coalesce("bad", F.lit(0)) * 64).alias("fails"))
    rows = stored(rows, "filter-failures")
    ranges = max(1, -(-rows.count() // RANGE))

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.Table.from_batches(batches, pa.schema([("part", pa.string()), ("fails", pa.int32())]))
        parts = held.column("part").combine_chunks().dictionary_encode()
        codes, fails = parts.indices.to_numpy(), held.column("fails").to_numpy()
        ends = np.cumsum(np.bincount(codes, minlength=len(parts.dictionary)))
        for name, places in zip(parts.dictionary.to_pylist(), np.split(np.argsort(codes, kind="stable"), ends[:-1]), strict=False):
            failing = [places[fails[places] >> bit & 1 == 1].astype("<i4").tobytes() for bit in range(len(LISTS))]
            yield pa.RecordBatch.from_pylist([{"part": name, "total": len(places), **dict(zip(LISTS, failing, strict=True))}], kinds)

    kinds = pa.schema([("part", pa.string()), ("total", pa.int64()), *[(name, pa.binary()) for name in LISTS]])
    dealt = rows.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id").select("part", "fails")
    return stored(dealt.mapInArrow(lists, POSTINGS), "posting-lists")


def leap(ids: np.ndarray, start: int, bound: int) -> int:
    """The first place from ``start`` whose id is ``bound`` or more, found by steps that double."""
    step = 1
    while start + step < len(ids) and ids[start + step] < bound:
        start, step = start + step, 2 * step
    return start + int(np.searchsorted(ids[start:start + step + 1], bound))


class Merge:
    """Several sorted lists, passed through once in ascending order."""

    def __init__(self, lists: list[np.ndarray]):
        self.lists, self.places = lists, [0] * len(lists)

    def held(self, ids: np.ndarray) -> np.ndarray:
        """Which of the sorted ``ids``, all after the last ones asked for, some list holds."""
        found = np.zeros(len(ids), bool)
        for n, own in enumerate(self.lists):
            start = leap(own, self.places[n], ids[0])
            end = self.places[n] = leap(own, start, ids[-1] + 1)
            near = own[start:end]
            if len(near):
                found |= near[np.minimum(np.searchsorted(near, ids), len(near) - 1)] == ids
        return found


def removed(ids: np.ndarray, before: list[np.ndarray], marks: list[np.ndarray]) -> list[int]:
    """How many of the sorted ``ids`` no list of ``before`` holds, and how many of those each of ``marks`` holds."""
    earlier, marked = Merge(before), [Merge([m]) for m in marks]
    sizes = [0] * (1 + len(marks))
    for start in range(0, len(ids), BLOCK):
        block = ids[start:start + BLOCK]
        block = block[~earlier.held(block)]
        if len(block):
            sizes = [n + m for n, m in zip(sizes, [len(block), *[int(m.held(block).sum()) for m in marked]], strict=True)]
    return sizes


def removal_sizes(postings: DataFrame) -> DataFrame:
    """For each part, filter and set of earlier filters (bits): the documents removed, and the good and toxic ones among them."""
    def sums(held: dict[str, np.ndarray]) -> pa.RecordBatch:
        counts = np.concatenate(list(held.values()))
        columns = {"part": np.repeat(list(held), len(QUESTIONS)), "filter": [FILTERS[own] for own, _ in QUESTIONS] * len(held),
                   "before": pa.array([before for _, before in QUESTIONS] * len(held), pa.int32()),
                   **{name: counts[:, n] for n, name in enumerate(["removed", "good_lost", "toxic_lost"])}}
        return pa.RecordBatch.from_pydict(columns)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            for row in batch.to_pylist():
                *lists, good, toxic = [np.frombuffer(row[name], "<i4") for name in LISTS]
                sizes = [removed(lists[own], [lists[i] for i in range(5) if before >> i & 1], [good, toxic]) for own, before in QUESTIONS]
                held[row["part"]] = held.get(row["part"], 0) + np.array(sizes, np.int64)
                if len(held) == PARTS:
                    yield sums(held)
                    held = {}
        if held:
            yield sums(held)

    sizes = postings.select("part", *LISTS).mapInArrow(merge, SIZES)
    return sizes.groupBy("part", "filter", "before").agg(*[F.sum(c).alias(c) for c in ("removed", "good_lost", "toxic_lost")])


def all_orders(spark: SparkSession) -> DataFrame:
    """A row for each step of every order of the filters: ``filter_order``, ``step``, ``filter``, ``before``."""
    steps = [("".join(order), n + 1, name, sum(1 << FILTERS.index(f) for f in order[:n])) for order in permutations(FILTERS) for n, name in enumerate(order)]
    return spark.createDataFrame(steps, "filter_order string, step int, filter string, before int")


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """For each part, order of filters and step: what the step's filter keeps, removes, repeats and costs."""
    postings = posting_lists(with_copies(stored(text_failures(docs), "text-failures")), labels)
    sizes = stored(removal_sizes(postings), "removal-sizes")
    # So many orders of five filters put exactly the filters of ``before`` ahead of a given one.
    weights = [factorial(before.bit_count()) * factorial(4 - before.bit_count()) if before != 31 else 0 for before in range(32)]
    weight = F.get(F.array(*[F.lit(w) for w in weights]), F.col("before"))
    first, last = F.col("before") == 0, F.bit_count("before") == 4
    filters = sizes.groupBy("part", "filter").agg(
        F.max(F.when(first, F.col("removed"))).alias("failing"), F.max(F.when(last, F.col("removed"))).alias("unique_fails"),
        F.sum(F.col("removed") * weight).alias("shapley"))
    totals = postings.groupBy("part").agg(F.sum("total").alias("total"))
    steps = F.broadcast(all_orders(docs.sparkSession)).join(sizes, ["filter", "before"]).join(filters, ["part", "filter"]).join(totals, "part")
    gone = F.sum("removed").over(Window.partitionBy("part", "filter_order").orderBy("step"))
    return steps.select("part", "filter_order", "step", (F.col("total") - gone).alias("kept"), "removed", (F.col("failing") - F.col("removed")).alias("redundant"),
                        "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the five filters over every document and source."""
    return audit(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
