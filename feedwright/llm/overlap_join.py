"""Near-duplicate documents: an exact Jaccard join of 5-word shingle sets.

Documents with equal sets are one from the start.  Two different sets that are similar enough share
one of the first quarter of their shingles in any common order; frequent shingles go last in it, so
that few unrelated sets meet.  Sets that meet are points in an R-tree: a point counts a set's
shingles in each of 256 hash groups, and the summed minima of two points, or of a point and the upper
corner of a node, bound how many shingles can be shared.  Pairs within the bound are compared in full.

Where many sets meet, as among near copies, each is first compared with its closest and with the most
central one.  Only sets that are then still in different components are compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm.components import components
from feedwright.llm.shingles import shingle_set
from feedwright.llm.storage import discard, sent_if_small, stored

#: Links: 100 * shared >= PERCENT * united.
PERCENT = 75
GROUPS = 256
#: Sets of more shingles than ``LARGE`` are also counted in ``FINE`` groups before they are compared in full.
LARGE, FINE = 1000, 1024
#: Shingles that the common order moves to its end: so many of the most frequent.
FREQUENT = 1 << 17
#: Sets that meet in one place and are compared at once; larger meetings are split into pairs of blocks.
BLOCK = 1024
#: Up to so many sets that meet, all pairs within the bound are compared.
FEW = 32
NODE = 16
#: Shingles of all sets for each part that meetings are dealt to; about a quarter of them arrive there.
PART = 4_000_000

SETS = "doc_id long, n_shingles long, set_id long, counts binary, shingle long, hits long"


def needed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Shared shingles that sets of sizes ``a`` and ``b`` need to link: shared / (a + b - shared) >= PERCENT / 100."""
    total = a.astype(np.int64) + b
    return -(-PERCENT * total // (100 + PERCENT))


def set_id(shingles: np.ndarray) -> int:
    """A 64-bit name of a set, equal for equal sets."""
    mixed = (shingles ^ (shingles >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(32)
    return int(np.add.reduce(mixed)) - 2**63


def group_counts(shingles: np.ndarray) -> np.ndarray:
    """Shingles in each hash group; 255 stands for any number from there on."""
    return np.minimum(np.bincount((shingles & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS), 255).astype(np.uint8)


def first_quarter(shingles: np.ndarray, frequent: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """The shingles of which two linked sets share at least one: rare ones first, then by hash."""
    size = len(shingles)
    count = size - -(-PERCENT * size // 100) + 1
    if len(frequent):
        at = np.searchsorted(frequent, shingles)
        at[at == len(frequent)] = 0
        weight = np.where(frequent[at] == shingles, hits[at], 0)
        if weight.any():
            return shingles[np.lexsort((shingles, weight))[:count]]
    return shingles[:count]


def describe_sets(docs: DataFrame) -> DataFrame:
    """Each document's set: size, name and group counts; and, in rows of their own, shingles that many sets of a task share."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, known = [], 0, set()
        schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_id", pa.int64()), ("counts", pa.binary()),
                            ("shingle", pa.int64()), ("hits", pa.int64())])

        def shared() -> pa.RecordBatch:
            found, hits = np.unique(np.concatenate(held), return_counts=True)
            often = hits >= 8
            return pa.RecordBatch.from_pydict({"doc_id": pa.nulls(int(often.sum()), pa.int64()), "n_shingles": pa.nulls(int(often.sum()), pa.int64()),
                                               "set_id": pa.nulls(int(often.sum()), pa.int64()), "counts": pa.nulls(int(often.sum()), pa.binary()),
                                               "shingle": found[often].view(np.int64), "hits": hits[often]}, schema)

        for batch in batches:
            rows = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shingles = shingle_set(text.as_py())
                name = set_id(shingles) if len(shingles) else None
                rows.append({"doc_id": doc, "n_shingles": len(shingles), "set_id": name,
                             "counts": group_counts(shingles).tobytes() if len(shingles) else None})
                if len(shingles) and name not in known:
                    known.add(name)
                    held.append(shingles)
                    size += len(shingles)
                if size >= 4_000_000:
                    yield shared()
                    held, size, known = [], 0, set()
            yield pa.RecordBatch.from_pylist(rows, schema)
        if held:
            yield shared()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(describe, SETS)


def meetings(docs: DataFrame, frequent: np.ndarray, hits: np.ndarray, parts: int) -> DataFrame:
    """Sets that share one of their first shingles: ``meeting``, ``set_id``.  Meetings of the same sets count once."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, names, size, known = [], [], 0, set()

        def packed() -> pa.RecordBatch:
            """For each part: the sets with a shingle there, how many each has, and the shingles in that order."""
            key, owner = np.concatenate(keys), np.repeat(np.arange(len(names)), [len(k) for k in keys])
            part = (key >> np.uint64(32)) % np.uint64(parts)
            order = np.argsort(part, kind="stable")
            # Within a part half of a shingle is enough: a chance meeting costs one comparison.
            key, owner, part = key[order].astype(np.uint32), owner[order], part[order]
            first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (part[1:] != part[:-1])))
            sizes, sets = np.diff(np.append(first, len(key))).astype(np.uint32), np.array(names, np.int64)[owner[first]]
            numbers = np.arange(parts + 1, dtype=np.uint64)
            return pa.RecordBatch.from_pydict({"part": pa.array(np.arange(parts), pa.int32()), **{
                name: [values[a:b].tobytes() for a, b in pairwise(np.searchsorted(at, numbers).tolist())]
                for name, values, at in [("shingles", key, part), ("sets", sets, part[first]), ("sizes", sizes, part[first])]}})

        for batch in batches:
            for text in batch.column(0):
                shingles = shingle_set(text.as_py())
                if not len(shingles) or (name := set_id(shingles)) in known:
                    continue
                known.add(name)
                keys.append(first_quarter(shingles, frequent, hits))
                names.append(name)
                size += len(keys[-1])
                if size >= 4_000_000:
                    yield packed()
                    keys, names, size, known = [], [], 0, set()
        if keys:
            yield packed()

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, names = [], []
        for batch in batches:
            keys += [np.frombuffer(x.as_py(), np.uint32) for x in batch.column(1)]
            names += [np.repeat(np.frombuffer(x.as_py(), np.int64), np.frombuffer(n.as_py(), np.uint32)) for x, n in zip(batch.column(2), batch.column(3), strict=True)]
        if not keys:
            return
        key, name = np.concatenate(keys), np.concatenate(names)
        order = np.lexsort((name, key))
        key, name = key[order], name[order]
        new = np.append(True, (key[1:] != key[:-1]) | (name[1:] != name[:-1]))
        key, name = key[new], name[new]
        start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        count = np.diff(np.append(start, len(key)))
        mixed = (name.view(np.uint64) ^ (name.view(np.uint64) >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
        signs = np.add.reduceat(mixed ^ (mixed >> np.uint64(30)), start)
        start, count, signs = start[count > 1], count[count > 1], signs[count > 1]
        signs, first = np.unique(signs, return_index=True)
        start, count = start[first], count[first]
        few = count <= BLOCK
        place = np.repeat(start[few] - np.append(0, np.cumsum(count[few])[:-1]), count[few]) + np.arange(int(count[few].sum()))
        yield pa.RecordBatch.from_pydict({"meeting": np.repeat(signs[few], count[few]).view(np.int64), "set_id": name[place]})
        for at, size, sign in zip(start[~few], count[~few], signs[~few], strict=True):
            own = name[at:at + size]
            blocks = -(-int(size) // BLOCK)
            block = own.view(np.uint64) % np.uint64(blocks)
            for i in range(blocks):
                for j in range(i + 1, blocks):
                    both = own[(block == i) | (block == j)]
                    label = np.full(len(both), sign + np.uint64(1 + i * blocks + j), np.uint64)
                    yield pa.RecordBatch.from_pydict({"meeting": label.view(np.int64), "set_id": both})

    dealt = docs.select(F.col("text").cast("string")).mapInArrow(deal, "part int, shingles binary, sets binary, sizes binary")
    return dealt.repartition("part").mapInArrow(meet, "meeting long, set_id long").distinct()


def _shared_bound(points: np.ndarray, corner: np.ndarray) -> np.ndarray:
    """Most shingles that each point can share with ``corner``: the summed minima; 255 bounds nothing."""
    least = np.minimum(points, corner)
    bound = least.sum(axis=-1, dtype=np.int64)
    return bound + (least == 255).any(axis=-1) * (1 << 40)


def within_bound(points: np.ndarray, sizes: np.ndarray, asked: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """R-tree search: for each point, the ``asked`` points that may link with it, and their bounds.

    Leaves hold points of similar size and shape; a node keeps the upper corner of its points and their
    smallest size, and passes on only the queries that reach the needed overlap with them.
    """
    order = np.lexsort((points.argmax(axis=1), sizes))
    levels = [(points[order], sizes[order])]
    while len(levels[-1][0]) > NODE:
        corners, least = levels[-1]
        cuts = np.arange(0, len(corners), NODE)
        levels.append((np.maximum.reduceat(corners, cuts), np.minimum.reduceat(least, cuts)))

    def descend(level: int, node: int, queries: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        corners, least = levels[level]
        bound = _shared_bound(points[queries], corners[node])
        good = bound >= needed(sizes[queries], least[node])
        queries, bound = queries[good], bound[good]
        if not len(queries):
            return
        if level == 0:
            yield int(order[node]), queries, bound
            return
        for child in range(node * NODE, min((node + 1) * NODE, len(levels[level - 1][0]))):
            yield from descend(level - 1, child, queries)

    for node in range(len(levels[-1][0])):
        yield from descend(len(levels) - 1, node, asked)


def pairs_that_meet(names: np.ndarray, sizes: np.ndarray, points: np.ndarray, parts: np.ndarray | None) -> np.ndarray:
    """Pairs of one meeting to compare in full.

    Without ``parts``: all within the bound if few sets meet, else each with its closest and with the
    most central one.  With ``parts``, the sets' components: all within the bound between different ones.
    """
    count = len(names)
    if parts is None and count == 2:
        good = _shared_bound(points[:1], points[1])[0] >= needed(sizes[:1], sizes[1])[0]
        return names[None, :] if good else names[None, :0].reshape(0, 2)
    asked = np.arange(count)
    if parts is not None:
        labels, number, members = np.unique(parts, return_inverse=True, return_counts=True)
        asked = np.flatnonzero(number != members.argmax())  # one side of each pair is outside the largest component
    found, best, best_bound, degree = [], np.full(count, -1), np.zeros(count), np.zeros(count, np.int64)
    for own, others, bound in within_bound(points, sizes, asked):
        keep = others != own if parts is None else parts[others] != parts[own]
        keep &= bound >= needed(sizes[others], sizes[own])
        others, bound = others[keep], bound[keep]
        if parts is None and count > FEW:
            degree[own] = len(others)
            share = bound / (sizes[others] + sizes[own])
            closer = share > best_bound[others]
            best[others[closer]], best_bound[others[closer]] = own, share[closer]
        elif len(others):
            found.append(np.stack([np.full(len(others), own), others], axis=1))
    if parts is None and count > FEW:
        near = np.flatnonzero(best >= 0)
        found = [np.stack([near, best[near]], axis=1), np.stack([near, np.full(len(near), degree.argmax())], axis=1)]
    pairs = names[np.concatenate(found)] if found else np.zeros((0, 2), np.int64)
    return np.unique(np.sort(pairs[pairs[:, 0] != pairs[:, 1]], axis=1), axis=0)


def candidate_pairs(rows: DataFrame, by_component: bool) -> DataFrame:
    """Distinct pairs ``a`` < ``b`` to compare, from rows ``meeting``, ``set_id``, ``n_shingles``, ``counts``, ``component``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            held = [x for x in (rest, batch) if x is not None and x.num_rows]
            if not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            meeting = table.column("meeting").to_numpy()
            cuts = np.append(np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1])), len(meeting))
            upto = len(cuts) - 1 if batch is None else len(cuts) - 2  # the last meeting may go on
            whole = table.slice(0, int(cuts[upto]))
            rest = table.slice(int(cuts[upto])).combine_chunks().to_batches()
            rest = rest[0] if rest else None
            if not whole.num_rows:
                continue
            names, sizes = whole.column("set_id").to_numpy(), whole.column("n_shingles").to_numpy()
            points = np.frombuffer(b"".join(whole.column("counts").to_pylist()), np.uint8).reshape(-1, GROUPS)
            parts = whole.column("component").to_numpy() if by_component else None
            found = [pairs_that_meet(names[a:b], sizes[a:b], points[a:b], None if parts is None else parts[a:b])
                     for a, b in zip(cuts[:upto], cuts[1:upto + 1], strict=True)]
            pairs = np.unique(np.concatenate(found), axis=0)
            yield pa.RecordBatch.from_pydict({"a": pairs[:, 0], "b": pairs[:, 1]})

    return rows.repartition("meeting").sortWithinPartitions("meeting").mapInArrow(search, "a long, b long").distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _to_bytes(shingles: np.ndarray) -> bytes:
    """The upper six bytes of each shingle, enough to tell those of two sets apart."""
    return shingles.astype("<u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()


def _from_bytes(data: bytes) -> np.ndarray:
    whole = np.zeros((len(data) // 6, 8), np.uint8)
    whole[:, 2:] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return whole.view("<u8").ravel()


def _fine_counts(shingles: np.ndarray) -> bytes | None:
    """Counts in ``FINE`` groups for sets too large for the coarse ones to tell apart."""
    if len(shingles) <= LARGE:
        return None
    counts = np.bincount((shingles & np.uint64(FINE - 1)).astype(np.int64), minlength=FINE)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def verified(pairs: DataFrame, firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """The ``pairs`` of sets that link, by their full shingle sets.  ``firsts``: a document for each set.

    Pairs of large sets first meet as finer counts, so that few large sets are moved in full.
    """

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = pa.schema([("set_id", pa.int64()), ("size", pa.int64()), ("fine", pa.binary()), ("shingles", pa.binary())])
        for batch in batches:
            sets = [shingle_set(t.as_py()) for t in batch.column(0)]
            yield pa.RecordBatch.from_pylist([{"set_id": set_id(x), "size": len(x), "fine": _fine_counts(x), "shingles": _to_bytes(x)} for x in sets], columns)

    def bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, FINE) for c in ("fine_a", "fine_b"))
            sizes = [batch.column(c).to_numpy() for c in ("size_a", "size_b")]
            yield batch.select(["a", "b"]).filter(pa.array(_shared_bound(a, b) >= needed(*sizes)))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                a, b = _from_bytes(a.as_py()), _from_bytes(b.as_py())
                shared = len(a) + len(b) - len(np.unique(np.concatenate([a, b])))
                good.append(100 * shared >= PERCENT * (len(a) + len(b) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    asked = sent_if_small(pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(firsts, "set_id").select("doc_id"), "asked-documents")
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(asked, "doc_id", "left_semi")
    sets = stored(texts.select("text").mapInArrow(shingles, "set_id long, size long, fine binary, shingles binary"), "shingle-sets")

    def described(side: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(side), F.col("size").alias(f"size_{side}"), F.col("fine").alias(f"fine_{side}"))

    def whole(side: str) -> DataFrame:
        return sets_left.select(F.col("set_id").alias(side), F.col("shingles").alias(f"of_{side}"))

    sizes = pairs.join(described("a").drop("fine_a"), "a").join(described("b").drop("fine_b"), "b").select("a", "b", "size_a", "size_b")
    large = (F.col("size_a") > LARGE) & (F.col("size_b") > LARGE)
    finer = (sizes.filter(large).join(described("a").drop("size_a"), "a").join(described("b").drop("size_b"), "b")
             .select("a", "b", "size_a", "size_b", "fine_a", "fine_b").mapInArrow(bound, "a long, b long"))
    left = stored(sizes.filter(~large).select("a", "b").unionByName(finer), "pairs")
    # Only sets that still have a pair are moved in full.
    compared = sent_if_small(left.select(F.explode(F.array("a", "b")).alias("set_id")).distinct(), "compared-sets")
    sets_left = sets.join(compared, "set_id", "left_semi")
    joined = left.join(whole("a"), "a").join(whole("b"), "b").select("a", "b", "of_a", "of_b")
    links = stored(joined.mapInArrow(compare, "a long, b long"), "links")
    discard(sets)
    return links


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Components of linked documents: ``doc_id``, ``n_shingles``, ``component_id`` (its smallest ``doc_id``).

    Reads ``doc_id`` and ``text`` only.  A document without words is linked with nothing.  ``doc_id``
    should be unique and set; rows that repeat one are returned each.
    """
    table = stored(describe_sets(docs), "sets")
    sets = table.filter("shingle IS NULL").select("doc_id", "n_shingles", "set_id", "counts")
    common = (table.filter("shingle IS NOT NULL").groupBy("shingle").agg(F.sum("hits").alias("hits"))
              .orderBy(F.desc("hits"), "shingle").limit(FREQUENT).toPandas())
    frequent = common["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(frequent)
    frequent, hits = frequent[order], common["hits"].to_numpy(np.int64)[order]
    total = sets.agg(F.sum("n_shingles")).first()[0] or 0

    distinct = stored(sets.filter("set_id IS NOT NULL").groupBy("set_id")
                      .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("counts").alias("counts")), "distinct-sets")
    firsts = distinct.select("set_id", "doc_id")
    met = stored(meetings(docs, frequent, hits, 1 + total // PART), "meetings")
    described = met.join(distinct.select("set_id", "n_shingles", "counts"), "set_id")
    pairs = stored(candidate_pairs(described, by_component=False), "pairs")
    links = verified(pairs, firsts, docs)
    parts = components(links)

    many = met.groupBy("meeting").agg(F.count("*").alias("size")).filter(F.col("size") > FEW).select("meeting")
    labelled = (met.join(many, "meeting", "left_semi").join(parts.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
                .withColumn("component", F.coalesce("component", "set_id")))
    mixed = labelled.groupBy("meeting").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low <> high").select("meeting")
    rest = labelled.join(mixed, "meeting").join(distinct.select("set_id", "n_shingles", "counts"), "set_id")
    further = stored(candidate_pairs(rest, by_component=True).join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not further.isEmpty():
        parts = components(links.unionByName(verified(further, firsts, docs)))

    labels = distinct.join(parts.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
    labels = labels.select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labels.join(smallest, "component").select("set_id", "component_id")
    return (sets.select("doc_id", "n_shingles", "set_id").join(named, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
