"""Exact centroid clustering of vectors whose distances are kept up to date instead of computed anew.

Vectors and centroids are whole numbers, so the inner product of each vector with each centroid is exact and
can be carried from round to round.  When a centroid moves, only its components that changed are multiplied
with the vectors and added; distances and the nearest centroid follow from the products.

Each round is one Spark job over the rows of the round before, which stay on the executors.  A lost executor
costs the recomputation of its rows from the stored vectors; only sums for each centroid reach the driver.

Rows without an id take no part, nor do vectors of another length, or with a component that is null, not
finite, or too large for 64-bit distances (``LARGEST`` and more).  Rows that repeat an id are clustered each
by its own vector; an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm.storage import stored

SCALE = 1024
CLUSTERS, ROUNDS, LENGTH, SEED = 8, 10, 64, 3
#: Squared distances of 64 components below this, scaled, fit into 64 bits.
LARGEST = float(2**17)
#: After so many rounds the state is written to the shared folder, which keeps the way back to the vectors short.
CUT = 12

STATE = "vec_id long, point array<int>, square long, products array<long>, cluster int, distance long"


def whole_vectors(table: DataFrame, length: int = LENGTH) -> DataFrame:
    """``vec_id`` and ``point``: the usable vectors with each component x as floor(1024 * x)."""
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST))
    rows = rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") == length) & usable)
    return rows.select("vec_id", F.transform("vector", lambda x: F.floor(x * SCALE).cast("int")).alias("point"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def _lists(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(matrix.ravel()))


def moved(state: DataFrame, before: np.ndarray, now: np.ndarray) -> DataFrame:
    """The state after centroids went from ``before`` to ``now``: products, nearest centroid (ties: the first), distance."""
    changes = [(k, np.flatnonzero(step), step[step != 0]) for k, step in enumerate(now - before) if step.any()]
    squares = (now * now).sum(axis=1)

    def update(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            points = _matrix(batch.column("point"), now.shape[1])
            products = _matrix(batch.column("products"), len(now)).copy()
            for k, places, steps in changes:
                products[:, k] += points[:, places].astype(np.int64) @ steps
            distances = batch.column("square").to_numpy()[:, None] - 2 * products + squares
            cluster = distances.argmin(axis=1)
            nearest = distances[np.arange(len(cluster)), cluster]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("point"), batch.column("square"), _lists(products), pa.array(cluster.astype(np.int32)), pa.array(nearest)],
                ["vec_id", "point", "square", "products", "cluster", "distance"])

    return state.mapInArrow(update, STATE)


def means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """Each centroid moved to the floor of its vectors' mean; one without vectors stays."""
    count, length = before.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes, sums = np.zeros(count, np.int64), np.zeros((count, length), np.int64)
        for batch in batches:
            points, cluster = _matrix(batch.column("point"), length), batch.column("cluster").to_numpy()
            sizes += np.bincount(cluster, minlength=count)
            for k in range(count):
                sums[k] += points[cluster == k].sum(axis=0, dtype=np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(count, dtype=np.int32)), pa.array(sizes), _lists(sums)], ["cluster", "size", "sums"])

    parts = state.select("point", "cluster").mapInArrow(add, "cluster int, size long, sums array<long>")
    totals = parts.groupBy("cluster").agg(F.sum("size"), *[F.sum(F.get("sums", F.lit(i))) for i in range(length)]).collect()
    now = before.copy()
    for k, size, *sums in totals:
        if size:
            now[k] = [s // size for s in sums]
    return now


def cluster(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED) -> DataFrame:
    """Cluster ``vectors`` (see ``whole_vectors``): ``vec_id``, ``cluster``, ``distance``, both inertias and the centroid's checksum.

    The first centroids are the vectors whose ids have the smallest SHA-256 after ``seed``.
    """
    spark = vectors.sparkSession
    vectors = stored(vectors, "whole-vectors")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = [r["point"] for r in vectors.orderBy(order, "point").limit(clusters).collect()]
    if not first:
        return vectors.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in [
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string")]])
    now = np.array(first, np.int64)
    before = np.zeros_like(now)
    square = F.aggregate("point", F.lit(0).cast("long"), lambda total, x: total + x.cast("long") * x)
    state = vectors.select("vec_id", "point", square.alias("square"), F.array_repeat(F.lit(0).cast("long"), len(now)).alias("products"))
    kept: list[DataFrame] = []
    for number in range(1, rounds + 1):
        state = moved(state, before, now)
        state = state.persist() if number % CUT else stored(state, "cluster-state")
        before, now = now, means(state, now)
        kept.append(state)
        if len(kept) > 1:
            kept.pop(0).unpersist()
    final = stored(moved(state, before, now).select("vec_id", "cluster", "distance"), "clusters")
    for state in kept:
        state.unpersist()
    # Totals too large for 64 bits are null.
    inertia = {r[0]: int(r[1]) for r in final.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)"))).collect()}
    fitting = {k: v if v < 2**63 else None for k, v in [*inertia.items(), ("all", sum(inertia.values()))]}
    sums = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in now.tolist()]
    totals = spark.createDataFrame([(k, fitting[k], fitting["all"], sums[k]) for k in inertia],
                                   "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return final.join(F.broadcast(totals), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the table ``embeddings``."""
    return cluster(whole_vectors(read_table(spark, data_dir, "embeddings")))
