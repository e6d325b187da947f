"""Exact largest inner products by branch and bound over ball trees, one per shard.

A tree's node holds a ball around its vectors.  No vector in it can score higher with a query than
the centre's product plus the query's length times the radius.  Nodes are opened from the highest
such bound down, until the bound falls below the query's current k-th score.  A first shard is
searched alone; its k-th scores then bound the search of all others.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm.storage import stored
from feedwright.llm.vectors import ranked, search_shards, sharded, usable_vectors

LEAF = 64
#: Below this, sums of products are exact in double precision.
EXACT = 2.0**53


def build_tree(matrix: np.ndarray) -> bytes:
    """Nodes as arrays: centre, radius, first and last place in the order of vectors, and left child (0: a leaf)."""
    points = matrix.astype(np.float64)
    order, spans, left, at = np.arange(len(points)), [(0, len(points))], [0], 0
    while at < len(spans):
        first, last = spans[at]
        if last - first > LEAF:
            own = points[order[first:last]]
            a = own[((own - own[0]) ** 2).sum(axis=1).argmax()]
            b = own[((own - a) ** 2).sum(axis=1).argmax()]
            side = np.argsort(own @ (b - a), kind="stable")
            order[first:last] = order[first:last][side]
            middle = (first + last) // 2
            left[at] = len(spans)
            spans += [(first, middle), (middle, last)]
            left += [0, 0]
        at += 1
    centres = np.array([points[order[a:b]].mean(axis=0) for a, b in spans])
    radii = np.array([np.sqrt(((points[order[a:b]] - c) ** 2).sum(axis=1).max()) for (a, b), c in zip(spans, centres, strict=True)])
    return pickle.dumps((centres, radii, spans, left, order))


def _products(matrix: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Exact integer products: by floating point where no sum can be rounded, else in 64-bit integers."""
    largest = float(np.abs(matrix).max()) * float(np.abs(query).max()) * len(query)
    if largest < EXACT:
        return (matrix.astype(np.float64) @ query.astype(np.float64)).astype(np.int64)
    if largest >= 2.0**63:
        raise OverflowError("inner products beyond 64 bits")
    return matrix @ query


def search_tree(matrix: np.ndarray, queries: np.ndarray, tree: bytes, floors: np.ndarray, top: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query number, vector number and product of each vector that may be among a query's ``top``.

    ``floors`` holds scores that each query's result is known to reach.  Vectors with the k-th score
    itself are all returned, so that ties can be settled by id.
    """
    centres, radii, spans, left, order = pickle.loads(tree)
    lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
    bounds = queries.astype(np.float64) @ centres.T + lengths[:, None] * radii
    bounds += 1 + 1e-9 * (np.abs(bounds) + lengths[:, None] * np.abs(centres).max())  # for rounding
    sorted_matrix, found = matrix[order], []
    for number, query in enumerate(queries):
        floor, best, heap = floors[number], [], [(-bounds[number, 0], 0)]
        vectors, scores = [], []
        while heap and -heap[0][0] >= floor:
            node = heapq.heappop(heap)[1]
            if left[node]:
                for child in (left[node], left[node] + 1):
                    heapq.heappush(heap, (-bounds[number, child], child))
                continue
            first, last = spans[node]
            products = _products(sorted_matrix[first:last], query)
            good = np.flatnonzero(products >= floor)
            vectors.append(order[first:last][good])
            scores.append(products[good])
            best = sorted([*best, *products[good].tolist()], reverse=True)[:top]
            if len(best) == top:
                floor = max(floor, best[-1])
        if vectors:
            vectors, scores = np.concatenate(vectors), np.concatenate(scores)
            kept = scores >= floor
            found.append((np.full(int(kept.sum()), number), vectors[kept], scores[kept]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def largest_products(candidates: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """The ``top`` largest integer inner products of each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as ``floor(1024 * x)``.  Vectors that are null, empty or not wholly finite take no
    part.  A query never meets its own id; ties go to the smaller id.
    """
    whole = F.transform("vector", lambda x: F.floor(x * 1024).cast("long"))
    candidates, queries = (usable_vectors(t).withColumn("vector", whole) for t in (candidates, queries))
    index = sharded(candidates, top + 1, build_tree)

    def search(matrix: np.ndarray, asked: np.ndarray, tree: bytes, rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        # One more than asked for: the query itself may be among them.
        return search_tree(matrix, asked, tree, rows["floor"].fillna(-np.inf).to_numpy(), top + 1)

    unbounded = queries.withColumn("floor", F.lit(None).cast("double"))
    first = stored(search_shards(index.filter("shard = 0"), unbounded, "long", search, top), "first-shard")
    reached = first.groupBy("query_id").agg(F.min("score").cast("double").alias("floor"), F.count("*").alias("n")).filter(F.col("n") >= top)
    bounded = queries.join(reached.select(F.col("query_id").alias("vec_id"), "floor"), "vec_id", "left")
    return ranked(first.unionByName(search_shards(index.filter("shard > 0"), bounded, "long", search, top)), top)


def largest_embedding_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 largest integer inner products among all ``embeddings`` for each whose ``vec_id`` is divisible by 100."""
    table = read_table(spark, data_dir, "embeddings")
    return largest_products(table, table.filter("vec_id % 100 = 0"), 10)
