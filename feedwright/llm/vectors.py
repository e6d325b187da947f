"""Shared steps of vector search: clean vectors, distinct ones in shards, and top lists per query."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedwright.llm.storage import stored

#: Distinct vectors in a shard, on average.
SHARD = 2048
#: Queries that one task searches for in one shard, on average.
QUERIES = 8192

FOUND = "query_id long, vec_id long, score {}"


def usable_vectors(table: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows whose vector is not empty and wholly finite."""
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite)


def sharded(vectors: DataFrame, keep: int, build: Callable[[np.ndarray], bytes]) -> DataFrame:
    """Index all distinct ``vectors`` in shards of about ``SHARD``.

    Each distinct vector keeps its ``keep`` smallest ids: no query can return more of its copies.
    ``build`` makes a shard's index from its matrix.  Returns a stored table with a row for each
    shard: ``dim``, ``shard``, ``matrix`` (8-byte numbers), ``ids`` with ``keep`` places for each
    vector, -1 where it has fewer copies, and ``graph``.  Vectors of different lengths never meet.
    """
    copy = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    kept = vectors.withColumn("copy", copy).filter(F.col("copy") <= keep)
    distinct = stored(kept.groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids")), "distinct-vectors")
    shards = max(1, -(-distinct.count() // SHARD))

    def index(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.assign(first=rows["ids"].str[0]).sort_values("first")
        matrix = np.stack(rows["vector"].to_list())
        ids = np.full((len(rows), keep), -1, dtype=np.int64)
        for i, own in enumerate(rows["ids"]):
            ids[i, :len(own)] = own
        return pd.DataFrame({"dim": [key[0]], "shard": [key[1]], "matrix": [matrix.tobytes()], "ids": [ids.tobytes()], "graph": [build(matrix)]})

    dealt = distinct.withColumns({"dim": F.size("vector"), "shard": F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int")})
    return stored(dealt.groupBy("dim", "shard").applyInPandas(index, "dim int, shard int, matrix binary, ids binary, graph binary"), "vector-index")


def search_shards(index: DataFrame, queries: DataFrame, kind: str,
                  search: Callable[[np.ndarray, np.ndarray, bytes, pd.DataFrame], tuple[np.ndarray, np.ndarray, np.ndarray]], top: int) -> DataFrame:
    """Take every query to every shard of its length, in blocks, and return each shard's ``top`` rows for it.

    ``search(matrix, vectors, graph, queries)`` returns pairs as query numbers, vector numbers and
    scores.  A query never finds its own id.
    """
    places = index.select(F.col("dim").alias("dim"), F.col("shard").alias("shard"))
    blocks = max(1, -(-queries.count() // QUERIES))
    dtype = np.dtype(np.int64 if kind == "long" else np.float64)
    asked = (queries.withColumns({"dim": F.size("vector"), "block": F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")})
             .join(places, "dim"))
    held = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def find(shard: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(shard) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        held = shard.iloc[0]
        matrix = np.frombuffer(held["matrix"], dtype=dtype).reshape(-1, int(held["dim"]))
        ids = np.frombuffer(held["ids"], dtype=np.int64).reshape(len(matrix), -1)
        number, vector, score = search(matrix, np.stack(rows["vector"].to_list()), held["graph"], rows)
        own = rows["vec_id"].to_numpy()[number]
        copies = ids[vector]
        found = pd.DataFrame({"query_id": np.repeat(own, ids.shape[1]), "vec_id": copies.ravel(), "score": np.repeat(score, ids.shape[1])})
        found = found[(found["vec_id"] >= 0) & (found["vec_id"] != found["query_id"])]
        found = found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
        return found.groupby("query_id", sort=False).head(top)

    keys = ["dim", "shard", "block"]
    return held.groupBy(keys).cogroup(asked.groupBy(keys)).applyInPandas(find, FOUND.format(kind))


def ranked(found: DataFrame, top: int) -> DataFrame:
    """The ``top`` highest scores of each query, ties to the smaller ``vec_id``, with their rank from 1."""
    order: list[Column] = [F.desc("score"), F.asc("vec_id")]
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(*order))
    return found.withColumn("rank", rank).filter(F.col("rank") <= top).select("query_id", "rank", "vec_id", "score")
