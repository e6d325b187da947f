"""Approximate nearest neighbours by cosine, with a hierarchical navigable small-world graph per shard.

Every vector of a shard is on the lowest level of its graph and a random part of each level is on
the next.  A vector links to near ones among those before it, so early vectors keep the long links
that make a graph navigable.  As a shard is small, blocked matrix products find the near ones
exactly.  A search descends greedily, then widens on the lowest level; many queries step together.
"""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import read_table
from feedwright.llm.vectors import ranked, search_shards, sharded, usable_vectors

#: Links of a vector on the upper levels; the lowest has twice as many.
LINKS = 16
#: Near vectors from which links are chosen.
CHOICE = 48
#: Candidates that a search keeps on the lowest level.
BEAM = 96


def unit(matrix: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1, safely for very large and very small components."""
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _diverse(points: np.ndarray, own: np.ndarray, near: np.ndarray, links: int) -> np.ndarray:
    """Choose up to ``links`` of each row's ``near`` points (nearest first, -1: none).

    A point is passed over where one already chosen is closer to it than the row's own point is.
    """
    there = points[near]
    to_own = np.einsum("ncd,nd->nc", there, points[own])
    between = there @ there.transpose(0, 2, 1)
    chosen = np.zeros(near.shape, dtype=bool)
    for c in range(near.shape[1]):
        hidden = (chosen & (between[:, c] > to_own[:, c, None])).any(axis=1)
        chosen[:, c] = ~hidden & (near[:, c] >= 0) & (chosen.sum(axis=1) < links)
    order = np.argsort(~chosen, axis=1, kind="stable")[:, :links]
    return np.where(np.take_along_axis(chosen, order, 1), np.take_along_axis(near, order, 1), -1)


def _link_level(points: np.ndarray, links: int) -> np.ndarray:
    """Neighbours of each point on one level: ``links`` numbers, -1 where it has fewer."""
    size, forward = len(points), []
    for at in range(0, size, 256):
        own = np.arange(at, min(at + 256, size))
        near = points[own] @ points[:own[-1] + 1].T
        near[own[:, None] <= np.arange(own[-1] + 1)] = -np.inf
        width = min(CHOICE, near.shape[1])
        top = np.argpartition(-near, width - 1, axis=1)[:, :width]
        similar = np.take_along_axis(near, top, 1)
        order = np.argsort(-similar, axis=1, kind="stable")
        top = np.where(np.take_along_axis(similar, order, 1) > -np.inf, np.take_along_axis(top, order, 1), -1)
        forward.append(np.pad(_diverse(points, own, top, links // 2), ((0, 0), (0, max(0, links // 2 - width))), constant_values=-1))
    forward = np.vstack(forward)
    own, slot = np.nonzero(forward >= 0)
    start, end = np.concatenate([own, forward[own, slot]]), np.concatenate([forward[own, slot], own])
    similar = np.einsum("nd,nd->n", points[start], points[end])
    order = np.lexsort((-similar, start))
    start, end = start[order], end[order]
    place = np.arange(len(start)) - np.searchsorted(start, start)
    near = np.full((size, CHOICE), -1)
    near[start[place < CHOICE], place[place < CHOICE]] = end[place < CHOICE]
    crowded = (near[:, links:links + 1] >= 0).ravel() if CHOICE > links else np.zeros(size, bool)
    level = near[:, :links].copy()
    for at in range(0, int(crowded.sum()), 256):
        own = np.flatnonzero(crowded)[at:at + 256]
        level[own] = _diverse(points, own, near[own], links)
    return level


def build_graph(matrix: np.ndarray) -> bytes:
    """Flat neighbour arrays of all levels: each level's points and their links, by number."""
    points = unit(matrix).astype(np.float32)
    height = np.random.default_rng(len(points)).geometric(1 - 1 / LINKS, len(points)) - 1
    levels = []
    for level in range(int(height.max()) + 1):
        members = np.flatnonzero(height >= level)
        near = _link_level(points[members], LINKS if level else 2 * LINKS)
        levels.append((members.astype(np.int32), np.where(near >= 0, members[near], -1).astype(np.int32)))
    return pickle.dumps(levels)


def _widen(points: np.ndarray, near: np.ndarray, queries: np.ndarray, entry: np.ndarray, beam: int) -> np.ndarray:
    """Best-first search of all queries together; returns the ``beam`` best points found for each, -1 for none."""
    count, every = len(queries), np.arange(len(queries))
    seen = np.zeros((count, len(points) + 1), dtype=bool)
    seen[:, -1] = True  # where -1 points
    seen[every, entry] = True
    found = np.full((count, beam), -1)
    found[:, 0] = entry
    similar = np.full((count, beam), -np.inf, dtype=np.float32)
    similar[:, 0] = np.einsum("nd,nd->n", points[entry], queries)
    done = found < 0
    while True:
        best = np.where(done, -np.inf, similar).argmax(axis=1)
        active = np.flatnonzero(~done[every, best])
        if not len(active):
            return found
        done[active, best[active]] = True
        ahead = near[found[active, best[active]]]
        new = ~seen[active[:, None], ahead]
        seen[active[:, None], ahead] = True
        close = np.where(new, np.einsum("ncd,nd->nc", points[ahead], queries[active]), -np.inf).astype(np.float32)
        all_similar = np.hstack([similar[active], close])
        top = np.argpartition(-all_similar, beam - 1, axis=1)[:, :beam]
        similar[active] = np.take_along_axis(all_similar, top, 1)
        found[active] = np.take_along_axis(np.hstack([found[active], np.where(new, ahead, -1)]), top, 1)
        done[active] = np.take_along_axis(np.hstack([done[active], ~new]), top, 1)


def search_graph(matrix: np.ndarray, queries: np.ndarray, graph: bytes, beam: int = BEAM) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of query and vector numbers: up to ``beam`` near vectors for each query."""
    points, asked = unit(matrix).astype(np.float32), unit(queries).astype(np.float32)
    levels, pairs = pickle.loads(graph), []
    for at in range(0, len(asked), 512):
        part = asked[at:at + 512]
        entry = np.full(len(part), levels[-1][0][0])
        for level in range(len(levels) - 1, -1, -1):
            members, links = levels[level]
            near = np.full((len(points), links.shape[1]), -1)
            near[members] = links
            found = _widen(points, near, part, entry, beam if level == 0 else 4)
            if level:
                similar = np.where(found >= 0, np.einsum("ncd,nd->nc", points[found], part), -np.inf)
                entry = found[np.arange(len(part)), similar.argmax(axis=1)]
        query, slot = np.nonzero(found >= 0)
        pairs.append((query + at, found[query, slot]))
    return np.concatenate([q for q, _ in pairs]), np.concatenate([v for _, v in pairs])


def nearest_by_cosine(candidates: DataFrame, queries: DataFrame, top: int) -> DataFrame:
    """The ``top`` nearest found for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables hold ``vec_id`` and ``embedding``.  Vectors that are null, empty, zero or not wholly
    finite take no part.  Scores are cosines in double precision; ties go to the smaller id.
    """
    candidates, queries = (usable_vectors(t).filter(F.exists("vector", lambda x: x != 0)) for t in (candidates, queries))

    def search(matrix: np.ndarray, asked: np.ndarray, graph: bytes, _: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        query, vector = search_graph(matrix, asked, graph)
        return query, vector, np.einsum("nd,nd->n", unit(asked)[query], unit(matrix)[vector])

    return ranked(search_shards(sharded(candidates, top + 1, build_graph), queries, "double", search, top), top)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 nearest of all ``embeddings`` for each whose ``vec_id`` is divisible by 50."""
    table = read_table(spark, data_dir, "embeddings")
    return nearest_by_cosine(table, table.filter("vec_id % 50 = 0"), 5)
