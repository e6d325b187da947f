"""Connected components of a table of links, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.storage import stored


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each node's neighbours (``node``, ``other``), with the smallest of the node and them."""
    least = edges.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
    return edges.join(least, "node")


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (``a``, ``b``) reaches: ``node``, ``component``.

    Every round first hangs larger neighbours on a node's smallest one, then smaller ones, until
    nothing moves; the rounds grow with the logarithm of a component's width.  Each round is stored,
    and no component is gathered in one task.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .filter("node <> other").distinct(), "edges")
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        large = large.filter("node <> other").distinct()
        small = _to_smallest(large)
        small = small.select(F.col("other").alias("node"), F.col("least").alias("other")).unionByName(
            small.select("node", F.col("least").alias("other"))).filter("node <> other").distinct()
        edges = stored(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("node", F.col("other").alias("component"))
        before = now
