"""Parent/child opportunity upkeep: fan-out of insurance lines, cascading deletes."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import cut_lineage

# Insurance lines a parent's lines text may name (case-sensitive substrings).
INSURANCE_LINES = ["Life", "Health", "Dental", "Vision"]


def expand_children(parents: DataFrame) -> DataFrame:
    """One (parent_id, line) per insurance line found in a live parent's lines text."""
    live = parents.filter(F.col("lines").isNotNull() & ~F.col("is_deleted"))
    found = F.filter(F.array(*[F.lit(v) for v in INSURANCE_LINES]), lambda v: F.col("lines").contains(v))
    return live.select(F.col("id").alias("parent_id"), F.explode(found).alias("line"))


def removed_ids(rows: DataFrame, seeds: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Ids of the seeds and of every row below one, however long the chain of parents.

    Round k knows the rows with a seed fewer than 2**k levels above them; every other row points at its
    ancestor 2**k levels up.  A row whose ancestor is removed goes too, the others take over their
    ancestor's pointer, so a chain of a thousand levels takes ten rounds.  Rows without such an ancestor
    are settled and leave.  Rows below a cycle never run out of ancestors; they are settled once the
    pointers have passed over as many levels as there are links.
    """
    removed = f"{folder}/removed"
    cut_lineage(seeds.select("id").distinct(), spark, f"{removed}/round=0")
    links = rows.filter(F.col("parent_id").isNotNull()).select("id", F.col("parent_id").alias("above"))
    open_links = cut_lineage(links.join(spark.read.parquet(removed), "id", "left_anti"), spark, f"{folder}/links-0")
    levels = open_links.count()
    for k in itertools.count(1):
        known = spark.read.parquet(removed).select(F.col("id").alias("above"))
        if 2 ** (k - 1) > levels:
            return known.withColumnRenamed("above", "id")
        found = open_links.join(known, "above", "left_semi").select("id").distinct()
        found = cut_lineage(found, spark, f"{removed}/round={k}")
        higher = open_links.select(F.col("id").alias("above"), F.col("above").alias("_higher"))
        rest = open_links.join(found, "id", "left_anti").join(higher, "above").select("id", F.col("_higher").alias("above"))
        open_links = cut_lineage(rest.distinct(), spark, f"{folder}/links-{k}")
        if open_links.isEmpty():
            return spark.read.parquet(removed).select("id")


def cascade_delete(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Rows that survive deleting the flagged ones and all their descendants."""
    seeds = rows.filter(F.col("is_deleted"))
    removed = removed_ids(rows, seeds, spark, folder)
    return rows.join(removed, "id", "left_anti")
