"""Which files of a backlog can be applied together although each must see the result of the one before.

A file changes how a later one matches only where both speak of the same policies.  Rows and policies that share
a number or a match key form a group, and no group can affect another.  In its first turn every group gets its
oldest file, in the second its next one: there are as many turns as one group has files, however many files there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import reuse
from ..functions.text import PLACEHOLDER, normalize_placeholder, strip_prefix
from ..llm.components import components
from ..profiles import FeedProfile


def mark_singletons(feed: DataFrame) -> DataFrame:
    """``feed`` with ``alone``: whether no other row of the same file has the row's number."""
    counts = feed.groupBy(F.col("source_file").alias("_f"), F.col("number").alias("_n")).agg((F.count(F.lit(1)) == 1).alias("alone"))
    same = (F.col("source_file") == F.col("_f")) & F.col("number").eqNullSafe(F.col("_n"))
    return feed.join(counts, same).drop("_f", "_n")


def _linking_numbers(profile: FeedProfile, rows: DataFrame, policies: DataFrame, counts: DataFrame | None) -> DataFrame:
    """The numbers through which rows and policies can affect each other.

    Without a guard they are the reported ones, except placeholders, which never match.  With it a number that
    two policies out of the rows' reach hold is shared whatever happens, so it never matches either; any other
    one may become shared or cease to be.
    """
    reported = rows.select("number").unionByName(rows.select(strip_prefix(F.col("number")).alias("number"))) if profile.prefix_tier else rows.select("number")
    if not profile.guard_shared_numbers:
        return reported.filter(normalize_placeholder(F.col("number")) != PLACEHOLDER).distinct()
    within = policies.groupBy("number").agg((-F.count(F.lit(1))).alias("n"))
    beyond = counts.select("number", "n").unionByName(within).groupBy("number").agg(F.sum("n").alias("n"))
    every = reported.unionByName(policies.select("number")).filter(F.col("number").isNotNull()).distinct()
    return every.join(beyond.filter("n > 1"), "number", "left_anti")


def with_turns(profile: FeedProfile, rows: DataFrame, policies: DataFrame, counts: DataFrame | None, order: DataFrame) -> DataFrame:
    """(source_file, row_no, turn) for each of ``rows`` that could match a policy.

    ``rows`` holds source_file, row_no, number and match_key; ``policies`` those that the rows can reach; ``counts``
    the policies per number that no other carrier's files can change, which only guarded profiles need; ``order`` the position of each source_file.
    """
    linking = reuse(_linking_numbers(profile, rows, policies, counts))

    def node(kind: str, value: Column) -> Column:
        # Two values with one hash only share their turns.
        return F.when(value.isNotNull(), F.xxhash64(F.lit(kind), value))

    def nodes(table: DataFrame, prefix: bool) -> DataFrame:
        number = linking.select("number", node("number", F.col("number")).alias("_number"))
        table = table.join(number, "number", "left")
        found = [F.col("_number"), node("key", F.col("match_key"))]
        if prefix:
            short = linking.select(F.col("number").alias("_cut"), node("number", F.col("number")).alias("_short"))
            table = table.withColumn("_cut", strip_prefix(F.col("number"))).join(short, "_cut", "left")
            found.append(F.col("_short"))
        return table.withColumn("_nodes", F.array_compact(F.array(*found))).filter(F.size("_nodes") > 0)

    placed = reuse(nodes(rows, profile.prefix_tier).select("source_file", "row_no", "_nodes"))
    both = placed.select("_nodes").unionByName(nodes(policies, False).select("_nodes")).filter(F.size("_nodes") > 1)
    links = both.select(F.col("_nodes")[0].alias("a"), F.explode("_nodes").alias("b")).filter("a <> b").distinct()
    groups = components(links).select(F.col("node").alias("_node"), "component")
    grouped = placed.withColumn("_node", F.col("_nodes")[0]).join(groups, "_node", "left").join(order, "source_file")
    grouped = reuse(grouped.select("source_file", "row_no", "position", F.coalesce("component", "_node").alias("group")))
    by_group = Window.partitionBy("group").orderBy("position")
    turns = grouped.select("group", "position").distinct().withColumn("turn", F.row_number().over(by_group))
    return grouped.join(turns, ["group", "position"]).select("source_file", "row_no", "turn").distinct()
