"""Landed-file manifests, name order, checkpoints and backlog.

Carriers name their files so that name order is delivery order.  These
operators build the manifest of landed files per profile, rank each
agency's files by that order, and compare them with the checkpoint ledger
(the newest file processed per agency) to find the backlog, and the late
files that landed after the checkpoint had already moved past their name.
All of them work on one row per file, which is tiny next to the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import parse_date
from ..functions.text import file_base_name
from .landing import is_headerless_file


def _token(name: Column, i: int) -> Column:
    return F.get(F.split(name, "_"), i)


def profile_of(path: Column, from_xml_table: Column) -> Column:
    """The profile whose file-name rule the path passes, or null."""
    name = file_base_name(path)
    return (
        F.when(from_xml_table & (path.startswith("landing/cobalt/") | path.contains("/landing/cobalt/")),
               F.lit("xml"))
        .when(~from_xml_table & is_headerless_file(path), F.lit("headerless"))
        .when(~from_xml_table & name.contains("EP10"), F.lit("delimited"))
        .when(
            ~from_xml_table
            & name.startswith("Status_")
            & (path.startswith("landing/dunmore/") | path.contains("/landing/dunmore/")),
            F.lit("fixed_width"),
        )
    )


def agency_of(profile: Column, path: Column) -> Column:
    name = file_base_name(path)
    return F.when(profile.isin("headerless", "xml"), _token(name, 0)).otherwise(_token(name, 1))


def list_feed_files(feed_lines: DataFrame, policy_xml: DataFrame) -> DataFrame:
    """One row per landed file passing its profile's name rule."""
    flat = feed_lines.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count_distinct("line_no").alias("line_count"),
    ).withColumn("from_xml", F.lit(False))
    xml = policy_xml.groupBy("file_name").agg(
        F.min("received_at").alias("received_at"),
        F.count_distinct("element_no").alias("line_count"),
    ).withColumn("from_xml", F.lit(True))
    files = flat.unionByName(xml).withColumn("profile", profile_of(F.col("file_name"), F.col("from_xml")))
    return files.filter(F.col("profile").isNotNull()).select(
        "profile",
        agency_of(F.col("profile"), F.col("file_name")).alias("agency"),
        "file_name",
        F.col("received_at").cast("timestamp_ntz").alias("received_at"),
        F.col("line_count").cast("bigint").alias("line_count"),
    )


def list_feed_names(feed_lines: DataFrame, policy_xml: DataFrame) -> DataFrame:
    """Profile and agency of every landed file passing its rule, without line counts."""
    flat = feed_lines.select("file_name").distinct().withColumn("from_xml", F.lit(False))
    xml = policy_xml.select("file_name").distinct().withColumn("from_xml", F.lit(True))
    files = flat.unionByName(xml).withColumn("profile", profile_of(F.col("file_name"), F.col("from_xml")))
    return files.filter(F.col("profile").isNotNull()).select(
        "profile", agency_of(F.col("profile"), F.col("file_name")).alias("agency"), "file_name"
    )


def file_date(profile: str, path: Column) -> Column:
    """The date in a file's name, its last run of eight digits; null if there is no valid one."""
    digits = F.element_at(F.concat(F.array(F.lit("")), F.regexp_extract_all(
        file_base_name(path), F.lit(r"(?<![0-9])[0-9]{8}(?![0-9])"), 0)), -1)
    return parse_date(digits, "MMddyyyy" if profile == "delimited" else "yyyyMMdd")


def sort_key(profile: Column, path: Column) -> Column:
    """The file name, with a delimited file's MMddyyyy token rewritten as yyyyMMdd in place."""
    name = file_base_name(path)
    tokens = F.split(name, "_")
    d = F.get(tokens, 2)
    rewritten_token = F.when(d.rlike(r"^[0-9]{8}$"),
                             F.concat(F.substring(d, 5, 4), F.substring(d, 1, 4))).otherwise(d)
    rewritten = F.array_join(
        F.concat(F.slice(tokens, 1, 2), F.array(rewritten_token), F.slice(tokens, F.lit(4), F.size(tokens))), "_"
    )
    dir_part = F.regexp_extract(path, r"^(.*/)?[^/]*$", 1)
    return F.when((profile == F.lit("delimited")) & (F.size(tokens) >= 3),
                  F.concat(dir_part, rewritten)).otherwise(path)


def rank_feed_files(manifest: DataFrame) -> DataFrame:
    """Rank each agency's files from newest (0) by descending sort key."""
    w = Window.partitionBy("profile", "agency").orderBy(F.col("sort_key").desc())
    return manifest.withColumn("sort_key", sort_key(F.col("profile"), F.col("file_name"))).withColumn(
        "rank", (F.row_number().over(w) - 1).cast("int")
    )


def nth_newest_feed_file(ranked: DataFrame, n: int) -> DataFrame:
    return ranked.filter(F.col("rank") == n).select(
        F.lit(n).cast("int").alias("n"), "profile", "agency", "file_name"
    )


def current_checkpoints(checkpoints: DataFrame) -> DataFrame:
    """Per agency, the file of its latest checkpoint row."""
    return checkpoints.groupBy("agency").agg(
        F.max_by("file_name", "recorded_at").alias("checkpoint_file"),
        F.max("recorded_at").cast("timestamp_ntz").alias("checkpoint_at"),
    )


def with_checkpoint(ranked: DataFrame, checkpoints: DataFrame) -> DataFrame:
    ck = current_checkpoints(checkpoints)
    return ranked.join(ck, "agency", "left").withColumn(
        "checkpoint_key", sort_key(F.col("profile"), F.col("checkpoint_file"))
    )


def pending_feed_files(ranked: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Files after the agency's checkpoint in name order, oldest first."""
    rows = with_checkpoint(ranked, checkpoints).filter(
        F.col("checkpoint_file").isNull() | (F.col("sort_key") > F.col("checkpoint_key"))
    )
    w = Window.partitionBy("profile", "agency").orderBy("sort_key")
    return rows.withColumn("apply_order", F.row_number().over(w).cast("int"))


def late_feed_files(ranked: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Files not after the checkpoint in name order but landed after it was recorded."""
    rows = with_checkpoint(ranked, checkpoints)
    return rows.filter(
        F.col("checkpoint_file").isNotNull()
        & (F.col("sort_key") <= F.col("checkpoint_key"))
        & (F.col("received_at") > F.col("checkpoint_at"))
    )


def feed_lag_by_agency(ranked: DataFrame, checkpoints: DataFrame) -> DataFrame:
    pending = pending_feed_files(ranked, checkpoints).groupBy("profile", "agency").agg(
        F.count(F.lit(1)).alias("pending")
    )
    late = late_feed_files(ranked, checkpoints).groupBy("profile", "agency").agg(F.count(F.lit(1)).alias("late"))
    base = with_checkpoint(ranked, checkpoints).groupBy("profile", "agency").agg(
        F.count(F.lit(1)).alias("files"),
        F.first("checkpoint_file", ignorenulls=True).alias("checkpoint_file"),
        F.min_by("file_name", "rank").alias("newest_file"),
    )
    return (
        base.join(pending, ["profile", "agency"], "left")
        .join(late, ["profile", "agency"], "left")
        .select(
            "profile",
            "agency",
            F.col("files").cast("bigint").alias("files"),
            F.coalesce("pending", F.lit(0)).cast("bigint").alias("pending"),
            F.coalesce("late", F.lit(0)).cast("bigint").alias("late"),
            "checkpoint_file",
            "newest_file",
        )
    )
