"""Jobs that turn changes into master snapshots and reports.

Reports and staged feeds are written under the shared folder
(``spark.checkpoint.dir``), each run in a fresh sub-folder.  Master snapshots
continue from run to run where a lasting folder is set (``config.state_dir``);
a ledger table next to them records what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..config import materialize, reuse, run_dir, state_dir
from ..operators.patches import apply_patches, build_patches, guard_pending, overlay
from ..profiles import PROFILE_ORDER, PROFILES
from ..sources.master import MASTER_COLUMNS
from ..sources.sinks import Ledger, stage_partition, write_snapshot
from .context import FeedTables
from .feeds import normalized_feed
from .reconciliation import _union, current_master, report_rows, write_report
from .working import WorkingPart


def all_results(ft: FeedTables, master: DataFrame | None = None) -> DataFrame:
    return _union([ft.reconcile(p, master=master).result for p in PROFILE_ORDER])


def guard_pending_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    return guard_pending(all_results(ft)).select("profile", "id", "number", "master_status", "allowed")


def build_policy_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    ft = FeedTables(spark, data_dir)
    return build_patches(all_results(ft), AS_OF)


def apply_policy_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the next master snapshot with this run's patches and return it."""
    ft = FeedTables(spark, data_dir)
    root = state_dir(spark, "master")
    ledger = Ledger(spark, f"{root}/_ledger")
    master = current_master(ft, ledger)
    patches = build_patches(all_results(ft, master), AS_OF)
    return write_snapshot(apply_patches(master, patches), root, ledger)


def exception_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-pending changes that remain after the patches were applied, with source detail."""
    ft = FeedTables(spark, data_dir)
    root = run_dir(spark, "exceptions")
    reports = []
    for p in PROFILE_ORDER:
        part = working_part(ft, p, ft.policies.select(*MASTER_COLUMNS), root)
        part.apply(reuse(part.reconcile().result))
        reports.append(report_rows(ft, part.reconcile().result, part.feed, p))
    report = materialize(_union(reports), "report")
    write_report(report, f"{root}/report")
    return report


def working_part(ft: FeedTables, profile: str, master: DataFrame, folder: str) -> WorkingPart:
    """The policies that the newest files of a profile can change."""
    return WorkingPart(ft, profile, master, ft.newest_files(profile), reuse(ft.batch(profile)), folder)


def converge_feed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: how many rounds its newest files take until nothing changes, and what remains then.

    The profiles start from the same master, and each one's final snapshot is written.
    """
    ft = FeedTables(spark, data_dir)
    root = run_dir(spark, "converge")
    master = ft.policies.select(*MASTER_COLUMNS)
    rows = []
    for p in PROFILE_ORDER:
        part = working_part(ft, p, master, root)
        rounds, _, result = part.converge()
        changes = part.changes()
        write_snapshot(master if changes is None else overlay(master, changes), f"{root}/{p}", Ledger(spark, f"{root}/{p}/_ledger"))
        rows.append((p, rounds, result.count()))
    return spark.createDataFrame(rows, "profile string, rounds int, remaining bigint")


def stage_feed_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each carrier's normalized feed as its own partition; restaging replaces only it."""
    ft = FeedTables(spark, data_dir, materialize=False)
    path = f"{run_dir(spark, 'staging')}/feed"
    for p in PROFILE_ORDER + ["fixed_width"]:
        # Fixed-width files keep the date as landed, so the shared column holds text for every carrier.
        feed = normalized_feed(ft, p)
        if "term_date" in feed.columns:
            feed = feed.withColumn("term_date", F.col("term_date").cast("string"))
        stage_partition(feed, path, PROFILES[p].carrier)
    staged = spark.read.option("mergeSchema", True).parquet(path)
    return staged.groupBy("carrier").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
