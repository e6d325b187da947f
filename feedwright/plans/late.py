"""Files that landed after a newer file of their agency was applied, used for what only they say."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..config import reuse, state_dir
from ..operators.history import newest_mentions
from ..operators.patches import apply_patches, build_patches
from ..profiles import PROFILE_ORDER, PROFILES
from ..sources import manifest as M
from ..sources.sinks import Ledger
from .context import FeedTables
from .history import landed_reports
from .reconciliation import _union, current_master

LATE_PATCHES = ("id string, profile string, source_file string, number string, status string, synced boolean, "
                "approval_date date, withdrawn_date date, termination_date date")


def unrivalled_changes(ft: FeedTables, profile: str, files: list[str], master: DataFrame) -> DataFrame:
    """The changes that each of ``files``, reconciled alone, makes to policies that no newer file mentions."""
    changes = reuse(ft.reconcile(profile, master=master, files=files, by_file=True).result)
    changed = ft.scope(PROFILES[profile], master).join(changes.select("id"), "id", "left_semi").select("id", "number", "match_key")
    newest = newest_mentions(PROFILES[profile], reuse(changed), landed_reports(ft, profile))
    dated = changes.withColumn("_at", F.struct(M.file_date(profile, F.col("source_file")).alias("report_date"), "source_file"))
    kept = dated.join(newest, "id", "left").filter(F.col("newest_mention").isNull() | (F.col("newest_mention") <= F.col("_at")))
    # Policies found by other means than number and key may be changed by several late files: the newest one counts.
    row = F.struct(*[F.col(c) for c in changes.columns])
    return kept.groupBy("id").agg(F.max_by(row, "_at").alias("_c")).select("_c.*")


def apply_late_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply late files where no newer file of their carrier mentions the policy; returns the patches of this run.

    The patched master becomes the next snapshot.  One write to the ledger records it together with the late
    files, so that a stopped run has done nothing and, with a lasting state folder (``config.state_dir``), no
    file is applied twice.  Late files without a date in their name are recorded but change nothing.
    """
    ft = FeedTables(spark, data_dir)
    root = state_dir(spark, "late")
    ledger = Ledger(spark, f"{root}/_ledger")
    late = M.late_feed_files(ft.ranked, ft.table("checkpoints")).select("profile", F.col("file_name").alias("name"))
    late = reuse(late.join(ledger.names("late_applied"), "name", "left_anti"))
    master, frames, names = current_master(ft, ledger), [], []
    for p in PROFILE_ORDER:
        own = late.filter(F.col("profile") == p).select("name", M.file_date(p, F.col("name")).isNotNull().alias("dated")).collect()
        names += [(r["name"], p) for r in own]
        dated = sorted(r["name"] for r in own if r["dated"])
        if dated:
            changes = reuse(unrivalled_changes(ft, p, dated, master))
            frames.append(build_patches(changes, AS_OF).join(changes.select("id", "source_file"), "id"))
    columns = spark.createDataFrame([], LATE_PATCHES)
    if not names:
        return columns
    patches = reuse(_union([columns, *frames]))
    folder = f"{root}/run-{uuid.uuid4().hex[:12]}"
    apply_patches(master, patches).write.parquet(f"{folder}/master")
    version = ledger.next_version("snapshot")
    ledger.record_many([("snapshot", f"v{version:05d}", f"{folder}/master", version),
                        *[("late_applied", name, p, version) for name, p in names]])
    return patches
