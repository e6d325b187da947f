"""The whole update run: the master brought up to date with every agency's newest file."""

from __future__ import annotations

import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import reuse, state_dir
from ..operators import cases as C
from ..operators.patches import PATCH_FIELDS, overlay
from ..profiles import PROFILE_ORDER
from ..sources.master import MASTER_COLUMNS
from ..sources.sinks import Ledger
from .cases import as_case_rows, given_cases, one_per_natural_key, unmatched_case_frame, unmatched_frame
from .context import FeedTables
from .reconciliation import _union, current_master, rejected_rows, report_rows, write_report
from .working import WorkingPart

CHANGED = [*MASTER_COLUMNS, "profile"]


def value_changes(policies: DataFrame, changed: DataFrame) -> DataFrame:
    """A row for each value in which ``changed`` policies (with their ``profile``) differ from ``policies``, as text."""
    old = policies.select("id", F.struct(*PATCH_FIELDS).alias("old"))
    fields = [F.struct(F.lit(c).alias("field"), F.col(f"old.{c}").cast("string").alias("old_value"),
                       F.col(c).cast("string").alias("new_value")) for c in PATCH_FIELDS]
    rows = changed.join(old, "id").select("profile", "id", F.explode(F.array(*fields)).alias("_v"))
    return rows.select("profile", "id", "_v.*").filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def update_master(ft: FeedTables, root: str, ledger: Ledger, name: str, files: dict[str, list[str]]) -> str:
    """Apply the newest ``files`` profile by profile and record the run as ``name``; returns its folder.

    Everything is written to the run's own folder: the final master, the policies changed by this and all
    earlier runs, the report of what still differs, new review cases, and conflicting and rejected rows.
    The one entry in the ledger at the end makes all of it valid, so a run that stops before has done
    nothing, and the next one does the whole.
    """
    spark, folder = ft.spark, f"{root}/run-{name}-{uuid.uuid4().hex[:12]}"
    master = current_master(ft, ledger)
    before = ledger.latest("changed")
    changed = [spark.read.parquet(before).withColumn("version", F.lit(0))] if before else []
    reports, matched = [], {}
    for profile in PROFILE_ORDER:
        batch = reuse(ft.batch(profile, files[profile]))
        part = WorkingPart(ft, profile, master, files[profile], batch, folder)
        _, first, last = part.converge()
        matched[profile] = first.matched_numbers
        reports.append(report_rows(ft, last, batch, profile))
        if profile != "xml":
            first.conflicts.write.parquet(f"{folder}/conflicts/profile={profile}")
            rejected_rows(profile, batch).drop("profile").write.parquet(f"{folder}/rejected/profile={profile}")
        changes = part.changes()
        if changes is not None:
            master = overlay(master, changes)
            changed.append(changes.select(*CHANGED, "version"))
    master.write.parquet(f"{folder}/master")
    master = spark.read.parquet(f"{folder}/master")
    if changed:
        row = F.max_by(F.struct(*CHANGED), "version")
        _union(changed).groupBy("id").agg(row.alias("_new")).select("_new.*").write.parquet(f"{folder}/changed")
    else:
        spark.createDataFrame([], master.withColumn("profile", F.lit("")).schema).write.parquet(f"{folder}/changed")
    write_report(reuse(_union(reports)), f"{folder}/report")

    known = given_cases(ft)
    for path in ledger.entries().filter(F.col("kind") == "cases").select("path").toLocalIterator():
        known = known.unionByName(spark.read.parquet(path[0]))
    rows = C.suppress_existing_cases(C.suppress_known_numbers(unmatched_frame(ft, matched), master), known)
    as_case_rows(one_per_natural_key(unmatched_case_frame(ft, rows))).write.parquet(f"{folder}/cases")

    version = ledger.next_version("snapshot")
    new = [(f, p) for p in PROFILE_ORDER for f in ledger.missing("file", files[p])]
    ledger.record_many([("run", name, folder, version), ("snapshot", name, f"{folder}/master", version),
                        ("changed", name, f"{folder}/changed", version), ("cases", name, f"{folder}/cases", version),
                        *[("file", f, p, version) for f, p in new]])
    return folder


def run_feed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the master up to date with every agency's newest file; returns each value that differs from ``policies``.

    With a lasting state folder (``config.state_dir``) a run over files that were all applied before changes
    nothing and returns the same rows.
    """
    ft = FeedTables(spark, data_dir)
    root = state_dir(spark, "update")
    ledger = Ledger(spark, f"{root}/_ledger")
    files = {p: ft.newest_files(p) for p in PROFILE_ORDER}
    name = hashlib.sha256(json.dumps(files).encode()).hexdigest()[:16]
    folder = ledger.latest("run", name) or update_master(ft, root, ledger, name, files)
    return value_changes(ft.policies, spark.read.parquet(f"{folder}/changed"))
