"""Incremental replay of landed feed files with Structured Streaming.

The landing tables are read as a file stream; each micro-batch names the
files that landed.  Files pending after their agency's checkpoint are
applied in order — per profile, by agency and name order — because each
file must see the master as the previous file left it (a backfilled number
or a new status changes how the next file matches).  Files that speak of
different policies cannot affect each other and are applied together, and
the carriers are worked on at the same time.

The master is never rewritten.  It is the given table plus small tables of
changed policies, merged when it is read.  One write to the ledger records
a profile's files together with their changes, so files whose job was
stopped have no effect and are applied by the next run, and those in the
ledger are never applied again.  Late files (landed after the
checkpoint passed their name) are listed but not applied.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import AS_OF
from ..config import folder_names, read_table_stream, reuse, state_dir
from ..operators.patches import build_patches, overlay
from ..plans.context import FeedTables
from ..plans.working import WorkingPart
from ..profiles import PROFILE_ORDER, PROFILES
from ..sources import manifest as M
from ..sources.master import MASTER_COLUMNS
from ..sources.sinks import Ledger

APPLIED = ("position long, profile string, agency string, file_name string, patches long, snapshot_version long, "
           "attempt string, recorded_at timestamp_ntz")


def _landing_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """File names of the landed lines and XML elements, as one stream."""
    streams = [read_table_stream(spark, data_dir, t).select("file_name") for t in ("feed_lines", "policy_xml")]
    return streams[0].unionByName(streams[1])


class BacklogReplay:
    """Applies pending files to a master kept as the given table and the changes under ``root``."""

    def __init__(self, ft: FeedTables, root: str, as_of=AS_OF):
        self.ft = ft
        self.spark = ft.spark
        self.root = root
        self.as_of = as_of
        self.ledger = Ledger(self.spark, f"{root}/_ledger")

    # -- applied files and their changes ----------------------------------------
    def entries(self) -> DataFrame:
        """One row per applied file, in the order of ``position``."""
        if not folder_names(self.spark, f"{self.root}/_applied"):
            return self.spark.createDataFrame([], APPLIED)
        return self.spark.read.schema(APPLIED).parquet(f"{self.root}/_applied")

    @property
    def applied(self) -> set[str]:
        return {r[0] for r in self.entries().select("file_name").collect()}

    def snapshot(self) -> DataFrame:
        """The master with the changes of every recorded file."""
        master = self.ft.policies.select(*MASTER_COLUMNS)
        if not folder_names(self.spark, f"{self.root}/changes"):
            return master
        schema = master.withColumns({"version": F.lit(0), "attempt": F.lit("")}).schema
        changes = self.spark.read.schema(schema).parquet(f"{self.root}/changes/*")
        return overlay(master, changes.join(self.entries().select("attempt"), "attempt", "left_semi"))

    # -- files ---------------------------------------------------------------
    def checkpoints(self) -> DataFrame:
        """The checkpoint this job advanced for each agency: its newest applied file."""
        return self.entries().groupBy("agency", "profile").agg(
            F.max_by("file_name", "position").alias("file_name"), F.max("recorded_at").alias("recorded_at"))

    def current_checkpoints(self, ranked: DataFrame) -> DataFrame:
        """The checkpoints table, with the agencies that this job moved on at their newest applied file.

        A checkpoint counts from the landing time of its file, so that a file which lands later but
        precedes it by name is late.
        """
        table = self.ft.table("checkpoints").select("agency", "profile", "file_name", "recorded_at")
        landed = ranked.select("file_name", "received_at")
        before = table.groupBy("agency").agg(F.max("recorded_at").alias("before"))
        moved = self.checkpoints().drop("recorded_at").join(landed, "file_name").join(before, "agency", "left")
        moved = reuse(moved.select("agency", "profile", "file_name", F.greatest("received_at", "before").alias("recorded_at")))
        return table.join(moved, "agency", "left_anti").unionByName(moved)

    def record_late(self, ranked: DataFrame, checkpoints: DataFrame) -> None:
        """List the late files that are neither applied nor listed yet."""
        known = self.ledger.names("late").select(F.col("name").alias("file_name")).unionByName(self.entries().select("file_name"))
        late = reuse(M.late_feed_files(ranked, checkpoints).join(known, "file_name", "left_anti").select("file_name"))
        if not late.isEmpty():
            self.ledger.append(late.select(F.lit("late").alias("kind"), F.col("file_name").alias("name"), F.lit("").alias("path"),
                                           F.lit(0).cast("bigint").alias("version")))

    def start(self, profile: str, files: list[str], master: DataFrame, position: int) -> tuple[WorkingPart, DataFrame | None]:
        """Read files of one profile, and the policies they can change, without recording anything.

        Profiles that do not guard shared numbers are matched as well: no other carrier's policies matter to them.
        """
        feed = reuse(self.ft.batch(profile, files))
        part = WorkingPart(self.ft, profile, master, files, feed, f"{self.root}/changes", self.as_of, position)
        part.arrange(reuse(self.order(files)))
        return part, None if PROFILES[profile].guard_shared_numbers else self.patches(part)

    def order(self, files: list[str]) -> DataFrame:
        return self.spark.createDataFrame([(f, n) for n, f in enumerate(files)], "source_file string, position long")

    def patches(self, part: WorkingPart) -> DataFrame:
        """Apply the files of ``part``, each as if against the previous file's result: the source_file of every patch."""
        order = self.order(part.files)
        found = [build_patches(result, self.as_of, "source_file").select("source_file") for result in part.in_turns(order)]
        return reduce(DataFrame.unionByName, found, order.select("source_file").limit(0))

    def record(self, part: WorkingPart, agencies: list[str], patches: DataFrame) -> None:
        """Enter the applied files of ``part`` in the ledger, after those already there."""
        counts = {r["source_file"]: r["count"] for r in patches.groupBy("source_file").count().collect()}
        position, version = self.last()
        now, rows = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), []
        for position, (agency, name) in enumerate(zip(agencies, part.files), position + 1):
            version += name in counts
            rows.append((position, part.profile, agency, name, counts.get(name, 0), version, part.attempt, now))
        self.spark.createDataFrame(rows, APPLIED).coalesce(1).write.mode("append").parquet(f"{self.root}/_applied")

    def last(self) -> tuple[int, int]:
        """Position and snapshot version of the newest entry."""
        return tuple(self.entries().agg(F.coalesce(F.max("position"), F.lit(0)), F.coalesce(F.max("snapshot_version"), F.lit(0))).first())

    def process(self, landed: DataFrame, batch_id: int) -> None:
        """Apply the pending files among ``landed``.

        No two carriers share a policy, so their files are read, and matched where possible, at the same time.
        The ledger is written in order: guarded profiles count the numbers that earlier ones have left.
        """
        every = reuse(self.ft.ranked)
        checkpoints = self.current_checkpoints(every)
        ranked = reuse(every.join(landed.select("file_name").distinct(), "file_name", "left_semi"))
        self.record_late(ranked, checkpoints)
        pending = M.pending_feed_files(ranked, checkpoints).join(self.entries().select("file_name"), "file_name", "left_anti")
        agencies: dict[str, dict[str, str]] = {}
        for r in pending.select("profile", "agency", "apply_order", "file_name").orderBy("agency", "apply_order").collect():
            agencies.setdefault(r["profile"], {})[r["file_name"]] = r["agency"]
        master, (position, _) = self.snapshot(), self.last()
        profiles = [p for p in PROFILE_ORDER if p in agencies]
        with ThreadPoolExecutor(len(PROFILE_ORDER)) as pool:
            start = inheritable_thread_target(self.spark)(self.start)
            started = [pool.submit(start, p, list(agencies[p]), master, position) for p in profiles]
            for profile, work in zip(profiles, started):
                part, patches = work.result()
                if patches is None:
                    part.master = self.snapshot()
                    patches = self.patches(part)
                self.record(part, list(agencies[profile].values()), patches)

    def run(self, data_dir: str) -> DataFrame:
        """Apply every pending file that has landed, and return the master after them."""
        query = (
            _landing_stream(self.spark, data_dir)
            .writeStream.trigger(availableNow=True)
            .option("checkpointLocation", f"{self.root}/_stream")
            .foreachBatch(self.process)
            .start()
        )
        query.awaitTermination()
        return self.snapshot()


def replay_feed_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every pending landed file, oldest first per agency; return the final master.

    With a lasting state folder (``config.state_dir``) a later run resumes where this one stopped.
    """
    return BacklogReplay(FeedTables(spark, data_dir, materialize=False), state_dir(spark, "replay")).run(data_dir)


def replay_feed_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the backlog and return its ledger: each applied file, the policies it patched, and the snapshot after it."""
    replay = BacklogReplay(FeedTables(spark, data_dir, materialize=False), state_dir(spark, "replay"))
    replay.run(data_dir)
    return replay.entries().drop("attempt", "recorded_at")
