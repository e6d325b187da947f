"""Run report: one line per profile summarizing a reconciliation of the newest files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..profiles import PROFILE_ORDER
from .cases import unmatched_frame
from .context import FeedTables
from .reconciliation import _union, rejected_rows

METRICS = ["batch_rows", "changes", "blocked_pending", "conflicts", "rejected", "unmatched"]


def reconciliation_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per profile: batch rows, changes, blocked pending changes, conflicts, rejected and unmatched rows.

    The figures a team checks after each run before trusting its patches;
    every count is an aggregate over the same lazy plans the run uses.
    """
    ft = FeedTables(spark, data_dir)
    frames = []
    for p in PROFILE_ORDER:
        rec = ft.reconcile(p)
        batch = ft.batch(p)
        pending = rec.result.filter(
            (F.col("status") == F.lit(rules.PENDING)) & ~F.col("master_status").eqNullSafe(F.lit(rules.PENDING))
        )
        for metric, df in [
            ("batch_rows", batch),
            ("changes", rec.result),
            ("blocked_pending", pending),
            ("conflicts", rec.conflicts),
            ("rejected", rejected_rows(p, batch)),
        ]:
            frames.append(df.select(F.lit(p).alias("profile"), F.lit(metric).alias("metric")))
    frames.append(unmatched_frame(ft).select("profile", F.lit("unmatched").alias("metric")))
    counts = _union(frames).groupBy("profile").pivot("metric", METRICS).count()
    profiles = spark.createDataFrame([(p,) for p in PROFILE_ORDER], "profile string")
    return profiles.join(counts, "profile", "left").select(
        "profile", *[F.coalesce(F.col(m), F.lit(0)).cast("bigint").alias(m) for m in METRICS]
    )
