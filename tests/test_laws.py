"""Laws of the writing jobs: idempotent patches, no duplicate cases, restartable streams."""

import os

from pyspark.sql import functions as F
from feedwright.sources.master import MASTER_COLUMNS
from feedwright.streaming.children import maintain_children

from .compare import rows_of_spark


def _subset_dir(spark, small_dir, tmp_path):
    """Tables holding one fixed-width agency's first three files, its checkpoint on the first."""
    out = str(tmp_path / "tables")
    lines = spark.read.parquet(f"{small_dir}/feed_lines.parquet")
    names = sorted(r[0] for r in lines.filter(F.col("file_name").contains("/Status_"))
                   .select("file_name").distinct().collect())
    agency = names[0].split("/")[-1].split("_")[1]
    chosen = [n for n in names if f"_{agency}_" in n][:3]
    lines.filter(F.col("file_name").isin(chosen)).write.parquet(f"{out}/feed_lines.parquet")
    spark.read.parquet(f"{small_dir}/policy_xml.parquet").limit(0).write.parquet(f"{out}/policy_xml.parquet")
    for t in ("policies", "carriers"):
        spark.read.parquet(f"{small_dir}/{t}.parquet").write.parquet(f"{out}/{t}.parquet")
    ck = spark.read.parquet(f"{small_dir}/checkpoints.parquet").limit(0)
    row = spark.createDataFrame([(agency, "fixed_width", chosen[0])], "agency string, profile string, file_name string")
    ck.unionByName(row.withColumn("recorded_at", F.current_timestamp()), allowMissingColumns=True).select(
        *ck.columns).write.parquet(f"{out}/checkpoints.parquet")
    return out, chosen


def test_child_upkeep_restart_adds_nothing(spark, small_dir, tmp_path):
    root = str(tmp_path / "children")
    first = rows_of_spark(maintain_children(spark, small_dir, "opportunities", root))
    second = rows_of_spark(maintain_children(spark, small_dir, "opportunities", root))
    assert first == second
    assert os.path.isdir(f"{root}/_stream")
