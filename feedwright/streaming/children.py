"""Streaming upkeep of child opportunities.

Opportunity changes arrive as a stream: a row with ``is_deleted`` false is
an insert, a flagged row a delete.  Each micro-batch

1. adds the inserted rows to the live table,
2. removes the deleted ids and, transitively, every live row whose parent
   is removed (including rows that arrive under an already removed
   parent),
3. generates one child per insurance line of each inserted live parent,
   skipping children that already exist, and drops children of removed
   parents.

State (live rows, removed ids, generated children) is written as a new
version under the job folder after each batch, and the stream checkpoint
records which input was consumed, so a restart neither loses nor repeats
work: generated children are keyed by (parent, line) and never added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import folder_names, read_table_stream, state_dir
from ..operators.opportunities import expand_children, removed_ids

ROW_COLUMNS = ["id", "parent_id", "lines", "line", "is_deleted", "modified_at"]


class ChildUpkeep:
    def __init__(self, spark: SparkSession, root: str, schema):
        self.spark = spark
        self.root = root
        self.schema = schema
        self.version = self._latest_version()

    def _latest_version(self) -> int:
        """The newest version whose writing was completed, on any file system; -1 before the first."""
        state = f"{self.root}/state"
        done = [int(name[1:]) for name in folder_names(self.spark, state)
                if "_SUCCESS" in folder_names(self.spark, f"{state}/{name}/_COMMITTED")]
        return max(done, default=-1)

    def _state(self, name: str) -> DataFrame:
        if self.version < 0:
            if name == "alive":
                return self.spark.createDataFrame([], self.schema).select(*ROW_COLUMNS)
            if name == "removed":
                return self.spark.createDataFrame([], "id string")
            return self.spark.createDataFrame([], "parent_id string, line string")
        return self.spark.read.parquet(f"{self.root}/state/v{self.version:05d}/{name}")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        version = self.version + 1
        folder = f"{self.root}/state/v{version:05d}"
        alive = self._state("alive")
        removed = self._state("removed")
        children = self._state("children")

        # Of several changes of one id, the latest counts, and a delete among simultaneous ones.
        latest = F.max_by(F.struct(*ROW_COLUMNS), F.struct("modified_at", "is_deleted"))
        batch = batch.groupBy("id").agg(latest.alias("row")).select("row.*")
        inserts = batch.filter(~F.col("is_deleted"))
        deletes = batch.filter(F.col("is_deleted"))
        alive = alive.join(batch.select("id"), "id", "left_anti").unionByName(inserts)
        orphans = inserts.join(removed.select(F.col("id").alias("parent_id")), "parent_id", "left_semi")
        seeds = deletes.select("id").unionByName(orphans.select("id"))
        gone = removed_ids(alive.unionByName(deletes), seeds, self.spark, f"{folder}/work")
        alive = alive.join(gone, "id", "left_anti")
        removed = removed.unionByName(gone).distinct()

        born = expand_children(inserts.join(alive.select("id"), "id", "left_semi"))
        children = children.unionByName(born.join(children, ["parent_id", "line"], "left_anti")).distinct()
        children = children.join(removed.select(F.col("id").alias("parent_id")), "parent_id", "left_anti")

        alive.write.mode("overwrite").parquet(f"{folder}/alive")
        removed.write.mode("overwrite").parquet(f"{folder}/removed")
        children.write.mode("overwrite").parquet(f"{folder}/children")
        self.spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").parquet(
            f"{folder}/_COMMITTED")
        self.version = version

    def table(self) -> DataFrame:
        existing = self._state("alive").select(
            F.lit("existing").alias("kind"), "id", "parent_id", "line"
        )
        generated = self._state("children").select(
            F.lit("generated").alias("kind"), F.lit(None).cast("string").alias("id"), "parent_id", "line"
        )
        return existing.unionByName(generated)


def maintain_children(spark: SparkSession, source_dir: str, table: str, root: str) -> DataFrame:
    """Run the upkeep stream over ``<source_dir>/<table>.parquet`` until caught up; return the table."""
    schema = spark.read.parquet(f"{source_dir}/{table}.parquet").schema
    upkeep = ChildUpkeep(spark, root, schema)
    stream = read_table_stream(spark, source_dir, table)
    query = (
        stream.writeStream.trigger(availableNow=True)
        .option("checkpointLocation", f"{root}/_stream")
        .foreachBatch(upkeep.process)
        .start()
    )
    query.awaitTermination()
    return upkeep.table()


def maintain_child_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the opportunities table through the upkeep job; return the final table."""
    return maintain_children(spark, data_dir, "opportunities", state_dir(spark, "children"))
