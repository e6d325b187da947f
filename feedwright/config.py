"""Session-level helpers: where jobs write their tables, and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Optional: a lasting folder where recurring jobs keep snapshots, ledgers and stream checkpoints.
STATE_CONF = "spark.feedwright.state.dir"


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs write snapshots, ledgers and lineage cuts under it.  When the
    setting is absent on a local session (tests, a laptop) a private folder
    is created and registered; on a cluster the setting is required, since
    a machine-local folder would not be visible to the executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a shared folder before running feedwright jobs"
            )
        root = tempfile.mkdtemp(prefix="feedwright-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"


def state_dir(spark: SparkSession, job: str) -> str:
    """The folder that runs of a recurring ``job`` share, so that each continues the one before.

    It lies under the folder named by ``spark.feedwright.state.dir``.  Without that setting every run
    starts anew in a fresh folder.
    """
    root = spark.conf.get(STATE_CONF, None)
    return f"{root.rstrip('/')}/{job}" if root else run_dir(spark, job)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder of any file system that Spark reads; none if the folder is missing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    return [f.getPath().getName() for f in system.listStatus(folder)] if system.exists(folder) else []


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def cut_lineage(df: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Write ``df`` as Parquet under ``folder`` and read it back.

    Used wherever an iterative job would otherwise grow its plan each
    round.  Unlike a local checkpoint the written table survives the loss
    of the executors that computed it.
    """
    df.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder)


def materialize(df: DataFrame, label: str = "stage") -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared folder and read it back.

    Cuts the lineage of a DataFrame that several branches of a plan reuse,
    computing it exactly once (a reliable checkpoint would compute it twice
    unless cached) and keeping the result on shared storage, where it
    survives the loss of executors.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/materialized/{label}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def reuse(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for the several branches of a plan that read it.

    The rows are written as Parquet under the shared folder and read back
    (see ``materialize``): later plans start from a scan whose size the
    optimizer knows, so a small input is broadcast by the built-in size
    check and a large one is shuffled.
    """
    return materialize(df, "reuse")


def read_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` as a file stream.

    A table is normally a folder of Parquet files, streamed as such; a table
    stored as one Parquet file is streamed from its folder with a file-name
    filter, since a stream source must be a folder.
    """
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in path and os.path.isfile(local):
        return spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return spark.readStream.schema(schema).parquet(path)
