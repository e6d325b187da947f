"""Binary files in the cluster's shared storage, opened from inside tasks."""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.config import shared_dir

#: Tables written by ``stored`` in this session: their paths by folder name.
_STORED: dict[str, str] = {}


def filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of ``uri`` and the path within it.

    Plain paths and ``file:`` are local or mounted folders; ``s3a`` is read as ``s3``.
    """
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), uri
    scheme, rest = uri.split("://", 1)
    return fs.FileSystem.from_uri(f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}")


def new_folder(spark: SparkSession, label: str) -> str:
    """A folder for one run's files under the shared folder (see ``shared_dir``)."""
    folder = f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    system, path = filesystem(folder)
    system.create_dir(path, recursive=True)
    return folder


def new_file(folder: str, suffix: str) -> str:
    """A name that no other task or attempt uses: a retried task never writes over its predecessor."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back: computed once, safe from lost executors."""
    name = f"{label}-{uuid.uuid4().hex[:12]}"
    path = f"{shared_dir(df.sparkSession)}/{name}"
    df.write.parquet(path)
    _STORED[name] = path
    return df.sparkSession.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the table behind ``df``, which ``stored`` wrote in this session, once nothing reads it any more."""
    for name in {file.rsplit("/", 2)[-2] for file in df.inputFiles()} & _STORED.keys():
        folder = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_STORED.pop(name))
        folder.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(folder, True)


def sent_if_small(ids: DataFrame, label: str, most: int = 1_000_000) -> DataFrame:
    """Store a narrow table of ids; of up to ``most`` rows, joins send it to all tasks instead of moving the other side."""
    ids = stored(ids, label)
    return F.broadcast(ids) if ids.count() <= most else ids
