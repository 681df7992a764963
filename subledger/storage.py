"""Small file-system helpers over the Hadoop FileSystem of the session.

Works for any scheme the cluster's Hadoop configuration supports (HDFS,
object stores, local files).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def fingerprint(spark: SparkSession, path: str) -> tuple:
    """Size, file count and modification time of a file or folder, to notice a changed input."""
    fs, p = _fs_path(spark, path)
    summary = fs.getContentSummary(p)
    status = fs.getFileStatus(p)
    return (int(summary.getLength()), int(summary.getFileCount()), int(summary.getDirectoryCount()),
            int(status.getModificationTime()))


def materialize(df, path: str):
    """Write ``df`` as Parquet at ``path`` (a folder this run owns) and read it back.

    Cuts the lineage with one job, where an eager reliable ``checkpoint()``
    computes the plan twice (once to count, once to save).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (recursively)."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


class CommitLog:
    """Named lists of text that change together: the newest complete entry counts, an unfinished one is never seen.

    An entry is one small file. Tables use it to name the folders they consist of, so
    that several tables change at once after all their folders are complete.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def current(self) -> dict[str, list[str]]:
        if not exists(self.spark, self.path):
            return {}
        entries = self.spark.read.schema("number long, at timestamp, lists map<string,array<string>>").parquet(self.path)
        last = entries.orderBy(F.col("number").desc(), F.col("at").desc()).select("number", "lists").first()
        return dict(last["lists"]) if last else {}

    def commit(self, lists: dict[str, list[str]]) -> None:
        """Make ``lists`` the current entry."""
        number = self._entries() + 1
        entry = self.spark.createDataFrame([(number, dt.datetime.now(dt.timezone.utc), lists)],
                                           "number long, at timestamp, lists map<string,array<string>>")
        entry.coalesce(1).write.mode("append").parquet(self.path)

    def _entries(self) -> int:
        if not exists(self.spark, self.path):
            return 0
        return self.spark.read.schema("number long").parquet(self.path).agg(F.max("number")).first()[0] or 0


def empty_folder(schema_of: DataFrame, path: str) -> None:
    """Replace what a table's folder holds by an empty table."""
    schema_of.limit(0).write.mode("overwrite").parquet(path)
