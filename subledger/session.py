"""Session settings every job relies on.

Month cuts, ISO timestamps without a zone and the rate dates are all UTC, so
the session time zone is pinned to UTC before any job builds a plan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the session settings the jobs depend on and return the session.

    * ``spark.sql.session.timeZone`` = UTC: month truncation and the cast of
      zone-free ISO text must be UTC whatever the cluster default is.
    * AQE on, so shuffle partition counts follow the data and skewed join
      partitions are split at run time.
    * Splits of 32 MB: stored events take ten times their file size in memory,
      and a task that sorts a larger split spills to disk.
    * Tables are stored with zstd, which takes about a third less than snappy.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    spark.conf.set("spark.sql.parquet.compression.codec", "zstd")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that materialise tables or cut lineage write below it, because it is
    a location every executor can reach. Where it is unset, a folder in the
    warehouse, which executors share as well, takes its place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/_work").rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/subledger/{label}-{uuid.uuid4().hex[:12]}"
