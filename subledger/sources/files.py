"""Readers for sources delivered as files rather than tables.

* Platform A: a folder of JSON envelope files, one envelope per file. Each
  file becomes one payload row (payload_id from the file path, received_at
  from the file's modification time), so the same landing applies.
* Platform B and rates: headered CSV files. Every field is read as text and
  bound by the name in its own file's header, so the files of one folder may
  order their columns differently and carry additional ones.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.operators.fx import bounded_broadcast
from subledger.schemas import FEED_B_COLUMNS, RATE_COLUMNS
from subledger.session import new_work_dir
from subledger.storage import materialize


def read_envelope_files(spark: SparkSession, path: str) -> DataFrame:
    """payload_id, received_at, body for each JSON envelope file below ``path``."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("payload_id"),
        F.col("_metadata.file_modification_time").alias("received_at"),
        F.col("value").alias("body"),
    )


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``header`` (its first line) of every non-empty text file at ``path``."""
    lines = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0).select(
        F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("line"), "value")
    return lines.groupBy("file").agg(F.min_by("value", "line").alias("header"))


def column_places(header: str, columns: list[str]) -> list[int]:
    """Where a header line names each of ``columns``; a missing or repeated name raises."""
    names = next(csv.reader([header.removeprefix("\ufeff")]), [])
    unclear = [c for c in columns if names.count(c) != 1]
    if unclear:
        raise ValueError(f"a CSV file must name each declared column once; wrong for {unclear} in header {header!r}")
    return [names.index(c) for c in columns]


def read_csv_text(spark: SparkSession, path: str, columns: list[str], multiline: bool = True) -> DataFrame:
    """The named text columns of all headered CSV files at ``path``, whatever order each file has them in.

    Quotes inside quoted fields are doubled; everything else, white space, backslashes
    and line breaks included, arrives as written. Empty fields are empty text or NULL,
    which the landings treat alike. A file that lacks one of ``columns`` raises before
    any record is read; files without any line hold no records.

    Only the distinct header lines reach the driver. With ``multiline`` off, fields must
    not hold line breaks, and large files are split over several tasks.
    """
    headers = materialize(file_headers(spark, path), f"{new_work_dir(spark, 'csv')}/headers")
    known = {r.header: column_places(r.header, columns) for r in headers.select("header").distinct().toLocalIterator()}
    if not known:
        return spark.createDataFrame([], ", ".join(f"`{c}` string" for c in columns))
    of_header = spark.createDataFrame(list(known.items()), "header string, places array<int>")
    places = bounded_broadcast(headers.join(F.broadcast(of_header), "header").select("file", "places"))
    names = [f"_c{i}" for i in range(1 + max(max(p) for p in known.values()))]
    rows = (spark.read.schema(", ".join(f"{n} string" for n in names)).option("header", True).option("escape", '"')
            .option("multiLine", multiline).option("emptyValue", "").csv(path)
            .select(F.array(*names).alias("fields"), F.col("_metadata.file_path").alias("file")))
    return rows.join(places, "file").select(*(F.get("fields", F.get("places", F.lit(i))).alias(c) for i, c in enumerate(columns)))


def read_feed_b_files(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    return read_csv_text(spark, path, FEED_B_COLUMNS, multiline)


def read_rate_files(spark: SparkSession, path: str) -> DataFrame:
    return read_csv_text(spark, path, RATE_COLUMNS)
