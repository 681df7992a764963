"""How many texts a Python worker receives at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

ROWS_TOGETHER = 500


def use_small_batches(spark: SparkSession) -> None:
    """Hand rows to Python workers 500 at a time: texts and pages are large, so more would fill a worker's memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ROWS_TOGETHER)
