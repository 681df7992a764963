"""Continuous landing and bronze maintenance from folders of delivery files.

Platform A deliveries arrive as Parquet files of envelope rows (payload_id,
received_at, body), platform B deliveries as Parquet files of text records.
The file source picks new files up in arrival order; every micro-batch is
handled in ``foreachBatch``:

* landing: the batch is typed with the batch landing rules (a bad value fails
  the batch, which is retried on restart) and written to the raw table under
  its batch id, replacing any earlier attempt of the same batch - so a
  restart after a failure never lands a row twice;
* bronze: the landed batch is folded into the incremental bronze state and
  its report delta is recorded once (see ``plans.incremental``).

The streaming checkpoint records which files each batch consumed, so a
restarted query resumes after the last committed batch.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from subledger.plans.incremental import IncrementalBronze
from subledger.schemas import FEED_B_TEXT, PAYLOADS, PLATFORM_A, PLATFORM_B
from subledger.session import configure_session
from subledger.sources import feed_a, feed_b

log = logging.getLogger(__name__)

SOURCE_SCHEMA = {PLATFORM_A: PAYLOADS, PLATFORM_B: FEED_B_TEXT}


def land_batch(platform: str, batch: DataFrame) -> DataFrame:
    return feed_a.land_feed_a(batch) if platform == PLATFORM_A else feed_b.land_feed_b(batch)


def read_deliveries(spark: SparkSession, platform: str, deliveries: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(SOURCE_SCHEMA[platform])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(deliveries)


def start_landing(spark: SparkSession, platform: str, deliveries: str, raw_path: str, checkpoint: str,
                  files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Land new delivery files of one platform into ``raw_path``, exactly once per batch."""
    configure_session(spark)

    def land(batch: DataFrame, batch_id: int) -> None:
        landed = land_batch(platform, batch).withColumn("batch", F.lit(batch_id))
        (landed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(raw_path))
        log.info("landed %s batch %d", platform, batch_id)

    writer = read_deliveries(spark, platform, deliveries, files_per_batch).writeStream.foreachBatch(land)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_bronze(spark: SparkSession, platform: str, deliveries: str, state: IncrementalBronze,
                 checkpoint: str, files_per_batch: int | None = None, available_now: bool = True,
                 raw_path: str | None = None) -> StreamingQuery:
    """Maintain bronze, report totals and audit of one platform from its delivery stream.

    Each batch is landed into ``raw_path`` (default: below the state root)
    under its batch id, then folded into ``state``.
    """
    configure_session(spark)

    raw = raw_path or f"{state.root}/raw_{platform}"

    def fold(batch: DataFrame, batch_id: int) -> None:
        # The raw write evaluates every value, so a bad one fails the batch
        # before anything reaches bronze.
        (land_batch(platform, batch).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(raw))
        landed = spark.read.parquet(raw).where(F.col("batch") == batch_id).drop("batch")
        rise = state.apply(platform, landed, batch_id)
        if rise > 0:
            total = state.dropped_count().first()["dropped_count"]
            log.warning("%d events have no exchange rate after %s batch %d (+%d)", total, platform, batch_id, rise)

    writer = read_deliveries(spark, platform, deliveries, files_per_batch).writeStream.foreachBatch(fold)
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
