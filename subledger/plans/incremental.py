"""Incremental maintenance of bronze events, the report and the dropped-event audit.

Bronze keeps, per (platform, event id), the greatest landed row under a total
order (latest time, then the remaining landed columns). That choice is a
``max``, which is associative and idempotent, so the newest row over all stored
batches is exactly that of a full rebuild, in any batch order.

State is only ever added to. A batch writes the versions it brings in, those they
replace and the change this causes in the report; writing that change is what makes the
batch count, so a stop at any point leaves the state as it was and the batch is applied
again. Readers merge the batches. After some batches they are folded into one base, as a new folder.

The state stores the *landed* form of each row (normalisation is a pure projection
applied on read). The report is maintained as additive per-group totals: for every id
in a batch the version kept before is subtracted and the new one added. Sums are
kept as decimals so adding and subtracting is exact; rounding happens on read.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from subledger import storage
from subledger.functions.canonical import CANCELLED, RENEWED, STARTED, round_money
from subledger.operators.dedupe import latest_per_key
from subledger.operators.fx import BROADCAST_ROW_LIMIT
from subledger.plans import bronze as B
from subledger.plans.report import report_pairs
from subledger.schemas import (
    LANDED_FEED_A, LANDED_FEED_B, PLATFORM_A, PLATFORM_B, REPORT_COLUMNS,
)
from subledger.session import configure_session

log = logging.getLogger(__name__)

GROUP = ["report_month", "platform", "subscription_type", "country"]
TOTALS = ["pairs", "acquisitions", "renewals", "cancellations", "terms", "mrr_sum", "dropped"]
SUM_TYPE = "decimal(38,12)"
TOTALS_SCHEMA = ("report_month timestamp, platform string, subscription_type string, country string, pairs bigint, acquisitions bigint, "
                 f"renewals bigint, cancellations bigint, terms bigint, mrr_sum {SUM_TYPE}, dropped bigint")
# Marks stored versions that a batch brought in (1, or NULL in a base) and those it replaced (-1).
SIGN = StructField("_sign", IntegerType())
# Number of batches that triggers folding them into a base.
COMPACT_AFTER = 16


class _Feed:
    def __init__(self, platform: str, key: str, order: str, schema, normalise, keep):
        self.platform, self.key, self.order, self.schema = platform, key, order, schema
        self.normalise, self.keep = normalise, keep


FEEDS = {
    PLATFORM_A: _Feed(PLATFORM_A, "event_id", "event_timestamp", LANDED_FEED_A, B.canonical_feed_a,
                      lambda df: df.where(F.upper("processing_status") == F.lit("COMPLETED"))),
    PLATFORM_B: _Feed(PLATFORM_B, "id", "ts", LANDED_FEED_B, B.canonical_feed_b, lambda df: df),
}


class IncrementalBronze:
    """Bronze state, report totals and audit below ``root``, updated batch by batch.

    The totals hold for one rate table. If ``rates`` differ from those the state was
    kept with, it is restated at the new ones first, all at once.
    """

    def __init__(self, spark: SparkSession, root: str, rates: DataFrame):
        self.spark = configure_session(spark)
        self.root = root.rstrip("/")
        n, digest = rates.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("date", "currency", "rate_to_eur"))).first()
        wanted = f"rates-{n}-{(digest or 0) & (2 ** 64 - 1):x}"
        self.rates = storage.materialize(rates, f"{self.root}/{wanted}")
        self.few_rates = n <= BROADCAST_ROW_LIMIT
        generations = storage.CommitLog(spark, f"{self.root}/state/_current")
        self.generation, = generations.current().get("rates", [wanted])
        if self.generation != wanted:
            for platform in FEEDS:
                kept, last = self.kept(platform), max([-1, *self._parts(platform)])
                self._write_base(f"{self.root}/state/{wanted}/{platform}/base={last}", platform, kept, None)
            self.generation = wanted
        if generations.current().get("rates") != [wanted]:
            generations.commit({"rates": [wanted]})

    # ---- stored parts --------------------------------------------------------
    def _folder(self, platform: str) -> str:
        return f"{self.root}/state/{self.generation}/{platform}"

    def _parts(self, platform: str) -> dict[int, str]:
        """Folders to merge, by batch id: the latest complete base and the complete batches after it."""
        done = {}
        for d in storage.child_dirs(self.spark, self._folder(platform)):
            kind, _, number = d.partition("=")
            if storage.committed(self.spark, f"{self._folder(platform)}/{d}/totals"):
                done[(int(number), kind == "base")] = f"{self._folder(platform)}/{d}"
        base = max((number for number, is_base in done if is_base), default=None)
        return {number: path for (number, is_base), path in sorted(done.items())
                if (number == base if is_base else base is None or number > base)}

    def _kept(self, platform: str, parts: dict[int, str]) -> DataFrame:
        """Versions stored in ``parts``, before merging, without those noted as replaced."""
        schema = FEEDS[platform].schema
        if not parts:
            return self.spark.createDataFrame([], schema)
        stored = self.spark.read.schema(StructType([*schema, SIGN])).parquet(*(f"{p}/versions" for p in parts.values()))
        return stored.where(F.col("_sign").isNull() | (F.col("_sign") > 0)).drop("_sign")

    def kept(self, platform: str) -> DataFrame:
        """Kept landed rows of one platform (empty before the first batch)."""
        feed = FEEDS[platform]
        return latest_per_key(self._kept(platform, self._parts(platform)), [feed.key], [feed.order])

    def events(self) -> DataFrame:
        """Current bronze events of both platforms."""
        return B.bronze_events(*(feed.normalise(self.kept(platform)) for platform, feed in FEEDS.items()))

    def _totals(self, kept_rows: DataFrame, platform: str) -> DataFrame:
        """Report totals of kept rows; those with a negative ``_sign`` are subtracted."""
        events = FEEDS[platform].normalise(kept_rows, also=("_sign",))
        pairs = report_pairs(events, self.rates, rates_checked=self.few_rates)
        kept = F.col("effective_rate").isNotNull()
        term = F.col("mrr_term").cast(SUM_TYPE)
        dropped = (F.col("currency").isNotNull() & (F.col("currency") != F.lit("EUR"))
                   & F.col("rate_to_eur").isNull())
        count = lambda which: F.coalesce(F.sum(F.when(which, F.col("_sign"))), F.lit(0)).cast("long")
        return pairs.groupBy(F.col("report_month"), "platform", "subscription_type",
                             F.col("country_code").alias("country")).agg(
            count(kept).alias("pairs"),
            count(kept & (F.col("event_type") == F.lit(STARTED))).alias("acquisitions"),
            count(kept & (F.col("event_type") == F.lit(RENEWED))).alias("renewals"),
            count(kept & (F.col("event_type") == F.lit(CANCELLED))).alias("cancellations"),
            count(kept & F.col("mrr_term").isNotNull()).alias("terms"),
            F.coalesce(F.sum(F.when(kept, F.when(F.col("_sign") < 0, -term).otherwise(term))), F.lit(0).cast(SUM_TYPE))
            .cast(SUM_TYPE).alias("mrr_sum"),
            count(dropped).alias("dropped"))

    def totals(self, platform: str) -> DataFrame:
        """Per-group report totals of one platform."""
        parts = self._parts(platform)
        if not parts:
            return self.spark.createDataFrame([], TOTALS_SCHEMA)
        return _added_up(self.spark.read.schema(TOTALS_SCHEMA).parquet(*(f"{p}/totals" for p in parts.values())))

    # ---- changes -------------------------------------------------------------
    def apply(self, platform: str, landed_batch: DataFrame, batch_id: int) -> int:
        """Add one batch to the state; returns the change in the dropped-event count.

        Writes in proportion to the batch, which is read more than once and so should be
        stored. Repeating a batch changes nothing. Batch ids must increase, as streaming
        batch ids do.
        """
        if batch_id <= max(self._parts(platform), default=-1):
            return 0
        feed, path = FEEDS[platform], f"{self._folder(platform)}/batch={batch_id}"
        rows = feed.keep(landed_batch.select(*feed.schema.names))
        changes = storage.materialize(self._replacements(platform, rows, self._parts(platform)), f"{path}/versions")
        change = self._totals(changes, platform)
        written = storage.materialize(change.coalesce(1), f"{path}/totals")
        rise = written.agg(F.sum("dropped")).first()[0]
        if len(self._parts(platform)) > COMPACT_AFTER:
            self.compact(platform)
        return int(rise or 0)

    def _replacements(self, platform: str, rows: DataFrame, parts: dict[int, str]) -> DataFrame:
        """The versions that ``rows`` bring in (``_sign`` 1) and the stored ones they replace (-1).

        One grouping finds both. The stored versions of other ids take part in it
        only where the rows are too many to broadcast their ids.
        """
        feed = FEEDS[platform]
        if not parts:
            return latest_per_key(rows, [feed.key], [feed.order]).withColumn("_sign", F.lit(1))
        stored = self._kept(platform, parts)
        if rows.count() <= BROADCAST_ROW_LIMIT:
            ids = F.broadcast(rows.select(F.col(feed.key).alias("_id")))
            stored = stored.join(ids, stored[feed.key].eqNullSafe(ids["_id"]), "left_semi")
        versions = rows.withColumn("_new", F.lit(True)).unionByName(stored.withColumn("_new", F.lit(False)))
        version = F.struct(feed.order, *(c for c in feed.schema.names if c not in (feed.key, feed.order)))
        newest = versions.groupBy(feed.key).agg(
            F.max(F.when(F.col("_new"), version)).alias("after"), F.max(F.when(~F.col("_new"), version)).alias("before"))
        signed = F.array(*(F.struct(F.col(side).alias("row"), F.lit(sign).alias("_sign")) for side, sign in (("after", 1), ("before", -1))))
        return (newest.where(F.col("after").isNotNull() & (F.col("before").isNull() | (F.col("after") > F.col("before"))))
                .select(feed.key, F.explode(signed).alias("side")).where("side.row is not null")
                .select(feed.key, "side.row.*", "side._sign"))

    def compact(self, platform: str) -> None:
        """Fold all batches so far into a new base; the folders it replaces stay, unread."""
        last = max(self._parts(platform), default=None)
        if last is not None:
            self._write_base(f"{self._folder(platform)}/base={last}", platform, self.kept(platform), self.totals(platform))

    def _write_base(self, path: str, platform: str, kept: DataFrame, totals: DataFrame | None) -> None:
        """A base from kept rows; its totals, written last, make it count."""
        rows = storage.materialize(kept, f"{path}/versions")
        storage.materialize(self._totals(rows.withColumn("_sign", F.lit(1)), platform) if totals is None else totals, f"{path}/totals")

    def report(self) -> DataFrame:
        """The monthly report from the maintained totals."""
        t = self.totals(PLATFORM_A).unionByName(self.totals(PLATFORM_B)).where(F.col("pairs") > 0)
        mrr = F.when(F.col("terms") > 0, round_money(F.col("mrr_sum")))
        return t.select(*GROUP, "acquisitions", "renewals", "cancellations", mrr.alias("mrr_eur")).select(
            *REPORT_COLUMNS)

    def dropped_count(self) -> DataFrame:
        t = self.totals(PLATFORM_A).unionByName(self.totals(PLATFORM_B))
        return t.agg(F.coalesce(F.sum("dropped"), F.lit(0)).cast("long").alias("dropped_count"))


def _added_up(parts: DataFrame) -> DataFrame:
    sums = [F.sum(c).cast(SUM_TYPE if c == "mrr_sum" else "long").alias(c) for c in TOTALS]
    return parts.groupBy(*GROUP).agg(*sums)
