"""Every figure of the monthly report traced to the deliveries behind it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.plans.bronze import bronze_feed_a, bronze_feed_b
from subledger.plans.report import report_pairs
from subledger.schemas import EVENT_COLUMNS, FEED_A_KEYS, PLATFORM_A, PLATFORM_B


def traced_feed_a(delivered_a: DataFrame) -> DataFrame:
    """Canonical platform A events with the envelope (``delivery``) that first brought the kept version.

    Versions are chosen by their landed columns. Equal ones tie, so the negated
    time and id that follow those columns leave the earliest delivery on top.
    """
    ranked = delivered_a.select(*FEED_A_KEYS, (-F.unix_micros("received_at")).alias("_early"), (-F.col("payload_id")).alias("_low_id"))
    kept = bronze_feed_a(ranked, also=("_early", "_low_id"))
    return kept.select(*EVENT_COLUMNS, (-F.col("_low_id")).cast("string").alias("delivery"))


def traced_feed_b(landed_b: DataFrame) -> DataFrame:
    """Canonical platform B events with the batch (``delivery``) of the kept version."""
    return bronze_feed_b(landed_b, also=("batch_id",)).select(*EVENT_COLUMNS, F.col("batch_id").alias("delivery"))


def report_audit_trail(delivered_a: DataFrame, landed_b: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per event and rate that the monthly report counts, with its MRR term and where it came from.

    ``delivered_a`` holds landed platform A rows with the ``payload_id`` and
    ``received_at`` of their envelopes. ``deliveries`` counts all landed rows with
    the event's id, in any status and copies included. Per report key,
    ``mrr_term_eur`` adds up to the report's ``mrr_eur`` before rounding.
    """
    events = traced_feed_a(delivered_a).union(traced_feed_b(landed_b))
    pairs = report_pairs(events, rates).where(F.col("effective_rate").isNotNull())
    ids = (delivered_a.select(F.lit(PLATFORM_A).alias("_platform"), F.col("event_id").alias("_id"))
           .union(landed_b.select(F.lit(PLATFORM_B), "id")))
    counts = ids.groupBy("_platform", "_id").agg(F.count("*").alias("deliveries"))
    return (pairs.join(counts, (F.col("platform") == F.col("_platform")) & F.col("event_id").eqNullSafe(F.col("_id")))
            .select("report_month", "platform", "subscription_type", F.col("country_code").alias("country"), "event_id",
                    "rate_date", F.col("mrr_term").alias("mrr_term_eur"), "delivery", "deliveries"))
