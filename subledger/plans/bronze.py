"""Bronze layer: canonical, deduplicated events of both platforms and clean rates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.canonical import (
    default_country, map_event_type, normalize_currency, plan_period, plan_tier,
)
from subledger.operators.dedupe import latest_per_key
from subledger.plans.oracle import with_layers
from subledger.schemas import EVENT_COLUMNS, PLATFORM_A, PLATFORM_B


def bronze_feed_a(landed_a: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Completed platform A events, newest completed version per event_id.

    The status filter runs before the dedupe, so a later failed revision never
    hides an earlier completed one. Ties on event time go to the greatest
    remaining landed columns in schema order. ``also`` names further columns
    of the kept version to add to the layout.
    """
    completed = landed_a.where(F.upper("processing_status") == F.lit("COMPLETED"))
    return canonical_feed_a(latest_per_key(completed, ["event_id"], ["event_timestamp"]), also)


def canonical_feed_a(kept: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Kept platform A versions in the canonical layout, row by row."""
    return kept.select(
        "event_id", "event_timestamp",
        F.upper("event_type").alias("event_type"),
        "customer_uuid", "customer_email", "customer_created_at",
        default_country(F.col("country_code")).alias("country_code"),
        "region", "city", "postal_code",
        F.lower("subscription_type").alias("subscription_type"),
        F.lower("renewal_period").alias("renewal_period"),
        normalize_currency(F.col("currency")).alias("currency"),
        "amount", "tax_amount", "discount_code", "affiliate_id", "device_type",
        "app_version", "session_id", "internal_ref",
        F.upper("processing_status").alias("processing_status"),
        F.lit(PLATFORM_A).alias("platform"), *also,
    )


def bronze_feed_b(landed_b: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Platform B events, newest version per id, decoded into the canonical layout.

    ``also`` names landed columns of the kept version to add to the layout.
    Ties go by column order, so the columns after the last one shown decide
    nothing here and are not compared or moved.
    """
    last = max(landed_b.columns.index(c) for c in ("browser", *also))
    return canonical_feed_b(latest_per_key(landed_b.select(*landed_b.columns[:last + 1]), ["id"], ["ts"]), also)


def canonical_feed_b(kept: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """Kept platform B versions in the canonical layout, row by row."""
    null = F.lit(None).cast("string")
    return kept.select(
        F.col("id").alias("event_id"),
        F.col("ts").alias("event_timestamp"),
        map_event_type(F.col("type")).alias("event_type"),
        F.col("cid").alias("customer_uuid"),
        F.col("mail").alias("customer_email"),
        F.col("signup_ts").alias("customer_created_at"),
        default_country(F.col("ctry")).alias("country_code"),
        F.col("state").alias("region"),
        null.alias("city"),
        F.col("zip").alias("postal_code"),
        plan_tier(F.col("plan")).alias("subscription_type"),
        plan_period(F.col("plan")).alias("renewal_period"),
        F.upper("ccy").alias("currency"),
        F.col("price").alias("amount"),
        F.col("tax").alias("tax_amount"),
        null.alias("discount_code"), null.alias("affiliate_id"),
        F.col("browser").alias("device_type"),
        null.alias("app_version"), null.alias("session_id"), null.alias("internal_ref"),
        F.lit("completed").alias("processing_status"),
        F.lit(PLATFORM_B).alias("platform"), *also,
    )


def bronze_rates(landed_rates: DataFrame) -> DataFrame:
    """One rate per (date, upper-cased currency): the highest, NULL only if all are NULL."""
    return (landed_rates
            .groupBy(F.col("date"), F.upper("currency").alias("currency"))
            .agg(F.max("rate_to_eur").alias("rate_to_eur")))


def bronze_events(bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """Both platforms' canonical events; no dedupe across platforms."""
    return bronze_a.select(*EVENT_COLUMNS).unionByName(bronze_b.select(*EVENT_COLUMNS))


def events_storage_order(events: DataFrame) -> DataFrame:
    """Cluster stored event files by event_id, newest first (layout only)."""
    return events.sortWithinPartitions(F.col("event_id").asc_nulls_first(),
                                       F.col("event_timestamp").desc_nulls_last())


def rates_storage_order(rates: DataFrame) -> DataFrame:
    """Cluster stored rate files by date descending, then currency (layout only)."""
    return rates.sortWithinPartitions(F.col("date").desc_nulls_last(), F.col("currency").asc_nulls_first())


# ---- the same jobs restated in DuckDB SQL, for the tests --------------------

LANDED_FEED_A_SQL = with_layers("SELECT * FROM landed_a")
LANDED_FEED_B_SQL = with_layers("SELECT * FROM landed_b")
LANDED_RATES_SQL = with_layers("SELECT * FROM landed_rates")
