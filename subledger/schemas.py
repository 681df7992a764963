"""Declared schemas of the landed sources, the canonical events and the report."""

from __future__ import annotations

from pyspark.sql import types as T

S, TS, D, B, L = T.StringType(), T.TimestampType(), T.DoubleType(), T.BooleanType(), T.LongType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Platform A event keys, in declared order, with their landed types.
FEED_A_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", S), ("affiliate_id", S), ("event_timestamp", TS), ("event_type", S),
    ("customer_uuid", S), ("customer_email", S), ("customer_created_at", TS),
    ("country_code", S), ("region", S), ("city", S), ("postal_code", S),
    ("subscription_type", S), ("renewal_period", S), ("currency", S),
    ("amount", D), ("tax_amount", D), ("discount_code", S), ("device_type", S),
    ("app_version", S), ("session_id", S), ("internal_ref", S), ("processing_status", S),
]
FEED_A_KEYS = [n for n, _ in FEED_A_FIELDS]
LANDED_FEED_A = _struct(FEED_A_FIELDS)

# Platform B CSV columns, in declared order, with their landed types.
FEED_B_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", S), ("ts", TS), ("type", S), ("cid", S), ("mail", S), ("signup_ts", TS),
    ("ctry", S), ("state", S), ("zip", S), ("plan", S), ("ccy", S), ("price", D),
    ("tax", D), ("vat_id", S), ("campaign_src", S), ("utm_medium", S),
    ("utm_campaign", S), ("browser", S), ("os", S), ("screen_res", S), ("lang", S),
    ("tz", S), ("legacy_flag", B), ("migrated_from", S), ("batch_id", S), ("row_hash", S),
]
FEED_B_COLUMNS = [n for n, _ in FEED_B_FIELDS]
LANDED_FEED_B = _struct(FEED_B_FIELDS)

RATE_FIELDS: list[tuple[str, T.DataType]] = [("date", TS), ("currency", S), ("rate_to_eur", D)]
RATE_COLUMNS = [n for n, _ in RATE_FIELDS]
LANDED_RATES = _struct(RATE_FIELDS)

# Canonical (bronze) event layout shared by both platforms.
EVENT_FIELDS: list[tuple[str, T.DataType]] = [
    ("event_id", S), ("event_timestamp", TS), ("event_type", S), ("customer_uuid", S),
    ("customer_email", S), ("customer_created_at", TS), ("country_code", S), ("region", S),
    ("city", S), ("postal_code", S), ("subscription_type", S), ("renewal_period", S),
    ("currency", S), ("amount", D), ("tax_amount", D), ("discount_code", S),
    ("affiliate_id", S), ("device_type", S), ("app_version", S), ("session_id", S),
    ("internal_ref", S), ("processing_status", S), ("platform", S),
]
EVENT_COLUMNS = [n for n, _ in EVENT_FIELDS]
EVENTS = _struct(EVENT_FIELDS)

REPORT_FIELDS: list[tuple[str, T.DataType]] = [
    ("report_month", TS), ("platform", S), ("subscription_type", S), ("country", S),
    ("acquisitions", L), ("renewals", L), ("cancellations", L), ("mrr_eur", D),
]
REPORT_COLUMNS = [n for n, _ in REPORT_FIELDS]
REPORT = _struct(REPORT_FIELDS)

# Shapes of the delivered (untyped) sources.
PAYLOADS = _struct([("payload_id", L), ("received_at", TS), ("body", S)])
FEED_B_TEXT = _struct([(n, S) for n in FEED_B_COLUMNS])
RATES_TEXT = _struct([(n, S) for n in RATE_COLUMNS])

# Platform labels and the names each source carries through the layers.
PLATFORM_A = "apfel"
PLATFORM_B = "fenster"
SOURCE_A = "apfel_subscriptions"
SOURCE_B = "fenster_subscriptions"
SOURCE_RATES = "exchange_rates"
