"""Platform A: JSON envelopes ``{"events": [...], "count": n}`` to typed event rows.

Envelopes are parsed with a declared schema whose leaves are all text, so a
JSON number arrives as its text and a JSON string as its content; the typed
columns are then produced by the strict parsers. One task parses one
envelope row, so the work spreads over as many tasks as the payload table has
splits and never gathers a feed in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.functions.cleaning import blank_to_null, strict_double, strict_iso_instant
from subledger.schemas import FEED_A_FIELDS, FEED_A_KEYS

ELEMENT_TEXT = T.StructType([T.StructField(k, T.StringType(), True) for k in FEED_A_KEYS])
ENVELOPE = T.StructType([T.StructField("events", T.ArrayType(ELEMENT_TEXT), True)])

NUMERIC_KEYS = ("amount", "tax_amount")
TIME_KEYS = ("event_timestamp", "customer_created_at")


from subledger.sources.layout import spread


def envelope_elements(payloads: DataFrame) -> DataFrame:
    """One row per element of ``events``: payload_id, received_at, position, 22 text keys.

    Values are as delivered: a JSON number as its text, ``""`` kept, an
    absent key NULL. A body that is not valid JSON fails the job.
    """
    parsed = spread(payloads).select(
        "payload_id", F.col("received_at").cast("timestamp").alias("received_at"),
        F.from_json("body", ENVELOPE, {"mode": "FAILFAST"}).alias("envelope"),
    )
    return parsed.select(
        "payload_id", "received_at",
        F.posexplode("envelope.events").alias("element_pos", "element"),
    ).select("payload_id", "received_at", "element_pos", "element.*")


def typed_event_columns() -> list[Column]:
    """The 22 landed columns from the text keys: blanks to NULL, strict types."""
    out = []
    for name, dtype in FEED_A_FIELDS:
        raw = blank_to_null(F.col(name))
        if name in TIME_KEYS:
            value = strict_iso_instant(raw, name)
        elif name in NUMERIC_KEYS:
            value = strict_double(raw, name)
        else:
            value = raw
        out.append(value.cast(dtype).alias(name))
    return out


def land_feed_a(payloads: DataFrame) -> DataFrame:
    """Typed platform A event rows, one per delivered element (copies and revisions kept).

    Any non-blank timestamp or amount that does not parse makes the job that
    evaluates the rows fail; writing the landing evaluates every row.
    """
    return envelope_elements(payloads).select(*typed_event_columns())


def land_feed_a_with_delivery(payloads: DataFrame) -> DataFrame:
    """Typed rows plus payload_id and received_at of the envelope that carried them."""
    elements = envelope_elements(payloads)
    return elements.select("payload_id", "received_at", *typed_event_columns())


def key_presence() -> list[Column]:
    """Aggregates for the absent-key check: element count and non-NULL count per key."""
    return [F.count(F.lit(1)).alias("_rows")] + [F.count(F.col(k)).alias(k) for k in FEED_A_KEYS]


def absent_keys(metrics: dict) -> list[str]:
    """Declared keys without a value in any element of a non-empty feed."""
    if not metrics.get("_rows"):
        return []
    return [k for k in FEED_A_KEYS if metrics.get(k, 0) == 0]


def never_delivered(payloads: DataFrame, keys: list[str]) -> list[str]:
    """Those of ``keys`` that no envelope spells out, not even with a JSON null."""
    return [k for k in keys if payloads.where(F.col("body").rlike(f'"{k}"\\s*:')).isEmpty()]


def element_variants(payloads: DataFrame) -> DataFrame:
    """One row per element of ``events`` as a semi-structured VARIANT value.

    Columns: payload_id, element_pos, element. Unlike the declared-schema parse
    this keeps the kind of every value (STRING, a number type, VOID for JSON
    null, OBJECT, ...), undeclared keys, and the difference between an absent
    key and a JSON null.
    """
    docs = spread(payloads).select("payload_id", F.parse_json("body").alias("doc"))
    return docs.select(
        "payload_id",
        F.posexplode(F.try_variant_get("doc", "$.events", "array<variant>")).alias("element_pos", "element"),
    )


def present_keys(elements: DataFrame) -> DataFrame:
    """One row per (element, key present in it): payload_id, element_pos, key_name, kind."""
    pairs = elements.select(
        "payload_id", "element_pos",
        F.explode(F.try_variant_get("element", "$", "map<string,variant>")).alias("key_name", "value"),
    )
    return pairs.select("payload_id", "element_pos", "key_name", F.schema_of_variant("value").alias("kind"))


def missing_keys(elements: DataFrame, declared: list[str] = FEED_A_KEYS) -> DataFrame:
    """One row per (element, declared key absent from it): payload_id, element_pos, key_name."""
    flags = F.array(*[F.struct(F.lit(k).alias("key_name"),
                               F.variant_get("element", f"$.{k}", "variant").isNull().alias("absent"))
                      for k in declared])
    exploded = elements.select("payload_id", "element_pos", F.explode(flags).alias("f"))
    return exploded.where("f.absent").select("payload_id", "element_pos", "f.key_name")
