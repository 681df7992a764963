"""Telling records that strict landing accepts from those it would reject.

The ``*_faults`` functions return the records with an array column of their
faults (field and delivered value), empty for a sound record. The ``checked_*``
functions turn a delivery into rows with ``sound``, the faulty fields and all
that was delivered, ready to be stored split by soundness.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.cleaning import blank_to_null, date_midnight_utc, iso_instant, null_tokens_to_null, number_is_bad, time_problems
from subledger.schemas import FEED_A_KEYS, FEED_B_COLUMNS, RATE_COLUMNS
from subledger.sources.feed_a import NUMERIC_KEYS, TIME_KEYS
from subledger.sources.feed_b import NUMERIC_COLUMNS, TIME_COLUMNS
from subledger.sources.layout import spread


def _faults(checks: list[tuple[str, Column, Column]]) -> Column:
    """Array of (field, value) for the checks (field, is bad, delivered value) that fail."""
    found = [F.when(bad, F.struct(F.lit(field).alias("field"), value.alias("value"))) for field, bad, value in checks]
    return F.filter(F.array(*found), lambda f: f.isNotNull())


def feed_a_faults(elements: DataFrame) -> tuple[DataFrame, Column]:
    """Platform A elements (text keys): times and amounts that do not parse."""
    unparsed = lambda k: blank_to_null(F.col(k)).isNotNull() & iso_instant(blank_to_null(F.col(k))).isNull()
    return elements, _faults([(k, unparsed(k), F.col(k)) for k in TIME_KEYS]
                             + [(k, number_is_bad(blank_to_null(F.col(k))), F.col(k)) for k in NUMERIC_KEYS])


def feed_b_faults(records: DataFrame) -> tuple[DataFrame, Column]:
    """Platform B records: times that do not convert, zones that are missing or unknown, amounts that do not parse."""
    clean = records.withColumns({f"_clean_{c}": null_tokens_to_null(F.col(c).cast("string")) for c in (*TIME_COLUMNS, *NUMERIC_COLUMNS, "tz")})
    checked = time_problems(clean, [f"_clean_{c}" for c in TIME_COLUMNS], "_clean_tz")
    return checked, _faults(
        [(c, F.col(f"__clean_{c}_problem").isNotNull(), F.col(c)) for c in TIME_COLUMNS]
        + [("tz", F.col("_zone").isNull(), F.when(F.col("_clean_tz").isNotNull(), F.col("tz")))]
        + [(c, number_is_bad(F.col(f"_clean_{c}")), F.col(c)) for c in NUMERIC_COLUMNS])


def rate_faults(rate_rows: DataFrame) -> tuple[DataFrame, Column]:
    """Exchange-rate rows: dates and rates that do not parse."""
    date, rate = (null_tokens_to_null(F.col(c).cast("string")) for c in ("date", "rate_to_eur"))
    return rate_rows, _faults([("date", date.isNotNull() & date_midnight_utc(date).isNull(), F.col("date").cast("string")),
                               ("rate_to_eur", number_is_bad(rate), F.col("rate_to_eur").cast("string"))])


def _split(df: DataFrame, faults: Column, delivered: list[str]) -> DataFrame:
    fields = F.transform(faults, lambda f: f["field"])
    return df.select(*delivered, fields.alias("faulty_fields")).withColumn("sound", F.size("faulty_fields") == 0)


def checked_feed_a(payloads: DataFrame) -> DataFrame:
    """One row per element: where it was delivered, its JSON text, its 22 keys as text, ``faulty_fields``, ``sound``.

    An envelope that is not JSON, or whose ``events`` is no list, is one broken row
    with the fault ``body`` and the whole body as its text; an element that is no
    object is a broken row with the fault ``element``.
    """
    def parsed(text: str, schema: str) -> Column:
        return F.from_json(text, f"{schema}, _broken string", {"columnNameOfCorruptRecord": "_broken"})

    envelopes = spread(payloads).select("payload_id", "received_at", "body", parsed("body", "events array<string>").alias("envelope"))
    broken = F.col("envelope").isNull() | F.col("envelope._broken").isNotNull()
    elements = envelopes.select("payload_id", "received_at", broken.alias("_no_envelope"),
                                F.posexplode(F.when(broken, F.array("body")).otherwise(F.col("envelope.events"))).alias("element_pos", "delivered"))
    keys = F.when(~F.col("_no_envelope"), parsed("delivered", ", ".join(f"{k} string" for k in FEED_A_KEYS)))
    rows = elements.withColumn("_keys", keys).select("*", *(F.col(f"_keys.{k}").alias(k) for k in FEED_A_KEYS))
    rows, faults = feed_a_faults(rows)
    whole = _faults([("body", F.col("_no_envelope"), F.lit(None).cast("string")),
                     ("element", F.col("_keys._broken").isNotNull(), F.lit(None).cast("string"))])
    return _split(rows, F.concat(whole, faults), ["payload_id", "received_at", "element_pos", "delivered", *FEED_A_KEYS])


def checked_feed_b(records: DataFrame) -> DataFrame:
    """Platform B records as delivered, with ``faulty_fields`` and ``sound``."""
    return _split(*feed_b_faults(spread(records).select(*FEED_B_COLUMNS)), FEED_B_COLUMNS)


def checked_rates(rate_rows: DataFrame) -> DataFrame:
    """Exchange-rate rows as delivered, with ``faulty_fields`` and ``sound``."""
    return _split(*rate_faults(rate_rows.select(*RATE_COLUMNS)), RATE_COLUMNS)
