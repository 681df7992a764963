"""Strict, session-independent parsing of delivered text.

Every parser here returns a Column that raises (``raise_error``) when a
non-NULL input does not parse, so a landing write that evaluates every column
of every row fails as a whole instead of silently producing NULLs. The checks
are explicit rather than delegated to ``spark.sql.ansi.enabled``, because
Spark's lenient casts accept ``1d``, ``NaN`` or ``yes`` and a pruned column
would never be checked.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Text the CSV sources treat as a missing value, compared exactly: the
# conventional pandas/CSV NA tokens.
NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "-NaN", "-nan",
    "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN",
]

# Platform B zone abbreviations and the IANA zones they stand for. GMT is UTC,
# the others observe daylight saving where their region does.
ZONE_ABBREVIATIONS = {
    "AEST": "Australia/Sydney",
    "GMT": "UTC",
    "EST": "America/New_York",
    "CET": "Europe/Berlin",
    "PST": "America/Los_Angeles",
    "CST": "America/Chicago",
    "JST": "Asia/Tokyo",
}

# The patterns end in \z, as $ would also match before a final line break.
# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent. Rejects NaN, Infinity and Java suffixes such as 1d.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
WALL_CLOCK_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-5][0-9])\z"
# ISO 8601 date, with a time of at least hours and minutes and a zone where given.
ISO_PATTERN = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-5][0-9]([.][0-9]{1,9})?)?"
               r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?\z")
DATE_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
# Text that carries its own zone: a trailing Z or a numeric offset.
ZONED_PATTERN = r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)\z"


def blank_to_null(c: Column) -> Column:
    """The exact empty string becomes NULL; nothing is trimmed."""
    return F.when(c != F.lit(""), c)


def null_tokens_to_null(c: Column) -> Column:
    """Empty text and the NA tokens become NULL, compared exactly."""
    return F.when(~c.isin(*NULL_TOKENS), c)


def _fail(field: str, raw: Column, why: str) -> Column:
    return F.raise_error(F.concat(F.lit(f"{why} {field}: '"), F.coalesce(raw, F.lit("NULL")), F.lit("'")))


def number_is_bad(raw: Column) -> Column:
    """True when non-NULL text is not a plain decimal number."""
    return raw.isNotNull() & ~raw.rlike(DECIMAL_PATTERN)


def strict_double(raw: Column, field: str) -> Column:
    """Decimal text to double; NULL stays NULL, anything else raises."""
    return F.when(number_is_bad(raw), _fail(field, raw, "unparseable")).otherwise(raw.cast("double"))


def iso_instant(raw: Column) -> Column:
    """ISO 8601 text to an instant, NULL when it does not parse.

    Text without a zone is read in the session zone, which the jobs pin to
    UTC; a trailing ``Z`` or an offset is honoured. A time without a date, a
    bare year and padded text are not accepted.
    """
    return F.when(raw.rlike(ISO_PATTERN), raw.try_cast("timestamp"))


def strict_iso_instant(raw: Column, field: str) -> Column:
    parsed = iso_instant(raw)
    return F.when(raw.isNotNull() & parsed.isNull(), _fail(field, raw, "unparseable")).otherwise(parsed)


def wall_clock(raw: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to a zone-free timestamp, NULL if invalid."""
    return F.when(raw.rlike(WALL_CLOCK_PATTERN), raw.try_cast("timestamp_ntz"))


def date_midnight_utc(raw: Column) -> Column:
    """``yyyy-MM-dd`` text to midnight of that day (session zone, pinned to UTC)."""
    part = [F.regexp_extract(raw, DATE_PATTERN, i).cast("int") for i in range(1, 4)]
    ntz = F.try_make_timestamp_ntz(*part, F.lit(0), F.lit(0), F.lit(0))
    return F.when(raw.rlike(DATE_PATTERN), ntz).cast("timestamp")


def strict_date(raw: Column, field: str) -> Column:
    parsed = date_midnight_utc(raw)
    return F.when(raw.isNotNull() & parsed.isNull(), _fail(field, raw, "unparseable")).otherwise(parsed)


def parse_flag(raw: Column) -> Column:
    """``true`` / ``false`` in any case to a boolean; anything else is NULL."""
    low = F.lower(raw)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def resolve_zone(tz: Column, passthrough: bool = False) -> Column:
    """Zone abbreviation to its IANA name; unknown or NULL gives NULL.

    With ``passthrough`` an unknown value is kept as given (for profiling
    text that may already name a zone).
    """
    pairs = [F.lit(x) for kv in ZONE_ABBREVIATIONS.items() for x in kv]
    mapped = F.try_element_at(F.create_map(*pairs), tz)
    return F.coalesce(mapped, tz) if passthrough else mapped


def conform_schema(df: DataFrame, schema) -> DataFrame:
    """Select the declared columns by name, in declared order and type; extras are dropped.

    A declared column missing from ``df`` fails analysis.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _by_zone(tz: Column, convert: Callable[[str], Column]) -> Column:
    """``convert`` of the IANA zone that ``tz`` stands for, NULL if unmapped.

    Every zone is a constant of its own branch, so Spark resolves its name once instead of for each row.
    """
    (first, zone), *others = ZONE_ABBREVIATIONS.items()
    value = F.when(tz == F.lit(first), convert(zone))
    for short, zone in others:
        value = value.when(tz == F.lit(short), convert(zone))
    return value


def with_utc_times(df: DataFrame, columns: list[str], tz_col: str = "tz") -> DataFrame:
    """Replace wall-clock text ``columns`` by UTC instants in each row's own zone.

    Raises on a NULL or unmapped zone (even when the times are NULL), text
    carrying its own zone (a trailing ``Z`` or offset), text that does not parse,
    and times skipped or repeated by a daylight-saving change. A skipped time
    does not survive the round trip local -> UTC -> local; a repeated time is
    also reached from the UTC instant one hour away (every mapped zone shifts by
    one hour). Intermediate values are staged as helper columns so each is
    computed once per row.
    """
    zone = F.col("_zone")
    hour = F.expr("INTERVAL 1 HOUR")
    out = df.withColumn("_zone", resolve_zone(F.col(tz_col)))
    for c in columns:
        out = out.withColumn(f"_{c}_local", wall_clock(F.col(c)).cast("timestamp"))
    for c in columns:
        out = out.withColumn(f"_{c}_utc", _by_zone(F.col(tz_col), lambda z: F.to_utc_timestamp(f"_{c}_local", z)))
    for c in columns:
        utc = F.col(f"_{c}_utc")
        near = {"back": utc, "later": utc + hour, "earlier": utc - hour}
        out = out.withColumn(f"_{c}_near", _by_zone(F.col(tz_col), lambda z: F.struct(
            *[F.from_utc_timestamp(at, z).alias(name) for name, at in near.items()])))
    for c in columns:
        raw, local, near = F.col(c), F.col(f"_{c}_local"), F.col(f"_{c}_near")
        problem = (
            F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(local.isNull(), F.when(raw.rlike(ZONED_PATTERN), F.lit("carries a zone")).otherwise(F.lit("unparseable")))
            .when(near["back"] != local, F.lit("daylight-saving gap"))
            .when((near["later"] == local) | (near["earlier"] == local), F.lit("daylight-saving overlap"))
        )
        out = out.withColumn(f"_{c}_problem", problem)
    for c in columns:
        out = out.withColumn(c, (
            F.when(zone.isNull(), F.raise_error(F.concat(
                F.lit(f"unmapped time zone for {c}: '"), F.coalesce(F.col(tz_col), F.lit("NULL")), F.lit("'"))))
            .when(F.col(f"_{c}_problem").isNotNull(), F.raise_error(F.concat(
                F.col(f"_{c}_problem"), F.lit(f" in {c}: '"), F.col(c), F.lit("' in "), zone)))
            .otherwise(F.col(f"_{c}_utc"))))
    helpers = ["_zone"] + [f"_{c}_{k}" for c in columns for k in ("local", "utc", "near", "problem")]
    return out.drop(*helpers)


def time_problems(df: DataFrame, columns: list[str], tz_col: str = "tz") -> DataFrame:
    """Like ``with_utc_times`` but reports instead of raising.

    Adds ``_zone`` and, per column, ``_<c>_problem``: NULL when the value
    converts, else the reason (``missing zone`` is reported per column).
    """
    zone = F.col("_zone")
    hour = F.expr("INTERVAL 1 HOUR")
    out = df.withColumn("_zone", resolve_zone(F.col(tz_col)))
    for c in columns:
        out = out.withColumn(f"_{c}_local", wall_clock(F.col(c)))
        out = out.withColumn(f"_{c}_utc", F.convert_timezone(zone, F.lit("UTC"), F.col(f"_{c}_local")))
    for c in columns:
        raw, local, utc = F.col(c), F.col(f"_{c}_local"), F.col(f"_{c}_utc")
        back = F.convert_timezone(F.lit("UTC"), zone, utc)
        later = F.convert_timezone(F.lit("UTC"), zone, utc + hour)
        earlier = F.convert_timezone(F.lit("UTC"), zone, utc - hour)
        out = out.withColumn(f"_{c}_problem", (
            F.when(raw.isNull(), F.lit(None).cast("string"))
            .when(raw.rlike(ZONED_PATTERN), F.lit("carries a zone"))
            .when(local.isNull(), F.lit("unparseable"))
            .when(zone.isNull(), F.lit(None).cast("string"))
            .when(back != local, F.lit("daylight-saving gap"))
            .when((later == local) | (earlier == local), F.lit("daylight-saving overlap"))))
    return out.drop(*[f"_{c}_{k}" for c in columns for k in ("local", "utc")])
