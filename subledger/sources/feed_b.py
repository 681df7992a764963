"""Platform B: CSV records (every field text) to typed rows with UTC times."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.cleaning import (
    null_tokens_to_null, parse_flag, strict_double, with_utc_times,
)
from subledger.schemas import FEED_B_COLUMNS, FEED_B_FIELDS
from subledger.sources.layout import spread

TIME_COLUMNS = ("ts", "signup_ts")
NUMERIC_COLUMNS = ("price", "tax")


def clean_text(records: DataFrame) -> DataFrame:
    """The 26 declared columns bound by name, NA tokens and blanks as NULL.

    A declared column missing from the input fails analysis; extra columns are
    dropped.
    """
    return records.select(*[null_tokens_to_null(F.col(c).cast("string")).alias(c) for c in FEED_B_COLUMNS])


def land_feed_b(records: DataFrame) -> DataFrame:
    """Typed platform B rows; ``ts`` and ``signup_ts`` converted to UTC by each row's zone.

    Fails the evaluating job on a NULL or unmapped zone, a daylight-saving gap
    or overlap, text carrying its own zone, or unparseable times or amounts.
    """
    clean = with_utc_times(clean_text(spread(records)), list(TIME_COLUMNS), "tz")
    cols = []
    for name, dtype in FEED_B_FIELDS:
        raw = F.col(name)
        if name in TIME_COLUMNS:
            value = raw
        elif name in NUMERIC_COLUMNS:
            value = strict_double(raw, name)
        elif name == "legacy_flag":
            value = parse_flag(raw)
        else:
            value = raw
        cols.append(value.cast(dtype).alias(name))
    return clean.select(*cols)
