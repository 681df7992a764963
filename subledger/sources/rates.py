"""Exchange-rate rows (every field text) to typed rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.cleaning import null_tokens_to_null, strict_date, strict_double


def land_rates(rows: DataFrame) -> DataFrame:
    """date as midnight UTC, currency as delivered, rate_to_eur as double; copies kept."""
    clean = rows.select(*[null_tokens_to_null(F.col(c).cast("string")).alias(c)
                          for c in ("date", "currency", "rate_to_eur")])
    return clean.select(
        strict_date(F.col("date"), "date").alias("date"),
        F.col("currency"),
        strict_double(F.col("rate_to_eur"), "rate_to_eur").alias("rate_to_eur"),
    )
