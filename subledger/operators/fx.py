"""Pairing events with monthly exchange rates.

The rate table is small by construction (a handful of currencies times the
months of the span), but its size is checked before it is broadcast: above
the bound the join falls back to a shuffle join on (currency, month), which
is still correct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.canonical import effective_rate, month_bucket

# Largest rate table that is broadcast to every executor.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it within ``max_rows``."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def monthly_rates(rates: DataFrame) -> DataFrame:
    """rate_currency, rate_date, rate_month, rate_to_eur for every rate row (duplicates of a month kept)."""
    return rates.select(
        F.col("currency").alias("rate_currency"),
        F.col("date").alias("rate_date"),
        month_bucket(F.col("date")).alias("rate_month"),
        F.col("rate_to_eur"),
    )


def with_month_rate(rows: DataFrame, rates: DataFrame, time: str) -> DataFrame:
    """Each row once, with ``month_rate``: 1.0 for EUR, else the highest rate of its currency in the month of ``time``."""
    best = (monthly_rates(rates).where(F.col("rate_to_eur").isNotNull())
            .groupBy("rate_currency", "rate_month").agg(F.max("rate_to_eur").alias("_rate")))
    priced = rows.join(bounded_broadcast(best), (F.col("currency") == F.col("rate_currency"))
                       & (month_bucket(F.col(time)) == F.col("rate_month")), "left")
    rate = F.when(F.col("currency") == F.lit("EUR"), F.lit(1.0)).otherwise(F.col("_rate"))
    return priced.withColumn("month_rate", rate).drop("rate_currency", "rate_month", "_rate")


def pair_with_rates(events: DataFrame, rates: DataFrame, fold_case: bool = False,
                    rates_checked: bool = False) -> DataFrame:
    """Each event with every rate row of its currency and UTC month, or one NULL-rate pair.

    Adds ``report_month``, ``rate_date``, ``rate_to_eur`` and ``effective_rate``. Two rate
    dates in one month pair an event twice, as the report defines. With
    ``fold_case`` both currencies are upper-cased before matching. Pass
    ``rates_checked`` when the caller has already bounded the rate table.
    """
    right = monthly_rates(rates)
    right = F.broadcast(right) if rates_checked else bounded_broadcast(right)
    ev = events.withColumn("report_month", month_bucket(F.col("event_timestamp")))
    ev_ccy: Column = F.upper(ev["currency"]) if fold_case else ev["currency"]
    r_ccy: Column = F.upper(right["rate_currency"]) if fold_case else right["rate_currency"]
    joined = ev.join(right, (ev_ccy == r_ccy) & (ev["report_month"] == right["rate_month"]), "left")
    return joined.drop("rate_currency", "rate_month").withColumn(
        "effective_rate", effective_rate(F.col("currency"), F.col("rate_to_eur")))
