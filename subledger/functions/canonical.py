"""Canonical mappings applied when building bronze events and the report.

All matching is literal: nothing is trimmed, and case is folded only where a
mapping says so.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STARTED = "SUBSCRIPTION_STARTED"
RENEWED = "SUBSCRIPTION_RENEWED"
CANCELLED = "SUBSCRIPTION_CANCELLED"

# Platform B event types (upper-cased) and their canonical names.
FEED_B_EVENT_TYPES = {"NEW": STARTED, "RENEW": RENEWED, "CANCEL": CANCELLED}

BASE_CURRENCY = "EUR"


def default_country(c: Column) -> Column:
    """NULL or empty country becomes 'unknown'; case is kept."""
    return F.coalesce(F.when(c != F.lit(""), c), F.lit("unknown"))


def normalize_currency(c: Column) -> Column:
    """Exactly 'Euro' becomes 'EUR'; everything else is upper-cased ('euro' -> 'EURO')."""
    return F.when(c == F.lit("Euro"), F.lit(BASE_CURRENCY)).otherwise(F.upper(c))


def map_event_type(c: Column) -> Column:
    """new / renew / cancel in any case to canonical names; others upper-cased."""
    up = F.upper(c)
    pairs = [F.lit(x) for kv in FEED_B_EVENT_TYPES.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), up), up)


def plan_tier(plan: Column) -> Column:
    """Case-sensitive substring match: premium, else standard, else unknown."""
    return (F.when(plan.contains("premium"), F.lit("premium"))
            .when(plan.contains("standard"), F.lit("standard"))
            .otherwise(F.lit("unknown")))


def plan_period(plan: Column) -> Column:
    """Case-sensitive substring match: monthly, else yearly, else unknown."""
    return (F.when(plan.contains("monthly"), F.lit("monthly"))
            .when(plan.contains("yearly"), F.lit("yearly"))
            .otherwise(F.lit("unknown")))


def month_bucket(ts: Column) -> Column:
    """First instant of the calendar month (session zone, pinned to UTC)."""
    return F.date_trunc("month", ts)


def effective_rate(currency: Column, rate: Column) -> Column:
    """1.0 for EUR even when an EUR rate row exists, else the paired rate."""
    return F.when(currency == F.lit(BASE_CURRENCY), F.lit(1.0)).otherwise(rate)


def monthly_revenue(event_type: Column, period: Column, amount: Column, rate: Column) -> Column:
    """MRR contribution of one event: 0 for cancellations, 1/12 for yearly plans."""
    return (F.when(event_type == F.lit(CANCELLED), F.lit(0.0))
            .when(period == F.lit("yearly"), amount / F.lit(12.0) * rate)
            .otherwise(amount * rate))


def round_money(x: Column) -> Column:
    """Round to cents, half away from zero, on the decimal value of the sum."""
    return F.round(x.cast("decimal(38,6)"), 2).cast("double")
