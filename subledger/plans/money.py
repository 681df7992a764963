"""Money the monthly report does not show by itself: tax, refunds, deferred and uncollected revenue, missing rates."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.canonical import (
    BASE_CURRENCY, CANCELLED, RENEWED, STARTED, month_bucket, monthly_revenue, normalize_currency, round_money,
)
from subledger.operators.dedupe import latest_per_key
from subledger.operators.fx import bounded_broadcast, with_month_rate
from subledger.plans.quality import usable_rate_months
from subledger.plans.report import report_pairs
from subledger.schemas import PLATFORM_A

log = logging.getLogger(__name__)


def tax_report(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Tax and turnover in EUR per month and country, for tax returns.

    Cancellations bring in nothing and are left out. An event counts once, at
    the highest rate of its month; events without a rate are only counted.
    """
    taxed = events.where(F.col("tax_amount").isNotNull() & ~F.col("event_type").eqNullSafe(F.lit(CANCELLED)))
    rate = F.col("month_rate")
    return (with_month_rate(taxed, rates, "event_timestamp")
            .groupBy(month_bucket(F.col("event_timestamp")).alias("report_month"), F.col("country_code").alias("country"))
            .agg(F.count(rate).alias("taxed_events"),
                 F.sum(F.col("tax_amount") * rate).alias("tax_eur"),
                 F.sum(F.col("amount") * rate).alias("amount_eur"),
                 F.count_if(rate.isNull()).alias("unconverted_events")))


def refunds(events: DataFrame) -> DataFrame:
    """Events with a negative amount, with their month."""
    return events.where(F.col("amount") < 0).withColumn("report_month", month_bucket(F.col("event_timestamp")))


def refunded_payments(events: DataFrame, rates: DataFrame, notices: DataFrame) -> DataFrame:
    """Every refund with each payment it reverses: one row per pair, or one without a payment.

    Only platform A sends notices. Repeated notices count once; blank ids match nothing.
    """
    named = (notices.select("refund_event_id", "payment_event_id").distinct()
             .where((F.trim("refund_event_id") != "") & (F.trim("payment_event_id") != "")))
    payments = with_month_rate(events.where((F.col("platform") == PLATFORM_A) & (F.col("amount") > 0)), rates, "event_timestamp")
    reversals = named.join(payments.select(F.col("event_id").alias("payment_event_id"), F.col("amount").alias("payment_amount"),
                                           (F.col("amount") * F.col("month_rate")).alias("payment_eur")), "payment_event_id")
    own = refunds(events).select("report_month", "platform", "currency", "event_id", "amount")
    return own.join(reversals, (F.col("platform") == PLATFORM_A) & (F.col("event_id") == F.col("refund_event_id")),
                    "left").drop("refund_event_id")


def refund_report(events: DataFrame, rates: DataFrame, reversed_payments: DataFrame) -> DataFrame:
    """Refunds per month, platform and currency, their effect on MRR and the payments they reverse.

    ``reversed_payments`` is the (stored) result of ``refunded_payments``.
    """
    keys = ["report_month", "platform", "currency"]
    own = refunds(events)
    pairs = reversed_payments.where(F.col("payment_event_id").isNotNull())
    effect = report_pairs(own.drop("report_month"), rates).where(F.col("effective_rate").isNotNull())
    one = F.lit(1).cast("long")
    parts = [own.select(*keys, one.alias("refunds"), F.col("amount").alias("refund_amount")),
             effect.select(*keys, F.col("mrr_term").alias("mrr_effect_eur")),
             pairs.select(*keys, "event_id").distinct().select(*keys, one.alias("matched")),
             pairs.select(*keys, F.col("payment_eur").alias("reversed_eur"))]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    return rows.groupBy(*keys).agg(
        F.sum("refunds").alias("refunds"), F.sum("refund_amount").alias("refund_amount"),
        F.sum("mrr_effect_eur").alias("mrr_effect_eur"), F.coalesce(F.sum("matched"), F.lit(0)).alias("matched"),
        F.sum("reversed_eur").alias("reversed_eur"))


def carried_rates(rates: DataFrame) -> DataFrame:
    """Every usable rate with the date of the currency's next one: from its own date until then it is the last known rate."""
    usable = rates.where("currency is not null and date is not null and rate_to_eur is not null")
    following = F.lead("date").over(Window.partitionBy("currency").orderBy("date"))     # currencies times months: a small table
    return usable.select(F.col("currency").alias("rate_currency"), F.col("date").alias("rate_date"),
                         F.col("rate_to_eur").alias("carried_rate"), following.alias("next_rate_date"))


def missing_rate_fallback(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Currency-months without a usable rate, and the MRR they would bring at the currency's last earlier rate.

    A rate counts as earlier if it is dated before the month begins. Where there is
    none, the gap stays in the list without a rate and without revenue.
    """
    known = events.where((F.col("currency") != F.lit(BASE_CURRENCY)) & F.col("event_timestamp").isNotNull())
    gaps = (known.withColumn("report_month", month_bucket(F.col("event_timestamp")))
            .join(bounded_broadcast(usable_rate_months(rates)), ["currency", "report_month"], "left_anti"))
    month, following = F.col("report_month"), F.col("next_rate_date")
    priced = gaps.join(bounded_broadcast(carried_rates(rates)), (F.col("currency") == F.col("rate_currency"))
                       & (F.col("rate_date") < month) & (following.isNull() | (following >= month)), "left")
    rate = F.col("carried_rate")
    term = F.when(rate.isNotNull(), monthly_revenue(F.col("event_type"), F.col("renewal_period"), F.col("amount"), rate))
    return (priced.groupBy("currency", "report_month", "rate_date", "carried_rate")
            .agg(F.count(F.lit(1)).alias("events"), F.sum(term).alias("regained_mrr_eur"))
            .select("currency", "report_month", "events", "rate_date", "carried_rate", "regained_mrr_eur"))


def warn_without_earlier_rate(fallback: DataFrame) -> list[str]:
    """Log and return the currencies that no earlier rate helps in some month."""
    names = sorted(r["currency"] for r in fallback.where("carried_rate is null").select("currency").distinct().collect())
    if names:
        log.warning("no exchange rate to fall back on for %s", ", ".join(names))
    return names


def deferred_revenue(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Per platform and month: revenue charged, earned, and still deferred at the month's end.

    A yearly payment is earned in twelve equal parts, in its month and the eleven after
    it; any other in its month. Cancellations change nothing and refunds spread like
    payments, so each platform's last balance is 0. Payments without an amount, a time
    or a rate in their month are left out. Months without payments are listed as well.
    """
    paid = events.where(F.col("event_type").isin(STARTED, RENEWED) & F.col("event_timestamp").isNotNull() & F.col("amount").isNotNull())
    yearly = F.coalesce(F.col("renewal_period") == F.lit("yearly"), F.lit(False))
    charged = (with_month_rate(paid, rates, "event_timestamp").where("month_rate is not null")
               .groupBy("platform", month_bucket(F.col("event_timestamp")).alias("month"), yearly.alias("yearly"))
               .agg(F.sum(F.col("amount") * F.col("month_rate")).alias("worth")))
    # From here on the rows are platforms times months.
    parts = F.when(F.col("yearly"), F.lit(12)).otherwise(F.lit(1))
    later = F.explode(F.sequence(F.lit(0), parts - 1))
    earned = charged.select("platform", "month", later.alias("later"), (F.col("worth") / parts).alias("earned")).select(
        "platform", (F.col("month") + F.make_ym_interval(F.lit(0), F.col("later"))).alias("month"), F.lit(0.0).alias("charged"), "earned")
    moves = (charged.select("platform", "month", F.col("worth").alias("charged"), F.lit(0.0).alias("earned")).union(earned)
             .groupBy("platform", "month").agg(F.sum("charged").alias("charged"), F.sum("earned").alias("earned")))
    months = moves.groupBy("platform").agg(F.explode(F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH"))).alias("month"))
    so_far = Window.partitionBy("platform").orderBy("month")
    full = months.join(moves, ["platform", "month"], "left").fillna(0.0, ["charged", "earned"])
    return full.select(F.col("month").alias("report_month"), "platform", round_money(F.col("charged")).alias("charged_eur"),
                       round_money(F.col("earned")).alias("earned_eur"),
                       round_money(F.sum(F.col("charged") - F.col("earned")).over(so_far)).alias("deferred_eur"))


def uncollected_payments(landed_a: DataFrame, bronze_a: DataFrame) -> DataFrame:
    """Platform A payments of which no delivered version completed, by month, status and currency of the last version.

    ``paid_later`` counts the customers with a completed start or renewal after the
    latest such event of the row. Events without an id are left out.
    """
    completed = F.coalesce(F.bool_or(F.upper("processing_status") == F.lit("COMPLETED")), F.lit(False))
    last = latest_per_key(landed_a.where("event_id is not null"), ["event_id"], ["event_timestamp"], completed.alias("collected"))
    open_ = last.where(~F.col("collected") & F.upper("event_type").isin(STARTED, RENEWED))
    keys = [month_bucket(F.col("event_timestamp")).alias("report_month"), F.lower("processing_status").alias("status"),
            normalize_currency(F.col("currency")).alias("currency")]
    per_customer = open_.groupBy(*keys, "customer_uuid").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount"), F.max("event_timestamp").alias("latest"))
    paid = (bronze_a.where(F.col("event_type").isin(STARTED, RENEWED) & F.col("customer_uuid").isNotNull())
            .groupBy("customer_uuid").agg(F.max("event_timestamp").alias("paid_at")))
    return (per_customer.join(paid, "customer_uuid", "left").groupBy("report_month", "status", "currency").agg(
        F.sum("events").alias("events"), F.sum("amount").alias("amount"), F.count("customer_uuid").alias("customers"),
        F.count_if(F.col("paid_at") > F.col("latest")).alias("paid_later")))


def acquisition_channels(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Customers by the channel of their first start: how many came, renewed, and what they paid in all.

    ``events`` are bronze events with a ``channel``. Each customer counts once, under the
    channel of the earliest start (ties to the smallest event id); a missing channel is
    a channel. Revenue takes yearly payments in full and skips those without a rate.
    """
    known = events.where(F.col("event_type").isin(STARTED, RENEWED) & F.col("customer_uuid").isNotNull() & F.col("event_timestamp").isNotNull())
    first = F.min(F.when(F.col("event_type") == F.lit(STARTED), F.struct("event_timestamp", "event_id", "channel")))
    customers = with_month_rate(known, rates, "event_timestamp").groupBy("platform", "customer_uuid").agg(
        first.alias("first"), F.max(F.when(F.col("event_type") == F.lit(RENEWED), F.col("event_timestamp"))).alias("renewed_at"),
        F.sum(F.col("amount") * F.col("month_rate")).alias("revenue"))
    return customers.where("first is not null").groupBy("platform", F.col("first.channel").alias("channel")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("renewed_at") > F.col("first.event_timestamp")).alias("renewing"),
        F.sum("revenue").alias("revenue_eur"))
