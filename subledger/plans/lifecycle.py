"""Subscription lifecycle: coverage intervals, end-of-month MRR, identity clusters, churn.

``end_of_month_mrr`` is MRR as a snapshot: the monthly revenue of the
subscriptions active at each month end, where each payment covers one month
(or twelve for yearly plans) unless the customer's next event comes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.canonical import RENEWED, STARTED, month_bucket, round_money
from subledger.operators.fx import with_month_rate
from subledger.operators.graph import connected_components
from subledger.operators.sequence import next_in_sequence
from subledger.plans.oracle import with_layers
from subledger.session import new_work_dir
from subledger.storage import materialize


def paid_until() -> Column:
    """End of the period a start or renewal pays for: a year for yearly plans, else a month."""
    months = F.when(F.col("renewal_period") == F.lit("yearly"), F.lit(12)).otherwise(F.lit(1))
    return F.col("event_timestamp") + F.make_ym_interval(F.lit(0), months)


def subscription_coverage_intervals(events: DataFrame, detail: bool = False) -> DataFrame:
    """For each start or renewal, the span it pays for, cut short by the customer's next event."""
    known = events.where(F.col("customer_uuid").isNotNull() & F.col("event_timestamp").isNotNull())
    seq = next_in_sequence(known, ["platform", "customer_uuid"], "event_timestamp", "event_id",
                           ["event_timestamp", "event_type"])
    paid = seq.where(F.col("event_type").isin(STARTED, RENEWED))
    out = paid.select(
        "*", F.col("event_timestamp").alias("covered_from"), paid_until().alias("period_end"),
        F.col("next_event_timestamp").alias("next_event_at"))
    out = out.withColumn("covered_until", F.least("period_end", "next_event_at"))
    expired = F.col("next_event_at").isNull() | (F.col("next_event_at") >= F.col("period_end"))
    out = out.withColumn("end_reason", F.when(expired, F.lit("expired")).otherwise(F.col("next_event_type")))
    cols = ["platform", "event_id", "customer_uuid", "covered_from", "period_end", "next_event_at",
            "covered_until", "end_reason"]
    if detail:
        cols += ["subscription_type", "renewal_period", "country_code", "currency", "amount"]
    return out.select(*cols)


def at_month_ends(intervals: DataFrame) -> DataFrame:
    """Each interval once per ``month_end`` (first instant of the next month) that it covers: at most 13 times."""
    start = month_bucket(F.col("covered_from")) + F.expr("INTERVAL 1 MONTH")
    stop = month_bucket(F.col("covered_until"))
    ends = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 1 MONTH"))) \
        .otherwise(F.array().cast("array<timestamp>"))
    return (intervals.select("*", F.explode(ends).alias("month_end"))
            .where((F.col("month_end") > F.col("covered_from")) & (F.col("month_end") < F.col("covered_until"))))


def covered_month_ends(events: DataFrame) -> DataFrame | None:
    """Each coverage interval once per month end it is active at; None without dated events.

    Month ends run from the month after the earliest to the month after the
    latest bronze event month. An interval is active at E when it starts
    before E and ends after E; one interval covers at most 13 month ends, so
    the expansion is bounded per row.
    """
    bounds = events.agg(F.min(month_bucket(F.col("event_timestamp"))).alias("lo"),
                        F.max(month_bucket(F.col("event_timestamp"))).alias("hi")).first()
    if bounds["lo"] is None:
        return None
    first_end = F.lit(bounds["lo"]).cast("timestamp") + F.expr("INTERVAL 1 MONTH")
    last_end = F.lit(bounds["hi"]).cast("timestamp") + F.expr("INTERVAL 1 MONTH")
    return (at_month_ends(subscription_coverage_intervals(events, detail=True))
            .where((F.col("month_end") >= first_end) & (F.col("month_end") <= last_end)))


def monthly_amount() -> Column:
    """What an interval brings each month in its own currency: a twelfth of a yearly payment."""
    return F.when(F.col("renewal_period") == F.lit("yearly"), F.col("amount") / F.lit(12.0)).otherwise(F.col("amount"))


def active_at_month_ends(events: DataFrame, rates: DataFrame) -> DataFrame | None:
    """``covered_month_ends`` with each interval's ``month_rate`` and ``term``, its monthly amount in EUR.

    Intervals without a usable rate are left out; ``term`` is NULL for a NULL
    amount. Returns None without events.
    """
    active = covered_month_ends(events)
    if active is None:
        return None
    priced = with_month_rate(active, rates, "covered_from").where(F.col("month_rate").isNotNull())
    return priced.withColumn("term", monthly_amount() * F.col("month_rate"))


def end_of_month_mrr(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Active subscriptions and their monthly revenue at each month end, by platform, tier, country."""
    active = active_at_month_ends(events, rates)
    if active is None:
        return _empty_snapshot(events)
    grouped = active.groupBy(
        (F.col("month_end") - F.expr("INTERVAL 1 MONTH")).alias("report_month"), "platform",
        "subscription_type", F.col("country_code").alias("country"))
    agg = grouped.agg(F.count(F.lit(1)).alias("active_subscriptions"), F.sum("term").alias("_mrr"))
    return agg.select("report_month", "platform", "subscription_type", "country", "active_subscriptions",
                      round_money(F.col("_mrr")).alias("mrr_eur"))


def cohort_retention(events: DataFrame) -> DataFrame:
    """Per month of first payment and months since: how many of its customers are covered at that month's end.

    Every cohort has a row for each month up to the latest event month, also
    when nobody pays any more. Customers who lapse and return count again.
    """
    customer, work = ["platform", "customer_uuid"], new_work_dir(events.sparkSession, "retention")
    events = materialize(events.select(*customer, "event_id", "event_timestamp", "event_type", "renewal_period"),
                         f"{work}/events")      # read several times below, derived once
    latest = events.agg(F.max(month_bucket(F.col("event_timestamp")))).first()[0]
    spans = materialize(subscription_coverage_intervals(events).select(*customer, "covered_from", "covered_until"),
                        f"{work}/spans")
    cohorts = spans.groupBy(*customer).agg(month_bucket(F.min("covered_from")).alias("cohort_month"))
    age = F.months_between(F.lit(latest).cast("timestamp"), F.col("cohort_month")).cast("int")
    months = (cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
              .select("*", F.explode(F.sequence(F.lit(0), age)).alias("months_later")))
    covered = at_month_ends(spans).select(*customer, "month_end").distinct().join(cohorts, customer)
    later = F.months_between("month_end", "cohort_month").cast("int") - 1
    paying = covered.groupBy("cohort_month", later.alias("months_later")).agg(F.count(F.lit(1)).alias("_paying"))
    still = F.coalesce("_paying", F.lit(0))
    return months.join(paying, ["cohort_month", "months_later"], "left").select(
        "cohort_month", "months_later", "cohort_size", still.alias("still_paying"),
        (still / F.col("cohort_size")).alias("retention"))


MOVEMENTS = ["opening_mrr", "new_mrr", "reactivation_mrr", "expansion_mrr", "contraction_mrr", "churned_mrr",
             "closing_mrr"]


def mrr_movements(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Per month and platform, the bridge from opening to closing end-of-month MRR.

    A customer is active at a month end when one of its coverage intervals
    is, and its MRR there is the sum of those intervals' monthly amounts
    (refunds can make it negative). Between two consecutive month ends a
    customer is ``new`` (active now, never before), ``reactivation`` (active
    now, not at the previous end but earlier), ``expansion`` or
    ``contraction`` (active at both ends, MRR up or down), or ``churned``
    (active at the previous end, not now).
    opening + new + reactivation + expansion - contraction - churned = closing.
    The customer-month table is joined with itself shifted by one month, so
    no window spans a customer's whole history.
    """
    active = active_at_month_ends(events, rates)
    if active is None:
        return events.sparkSession.createDataFrame(
            [], "report_month timestamp, platform string, customers bigint, "
                + ", ".join(f"{m} double" for m in MOVEMENTS))
    last_end = events.agg(F.max(month_bucket(F.col("event_timestamp"))) + F.expr("INTERVAL 1 MONTH")).first()[0]
    per = (active.groupBy("platform", "customer_uuid", "month_end")
           .agg(F.coalesce(F.sum("term"), F.lit(0.0)).alias("mrr")))
    first = per.groupBy("platform", "customer_uuid").agg(F.min("month_end").alias("_first"))
    cur = per.select("platform", "customer_uuid", "month_end", F.col("mrr").alias("cur"))
    prev = per.select("platform", "customer_uuid",
                      (F.col("month_end") + F.expr("INTERVAL 1 MONTH")).alias("month_end"), F.col("mrr").alias("prev"))
    both = (cur.join(prev, ["platform", "customer_uuid", "month_end"], "full_outer")
            .where(F.col("month_end") <= F.lit(last_end))
            .join(first, ["platform", "customer_uuid"], "left"))
    c, p = F.coalesce("cur", F.lit(0.0)), F.coalesce("prev", F.lit(0.0))
    now, before = F.col("cur").isNotNull(), F.col("prev").isNotNull()
    earlier = F.col("_first") < F.col("month_end")
    zero = F.lit(0.0)
    moves = {
        "opening_mrr": p,
        "new_mrr": F.when(now & ~before & ~earlier, c).otherwise(zero),
        "reactivation_mrr": F.when(now & ~before & earlier, c).otherwise(zero),
        "expansion_mrr": F.when(now & before & (c > p), c - p).otherwise(zero),
        "contraction_mrr": F.when(now & before & (c < p), p - c).otherwise(zero),
        "churned_mrr": F.when(~now & before, p).otherwise(zero),
        "closing_mrr": c,
    }
    agg = both.groupBy((F.col("month_end") - F.expr("INTERVAL 1 MONTH")).alias("report_month"), "platform").agg(
        F.count_if(now).alias("customers"), *[F.sum(v).alias(k) for k, v in moves.items()])
    return agg.select("report_month", "platform", "customers", *[round_money(F.col(m)).alias(m) for m in MOVEMENTS])


def _empty_snapshot(events: DataFrame) -> DataFrame:
    return events.sparkSession.createDataFrame(
        [], "report_month timestamp, platform string, subscription_type string, country string, "
            "active_subscriptions bigint, mrr_eur double")


def customer_identity_clusters(events: DataFrame) -> DataFrame:
    """Platform customers linked transitively by a shared e-mail (trimmed, lower-cased)."""
    known = events.where(F.col("customer_uuid").isNotNull())
    node = F.concat_ws(":", F.col("platform"), F.col("customer_uuid"))
    email = F.lower(F.regexp_replace(F.col("customer_email"), r"^\s+|\s+$", ""))
    nodes = known.select("platform", "customer_uuid", node.alias("node")).distinct()
    edges = (known.select(node.alias("node"), email.alias("attr"))
             .where(F.col("attr").isNotNull() & (F.col("attr") != F.lit(""))))
    comps = connected_components(nodes.select("node"), edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    out = nodes.join(comps, "node").join(sizes, "component")
    return out.select("platform", "customer_uuid", F.col("component").alias("cluster_id"), "cluster_size")


# ---- the same jobs restated in DuckDB SQL, for the tests --------------------

_INTERVALS_CTE = """intervals AS (
  SELECT platform, event_id, customer_uuid, event_timestamp AS covered_from,
         event_timestamp + CASE WHEN renewal_period = 'yearly' THEN INTERVAL 12 MONTH
                                ELSE INTERVAL 1 MONTH END AS period_end,
         next_event_at, next_type, subscription_type, renewal_period, country_code, currency, amount
  FROM (SELECT *, lead(event_timestamp) OVER w AS next_event_at, lead(event_type) OVER w AS next_type
        FROM bronze_events WHERE customer_uuid IS NOT NULL AND event_timestamp IS NOT NULL
        WINDOW w AS (PARTITION BY platform, customer_uuid ORDER BY event_timestamp, event_id NULLS FIRST))
  WHERE event_type IN ('SUBSCRIPTION_STARTED', 'SUBSCRIPTION_RENEWED')
),
coverage AS (
  SELECT *, CASE WHEN next_event_at IS NULL OR next_event_at >= period_end THEN period_end
                 ELSE next_event_at END AS covered_until,
            CASE WHEN next_event_at IS NULL OR next_event_at >= period_end THEN 'expired'
                 ELSE next_type END AS end_reason
  FROM intervals
)"""

SUBSCRIPTION_COVERAGE_INTERVALS_SQL = with_layers("""
SELECT platform, event_id, customer_uuid, covered_from, period_end, next_event_at, covered_until, end_reason
FROM coverage""", _INTERVALS_CTE)

END_OF_MONTH_MRR_SQL = with_layers("""
SELECT e.month_end - INTERVAL 1 MONTH AS report_month, c.platform, c.subscription_type,
       c.country_code AS country, count(*) AS active_subscriptions,
       CAST(round(CAST(sum(CASE WHEN c.renewal_period = 'yearly'
                                THEN c.amount / 12.0 * (CASE WHEN c.currency = 'EUR' THEN 1.0 ELSE r.rate END)
                                ELSE c.amount * (CASE WHEN c.currency = 'EUR' THEN 1.0 ELSE r.rate END) END)
                       AS DECIMAL(38,6)), 2) AS DOUBLE) AS mrr_eur
FROM coverage c
JOIN month_ends e ON c.covered_from < e.month_end AND e.month_end < c.covered_until
LEFT JOIN best_rates r ON r.currency = c.currency AND r.m = date_trunc('month', c.covered_from)
WHERE (CASE WHEN c.currency = 'EUR' THEN 1.0 ELSE r.rate END) IS NOT NULL
GROUP BY 1, 2, 3, 4""", _INTERVALS_CTE + """,
month_ends AS (
  SELECT unnest(generate_series(min(date_trunc('month', event_timestamp)) + INTERVAL 1 MONTH,
                                max(date_trunc('month', event_timestamp)) + INTERVAL 1 MONTH,
                                INTERVAL 1 MONTH)) AS month_end
  FROM bronze_events
),
best_rates AS (
  SELECT currency, date_trunc('month', date) AS m, max(rate_to_eur) AS rate FROM bronze_rates
  WHERE rate_to_eur IS NOT NULL GROUP BY 1, 2
)""")
