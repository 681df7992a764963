"""What the same customers bring at two month ends: effects of exchange rates, and retained revenue.

Both reports compare a customer with itself. Each month end's row is emitted
twice, once as "now" and once, moved forward, as "then"; one grouped aggregate
brings the two together. A group holds at most two rows, so no customer can
overload a task, and the coverage table is read once instead of joined with itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.canonical import BASE_CURRENCY, month_bucket, round_money
from subledger.operators.fx import bounded_broadcast
from subledger.plans.lifecycle import _INTERVALS_CTE, active_at_month_ends, covered_month_ends, monthly_amount
from subledger.plans.oracle import with_layers

FX_EFFECT = "report_month timestamp, platform string, customers bigint, change_eur double, fx_effect_eur double, own_effect_eur double"
NET_RETENTION = ("report_month timestamp, platform string, customers bigint, then_eur double, now_eur double, "
                 "net_retention double, gross_retention double")


def now_and_then(active: DataFrame, months: int, state: Column) -> DataFrame:
    """Per customer and month end, ``state`` there (``now``) and ``months`` earlier (``before``), NULL if not active.

    A customer has at most one active interval at a month end.
    """
    later = F.struct((F.col("month_end") + F.make_ym_interval(F.lit(0), F.lit(months))).alias("month_end"), F.lit(False).alias("is_now"))
    own = F.struct(F.col("month_end"), F.lit(True).alias("is_now"))
    return (active.select("platform", "customer_uuid", state.alias("state"), F.explode(F.array(own, later)).alias("at"))
            .groupBy("platform", "customer_uuid", F.col("at.month_end").alias("month_end"))
            .agg(F.max(F.when(F.col("at.is_now"), F.col("state"))).alias("now"),
                 F.max(F.when(~F.col("at.is_now"), F.col("state"))).alias("before")))


def report_month() -> Column:
    """The month that ends at ``month_end``."""
    return (F.col("month_end") - F.expr("INTERVAL 1 MONTH")).alias("report_month")


def fx_effect_on_mrr(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Change of MRR from one month end to the next, split into exchange rates and customers' own doing.

    Only customers with a converted amount at both month ends count. The
    effect of rates is today's monthly amount times the change of the rate of
    its currency; a customer who changed currency has none. All else (other
    plans, prices, discounts, currencies) is their own effect.
    """
    active = active_at_month_ends(events, rates)
    if active is None:
        return events.sparkSession.createDataFrame([], FX_EFFECT)
    state = F.struct("term", monthly_amount().alias("monthly"), F.col("month_rate").alias("rate"), "currency")
    both = now_and_then(active.where(F.col("term").isNotNull()), 1, state).where("now is not null and before is not null")
    change = F.col("now.term") - F.col("before.term")
    fx = F.when(F.col("now.currency") == F.col("before.currency"),
                F.col("now.monthly") * (F.col("now.rate") - F.col("before.rate"))).otherwise(F.lit(0.0))
    sums = both.groupBy(report_month(), "platform").agg(
        F.count("*").alias("customers"), F.sum(change).alias("change"), F.sum(fx).alias("fx"))
    return sums.select("report_month", "platform", "customers", round_money(F.col("change")).alias("change_eur"),
                       round_money(F.col("fx")).alias("fx_effect_eur"),
                       round_money(F.col("change") - F.col("fx")).alias("own_effect_eur"))


def latest_rates(rates: DataFrame) -> DataFrame:
    """``currency``, ``latest_rate``: the last dated rate of every currency."""
    return (rates.where("date is not null and rate_to_eur is not null")
            .groupBy("currency").agg(F.max_by("rate_to_eur", "date").alias("latest_rate")))


def net_revenue_retention(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Share of the MRR of a year ago that the same customers bring today, with and without their upgrades.

    Every currency is converted at its latest rate throughout, so neither rate
    changes nor months without a rate look like customers' doing. Customers who
    left bring 0 today; those whose interval at either end has no value
    (amount or rate unknown) are left out.
    """
    active = covered_month_ends(events)
    if active is None:
        return events.sparkSession.createDataFrame([], NET_RETENTION)
    last_end = events.agg(F.max(month_bucket(F.col("event_timestamp"))) + F.expr("INTERVAL 1 MONTH")).first()[0]
    priced = active.join(bounded_broadcast(latest_rates(rates)), "currency", "left")
    rate = F.when(F.col("currency") == F.lit(BASE_CURRENCY), F.lit(1.0)).otherwise(F.col("latest_rate"))
    pairs = (now_and_then(priced, 12, F.struct((monthly_amount() * rate).alias("value")))
             .where((F.col("month_end") <= F.lit(last_end).cast("timestamp")) & F.col("before.value").isNotNull()
                    & (F.col("now").isNull() | F.col("now.value").isNotNull())))
    then, now = F.col("before.value"), F.coalesce("now.value", F.lit(0.0))
    sums = pairs.groupBy(report_month(), "platform").agg(
        F.count("*").alias("customers"), F.sum(then).alias("then_eur"), F.sum(now).alias("now_eur"),
        F.sum(F.least(now, then)).alias("kept_eur"))
    share = lambda part: F.when(F.col("then_eur") > 0, F.col(part) / F.col("then_eur"))
    return sums.select("report_month", "platform", "customers", "then_eur", "now_eur",
                       share("now_eur").alias("net_retention"), share("kept_eur").alias("gross_retention"))


# ---- the same jobs restated in DuckDB SQL, for the tests --------------------

_ACTIVE_CTE = _INTERVALS_CTE + """,
ends AS (
  SELECT unnest(generate_series(min(date_trunc('month', event_timestamp)) + INTERVAL 1 MONTH,
                                max(date_trunc('month', event_timestamp)) + INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS e
  FROM bronze_events
),
active AS (
  SELECT e, platform, customer_uuid, currency, covered_from,
         CASE WHEN renewal_period = 'yearly' THEN amount / 12 ELSE amount END AS monthly
  FROM coverage JOIN ends ON covered_from < e AND e < covered_until
)"""

FX_EFFECT_ON_MRR_SQL = with_layers("""
SELECT n.e - INTERVAL 1 MONTH AS report_month, n.platform, count(*) AS customers,
       CAST(round(CAST(sum(n.monthly * n.rate - t.monthly * t.rate) AS DECIMAL(38,6)), 2) AS DOUBLE) AS change_eur,
       CAST(round(CAST(sum(CASE WHEN n.currency = t.currency THEN n.monthly * (n.rate - t.rate) ELSE 0 END)
                       AS DECIMAL(38,6)), 2) AS DOUBLE) AS fx_effect_eur,
       CAST(round(CAST(sum(n.monthly * n.rate - t.monthly * t.rate
                           - CASE WHEN n.currency = t.currency THEN n.monthly * (n.rate - t.rate) ELSE 0 END)
                       AS DECIMAL(38,6)), 2) AS DOUBLE) AS own_effect_eur
FROM priced n JOIN priced t ON n.platform = t.platform AND n.customer_uuid = t.customer_uuid AND t.e = n.e - INTERVAL 1 MONTH
GROUP BY 1, 2""", _ACTIVE_CTE + """,
priced AS (
  SELECT a.*, CASE WHEN a.currency = 'EUR' THEN 1.0 ELSE r.rate END AS rate
  FROM active a LEFT JOIN (SELECT currency, date_trunc('month', date) AS m, max(rate_to_eur) AS rate
                           FROM bronze_rates GROUP BY 1, 2) r
    ON r.currency = a.currency AND r.m = date_trunc('month', a.covered_from)
  WHERE a.monthly IS NOT NULL AND (a.currency = 'EUR' OR r.rate IS NOT NULL)
)""")

NET_REVENUE_RETENTION_SQL = with_layers("""
SELECT t.e + INTERVAL 11 MONTH AS report_month, t.platform, count(*) AS customers,
       sum(t.value) AS then_eur, sum(coalesce(n.value, 0)) AS now_eur,
       CASE WHEN sum(t.value) > 0 THEN sum(coalesce(n.value, 0)) / sum(t.value) END AS net_retention,
       CASE WHEN sum(t.value) > 0 THEN sum(least(coalesce(n.value, 0), t.value)) / sum(t.value) END AS gross_retention
FROM valued t LEFT JOIN valued n
  ON n.platform = t.platform AND n.customer_uuid = t.customer_uuid AND n.e = t.e + INTERVAL 12 MONTH
WHERE t.value IS NOT NULL AND (n.e IS NULL OR n.value IS NOT NULL)
  AND t.e + INTERVAL 12 MONTH <= (SELECT max(e) FROM ends)
GROUP BY 1, 2""", _ACTIVE_CTE + """,
valued AS (
  SELECT a.*, a.monthly * CASE WHEN a.currency = 'EUR' THEN 1.0 ELSE r.rate END AS value
  FROM active a LEFT JOIN (SELECT currency, arg_max(rate_to_eur, date) AS rate FROM bronze_rates
                           WHERE rate_to_eur IS NOT NULL GROUP BY 1) r ON r.currency = a.currency
)""")
