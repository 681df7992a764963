"""Star schema over bronze: customer, plan, country and currency dimensions, rate fact.

Surrogate keys come from ``monotonically_increasing_id`` on the aggregated
rows: unique without a shuffle or a single-task numbering. They are fixed
once the dimension is written; readers use the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.functions.canonical import month_bucket
from subledger.plans.oracle import with_layers


def _keyed(df: DataFrame, key: str) -> DataFrame:
    return df.select(F.monotonically_increasing_id().alias(key), *df.columns)


def dim_customer(events: DataFrame) -> DataFrame:
    """One row per (platform, customer_uuid), latest e-mail and country, first/last event."""
    known = events.where(F.col("customer_uuid").isNotNull())
    latest = F.max(F.struct("event_timestamp", "event_id", "customer_email", "country_code"))
    agg = known.groupBy("platform", "customer_uuid").agg(
        latest.alias("_l"), F.min("event_timestamp").alias("first_event_at"),
        F.max("event_timestamp").alias("last_event_at"), F.count(F.lit(1)).alias("events"))
    out = agg.select("platform", "customer_uuid", F.col("_l.customer_email").alias("customer_email"),
                     F.col("_l.country_code").alias("country_code"), "first_event_at", "last_event_at", "events")
    return _keyed(out, "customer_key")


def dim_plan(events: DataFrame) -> DataFrame:
    agg = events.groupBy("subscription_type", "renewal_period").agg(F.count(F.lit(1)).alias("events"))
    return _keyed(agg, "plan_key")


def dim_country(events: DataFrame) -> DataFrame:
    customer = F.when(F.col("customer_uuid").isNotNull(), F.struct("platform", "customer_uuid"))
    agg = events.groupBy("country_code").agg(F.count(F.lit(1)).alias("events"),
                                             F.count_distinct(customer).alias("customers"))
    return _keyed(agg, "country_key")


def dim_currency(events: DataFrame, rates: DataFrame) -> DataFrame:
    ev = events.where(F.col("currency").isNotNull()).groupBy("currency").agg(F.count(F.lit(1)).alias("events"))
    rt = (rates.where(F.col("currency").isNotNull()).groupBy("currency")
          .agg(F.count_distinct(F.when(F.col("rate_to_eur").isNotNull(), month_bucket(F.col("date"))))
               .alias("rate_months")))
    both = ev.join(rt, "currency", "full_outer").select(
        "currency", F.coalesce("events", F.lit(0)).alias("events"),
        F.coalesce("rate_months", F.lit(0)).alias("rate_months"))
    return _keyed(both, "currency_key")


def fact_exchange_rates(rates: DataFrame) -> DataFrame:
    """Each clean rate with its month and change from the previous dated rate of its currency.

    The window is per currency over its dates; the rate table is bounded by
    currencies times dates, so no window partition can grow with the events.
    """
    r = rates.where(F.col("date").isNotNull() & F.col("currency").isNotNull())
    prev = F.lag("rate_to_eur").over(Window.partitionBy("currency").orderBy("date"))
    out = r.select("date", "currency", month_bucket(F.col("date")).alias("rate_month"), "rate_to_eur",
                   prev.alias("previous_rate"))
    return out.withColumn("change", F.col("rate_to_eur") - F.col("previous_rate"))


# ---- the same jobs restated in DuckDB SQL, for the tests --------------------

FACT_EXCHANGE_RATES_SQL = with_layers("""
SELECT date, currency, date_trunc('month', date) AS rate_month, rate_to_eur,
       lag(rate_to_eur) OVER (PARTITION BY currency ORDER BY date) AS previous_rate,
       rate_to_eur - lag(rate_to_eur) OVER (PARTITION BY currency ORDER BY date) AS change
FROM bronze_rates WHERE date IS NOT NULL AND currency IS NOT NULL""")

# Dimension rows without their surrogate keys (the keys are open values).
DIM_CUSTOMER_SQL = with_layers("""
SELECT platform, customer_uuid,
       max_by(customer_email, struct_pack(t := event_timestamp, k := event_id)) AS customer_email,
       max_by(country_code, struct_pack(t := event_timestamp, k := event_id)) AS country_code,
       min(event_timestamp) AS first_event_at, max(event_timestamp) AS last_event_at, count(*) AS events
FROM bronze_events WHERE customer_uuid IS NOT NULL
GROUP BY platform, customer_uuid""")

DIM_PLAN_SQL = with_layers("""
SELECT subscription_type, renewal_period, count(*) AS events FROM bronze_events GROUP BY ALL""")

DIM_COUNTRY_SQL = with_layers("""
SELECT country_code, count(*) AS events,
       count(DISTINCT CASE WHEN customer_uuid IS NOT NULL THEN platform || chr(0) || customer_uuid END) AS customers
FROM bronze_events GROUP BY country_code""")

DIM_CURRENCY_SQL = with_layers("""
SELECT currency, coalesce(e.events, 0) AS events, coalesce(r.rate_months, 0) AS rate_months
FROM (SELECT currency, count(*) AS events FROM bronze_events WHERE currency IS NOT NULL GROUP BY 1) e
FULL OUTER JOIN (SELECT currency, count(DISTINCT CASE WHEN rate_to_eur IS NOT NULL
                                                 THEN date_trunc('month', date) END) AS rate_months
                 FROM bronze_rates WHERE currency IS NOT NULL GROUP BY 1) r USING (currency)""")
