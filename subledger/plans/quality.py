"""Data-quality checks and audits over landed and bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.canonical import month_bucket
from subledger.functions.cleaning import blank_to_null, null_tokens_to_null
from subledger.operators.fx import bounded_broadcast
from subledger.plans.oracle import ZONE_CASE_SQL, with_layers
from subledger.plans.quarantine import feed_a_faults, feed_b_faults, rate_faults
from subledger.schemas import (
    FEED_A_KEYS, FEED_B_COLUMNS, PLATFORM_A, PLATFORM_B, SOURCE_A, SOURCE_B, SOURCE_RATES,
)

# Accepted values of the report's category columns in bronze events.
ACCEPTED_VALUES = {
    "event_type": ["SUBSCRIPTION_STARTED", "SUBSCRIPTION_RENEWED", "SUBSCRIPTION_CANCELLED"],
    "subscription_type": ["premium", "standard"],
    "renewal_period": ["monthly", "yearly"],
    "currency": ["EUR", "USD", "GBP"],
    "processing_status": ["COMPLETED", "completed"],
}
# Bronze event columns the report depends on.
REPORT_INPUT_COLUMNS = ["event_id", "event_timestamp", "event_type", "customer_uuid", "country_code",
                        "subscription_type", "renewal_period", "currency", "amount"]


def usable_rate_months(rates: DataFrame) -> DataFrame:
    """Distinct (currency, month) pairs with at least one non-NULL rate."""
    return (rates.where(F.col("rate_to_eur").isNotNull() & F.col("currency").isNotNull())
            .select("currency", month_bucket(F.col("date")).alias("report_month")).distinct())


def fx_coverage_gaps(events: DataFrame, rates: DataFrame) -> DataFrame:
    """(currency, month) pairs with non-EUR events but no usable rate."""
    ev = events.where(F.col("currency").isNotNull() & (F.col("currency") != F.lit("EUR"))
                      & F.col("event_timestamp").isNotNull())
    ev = ev.select("currency", month_bucket(F.col("event_timestamp")).alias("report_month"), "platform")
    gaps = ev.join(bounded_broadcast(usable_rate_months(rates)), ["currency", "report_month"], "left_anti")
    return gaps.groupBy("currency", "report_month").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("platform").alias("platforms"))


def rate_conflicts(landed_rates: DataFrame) -> DataFrame:
    """Currency-months with several dates, or several distinct rates on one date."""
    r = (landed_rates.where(F.col("date").isNotNull() & F.col("currency").isNotNull())
         .select(F.upper("currency").alias("currency"), "date", "rate_to_eur",
                 month_bucket(F.col("date")).alias("rate_month")))
    per_date = r.groupBy("currency", "rate_month", "date").agg(
        F.count_distinct("rate_to_eur").alias("_rates_on_date"))
    per_month = r.groupBy("currency", "rate_month").agg(
        F.count_distinct("date").alias("n_dates"), F.count_distinct("rate_to_eur").alias("n_rates"),
        F.count(F.lit(1)).alias("n_rows"))
    worst = per_date.groupBy("currency", "rate_month").agg(F.max("_rates_on_date").alias("_worst"))
    out = per_month.join(worst, ["currency", "rate_month"])
    return out.where((F.col("n_dates") > 1) | (F.col("_worst") > 1)).drop("_worst")


def excluded_event_share(events: DataFrame, rates: DataFrame) -> DataFrame:
    """Per month: events, those the report drops for lack of rate or currency, share, amount."""
    ev = events.where(F.col("event_timestamp").isNotNull()).withColumn(
        "report_month", month_bucket(F.col("event_timestamp")))
    usable = bounded_broadcast(usable_rate_months(rates).withColumn("_usable", F.lit(True)))
    j = ev.join(usable, ["currency", "report_month"], "left")
    excluded = F.col("currency").isNull() | ((F.col("currency") != F.lit("EUR")) & F.col("_usable").isNull())
    out = j.groupBy("report_month").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(excluded).alias("excluded"),
        F.sum(F.when(excluded, F.col("amount"))).alias("excluded_amount"))
    return out.select("report_month", "events", "excluded",
                      (F.col("excluded") / F.col("events")).alias("excluded_share"), "excluded_amount")


def data_freshness(events: DataFrame, payloads: DataFrame, records: DataFrame) -> DataFrame:
    """Per platform: latest event time, bronze rows, latest delivery (A) or batch (B)."""
    per = events.groupBy("platform").agg(F.max("event_timestamp").alias("latest_event"),
                                         F.count(F.lit(1)).alias("events"))
    received = payloads.agg(F.max(F.col("received_at").cast("timestamp")).alias("latest_received_at")).withColumn(
        "platform", F.lit(PLATFORM_A))
    batch = records.where(F.col("batch_id") != F.lit("")).agg(F.max("batch_id").alias("latest_batch")).withColumn(
        "platform", F.lit(PLATFORM_B))
    out = per.join(F.broadcast(received), "platform", "left").join(F.broadcast(batch), "platform", "left")
    return out.select("platform", "latest_event", "events", "latest_received_at", "latest_batch")


def cross_platform_id_collisions(bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    a = bronze_a.where(F.col("event_id").isNotNull()).select("event_id", F.col("event_timestamp").alias("apfel_timestamp"))
    b = bronze_b.where(F.col("event_id").isNotNull()).select("event_id", F.col("event_timestamp").alias("fenster_timestamp"))
    return a.join(b, "event_id")


def timezone_month_shift(records: DataFrame) -> DataFrame:
    """Per zone: rows with a time, those whose UTC month differs from the local month, and earlier ones.

    Call after the records landed successfully (the landing enforces the
    conversion rules); here the conversion is repeated without checks.
    """
    from subledger.functions.cleaning import resolve_zone, wall_clock
    clean = records.select(null_tokens_to_null(F.col("ts")).alias("ts"),
                           null_tokens_to_null(F.col("tz")).alias("tz"))
    local = wall_clock(F.col("ts"))
    utc = F.convert_timezone(resolve_zone(F.col("tz")), F.lit("UTC"), local)
    m = clean.where(F.col("ts").isNotNull()).select(
        "tz", F.date_trunc("month", local).alias("lm"), F.date_trunc("month", utc).alias("um"))
    return m.groupBy("tz").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("lm") != F.col("um")).alias("shifted"),
        F.count_if(F.col("um") < F.col("lm")).alias("to_earlier"))


def ingest_validation_failures(elements_a: DataFrame, records_b: DataFrame, rate_rows: DataFrame) -> DataFrame:
    """Every delivered value that strict landing would reject, one row per (record, field).

    ``elements_a``: platform A elements as delivered text (one row each);
    ``records_b`` and ``rate_rows``: the delivered text tables.
    """
    parts = [(SOURCE_A, blank_to_null(F.col("event_id")), *feed_a_faults(elements_a)),
             (SOURCE_B, null_tokens_to_null(F.col("id")), *feed_b_faults(records_b)),
             (SOURCE_RATES, null_tokens_to_null(F.col("currency")), *rate_faults(rate_rows))]
    found = [df.select(F.lit(source).alias("source"), record_id.alias("record_id"), F.explode(faults).alias("fault"))
             .select("source", "record_id", "fault.*") for source, record_id, df, faults in parts]
    return found[0].unionByName(found[1]).unionByName(found[2])


def late_event_restatements(delivered_a: DataFrame) -> DataFrame:
    """Per event month: elements delivered in a later month, distinct ids, largest delay in days."""
    em = month_bucket(F.col("event_timestamp"))
    late = delivered_a.where(F.col("event_timestamp").isNotNull() & F.col("received_at").isNotNull()
                             & (month_bucket(F.col("received_at")) > em))
    delay = F.floor((F.unix_micros("received_at") - F.unix_micros("event_timestamp")) / F.lit(86_400_000_000))
    return late.groupBy(em.alias("report_month")).agg(
        F.count(F.lit(1)).alias("late_rows"), F.count_distinct("event_id").alias("late_ids"),
        F.max(delay).cast("long").alias("max_delay_days"))


def unique_key_check(events: DataFrame, rates: DataFrame) -> DataFrame:
    def failures(df, keys):
        return (df.groupBy(*keys).count().where(F.col("count") > 1)
                .agg(F.count(F.lit(1)).alias("failures")))
    e = failures(events, ["platform", "event_id"]).select(F.lit("bronze_events_key").alias("check_name"), "failures")
    r = failures(rates, ["date", "currency"]).select(F.lit("bronze_rates_key").alias("check_name"), "failures")
    return e.unionByName(r).withColumn("passed", F.col("failures") == 0)


def not_null_check(events: DataFrame) -> DataFrame:
    wide = events.groupBy("platform").agg(
        *[F.count_if(F.col(c).isNull()).alias(c) for c in REPORT_INPUT_COLUMNS])
    long = wide.unpivot(["platform"], REPORT_INPUT_COLUMNS, "column_name", "nulls")
    return long.withColumn("passed", F.col("nulls") == 0)


def accepted_values_check(events: DataFrame) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"),
                                         (F.col(c).isNull() | ~F.col(c).isin(*vals)).alias("bad"))
                                for c, vals in ACCEPTED_VALUES.items()]))
    stacked = events.select(pairs.alias("p")).select("p.*").where("bad")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def currency_relationship_check(events: DataFrame, rates: DataFrame) -> DataFrame:
    known = rates.where(F.col("currency").isNotNull()).select("currency").distinct()
    ev = events.where(F.col("currency").isNotNull() & (F.col("currency") != F.lit("EUR")))
    orphan = ev.join(bounded_broadcast(known), "currency", "left_anti")
    return orphan.groupBy("currency").agg(F.count(F.lit(1)).alias("events"))


def event_revision_history(landed_a: DataFrame, landed_b: DataFrame,
                           bronze_a: DataFrame, bronze_b: DataFrame) -> DataFrame:
    """Ids with more than one version (time, amount, status/type) per platform."""
    def history(df, platform, key, ts, amount, status, kept):
        g = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("event_id")).agg(
            F.count_distinct(F.struct(ts, amount, status)).alias("versions"),
            F.min(ts).alias("first_at"), F.max(ts).alias("last_at"),
            F.min_by(F.col(amount), F.when(F.col(ts).isNotNull(), F.struct(ts, amount))).alias("first_amount"))
        g = g.where(F.col("versions") > 1)
        k = kept.where(F.col("event_id").isNotNull()).select("event_id", F.col("amount").alias("kept_amount"))
        out = g.join(k, "event_id", "left")
        changed = ~month_bucket(F.col("first_at")).eqNullSafe(month_bucket(F.col("last_at")))
        return out.select(F.lit(platform).alias("platform"), "event_id", "versions", "first_at", "last_at",
                          "first_amount", "kept_amount", changed.alias("month_changed"))
    a = history(landed_a, PLATFORM_A, "event_id", "event_timestamp", "amount", "processing_status", bronze_a)
    b = history(landed_b, PLATFORM_B, "id", "ts", "price", "type", bronze_b)
    return a.unionByName(b)


def batch_delivery_profile(landed_b: DataFrame) -> DataFrame:
    """Per delivery batch: records, exact copies, re-sent rows and late rows."""
    copies = (landed_b.groupBy(*landed_b.columns).count()
              .groupBy("batch_id").agg(F.sum(F.col("count") - 1).alias("copies")))
    triple = ["id", "ts", "row_hash"]
    first_batch = (landed_b.where(F.col("id").isNotNull() & F.col("ts").isNotNull() & F.col("row_hash").isNotNull())
                   .groupBy(*triple).agg(F.min("batch_id").alias("_first_batch")))
    latest = landed_b.groupBy(F.col("batch_id").alias("_b")).agg(F.max("ts").alias("_batch_max_ts"))
    with_first = landed_b.join(first_batch, triple, "left")
    rows = (with_first.join(bounded_broadcast(latest), with_first["batch_id"].eqNullSafe(latest["_b"]), "left")
            .drop("_b"))
    resent = F.col("batch_id") > F.col("_first_batch")
    late = month_bucket(F.col("ts")) < month_bucket(F.col("_batch_max_ts"))
    per = rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.coalesce(resent, F.lit(False))).alias("resent"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("late"))
    copies = copies.withColumnRenamed("batch_id", "_b")
    out = per.join(copies, per["batch_id"].eqNullSafe(copies["_b"]), "left").drop("_b")
    return out.select("batch_id", "records", F.col("copies").cast("long").alias("copies"), "resent", "late")


def envelope_count_check(payloads: DataFrame) -> DataFrame:
    """Envelopes whose ``count`` is missing, not an integer, or differs from the element count."""
    doc = F.parse_json("body")
    parsed = payloads.select("payload_id", F.col("received_at").cast("timestamp").alias("received_at"),
                             doc.alias("doc"))
    count_v = F.variant_get("doc", "$.count", "variant")
    kind = F.schema_of_variant(count_v)
    declared = F.when(kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$"),
                      F.try_variant_get("doc", "$.count", "bigint"))
    actual = F.coalesce(F.size(F.try_variant_get("doc", "$.events", "array<variant>")), F.lit(0))
    out = parsed.select("payload_id", "received_at", declared.alias("declared"),
                        F.greatest(actual, F.lit(0)).cast("long").alias("actual"))
    return out.where(F.col("declared").isNull() | (F.col("declared") != F.col("actual")))


def schema_drift(elements: DataFrame, declared: list[str], numeric: tuple[str, ...]) -> DataFrame:
    """Per (key, issue): affected elements and payloads of platform A.

    ``elements``: one VARIANT row per element (see ``feed_a.element_variants``).
    Issues: ``missing`` declared key absent; ``unexpected`` key not declared;
    ``not_text`` declared text key whose value is not a JSON string;
    ``not_number`` amount key whose value is neither a number nor a string.
    """
    from subledger.sources.feed_a import missing_keys, present_keys
    present = present_keys(elements)
    is_declared = F.col("key_name").isin(*declared)
    is_number = (F.col("kind").isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
                 | F.col("kind").startswith("DECIMAL"))
    issue = (F.when(~is_declared, F.lit("unexpected"))
             .when(F.col("key_name").isin(*numeric),
                   F.when(~(is_number | (F.col("kind") == F.lit("STRING"))), F.lit("not_number")))
             .when(F.col("kind") != F.lit("STRING"), F.lit("not_text")))
    flagged = present.withColumn("issue", issue).where(F.col("issue").isNotNull())
    missing = missing_keys(elements, declared).withColumn("issue", F.lit("missing"))
    cols = ["payload_id", "element_pos", "key_name", "issue"]
    allrows = flagged.select(*cols).unionByName(missing.select(*cols))
    return allrows.groupBy("key_name", "issue").agg(
        F.count(F.lit(1)).alias("elements"), F.count_distinct("payload_id").alias("payloads"))


# ---- the same jobs restated in DuckDB SQL, for the tests --------------------

FX_COVERAGE_GAPS_SQL = with_layers("""
SELECT currency, date_trunc('month', event_timestamp) AS report_month, count(*) AS events,
       count(DISTINCT platform) AS platforms
FROM bronze_events e
WHERE currency IS NOT NULL AND currency <> 'EUR' AND event_timestamp IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM bronze_rates r WHERE r.currency = e.currency AND r.rate_to_eur IS NOT NULL
                  AND date_trunc('month', r.date) = date_trunc('month', e.event_timestamp))
GROUP BY 1, 2""")

RATE_CONFLICTS_SQL = with_layers("""
SELECT currency, rate_month, count(DISTINCT date) AS n_dates, count(DISTINCT rate_to_eur) AS n_rates,
       count(*) AS n_rows
FROM r GROUP BY currency, rate_month
HAVING count(DISTINCT date) > 1
    OR (SELECT max(k) FROM per_date p WHERE p.currency = r.currency AND p.rate_month = r.rate_month) > 1""",
    """r AS (SELECT upper(currency) AS currency, date, rate_to_eur, date_trunc('month', date) AS rate_month
           FROM landed_rates WHERE date IS NOT NULL AND currency IS NOT NULL),
per_date AS (SELECT currency, rate_month, count(DISTINCT rate_to_eur) AS k FROM r GROUP BY currency, rate_month, date)""")

EXCLUDED_EVENT_SHARE_SQL = with_layers("""
SELECT report_month, count(*) AS events, count(*) FILTER (WHERE excluded) AS excluded,
       (count(*) FILTER (WHERE excluded))::DOUBLE / count(*) AS excluded_share,
       sum(amount) FILTER (WHERE excluded) AS excluded_amount
FROM ev GROUP BY report_month""", """ev AS (
  SELECT e.*, date_trunc('month', event_timestamp) AS report_month,
         (currency IS NULL OR (currency <> 'EUR' AND NOT EXISTS (
            SELECT 1 FROM bronze_rates r WHERE r.currency = e.currency AND r.rate_to_eur IS NOT NULL
              AND date_trunc('month', r.date) = date_trunc('month', e.event_timestamp)))) AS excluded
  FROM bronze_events e WHERE event_timestamp IS NOT NULL)""")

DATA_FRESHNESS_SQL = with_layers("""
SELECT platform, max(event_timestamp) AS latest_event, count(*) AS events,
       CASE WHEN platform = 'apfel' THEN (SELECT max(received_at) FROM feed_a_payloads) END AS latest_received_at,
       CASE WHEN platform = 'fenster' THEN (SELECT max(batch_id) FROM feed_b_records WHERE batch_id <> '') END
         AS latest_batch
FROM bronze_events GROUP BY platform""")

UNIQUE_KEY_CHECK_SQL = with_layers("""
SELECT 'bronze_events_key' AS check_name, count(*) AS failures, count(*) = 0 AS passed
FROM (SELECT 1 FROM bronze_events GROUP BY platform, event_id HAVING count(*) > 1)
UNION ALL
SELECT 'bronze_rates_key', count(*), count(*) = 0
FROM (SELECT 1 FROM bronze_rates GROUP BY date, currency HAVING count(*) > 1)""")

NOT_NULL_CHECK_SQL = with_layers("\nUNION ALL\n".join(
    f"SELECT platform, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {c} IS NULL) = 0 AS passed FROM bronze_events GROUP BY platform"
    for c in REPORT_INPUT_COLUMNS))

ACCEPTED_VALUES_CHECK_SQL = with_layers("\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS rows FROM bronze_events "
    f"WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for c, vals in ACCEPTED_VALUES.items()))

CURRENCY_RELATIONSHIP_CHECK_SQL = with_layers("""
SELECT currency, count(*) AS events FROM bronze_events
WHERE currency IS NOT NULL AND currency <> 'EUR'
  AND currency NOT IN (SELECT currency FROM bronze_rates WHERE currency IS NOT NULL)
GROUP BY currency""")

LATE_EVENT_RESTATEMENTS_SQL = with_layers("""
SELECT date_trunc('month', event_timestamp) AS report_month, count(*) AS late_rows,
       count(DISTINCT event_id) AS late_ids,
       CAST(max(floor((epoch_us(received_at) - epoch_us(event_timestamp)) / 86400000000)) AS BIGINT)
         AS max_delay_days
FROM landed_a_delivered
WHERE event_timestamp IS NOT NULL AND received_at IS NOT NULL
  AND date_trunc('month', received_at) > date_trunc('month', event_timestamp)
GROUP BY 1""")

TIMEZONE_MONTH_SHIFT_SQL = with_layers(f"""
SELECT tz, count(*) AS rows,
       count(*) FILTER (WHERE date_trunc('month', u) <> date_trunc('month', l)) AS shifted,
       count(*) FILTER (WHERE date_trunc('month', u) < date_trunc('month', l)) AS to_earlier
FROM (SELECT tz, strptime(ts, '%Y-%m-%d %H:%M:%S') AS l,
             timezone('UTC', timezone({ZONE_CASE_SQL}, strptime(ts, '%Y-%m-%d %H:%M:%S'))) AS u
      FROM b_text WHERE ts IS NOT NULL)
GROUP BY tz""")

BATCH_DELIVERY_PROFILE_SQL = with_layers(f"""
SELECT b.batch_id, count(*) AS records,
       (SELECT CAST(coalesce(sum(c - 1), 0) AS BIGINT) FROM (
          SELECT count(*) AS c FROM landed_b x WHERE x.batch_id IS NOT DISTINCT FROM b.batch_id
          GROUP BY {", ".join(FEED_B_COLUMNS)})) AS copies,
       count(*) FILTER (WHERE b.id IS NOT NULL AND b.ts IS NOT NULL AND b.row_hash IS NOT NULL AND EXISTS (
          SELECT 1 FROM landed_b y WHERE y.id = b.id AND y.ts = b.ts AND y.row_hash = b.row_hash
            AND y.batch_id < b.batch_id)) AS resent,
       count(*) FILTER (WHERE date_trunc('month', b.ts) < (
          SELECT date_trunc('month', max(z.ts)) FROM landed_b z
          WHERE z.batch_id IS NOT DISTINCT FROM b.batch_id)) AS late
FROM landed_b b GROUP BY b.batch_id""")

ENVELOPE_COUNT_CHECK_SQL = """
SELECT payload_id, received_at,
       CASE WHEN json_type(body, '$.count') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(body, '$.count') AS BIGINT) END AS declared,
       CAST(coalesce(json_array_length(body, '$.events'), 0) AS BIGINT) AS actual
FROM feed_a_payloads
WHERE declared IS NULL OR declared <> actual"""

FEED_A_SCHEMA_DRIFT_SQL = f"""
WITH el AS (
  SELECT payload_id, unnest(CAST(json_extract(body, '$.events') AS JSON[])) AS e FROM feed_a_payloads
),
declared AS (SELECT unnest([{", ".join(repr(k) for k in FEED_A_KEYS)}]) AS k),
missing AS (
  SELECT d.k, el.payload_id, 'missing' AS issue FROM el, declared d WHERE NOT list_contains(json_keys(el.e), d.k)
),
present AS (
  SELECT payload_id, k, json_type(json_extract(e, '$."' || k || '"')) AS kind
  FROM (SELECT payload_id, e, unnest(json_keys(e)) AS k FROM el)
),
flagged AS (
  SELECT k, payload_id,
         CASE WHEN k NOT IN (SELECT k FROM declared) THEN 'unexpected'
              WHEN k IN ('amount', 'tax_amount') THEN
                CASE WHEN kind NOT IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'VARCHAR') THEN 'not_number' END
              WHEN kind <> 'VARCHAR' THEN 'not_text' END AS issue
  FROM present
)
SELECT k AS key_name, issue, count(*) AS elements, count(DISTINCT payload_id) AS payloads
FROM (SELECT * FROM missing UNION ALL SELECT * FROM flagged WHERE issue IS NOT NULL)
GROUP BY 1, 2"""
