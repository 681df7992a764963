"""Profiles of the landed sources: repeats, copies, cardinality, domains, statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.operators import profile as P
from subledger.operators.dedupe import surplus_copies
from subledger.operators.quantiles import column_summary
from subledger.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from subledger.plans.oracle import with_layers
from subledger.schemas import (
    FEED_A_FIELDS, FEED_A_KEYS, FEED_B_COLUMNS, FEED_B_FIELDS, PLATFORM_A, PLATFORM_B, RATE_FIELDS,
)

# Category columns that drive the report, per landed source.
DOMAIN_COLUMNS = {
    "apfel_subscriptions": ["subscription_type", "event_type", "processing_status", "renewal_period", "currency"],
    "fenster_subscriptions": ["plan", "type", "ccy", "tz"],
}
# Numeric and time columns summarised per landed source.
SUMMARY_COLUMNS = {
    "apfel_subscriptions": ["amount", "tax_amount", "event_timestamp", "customer_created_at"],
    "fenster_subscriptions": ["price", "tax", "ts", "signup_ts"],
    "exchange_rates": ["rate_to_eur", "date"],
}


def _per_source(frames: dict[str, DataFrame], fn) -> DataFrame:
    out = None
    for source, df in frames.items():
        part = fn(df, source).select(F.lit(source).alias("source"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def repeated_event_ids(landed_a: DataFrame, landed_b: DataFrame) -> DataFrame:
    """Ids delivered more than once: rows per id (A), rows with a row_hash per id (B)."""
    a = P.repeated_keys(landed_a, "event_id").select(F.lit(PLATFORM_A).alias("platform"), "event_id", "n")
    b = (P.repeated_keys(landed_b, "id", counted="row_hash", name="event_id")
         .select(F.lit(PLATFORM_B).alias("platform"), "event_id", "n"))
    return a.unionByName(b)


def repeated_session_ids(landed_a: DataFrame) -> DataFrame:
    return P.repeated_keys(landed_a, "session_id")


def repeated_customers(landed_a: DataFrame) -> DataFrame:
    return P.repeated_keys(landed_a, "customer_uuid", threshold=2)


def rows_with_repeated_event_id(landed_a: DataFrame) -> DataFrame:
    return P.rows_with_repeated_key(landed_a, "event_id")


def duplicate_row_count(frames: dict[str, DataFrame]) -> DataFrame:
    return _per_source(frames, lambda df, s: surplus_copies(df))


def distinct_rows(landed: DataFrame) -> DataFrame:
    return landed.distinct()


def column_cardinality(frames: dict[str, DataFrame], approximate: bool = False) -> DataFrame:
    return _per_source(frames, lambda df, s: P.column_cardinality(df, approximate))


def column_completeness(frames: dict[str, DataFrame]) -> DataFrame:
    return _per_source(frames, lambda df, s: P.column_completeness(df))


def value_domain(frames: dict[str, DataFrame]) -> DataFrame:
    return _per_source({s: frames[s] for s in DOMAIN_COLUMNS},
                       lambda df, s: P.value_domain(df, DOMAIN_COLUMNS[s]))


def summary(frames: dict[str, DataFrame]) -> DataFrame:
    return _per_source({s: frames[s] for s in SUMMARY_COLUMNS},
                       lambda df, s: column_summary(df, SUMMARY_COLUMNS[s]))


def feed_profile(elements_a: DataFrame, records_b: DataFrame) -> DataFrame:
    """Per platform and field, before typing: rows, missing, blank, distinct, longest.

    ``missing`` counts absent or NULL values, ``blank`` exact empty strings;
    ``n_distinct`` counts the other values; ``max_length`` is the longest
    present value (a blank counts as length 0) in code points.

    ``elements_a`` holds one row per platform A element with its 22 keys as
    delivered text; ``records_b`` the platform B records as text.
    """
    def stacked(df: DataFrame, platform: str, fields: list[str]) -> DataFrame:
        pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"))
                                    for f in fields]))
        return df.select(F.lit(platform).alias("platform"), pairs.alias("p")).select("platform", "p.*")

    values = stacked(elements_a, PLATFORM_A, FEED_A_KEYS).unionByName(stacked(records_b, PLATFORM_B, FEED_B_COLUMNS))
    filled = F.when(F.col("value") != F.lit(""), F.col("value"))
    return values.groupBy("platform", "field").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("value").isNull()).alias("missing"),
        F.count_if(F.col("value") == F.lit("")).alias("blank"),
        F.count_distinct(filled).alias("n_distinct"),
        F.max(F.char_length(F.col("value"))).cast("int").alias("max_length"),
    )


def approx_distinct_customers(events: DataFrame) -> DataFrame:
    month = F.date_trunc("month", F.col("event_timestamp")).alias("report_month")
    dated = events.where(F.col("event_timestamp").isNotNull()).select(month, "platform", "customer_uuid")
    return approx_distinct(dated, ["report_month", "platform"], "customer_uuid", "customers")


def approx_amount_quantiles(events: DataFrame) -> DataFrame:
    known = events.where(F.col("amount").isNotNull() & F.col("currency").isNotNull())
    probs = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9, "p99": 0.99}
    return approx_quantiles(known, ["platform", "currency"], "amount", probs)


def heavy_hitter_customers(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    known = events.where(F.col("customer_uuid").isNotNull())
    return heavy_hitters(known, "platform", "customer_uuid", min_share)


# ---- the same jobs restated in DuckDB SQL, for the tests --------------------

def _landed_union(select_for) -> str:
    parts = [select_for("apfel_subscriptions", "landed_a", FEED_A_FIELDS),
             select_for("fenster_subscriptions", "landed_b", FEED_B_FIELDS),
             select_for("exchange_rates", "landed_rates", RATE_FIELDS)]
    return "\nUNION ALL\n".join(parts)


REPEATED_EVENT_IDS_SQL = with_layers("""
SELECT 'apfel' AS platform, event_id, count(*) AS n FROM landed_a
WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
UNION ALL
SELECT 'fenster', id, count(row_hash) FROM landed_b
WHERE id IS NOT NULL GROUP BY id HAVING count(row_hash) > 1""")

REPEATED_SESSION_IDS_SQL = with_layers("""
SELECT session_id, count(*) AS n FROM landed_a WHERE session_id IS NOT NULL
GROUP BY session_id HAVING count(*) > 1""")

REPEATED_CUSTOMERS_SQL = with_layers("""
SELECT customer_uuid, count(*) AS n FROM landed_a WHERE customer_uuid IS NOT NULL
GROUP BY customer_uuid HAVING count(*) > 2""")

ROWS_WITH_REPEATED_EVENT_ID_SQL = with_layers("""
SELECT DISTINCT * FROM landed_a WHERE event_id IN (
  SELECT event_id FROM landed_a WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1)""")

DUPLICATE_ROW_COUNT_SQL = with_layers(_landed_union(lambda s, t, f: f"""
SELECT '{s}' AS source, CAST(coalesce(sum(c - 1), 0) AS BIGINT) AS duplicate_rows
FROM (SELECT count(*) AS c FROM {t} GROUP BY {", ".join(n for n, _ in f)})"""))

DISTINCT_ROWS_SQL = with_layers("SELECT DISTINCT * FROM landed_b")

COLUMN_CARDINALITY_SQL = with_layers(_landed_union(lambda s, t, f: "\nUNION ALL\n".join(
    f"SELECT '{s}' AS source, '{n}' AS column_name, count(DISTINCT {n}) AS n_distinct FROM {t}" for n, _ in f)))

COLUMN_COMPLETENESS_SQL = with_layers(_landed_union(lambda s, t, f: "\nUNION ALL\n".join(
    f"SELECT '{s}' AS source, '{n}' AS column_name, '{d.simpleString()}' AS data_type, "
    f"count({n}) AS non_null, count(*) AS rows FROM {t}" for n, d in f)))

VALUE_DOMAIN_SQL = with_layers("\nUNION ALL\n".join(
    f"SELECT '{s}' AS source, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS rows "
    f"FROM {'landed_a' if s == 'apfel_subscriptions' else 'landed_b'} GROUP BY {c}"
    for s, cols in DOMAIN_COLUMNS.items() for c in cols))


def _num(c: str, t: str) -> str:
    if c in ("event_timestamp", "customer_created_at", "ts", "signup_ts", "date"):
        return f"CAST(epoch_us({c}) AS DOUBLE) / 1e6"
    return f"CAST({c} AS DOUBLE)"


_TABLE_OF = {"apfel_subscriptions": "landed_a", "fenster_subscriptions": "landed_b", "exchange_rates": "landed_rates"}

COLUMN_SUMMARY_SQL = with_layers("\nUNION ALL\n".join(
    f"SELECT '{s}' AS source, '{c}' AS column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS stddev, "
    f"min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, "
    f"quantile_cont(v, 0.75) AS q75, max(v) AS max FROM (SELECT {_num(c, _TABLE_OF[s])} AS v FROM {_TABLE_OF[s]})"
    for s, cols in SUMMARY_COLUMNS.items() for c in cols))

ROWS_WITH_VALUE_SQL = with_layers("SELECT * FROM landed_a WHERE currency = 'GBP'")

HEAVY_HITTER_CUSTOMERS_SQL = with_layers("""
SELECT platform, customer_uuid, count(*) AS events,
       count(*) / (SELECT count(*) FROM bronze_events b
                   WHERE b.platform = e.platform AND b.customer_uuid IS NOT NULL) AS share
FROM bronze_events e WHERE customer_uuid IS NOT NULL
GROUP BY platform, customer_uuid
HAVING count(*) >= 0.01 * (SELECT count(*) FROM bronze_events b
                           WHERE b.platform = e.platform AND b.customer_uuid IS NOT NULL)""")


def _profile_sql(platform: str, table: str, field: str) -> str:
    v = f"CAST({field} AS VARCHAR)"
    return (f"SELECT '{platform}' AS platform, '{field}' AS field, count(*) AS rows, "
            f"count(*) FILTER (WHERE {v} IS NULL) AS missing, count(*) FILTER (WHERE {v} = '') AS blank, "
            f"count(DISTINCT {v}) FILTER (WHERE {v} <> '') AS n_distinct, "
            f"CAST(max(length({v})) AS INTEGER) AS max_length FROM {table}")


FEED_PROFILE_SQL = with_layers("\nUNION ALL\n".join(
    [_profile_sql(PLATFORM_A, "a_elements", k) for k in FEED_A_KEYS]
    + [_profile_sql(PLATFORM_B, "feed_b_records", c) for c in FEED_B_COLUMNS]))
