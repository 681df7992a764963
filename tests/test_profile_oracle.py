"""Profiling, quality and star-schema jobs against their DuckDB restatements."""

from __future__ import annotations

import pytest

from subledger.plans import dims as D
from subledger.plans import jobs
from subledger.plans import profiling as P
from subledger.plans import quality as Q
from tests.conftest import assert_matches_sql

CASES = [
    ("repeated_event_ids", jobs.repeated_event_ids, P.REPEATED_EVENT_IDS_SQL),
    ("repeated_session_ids", jobs.repeated_session_ids, P.REPEATED_SESSION_IDS_SQL),
    ("repeated_customers", jobs.repeated_customers, P.REPEATED_CUSTOMERS_SQL),
    ("rows_with_repeated_event_id", jobs.rows_with_repeated_event_id, P.ROWS_WITH_REPEATED_EVENT_ID_SQL),
    ("duplicate_row_count", jobs.duplicate_row_count, P.DUPLICATE_ROW_COUNT_SQL),
    ("distinct_rows", jobs.distinct_rows, P.DISTINCT_ROWS_SQL),
    ("column_cardinality", jobs.column_cardinality, P.COLUMN_CARDINALITY_SQL),
    ("column_completeness", jobs.column_completeness, P.COLUMN_COMPLETENESS_SQL),
    ("value_domain", jobs.value_domain, P.VALUE_DOMAIN_SQL),
    ("column_summary", jobs.column_summary, P.COLUMN_SUMMARY_SQL),
    ("rows_with_value", jobs.rows_with_value, P.ROWS_WITH_VALUE_SQL),
    ("heavy_hitter_customers", jobs.heavy_hitter_customers, P.HEAVY_HITTER_CUSTOMERS_SQL),
    ("feed_profile", jobs.feed_profile, P.FEED_PROFILE_SQL),
    ("fx_coverage_gaps", jobs.fx_coverage_gaps, Q.FX_COVERAGE_GAPS_SQL),
    ("rate_conflicts", jobs.rate_conflicts, Q.RATE_CONFLICTS_SQL),
    ("excluded_event_share", jobs.excluded_event_share, Q.EXCLUDED_EVENT_SHARE_SQL),
    ("data_freshness", jobs.data_freshness, Q.DATA_FRESHNESS_SQL),
    ("unique_key_check", jobs.unique_key_check, Q.UNIQUE_KEY_CHECK_SQL),
    ("not_null_check", jobs.not_null_check, Q.NOT_NULL_CHECK_SQL),
    ("accepted_values_check", jobs.accepted_values_check, Q.ACCEPTED_VALUES_CHECK_SQL),
    ("currency_relationship_check", jobs.currency_relationship_check, Q.CURRENCY_RELATIONSHIP_CHECK_SQL),
    ("late_event_restatements", jobs.late_event_restatements, Q.LATE_EVENT_RESTATEMENTS_SQL),
    ("timezone_month_shift", jobs.timezone_month_shift, Q.TIMEZONE_MONTH_SHIFT_SQL),
    ("batch_delivery_profile", jobs.batch_delivery_profile, Q.BATCH_DELIVERY_PROFILE_SQL),
    ("envelope_count_check", jobs.envelope_count_check, Q.ENVELOPE_COUNT_CHECK_SQL),
    ("feed_a_schema_drift", jobs.feed_a_schema_drift, Q.FEED_A_SCHEMA_DRIFT_SQL),
    ("fact_exchange_rates", jobs.fact_exchange_rates, D.FACT_EXCHANGE_RATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_restatement(spark, small, name, job, sql):
    assert_matches_sql(job(spark, small), sql, small, name)


def _within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_cardinality_within_bounds(spark, small):
    exact = {(r.source, r.column_name): r.n_distinct for r in jobs.column_cardinality(spark, small).collect()}
    approx = {(r.source, r.column_name): r.n_distinct for r in jobs.approx_column_cardinality(spark, small).collect()}
    assert set(exact) == set(approx)
    assert all(_within(approx[k], exact[k]) for k in exact)


def test_approx_distinct_customers_within_bounds(spark, small):
    from tests.conftest import duck_rows
    from subledger.plans.oracle import with_layers
    sql = with_layers("""SELECT date_trunc('month', event_timestamp), platform, count(DISTINCT customer_uuid), count(*)
                         FROM bronze_events WHERE event_timestamp IS NOT NULL GROUP BY 1, 2""")
    exact = {(r[0], r[1]): (r[2], r[3]) for r in duck_rows(sql, small)}
    got = {(r.report_month, r.platform): (r.customers, r.events)
           for r in jobs.approx_distinct_customers(spark, small).collect()}
    assert set(got) == set(exact)
    assert all(_within(got[k][0], exact[k][0]) and got[k][1] == exact[k][1] for k in exact)


def test_approx_quantiles_rank_error(spark, small):
    from tests.conftest import duck_rows
    from subledger.plans.oracle import with_layers
    sql = with_layers("""SELECT platform, currency, list(amount ORDER BY amount) FROM bronze_events
                         WHERE amount IS NOT NULL AND currency IS NOT NULL GROUP BY 1, 2""")
    values = {(r[0], r[1]): r[2] for r in duck_rows(sql, small)}
    import math
    for r in jobs.approx_amount_quantiles(spark, small).collect():
        vals = values[(r.platform, r.currency)]
        n = len(vals)
        assert r.events == n
        for p, q in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n


DIMS = [
    ("dim_customer", jobs.dim_customer, D.DIM_CUSTOMER_SQL, "customer_key"),
    ("dim_plan", jobs.dim_plan, D.DIM_PLAN_SQL, "plan_key"),
    ("dim_country", jobs.dim_country, D.DIM_COUNTRY_SQL, "country_key"),
    ("dim_currency", jobs.dim_currency, D.DIM_CURRENCY_SQL, "currency_key"),
]


@pytest.mark.parametrize("name,job,sql,key", DIMS, ids=[d[0] for d in DIMS])
def test_dimension_rows_and_unique_keys(spark, small, name, job, sql, key):
    df = job(spark, small)
    keys = [r[0] for r in df.select(key).collect()]
    assert len(keys) == len(set(keys))
    assert_matches_sql(df.drop(key), sql, small, name)
