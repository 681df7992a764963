"""Retention, exchange-rate effects, releases, the audit trail and odd prices."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from subledger.functions.canonical import round_money
from subledger.plans import audit_trail, jobs, prices, releases, retention
from subledger.schemas import FEED_A_KEYS, REPORT_COLUMNS
from tests.conftest import assert_matches_sql, assert_same_rows

START, RENEW = "SUBSCRIPTION_STARTED", "SUBSCRIPTION_RENEWED"
CASES = [
    ("fx_effect_on_mrr", jobs.fx_effect_on_mrr, retention.FX_EFFECT_ON_MRR_SQL),
    ("net_revenue_retention", jobs.net_revenue_retention, retention.NET_REVENUE_RETENTION_SQL),
    ("release_failure_check", jobs.release_failure_check, releases.RELEASE_FAILURE_CHECK_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_restatement(spark, small, name, job, sql):
    assert_matches_sql(job(spark, small), sql, small, name)


EVENTS = ("event_id string, event_timestamp timestamp, event_type string, customer_uuid string, currency string, amount double, "
          "renewal_period string, platform string, subscription_type string, country_code string, discount_code string")


def events(spark, rows):
    """Invented events from (id, time, type, customer, currency, amount, period)."""
    return spark.createDataFrame([(*r, "apfel", "premium", "DE", None) for r in rows], EVENTS)


def rates(spark, rows):
    return spark.createDataFrame(rows, "date timestamp, currency string, rate_to_eur double")


def test_rate_changes_and_own_changes_are_told_apart(spark):
    jan, feb = dt.datetime(2025, 1, 15), dt.datetime(2025, 2, 14)
    rows = events(spark, [
        ("a", jan, START, "upgraded", "USD", 10.0, "monthly"), ("b", feb, RENEW, "upgraded", "USD", 20.0, "monthly"),
        ("c", jan, START, "euro", "EUR", 10.0, "monthly"), ("d", feb, RENEW, "euro", "EUR", 12.0, "monthly"),
        ("e", jan, START, "moved", "USD", 10.0, "monthly"), ("f", feb, RENEW, "moved", "EUR", 10.0, "monthly"),
        ("g", jan, START, "yearly", "USD", 120.0, "yearly"), ("h", jan, START, "left", "USD", 10.0, "monthly"),
        ("i", jan, START, "no amount", "USD", None, "monthly"), ("j", feb, RENEW, "no amount", "USD", 5.0, "monthly")])
    got = retention.fx_effect_on_mrr(rows, rates(spark, [(jan, "USD", 0.5), (feb, "USD", 0.75)]))
    # upgraded 5 -> 15 (20 * 0.25 from the rate), euro +2, moved 5 -> 10, the yearly interval is the same at both ends.
    assert_same_rows([tuple(r) for r in got.collect()], [(dt.datetime(2025, 2, 1), "apfel", 4, 17.0, 5.0, 12.0)])


def test_retention_keeps_those_who_left_and_caps_upgrades(spark):
    then, now = dt.datetime(2024, 1, 15), dt.datetime(2025, 1, 15)
    rows = events(spark, [
        ("a", then, START, "up", "USD", 10.0, "monthly"), ("b", now, RENEW, "up", "USD", 30.0, "monthly"),
        ("c", then, START, "left", "EUR", 5.0, "monthly"),
        ("d", then, START, "unknown now", "EUR", 5.0, "monthly"), ("e", now, RENEW, "unknown now", "EUR", None, "monthly"),
        ("f", then, START, "no rate", "GBP", 5.0, "monthly"), ("g", now, START, "new", "EUR", 5.0, "monthly")])
    got = retention.net_revenue_retention(rows, rates(spark, [(then, "USD", 0.9), (now, "USD", 0.5), (now, "GBP", None)]))
    assert_same_rows([tuple(r) for r in got.collect()], [(dt.datetime(2025, 1, 1), "apfel", 2, 10.0, 15.0, 1.5, 0.5)])


def test_comparisons_of_no_events_are_empty(spark):
    none = events(spark, [])
    for job in (retention.fx_effect_on_mrr, retention.net_revenue_retention):
        assert job(none, rates(spark, [])).collect() == []
    assert prices.suspicious_payments(none).collect() == []


def test_releases_are_ordered_by_their_numbers(spark):
    day = dt.datetime(2025, 1, 1)
    made = [("4.9.3", 4, 1), ("4.10.0", 4, 3), ("4.09.3", 2, 0), ("4.10", 1, 1), ("beta", 1, 0), ("4.10.0\n", 1, 0)]
    rows = [(f"{v}-{i}", day, v, "FAILED" if i < failed else "completed") for v, n, failed in made for i in range(n)]
    rows += rows[:3] + [("x", day, None, "failed"), ("y", day, "4.9.3", "pending"), (None, None, "4.9.3", None)]
    landed = spark.createDataFrame(rows, "event_id string, event_timestamp timestamp, app_version string, processing_status string")
    got = {r.app_version: r for r in releases.release_failure_check(landed).collect()}
    assert {v: (r.attempts, r.failed, r.previous_version) for v, r in got.items()} == {
        "4.09.3": (2, 0, None), "4.9.3": (4, 1, "4.09.3"), "4.10.0": (4, 3, "4.9.3"), "4.10": (1, 1, None), "beta": (1, 0, None),
        "4.10.0\n": (1, 0, None)}
    assert got["4.10.0"].z_score == pytest.approx(0.5 / (0.5 * 0.5 * 0.5) ** 0.5)
    assert got["4.09.3"].z_score is None


def test_audit_trail_adds_up_to_the_report(spark, small):
    trail = jobs.report_audit_trail(spark, small)
    keys = REPORT_COLUMNS[:4]
    summed = trail.groupBy(*keys).agg(round_money(F.sum("mrr_term_eur")).alias("mrr_eur"))
    assert_same_rows([tuple(r) for r in summed.collect()],
                     [tuple(r) for r in jobs.monthly_report(spark, small).select(*keys, "mrr_eur").collect()])
    assert trail.where("delivery is null").isEmpty()


def test_audit_trail_needs_no_bronze_build(spark, small, monkeypatch):
    monkeypatch.setattr(jobs, "_STAGED", {})
    jobs.report_audit_trail(spark, small)
    assert [staging.lh.has_bronze() for staging in jobs._STAGED.values()] == [False]


def test_audit_trail_names_the_first_envelope_of_the_kept_version(spark):
    early, late = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 2)
    made = [(7, late, "e", 10, "completed", 1.0), (9, early, "e", 10, "completed", 1.0), (8, early, "e", 10, "completed", 1.0),
            (1, early, "e", 9, "completed", 2.0), (2, early, "e", 11, "failed", 3.0), (3, late, None, 10, "completed", 4.0)]
    rows = [(p, at, *({"event_id": e, "event_timestamp": dt.datetime(2025, 2, day), "event_type": START, "processing_status": s,
                       "amount": a, "currency": "EUR"}.get(k) for k in FEED_A_KEYS)) for p, at, e, day, s, a in made]
    types = {"event_timestamp": "timestamp", "customer_created_at": "timestamp", "amount": "double", "tax_amount": "double"}
    delivered = spark.createDataFrame(rows, "payload_id long, received_at timestamp, " + ", ".join(
        f"{k} {types.get(k, 'string')}" for k in FEED_A_KEYS))
    traced = audit_trail.traced_feed_a(delivered)
    assert {r.event_id: (r.amount, r.delivery) for r in traced.collect()} == {"e": (1.0, "8"), None: (4.0, "3")}


def test_rare_prices_are_found_and_explained(spark):
    day = dt.datetime(2025, 1, 1)
    made = [(10.0, "monthly", "EUR", 300), (8.0, "monthly", "EUR", 60), (100.0, "yearly", "EUR", 300), (100.0, "monthly", "EUR", 2),
            (10.0, "monthly", "CHF", 3), (7.77, "monthly", "CHF", 1), (-10.0, "monthly", "EUR", 1), (None, "monthly", "EUR", 1)]
    rows = [(f"{a}{period}{currency}{i}", day, RENEW, "c", currency, a, period) for a, period, currency, n in made for i in range(n)]
    got = prices.suspicious_payments(events(spark, rows)).select("amount", "currency", "usual_amount", "compared_with", "fits_plan", "monthly_error")
    # Four payments in CHF are too few to compare with, so those of the plan in any currency count.
    assert_same_rows([tuple(r) for r in got.collect()],
                     [(100.0, "EUR", 10.0, 362, "premium yearly", 90.0)] * 2 + [(7.77, "CHF", 10.0, 366, None, -2.23)])
