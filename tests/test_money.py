"""Tax, refunds, retention and running subscriptions over small invented events."""

from __future__ import annotations

import datetime as dt

import pytest

from subledger.plans import bronze, churn, jobs, lifecycle, money
from subledger.schemas import PAYLOADS
from subledger.sources import feed_a
from tests import fixtures as X
from tests.conftest import assert_same_rows

START, RENEW, CANCEL = "SUBSCRIPTION_STARTED", "SUBSCRIPTION_RENEWED", "SUBSCRIPTION_CANCELLED"
COLUMNS = ("event_id string, event_timestamp timestamp, event_type string, customer_uuid string, country_code string, "
           "subscription_type string, renewal_period string, currency string, amount double, tax_amount double, platform string")
JAN, FEB, MAR = (dt.datetime(2025, m, 1) for m in (1, 2, 3))


def events(spark, rows):
    """Events from (id, time, type, customer, country, period, currency, amount, tax, platform)."""
    return spark.createDataFrame([(*r[:5], "premium", *r[5:]) for r in rows], COLUMNS)


@pytest.fixture(scope="module")
def rates(spark):
    # February has two dated USD rates: the report pairs with both, a single conversion takes the higher one.
    return spark.createDataFrame([(JAN, "USD", 0.5), (FEB, "USD", 0.5), (dt.datetime(2025, 2, 9), "USD", 0.75)],
                                 "date timestamp, currency string, rate_to_eur double")


def test_tax_counts_an_event_once_and_leaves_cancellations_out(spark, rates):
    day = dt.datetime(2025, 2, 10)
    got = money.tax_report(events(spark, [
        ("a", day, START, "c", "DE", "monthly", "USD", 100.0, 20.0, "apfel"),
        ("b", day, None, "c", "DE", "yearly", "EUR", None, 1.0, "fenster"),
        ("c", day, CANCEL, "c", "DE", "monthly", "EUR", 10.0, 2.0, "apfel"),
        ("d", day, RENEW, "c", "DE", "monthly", None, 10.0, 2.0, "apfel"),
        ("e", day, RENEW, "c", "de", "monthly", "GBP", 10.0, 2.0, "apfel"),
        ("f", day, RENEW, "c", "FR", "monthly", "EUR", 10.0, None, "apfel"),
        ("g", None, RENEW, "c", None, "monthly", "EUR", -10.0, -2.0, "apfel")]), rates)
    assert_same_rows([tuple(r) for r in got.collect()], [
        (FEB, "DE", 2, 16.0, 75.0, 1), (FEB, "de", 0, None, None, 1), (None, None, 1, -2.0, -10.0, 0)])


def test_refunds_meet_the_payments_they_reverse(spark, rates):
    day = dt.datetime(2025, 2, 10)
    rows = events(spark, [
        ("p1", dt.datetime(2025, 1, 5), START, "c", "DE", "monthly", "USD", 10.0, None, "apfel"),
        ("p2", day, START, "c", "DE", "monthly", "GBP", 10.0, None, "apfel"),
        ("p3", day, START, "c", "DE", "monthly", "EUR", 10.0, None, "fenster"),
        ("r1", day, RENEW, "c", "DE", "monthly", "USD", -4.0, None, "apfel"),
        ("r2", day, RENEW, "c", "DE", "monthly", "USD", -8.0, None, "apfel"),
        ("r1", day, CANCEL, "c", "DE", "monthly", None, -1.0, None, "fenster"),
        ("", day, CANCEL, "c", "DE", "monthly", "EUR", -2.0, None, "apfel")])
    notices = spark.createDataFrame([("r1", "p1"), ("r1", "p1"), ("r1", "p2"), ("r2", "p3"), ("r2", None), ("", "p1")],
                                    "refund_event_id string, payment_event_id string")
    pairs = money.refunded_payments(rows, rates, notices)
    assert_same_rows([(r.platform, r.event_id, r.payment_event_id) for r in pairs.collect()],
                     [("apfel", "r1", "p1"), ("apfel", "r1", "p2"), ("apfel", "r2", None), ("apfel", "", None), ("fenster", "r1", None)])
    # The two February rates bring each USD refund into the report twice: -12 * 0.5 - 12 * 0.75.
    assert_same_rows([tuple(r) for r in money.refund_report(rows, rates, pairs).collect()], [
        (FEB, "apfel", "USD", 2, -12.0, -15.0, 1, 5.0), (FEB, "fenster", None, 1, -1.0, None, 0, None),
        (FEB, "apfel", "EUR", 1, -2.0, 0.0, 0, None)])


def test_retention_follows_lapsed_and_returning_customers(spark):
    def paid(name, month, customer):
        return (name, dt.datetime(2025, month, 15), START, customer, "DE", "monthly", "EUR", 1.0, None, "apfel")
    got = lifecycle.cohort_retention(events(spark, [
        paid("1", 1, "back"), paid("2", 3, "back"), paid("3", 1, "gone"), paid("4", 2, "late")]))
    assert_same_rows([tuple(r) for r in got.collect()], [
        (JAN, 0, 2, 2, 1.0), (JAN, 1, 2, 0, 0.0), (JAN, 2, 2, 1, 0.5), (FEB, 0, 1, 1, 1.0), (FEB, 1, 1, 0, 0.0)])
    assert lifecycle.cohort_retention(events(spark, [])).collect() == []


def test_only_running_subscriptions_are_scored(spark):
    def event(name, month, kind, customer, period="monthly"):
        return (name, dt.datetime(2025, month, 15), kind, customer, "DE", period, "EUR", 1.0, None, "apfel")
    rows = events(spark, [
        event("1", 1, START, "lapsed"), event("2", 1, START, "yearly", "yearly"), event("3", 3, RENEW, "new"),
        event("4", 1, START, "left"), event("5", 2, CANCEL, "left"),
        event("6", 2, RENEW, "odd", "yearly"), event("7", 3, None, "odd")])
    running = churn.running_subscriptions(churn.payment_examples(rows), rows)
    assert sorted(r.customer_uuid for r in running.collect()) == ["new", "yearly"]


def test_bronze_of_one_feed_needs_no_other_table(spark, tmp_path):
    spark.createDataFrame(X.payload_rows(X.EXAMPLE_A), PAYLOADS).write.parquet(f"{tmp_path}/feed_a_payloads.parquet")
    first, second = (jobs.bronze_feed_a(spark, str(tmp_path)) for _ in range(2))
    assert first.count() == second.count() == 8
    assert not set(first.inputFiles()) & set(second.inputFiles())       # rebuilt by each run


def test_last_earlier_rate_fills_a_gap(spark, rates):
    row = lambda name, month, kind, period, currency, amount: (name, dt.datetime(2025, month, 20), kind, "c", "DE", period, currency, amount, None, "apfel")
    got = money.missing_rate_fallback(events(spark, [
        row("a", 4, START, "monthly", "USD", 8.0), row("b", 4, RENEW, "yearly", "USD", 48.0), row("c", 4, CANCEL, "monthly", "USD", 9.0),
        row("d", 4, START, "monthly", "USD", None), row("e", 2, START, "monthly", "USD", 1.0), row("f", 1, START, "monthly", "GBP", 1.0),
        row("g", 4, START, "monthly", "EUR", 1.0), row("h", 4, START, "monthly", None, 1.0)]), rates)
    assert_same_rows([tuple(r) for r in got.collect()], [
        ("USD", dt.datetime(2025, 4, 1), 4, dt.datetime(2025, 2, 9), 0.75, 9.0), ("GBP", JAN, 1, None, None, None)])
    assert money.warn_without_earlier_rate(got) == ["GBP"]


def test_rate_later_in_the_gap_or_after_it_is_not_carried_back(spark):
    usd = spark.createDataFrame([(MAR, "USD", 0.5)], "date timestamp, currency string, rate_to_eur double")
    got = money.missing_rate_fallback(events(spark, [("a", dt.datetime(2025, 2, 3), START, "c", "DE", "monthly", "USD", 8.0, None, "apfel")]), usd)
    assert [tuple(r) for r in got.collect()] == [("USD", FEB, 1, None, None, None)]


def test_deferred_balance_ends_at_zero(spark, rates):
    row = lambda name, month, kind, period, amount, platform: (name, dt.datetime(2025, month, 20), kind, "c", "DE", period, "EUR", amount, None, platform)
    got = money.deferred_revenue(events(spark, [
        row("a", 1, START, "yearly", 100.0, "apfel"), row("b", 4, RENEW, "monthly", 7.0, "apfel"), row("c", 2, CANCEL, "yearly", 50.0, "apfel"),
        row("d", 3, RENEW, "yearly", -12.0, "fenster")]), rates).orderBy("platform", "report_month").collect()
    a, b = ([tuple(r)[2:] for r in got if r.platform == p] for p in ("apfel", "fenster"))
    assert a[:4] == [(100.0, 8.33, 91.67), (0.0, 8.33, 83.33), (0.0, 8.33, 75.0), (7.0, 15.33, 66.67)]
    assert len(a) == len(b) == 12 and a[-1][-1] == b[-1][-1] == 0
    assert b[0] == (-12.0, -1.0, -11.0) and got[-1].report_month == dt.datetime(2026, 2, 1)
    assert money.deferred_revenue(events(spark, []), rates).collect() == []


def test_events_with_a_completed_version_are_not_uncollected(spark):
    row = lambda name, day, kind, status, who, amount="10", currency="EUR": (name, f"2025-02-{day} 10:00:00", kind, "DE", "premium", "monthly", currency, amount, status, who)
    landed = feed_a.land_feed_a(spark.createDataFrame(X.payload_rows([
        row("1", 10, START, "Completed", "ann"), row("1", 12, START, "failed", "ann"),
        row("2", 10, START, "pending", "bob"), row("2", 11, "subscription_renewed", "FAILED", "bob", "5", "Euro"),
        row("3", 12, RENEW, "failed", "bob", ""), row("4", 13, RENEW, "failed", "zoe"), row("5", 20, START, "completed", "zoe"),
        row("6", 10, CANCEL, "failed", "zoe"), row("", 10, START, "failed", "zoe"), row("7", 10, START, "failed", "")],
        [*X.A_COLUMNS, "customer_uuid"]), PAYLOADS))
    got = money.uncollected_payments(landed, bronze.bronze_feed_a(landed))
    assert [tuple(r) for r in got.collect()] == [(FEB, "failed", "EUR", 4, 25.0, 2, 1)]


def test_customers_count_under_the_channel_of_their_first_start(spark, rates):
    row = lambda name, day, kind, who, channel, amount=10.0: (name, dt.datetime(2025, 1, day), kind, who, "monthly", "EUR", amount, "apfel", channel)
    got = money.acquisition_channels(spark.createDataFrame([
        row("b", 5, START, "ann", "late"), row("a", 5, START, "ann", "first"), row("c", 6, RENEW, "ann", "other", 1.0), row("d", 7, CANCEL, "ann", "x"),
        row("e", 5, START, "bob", None, None), row("f", 4, RENEW, "bob", "first"), row("g", 5, RENEW, "eve", "first"), row("h", 5, START, None, "first")],
        "event_id string, event_timestamp timestamp, event_type string, customer_uuid string, renewal_period string, currency string, amount double, "
        "platform string, channel string"), rates)
    assert_same_rows([tuple(r) for r in got.collect()], [("apfel", "first", 1, 1, 21.0), ("apfel", None, 1, 0, 10.0)])
