"""Counts of every layer, revised events and rejected values over small invented deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from subledger.plans import jobs
from subledger.schemas import FEED_B_TEXT, PAYLOADS, RATES_TEXT
from tests import fixtures as X


def write_tables(spark, folder, a, b, rates) -> str:
    spark.createDataFrame(X.payload_rows(a), PAYLOADS).write.parquet(f"{folder}/feed_a_payloads.parquet")
    spark.createDataFrame(X.record_rows(b), FEED_B_TEXT).write.parquet(f"{folder}/feed_b_records.parquet")
    spark.createDataFrame(rates, RATES_TEXT).write.parquet(f"{folder}/fx_rate_rows.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    return write_tables(spark, tmp_path_factory.mktemp("tables"), X.EXAMPLE_A, X.EXAMPLE_B, X.EXAMPLE_RATES)


def test_raw_tables_keep_or_replace_what_was_loaded(spark, tables):
    assert dict(map(tuple, jobs.land_all_sources(spark, tables).collect())) == {
        "apfel_subscriptions": 12, "fenster_subscriptions": 7, "exchange_rates": 3}
    sizes = {"raw_apfel_subscriptions": 12, "raw_fenster_subscriptions": 7, "raw_exchange_rates": 3}
    assert dict(map(tuple, jobs.load_raw_refresh(spark, tables).collect())) == sizes
    assert dict(map(tuple, jobs.load_raw_append(spark, tables).collect())) == {name: 2 * n for name, n in sizes.items()}


def test_row_counts_of_every_layer(spark, tables):
    assert {(r.layer, r.table_name): r.rows for r in jobs.row_counts_per_layer(spark, tables).collect()} == {
        ("landing", "apfel_subscriptions"): 12, ("landing", "fenster_subscriptions"): 7, ("landing", "exchange_rates"): 3,
        ("raw", "raw_apfel_subscriptions"): 12, ("raw", "raw_fenster_subscriptions"): 7, ("raw", "raw_exchange_rates"): 3,
        ("bronze", "bronze_apfel_subscriptions"): 8, ("bronze", "bronze_fenster_subscriptions"): 6,
        ("bronze", "bronze_exchange_rates"): 2, ("bronze", "bronze_subscriptions"): 14, ("gold", "gold_cfo_report"): len(X.EXAMPLE_REPORT)}


def test_revised_events_with_first_and_kept_amount(spark, tables):
    day = lambda m, d: dt.datetime(2025, m, d, 10)
    # Exact copies are no versions; a4's later version failed, so the first one is kept.
    assert sorted(tuple(r) for r in jobs.event_revision_history(spark, tables).collect()) == [
        ("apfel", "a4", 2, day(2, 13), day(3, 13), 5.0, 5.0, True), ("apfel", "a7", 2, day(2, 20), day(3, 2), 4.0, 6.0, True)]


def test_every_rejected_value_is_listed(spark, tmp_path):
    time, a, b = "2025-02-10 10:00:00", list(X.EXAMPLE_A[0]), list(X.EXAMPLE_B[0])
    a[:2], bad_b = ["x", "soon"], [["p", time, "", *b[3:]], ["q", "2025-03-09 02:30:00", "EST", *b[3:]], ["r", time, "GMT", *b[3:-1], "1\n"]]
    tables = write_tables(spark, tmp_path, [X.EXAMPLE_A[0], a], [X.EXAMPLE_B[0], *bad_b, bad_b[0]], [("2025-02-30", "USD", "1"), ("2025-02-01", "GBP", "a")])
    found = sorted((tuple(r) for r in jobs.ingest_validation_failures(spark, tables).collect()), key=str)
    assert found == [
        ("apfel_subscriptions", "x", "event_timestamp", "soon"), ("exchange_rates", "GBP", "rate_to_eur", "a"),
        ("exchange_rates", "USD", "date", "2025-02-30"), ("fenster_subscriptions", "p", "tz", None), ("fenster_subscriptions", "p", "tz", None),
        ("fenster_subscriptions", "q", "ts", "2025-03-09 02:30:00"), ("fenster_subscriptions", "r", "price", "1\n")]
