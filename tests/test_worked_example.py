"""The worked example end to end, from tables and from delivered files."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F
from subledger.plans.lakehouse import BRONZE_A, BRONZE_B, BRONZE_EVENTS, BRONZE_RATES, Lakehouse
from subledger.schemas import FEED_B_TEXT, PAYLOADS, RATES_TEXT
from subledger.sources import  files, rates
from tests import fixtures as X
from tests.conftest import assert_same_rows


def _expected_report():
    return [(dt.datetime.fromisoformat(r[0]), *r[1:]) for r in X.EXAMPLE_REPORT]


@pytest.fixture(scope="module")
def deliveries(spark):
    payloads = spark.createDataFrame(X.payload_rows(X.EXAMPLE_A), PAYLOADS)
    records = spark.createDataFrame(X.record_rows(X.EXAMPLE_B), FEED_B_TEXT)
    rate_rows = spark.createDataFrame(X.EXAMPLE_RATES, RATES_TEXT)
    return payloads, records, rate_rows


def test_pipeline_run_publishes_view_and_is_idempotent(spark, deliveries, tmp_path):
    lh = Lakehouse(spark, str(tmp_path / "lake"))
    first = lh.run(*deliveries, mode="append")
    assert_same_rows([tuple(x) for x in first.collect()], _expected_report(), "first run")
    again = lh.run(*deliveries, mode="append")
    assert_same_rows([tuple(x) for x in again.collect()], _expected_report(), "second run")
    sizes = {r.table_name: r.rows for r in lh.raw_sizes().collect()}
    assert sizes == {"raw_apfel_subscriptions": 24, "raw_fenster_subscriptions": 14, "raw_exchange_rates": 6}
    assert lh.bronze(BRONZE_A).count() == 8 and lh.bronze(BRONZE_B).count() == 6
    assert lh.bronze(BRONZE_RATES).count() == 2 and lh.bronze(BRONZE_EVENTS).count() == 14
    lh.run(*deliveries, mode="refresh")
    assert {r.rows for r in lh.raw_sizes().collect()} == {12, 7, 3}


def test_view_follows_bronze_rebuild(spark, deliveries, tmp_path):
    payloads, records, rate_rows = deliveries
    lh = Lakehouse(spark, str(tmp_path / "lake"))
    lh.run(payloads, records, rate_rows)
    view = spark.table("gold_cfo_report")
    assert view.count() == 8
    lh.land_all(payloads.limit(0), records, rate_rows)
    lh.load_raw("refresh")
    lh.rebuild_bronze()
    assert spark.table("gold_cfo_report").where(F.col("platform") == "apfel").count() == 0


def test_report_from_files(spark, tmp_path):
    a_dir, b_dir, r_dir = (tmp_path / "a", tmp_path / "b", tmp_path / "r")
    for d in (a_dir, b_dir, r_dir):
        d.mkdir()
    for pid, _, body in X.payload_rows(X.EXAMPLE_A):
        (a_dir / f"payload-{pid}.json").write_text(body, encoding="utf-8")
    cols = list(reversed(X.B_COLUMNS))   # header order differs from the declared order
    with open(b_dir / "records.csv", "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        full = X.record_rows(X.EXAMPLE_B)
        header = cols + [c for c in FEED_B_TEXT.names if c not in cols]
        w.writerow(header)
        for row in full:
            d = dict(zip(FEED_B_TEXT.names, row))
            w.writerow([d[c] for c in header])
    with open(r_dir / "rates.csv", "w", newline="", encoding="utf-8") as fh:
        w = csv.writer(fh)
        w.writerow(["date", "currency", "rate_to_eur"])
        w.writerows(X.EXAMPLE_RATES)
    payloads = files.read_envelope_files(spark, str(a_dir))
    records = files.read_feed_b_files(spark, str(b_dir))
    rate_rows = files.read_rate_files(spark, str(r_dir))
    lh = Lakehouse(spark, str(tmp_path / "lake"))
    report = lh.run(payloads, records, rate_rows)
    assert_same_rows([tuple(x) for x in report.collect()], _expected_report(), "files report")
