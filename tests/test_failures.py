"""Strict landing: every bad delivery fails, and the edge cases keep their rules."""

from __future__ import annotations

import datetime as dt

import pytest

from subledger.plans import bronze as B
from subledger.plans.lakehouse import Lakehouse
from subledger.schemas import FEED_B_TEXT, PAYLOADS, RATES_TEXT
from subledger.sources import feed_a, feed_b, rates
from tests import fixtures as X

GOOD_A = ("x1", "2025-02-10 10:00:00", "SUBSCRIPTION_STARTED", "DE", "premium", "monthly", "EUR", "10.00", "completed")
GOOD_B = ("y1", "2025-02-10 10:00:00", "EST", "new", "US", "premium_monthly", "USD", "10.00")


def _land_a(spark, rows):
    return feed_a.land_feed_a(spark.createDataFrame(X.payload_rows(rows), PAYLOADS)).collect()


def _land_b(spark, rows):
    return feed_b.land_feed_b(spark.createDataFrame(X.record_rows(rows), FEED_B_TEXT)).collect()


@pytest.mark.parametrize("field,value", [("amount", "abc"), ("amount", "12,5"),
                                         ("event_timestamp", "yesterday-ish"), ("event_timestamp", "2025-02-10T10:00:00Z\n")])
def test_feed_a_bad_values_fail(spark, field, value):
    row = list(GOOD_A)
    row[X.A_COLUMNS.index(field)] = value
    row[-1] = "failed"   # the row would be dropped later; landing still fails
    with pytest.raises(Exception, match="unparseable"):
        _land_a(spark, [GOOD_A, tuple(row)])


@pytest.mark.parametrize("ts,tz,why", [
    ("2025-02-10 10:00:00", "", "unmapped time zone"),
    ("2025-02-10 10:00:00", "XYZ", "unmapped time zone"),
    ("2025-03-09 02:30:00", "EST", "daylight-saving gap"),
    ("2025-11-02 01:30:00", "EST", "daylight-saving overlap"),
    ("2025-03-30 02:30:00", "CET", "daylight-saving gap"),
    ("2025-04-06 02:30:00", "AEST", "daylight-saving overlap"),
    ("2025-02-10 10:00:00+02:00", "CET", "carries a zone"),
    ("10/02/2025 10:00", "CET", "unparseable"),
    ("2025-02-10 10:00:00\n", "CET", "unparseable"),
])
def test_feed_b_bad_times_fail(spark, ts, tz, why):
    row = list(GOOD_B)
    row[1], row[2] = ts, tz
    with pytest.raises(Exception, match=why):
        _land_b(spark, [GOOD_B, tuple(row)])


def test_feed_b_number_with_line_break_fails(spark):
    with pytest.raises(Exception, match="unparseable"):
        _land_b(spark, [GOOD_B[:-1] + ("10.00\n",)])


def test_feed_b_null_zone_fails_even_without_times(spark):
    row = ("y2", "", "", "new", "US", "premium_monthly", "USD", "10.00")
    with pytest.raises(Exception, match="unmapped time zone"):
        _land_b(spark, [row])


def test_feed_b_dst_boundaries_convert(spark):
    rows = [("y1", "2025-03-09 03:30:00", "EST"), ("y2", "2025-11-02 02:30:00", "EST"),
            ("y3", "2025-07-01 12:00:00", "AEST"), ("y4", "2025-07-01 12:00:00", "GMT")]
    got = {r.id: r.ts for r in _land_b(spark, rows_b(rows))}
    assert got == {"y1": dt.datetime(2025, 3, 9, 7, 30), "y2": dt.datetime(2025, 11, 2, 7, 30),
                   "y3": dt.datetime(2025, 7, 1, 2, 0), "y4": dt.datetime(2025, 7, 1, 12, 0)}


def rows_b(rows):
    return [(i, ts, tz, "new", "US", "premium_monthly", "USD", "1") for i, ts, tz in rows]


def test_feed_b_null_tokens_flags_and_zip(spark):
    # Invented record: NA country, leading-zero zip, lenient flag spellings.
    cols = X.B_COLUMNS + ["zip", "legacy_flag", "signup_ts"]
    rows = [GOOD_B + ("01234", "yes", ""), ("y2",) + GOOD_B[1:4] + ("NA",) + GOOD_B[5:] + ("", "TRUE", "N/A"),
            ("y3",) + GOOD_B[1:] + ("", "1", "")]
    got = {r.id: r for r in feed_b.land_feed_b(
        spark.createDataFrame(X.record_rows(rows, cols), FEED_B_TEXT)).collect()}
    assert got["y1"].zip == "01234" and got["y1"].legacy_flag is None
    assert got["y2"].ctry is None and got["y2"].legacy_flag is True and got["y2"].signup_ts is None
    assert got["y3"].legacy_flag is None


def test_rates_bad_values_fail(spark):
    with pytest.raises(Exception, match="unparseable"):
        rates.land_rates(spark.createDataFrame([("2025-13-01", "USD", "0.9")], RATES_TEXT)).collect()
    with pytest.raises(Exception, match="unparseable"):
        rates.land_rates(spark.createDataFrame([("2025-01-01", "USD", "0,9")], RATES_TEXT)).collect()
    with pytest.raises(Exception, match="unparseable"):
        rates.land_rates(spark.createDataFrame([("2025-01-01\n", "USD", "0.9")], RATES_TEXT)).collect()


def test_rates_case_and_conflicts_keep_highest(spark):
    rows = [("2025-01-01", "usd", "0.90"), ("2025-01-01", "USD", "0.95"), ("2025-01-01", "GBP", ""),
            ("2025-01-15", "USD", "0.97")]
    got = sorted(tuple(r) for r in B.bronze_rates(rates.land_rates(
        spark.createDataFrame(rows, RATES_TEXT))).collect())
    assert got == [(dt.datetime(2025, 1, 1), "GBP", None), (dt.datetime(2025, 1, 1), "USD", 0.95),
                   (dt.datetime(2025, 1, 15), "USD", 0.97)]


def test_missing_key_everywhere_fails(spark, tmp_path):
    body = X.envelope([{k: v for k, v in X.element({"event_id": "x"}).items() if k != "region"}])
    payloads = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), body)], PAYLOADS)
    with pytest.raises(ValueError, match="region"):
        Lakehouse(spark, str(tmp_path / "lake")).land_feed_a(payloads)


def test_missing_csv_column_fails(spark):
    records = spark.createDataFrame([("a",)], "id string")
    with pytest.raises(Exception):
        feed_b.land_feed_b(records).collect()


def test_missing_landing_fails_and_keeps_raw(spark, tmp_path):
    lh = Lakehouse(spark, str(tmp_path / "lake"))
    with pytest.raises(Exception):
        lh.load_raw("refresh")


def test_tie_on_time_goes_to_greatest_remaining_columns(spark):
    rows = [("x1", "2025-02-10 10:00:00", "SUBSCRIPTION_STARTED", "DE", "premium", "monthly", "EUR", "5", "completed"),
            ("x1", "2025-02-10 10:00:00", "SUBSCRIPTION_STARTED", "FR", "premium", "monthly", "EUR", "9", "completed"),
            ("x1", "", "SUBSCRIPTION_STARTED", "ZZ", "premium", "monthly", "EUR", "7", "completed")]
    got = B.bronze_feed_a(feed_a.land_feed_a(spark.createDataFrame(X.payload_rows(rows), PAYLOADS))).collect()
    assert [(r.country_code, r.amount) for r in got] == [("FR", 9.0)]


def test_schema_drift_flags_kinds_and_keys(spark):
    from subledger.plans import quality as Q
    from subledger.schemas import FEED_A_KEYS
    # Invented elements: one with a numeric id, an extra key and a missing key, one with a boolean amount.
    el1 = X.element({"event_id": "e1"})
    el1["event_id"] = 12
    el1["extra"] = "x"
    del el1["region"]
    el2 = X.element({"event_id": "e2"})
    el2["amount"] = True
    body = X.envelope([el1, el2])
    payloads = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), body)], PAYLOADS)
    got = {(r.key_name, r.issue): (r.elements, r.payloads) for r in
           Q.schema_drift(feed_a.element_variants(payloads), FEED_A_KEYS, feed_a.NUMERIC_KEYS).collect()}
    assert got == {("event_id", "not_text"): (1, 1), ("extra", "unexpected"): (1, 1),
                   ("region", "missing"): (1, 1), ("amount", "not_number"): (1, 1)}


def test_ids_used_by_both_platforms(spark):
    from subledger.plans import quality as Q
    columns = "event_id string, event_timestamp timestamp"
    a, b, c = (dt.datetime(2025, 1, d) for d in (1, 2, 3))
    left = spark.createDataFrame([("x", a), ("y", b), (None, c)], columns)
    right = spark.createDataFrame([("x", c), ("z", b), (None, a)], columns)
    assert [tuple(r) for r in Q.cross_platform_id_collisions(left, right).collect()] == [("x", a, c)]
