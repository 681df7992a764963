"""Quarantine, withdrawn batches, erasure and failed loads. All deliveries, people and faults are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from subledger.plans import bronze, corrections
from subledger.plans.dims import dim_customer
from subledger.plans.lakehouse import BRONZE_B, BRONZE_EVENTS, Lakehouse
from subledger.schemas import FEED_B_TEXT, PAYLOADS, RATES_TEXT, SOURCE_A, SOURCE_B, SOURCE_RATES
from tests import fixtures as X

TIME, START = "2025-02-10 10:00:00", "SUBSCRIPTION_STARTED"


def frames(spark, a=(), b=(), rates=X.EXAMPLE_RATES, a_columns=X.A_COLUMNS, b_columns=X.B_COLUMNS):
    return (spark.createDataFrame(X.payload_rows(list(a), a_columns), PAYLOADS),
            spark.createDataFrame(X.record_rows(list(b), b_columns), FEED_B_TEXT), spark.createDataFrame(list(rates), RATES_TEXT))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse(spark, str(tmp_path / "lake"))


def report_of(lake):
    lake.load_raw("refresh")
    lake.rebuild_bronze()
    return rows(lake.stored_report())


def test_report_is_that_of_the_sound_records(spark, lake, tmp_path):
    good = ("a20", TIME, START, "DE", "premium", "monthly", "EUR", "10", "completed")
    later = ("a20", "2025-02-11 10:00:00", START, "DE", "premium", "monthly", "EUR", "20", "completed")
    payloads, records, rates = frames(spark, [*X.EXAMPLE_A, good], X.EXAMPLE_B)
    bad_element = X.element(dict(zip(X.A_COLUMNS, later)) | {"customer_created_at": "last week"})
    broken = spark.createDataFrame([(90, dt.datetime(2025, 4, 1), X.envelope([bad_element])), (91, dt.datetime(2025, 4, 1), '{"events": [{"event'),
                                    (92, dt.datetime(2025, 4, 1), '{"events": ["text"]}')], PAYLOADS)
    bad_records = frames(spark, b=[("b8", TIME, "", "new", "US", "premium_monthly", "USD", "1"), ("b9", TIME, "EST", "new", "US", "premium_monthly", "USD", "1\n")])[1]
    bad_rates = spark.createDataFrame([("2025-02-30", "USD", "9")], RATES_TEXT)
    counts = lake.land_sound(payloads.union(broken), records.union(bad_records), rates.union(bad_rates))
    assert {r.source: (r.landed, r.set_aside) for r in counts.collect()} == {
        SOURCE_A: (len(X.EXAMPLE_A) + 1, 3), SOURCE_B: (len(X.EXAMPLE_B), 2), SOURCE_RATES: (3, 1)}
    found = report_of(lake)
    aside = {r.payload_id: (r.faulty_fields, r.delivered) for r in lake.quarantined(SOURCE_A).collect()}
    assert aside[91] == (["body"], '{"events": [{"event') and aside[92][0] == ["element"] and aside[90][0] == ["customer_created_at"]
    assert "last week" in aside[90][1]
    assert sorted(r.faulty_fields[0] for r in lake.quarantined(SOURCE_B).collect()) == ["price", "tz"]

    strict = Lakehouse(spark, str(tmp_path / "strict"))
    strict.land_all(payloads, records, rates)
    assert found == report_of(strict)
    lake.land_sound(payloads, records, rates)
    assert report_of(lake) == found and lake.quarantined(SOURCE_B).count() == 0


def test_quarantine_does_not_hide_an_absent_key(spark, lake):
    element = X.element({"event_id": "x"})
    del element["city"]
    _, records, rates = frames(spark)
    with pytest.raises(ValueError, match="city"):
        lake.land_sound(spark.createDataFrame([(1, dt.datetime(2025, 4, 1), X.envelope([element]))], PAYLOADS), records, rates)


def test_withdrawn_batches_return_when_restored(spark, lake):
    columns = [*X.B_COLUMNS, "batch_id"]
    b = lambda name, day, price, batch: (name, f"2025-02-{day} 10:00:00", "GMT", "new", "US", "premium_monthly", "USD", price, batch)
    lake.land_feed_b(frames(spark, b=[b("only", 10, "1", "fb-2"), b("older", 10, "1", "fb-1"), b("older", 11, "2", "fb-2"), b("again", 10, "1", "fb-2"),
                                      b("again", 10, "1", "fb-3"), b("kept", 10, "1", ""), b("", 10, "1", "fb-2")], b_columns=columns)[1])
    lake.load_raw("refresh", (SOURCE_B,))
    build = lambda: (lake.rebuild_bronze(sources=(SOURCE_B,)), rows(lake.bronze(BRONZE_B)))[1]
    first, raw = build(), rows(lake.raw(SOURCE_B))
    before = spark.createDataFrame(lake.bronze(BRONZE_B).collect(), lake.bronze(BRONZE_B).schema)
    assert corrections.changed_events(before, lake.bronze(BRONZE_B)).collect() == []
    lake.withdraw_batches("fb-2", "fb-2")
    assert {r[0] for r in build()} == {"older", "again", "kept"}
    changes = {r.event_id: (r.change, r.before_amount, r.after_amount) for r in corrections.changed_events(before, lake.bronze(BRONZE_B)).collect()}
    assert changes == {"only": ("removed", 1.0, None), "older": ("replaced", 2.0, 1.0), None: ("removed", 1.0, None)}
    lake.restore_batches("fb-2", "fb-2")
    assert build() == first and rows(lake.raw(SOURCE_B)) == raw


def text_of_all_tables(root) -> str:
    files = [os.path.join(folder, f) for folder, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    return "\n".join(str(pq.ParquetFile(f).read().to_pylist()) for f in files).lower()


def test_erased_people_leave_no_trace_but_their_events_stay(spark, lake):
    a_columns, b_columns = [*X.A_COLUMNS, "customer_uuid", "customer_email", "city"], [*X.B_COLUMNS, "cid", "mail", "state"]
    a = lambda name, who, mail, status="completed", time=TIME: (name, time, START, "DE", "premium", "monthly", "EUR", "10", status, who, mail, "Ulm")
    b = lambda name, who, mail: (name, TIME, "GMT", "new", "US", "premium_monthly", "USD", "10", who, mail, "Ohio")
    given = frames(spark, [a("1", "ann", " Ann@X.test\t"), a("2", "ann", "other@x.test"), a("3", "", "ann@x.test"), a("4", "bob", "bob@x.test"),
                           a("5", "eve", "ann@x.test", "failed"), a("6", "eve", "eve@x.test"), a("7", "eve", "ann@x.test", time="soon")],
                   [b("1", "ann", "keep@x.test"), b("2", "zoe", "ann@x.test"), b("3", "zoe", "")], a_columns=a_columns, b_columns=b_columns)
    lake.land_sound(*given)
    report = report_of(lake)
    dim_customer(lake.bronze(BRONZE_EVENTS)).write.parquet(lake.gold_path("dim_customer"))
    before = {(r.platform, r.event_id): r.asDict() for r in lake.bronze(BRONZE_EVENTS).collect()}
    asked = spark.createDataFrame([("ANN@x.test ",), ("ann@x.test",), (None,), ("",)], "email string")
    after = {(r.platform, r.event_id): r.asDict() for r in corrections.erase_customers(lake, asked).collect()}
    emptied = {key for key, r in after.items() if r != before[key]}
    assert emptied == {("apfel", "1"), ("apfel", "2"), ("apfel", "3"), ("apfel", "6"), ("fenster", "2"), ("fenster", "3")}
    assert after.keys() == before.keys()
    assert all(after[k] == before[k] | dict.fromkeys(corrections.PERSONAL) for k in emptied)
    left = text_of_all_tables(lake.root)
    assert "ann@x.test" not in left and "eve@x.test" not in left and "bob@x.test" in left
    assert rows(lake.stored_report()) == report
    lake.rebuild_bronze()
    assert rows(lake.stored_report()) == report


def test_failed_load_changes_no_raw_table(spark, lake):
    lake.land_all(*frames(spark, X.EXAMPLE_A, X.EXAMPLE_B))
    lake.load_raw("refresh")
    before = {s: rows(lake.raw(s)) for s in (SOURCE_A, SOURCE_B)}
    stopped = lake.landed(SOURCE_B).withColumn("id", F.raise_error(F.lit("stopped")).cast("string"))
    for mode in ("append", "refresh"):
        with pytest.raises(Exception, match="stopped"):
            lake.write_raw({SOURCE_A: lake.landed(SOURCE_A).limit(1), SOURCE_B: stopped}, mode)
        assert {s: rows(lake.raw(s)) for s in before} == before
    lake.load_raw("append")
    assert lake.raw(SOURCE_A).count() == 2 * len(before[SOURCE_A])
    lake.load_raw("refresh")
    assert {s: rows(lake.raw(s)) for s in before} == before


def test_erasure_looks_each_stored_row_up_once(spark, lake, monkeypatch):
    lake.land_all(*frames(spark, X.EXAMPLE_A, X.EXAMPLE_B))
    report_of(lake)
    plans, write = [], lake.write_raw

    def watched(tables, mode):
        plans.extend(df._jdf.queryExecution().optimizedPlan().toString() for df in tables.values())
        write(tables, mode)
    monkeypatch.setattr(lake, "write_raw", watched)
    corrections.erase_customers(lake, spark.createDataFrame([("nobody@inbox.test",)], "email string"))     # an address made up for the test
    assert [p.count("Join ") for p in plans] == [1, 1]


def test_unified_events_are_stored_without_moving_them_between_tasks(spark, lake, monkeypatch):
    plans = []
    monkeypatch.setattr(bronze, "events_storage_order", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or df)
    lake.land_all(*frames(spark, X.EXAMPLE_A, X.EXAMPLE_B))
    report_of(lake)
    assert len(plans) == 3 and "Union" in plans[-1] and "Repartition" not in plans[-1]
