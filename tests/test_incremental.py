"""Append-only event state: stops, repeated batches and new rates. The events are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from subledger.plans import incremental
from subledger.schemas import FEED_B_TEXT
from subledger.sources import feed_b
from tests import fixtures as X

RATES = "date timestamp, currency string, rate_to_eur double"


def landed(spark, *rows):
    return feed_b.land_feed_b(spark.createDataFrame(X.record_rows(
        [(name, f"2025-02-{day:02} 10:00:00", "GMT", "new", "US", "premium_monthly", "USD", price) for name, day, price in rows]), FEED_B_TEXT))


def files(root) -> dict[str, float]:
    return {p: os.path.getmtime(p) for folder, _, names in os.walk(root) for n in names if os.path.isfile(p := os.path.join(folder, n))}


def test_new_rates_restate_the_report(spark, tmp_path):
    old, new = (spark.createDataFrame([(dt.datetime(2025, 2, 1), "USD", r)], RATES) for r in (0.5, 0.9))
    first, second = landed(spark, ("a", 10, "10"), ("b", 10, "10")), landed(spark, ("a", 12, "30"))
    incremental.IncrementalBronze(spark, str(tmp_path), old).apply("fenster", first, 0)
    state = incremental.IncrementalBronze(spark, str(tmp_path), new)
    assert state.report().first()["mrr_eur"] == 18.0
    state.apply("fenster", first, 0)
    state.apply("fenster", second, 1)
    assert state.report().first()["mrr_eur"] == 36.0
    assert incremental.IncrementalBronze(spark, str(tmp_path), new).report().first()["mrr_eur"] == 36.0


def test_events_are_grouped_once_per_platform(spark, tmp_path):
    state = incremental.IncrementalBronze(spark, str(tmp_path), spark.createDataFrame([(dt.datetime(2025, 2, 1), "USD", 0.5)], RATES))
    state.apply("fenster", landed(spark, ("a", 10, "10"), ("b", 10, "10")), 0)
    state.apply("fenster", landed(spark, ("a", 12, "30")), 1)
    plan = state.events()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortAggregate") == 4         # before and after one shuffle, for each platform


def test_a_batch_moves_its_events_between_tasks_once(spark, tmp_path):
    state = incremental.IncrementalBronze(spark, str(tmp_path), spark.createDataFrame([(dt.datetime(2025, 2, 1), "USD", 0.5)], RATES))
    state.apply("fenster", landed(spark, ("a", 10, "10"), ("b", 10, "10"), ("c", 10, "10")), 0)
    state.apply("fenster", landed(spark, ("a", 12, "30"), ("a", 11, "20"), ("b", 9, "99"), ("d", 9, "5")), 1)
    stored = spark.read.parquet(f"{state._parts('fenster')[1]}/versions")
    # Older copies change nothing and are not stored; what a batch replaces is, so that the report needs no second grouping.
    assert sorted((r.id, r.price, r._sign) for r in stored.collect()) == [("a", 10.0, -1), ("a", 30.0, 1), ("d", 5.0, 1)]
    assert sorted((r.event_id, r.amount) for r in state.events().collect()) == [("a", 30.0), ("b", 10.0), ("c", 10.0), ("d", 5.0)]
