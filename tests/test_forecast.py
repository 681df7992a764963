"""MRR forecast on held-back months of the delivered tables and on small invented series."""

from __future__ import annotations

import datetime as dt

import numpy as np

from subledger.plans import forecast, jobs
from subledger.plans import lifecycle as L


def test_forecast_beats_an_unchanged_month_on_held_back_months(spark, medium):
    lay = jobs.layers(spark, medium)
    series = forecast.mrr_series(L.end_of_month_mrr(lay.events, lay.rates), lay.events).toPandas()
    ours, unchanged = [], []
    for _, one in series.groupby("platform"):
        values = one.sort_values("report_month")["mrr"].to_numpy()
        for held_back in range(6, len(values) - 9, 3):
            seen, ahead = values[:-held_back], values[-held_back:][:forecast.HORIZON]
            damping, _ = forecast.fit(seen)
            ours.append(np.abs(forecast.project(seen, damping)[:len(ahead)] - ahead).mean())
            unchanged.append(np.abs(seen[-1] - ahead).mean())
    assert np.mean(ours) < 0.9 * np.mean(unchanged)


def test_dips_and_short_series(spark):
    month = lambda i: dt.datetime(2024 + i // 12, i % 12 + 1, 1)
    growing = [("up", month(i), 100.0 + 10 * i if i != 15 else 5.0) for i in range(18)]
    rows = forecast.mrr_forecast(spark.createDataFrame(growing + [("new", month(3), 7.0)], "platform string, report_month timestamp, mrr double")).collect()
    up, new = ([r for r in rows if r.platform == p] for p in ("up", "new"))
    assert [r.report_month for r in up] == [month(i) for i in range(18, 30)]
    assert 275 < up[0].mrr_eur < 285 and all(r.low_eur <= r.mrr_eur <= r.high_eur for r in up) and up[0].backtest_error < up[0].unchanged_error
    assert len(new) == 12 and {(r.mrr_eur, r.low_eur, r.backtest_error) for r in new} == {(7.0, None, None)}


def test_no_events_give_no_forecast(spark):
    empty = spark.createDataFrame([], "platform string, report_month timestamp, mrr double")
    assert forecast.mrr_forecast(empty).collect() == []
