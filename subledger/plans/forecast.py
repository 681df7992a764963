"""Forecast of end-of-month MRR for the budget.

Spark reduces the events to one number per platform and month; each platform's short
series is then fitted on its own. A month that lacks an exchange rate shows as a dip,
so levels and slopes are medians, which single months do not move.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.functions.canonical import month_bucket

HORIZON = 12
TREND_MONTHS = 12
DAMPING = (0.0, 0.5, 0.7, 0.8, 0.9, 0.95)
FIRST_ORIGIN = 6
SCHEMA = ("platform string, report_month timestamp, mrr_eur double, low_eur double, high_eur double, "
          "backtest_error double, unchanged_error double")


def without_dips(values: np.ndarray) -> np.ndarray:
    """Values that lie more than a fifth off the median of their neighbourhood of five months take that median."""
    around = np.array([np.median(values[max(i - 2, 0):i + 3]) for i in range(len(values))])
    return np.where(np.abs(values - around) > 0.2 * np.abs(around), around, values)


def project(values: np.ndarray, damping: float, months: int = HORIZON) -> np.ndarray:
    """The next months: the last level, plus the median slope of the last year, which fades by ``damping`` a month."""
    steady = without_dips(values)
    recent = steady[-TREND_MONTHS:]
    i, j = np.triu_indices(len(recent), 1)
    slope = np.median((recent[j] - recent[i]) / (j - i)) if len(i) else 0.0
    return np.maximum(steady[-1] + slope * np.cumsum(damping ** np.arange(1, months + 1)), 0.0)


def backtest(values: np.ndarray, damping: float) -> np.ndarray:
    """Errors of forecasts made at every earlier month, one row an origin, NaN beyond the series."""
    steady, errors = without_dips(values), np.full((max(len(values) - FIRST_ORIGIN, 0), HORIZON), np.nan)
    for row, origin in enumerate(range(FIRST_ORIGIN, len(values))):
        ahead = steady[origin:origin + HORIZON]
        errors[row, :len(ahead)] = project(values[:origin], damping)[:len(ahead)] - ahead
    return errors


def fit(values: np.ndarray) -> tuple[float, dict[float, np.ndarray]]:
    """The damping with the smallest mean absolute error so far, and all backtests. A short series stays unchanged."""
    tests = {d: np.abs(backtest(values, d)) for d in DAMPING}
    if len(values) <= FIRST_ORIGIN:
        return 0.0, tests
    return min(DAMPING, key=lambda d: np.nanmean(tests[d])), tests


def _forecast(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("report_month")
    values = series["mrr"].to_numpy(dtype=float)
    damping, tests = fit(values)
    ahead, known = project(values, damping), len(values) > FIRST_ORIGIN
    # Errors of one month ahead widen with the square root of the distance where the series is too short to measure them.
    near = np.nanquantile(tests[damping][:, 0], 0.8) if known else np.nan
    width = np.array([np.nanquantile(column, 0.8) if np.isfinite(column).sum() >= 5 else near * np.sqrt(h + 1)
                      for h, column in enumerate(tests[damping].T)])
    months = [series["report_month"].iloc[-1] + pd.DateOffset(months=h) for h in range(1, HORIZON + 1)]
    return pd.DataFrame({
        "platform": series["platform"].iloc[0], "report_month": months, "mrr_eur": ahead.round(2), "low_eur": np.maximum(ahead - width, 0).round(2),
        "high_eur": (ahead + width).round(2), "backtest_error": np.nanmean(tests[damping]) if known else np.nan,
        "unchanged_error": np.nanmean(tests[0.0]) if known else np.nan})


def mrr_series(end_of_month: DataFrame, events: DataFrame) -> DataFrame:
    """``platform``, ``report_month``, ``mrr`` of all months that were over at the latest event; gaps count as 0."""
    running = events.agg(month_bucket(F.max("event_timestamp")).alias("running"))
    known = end_of_month.join(F.broadcast(running), F.col("report_month") < F.col("running"))
    sums = known.groupBy("platform", "report_month").agg(F.coalesce(F.sum("mrr_eur"), F.lit(0.0)).alias("mrr"))
    months = sums.groupBy("platform").agg(F.explode(F.sequence(F.min("report_month"), F.max("report_month"), F.expr("INTERVAL 1 MONTH"))).alias("report_month"))
    return months.join(sums, ["platform", "report_month"], "left").fillna(0.0, ["mrr"])


def mrr_forecast(series: DataFrame) -> DataFrame:
    """End-of-month MRR of each platform for the twelve months after its series, with an 80 percent range.

    ``backtest_error`` is the mean absolute error of forecasts made in earlier months,
    ``unchanged_error`` that of expecting no change; both are NULL for short series.
    """
    found = series.groupBy("platform").applyInPandas(_forecast, SCHEMA)
    return found.select("platform", "report_month", *(F.nanvl(c, F.lit(None)).alias(c) for c in found.columns[2:]))
