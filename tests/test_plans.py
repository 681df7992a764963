"""Plan shape: rate joins broadcast, no Python evaluation, scans prune and push down."""

from __future__ import annotations

import contextlib
import io

from subledger.plans import jobs


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_report_broadcasts_rates_and_stays_in_the_jvm(spark, small):
    df = jobs.monthly_report(spark, small)
    df.collect()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_profiles_prune_columns_and_push_filters(spark, small):
    df = jobs.rows_with_value(spark, small)
    plan = _plan(df)
    assert "EqualTo(currency,GBP)" in plan
    sessions = _plan(jobs.repeated_session_ids(spark, small))
    assert "ReadSchema: struct<session_id:string>" in sessions


def test_reconciliation_law_outside_conflicting_months(spark, small):
    conflicts = {r.rate_month for r in jobs.rate_conflicts(spark, small).collect() if r.n_dates > 1}
    for r in jobs.mrr_reconciliation(spark, small).collect():
        if r.report_month not in conflicts:
            assert r.bronze_rows == r.reported_pairs + r.unconverted_pairs + r.null_currency, r
