"""Core jobs against their DuckDB SQL restatements on the small table set."""

from __future__ import annotations

import pytest

from subledger.plans import bronze as B
from subledger.plans import jobs
from subledger.schemas import REPORT_COLUMNS
from tests.conftest import assert_matches_sql

CASES = [
    ("land_feed_a", jobs.land_feed_a, B.LANDED_FEED_A_SQL),
    ("land_feed_b", jobs.land_feed_b, B.LANDED_FEED_B_SQL),
    ("land_rates", jobs.land_rates, B.LANDED_RATES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_restatement(spark, small, name, job, sql):
    assert_matches_sql(job(spark, small), sql, small, name)


def test_report_schema(spark, small):
    df = jobs.monthly_report(spark, small)
    assert df.columns == REPORT_COLUMNS
    assert [f.dataType.simpleString() for f in df.schema] == [
        "timestamp", "string", "string", "string", "bigint", "bigint", "bigint", "double"]
