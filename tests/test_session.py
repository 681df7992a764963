"""Settings that bound how much one task reads."""

from __future__ import annotations

from subledger.session import configure_session


def test_large_tables_are_read_in_splits_that_fit_a_task(spark):
    configure_session(spark)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
