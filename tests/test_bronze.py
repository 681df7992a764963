"""What the bronze build moves between tasks. The events are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from subledger.plans import bronze as B
from tests.test_incremental import landed


def test_platform_b_moves_only_columns_that_decide(spark):
    rows = landed(spark, ("a", 10, "10"), ("a", 10, "30"))
    assert "row_hash" not in B.bronze_feed_b(rows)._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    tied = rows.withColumn("row_hash", F.when(F.col("price") == 10, "z").otherwise("a"))
    assert [r["amount"] for r in B.bronze_feed_b(tied).collect()] == [30.0]
    assert [r["batch_id"] for r in B.bronze_feed_b(tied.withColumn("batch_id", F.col("price").cast("string")), also=("batch_id",)).collect()] == ["30.0"]
