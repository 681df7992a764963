"""Approximate aggregates that stay cheap at any scale.

Each is one pass with mergeable per-task state (HLL sketches, quantile
summaries), so the shuffle carries sketches rather than values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.operators.fx import bounded_broadcast

# log2 of the HLL sketch size for distinct counts: 2^14 slots give a relative
# standard error of about 0.8%, so a 5% error is six standard errors away.
# Small cardinalities are counted exactly by the sketch's list and set modes.
HLL_LG_K = 14
# Accuracy of the quantile summaries: rank error at most rows / accuracy.
QUANTILE_ACCURACY = 10_000


def sketchable(col: Column, dtype: T.DataType) -> Column:
    """The value as a type the HLL sketch accepts, equal exactly when the values are equal.

    Timestamps by instant (microseconds), doubles by value (-0.0 equals 0.0),
    booleans as 0/1; strings, integers and binaries as they are.
    """
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.DecimalType)):
        return (col.cast("double") + F.lit(0.0)).cast("string")
    if isinstance(dtype, (T.BooleanType, T.ByteType, T.ShortType)):
        return col.cast("int")
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    return col


def approx_count_distinct(col: Column, dtype: T.DataType) -> Column:
    """Estimated distinct non-NULL values of ``col`` from one mergeable HLL sketch."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(sketchable(col, dtype), HLL_LG_K))


def approx_distinct(df: DataFrame, keys: list[str], column: str, out: str = "distinct") -> DataFrame:
    """Per ``keys``: estimated distinct non-NULL ``column`` values and the exact row count."""
    dtype = df.schema[column].dataType
    return df.groupBy(*keys).agg(
        approx_count_distinct(F.col(column), dtype).cast("long").alias(out),
        F.count(F.lit(1)).alias("events"))


def approx_quantiles(df: DataFrame, keys: list[str], column: str, probs: dict[str, float]) -> DataFrame:
    """Per ``keys``: exact row count and approximate quantiles (actual values of the group)."""
    q = F.percentile_approx(column, list(probs.values()), QUANTILE_ACCURACY)
    agg = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return agg.select(*keys, "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(probs)])


def heavy_hitters(df: DataFrame, group: str, item: str, min_share: float) -> DataFrame:
    """Items holding at least ``min_share`` of their group's rows, with exact counts.

    Exact per-item counts are a partially aggregated group-by, which already
    scales; the per-group totals are one row per group and are broadcast when
    their count is within the bound.
    """
    counts = df.groupBy(group, item).agg(F.count(F.lit(1)).alias("events"))
    totals = df.groupBy(group).agg(F.count(F.lit(1)).alias("_n"))
    joined = counts.join(bounded_broadcast(totals), group)
    share = F.col("events") / F.col("_n")
    return joined.where(share >= F.lit(min_share)).select(group, item, "events", share.alias("share"))
