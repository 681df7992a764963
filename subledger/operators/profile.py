"""Profiling operators over any DataFrame.

All of them are single-pass grouped aggregations: Spark pre-aggregates on
each executor before shuffling, so a value held by a third of the rows costs
one partial row per task, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def repeated_keys(df: DataFrame, key: str, threshold: int = 1, counted: str | None = None,
                  name: str | None = None) -> DataFrame:
    """Non-NULL ``key`` values whose count exceeds ``threshold``, with ``n``.

    ``n`` counts rows, or non-NULL values of ``counted`` when given.
    """
    n = F.count(F.col(counted)) if counted else F.count(F.lit(1))
    out = df.where(F.col(key).isNotNull()).groupBy(key).agg(n.alias("n")).where(F.col("n") > threshold)
    return out.withColumnRenamed(key, name) if name else out


def rows_with_repeated_key(df: DataFrame, key: str) -> DataFrame:
    """Distinct rows whose non-NULL ``key`` occurs in more than one row."""
    keys = repeated_keys(df, key).select(key)
    return df.join(keys, key, "left_semi").distinct().select(*df.columns)


def _comparable(c: str, dtype: T.DataType) -> Column:
    """Value as compared for distinctness: doubles by value (-0.0 equals 0.0)."""
    col = F.col(c)
    return col + F.lit(0.0) if isinstance(dtype, (T.DoubleType, T.FloatType)) else col


def _long_form(wide: DataFrame, id_cols: list[str], name: str, value: str) -> DataFrame:
    cols = [c for c in wide.columns if c not in id_cols]
    return wide.unpivot(id_cols, cols, name, value)


def column_cardinality(df: DataFrame, approximate: bool = False) -> DataFrame:
    """``column_name``, ``n_distinct``: distinct non-NULL values per column.

    Exact counting lets Catalyst rewrite the distinct aggregates into one
    expand-and-aggregate plan (one copy of each row per column); the
    approximate form is one HLL sketch per column in a single pass.
    """
    from subledger.operators.sketches import approx_count_distinct
    aggs = []
    for f in df.schema.fields:
        if approximate:
            agg = approx_count_distinct(F.col(f.name), f.dataType)
        else:
            agg = F.count_distinct(_comparable(f.name, f.dataType))
        aggs.append(agg.cast("long").alias(f.name))
    return _long_form(df.agg(*aggs), [], "column_name", "n_distinct")


def column_completeness(df: DataFrame) -> DataFrame:
    """``column_name``, ``data_type``, ``non_null``, ``rows`` for every column."""
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count(F.col(c)).alias(c) for c in df.columns])
    counts = _long_form(wide, ["_rows"], "column_name", "non_null")
    types = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "column_name string, data_type string")
    return (counts.join(F.broadcast(types), "column_name")
            .select("column_name", "data_type", "non_null", F.col("_rows").alias("rows")))


def value_domain(df: DataFrame, columns: list[str]) -> DataFrame:
    """``column_name``, ``value``, ``rows``: each distinct value (NULL included) per column.

    The columns are stacked into (column, value) pairs so one aggregation
    covers all of them.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         F.col(c).cast("string").alias("value")) for c in columns]))
    stacked = df.select(pairs.alias("p")).select("p.*")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def rows_with_value(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly."""
    return df.where(F.col(column) == F.lit(value))
