"""Keep one row per key: the newest version, with a total tie-break.

Implemented as a grouped ``max`` over a struct that lists the ordering
columns first and every remaining column after them. Struct comparison is
field by field with NULL lowest, so the winner is the row with the greatest
ordering value (NULL ranks last) and, on ties, the greatest remaining columns
in schema order - fully deterministic. Because ``max`` is an aggregate, Spark
pre-aggregates per map task before the shuffle: a key holding a third of all
rows (for instance every NULL id) is reduced on each executor first instead of
being collected into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str], *over_all: Column) -> DataFrame:
    """One row per ``keys`` value (NULL is a value): greatest by ``order``, then the rest.

    ``over_all`` are named aggregates over all versions of the key, added as columns.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_kept")
    grouped = df.groupBy(*keys).agg(best, *over_all)
    return grouped.select(*keys, "_kept.*", *grouped.columns[len(keys) + 1:]).select(*df.columns, *grouped.columns[len(keys) + 1:])


def surplus_copies(df: DataFrame) -> DataFrame:
    """One row: ``duplicate_rows`` = rows beyond the first of each fully identical group."""
    groups = df.groupBy(*df.columns).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))
