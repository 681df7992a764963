"""The next row of each group in time order, without one task per hot group.

A plain ``lead`` over ``Window.partitionBy(group)`` sends every row of a group
to one task, so a reseller holding a third of all events would be processed
by a single core. Here each group is split by day: ``lead`` runs within
(group, day) partitions, and the last row of each day takes the first row of
the group's next active day, found on a table with one row per (group, day).
Both windows are bounded: a day of one group, and the active days of one
group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def next_in_sequence(df: DataFrame, group: list[str], time_col: str, tie: str,
                     carry: list[str], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: values of the following row.

    Rows are ordered by ``time_col`` then ``tie`` (NULL first) within each
    ``group``; ``time_col`` must be non-NULL. The last row of a group gets
    NULLs.
    """
    day = F.date_trunc("day", F.col(time_col))
    rows = df.withColumn("_day", day)
    w_day = Window.partitionBy(*group, "_day").orderBy(F.col(time_col), F.col(tie).asc_nulls_first())
    within = rows.select("*", *[F.lead(c).over(w_day).alias(f"_in_{c}") for c in carry],
                         F.lead(F.lit(True)).over(w_day).alias("_has_next"))
    firsts = rows.groupBy(*group, "_day").agg(
        F.min(F.struct(F.col(time_col).alias("_t"), F.col(tie).alias("_k"), *[F.col(c) for c in carry]))
        .alias("_first"))
    w_group = Window.partitionBy(*group).orderBy("_day")
    bridges = firsts.select(*group, "_day", F.lead("_first").over(w_group).alias("_following"))
    joined = within.join(bridges, [*group, "_day"], "left")
    out = joined.select(
        *df.columns,
        *[F.when(F.col("_has_next"), F.col(f"_in_{c}")).otherwise(F.col(f"_following.{c}")).alias(prefix + c)
          for c in carry])
    return out


def rank_in_sequence(df: DataFrame, group: list[str], time_col: str, tie: str, out: str = "position") -> DataFrame:
    """Add ``out``: 1-based position of each row in its group's time order.

    Rows are ranked within (group, day), then shifted by the number of the
    group's rows on earlier days, taken from one row per (group, day).
    """
    rows = df.withColumn("_day", F.date_trunc("day", F.col(time_col)))
    w_day = Window.partitionBy(*group, "_day").orderBy(F.col(time_col), F.col(tie).asc_nulls_first())
    local = rows.withColumn("_local", F.row_number().over(w_day))
    per_day = rows.groupBy(*group, "_day").agg(F.count(F.lit(1)).alias("_n"))
    w_before = Window.partitionBy(*group).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(*group, "_day", F.coalesce(F.sum("_n").over(w_before), F.lit(0)).alias("_off"))
    joined = local.join(offsets, [*group, "_day"])
    return joined.select(*df.columns, (F.col("_off") + F.col("_local")).alias(out))
