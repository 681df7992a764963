"""Input layout helpers shared by the landings."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Spread a delivery over the cluster's cores when it arrives in fewer splits.

    Parsing and zone conversion are the costly part of landing. A small table
    stored as one or two files (one envelope can hold thousands of events)
    would otherwise be typed by one or two tasks; a round-robin repartition
    fixes that. Inputs that already arrive in at least as many splits as
    there are cores are left alone, so large deliveries pay no shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
