"""Connected components by alternating large-star and small-star steps.

Each step replaces a node's edges by edges to the smallest node it knows, so
paths shorten geometrically: a chain of a thousand nodes settles in about ten
rounds, and there is no round limit. It ends as soon as the edges form stars,
which often holds from the start. Both steps are a grouped minimum (pre-
aggregated per task) joined back to the edges, so a node with a third of all
edges never has to fit one task. Every round's edges are written to the shared
folder, which keeps the lineage short and lets a lost executor resume there.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.session import new_work_dir
from subledger.storage import materialize, remove

log = logging.getLogger(__name__)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    both = edges.select("a", "b").union(edges.select("b", "a")).toDF("u", "v")
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v")
    smallest = down.groupBy("u").agg(F.min("v").alias("m"))
    moved = down.join(smallest, "u").where("v > m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return moved.union(smallest.select("u", "m")).distinct()


def _has_paths(edges: DataFrame) -> bool:
    """True unless every larger end has one edge only and no smaller end is itself a larger one."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.agg(F.coalesce(F.max((F.col("up") > 1) | ((F.col("up") == 1) & (F.col("down") == 1))), F.lit(False))).first()[0]


def component_roots(edges: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of ``edges`` that is not the smallest of its component.

    ``edges`` has columns ``a`` and ``b`` (any ordered type; direction, repeats
    and self-links do not matter; rows with a NULL end are ignored). The
    component is named by its smallest node. No edges give no rows.
    """
    spark = edges.sparkSession
    work = new_work_dir(spark, "components")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("links"))
    current, round_no = materialize(edges.where("links").select("a", "b").distinct(), f"{work}/edges-0"), 0
    while _has_paths(current):
        round_no += 1
        log.info("component round %d", round_no)
        current = materialize(_small_star(_large_star(current)), f"{work}/edges-{round_no}")
        remove(spark, f"{work}/edges-{round_no - 1}")
    return current.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node``, ``component``: the smallest node id reachable through shared attributes.

    ``nodes`` has a ``node`` column; ``edges`` has ``node`` and ``attr`` (for
    example a customer and an e-mail address). The nodes of an attribute are
    linked to its smallest node, which keeps the links linear in the edges.
    Nodes without edges are their own component.
    """
    edges = edges.select("node", "attr").where("node is not null and attr is not null").distinct()
    hubs = edges.groupBy("attr").agg(F.min("node").alias("hub"))
    links = edges.join(hubs, "attr").select(F.col("node").alias("a"), F.col("hub").alias("b"))
    return (nodes.select("node").distinct().join(component_roots(links), "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
