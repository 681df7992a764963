"""Connected components on small graphs whose components are known."""

from __future__ import annotations

from subledger.operators.graph import component_roots, connected_components


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 1000).selectExpr("id AS a", "id - 1 AS b")
    rows = component_roots(chain).collect()
    assert len(rows) == 999
    assert {r.component for r in rows} == {0}


def test_repeats_self_links_and_nulls(spark):
    edges = spark.createDataFrame([(3, 2), (2, 3), (3, 2), (5, 5), (None, 1), (9, 8), (8, 7)], "a long, b long")
    assert {(r.node, r.component) for r in component_roots(edges).collect()} == {(3, 2), (9, 7), (8, 7)}


def test_no_edges(spark):
    assert component_roots(spark.createDataFrame([], "a long, b long")).count() == 0


def test_shared_attributes(spark):
    nodes = spark.createDataFrame([(x,) for x in "abcde"], "node string")
    edges = spark.createDataFrame([("a", "m1"), ("b", "m1"), ("b", "m2"), ("c", "m2"), ("d", "m3"), ("e", None)],
                                  "node string, attr string")
    found = {(r.node, r.component) for r in connected_components(nodes, edges).collect()}
    assert found == {("a", "a"), ("b", "a"), ("c", "a"), ("d", "d"), ("e", "e")}


def test_links_that_form_stars_need_no_rounds_and_others_settle(spark):
    def roots(edges):
        return {r.node: r.component for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert roots([(1, 5), (5, 1), (7, 1), (3, 9), (4, 4), (None, 2), (2, None)]) == {5: 1, 7: 1, 9: 3}
    assert roots([(5, 3), (5, 4), (9, 8), (8, 7)]) == {5: 3, 4: 3, 9: 7, 8: 7}
    assert roots([]) == {}
