"""Coverage intervals, end-of-month MRR and identity clusters."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from subledger.operators.graph import connected_components
from subledger.operators.sequence import next_in_sequence
from subledger.plans import jobs
from subledger.plans import lifecycle as L
from subledger.plans.churn import churn_propensity
from tests.conftest import assert_matches_sql, assert_same_rows


def test_coverage_intervals_match_sql(spark, small):
    assert_matches_sql(jobs.subscription_coverage_intervals(spark, small),
                       L.SUBSCRIPTION_COVERAGE_INTERVALS_SQL, small, "coverage")


def test_end_of_month_mrr_matches_sql(spark, small):
    assert_matches_sql(jobs.end_of_month_mrr(spark, small), L.END_OF_MONTH_MRR_SQL, small, "eom")


def test_next_in_sequence_matches_plain_lead(spark):
    t = dt.datetime
    # One busy group spanning several days with same-time ties, and a single-row group.
    rows = [("g", t(2025, 1, 1, 10), "b"), ("g", t(2025, 1, 1, 10), None), ("g", t(2025, 1, 1, 9), "z"),
            ("g", t(2025, 1, 3, 0), "a"), ("g", t(2025, 1, 9, 23), "c"), ("h", t(2025, 2, 1), "x")]
    df = spark.createDataFrame(rows, "grp string, ts timestamp, id string")
    got = next_in_sequence(df, ["grp"], "ts", "id", ["ts", "id"]).select("grp", "ts", "id", "next_ts", "next_id")
    expected = []
    for g in ("g", "h"):
        ordered = sorted([r for r in rows if r[0] == g], key=lambda r: (r[1], r[2] is not None, r[2] or ""))
        for i, r in enumerate(ordered):
            nxt = ordered[i + 1] if i + 1 < len(ordered) else (None, None, None)
            expected.append((r[0], r[1], r[2], nxt[1], nxt[2]))
    assert_same_rows([tuple(r) for r in got.collect()], expected, "next_in_sequence")


def test_components_brute_force(spark):
    edges = [("a", "x"), ("b", "x"), ("b", "y"), ("c", "y"), ("d", "z"), ("e", "w"), ("f", "w")]
    nodes = ["a", "b", "c", "d", "e", "f", "g"]
    got = connected_components(spark.createDataFrame([Row(node=n) for n in nodes]),
                               spark.createDataFrame(edges, "node string, attr string"))
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    by_attr = {}
    for n, a in edges:
        by_attr.setdefault(a, []).append(n)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            parent[max(ra, rb)] = min(ra, rb)
    expected = [(n, min(m for m in nodes if find(m) == find(n))) for n in nodes]
    assert_same_rows([tuple(r) for r in got.collect()], expected, "components")


def test_identity_clusters_are_consistent(spark, small):
    clusters = jobs.customer_identity_clusters(spark, small)
    rows = clusters.collect()
    sizes = {}
    for r in rows:
        sizes[r.cluster_id] = sizes.get(r.cluster_id, 0) + 1
        assert r.cluster_id <= f"{r.platform}:{r.customer_uuid}"
    assert all(r.cluster_size == sizes[r.cluster_id] for r in rows)


def test_mrr_movements_bridge(spark, small):
    rows = sorted(jobs.mrr_movements(spark, small).collect(), key=lambda r: (r.platform, r.report_month))
    assert rows
    for r in rows:
        bridge = (r.opening_mrr + r.new_mrr + r.reactivation_mrr + r.expansion_mrr
                  - r.contraction_mrr - r.churned_mrr)
        assert abs(bridge - r.closing_mrr) < 0.05, r
    by_platform = {}
    for r in rows:
        by_platform.setdefault(r.platform, []).append(r)
    for seq in by_platform.values():
        for a, b in zip(seq, seq[1:]):
            if (b.report_month.year * 12 + b.report_month.month) - (a.report_month.year * 12 + a.report_month.month) == 1:
                assert abs(a.closing_mrr - b.opening_mrr) < 0.02
    eom = {}
    for r in jobs.end_of_month_mrr(spark, small).collect():
        eom[(r.report_month, r.platform)] = eom.get((r.report_month, r.platform), 0.0) + (r.mrr_eur or 0.0)
    for r in rows:
        assert abs(eom.get((r.report_month, r.platform), 0.0) - r.closing_mrr) < 0.01 * max(1, len(eom)), r


def test_churn_model_beats_base_rate_on_held_out_customers(spark, medium):
    import math

    from pyspark.sql import functions as F

    from subledger.plans import churn
    events = jobs.layers(spark, medium, label="churn-test").events
    examples = churn.payment_examples(events).where(F.col("label").isNotNull())
    held_out = F.abs(F.xxhash64("customer_uuid")) % 5 == 0
    train, test = examples.where(~held_out), examples.where(held_out)
    model = churn.fit(train)
    scored = churn.score(test, model).select("label", "cancel_probability").collect()
    base = train.agg(F.avg("label")).first()[0]

    def loss(p, y):
        p = min(max(p, 1e-6), 1 - 1e-6)
        return -(y * math.log(p) + (1 - y) * math.log(1 - p))
    model_loss = sum(loss(r.cancel_probability, r.label) for r in scored) / len(scored)
    base_loss = sum(loss(base, r.label) for r in scored) / len(scored)
    assert len(scored) > 100
    assert model_loss <= base_loss


@pytest.mark.parametrize("job", [L.cohort_retention, churn_propensity])
def test_events_are_derived_once(spark, job):
    derived = spark.sparkContext.accumulator(0)

    def counted(event_id):
        derived.add(1)
        return event_id
    kinds = ["SUBSCRIPTION_STARTED", "SUBSCRIPTION_RENEWED", "SUBSCRIPTION_CANCELLED"]
    rows = [("apfel", f"c{i % 20}", f"e{i}", dt.datetime(2025, 1 + i // 20, 1 + i % 20), kinds[i * 7 % 3], "premium", "monthly")
            for i in range(120)]
    events = spark.createDataFrame(rows, "platform string, customer_uuid string, event_id string, event_timestamp timestamp, "
                                         "event_type string, subscription_type string, renewal_period string")
    job(events.withColumn("event_id", F.udf(counted, "string").asNondeterministic()("event_id"))).collect()
    assert derived.value == len(rows)
