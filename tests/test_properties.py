"""Properties: the dedupe equals a brute-force pick and ignores order and partitioning."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from subledger.operators.dedupe import latest_per_key, surplus_copies

KEYS = st.sampled_from(["k1", "k2", "k3", None])
TIMES = st.one_of(st.none(), st.integers(0, 3).map(lambda h: dt.datetime(2025, 1, 1, h)))
VALUES = st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é"]))
ROWS = st.lists(st.tuples(KEYS, TIMES, VALUES, st.one_of(st.none(), st.integers(0, 2))), min_size=0, max_size=25)
SCHEMA = "k string, t timestamp, v string, n int"


def _brute(rows):
    def rank(r):
        # NULL is lowest in every position.
        return tuple((x is not None, x if x is not None else 0) if not isinstance(x, str)
                     else (True, x.encode("utf-8")) for x in (r[1], r[2], r[3]))
    best = {}
    for r in rows:
        if r[0] not in best or rank(r) > rank(best[r[0]]):
            best[r[0]] = r
    return sorted(best.values(), key=repr)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in latest_per_key(df, ["k"], ["t"]).collect()), key=repr)
    assert got == _brute(rows)
    shuffled = spark.createDataFrame(list(reversed(rows)), SCHEMA).repartition(3)
    again = sorted((tuple(r) for r in latest_per_key(shuffled, ["k"], ["t"]).collect()), key=repr)
    assert again == got


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(ROWS)
def test_surplus_copies_counts_repeats(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA)
    expected = len(rows) - len(set(rows))
    assert surplus_copies(df).first()["duplicate_rows"] == expected
