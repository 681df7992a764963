"""Prefix tree against a plain dictionary of all openings. The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random

import pytest

from subledger.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def plain_tree(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    leaves, saved = {}, {}
    for p in sorted(members, key=len, reverse=True):
        children = below.get(p, [])
        leaves[p] = sum(leaves[k] for k in children) or 1
        saved[p] = sum(saved[k] for k in children) + ((len(members[p]) - 1) * len(p[-1][1].encode()) if p else 0)
        if p:
            below.setdefault(p[:-1], []).append(p)
    ends = {p: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(p)) for p, m in members.items()}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(below.get(p, [])), leaves[p], saved[p],
                   hashlib.sha256(ends[p].encode()).hexdigest()) for p, m in members.items())


def rows_of(tree) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in r) for r in tree.collect())


@pytest.mark.parametrize("turns_per_block", [50_000, 40])
def test_tree_equals_plain_tree(spark, monkeypatch, turns_per_block):
    monkeypatch.setattr(prefix_tree, "TURNS_PER_BLOCK", turns_per_block)
    rng = random.Random(5)
    made = {c: [(rng.choice(["user", ""]), rng.choice(["ü", "ab", ""])) for _ in range(rng.choice([0, 1, 3, 3, 6]))] for c in range(60)}
    made |= {c: [("user", "same"), ("bot", "again"), ("user", "end")] for c in range(100, 160)}       # a group of equal conversations
    made[200] = [("user", "same")] * 120                                                              # a long one
    rows = [(c, t, r or None, x or None, 9) for c, turns in made.items() for t, (r, x) in enumerate(turns)]
    rng.shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in made] + [(None,)], "conv_id long")
    found = prefix_tree.prefix_tree(spark.createDataFrame(rows + [(None, 0, "user", "no id", 1)], SCHEMA), ids)
    assert rows_of(found) == plain_tree(made)


def test_order_of_turns_and_empty_table(spark):
    rows = [(1, 5, "b", "2", 0), (1, None, "a", "1", 0), (2, 0, "a", "1", 0), (2, 0, "b", "2", 0), (2, 0, "b", "2", 0)]
    found = rows_of(prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)))
    assert found == plain_tree({1: [("a", "1"), ("b", "2")], 2: [("a", "1"), ("b", "2"), ("b", "2")]})
    assert prefix_tree.prefix_tree(spark.createDataFrame([], SCHEMA)).collect() == []


def test_role_and_text_do_not_run_together(spark):
    rows = [(1, 0, "ab", "c", 0), (2, 0, "a", "bc", 0)]
    assert [r.n_convs for r in prefix_tree.prefix_tree(spark.createDataFrame(rows, SCHEMA)).where("depth = 1").collect()] == [1, 1]
