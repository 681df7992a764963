"""Embedding operators against plain numpy on all pairs. The vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from subledger.llm.similar_vectors import link_similar
from subledger.llm.whitening import fit_whitening, identity_error, whitened

SCHEMA = "vec_id long, vector array<double>, node string"


def groups_of_all_pairs(vectors: np.ndarray, cosine: float) -> tuple[list[int], list[int]]:
    rows = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = rows @ rows.T >= cosine
    smallest = np.arange(len(rows))
    while True:
        step = np.where(near, smallest, len(rows)).min(axis=1)
        if (step == smallest).all():
            return (near.sum(axis=1) - 1).tolist(), smallest.tolist()
        smallest = step


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(3)
    centers = rng.standard_normal((4, 24))
    tight = centers[0] + 0.05 * rng.standard_normal((150, 24))
    loose = centers[1] + 0.33 * rng.standard_normal((150, 24))          # some of these pairs are linked, some are not
    vectors = np.concatenate([rng.standard_normal((200, 24)), tight, loose, np.repeat(centers[2:3], 40, axis=0), 7 * centers[2:3]])
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    found = sorted(link_similar(spark.createDataFrame(rows, SCHEMA)).collect())
    links, components = groups_of_all_pairs(vectors, 0.9)
    assert [r.vec_id for r in found] == list(range(len(vectors)))
    assert all(r.n_links <= n for r, n in zip(found, links))
    assert sum(r.n_links for r in found) >= 0.97 * sum(links)
    assert np.mean([r.component_id == c for r, c in zip(found, components)]) > 0.98
    assert all(r.stays == (r.component_id == r.vec_id) for r in found)


def test_unusable_vectors_and_repeated_rows(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [None, 1.0], [nan, 1.0], [inf, 1.0]]
    rows = [(i, v if v is None or len(v) else None, None) for i, v in enumerate(odd)]
    rows += [(20, [1.0, 2.0], "a"), (20, [1.0, 2.0], "a"), (None, [2.0, 4.0], "b"), (30, [-1.0, 5.0], "c")]
    found = link_similar(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(((r.vec_id if r.vec_id is not None else -1), r.n_links, r.component_id) for r in found) == [
        (-1, 2, 20), *((i, 0, i) for i in range(6)), (20, 2, 20), (20, 2, 20), (30, 0, 30)]
    assert sum(r.stays for r in found) == 8
    assert link_similar(spark.createDataFrame([], SCHEMA)).collect() == []
    with pytest.raises(ValueError, match="equally long"):
        link_similar(spark.createDataFrame([(1, [1.0], ""), (2, [1.0, 2.0], "")], SCHEMA))


def test_whitening_of_uneven_and_missing_directions(spark):
    rng = np.random.default_rng(4)
    rows = rng.standard_normal((300, 5)) * np.array([1e4, 1.0, 1e-2, 1.0, 1.0]) + 1e5
    rows[:, 3] = rows[:, 1]                                             # no variance of its own
    rows[:, 4] = 7.0                                                    # no variance at all
    table = spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(rows)], SCHEMA)
    fitted = fit_whitening(table)
    assert len(fitted.components) == 3
    variances = np.linalg.eigvalsh(np.cov(rows.T, bias=True))[::-1][:3]
    assert np.allclose(fitted.variances, variances, rtol=1e-5) and np.isclose(fitted.explained.sum(), 1)
    assert identity_error(table, fitted) < 1e-6
    out = np.array([r.vector for r in whitened(table, fitted).orderBy("vec_id").collect()])
    assert out.shape == (300, 3) and np.allclose(np.cov(out.T, bias=True), np.eye(3), atol=1e-6)


@pytest.mark.parametrize("rows", [[], [(1, [1.0, 2.0], "")], [(1, [1.0, 2.0], ""), (1, [1.0, 2.0], None)]])
def test_whitening_without_variance_has_no_components(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    fitted = fit_whitening(table)
    assert len(fitted.components) == 0 and identity_error(table, fitted) == 0
    assert [r.vector for r in whitened(table, fitted).collect()] == [[]] * len(rows)
