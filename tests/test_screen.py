"""Test that single-precision candidate filtering never drops a true nearest neighbour, using synthetic points."""

import numpy as np
import pytest

from cohortweave.functions.points import Points, BlockedPointIndex

NOISE = np.random.default_rng(0).normal(size=(5000, 12))
POINTS = {
    "noise": NOISE,
    "far from the origin": NOISE + 1e4,
    "beyond single precision": NOISE * 1e25,
    "outliers": NOISE * np.where(np.arange(5000) % 97, 1, 1e5)[:, None],
    "near ties": np.sign(NOISE) + 1e-7 * NOISE[::-1],
    "fewer than asked for": NOISE[:4],
}


@pytest.mark.parametrize("name", POINTS)
def test_candidates_include_true_nearest_neighbours(name):
    points = Points(POINTS[name])
    queries = points[:100]
    query_indexes, candidate_indexes = BlockedPointIndex(points, queries).shortlist(
        queries, 6
    )
    exact_neighbours = np.linalg.norm(
        queries.dense[:, None] - points.dense, axis=2
    ).argsort(axis=1)[:, :6]
    assert all(
        set(expected) <= set(candidate_indexes[query_indexes == i])
        for i, expected in enumerate(exact_neighbours)
    )
    assert name != "noise" or len(query_indexes) < 700
