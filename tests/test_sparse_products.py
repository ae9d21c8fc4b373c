"""Test dot products of synthetic sparse rows against dense matrix multiplication."""

import numpy as np
import pytest

from cohortweave.functions.points import SparseRows


def test_dot_products_match_dense_for_common_and_rare_indexes():
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(300, 50)) * (
        rng.random((300, 50)) < np.where(np.arange(50) % 10, 0.02, 0.6)
    )
    sparse_rows = SparseRows(
        (matrix != 0).sum(axis=1), matrix.nonzero()[1], matrix[matrix != 0]
    )
    assert sparse_rows[:40].products(sparse_rows) == pytest.approx(
        matrix[:40] @ matrix.T
    )
    assert sparse_rows._common[0].tolist() == [0, 10, 20, 30, 40]
