"""Principal component analysis (PCA) for very wide, possibly sparse matrices.

The covariance matrix is never materialised. Each pass over the rows multiplies it by a narrow block of vectors,
initialised at random (Halko, Martinsson and Tropp 2011). The driver computes the best components within the current
basis, and their residuals form the next block. This builds a block Krylov subspace (Musco and Musco 2015), which
needs far fewer passes than power iteration when the eigenvalues are close together.

The driver holds only a few blocks, so its memory scales with columns times components, regardless of the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from cohortweave.errors import UnusableDataError
from cohortweave.functions.draws import DEFAULT_SEED
from cohortweave.functions.matrices import row_blocks
from cohortweave.functions.numeric import moments
from cohortweave.functions.points import SparseRows
from cohortweave.operators.decomposition import N_COMPONENTS, normalize_signs
from cohortweave.operators.sparse import moments_with_zeros

# Size limit for the block of vectors broadcast in each pass. Larger blocks raise an error and are never truncated.
MAX_BLOCK_BYTES = 256 * 2**20

_N_RETAINED_BLOCKS = 3
_ZERO_TOLERANCE = 1e-10


def _multiply_by_covariance(
    df: DataFrame, n_rows: int, means: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Multiply the sample covariance matrix by ``vectors`` in one pass, keeping the rows sparse and uncentred."""
    broadcast_vectors = df.sparkSession.sparkContext.broadcast(vectors)
    projected_means = means @ vectors
    vector_cols = [f"direction_{i}" for i in range(vectors.shape[1])]

    def multiply_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partial_sum = np.zeros(broadcast_vectors.value.shape)
        for batch in batches:
            sparse_rows = SparseRows.of(batch["entries"])
            for block in row_blocks(
                len(sparse_rows), min(len(partial_sum), len(sparse_rows.indexes))
            ):
                col_indexes, matrix = sparse_rows[block].compact()
                partial_sum[col_indexes] += matrix.T @ (
                    matrix @ broadcast_vectors.value[col_indexes] - projected_means
                )
        nonzero_indexes = np.flatnonzero(partial_sum.any(axis=1))
        yield pa.record_batch(
            [nonzero_indexes, *partial_sum[nonzero_indexes].T], ["index", *vector_cols]
        )

    schema = ", ".join(["index long", *(f"{name} double" for name in vector_cols)])
    totals = (
        df.select("entries")
        .mapInArrow(multiply_partition, schema)
        .groupBy("index")
        .sum(*vector_cols)
        .toArrow()
    )
    broadcast_vectors.destroy()
    indexes, *sums = (column.to_numpy() for column in totals.columns)
    product = np.zeros(vectors.shape)
    product[indexes] = np.column_stack(sums)
    return product / (n_rows - 1)


def _orthonormalize_against_basis(vectors: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthonormalise ``vectors`` against ``basis``. The second iteration corrects rounding error."""
    for _ in range(2):
        vectors = vectors / np.maximum(
            np.linalg.norm(vectors, axis=0), np.finfo(float).tiny
        )
        left_vectors, singular_values, _ = np.linalg.svd(
            vectors - basis @ (basis.T @ vectors), full_matrices=False
        )
        vectors = left_vectors[:, singular_values > 1e-6]
    return vectors


@dataclass(frozen=True)
class WideComponents:
    """A fitted PCA: unit-length components as rows of ``loadings``, with their sample ``variances``, largest first."""

    centre: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float
    n_passes: int

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        width: int,
        k: int = N_COMPONENTS,
        *,
        tolerance: float = 1e-3,
        n_oversamples: int = 32,
        max_passes: int = 100,
        seed: int = DEFAULT_SEED,
    ) -> WideComponents:
        """Fit the top ``k`` components on staged rows of sparse ``entries`` (:mod:`.sparse`) with ``width`` columns.

        ``k`` is capped at ``min(width, n_rows - 1)``. Each component's sign is chosen so that its largest loading is
        positive. The fit converges when, for each component ``v`` with variance ``s``, the covariance matrix times
        ``v`` is within ``tolerance * s`` of ``s * v``, and raises if that takes more than ``max_passes``. Each block
        includes ``n_oversamples`` extra vectors to reduce the number of passes.
        """
        n_rows = df.count()
        k = max(min(k, width, n_rows - 1), 0)
        block_size = min(k + n_oversamples, width)
        if 8 * width * block_size > MAX_BLOCK_BYTES:
            raise UnusableDataError(
                f"{block_size} directions over {width} columns are too large to broadcast"
            )
        column_stats = (
            df.select(inline("entries")).groupBy("index").agg(*moments("value"))
        )
        column_stats = column_stats.select(
            "index", *moments_with_zeros(lit(n_rows))
        ).toArrow()
        means = np.bincount(
            column_stats["index"].to_numpy(), column_stats["mean"].to_numpy(), width
        ).astype(float)
        total_variance = float(
            column_stats["variance"].to_numpy().sum() * n_rows / max(n_rows - 1, 1)
        )
        if not k:
            return cls(means, np.empty((0, width)), np.empty(0), total_variance, 0)

        basis = cov_products = np.empty((width, 0))
        residuals = np.random.default_rng(seed).normal(size=(width, block_size))
        for n_passes in range(1, max_passes + 1):
            new_vectors = _orthonormalize_against_basis(residuals, basis)
            basis = np.hstack([basis, new_vectors])
            cov_products = np.hstack(
                [cov_products, _multiply_by_covariance(df, n_rows, means, new_vectors)]
            )
            variances, rotation = np.linalg.eigh(basis.T @ cov_products)
            variances = variances[::-1][:block_size]
            rotation = rotation[:, ::-1][:, : _N_RETAINED_BLOCKS * block_size].copy()
            basis = basis @ rotation
            cov_products = cov_products @ rotation
            residuals = cov_products[:, :block_size] - basis[:, :block_size] * variances
            thresholds = tolerance * np.abs(variances[:k]) + _ZERO_TOLERANCE * max(
                variances[0], 1.0
            )
            if (np.linalg.norm(residuals[:, :k], axis=0) <= thresholds).all():
                return cls(
                    means,
                    normalize_signs(basis[:, :k].T),
                    np.maximum(variances[:k], 0.0),
                    total_variance,
                    n_passes,
                )
        raise UnusableDataError(
            f"the components had not converged after {max_passes} passes"
        )
