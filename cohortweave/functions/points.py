"""Task-local point sets and the Euclidean distances between them. Sparse features are never fully densified."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from cohortweave.functions.matrices import row_blocks, squared_norms, to_matrix
from cohortweave.functions.segments import (
    lengths_to_offsets,
    slice_by_span,
    concat_ranges,
)

SPARSE = "sparse"
# Neighbours are sorted by distance rounded to this many decimals, then by id.
DISTANCE_DECIMALS = 9

# Squared distances from matrix products are only accurate to about 1e-15 of the squared norms, so allow a tolerance.
_ROUNDING_TOLERANCE = 1e-8
_PRODUCTS_PER_BLOCK = 2**21
_VALUES_PER_CACHE_BLOCK = 2**16
_POINTS_PER_CACHE_BLOCK = 1024
# A feature present in more than this fraction of the rows is cheaper to multiply as a dense column.
_COMMON_FEATURE_FRACTION = 1 / 16


@dataclass(frozen=True)
class SparseRows:
    """Sparse rows in a CSR-like layout: the entry count per row, plus flat ``indexes`` and ``values`` arrays."""

    lengths: np.ndarray
    indexes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, entries: pa.ListArray) -> SparseRows:
        """Build sparse rows from Arrow lists of ``index`` and ``value`` structs."""
        return cls(
            entries.value_lengths().to_numpy(),
            *(field.to_numpy() for field in entries.flatten().flatten()),
        )

    def __len__(self) -> int:
        return len(self.lengths)

    def __getitem__(self, rows: np.ndarray | slice) -> SparseRows:
        entries = concat_ranges(self._starts[rows], self.lengths[rows])
        return SparseRows(
            self.lengths[rows], self.indexes[entries], self.values[entries]
        )

    @cached_property
    def _starts(self) -> np.ndarray:
        return lengths_to_offsets(self.lengths)[:-1]

    @cached_property
    def _owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def _by_index(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(self.indexes, kind="stable")
        return self.indexes[order], self._owners[order], self.values[order]

    @cached_property
    def _common(self) -> tuple[np.ndarray, np.ndarray]:
        unique_indexes, counts = np.unique(self.indexes, return_counts=True)
        common = unique_indexes[counts > max(_COMMON_FEATURE_FRACTION * len(self), 8)]
        return common, self._columns(common)

    def _columns(self, indexes: np.ndarray) -> np.ndarray:
        matrix = np.zeros((len(self), len(indexes)))
        mask = np.isin(self.indexes, indexes)
        matrix[self._owners[mask], np.searchsorted(indexes, self.indexes[mask])] = (
            self.values[mask]
        )
        return matrix

    def compact(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct feature indexes in use and a dense matrix with one column per index."""
        unique_indexes, columns = np.unique(self.indexes, return_inverse=True)
        matrix = np.zeros((len(self), len(unique_indexes)))
        matrix[self._owners, columns] = self.values
        return unique_indexes, matrix

    def squared_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return np.bincount(self._owners, self.values**2, len(self))

    def products(self, other: SparseRows) -> np.ndarray:
        """Return pairwise dot products with ``other``. Each rare index shared by two rows costs one operation."""
        (indexes, row_ids, values), (common, columns) = other._by_index, other._common
        starts = np.searchsorted(indexes, self.indexes)
        counts = np.where(
            np.isin(self.indexes, common),
            0,
            np.searchsorted(indexes, self.indexes, "right") - starts,
        )
        products = (self._columns(common) @ columns.T).ravel()
        for block in slice_by_span(np.cumsum(counts), _PRODUCTS_PER_BLOCK):
            matches = concat_ranges(starts[block], counts[block])
            cells = (
                np.repeat(self._owners[block] * len(other), counts[block])
                + row_ids[matches]
            )
            products += np.bincount(
                cells,
                np.repeat(self.values[block], counts[block]) * values[matches],
                len(products),
            )
        return products.reshape(len(self), len(other))

    def squared_gaps(self, other: SparseRows) -> np.ndarray:
        """Return the squared distance between each row and the corresponding row of ``other``."""
        indexes = np.append(self.indexes, other.indexes)
        row_ids = np.append(self._owners, other._owners)
        width = indexes.max(initial=0) + 1
        cells, inverse = np.unique(row_ids * width + indexes, return_inverse=True)
        return np.bincount(
            cells // width,
            np.bincount(inverse, np.append(self.values, -other.values)) ** 2,
            len(self),
        )


@dataclass(frozen=True)
class ShiftedRows:
    """Sparse rows plus ``presence`` times a dense baseline, as described in :mod:`cohortweave.operators.sparse`.

    The baseline is not stored: it adds two cross terms to a dot product, each row's ``presence`` times the other
    row's ``overlap``.
    """

    entries: SparseRows
    presence: np.ndarray
    overlap: np.ndarray

    def __getitem__(self, rows: np.ndarray | slice) -> ShiftedRows:
        return ShiftedRows(self.entries[rows], self.presence[rows], self.overlap[rows])

    def squared_norms(self) -> np.ndarray:
        """Return the squared L2 norm of each row."""
        return self.entries.squared_norms() + 2 * self.presence * self.overlap

    def products(self, other: ShiftedRows) -> np.ndarray:
        """Return pairwise dot products with the rows of ``other``."""
        shifts = np.column_stack([self.presence, self.overlap]) @ np.vstack(
            [other.overlap, other.presence]
        )
        return self.entries.products(other.entries) + shifts

    def squared_gaps(self, other: ShiftedRows) -> np.ndarray:
        """Return the squared distance between each row and the corresponding row of ``other``."""
        shifts = 2 * (self.presence - other.presence) * (self.overlap - other.overlap)
        return np.maximum(self.entries.squared_gaps(other.entries) + shifts, 0.0)


@dataclass(frozen=True)
class Points:
    """Points with ``dense`` coordinates and optional additional ``sparse`` coordinates."""

    dense: np.ndarray
    sparse: ShiftedRows | None = None

    @classmethod
    def of(cls, rows: pa.Table) -> Points:
        """Build points from a non-empty table with ``features`` and an optional standardised ``sparse`` column."""
        if SPARSE not in rows.column_names:
            return cls(to_matrix(rows["features"]))
        entries, presence, overlap = rows[SPARSE].combine_chunks().flatten()
        sparse = ShiftedRows(
            SparseRows.of(entries), presence.to_numpy(), overlap.to_numpy()
        )
        return cls(to_matrix(rows["features"]), sparse)

    def __len__(self) -> int:
        return len(self.dense)

    def __getitem__(self, rows: np.ndarray | slice) -> Points:
        return Points(self.dense[rows], self.sparse and self.sparse[rows])

    @cached_property
    def _squared_norms(self) -> np.ndarray:
        return squared_norms(self.dense) + (
            self.sparse.squared_norms() if self.sparse else 0.0
        )

    @cached_property
    def _extended(self) -> np.ndarray:
        """Append the squared norm as an extra coordinate, so one matrix product ranks all points for a query."""
        return np.column_stack([self.dense, self._squared_norms])

    def shortlist(
        self, queries: Points, n: int, radii: np.ndarray | float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, point) pairs that include each query's ``n`` nearest points within its radius."""
        scores = (
            np.column_stack([-2 * queries.dense, np.ones(len(queries))])
            @ self._extended.T
        )
        if self.sparse:
            scores -= 2 * queries.sparse.products(self.sparse)
        # The n-th smallest column-group minimum is an upper bound on the n-th smallest score, and is much cheaper.
        minima = np.minimum.reduceat(
            scores, np.arange(0, len(self), max(len(self) // (4 * n), 1)), axis=1
        )
        bounds = np.minimum(
            np.sort(minima, axis=1)[:, min(n, minima.shape[1]) - 1],
            radii**2 - queries._squared_norms,
        )
        tolerance = _ROUNDING_TOLERANCE * (
            1 + queries._squared_norms + self._squared_norms.max()
        )
        return np.divmod(
            np.flatnonzero(scores <= (bounds + tolerance)[:, None]), len(self)
        )

    def nearest_of(
        self, queries: Points, rows: np.ndarray, columns: np.ndarray, n: int
    ) -> tuple[np.ndarray, ...]:
        """Return query indexes, point indexes and distances of each query's ``n`` nearest candidates.

        Candidate pairs must be distinct, and ties go to the lower point index. Distances are computed directly, so
        they stay exact for nearly identical points.
        """
        distances = np.empty(len(rows))
        max_entries = int(self.sparse.entries.lengths.max()) if self.sparse else 0
        for block in row_blocks(
            len(rows), self.dense.shape[1] + max_entries, _VALUES_PER_CACHE_BLOCK
        ):
            query_points = queries[rows[block]]
            candidates = self[columns[block]]
            sparse_term = (
                query_points.sparse.squared_gaps(candidates.sparse)
                if self.sparse
                else 0.0
            )
            distances[block] = np.sqrt(
                squared_norms(query_points.dense - candidates.dense) + sparse_term
            )
        order = np.lexsort(
            (columns, np.rint(distances * 10.0**DISTANCE_DECIMALS), rows)
        )
        top_n = order[
            np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < n
        ]
        return rows[top_n], columns[top_n], distances[top_n]


class BlockedPointIndex:
    """A large point set split into blocks that fit the CPU cache, for searching with successive query batches.

    Dot products use float32 when the spread of the points allows it. They only prune points that are too far away
    even under the worst-case rounding error, so the search stays exact.
    """

    def __init__(self, points: Points, queries: Points) -> None:
        norms = points._squared_norms
        error = (points.dense.shape[1] + 8) * float(np.finfo(np.float32).eps)
        spread = np.median(
            squared_norms(points.dense[:_POINTS_PER_CACHE_BLOCK] - points.dense[-1])
        )
        in_range = max(norms.max(), queries._squared_norms.max()) < 1e30
        use_float32 = (
            not points.sparse
            and in_range
            and 100 * error * (1 + np.median(norms)) < spread
        )
        self._type, self._error = (
            (np.float32, error) if use_float32 else (np.float64, _ROUNDING_TOLERANCE)
        )
        self._norms = norms
        self._floor = 1 if use_float32 else 1 + norms.max()
        self._pieces = []
        for start in range(0, len(points), _POINTS_PER_CACHE_BLOCK):
            block = points[start : start + _POINTS_PER_CACHE_BLOCK]
            augmented = np.vstack(
                [block.dense.T, (1 - self._error) * block._squared_norms]
            ).astype(self._type)
            self._pieces.append((start, augmented, block.sparse))

    def shortlist(self, queries: Points, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate (query, point) pairs that include each query's ``n`` nearest points."""
        query_matrix = np.column_stack(
            [-2 * queries.dense, np.ones(len(queries))]
        ).astype(self._type)
        tolerance = 2 * self._error * (self._floor + queries._squared_norms)
        candidates = []
        bounds = np.full(len(queries), np.inf, self._type)
        for block_number, (start, augmented, sparse) in enumerate(
            self._pieces, start=1
        ):
            scores = query_matrix @ augmented
            if sparse:
                scores -= 2 * queries.sparse.products(sparse)
            if block_number == 1 and n < scores.shape[1]:
                upper_scores = scores + 2 * self._error * self._norms[: scores.shape[1]]
                bounds[:] = (
                    np.partition(upper_scores, n - 1, axis=1)[:, n - 1] + tolerance
                )
            rows, columns = np.divmod(
                np.flatnonzero(scores <= bounds[:, None]), scores.shape[1]
            )
            candidates.append((rows, columns + start, scores[rows, columns]))
            # Tighten the bounds each time the number of scanned points doubles, and after the last block.
            if block_number.bit_count() == 1 or block_number == len(self._pieces):
                rows, columns, lower_scores = map(np.concatenate, zip(*candidates))
                upper_scores = lower_scores + 2 * self._error * self._norms[columns]
                order = np.lexsort((upper_scores, rows))
                nth = order[
                    np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
                    == n - 1
                ]
                bounds[rows[nth]] = upper_scores[nth] + tolerance[rows[nth]]
                in_bounds = lower_scores <= bounds[rows]
                candidates = [
                    (rows[in_bounds], columns[in_bounds], lower_scores[in_bounds])
                ]
        return candidates[0][:2]
