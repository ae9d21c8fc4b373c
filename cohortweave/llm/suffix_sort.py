"""NumPy routines for finding repeated windows: bucket suffixes by minimizer hash, then radix sort each bucket.

A *window* is the first ``width`` bytes of a suffix. A *run* is a sequence of consecutive windows in one text,
represented by its start position and window count.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cohortweave.functions.segments import key_change_mask, slice_by_span, concat_ranges
from cohortweave.llm.batches import mix64

DIGIT_BYTES = 8
MAX_RUN_WINDOWS = 2**14

_BLOCK_BYTES = 2**15
_POSITION_BITS = 24


@dataclass(frozen=True)
class Runs:
    """Runs of windows sharing a minimizer hash (``digits``). Only runs with ``may_recur`` set can contain duplicates."""

    starts: np.ndarray
    n_windows: np.ndarray
    digits: np.ndarray
    may_recur: np.ndarray


def _words(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a big-endian integer, which preserves lexicographic order."""
    return np.ndarray(len(data) - DIGIT_BYTES + 1, ">u8", data, strides=1).astype(
        np.uint64
    )


def _hash_ngrams(data: np.ndarray, gram: int) -> np.ndarray:
    hashes, span = mix64(_words(data)), DIGIT_BYTES
    while span < gram:
        step = min(span, gram - span)
        hashes = mix64(hashes[:-step] * np.uint64(3) + hashes[step:])
        span += step
    return hashes


def _sliding_argmin(hashes: np.ndarray, length: int) -> np.ndarray:
    """Return the position of the leftmost minimum in each ``length`` consecutive hashes, comparing high bits only."""
    position_mask = np.uint64(2**_POSITION_BITS - 1)
    minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < length:
        step = min(span, length - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span += step
    return (minima & position_mask).view(np.int64)


def split_runs(
    data: np.ndarray, starts: np.ndarray, n_windows: np.ndarray, width: int, gram: int
) -> Runs:
    """Split runs of ``data``, given in ascending order, wherever the minimizer hash of their windows changes.

    A window's minimizer hash is the smallest hash of its ``gram``-byte substrings. It depends only on the window's
    content, so equal windows get the same hash. Adjacent windows usually share it, so a run's bytes are shuffled together.
    """
    n_chunks = -(-n_windows // MAX_RUN_WINDOWS)
    chunk_starts = (
        np.repeat(starts, n_chunks)
        + concat_ranges(np.zeros_like(starts), n_chunks) * MAX_RUN_WINDOWS
    )
    chunk_ends = np.minimum(
        chunk_starts + MAX_RUN_WINDOWS, np.repeat(starts + n_windows, n_chunks)
    )

    results = [(starts[:0], starts[:0], np.empty(0, np.int64), np.empty(0, bool))]
    for block in slice_by_span(chunk_starts, _BLOCK_BYTES):
        block_offset = chunk_starts[block][0]
        local_starts = chunk_starts[block] - block_offset
        local_ends = chunk_ends[block] - block_offset
        hashes = _hash_ngrams(
            data[block_offset : block_offset + local_ends[-1] + width - 1], gram
        )
        minimizer_positions = _sliding_argmin(hashes, width - gram + 1)

        is_boundary = key_change_mask(minimizer_positions)
        is_boundary[local_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_ids = np.searchsorted(local_starts, boundaries, "right") - 1
        in_chunk = boundaries < local_ends[chunk_ids]
        boundaries = boundaries[in_chunk]
        chunk_ids = chunk_ids[in_chunk]

        minimizer_hashes = hashes[minimizer_positions[boundaries]].view(np.int64)
        run_heads = np.flatnonzero(key_change_mask(minimizer_hashes, chunk_ids))
        run_ends = np.minimum(
            np.append(boundaries[run_heads[1:]], local_ends[-1]),
            local_ends[chunk_ids[run_heads]],
        )
        has_repeated_minimizer = np.diff(run_heads, append=len(boundaries)) > 1
        results.append(
            (
                block_offset + boundaries[run_heads],
                run_ends - boundaries[run_heads],
                minimizer_hashes[run_heads],
                has_repeated_minimizer,
            )
        )
    return Runs(*map(np.concatenate, zip(*results)))


def sort_suffixes(
    data: np.ndarray, order: np.ndarray, is_group_start: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes within the given groups, using an MSD radix sort.

    ``order`` holds the suffix positions, and ``is_group_start`` marks the first suffix of each group. Each pass compares
    the next eight bytes and sorts only the groups in which they differ. Returns updated copies of both arrays, in which
    each group is exactly one set of equal windows. The sort is stable.
    """
    words = _words(data)
    order = order.copy()
    is_group_start = is_group_start.copy()
    for offset in range(0, depth, DIGIT_BYTES):
        digits = words[min(offset, depth - DIGIT_BYTES) :].take(order)
        mismatches = np.flatnonzero((digits[1:] != digits[:-1]) & ~is_group_start[1:])
        if not len(mismatches):
            continue
        bounds = np.append(np.flatnonzero(is_group_start), len(order))
        groups = np.searchsorted(bounds, mismatches, "right") - 1
        groups = groups[key_change_mask(groups)]
        sizes = bounds[groups + 1] - bounds[groups]
        indices = concat_ranges(bounds[groups], sizes)
        sorted_indices = indices[
            np.lexsort((digits[indices], np.repeat(groups, sizes)))
        ]
        order[indices] = order[sorted_indices]
        is_group_start[indices] |= key_change_mask(digits[sorted_indices])
    return order, is_group_start


def find_consecutive_runs(
    positions: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of maximal runs of consecutive ``positions``, which must all be below ``size``."""
    mask = np.zeros(size + 2, bool)
    mask[positions + 1] = True
    edges = np.flatnonzero(mask[1:] != mask[:-1])
    return edges[::2], edges[1::2] - edges[::2]
