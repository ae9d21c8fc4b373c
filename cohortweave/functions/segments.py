"""Helpers for variable-length segments stored contiguously in one NumPy array, like Arrow lists and strings."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def key_change_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any of ``keys`` differs from the previous row."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def slice_by_span(positions: np.ndarray, size: int) -> Iterator[slice]:
    """Split ascending ``positions`` into slices that each span less than ``size``."""
    bounds = [
        *np.flatnonzero(key_change_mask(positions // size)).tolist(),
        len(positions),
    ]
    return map(slice, bounds, bounds[1:])
