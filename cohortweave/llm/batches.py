"""Helpers for the work that tasks do on Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cohortweave.functions.segments import key_change_mask, slice_by_span

SLICE_BYTES = 2**20


def byte_view(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries without nulls, back to back, and the offsets that divide them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`byte_view`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Permute unsigned 64-bit values so that every bit depends on all others (the finaliser of SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def group_starts(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """The first row of each group of a batch that is sorted by the integer columns ``keys``."""
    return np.flatnonzero(key_change_mask(*(batch[key].to_numpy() for key in keys)))


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Recut batches that are sorted by ``keys`` so that no group lies in two. The caller bounds the groups."""
    unfinished = None
    for batch in filter(len, batches):
        batch = batch if unfinished is None else pa.concat_batches([unfinished, batch])
        last = group_starts(batch, keys)[-1]
        if last:
            yield batch[:last]
        unfinished = batch[last:]
    if unfinished is not None:
        yield unfinished


def map_texts(
    function: Callable[[pa.Array], pa.Array], result_type: str, texts: Column
) -> Column:
    """Apply ``function`` to texts without nulls, about a megabyte at a time. A longer text is handed over whole."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for rows in slice_by_span(byte_view(batch)[1][:-1], SLICE_BYTES):
                yield function(batch[rows])

    return arrow_udf(apply, result_type)(texts)
