"""Vectorized tokenization of a batch of texts into flat word arrays, with no per-word Python loop."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortweave.functions.segments import lengths_to_offsets, concat_ranges
from cohortweave.llm.batches import binary_array

WHITE_SPACE = b" \t\n\x0b\x0c\r"


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``byte_values``."""
    lookup_table = np.zeros(256, bool)
    lookup_table[list(byte_values)] = True
    return lookup_table[data]


def join_parts(parts: pa.Array, lengths: np.ndarray, separator: bytes) -> pa.Array:
    """Join consecutive binary ``parts`` with ``separator``, in groups of the sizes given by ``lengths``."""
    lists = pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), parts
    )
    return pc.binary_join(lists, pa.scalar(separator, parts.type))


def extract_phrases(
    words: pa.Array, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return the space-joined phrases of ``lengths`` words that begin at ``starts``. Phrases may overlap."""
    return join_parts(words.take(concat_ranges(starts, lengths)), lengths, b" ")


@dataclass(frozen=True)
class TokenizedWords:
    """All words of a batch in order: their ``values``, byte offsets (``starts``, ``ends``) and source ``rows``."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, separators: bytes = WHITE_SPACE
    ) -> TokenizedWords:
        """Tokenize texts, as returned by :func:`~cohortweave.llm.batches.byte_view`, on the ASCII ``separators``."""
        in_word = ~is_any_of(data, separators)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        rows = np.repeat(
            np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets))
        )
        return cls(
            binary_array(data[in_word], lengths_to_offsets(ends - starts)),
            starts,
            ends,
            rows,
        )

    def __len__(self) -> int:
        return len(self.starts)
