"""Find and collapse consecutively repeated word sequences, such as generation loops and keyword stuffing.

In a run of period ``q``, at least ``q`` consecutive words recur ``q`` words later. If a text is split into blocks of
``b`` words, any ``2b - 1`` consecutive words contain a full block. So for block sizes ``b = 1, 2, 4, ...``, convolution
is used to search for each block at offsets ``2b - 1`` to ``4b - 2``, which covers every period once. Each match gives a
candidate period, and is extended in both directions for as long as words that far apart are equal.

The worst case is ``O(n log^2 n)`` for a text of ``n`` words. Rows are independent, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cohortweave.functions.matrices import to_list_array
from cohortweave.functions.segments import (
    key_change_mask,
    lengths_to_offsets,
    slice_by_span,
)
from cohortweave.llm import ntt
from cohortweave.llm.batches import binary_array, byte_view, map_texts
from cohortweave.llm.columns import text_of, with_struct_fields
from cohortweave.llm.word_arrays import TokenizedWords

MIN_RUN_WORDS = 12

_BLOCK_WORDS_PER_BATCH = 2**14
_RESULT_TYPE = "n_words long, runs array<struct<start:long,length:long,period:long>>, n_dropped long, collapsed binary"


@dataclass(frozen=True)
class _EncodedWords:
    """The concatenated words of a batch of texts, encoded as integers.

    ``names`` are word ids, shared by equal words within a text but never across texts. ``codes`` are the same ids
    renumbered from 1 in each text, which keeps convolution values small. ``recurs_in`` is the distance to the word's
    next occurrence, and ``text_ends`` is the end offset of its text.
    """

    names: np.ndarray
    codes: np.ndarray
    recurs_in: np.ndarray
    text_ends: np.ndarray

    @classmethod
    def of(cls, words: TokenizedWords) -> _EncodedWords:
        keys = (
            words.rows * len(words)
            + words.values.dictionary_encode().indices.to_numpy()
        )
        order = np.argsort(keys, kind="stable")
        is_new_key = key_change_mask(keys[order])
        word_ids = np.empty(len(words), np.int64)
        next_distances = np.full(len(words), np.iinfo(np.int64).max)
        word_ids[order] = np.cumsum(is_new_key)
        next_distances[order[:-1][~is_new_key[1:]]] = np.diff(order)[~is_new_key[1:]]
        text_offsets = lengths_to_offsets(np.bincount(words.rows))
        codes = word_ids - word_ids[order[text_offsets[words.rows]]] + 1
        return cls(
            word_ids,
            codes.astype(np.uint64),
            next_distances,
            text_offsets[words.rows + 1],
        )

    def seeds(self, block_size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the starts and match distances of blocks that recur in their search window.

        When adjacent blocks match at the same distance, only the first is needed.
        """
        min_distance = 2 * block_size - 1
        max_distance = 4 * block_size - 2
        starts = np.arange(0, len(self.names), block_size)
        # Skip the transform if a block's window is past the end of its text, or one of its words does not recur in range.
        can_recur = np.maximum.reduceat(self.recurs_in, starts) <= max_distance
        starts = starts[
            can_recur & (starts + min_distance + block_size <= self.text_ends[starts])
        ]
        for batch_slice in slice_by_span(
            np.arange(len(starts)) * block_size, _BLOCK_WORDS_PER_BATCH
        ):
            batch_starts = starts[batch_slice]
            positions = (
                batch_starts
                + np.arange(min_distance, max_distance + block_size)[:, None]
            )
            windows = np.where(
                positions < self.text_ends[batch_starts],
                self.codes.take(positions, mode="clip"),
                0,
            )
            matches = ntt.find_occurrences(
                self.codes[batch_starts + np.arange(block_size)[:, None]], windows
            )
            matches[:, 1:] &= ~(matches[:, :-1] & (np.diff(batch_starts) == block_size))
            shifts, columns = np.nonzero(matches)
            yield batch_starts[columns], min_distance + shifts


class _CommonExtensionIndex:
    """Answers longest common extension queries exactly, in logarithmic time (Karp, Miller and Rosenberg 1972).

    Level ``k`` assigns an id to the ``2^k`` words starting at each position. Unique or out-of-bounds spans get id 0.
    """

    def __init__(self, word_ids: np.ndarray) -> None:
        self._levels: list[np.ndarray] = []
        positions = np.arange(len(word_ids))
        keys = word_ids
        while len(positions):
            _, codes, counts = np.unique(keys, return_inverse=True, return_counts=True)
            level = np.zeros(len(word_ids) + 1, np.int32)
            width = 1 << len(self._levels)
            level[positions] = np.where(counts[codes] > 1, codes + 1, 0)
            self._levels.append(level)
            positions = positions[
                (level[positions] > 0) & (level[positions + width] > 0)
            ]
            keys = (
                level[positions].astype(np.int64) * len(level)
                + level[positions + width]
            )

    def extend(
        self, seeds: np.ndarray, distances: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the longest span around each seed in which words ``distances`` apart are equal."""
        starts, ends = seeds.copy(), seeds.copy()
        for power, level in reversed(list(enumerate(self._levels))):
            ends += (
                (level[ends] > 0) & (level[ends] == level[ends + distances])
            ) << power
            new_starts = np.maximum(starts - (1 << power), -1)
            starts -= (
                (level[new_starts] > 0)
                & (level[new_starts] == level[new_starts + distances])
            ) << power
        return starts, ends + distances


def find_runs(
    words: TokenizedWords, min_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and periods of all runs, sorted by start and period. Word offsets span the whole batch."""
    run_batches = [np.empty((3, 0), np.int64)]
    if len(words):
        encoded = _EncodedWords.of(words)
        extension_index = _CommonExtensionIndex(encoded.names)
        max_text_words = int(np.bincount(words.rows).max())
        for power in range(((max_text_words + 2) // 4).bit_length()):
            for seeds, distances in encoded.seeds(1 << power):
                starts, ends = extension_index.extend(seeds, distances)
                is_run = ends - starts >= np.maximum(min_words, 2 * distances)
                run_batches.append(np.stack([starts, ends, distances])[:, is_run])
    runs = np.hstack(run_batches)
    # Multiples of a run's period produce the same span, so deduplicate by span and keep the smallest distance.
    runs = runs[:, np.lexsort(runs[::-1])]
    runs = runs[:, key_change_mask(runs[0], runs[1])]
    return tuple(runs[:, np.lexsort((runs[2], runs[0]))])


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, starts, 1)
    np.add.at(deltas, ends, -1)
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def _collapse_batch(texts: pa.Array, min_words: int) -> pa.Array:
    data, offsets = byte_view(texts)
    words = TokenizedWords.of(data, offsets)
    starts, ends, periods = find_runs(words, min_words)
    count_per_text = partial(np.bincount, minlength=len(texts))
    n_words = count_per_text(words.rows)
    run_rows = words.rows[starts]
    runs = [starts - lengths_to_offsets(n_words)[run_rows], ends - starts, periods]
    dropped = np.flatnonzero(_coverage_mask(starts + periods, ends, len(words)))
    drop_starts = words.ends[dropped - 1]
    drop_ends = words.ends[dropped]
    collapsed_offsets = offsets - lengths_to_offsets(
        count_per_text(words.rows[dropped], drop_ends - drop_starts).astype(np.int64)
    )
    columns = {
        "n_words": n_words,
        "runs": to_list_array(
            pa.StructArray.from_arrays(runs, ["start", "length", "period"]),
            count_per_text(run_rows),
        ),
        "n_dropped": count_per_text(words.rows[dropped]),
        "collapsed": binary_array(
            data[~_coverage_mask(drop_starts, drop_ends, len(data))], collapsed_offsets
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_RUN_WORDS, *, text_col: str = "text"
) -> DataFrame:
    """Add each text's ``n_words``, its ``runs``, the number of words removed (``n_dropped``) and the ``collapsed`` text.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic span of ``length`` words
    beginning at word ``start`` (0-based). It has at least ``min_words`` words and is at least twice as long as its
    smallest ``period``. Runs may overlap or nest, and are sorted by start and then period. A word is dropped, along with
    the whitespace before it, if it falls after the first period of any run. The rest of the text is unchanged.

    A null or empty text has no words and no runs, and collapses to an empty string. Texts are searched in full for
    every period, regardless of length. Duplicate rows get identical results, and empty input gives empty output. Input
    columns with the same name as an output column are overwritten; all others pass through.
    """
    result_struct = map_texts(
        partial(_collapse_batch, min_words=min_words),
        _RESULT_TYPE,
        text_of(text_col).cast("binary"),
    )
    return with_struct_fields(docs, result_struct).withColumn(
        "collapsed", col("collapsed").cast("string")
    )
