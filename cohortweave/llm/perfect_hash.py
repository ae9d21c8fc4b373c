"""A minimal perfect hash of 128-bit keys, as a cascade of bit arrays (Limasset, Rizk, Chikhi and Peterlongo 2017).

Each level has two bits per remaining key. Keys that hash to a bit without a collision set that bit, and colliding keys
move on to the next level. A key's slot is the rank of its bit (the number of set bits before it), so ``n`` keys map to
slots 0 to ``n - 1``. This takes about 3.3 bits per key, and the keys themselves are not stored.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from cohortweave.functions.segments import lengths_to_offsets
from cohortweave.llm.batches import mix64

_KEYS_PER_WORD = 32


def _bit_positions(keys: np.ndarray, level: int, n_words: int) -> np.ndarray:
    hashes = mix64(keys[:, 0] ^ mix64(keys[:, 1] + np.uint64(level)))
    return (hashes % np.uint64(64 * n_words)).astype(np.int64)


class PerfectHash:
    """A minimal perfect hash stored as the concatenated 64-bit ``words`` of all levels. Keys are rows of two uint64s."""

    def __init__(self, words: np.ndarray, level_words: Sequence[int]) -> None:
        self.words = words
        self.level_words = list(level_words)
        self._bits_before = lengths_to_offsets(np.bitwise_count(words))

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build the hash from distinct keys. The result does not depend on their order."""
        if len(np.unique(keys, axis=0)) < len(keys):
            raise ValueError("the keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            n_words = -(-len(keys) // _KEYS_PER_WORD)
            positions = _bit_positions(keys, len(levels), n_words)
            has_one_key = np.bincount(positions, minlength=64 * n_words) == 1
            levels.append(np.packbits(has_one_key, bitorder="little").view("<u8"))
            keys = keys[~has_one_key[positions]]
        return cls(
            np.concatenate([np.empty(0, "<u8"), *levels]),
            [len(level) for level in levels],
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up the slot of each key. An unknown key maps to -1 or to another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        word_offset = 0
        for level, n_words in enumerate(self.level_words):
            word_indices, bit_indices = np.divmod(
                _bit_positions(keys[pending], level, n_words) + 64 * word_offset, 64
            )
            words = self.words[word_indices]
            bit_masks = np.uint64(1) << bit_indices.astype(np.uint64)
            is_set = (words & bit_masks) != 0
            slots[pending[is_set]] = (
                self._bits_before[word_indices]
                + np.bitwise_count(words & (bit_masks - 1))
            )[is_set]
            pending = pending[~is_set]
            word_offset = word_offset + n_words
        return slots
