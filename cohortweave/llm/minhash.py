"""Word shingling, b-bit MinHash signatures, and multi-index hash keys for finding signatures at a small Hamming distance.

See Li and König 2010 for the signatures, and Norouzi, Punjani and Fleet 2012 for multi-index hashing.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, posexplode, xxhash64

from cohortweave.functions.segments import key_change_mask
from cohortweave.llm.batches import mix64

_SHINGLES_PER_BATCH = 512
_MAX_CHUNKS = 24


def shingle_set(text: bytes, n_words: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of a text's ``n_words``-word shingles.

    Words are split on ASCII whitespace, and A to Z are lowercased. A text with fewer than ``n_words`` words yields a
    single shingle, and a text with no words yields an empty set.
    """
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
    )
    n_words = min(n_words, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - n_words + 1]
    for offset in range(1, n_words):
        shingles = mix64(
            shingles * np.uint64(3) + word_hashes[offset : offset + len(shingles)]
        )
    shingles = np.sort(shingles)
    return shingles[key_change_mask(shingles)]


def _match_probability_bound(
    max_errors: int, n_symbols: int, similarity: float
) -> float:
    """Return a lower bound on the probability of at most ``max_errors`` mismatches in ``n_symbols`` at this similarity."""
    error_counts = range(max_errors + 1)
    return sum(
        math.comb(n_symbols, n) * (1 - similarity) ** n * similarity ** (n_symbols - n)
        for n in error_counts
    )


@dataclass(frozen=True)
class SignatureIndex:
    """Multi-index hashing of signatures with ``n_chunks`` chunks of ``chunk_symbols`` MinHash values, ``bits`` bits each.

    By the pigeonhole principle, two signatures that differ in at most :attr:`radius` symbols have a chunk with at most
    ``chunk_errors`` mismatches. Each chunk is therefore indexed once per combination of that many symbols, with those
    symbols masked out, which guarantees that every such pair shares a key.
    """

    n_chunks: int = 14
    chunk_symbols: int = 7
    chunk_errors: int = 1
    bits: int = 8
    seed: int = 0

    def __post_init__(self) -> None:
        if self.n_chunks < 1 or not 0 <= self.chunk_errors < self.chunk_symbols:
            raise ValueError(
                "an index needs a chunk, and fewer errors than symbols in it"
            )
        if not 1 <= self.bits <= 16 or self.bits * self.chunk_symbols > 63:
            raise ValueError("a symbol has 1 to 16 bits, and a chunk at most 63")

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_chance: float = 1e-5
    ) -> SignatureIndex:
        """Return the most selective small index whose false negative rate at ``similarity`` is at most ``miss_chance``."""
        for chunk_symbols in range(7, 1, -1):
            for n_chunks in range(8, _MAX_CHUNKS + 1):
                if (index := cls(n_chunks, chunk_symbols)).miss_chance(
                    similarity
                ) <= miss_chance:
                    return index
        raise ValueError(f"a similarity of {similarity} is too low for a small index")

    @property
    def n_symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.n_chunks * self.chunk_symbols

    @property
    def radius(self) -> int:
        """The largest Hamming distance at which two signatures are guaranteed to share a key."""
        return self.n_chunks * (self.chunk_errors + 1) - 1

    def miss_chance(self, similarity: float) -> float:
        """Return an upper bound on the probability that two sets with this similarity share no key."""
        return (
            1
            - _match_probability_bound(
                self.chunk_errors, self.chunk_symbols, similarity
            )
        ) ** self.n_chunks

    def plausible_distance(self, similarity: float) -> int:
        """Return a Hamming distance, at least the radius, exceeded by at most 1e-7 of pairs with this similarity."""
        distances = range(self.radius, self.n_symbols + 1)
        return next(
            limit
            for limit in distances
            if _match_probability_bound(limit, self.n_symbols, similarity) >= 1 - 1e-7
        )

    def _shifts(self) -> np.ndarray:
        return np.arange(self.chunk_symbols) * self.bits

    def sign(self, shingle_sets: list[np.ndarray]) -> pa.Array:
        """Compute the MinHash signature of each shingle set, as a list with one packed integer per chunk."""
        multipliers = (
            mix64(
                np.arange(1, self.n_symbols + 1, dtype=np.uint64)
                + np.uint64(self.seed << 32)
            )
            | 1
        )
        min_hashes = np.full(
            (len(shingle_sets), self.n_symbols), np.iinfo(np.uint64).max
        )
        for row, shingles in zip(min_hashes, shingle_sets):
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
                hashes = (
                    multipliers[:, None] * shingles[start : start + _SHINGLES_PER_BATCH]
                )
                np.minimum(row, hashes.min(axis=1), out=row)
        symbols = (
            (mix64(min_hashes) >> (64 - self.bits))
            .astype(np.int64)
            .reshape(-1, self.chunk_symbols)
        )
        offsets = np.arange(len(shingle_sets) + 1, dtype=np.int32) * self.n_chunks
        return pa.ListArray.from_arrays(
            offsets, (symbols << self._shifts()).sum(axis=1)
        )

    def symbols(self, signatures: pa.Array) -> np.ndarray:
        """Unpack signatures into a matrix with one row per signature and one column per symbol."""
        chunks = signatures.flatten().to_numpy()
        unpacked = [
            (chunks >> shift & 2**self.bits - 1).astype(np.uint16)
            for shift in self._shifts()
        ]
        return np.stack(unpacked, axis=1).reshape(-1, self.n_symbols)

    def keys(self, signatures_df: DataFrame) -> DataFrame:
        """Explode ``node`` and ``signature`` rows into one bucket ``key`` per chunk and combination of masked symbols."""
        shift_combinations = combinations(self._shifts().tolist(), self.chunk_errors)
        masks = [
            ~sum(2**self.bits - 1 << shift for shift in masked_shifts)
            for masked_shifts in shift_combinations
        ]
        chunks_df = signatures_df.select(
            "node", posexplode("signature").alias("chunk_no", "chunk")
        )
        chunks_df = chunks_df.withColumn(
            "mask", explode(lit(masks).cast("array<long>"))
        )
        key = xxhash64("chunk_no", "mask", col("chunk").bitwiseAND(col("mask")))
        return chunks_df.select("node", key.alias("key"))
