"""Exact pattern matching by convolution, using number-theoretic transforms (NTT, Pollard 1971) to avoid floating point.

The sum of squared differences between a block and a slice of a window is zero if and only if the two are equal. The
cross terms for all shifts are computed with a single convolution (Clifford and Clifford 2007).
"""

from __future__ import annotations

import math

import numpy as np

# (prime, primitive root) pairs. Primes are below 2^32 so that products fit in 64 bits. All support 2^27-point transforms.
PRIMES = ((3 * 2**30 + 1, 5), (13 * 2**28 + 1, 3), (29 * 2**27 + 1, 3))


def _modular_powers(base: int, count: int, prime: int) -> np.ndarray:
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate(
            [powers, powers * pow(base, len(powers), prime) % prime]
        )
    return powers


def transform(values: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Compute the NTT of each column of unsigned residues. The number of rows must be a power of two."""
    size, n_columns = values.shape
    if (prime - 1) % size:
        raise ValueError(f"there is no transform of {size} points modulo {prime}")
    twiddles = _modular_powers(pow(root, (prime - 1) // size, prime), size // 2, prime)
    values = values.reshape(1, -1)
    while len(values) < size:
        evens, odds = np.hsplit(values, 2)
        odds = odds * twiddles[:: size // (2 * len(values)), None] % prime
        values = np.vstack([evens + odds, evens + (prime - odds)])
        # Reduce modulo the prime. For smaller values the unsigned subtraction wraps around, so the minimum ignores it.
        np.minimum(values, values - np.uint64(prime), out=values)
    return values.reshape(size, n_columns)


def squared_differences(
    blocks: np.ndarray, windows: np.ndarray, prime: int, root: int
) -> np.ndarray:
    """Compute the sum of squared differences between block and window, modulo ``prime``, for each column and shift."""
    blocks, windows = blocks % prime, windows % prime
    block_size = len(blocks)
    ntt_size = 1 << (len(windows) - 1).bit_length()

    def pad_and_transform(values: np.ndarray) -> np.ndarray:
        return transform(
            np.pad(values, ((0, ntt_size - len(values)), (0, 0))), prime, root
        )

    spectra = pad_and_transform(blocks[::-1]) * pad_and_transform(windows) % prime
    cross_terms = (
        transform(spectra, prime, pow(root, -1, prime))[block_size - 1 : len(windows)]
        * pow(ntt_size, -1, prime)
        % prime
    )
    cumulative_squares = np.pad(
        np.cumsum(windows * windows % prime, axis=0), ((1, 0), (0, 0))
    )
    block_squares = (blocks * blocks % prime).sum(axis=0)
    return (
        cumulative_squares[block_size:]
        - cumulative_squares[:-block_size]
        + block_squares
        + 2 * (prime - cross_terms)
    ) % prime


def find_occurrences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return a mask of the shifts (rows) at which each column of unsigned ``blocks`` matches that column of ``windows``.

    Primes are added until their product exceeds the largest possible sum, so a sum divisible by all of them is zero.
    """
    max_sum = len(blocks) * int(max(blocks.max(), windows.max())) ** 2
    for n_primes in range(1, len(PRIMES) + 1):
        if math.prod(prime for prime, _ in PRIMES[:n_primes]) > max_sum:
            return np.all(
                [
                    squared_differences(blocks, windows, *ntt_params) == 0
                    for ntt_params in PRIMES[:n_primes]
                ],
                axis=0,
            )
    raise ValueError("the values are too large for an exact convolution")
