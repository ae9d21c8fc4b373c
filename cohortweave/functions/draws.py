"""Deterministic pseudo-random values, computed by hashing a seed, a salt and a row key.

Unlike ``rand(seed)``, they are independent of partitioning and row order, so results are reproducible across task
retries, reruns and cluster sizes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, shiftrightunsigned, xxhash64

DEFAULT_SEED = 42


def uniform(key: Column | str, salt: str, seed: int) -> Column:
    """Return a uniform value in [0, 1). Different salts give independent values."""
    hashed = xxhash64(lit(f"{seed}|{salt}"), key)
    return shiftrightunsigned(hashed, 11) / float(2**53)


def uniform_index(
    key: Column | str, size: Column | int, salt: str, seed: int
) -> Column:
    """Return an integer from 0 to ``size - 1`` that is non-decreasing in :func:`uniform` for the same salt."""
    return floor(uniform(key, salt, seed) * size)
