"""Physicochemical descriptors of protein sequences as column expressions.

Descriptors other than the instability index are derived from the 20 residue counts, so sequences are never exploded
into rows. Lookup tables of constants are passed as arguments; a descriptor is null if its sequence needs a constant
that is missing from the table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    concat,
    decode,
    get,
    left,
    lit,
    log10,
    octet_length,
    position,
    regexp_replace,
    replace,
    right,
    split,
    struct,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

from cohortweave.functions.arrays import array_sum, constant_array

ALPHABET = "ACDEFGHIKLMNPQRSTVWY"
WATER_MASS = 18.0153
# Default pK values for terminal residues without a specific value, and the pH range to search.
DEFAULT_PK_N_TERMINAL = 7.5
DEFAULT_PK_C_TERMINAL = 3.55
PH_RANGE = (4.05, 12.0)
_BISECTION_STEPS = 20


def keep_standard_residues(sequence: Column | str) -> Column:
    """Upper-case the sequence and keep only the 20 standard residues. Other characters are dropped, not converted."""
    return upper(regexp_replace(sequence, f"[^{ALPHABET}{ALPHABET.lower()}]+", ""))


def residue_counts(sequence: Column) -> Column:
    """Count the occurrences of each ``ALPHABET`` residue in a cleaned sequence."""
    length = octet_length(sequence)
    return transform(
        constant_array(ALPHABET, "string"),
        lambda r: length - octet_length(replace(sequence, r)),
    )


def count_residues_in(counts: Column, residues: str) -> Column:
    """Return the total count of the given ``residues``."""
    return sum(counts[ALPHABET.index(residue)] for residue in residues)


def weighted_residue_sum(counts: Column, weights: Mapping[str, float]) -> Column:
    """Sum the per-residue weights over all positions of the sequence."""
    constants = constant_array((weights.get(residue) for residue in ALPHABET), "double")
    return array_sum(
        zip_with(
            counts, constants, lambda n, weight: when(n == 0, 0.0).otherwise(n * weight)
        )
    )


def molecular_weight(
    counts: Column, length: Column, masses: Mapping[str, float]
) -> Column:
    """Return the total mass of the free amino acids minus one water molecule per peptide bond."""
    return weighted_residue_sum(counts, masses) - (length - 1) * WATER_MASS


def instability(sequence: Column, pair_weights: Mapping[str, float]) -> Column:
    """Compute the instability index (Guruprasad et al. 1990) of a cleaned sequence.

    The index is ``10 / length`` times the sum of the weights of all adjacent residue pairs.

    Two ASCII letters decoded as UTF-16 form one character, whose code point indexes the pair's weight. This keeps the
    cost linear, whereas extracting each pair as a substring would rescan the string from the start.
    """
    min_code, max_code = (
        int.from_bytes(2 * letter.encode(), "big")
        for letter in (min(ALPHABET), max(ALPHABET))
    )
    by_code = (
        pair_weights.get(code.to_bytes(2, "big").decode("latin-1"))
        for code in range(min_code, max_code + 1)
    )
    weights = constant_array(by_code, "double")
    seq_bytes = sequence.cast("binary")
    length = octet_length(sequence)
    odd_pairs = substr(seq_bytes, lit(1), length - length % 2)
    even_pairs = substr(seq_bytes, lit(2), length - 2 + length % 2)
    pairs = split(decode(concat(odd_pairs, even_pairs), "UTF-16BE"), "")
    total = aggregate(
        pairs, lit(0.0), lambda acc, pair: acc + get(weights, F.ascii(pair) - min_code)
    )
    return when(length > 1, 10.0 * total / length).otherwise(0.0)


def _lookup_residue_constant(
    residue: Column, constants: Mapping[str, float], default: float
) -> Column:
    by_letter = constant_array(
        (constants.get(letter, default) for letter in ALPHABET), "double"
    )
    return get(by_letter, position(residue, lit(ALPHABET)) - 1)


def isoelectric_ph(
    sequence: Column,
    counts: Column,
    *,
    pk_positive: Mapping[str, float],
    pk_negative: Mapping[str, float],
    pk_first: Mapping[str, float],
    pk_last: Mapping[str, float],
) -> Column:
    """Compute the isoelectric point (Bjellqvist et al. 1993) of a cleaned sequence, clamped to ``PH_RANGE``.

    The bisection runs on ``10 ** pH``, so each step is a multiplication and the charge needs no exponentiation.
    """
    min_ph, max_ph = PH_RANGE
    factors = [
        10 ** ((max_ph - min_ph) / 2 ** (step + 2)) for step in range(_BISECTION_STEPS)
    ]
    initial_state = struct(
        lit(10 ** ((min_ph + max_ph) / 2)).alias("x"),
        F.pow(
            10.0,
            _lookup_residue_constant(
                left(sequence, lit(1)), pk_first, DEFAULT_PK_N_TERMINAL
            ),
        ).alias("k_first"),
        F.pow(
            10.0,
            _lookup_residue_constant(
                right(sequence, lit(1)), pk_last, DEFAULT_PK_C_TERMINAL
            ),
        ).alias("k_last"),
    )

    def bisect(state: Column, factor: Column) -> Column:
        x = state["x"]
        k_first = state["k_first"]
        k_last = state["k_last"]
        positive = [(1, k_first)] + [
            (count_residues_in(counts, residue), 10**pk)
            for residue, pk in pk_positive.items()
        ]
        negative = [(1, k_last)] + [
            (count_residues_in(counts, residue), 10**pk)
            for residue, pk in pk_negative.items()
        ]
        is_positive = sum(n / (1 + x / k) for n, k in positive) > sum(
            n / (1 + k / x) for n, k in negative
        )
        next_x = when(is_positive, x * factor).otherwise(x / factor)
        return struct(
            next_x.alias("x"), k_first.alias("k_first"), k_last.alias("k_last")
        )

    return F.round(
        log10(aggregate(constant_array(factors, "double"), initial_state, bisect)["x"]),
        5,
    )
