"""Test protein descriptors against exact arithmetic, using synthetic sequences and dipeptide weights."""

import math
import random
from fractions import Fraction
from itertools import pairwise, product

import numpy as np
import pytest

from cohortweave import presets
from cohortweave.functions.residues import ALPHABET
from cohortweave.operators import proteins
from cohortweave.operators.proteins import ResidueConstants
from cohortweave.queries.proteins import isoelectric_point, protein_feature_table
from cohortweave.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_rows, to_pandas_by_key, to_matrix

CONSTANTS = presets.RESIDUE_CONSTANTS
PAIR_WEIGHTS = {
    a + b: (ord(a) * 37 + ord(b) * 101) % 9000 / 100
    for a, b in product(ALPHABET, repeat=2)
    if a + b != "WW"
}
SEQUENCES = [
    ALPHABET,
    "D" * 12,
    "R" * 40,
    "acdXefg*hi-kßlı",
    "ACDEFGHIK",
    "WWACDEFGHIKL",
    "",
    *(
        "".join(random.Random(length).choices(ALPHABET, k=length))
        for length in (16, 32, 33, 64, 160, 320, 3001)
    ),
]


def clean_sequence(residues):
    return "".join(
        letter.upper() for letter in residues if letter in ALPHABET + ALPHABET.lower()
    )


def reference_isoelectric_point(sequence):
    ph = np.linspace(4.05, 12, 79_501)
    charge = 1 / (1 + 10 ** (ph - CONSTANTS["pk_first"].get(sequence[0], 7.5)))
    charge -= 1 / (1 + 10 ** (CONSTANTS["pk_last"].get(sequence[-1], 3.55) - ph))
    charge += sum(
        sequence.count(r) / (1 + 10 ** (ph - pk))
        for r, pk in CONSTANTS["pk_positive"].items()
    )
    charge -= sum(
        sequence.count(r) / (1 + 10 ** (pk - ph))
        for r, pk in CONSTANTS["pk_negative"].items()
    )
    return float(ph[np.abs(charge).argmin()])


def reference_descriptors(sequence):
    def exact_sum(lookup, keys):
        return sum(Fraction(str(lookup[key])) for key in keys)

    def round_half_up(value, decimals):
        return (
            math.floor(Fraction(value) * 10**decimals + Fraction(1, 2)) / 10**decimals
        )

    n = len(sequence)
    pairs = [a + b for a, b in pairwise(sequence)]
    return [
        n,
        round_half_up(
            exact_sum(CONSTANTS["mass"], sequence) - (n - 1) * Fraction("18.0153"), 2
        ),
        round_half_up(reference_isoelectric_point(sequence), 3),
        (
            0
            if "WW" in pairs
            else round_half_up(10 * exact_sum(PAIR_WEIGHTS, pairs) / n, 3)
        ),
        round_half_up(exact_sum(CONSTANTS["hydropathy"], sequence) / n, 4),
        *(
            round_half_up(Fraction(sum(map(sequence.count, group)), n), 4)
            for group in ("FWY", "EMALK", "NPGSD", "VIYFWLT")
        ),
        *(
            round_half_up(Fraction(sequence.count(residue), n), 5)
            for residue in ALPHABET
        ),
    ]


VALID_SEQUENCES = {
    f"P{i:02d}": clean_sequence(residues)
    for i, residues in enumerate(SEQUENCES)
    if len(clean_sequence(residues)) >= 10
}


@pytest.fixture(scope="module")
def study(spark, tmp_path_factory):
    study_dir = tmp_path_factory.mktemp("proteins")
    weights_df = create_local_df(
        spark,
        [
            ("pair_weight", pair, None, None, weight)
            for pair, weight in PAIR_WEIGHTS.items()
        ],
        SCHEMAS["lookups"],
    )
    entries = [
        (f"P{i:02d}", "name", None, "made up", residues, None, None)
        for i, residues in enumerate([*SEQUENCES, None])
    ]
    lines = [
        line
        for i, residues in enumerate(SEQUENCES)
        for line in (f">db||P{i:02d}|x " + "long " * 40, residues)
    ]
    archive_rows = [
        ("a.fasta", line_no, "fasta", "made up", line)
        for line_no, line in enumerate(lines, start=1)
    ]
    presets.lookups(spark).union(weights_df).write.parquet(
        f"{study_dir}/lookups.parquet"
    )
    for name, rows in (("protein_entries", entries), ("source_lines", archive_rows)):
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            f"{study_dir}/{name}.parquet"
        )
    return str(study_dir)


def test_clean_drops_invalid_characters_without_converting_them(spark):
    sequences_df = create_local_df(
        spark, [("acdXefg*hi-kßlı😀",), ("ACDEFGHIK",), (None,)], "residues string"
    )
    assert_rows(
        proteins.clean(sequences_df).select("cleaned", "seq_length", "n_removed"),
        [("ACDEFGHIKL", 10, 6)],
    )
    assert proteins.count_too_short(sequences_df) == 1


def test_missing_constant_nulls_only_dependent_descriptors(spark):
    constants = ResidueConstants(mass={"A": 100.0}, pair_weight={"AA": 1.0, "AC": 3.0})
    cleaned_df = proteins.clean(
        create_local_df(spark, zip(["A", "AAA", "AAAC", "CA"]), "residues string"),
        min_length=1,
    )
    assert_rows(
        cleaned_df.select(
            "cleaned", constants.molecular_weight(), constants.instability_index()
        ),
        [
            ("A", 100, 0),
            ("AAA", 300 - 2 * 18.0153, 20 / 3),
            ("AAAC", None, 12.5),
            ("CA", None, None),
        ],
    )


def test_is_unstable_uses_rounded_instability_index(spark):
    instability_df = create_local_df(
        spark, zip([40.0, 40.00049, 40.0005, None]), "x double"
    )
    assert [
        row[0]
        for row in instability_df.select(
            proteins.is_unstable(instability_df.x)
        ).collect()
    ] == [0, 0, 1, None]


def test_isoelectric_point_matches_ph_of_zero_net_charge(spark, study):
    actual = dict(isoelectric_point(spark, study).collect())
    assert actual == pytest.approx(
        {
            code: reference_isoelectric_point(sequence)
            for code, sequence in VALID_SEQUENCES.items()
        },
        abs=1e-4,
    )
    assert (actual["P01"], actual["P02"]) == (4.05, 12)


def test_feature_table_matches_exact_arithmetic(spark, study):
    actual = to_pandas_by_key(protein_feature_table(spark, study), "entry_code")
    expected = np.array(
        [reference_descriptors(sequence) for sequence in VALID_SEQUENCES.values()]
    )
    errors = np.abs(
        np.hstack([actual[list(proteins.DECIMALS)], to_matrix(actual.aa_fractions)])
        - (expected - expected.min(0)) / np.ptp(expected, axis=0)
    )
    assert list(actual.index) == list(VALID_SEQUENCES)
    assert errors[:, 2].max() < 1e-3 and np.delete(errors, 2, axis=1).max() < 1e-12
    assert actual.is_unstable.tolist() == (expected[:, 3] > 40).tolist() and set(
        actual.is_unstable
    ) == {0, 1}
    assert set(actual.description.str.len()) == {120}
