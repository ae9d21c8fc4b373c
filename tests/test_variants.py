"""Test variant weights, risk scores and the association store against hand-computed results."""

import json

import pytest

from cohortweave.operators import variants
from cohortweave.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_rows


def create_associations_df(spark, *rows):
    """Create an associations DataFrame from ``(paper, variant, frequency, p-value, effect)`` tuples."""
    padded_rows = [
        (assoc_id, paper, *[None] * 5, *fields, None)
        for assoc_id, (paper, *fields) in enumerate(rows)
    ]
    return create_local_df(spark, padded_rows, SCHEMAS["associations"])


def test_variant_weights_use_defaults_for_missing_values(spark):
    associations_df = create_associations_df(
        spark,
        ("1", " rs1 ", "NR", "4E-6", None),
        ("1", "rs2", "0.5", "1e-400", "3"),
        ("1", "at_threshold", "0", "5E-6", "9"),
        ("1", "unreadable", "0", "bad", "9"),
        ("1", " ", "0", "1e-9", "9"),
    )
    hits_df = variants.filter_significant(associations_df)
    weight = 1 / (1 + 1e-8)
    expected = [(0, "rs1", 4e-6, 1, -weight, 0.01), (1, "rs2", 0, 3, weight, 0.25)]
    assert_rows(
        variants.compute_variant_weights(hits_df, variants.summarize_effects(hits_df)),
        expected,
    )
    assert_rows(variants.number_variants(hits_df).rows, [("rs1", 0), ("rs2", 1)])


def test_equal_effect_sizes_yield_exactly_zero_weights(spark):
    hits_df = variants.filter_significant(
        create_associations_df(
            spark, *[("1", f"rs{i}", "0", "1e-9", "1.1") for i in range(7)]
        )
    )
    assert {
        row.weight
        for row in variants.compute_variant_weights(
            hits_df, variants.summarize_effects(hits_df)
        ).collect()
    } == {0}


def test_duplicate_variant_counts_twice_only_in_burden_score(spark):
    weights_df = create_local_df(
        spark,
        [(1, "rs1", 0.5), (2, "rs1", 2.0), (3, "rs0", -1.0)],
        "assoc_id bigint, snp_id string, weight double",
    )
    genotype_calls = [
        ("a", "rs1", 1),
        ("a", "rs1", 1),
        ("b", "rs1", 2),
        ("b", "rs0", 1),
        ("c", "rs1", None),
        ("c", "rs0", 0),
        ("c", "rs9", 2),
    ]
    genotypes_df = create_local_df(spark, genotype_calls, SCHEMAS["genotypes"])
    risk_df = variants.compute_risk_scores(genotypes_df, weights_df)
    assert_rows(
        risk_df,
        [("a", 2.5, ["rs1"], [2]), ("b", 4, ["rs0", "rs1"], [-1, 4]), ("c", 0, [], [])],
    )
    assert_rows(
        variants.explode_carried_scores(risk_df, ["sample_id"]),
        [("a", "rs1", 2), ("b", "rs0", -1), ("b", "rs1", 4)],
    )
    deduplicated_risk_df = variants.compute_risk_scores(
        genotypes_df, weights_df, count_repeats=False
    )
    assert_rows(deduplicated_risk_df.select("genetic_burden_score"), [(2,), (3,), (0,)])
