"""Tests of which rows are shuffled when building the patient matrix, using synthetic samples."""

from cohortweave.operators.variants import compute_risk_scores
from cohortweave.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_rows
from tests.test_execution import get_physical_plan


def test_risk_scores_push_down_nonzero_dosage_filter_and_keep_all_genotyped_samples(
    spark, tmp_path
):
    calls = [
        ("s0", "a", 2),
        ("s0", "a", 2),
        ("s0", "b", 1),
        ("s1", "a", 0),
        ("s2", "a", None),
        ("s3", "other", 1),
    ]
    create_local_df(spark, calls, SCHEMAS["genotypes"]).write.parquet(
        str(tmp_path / "calls")
    )
    weights = create_local_df(
        spark,
        [(1, "a", 1.5), (2, "b", None)],
        "assoc_id int, snp_id string, weight double",
    )
    scores = compute_risk_scores(spark.read.parquet(str(tmp_path / "calls")), weights)
    assert "Not(EqualTo(dosage,0))" in get_physical_plan(scores)
    assert_rows(
        scores,
        [
            ("s0", 3.0, ["a"], [3.0]),
            *[(sample, 0.0, [], []) for sample in ("s1", "s2", "s3")],
        ],
    )
