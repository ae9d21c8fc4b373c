"""Tests of cutoffs against exhaustive search and of bootstrap intervals against NumPy resampling of synthetic data."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from cohortweave import cli
from cohortweave.operators.confusion import Bootstrap
from cohortweave.operators.cutoffs import find_best_cutoffs
from cohortweave.queries import profiles
from cohortweave.sources.tables import create_local_df
from tests.support import assert_rows, to_pandas_by_key

PREDICTIONS_SCHEMA = "study string, diagnosis string, prediction string"


def brute_force_best_cutoff(values, labels):
    def compute_sensitivity_specificity(cutoff, case_above):
        is_correct = ((values > cutoff) == case_above) == labels
        return [
            Fraction(
                int(is_correct[labels == label].sum()), int((labels == label).sum())
            )
            for label in (1, 0)
        ]

    rules = [
        (cutoff, case_above)
        for cutoff in np.unique(values).tolist()
        for case_above in (True, False)
    ]
    best = max(rules, key=lambda rule: sum(compute_sensitivity_specificity(*rule)))
    return *best, *map(float, compute_sensitivity_specificity(*best))


def test_cutoffs_match_brute_force_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = np.random.default_rng(3)
    labels = rng.integers(2, size=150)
    noise = rng.normal(size=150)
    scores = {
        "rising": noise + labels,
        "falling": noise - labels,
        "tied": np.round(noise),
        "constant": np.ones(150),
    }
    rows = [
        (name, *row)
        for name, values in scores.items()
        for row in zip(values.tolist(), labels.tolist())
    ]
    rows += [("rising", None, 1), ("rising", 9.0, None), ("cases only", 1.0, 1)]
    actual = find_best_cutoffs(
        create_local_df(spark, rows, "name string, x double, label_binary int"),
        "x",
        ["name"],
    )
    assert_rows(
        actual,
        [
            (name, *brute_force_best_cutoff(values, labels))
            for name, values in scores.items()
        ],
    )


def test_bootstrap_weights_are_independent_poisson_counts(spark):
    weights = [
        Bootstrap().weight(col("id"), lit(replicate)).alias(f"w{replicate}")
        for replicate in range(3)
    ]
    original, first, second = (
        spark.range(40_000).select(*weights).toArrow().to_pandas().to_numpy().T
    )
    assert (original == 1).all() and abs(np.corrcoef(first, second)[0, 1]) < 0.02
    assert np.bincount(first)[:4] / len(first) == pytest.approx(
        np.exp(-1) / np.array([1, 1, 2, 6]), abs=0.01
    )


def test_bootstrap_intervals_match_explicit_resampling(spark):
    rng = np.random.default_rng(5)
    bootstrap = Bootstrap(n_replicates=60, confidence=0.9)
    studies = [None if i == 0 else f"D{i}" for i in rng.integers(9, size=200)]
    actual = np.array([*rng.choice(["a", "b", "c"], 199), "rare"])
    predicted = np.where(
        (rng.random(200) < 0.6) & (actual != "rare"),
        actual,
        rng.choice(["a", "b", "z"], 200),
    )
    rows = [
        *zip(studies, actual.tolist(), predicted.tolist()),
        ("D1", None, "a"),
        ("D1", "a", None),
    ]
    df = create_local_df(spark, rows, PREDICTIONS_SCHEMA)
    replicate_weights = transform(
        sequence(lit(0), lit(60)), lambda i: bootstrap.weight(col("study"), i)
    )
    weights = dict(
        df.select("study").distinct().select("study", replicate_weights).collect()
    )

    metric_values = {}
    for repeats in np.array([weights[study] for study in studies]).T:
        y_true = np.repeat(actual, repeats)
        y_pred = np.repeat(predicted, repeats)
        ratios = {(None, "accuracy"): ((y_true == y_pred).sum(), len(y_true))}
        for label in ("a", "b", "c", "rare", "z"):
            tp = ((y_true == label) & (y_pred == label)).sum()
            n_true = sum(y_true == label)
            n_pred = sum(y_pred == label)
            ratios |= {
                (label, "precision"): (tp, n_pred),
                (label, "recall"): (tp, n_true),
            }
            ratios[label, "f1"] = 2 * tp, n_true + n_pred
        for key, (numerator, denominator) in ratios.items():
            metric_values.setdefault(key, []).append(
                float(numerator / denominator) if denominator else None
            )

    def summarize_replicates(estimate, *replicates):
        non_null = [value for value in replicates if value is not None]
        error_and_bounds = (
            [np.std(non_null, ddof=1), *np.quantile(non_null, [0.05, 0.95])]
            if non_null
            else [None] * 3
        )
        return estimate, *error_and_bounds, len(non_null)

    expected = [
        (*key, *summarize_replicates(*values)) for key, values in metric_values.items()
    ]
    assert_rows(bootstrap.intervals(df.repartition(5), "study", "diagnosis"), expected)


def test_errors_clustered_by_study_widen_the_interval(spark):
    df = spark.range(2000).selectExpr(
        "id", "id % 50 AS study", "1 AS label_binary", "int(study < 40) AS prediction"
    )
    intervals = [Bootstrap().intervals(df, cluster) for cluster in ("id", "study")]
    std_errors = [
        interval_df.where("metric = 'accuracy'").first().std_error
        for interval_df in intervals
    ]
    assert std_errors == pytest.approx(
        np.sqrt(0.8 * 0.2 / np.array([2000, 50])), rel=0.1
    )


def test_empty_predictions_produce_no_intervals(spark):
    assert (
        Bootstrap()
        .intervals(create_local_df(spark, [], PREDICTIONS_SCHEMA), "study", "diagnosis")
        .isEmpty()
    )


def test_job_and_query_intervals_match_and_contain_held_out_sensitivity(
    spark, patients, tmp_path
):
    cli.main(
        [
            "cutoffs",
            "--patients",
            f"{patients.folder}/patient_features.parquet",
            "--out",
            str(tmp_path),
        ]
    )
    summary = to_pandas_by_key(spark.read.parquet(f"{tmp_path}/table"), "feature")
    intervals_path = f"{tmp_path}/intervals"
    assert_rows(
        profiles.cutoff_metric_intervals(spark, patients.folder),
        spark.read.parquet(intervals_path).collect(),
    )
    recall = to_pandas_by_key(
        spark.read.parquet(intervals_path).where(
            "metric = 'recall' AND class_label = 1"
        ),
        "feature",
    )
    assert sorted(recall.index) == sorted(patients.features)
    assert recall.estimate.tolist() == pytest.approx(summary.sensitivity.tolist())
    assert ((recall.low <= recall.estimate) & (recall.estimate <= recall.high)).all()
