"""Test splits, folds, oversampling and training set jobs for exact counts, determinism and data leakage."""

import json
import math

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, transform, when

from cohortweave.errors import UnusableDataError
from cohortweave.operators.oversampling import oversample
from cohortweave.operators.sampling import compute_holdout_quotas, split_stratified
from cohortweave.operators.scaling import FeatureStats
from cohortweave.plans import training
from tests.support import (
    to_pandas_by_key,
    distance_matrix,
    make_feature_table,
    to_matrix,
    read_csv_folder,
    read_report,
)


@settings(database=None)
@given(st.lists(st.integers(1, 10**12), min_size=1, max_size=5))
def test_holdout_quotas_sum_to_test_size_and_are_proportional(sizes):
    quotas = compute_holdout_quotas(dict(enumerate(sizes)))
    n_test = -(-sum(sizes) // 5)
    assert sum(quotas.values()) == n_test
    assert all(
        abs(quotas[label] * sum(sizes) - n_test * size) < sum(sizes)
        for label, size in enumerate(sizes)
    )


def test_holdout_quotas_break_ties_by_lower_label():
    assert compute_holdout_quotas({0: 6, 1: 6}) == {0: 2, 1: 1}
    assert compute_holdout_quotas({0: 5, 1: 10}) == {0: 1, 1: 2}
    assert compute_holdout_quotas({}) == {}


def test_split_depends_on_seed_not_on_id_or_row_order(spark, configure):
    patients_df = spark.range(20_000).select(
        format_string("p%05d", "id").alias("patient_id"),
        (col("id") % 3).alias("label_binary"),
    )

    def get_test_mask(df, seed):
        return (
            to_pandas_by_key(split_stratified(df, "patient_id", seed=seed)).subset
            == "test"
        )

    mask = get_test_mask(patients_df, 42)
    other_seed_mask = get_test_mask(patients_df, 43)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert mask.equals(get_test_mask(patients_df.repartition(5), 42))
    assert np.abs(mask.to_numpy().reshape(10, -1).mean(axis=1) - 0.2).max() < 0.03
    assert (mask & other_seed_mask).mean() == pytest.approx(0.04, abs=0.01)


def make_synthetic_ids(n):
    return [f"SMOTE_{i:04d}" for i in range(n)]


def assert_oversampled(rows, patients, fit_ids):
    """Assert that ``rows`` holds the expected real and SMOTE rows.

    The real rows must be all labelled patients, standardized with statistics fitted on ``fit_ids``.
    The synthetic rows must balance the classes within ``fit_ids``.
    """
    scaled = patients.standardized(fit_ids)
    real = rows[~rows.is_synthetic]
    synthetic = rows[rows.is_synthetic]
    assert real.label_binary.to_dict() == patients.labels.to_dict()
    assert real[["base_id", "neighbour_id", "gap"]].isna().all(axis=None)
    assert (
        np.abs(to_matrix(real.features) - scaled.loc[real.index].to_numpy()).max()
        < 1e-9
    )

    labels = patients.labels[fit_ids]
    assert list(synthetic.index) == make_synthetic_ids(
        np.ptp(labels.value_counts())
    ) and set(synthetic.label_binary) == {1}
    distances = distance_matrix(scaled.loc[labels.index[labels == 1]])
    for row in synthetic.itertuples():
        base = scaled.loc[row.base_id]
        neighbour = scaled.loc[row.neighbour_id]
        assert (
            distances.at[row.base_id, row.neighbour_id]
            <= np.sort(distances[row.base_id])[4] + 1e-9
        )
        assert np.abs(row.features - (base + row.gap * (neighbour - base))).max() < 1e-9
    assert 0 <= synthetic.gap.min() < 0.2 and 0.8 < synthetic.gap.max() <= 1


def make_random_table(spark, n_controls, n_cases):
    values = np.random.default_rng(6).normal(size=(n_controls + n_cases, 3))
    return make_feature_table(spark, values, [0] * n_controls + [1] * n_cases)


def test_oversampling_is_deterministic_regardless_of_row_order(spark):
    table = make_random_table(spark, 20, 50)
    first, second = (
        to_pandas_by_key(oversample(t).rows)
        for t in (table, table.with_rows(table.rows.repartition(3)))
    )
    pd.testing.assert_frame_equal(first, second)
    assert first.label_binary.value_counts().to_dict() == {0: 50, 1: 50}


def test_rejects_small_classes_only_when_oversampling_is_needed(spark, tmp_path):
    assert oversample(make_random_table(spark, 3, 3)).rows.count() == 6
    for n_cases in (0, 5):
        with pytest.raises(UnusableDataError, match=f"class 1 has {n_cases} rows"):
            oversample(make_random_table(spark, 9, n_cases))


@pytest.mark.parametrize(
    "job", [training.balance_then_split, training.split_then_balance]
)
def test_jobs_reject_too_few_rows_and_all_missing_features(spark, tmp_path, job):
    with pytest.raises(UnusableDataError, match="more than 5 rows"):
        job(make_random_table(spark, 5, 5), str(tmp_path))
    with pytest.raises(UnusableDataError, match="gene_01"):
        job(
            make_feature_table(spark, [[i, math.nan] for i in range(30)], [0, 1] * 15),
            str(tmp_path),
        )


def test_exports_training_sets_with_manifest(spark, tmp_path):
    training.balance_then_split(make_random_table(spark, 297, 308), str(tmp_path))
    training.export_sets(spark, str(tmp_path))
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert manifest["sample_statistics"] == {
        "n_total": 616,
        "n_train": 492,
        "n_test": 124,
        "n_synthetic": 11,
        "n_cases": 308,
        "n_controls": 308,
        "pct_cases": 50,
        "pct_controls": 50,
    }
    assert (manifest["feature_categories"], manifest["settings"]["seed"]) == (
        {"gene": 3},
        42,
    )
    assert (
        tmp_path / "feature_list.txt"
    ).read_text() == "  1. gene_00\n  2. gene_01\n  3. gene_02\n"
    assert read_report(tmp_path)["deviation_after_scaling"] == pytest.approx(1)
    assert [
        len(read_csv_folder(tmp_path / "csv" / name))
        for name in ("full", "train", "test")
    ] == [616, 492, 124]
    synthetic_rows = (
        training.read_split(spark, str(tmp_path)).rows.where("is_synthetic").collect()
    )
    assert all(
        row.sample_id == row.donor_id.replace("p", "s") for row in synthetic_rows
    )


@pytest.mark.parametrize("search", ["cells", "graph"])
def test_holdout_rows_do_not_leak_into_training_set(spark, tmp_path, search):
    table = make_random_table(spark, 60, 30)
    config = training.Recipe(search=search)
    before = to_pandas_by_key(
        training.split_then_balance(table, str(tmp_path / "before"), config).read()
    )
    is_test = col("patient_id").isin(list(before.index[before.subset == "test"]))
    perturbed_table = table.with_features(
        transform("features", lambda x: when(is_test, x * 100 + 5).otherwise(x))
    )
    after = to_pandas_by_key(
        training.split_then_balance(
            perturbed_table, str(tmp_path / "after"), config
        ).read()
    )
    pd.testing.assert_frame_equal(
        before[before.subset == "train"],
        after[after.subset == "train"],
        rtol=0,
        atol=1e-12,
    )
    assert (
        FeatureStats.load(spark, str(tmp_path / "after/statistics.json")).n_rows == 72
    )
