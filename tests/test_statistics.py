"""Test scaling, ordering, quantiles, correlations, ROC AUC and approximate statistics against NumPy."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortweave.errors import UnusableDataError
from cohortweave.operators.correlation import compute_correlations
from cohortweave.operators.features import FeatureTable
from cohortweave.operators.scaling import FeatureStats
from cohortweave.operators.selection import rank_features, build_variance_report
from cohortweave.queries.features import principal_components, reduce_features
from cohortweave.queries.profiles import (
    approx_cohort_shapes,
    approx_intensity_quartiles,
)
from cohortweave.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_rows, to_pandas_by_key, make_feature_table, to_matrix

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
MISSING = math.nan


def test_stats_fitted_on_training_rows_apply_to_holdout_rows(spark, tmp_path):
    table = make_feature_table(
        spark,
        [
            [1, 0.1, MISSING],
            [2, 0.1, MISSING],
            [3, 0.1, MISSING],
            [MISSING, MISSING, MISSING],
            [5, 1.1, 4],
        ],
        roles="ttttv",
    )
    FeatureStats.fit(table.in_role("t")).save(spark, str(tmp_path / "fitted.json"))
    stats = FeatureStats.load(spark, str(tmp_path / "fitted.json"))
    z = math.sqrt(1.5)

    def select_last_three(column):
        return table.rows.where(col("patient_id") >= "p0002").select(column)

    assert_rows(
        select_last_three(stats.imputed()),
        [([3, 0.1, None],), ([2, 0.1, None],), ([5, 1.1, 4],)],
    )
    assert_rows(
        select_last_three(stats.standardized()),
        [([z, 0, None],), ([None] * 3,), ([3 * z, 1, None],)],
    )
    assert_rows(
        select_last_three(stats.standardized_and_filled()),
        [([z, 0, 0],), ([0, 0, 0],), ([3 * z, 0, 0],)],
    )
    assert_rows(
        select_last_three(stats.rescaled(low=-1, high=1)),
        [([1, -1, None],), ([None] * 3,), ([3, 1, None],)],
    )
    assert_rows(select_last_three(stats.count_outside_range()), [(0,), (0,), (2,)])
    assert stats.after_imputation().features[0].deviation == pytest.approx(
        np.std([1, 2, 3, 2])
    )
    with pytest.raises(UnusableDataError, match="gene_02"):
        stats.require_values()


def test_column_names_with_special_characters_round_trip(spark):
    wide_df = create_local_df(
        spark,
        [("p", 2020, math.inf, 1.5)],
        "patient_id string, year int, `PM2.5` double, `a``b c` float",
    )
    table = FeatureTable.from_columns(wide_df)
    assert table.to_columns().columns == wide_df.columns
    assert_rows(table.to_columns(), [("p", 2020, None, 1.5)])
    assert (
        table.complete().rows.isEmpty()
        and not table.take([1]).complete().rows.isEmpty()
    )


def test_variance_report_uses_population_variance(spark):
    report_df = build_variance_report(
        make_feature_table(spark, [[1, MISSING], [2, MISSING], [3, MISSING]]),
        threshold=0.8,
    )
    assert_rows(report_df, [("gene_00", 3, 2 / 3, False), ("gene_01", 0, None, False)])


def test_correlations_use_pairwise_complete_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "17"})
    rng = np.random.default_rng(2)
    values = rng.normal(size=(300, 7)) + rng.normal(size=(300, 1))
    values[rng.random(values.shape) < 0.2] = MISSING
    values[:, 1] += 1e6
    values[:150, 2], values[150:, 3] = 0.1, MISSING
    values[150::10, 4] = 1e9
    values[:, 5], values[1:, 6] = MISSING, MISSING
    table = make_feature_table(spark, values)
    expected = []
    for a, b in zip(*np.triu_indices(7, 1)):
        x, y = values[~np.isnan(values[:, a] + values[:, b])][:, [a, b]].T
        r = (
            float(np.corrcoef(x, y)[0, 1])
            if len(set(x)) > 1 and len(set(y)) > 1
            else None
        )
        expected.append((f"gene_{a:02d}", f"gene_{b:02d}", len(x), r))
    assert_rows(compute_correlations(table), expected)
    assert_rows(
        compute_correlations(table.with_rows(table.rows.repartition(3))), expected
    )


def reference_pca(values, k=8):
    _, singular_values, components = np.linalg.svd(
        values - values.mean(axis=0), full_matrices=False
    )
    signs = np.sign(
        [component[np.abs(component).argmax()] for component in components[:k]]
    )
    return components[:k] * signs[:, None], singular_values**2 / (len(values) - 1)


def test_principal_components_match_numpy(spark, patients):
    train_ids = patients.in_role("train")
    components, variances = reference_pca(
        patients.standardized(train_ids).loc[train_ids].to_numpy()
    )
    expected = [
        (
            i + 1,
            feature,
            float(loading),
            float(variances[i]),
            float(variances[i] / variances.sum()),
        )
        for i, component in enumerate(components)
        for feature, loading in zip(patients.features, component)
    ]
    assert_rows(principal_components(spark, patients.folder), expected)


def test_reduce_features_scales_pca_scores_to_angles(spark, patients):
    fit_ids = patients.in_role("train").intersection(patients.labels.index)
    imputed = patients.features.drop(columns="pathway_1").fillna(
        patients.features.loc[fit_ids].mean()
    )
    scaled = (imputed - imputed.loc[fit_ids].mean()) / imputed.loc[fit_ids].std(ddof=0)
    # With two classes, ranking by F-score is equivalent to ranking by squared correlation with the label.
    top_features = scaled[
        (scaled.loc[fit_ids].corrwith(patients.labels[fit_ids]) ** 2).nlargest(20).index
    ]
    projected = top_features @ reference_pca(top_features.loc[fit_ids].to_numpy())[0].T
    low = projected.loc[fit_ids].min()
    high = projected.loc[fit_ids].max()

    actual = to_pandas_by_key(reduce_features(spark, patients.folder))
    assert (
        np.abs(
            to_matrix(actual.angles)
            - math.pi * ((projected - low) / (high - low)).to_numpy()
        ).max()
        < 1e-9
    )
    assert list(actual.index[actual.in_training_cap]) == sorted(fit_ids)[:200]


@pytest.fixture(scope="module")
def cells():
    """Return synthetic expression rows for three cohorts.

    One is large, one is small with missing values and an empty sample ID, and one has only a null intensity.
    """
    rng = np.random.default_rng(4)
    large_rows = [
        ("large", f"s{i % 9000}", f"p{i % 701}", x)
        for i, x in enumerate(rng.lognormal(3, 2, 60_000).tolist())
    ]
    small_rows = [
        ("small", "", "p1", x) for x in (5.0, 5.0, -1.0, None, math.nan, math.inf)
    ]
    return [*large_rows, *small_rows, ("void", "v", "p2", None)]


def write_test_table(spark, rows, output_dir):
    create_local_df(spark, rows, SCHEMAS["expression_cells"]).write.parquet(
        f"{output_dir}/expression_cells.parquet"
    )
    return str(output_dir)


def test_approx_quartiles_are_observed_values_within_rank_tolerance(
    spark, cells, tmp_path
):
    actual = to_pandas_by_key(
        approx_intensity_quartiles(spark, write_test_table(spark, cells, tmp_path)),
        "dataset",
    )
    assert list(actual.index) == ["large", "small"]
    for dataset, row in actual.iterrows():
        values = np.sort(
            [
                x
                for name, _, _, x in cells
                if name == dataset and x is not None and math.isfinite(x)
            ]
        )
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for quantile, estimate in (
            (0.25, row.q1),
            (0.5, row["median"]),
            (0.75, row.q3),
        ):
            assert (
                np.abs(
                    np.flatnonzero(values == estimate) + 1 - quantile * len(values)
                ).min()
                <= 0.001 * len(values) + 1
            )
