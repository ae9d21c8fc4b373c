"""Tests of the refined k-nearest-neighbour graph and multiclass SMOTE against brute force on synthetic points."""

import numpy as np
import pandas as pd
import pytest
from cohortweave.execution import stage
from cohortweave.plans.training import NEIGHBOUR_SEARCH_FACTORIES, Recipe
from cohortweave.queries import expression_sql
from cohortweave.queries.expression import balance_diagnoses
from cohortweave.sources.tables import create_local_df
from tests.support import (
    assert_rows,
    to_pandas_by_key,
    data_dir,
    distance_matrix,
    to_matrix,
    run_sql,
)


def make_class_points(spark, classes):
    """Return one pandas DataFrame per class, indexed by ID, and a staged Spark DataFrame of all points."""
    frames = [
        pd.DataFrame(values).rename(f"c{i}p{{}}".format)
        for i, values in enumerate(classes)
    ]
    rows = [
        (point_id, i, row)
        for i, frame in enumerate(frames)
        for point_id, row in zip(frame.index, frame.values.tolist())
    ]
    return frames, stage(
        create_local_df(spark, rows, "id string, class_no int, features array<double>"),
        "points",
    )


def validate_and_compute_recall(neighbours, points, k=5):
    """Assert that each point has distinct same-class neighbours with correct distances, and return recall@k."""
    neighbours = neighbours[neighbours.id.isin(points.index)].sort_values(
        ["id", "rank_no"]
    )
    distances = distance_matrix(points).to_numpy()
    k = min(k, len(points) - 1)
    row_idx = points.index.get_indexer(neighbours.id)
    col_idx = points.index.get_indexer(neighbours.neighbour_id)
    assert (
        neighbours.rank_no.tolist() == list(range(1, k + 1)) * len(points)
        and col_idx.min() >= 0
    )
    assert not neighbours.duplicated(["id", "neighbour_id"]).any()
    assert np.abs(neighbours.distance - distances[row_idx, col_idx]).max() < 1e-9
    return (
        neighbours.distance <= np.sort(distances, axis=1)[row_idx, k - 1] + 1e-9
    ).mean()


def assert_balanced(samples, min_recall):
    real = samples[~samples.is_synthetic]
    synthetic = samples[samples.is_synthetic]
    class_sizes = real.diagnosis.value_counts()
    assert (
        samples.diagnosis.value_counts().to_dict()
        == class_sizes.where(class_sizes <= 5, class_sizes.max()).to_dict()
    )
    assert (
        real[["base_id", "neighbour_id", "gap"]].isna().all(axis=None)
        and synthetic.gap.between(0, 1).all()
    )
    assert list(synthetic.index) == [f"SMOTE_{i:04d}" for i in range(len(synthetic))]
    assert synthetic.diagnosis.is_monotonic_increasing
    for diagnosis, generated in synthetic.groupby("diagnosis"):
        members = real[real.diagnosis == diagnosis]
        points = pd.DataFrame(to_matrix(members.features), members.index)
        bases = points.loc[generated.base_id].to_numpy()
        neighbours = points.loc[generated.neighbour_id].to_numpy()
        assert (
            np.abs(
                to_matrix(generated.features)
                - bases
                - generated[["gap"]].to_numpy() * (neighbours - bases)
            ).max()
            < 1e-9
        )
        kth_distance = np.sort(distance_matrix(points).loc[generated.base_id], axis=1)[
            :, 4
        ]
        assert (
            np.linalg.norm(neighbours - bases, axis=1) <= kth_distance + 1e-9
        ).mean() >= min_recall
        assert (generated.base_id != generated.neighbour_id).all()
        assert generated.base_id.nunique() > 0.5 * min(len(generated), len(members))


def test_balance_diagnoses_keeps_real_samples_and_oversamples_minority_classes(spark):
    real_samples_sql = f"""
        SELECT sample_id, diagnosis, list(coalesce(z, 0) ORDER BY gene)
        FROM (FROM (SELECT DISTINCT sample_id FROM ({expression_sql.GENE_LEVELS})),
            ({expression_sql.BIOMARKER_RANKING}))
        LEFT JOIN ({expression_sql.GENE_ZSCORES}) USING (sample_id, gene)
        JOIN ({expression_sql.SAMPLE_LABELS}) USING (sample_id)
        WHERE diagnosis <> 'unknown' GROUP BY ALL"""
    result = balance_diagnoses(spark, data_dir("sf0.01"))
    expected = zip(*run_sql(real_samples_sql, data_dir("sf0.01")).to_pydict().values())
    assert_rows(
        result.where("NOT is_synthetic").select("sample_id", "diagnosis", "features"),
        list(expected),
    )
    samples = to_pandas_by_key(result, "sample_id")
    assert_balanced(samples, min_recall=0.9)
    assert samples.diagnosis.nunique() > 2
