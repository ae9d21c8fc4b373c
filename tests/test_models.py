"""Tests that classifiers learn a synthetic signal, never train on held-out rows, and can be saved and reloaded."""

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from cohortweave.operators.panel import DiagnosticPanel
from cohortweave.plans.panel import build_diagnostic_panel
from cohortweave.plans.training import read_patient_matrix
from cohortweave.queries import features
from cohortweave.queries.streams import stream_score_patients
from tests.support import (
    PatientFrames,
    brute_force_roc_auc,
    to_pandas_by_key,
    data_dir,
    make_feature_table,
    to_matrix,
    read_report,
)


def assert_learned(predictions, patients, score_col="probability", threshold=0.5):
    assert predictions.index.equals(patients.in_role("validation"))
    assert (predictions.prediction == (predictions[score_col] > threshold)).all()
    assert score_col == "score" or predictions.probability.between(0, 1).all()
    labelled = predictions.dropna()
    assert len(labelled) < len(predictions)
    assert (labelled.prediction == labelled.label_binary).mean() > 0.8
    assert brute_force_roc_auc(labelled.label_binary, labelled[score_col]) > 0.85


def test_diagnostic_panel_explains_predictions_with_feature_contributions(
    spark, tmp_path
):
    patients = PatientFrames.load(data_dir("sf0.01"))
    predictions = to_pandas_by_key(
        build_diagnostic_panel(
            read_patient_matrix(spark, patients.folder), str(tmp_path)
        ).read()
    )
    panel = DiagnosticPanel.load(spark, str(tmp_path / "model"))
    ranks = to_pandas_by_key(
        features.select_best_features(spark, patients.folder), "feature"
    ).rank_no
    assert len(panel.features) == 8 and ranks[list(panel.features)].max() <= 20

    train_ids = patients.in_role("train").intersection(patients.labels.index)
    values = patients.standardized(train_ids)[list(panel.features)]
    contributions = (values * panel.coefficients).loc[patients.in_role("validation")]
    assert predictions.top_features.map(list).tolist() == [
        sorted(row.index, key=lambda name: (-abs(row[name]), name))
        for _, row in contributions.iterrows()
    ]
    assert to_matrix(predictions.contributions).sum(axis=1) == pytest.approx(
        contributions.sum(axis=1).tolist()
    )
    assert predictions.probability.tolist() == pytest.approx(
        list(1 / (1 + np.exp(-panel.intercept - contributions.sum(axis=1))))
    )

    design_matrix = np.column_stack([values.loc[train_ids], np.ones(len(train_ids))])
    labels = patients.labels[train_ids].to_numpy()
    probabilities = 1 / (
        1 + np.exp(-design_matrix @ [*panel.coefficients, panel.intercept])
    )
    assert np.abs(design_matrix.T @ (probabilities - labels) / len(labels)).max() < 1e-3
    labelled = predictions.dropna()
    roc_auc = brute_force_roc_auc(labelled.label_binary, labelled.probability)
    assert read_report(tmp_path)["roc_auc"] == pytest.approx(roc_auc) and roc_auc > 0.75


@pytest.fixture
def ring(spark):
    """A dataset that is not linearly separable (cases lie inside a circle), with one all-null feature."""
    points = np.random.default_rng(8).normal(size=(600, 2))
    values = np.column_stack([points, np.full(600, np.nan)])
    return make_feature_table(
        spark, values, np.hypot(*points.T) < 1.2, ["train"] * 450 + ["validation"] * 150
    )


@dataclass
class MemorizingClassifier:
    """A stub estimator and model that predicts 1 for patients in its training set and 0 for all others."""

    seen: list = field(default_factory=list)

    def fit(self, table, n_rows):
        return MemorizingClassifier([row.patient_id for row in table.rows.collect()])

    def predict(self, table):
        return table.rows.select(
            *table.metadata,
            col("patient_id").isin(self.seen).cast("int").alias("prediction")
        )
