"""Tests for the multiclass diagnosis classifier on synthetic samples and on the test study."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from cohortweave.errors import UnusableDataError
from cohortweave.operators.features import FeatureCatalogue, FeatureTable
from cohortweave.operators.softmax import SoftmaxModel
from cohortweave.plans.training import Recipe
from cohortweave.queries import expression
from cohortweave.sources.tables import create_local_df
from tests.support import to_pandas_by_key, data_dir

SAMPLES_SCHEMA = "sample_id string, dataset string, cohort_role string, diagnosis string, features array<double>"


@pytest.fixture(scope="module")
def samples(spark):
    """Three imbalanced diagnoses with one marker gene each, plus a fourth that appears only in a held-out cohort."""
    rng = np.random.default_rng(4)
    diagnoses = ["Control", "TB", "LTBI"]
    classes = np.repeat(range(3), [150, 60, 30])
    values = (rng.normal(size=(240, 3)) + 4 * np.eye(3)[classes]).tolist()
    roles = ["validation", "train", "train"]
    rows = [
        (f"s{i:03d}", f"D{i % 12}", roles[i % 3], diagnoses[classes[i]], values[i])
        for i in range(240)
    ]
    rows.append(("unseen", "D0", "validation", "Other", [900.0, 0.0, 0.0]))
    return FeatureTable(
        create_local_df(spark, rows, SAMPLES_SCHEMA),
        FeatureCatalogue.of("gene", "abc"),
        "sample_id",
    )


def test_rejects_single_class_and_mismatched_features(samples):
    with pytest.raises(UnusableDataError, match="two classes"):
        SoftmaxModel.fit(samples.where(col("diagnosis") == "TB"), "diagnosis")
    with pytest.raises(UnusableDataError, match="not the ones"):
        SoftmaxModel(["x", "y"], ["a"], [0.0, 0.0], [[1.0], [2.0]]).predict(samples)


def test_macro_recall_on_validation_cohorts_exceeds_chance(spark):
    predictions = to_pandas_by_key(
        expression.diagnosis_classifier(spark, data_dir("sf0.01")), "sample_id"
    )
    roles = (
        pd.read_parquet(f"{data_dir('sf0.01')}/cohorts.parquet")
        .set_index("dataset")
        .cohort_role
    )
    recall = (
        (predictions.prediction == predictions.diagnosis)
        .groupby(predictions.diagnosis)
        .mean()
    )
    assert set(roles[predictions.dataset]) == {"validation"} and len(recall) > 2
    assert recall.mean() > 1.5 / len(recall)
