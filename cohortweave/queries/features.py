"""Queries for imputation, scaling, feature selection and dimensionality reduction on the input patient matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortweave.execution import new_scratch_path
from cohortweave.functions.arrays import count_nulls
from cohortweave.operators import selection
from cohortweave.operators.decomposition import (
    N_SELECTED,
    PrincipalComponents,
    reduce_to_angles,
)
from cohortweave.operators.features import LABEL, FeatureTable, is_labelled_training_row
from cohortweave.operators.ordering import is_in_first_n
from cohortweave.operators.scaling import FeatureStats, standardize
from cohortweave.plans.training import read_patient_matrix
from cohortweave.sources.reports import logger, write_report_metrics

# Training set size limit for classifiers whose cost is quadratic in the row count.
MAX_TRAINING_ROWS = 200


def _fit_on_training_rows(patients: FeatureTable) -> FeatureStats:
    """Fit feature statistics on the training split and save them for reuse on other rows."""
    stats = FeatureStats.fit(patients.in_role("train"))
    stats.save(
        patients.spark, f"{new_scratch_path(patients.spark, 'fitted')}/statistics.json"
    )
    if all_null_features := stats.without_values():
        logger.warning(
            "features without a training value: %s", ", ".join(all_null_features)
        )
    return stats


def drop_incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop patients with any missing feature value and report how many were dropped."""
    patients = read_patient_matrix(spark, data_dir)
    n_dropped = patients.where(count_nulls("features") > 0).rows.count()
    write_report_metrics(
        spark, new_scratch_path(spark, "complete"), {"n_dropped": n_dropped}
    )
    return patients.complete().rows.select("patient_id", LABEL, "features")


def impute_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing feature values for all patients with the training set means."""
    patients = read_patient_matrix(spark, data_dir)
    imputed = _fit_on_training_rows(patients).imputed()
    return patients.rows.select(
        "patient_id",
        "cohort_role",
        count_nulls("features").alias("n_imputed"),
        imputed.alias("features"),
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise the features of all patients using the training set statistics."""
    patients = read_patient_matrix(spark, data_dir)
    return patients.rows.select(
        "patient_id",
        "cohort_role",
        _fit_on_training_rows(patients).standardized().alias("features"),
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale all patients so the training set spans [0, 1], and count each patient's out-of-range values."""
    patients = read_patient_matrix(spark, data_dir)
    stats = _fit_on_training_rows(patients)
    return patients.rows.select(
        "patient_id",
        "cohort_role",
        stats.count_outside_range().alias("n_outside"),
        stats.rescaled().alias("features"),
    )


def variance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's variance and whether it exceeds the variance threshold."""
    return selection.build_variance_report(read_patient_matrix(spark, data_dir))


def select_best_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by F-score on the labelled training rows and flag the top 20."""
    ranked = selection.rank_features(
        read_patient_matrix(spark, data_dir).in_role("train").labelled()
    )
    return ranked.select(
        "feature",
        "f_score",
        "rank_no",
        (col("rank_no") <= N_SELECTED).alias("selected"),
    )


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the top eight principal components of the standardised training rows."""
    return PrincipalComponents.fit(
        standardize(read_patient_matrix(spark, data_dir).in_role("train"))
    ).to_frame(spark)


def reduce_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each patient's features to eight angles and flag the first 200 labelled training rows."""
    patients = read_patient_matrix(spark, data_dir)
    is_training = is_labelled_training_row()
    in_training_cap = is_training & is_in_first_n(
        patients.rows.where(is_training), "patient_id", MAX_TRAINING_ROWS
    )
    return reduce_to_angles(patients, is_training).rows.select(
        "patient_id",
        "cohort_role",
        LABEL,
        col("features").alias("angles"),
        in_training_cap.alias("in_training_cap"),
    )
