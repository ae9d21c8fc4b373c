"""Queries that profile and validate the input patient matrix and the raw expression cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, try_element_at

from cohortweave.execution import new_scratch_path
from cohortweave.operators import profiling
from cohortweave.operators.correlation import compute_correlations
from cohortweave.operators.features import LABEL
from cohortweave.operators.metrics import roc_auc
from cohortweave.operators.reshape import to_long
from cohortweave.operators.roc_intervals import compare_scores
from cohortweave.operators.selection import join_feature_names
from cohortweave.operators.validation import quality_report
from cohortweave.plans.cutoff_tests import CutoffTests
from cohortweave.plans.training import read_patient_matrix
from cohortweave.sources.manifest import (
    read_manifest,
    sample_statistics,
    write_manifest,
)
from cohortweave.sources.tables import StudyTables

# Expected modalities and feature count of the input patient matrix.
MODALITIES = ("gene", "pathway", "snp", "env", "serum")
N_FEATURES = 96


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients per label, overall and by cohort role, dataset, city and year."""
    patients = StudyTables(spark, data_dir)["patient_features"]
    return profiling.label_shares(
        patients, ["cohort_role", "dataset", "city", "sample_year"]
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each feature."""
    return profiling.feature_summaries(read_patient_matrix(spark, data_dir))


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per feature and for the whole matrix."""
    return profiling.missing_cells(read_patient_matrix(spark, data_dir))


def scale_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how close each split and modality is to zero mean and unit variance after scaling by training stats."""
    return profiling.scaling_by_role(read_patient_matrix(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise feature correlations to identify redundant features."""
    return compute_correlations(read_patient_matrix(spark, data_dir))


def feature_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each feature as a univariate diagnostic score."""
    patients = read_patient_matrix(spark, data_dir)
    auc_scores = roc_auc(to_long(patients.rows, [LABEL]), "value", ["index"])
    return (
        join_feature_names(patients, auc_scores)
        .fillna({"n_cases": 0, "n_controls": 0})
        .drop("index")
    )


def roc_auc_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's ROC AUC, its 95% confidence interval, and whether it is significantly below the best."""
    return compare_scores(read_patient_matrix(spark, data_dir))


def feature_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feature's optimal cut-off on the training cohorts and report held-out sensitivity and specificity."""
    return CutoffTests.learn(read_patient_matrix(spark, data_dir)).summary()


def cutoff_metric_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cut-off's held-out precision, recall, F1 and accuracy, with study-level bootstrap 95% intervals."""
    return CutoffTests.learn(read_patient_matrix(spark, data_dir)).intervals()


def split_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run data quality checks on the unprocessed training and validation splits."""
    patients = read_patient_matrix(spark, data_dir)
    return quality_report(
        patients.in_role("train"), patients.in_role("validation"), N_FEATURES
    )


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the patient matrix's manifest and feature list, then read them back."""
    patients = read_patient_matrix(spark, data_dir)
    manifest_dir = new_scratch_path(spark, "manifest")
    count_exprs = sample_statistics(
        **{role: col("cohort_role") == role for role in ("train", "validation")}
    )
    statistics = (
        patients.rows.agg(*[expr.alias(name) for name, expr in count_exprs.items()])
        .first()
        .asDict()
    )
    write_manifest(spark, manifest_dir, patients.catalogue, statistics)
    modality_counts = [
        coalesce(try_element_at("feature_categories", lit(name)), lit(0)).alias(
            f"n_{name}"
        )
        for name in MODALITIES
    ]
    return read_manifest(spark, manifest_dir).select(
        "total_features",
        *modality_counts,
        *[f"sample_statistics.{name}" for name in count_exprs],
        "feature_lines",
    )


def approx_intensity_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each cohort's intensity quartiles to show its scale before normalisation."""
    return profiling.estimate_quartiles(
        StudyTables(spark, data_dir)["expression_cells"]
    )


def approx_cohort_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct sample and probe counts, per cohort and overall."""
    return profiling.estimate_shapes(StudyTables(spark, data_dir)["expression_cells"])
