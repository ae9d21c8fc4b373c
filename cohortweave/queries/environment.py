"""Queries on air quality, climate and incidence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortweave.execution import new_scratch_path
from cohortweave.operators import environment
from cohortweave.operators.features import FeatureTable
from cohortweave.operators.profiling import feature_summaries_by
from cohortweave.plans.environment import EnvironmentInputs, build_environment_table
from cohortweave.sources.tables import AIR_MEASURES, StudyTables


def annual_air_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual mean of each air quality measure per city."""
    tables = StudyTables(spark, data_dir)
    return environment.aggregate_annual_air(tables["air_quality"], tables["lookups"])


def describe_air_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact summary statistics for each air quality measure per city."""
    tables = StudyTables(spark, data_dir)
    readings = environment.with_canonical_city(tables["air_quality"], tables["lookups"])
    summaries = feature_summaries_by(
        FeatureTable.from_columns(readings, AIR_MEASURES), "city"
    )
    return summaries.withColumnRenamed("feature", "measure")


def patient_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the air pollution for each sample's city and year, imputing nulls with the mean across samples."""
    return environment.compute_exposure(
        StudyTables(spark, data_dir)["cohort_samples"],
        annual_air_means(spark, data_dir),
    )


def environment_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and scaled climate, air quality and incidence features per city and year."""
    inputs = EnvironmentInputs.of_study(StudyTables(spark, data_dir))
    return build_environment_table(
        inputs, new_scratch_path(spark, "environment")
    ).read()
