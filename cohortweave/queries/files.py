"""Queries on a study's raw files, which are first restored from its archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortweave.execution import run_concurrently, new_scratch_path
from cohortweave.operators.environment import aggregate_annual_climate
from cohortweave.plans.cohorts import build_matrix_from_files, read_labels
from cohortweave.plans.environment import build_weather_table, load_air_files
from cohortweave.plans.variants import filter_downloads
from cohortweave.sources import platforms, series
from cohortweave.sources.archive import restore_files
from cohortweave.sources.climate import read_climate
from cohortweave.sources.fasta import read_fasta
from cohortweave.sources.incidence import read_incidence
from cohortweave.sources.lines import FileSet
from cohortweave.sources.reports import write_problem_report
from cohortweave.sources.series import SeriesFiles
from cohortweave.sources.tables import StudyTables


def _files(spark: SparkSession, data_dir: str, kind: str) -> FileSet:
    return restore_files(StudyTables(spark, data_dir)["source_lines"], kind)


def read_probe_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the probe-to-gene mapping from the platform files."""
    return platforms.read_probe_annotation(_files(spark, data_dir, "platform"))


def read_sample_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the samples listed in the series files, with their raw labels and diagnoses."""
    files = SeriesFiles.read(_files(spark, data_dir, "series"))
    return read_labels(
        files,
        StudyTables(spark, data_dir)["cohorts"],
        new_scratch_path(spark, "labels"),
    )


def read_expression_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expression matrices of all series files into one long-format table."""
    return series.expression_cells(SeriesFiles.read(_files(spark, data_dir, "series")))


def read_split_expression_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the expression cells, splitting each large compressed file across tasks using an index of its members."""
    files = _files(spark, data_dir, "series")
    return series.expression_cells(SeriesFiles.read(files.split_evenly()))


def audit_series_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series file's dimensions and the consistency between its header and its matrix."""
    files = SeriesFiles.read(_files(spark, data_dir, "series"))
    return series.audit_files(files, StudyTables(spark, data_dir)["cohorts"])


def cohort_files_to_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the cohorts in the series files into one labelled matrix of their shared variable genes."""
    series_files, platform_files = run_concurrently(
        spark,
        lambda: _files(spark, data_dir, "series"),
        lambda: _files(spark, data_dir, "platform"),
    )
    cohorts = StudyTables(spark, data_dir)["cohorts"]
    matrix = build_matrix_from_files(
        series_files, platform_files, cohorts, new_scratch_path(spark, "cohorts")
    )
    return matrix.read().select(
        "dataset", "sample_id", "gene", "cohort_role", "diagnosis", "label_binary", "z"
    )


def read_climate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read annual temperature and humidity per city from the climate files."""
    climate = read_climate(_files(spark, data_dir, "climate"))
    write_problem_report(
        climate.files_without_table,
        new_scratch_path(spark, "climate"),
        "climate_files_without_table",
    )
    return aggregate_annual_climate(
        climate.readings, StudyTables(spark, data_dir)["lookups"]
    )


def weather_payload_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse annual temperature and humidity from the stored weather API responses."""
    return build_weather_table(
        _files(spark, data_dir, "weather"), new_scratch_path(spark, "weather")
    ).read()


def read_fasta_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all protein records from the FASTA files."""
    return read_fasta(_files(spark, data_dir, "fasta"))


def read_country_incidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read annual incidence for the study's country from the surveillance files."""
    return read_incidence(_files(spark, data_dir, "incidence"))


def read_air_quality_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the air-quality files, returning typed values for valid lines and a rejection reason for invalid ones."""
    return load_air_files(
        _files(spark, data_dir, "air"), new_scratch_path(spark, "air")
    )


def filter_association_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the catalogue downloads to significant associations and standardise the column names."""
    filtered = filter_downloads(
        _files(spark, data_dir, "association"), new_scratch_path(spark, "associations")
    )
    return filtered.read().drop("position")
