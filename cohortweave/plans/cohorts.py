"""Jobs that harmonise gene-expression cohorts, from raw files or from the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, min_by, struct, when

from cohortweave.execution import run_concurrently, stage
from cohortweave.operators import expression
from cohortweave.operators.blocks import StagedLevels
from cohortweave.operators.expression import SAMPLE_COLUMNS, TOP_GENES, Measurements
from cohortweave.operators.labels import binary_target, label_samples
from cohortweave.sources import series
from cohortweave.sources.lines import FileSet
from cohortweave.sources.platforms import read_probe_annotation
from cohortweave.sources.reports import (
    write_report_metrics,
    write_problem_report,
    write_report_table,
)
from cohortweave.sources.series import SeriesFiles
from cohortweave.sources.tables import (
    StudyTables,
    WriteResult,
    write_by_cohort,
    write_matrix_csv,
    write_table,
)


def read_labels(files: SeriesFiles, cohorts: DataFrame, out_dir: str) -> DataFrame:
    """Read the sample labels from series files and report any files without a label line."""
    headers = stage(series.sample_headers(files, cohorts), "sample-headers")
    write_problem_report(
        series.files_without_labels(headers), out_dir, "files_without_label_line"
    )
    return series.sample_labels(headers)


def _get_enrolled_samples(labels: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Deduplicate to one row per cohort and sample, keeping the diagnosis of the first occurrence."""
    first_diagnosis = min_by("diagnosis", struct("file_name", "sample_pos")).alias(
        "diagnosis"
    )
    samples = labels.groupBy("dataset", "sample_id").agg(first_diagnosis)
    with_roles = samples.join(
        cohorts.select("dataset", "platform", "cohort_role"), "dataset"
    )
    return with_roles.withColumn("label_binary", binary_target(col("diagnosis")))


def _find_cohorts_without_genes(
    files: SeriesFiles, cohorts: DataFrame, annotation: DataFrame, top_genes: DataFrame
) -> DataFrame:
    """Return the cohorts that have a series file but no genes, along with the reason."""
    with_files = cohorts.join(
        files.markers.select(col("subject").alias("dataset")), "dataset", "left_semi"
    )
    without_genes = with_files.join(
        top_genes.where(col("rank_no") == 1), "dataset", "left_anti"
    )
    probe_counts = annotation.groupBy("platform").agg(count("*").alias("n_probes"))
    reason = when(col("n_probes").isNull(), "platform file is missing or maps no probe")
    return without_genes.join(probe_counts, "platform", "left").select(
        "dataset",
        "platform",
        reason.otherwise("no listed sample has an annotated probe").alias("reason"),
    )


def _write_combined_matrix(
    levels: StagedLevels, top_genes: DataFrame, samples: DataFrame, out_dir: str
) -> WriteResult:
    """Write the matrix of shared genes in long and wide format, and report its counts."""
    genes = expression.get_shared_genes(top_genes)
    result = write_table(
        expression.compute_labelled_zscores(levels, top_genes, genes, samples),
        f"{out_dir}/table",
    )
    label_counts = (
        result.read().select(*SAMPLE_COLUMNS).distinct().groupBy("diagnosis").count()
    )
    n_samples, _ = run_concurrently(
        result.spark,
        lambda: write_matrix_csv(
            expression.pivot_by_sample(result.read(), genes),
            f"{out_dir}/csv",
            "features",
            genes,
        ),
        lambda: write_report_table(label_counts, out_dir, "label_counts"),
    )
    metrics = {
        "n_samples": n_samples,
        "n_genes": len(genes),
        "n_values": result.figures["n_rows"],
    }
    write_report_metrics(result.spark, out_dir, metrics)
    return result


def build_matrix_from_files(
    series_files: FileSet,
    platform_files: FileSet,
    cohorts: DataFrame,
    out_dir: str,
    n_genes: int = TOP_GENES,
) -> WriteResult:
    """Build a labelled matrix of the variable genes shared by all cohorts from series-matrix and platform files.

    Writes ``table`` in long format; ``csv``, the same matrix with one row per sample and genes sorted by name; and
    ``cohorts``, one table per cohort with all of its samples and selected genes.
    """
    spark = series_files.spark

    def read_series() -> tuple[SeriesFiles, DataFrame]:
        parsed_files = SeriesFiles.read(series_files)
        return parsed_files, read_labels(parsed_files, cohorts, out_dir)

    (files, labels), annotation = run_concurrently(
        spark,
        read_series,
        lambda: stage(read_probe_annotation(platform_files), "annotation"),
    )
    samples = stage(_get_enrolled_samples(labels, cohorts), "samples")
    cells = series.expression_cells(files).join(
        labels, ["file_name", "sample_id"], "left_semi"
    )
    levels, top_genes = expression.stage_levels(
        Measurements(cells, annotation, samples), n_genes
    )

    cohort_zscores = expression.compute_packed_zscores(
        levels, top_genes, samples.select(*SAMPLE_COLUMNS)
    )
    without_genes = _find_cohorts_without_genes(files, cohorts, annotation, top_genes)
    return run_concurrently(
        spark,
        lambda: _write_combined_matrix(levels, top_genes, samples, out_dir),
        lambda: write_by_cohort(
            cohort_zscores.select(*SAMPLE_COLUMNS, "gene", "z"), f"{out_dir}/cohorts"
        ),
        lambda: write_problem_report(without_genes, out_dir, "cohorts_without_genes"),
    )[0]


def compute_harmonized_matrix(
    tables: StudyTables, n_genes: int = TOP_GENES
) -> DataFrame:
    """Combine a study's loaded cohorts into one labelled, standardised matrix in long format."""
    labels = label_samples(tables["cohort_samples"], tables["cohorts"])
    return expression.harmonize(Measurements.of_study(tables), labels, n_genes)


def build_harmonized_matrix(
    tables: StudyTables,
    out_dir: str,
    n_genes: int = TOP_GENES,
    compact_copy: bool = False,
) -> WriteResult:
    """Write the result of :func:`compute_harmonized_matrix`, partitioned by cohort.

    With ``compact_copy``, also write the same rows to ``compact`` as a few files, which makes full scans much faster.
    """
    matrix = compute_harmonized_matrix(tables, n_genes)
    extra_writes = (
        [lambda: write_table(matrix, f"{out_dir}/compact")] if compact_copy else []
    )
    return run_concurrently(
        tables.spark, lambda: write_by_cohort(matrix, f"{out_dir}/table"), *extra_writes
    )[0]
