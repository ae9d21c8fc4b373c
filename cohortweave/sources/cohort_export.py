"""Read and write sample-by-gene CSV matrices, with a separate directory and set of columns per cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    transform,
    xxhash64,
)

from cohortweave import filesystem
from cohortweave.execution import stage
from cohortweave.functions.text import (
    csv_cell,
    csv_cells,
    format_csv_numbers,
    null_if_empty,
    percent_decode,
)
from cohortweave.operators.packing import join_packed
from cohortweave.operators.reshape import to_wide
from cohortweave.sources.lines import FileSet, parse_data_rows, find_headers, read_lines
from cohortweave.sources.tables import create_local_df

EXPORT_SCHEMA = (
    "dataset string, sample_id string, genes array<string>, gene_levels array<double>"
)
CELLS_PER_FILE = 5_000_000


def write_cohort_matrices(
    levels: DataFrame, folder: str, cells_per_file: int = CELLS_PER_FILE
) -> None:
    """Export gene levels to ``<folder>/dataset=<name>/``, overwriting any previous export.

    All cohorts are written in a single job. Large cohorts are split into files of about ``cells_per_file`` cells, and
    every file starts with its cohort's header: ``sample_id``, then the genes in code-point order.
    """
    filesystem.claim_output_dir(levels.sparkSession, folder)
    n_partitions = int(levels.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    levels = stage(
        levels.select("dataset", "sample_id", "gene", "gene_level"), "levels"
    )
    cohort_window = Window.partitionBy("dataset")
    column_layout = (
        levels.groupBy("dataset", "gene")
        .count()
        .select(
            "dataset",
            "gene",
            (row_number().over(cohort_window.orderBy("gene")) - 1).alias("column_no"),
            count("*").over(cohort_window).cast("int").alias("width"),
            least(
                ceil(F.sum("count").over(cohort_window) / cells_per_file),
                lit(n_partitions),
            ).alias("n_files"),
        )
    )
    column_layout = stage(column_layout, "columns")

    header = concat_ws(
        ",", lit("sample_id"), transform(sort_array(collect_list("gene")), csv_cell)
    )
    headers = (
        column_layout.groupBy("dataset", "n_files")
        .agg(header.alias("line"))
        .select(
            "dataset",
            explode(sequence(lit(0), col("n_files") - 1)).alias("file_no"),
            lit(None).cast("string").alias("sample_id"),
            "line",
        )
    )
    indexed = join_packed(
        levels, column_layout, ["dataset", "gene"], gather_by="dataset"
    )
    samples = to_wide(
        indexed,
        ["dataset", "sample_id", "n_files", "width"],
        "column_no",
        "gene_level",
        col("width"),
    )
    data_lines = samples.select(
        "dataset",
        pmod(xxhash64("sample_id"), "n_files").alias("file_no"),
        "sample_id",
        concat_ws(
            ",", csv_cell(col("sample_id")), format_csv_numbers(col("features"))
        ).alias("line"),
    )
    # Assign file k of a cohort to partition (cohort hash + k), so no partition gets two headers for the same cohort.
    partition_id = pmod(F.hash("dataset") + col("file_no"), n_partitions).cast("int")
    lines = headers.unionByName(data_lines).repartitionById(n_partitions, partition_id)
    sorted_lines = lines.sortWithinPartitions(
        "dataset", asc_nulls_first("sample_id")
    ).select("dataset", "line")
    sorted_lines.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("dataset").text(folder)


def read_cohort_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Read an export as one row per sample, with its cohort's ``genes`` and its ``gene_levels`` in matching order."""
    files = FileSet(spark, folder, subject_pattern=r"^dataset=([^/]*)/")
    if files.is_empty():
        return create_local_df(spark, [], EXPORT_SCHEMA)
    lines = read_lines(files)
    column_names = csv_cells("header")
    headers = find_headers(lines).withColumn(
        "genes", F.slice(column_names, 2, size(column_names))
    )
    rows = parse_data_rows(lines, headers, csv_cells)
    levels = transform(
        F.slice("cells", 2, size("genes")),
        lambda cell: null_if_empty(cell).cast("double"),
    )
    return rows.select(
        percent_decode(col("subject")).alias("dataset"),
        get("cells", 0).alias("sample_id"),
        "genes",
        levels.alias("gene_levels"),
    )
