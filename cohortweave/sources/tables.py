"""Study table schemas and general-purpose table readers and writers."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, lit, transform
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cohortweave import filesystem
from cohortweave.errors import MissingInputError
from cohortweave.functions.arrays import quoted_name
from cohortweave.functions.text import csv_cell, format_csv_numbers

# Measurement columns of the daily air quality and serum panel tables, in schema order.
AIR_MEASURES = (
    "pm25",
    "pm10",
    "nitric_oxide",
    "no2",
    "nox",
    "nh3",
    "co",
    "so2",
    "o3",
    "benzene",
    "toluene",
    "xylene",
    "aqi",
)
SERUM_PROTEINS = (
    "cxcl10",
    "il6",
    "tnf",
    "il1b",
    "il8",
    "crp",
    "saa1",
    "ifit1",
    "ifit3",
    "oas1",
)

_WIDE_ROW_THRESHOLD = 512
_VALUES_PER_ROW_GROUP = 2**21


def _double_columns_ddl(names: Sequence[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


# ``patient_features`` is omitted: its feature columns vary by study, so its schema is inferred from the files.
SCHEMAS = {
    "expression_cells": "dataset string, sample_id string, probe_id string, intensity double",
    "cohorts": (
        "dataset string, platform string, cohort_role string, label_field string, "
        "label_rules array<struct<raw_label: string, diagnosis: string>>, released_on date"
    ),
    "cohort_samples": "sample_id string, dataset string, raw_label string, city string, sample_year int",
    "probe_genes": "row_no bigint, platform string, probe_id string, gene string",
    "source_lines": "file_name string, line_no bigint, kind string, subject string, line_text string",
    "associations": (
        "assoc_id bigint, pubmed_id string, trait string, chr_id string, chr_pos string, mapped_gene string, "
        "risk_allele string, snps string, risk_allele_freq string, p_value string, or_beta string, ci_text string"
    ),
    "genotypes": "sample_id string, snp_id string, dosage int",
    "serum_panels": (
        "panel_id bigint, sample_id string, measured_at timestamp_ntz, received_at timestamp_ntz, "
        + _double_columns_ddl(SERUM_PROTEINS)
    ),
    "air_quality": (
        "station_id bigint, city string, reading_date date, received_at timestamp_ntz, "
        + _double_columns_ddl(AIR_MEASURES)
    ),
    "protein_entries": (
        "entry_code string, protein_names string, gene_names string, organism string, residues string, "
        "cell_location string, function_text string"
    ),
    "lookups": "kind string, term string, city string, genes array<string>, amount double",
}


@dataclass(frozen=True)
class StudyTables:
    """A study's Parquet tables at ``<folder>/<name>.parquet``, accessed by name: ``tables["cohorts"]``."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        reader = (
            self.spark.read.schema(SCHEMAS[name])
            if name in SCHEMAS
            else self.spark.read
        )
        return reader.parquet(self.path(name))

    def __contains__(self, name: str) -> bool:
        return filesystem.exists(self.spark, self.path(name))

    def require(self, names: Iterable[str]) -> None:
        """Check that the tables exist, raising a ``MissingInputError`` that lists all missing ones."""
        missing = [name for name in names if name not in self]
        if missing:
            raise MissingInputError(
                f"tables missing from {self.folder}: {', '.join(missing)}"
            )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a local relation, so Spark knows its size and starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str,
    *,
    headers: Mapping[str, str] | None = None,
    separator: str = ",",
    encoding: str = "UTF-8",
    required: bool = True,
) -> DataFrame:
    """Read a CSV or TSV file, or a directory or glob of files with the same header, and cast it to ``schema``.

    Columns are matched by name; ``headers`` maps schema names to file headers where they differ. Missing columns and
    values that cannot be cast become null. If the input is missing and not ``required``, the result is empty.
    """
    if not filesystem.has_files(spark, path):
        if required:
            raise MissingInputError(f"no files at {path}")
        return create_local_df(spark, [], schema)
    raw_df = spark.read.csv(
        path,
        header=True,
        sep=separator,
        encoding=encoding,
        escape='"',
        enforceSchema=False,
    )

    def resolve_column(name: str) -> Column:
        header = (headers or {}).get(name, name)
        return col(quoted_name(header)) if header in raw_df.columns else lit(None)

    fields = StructType.fromDDL(schema)
    return raw_df.select(
        *[
            resolve_column(field.name).try_cast(field.dataType).alias(field.name)
            for field in fields
        ]
    )


@dataclass(frozen=True)
class WriteResult:
    """A written table and the metrics observed during the write. ``figures`` always includes ``n_rows``."""

    spark: SparkSession
    folder: str
    schema: StructType
    figures: dict[str, Any]

    def read(self) -> DataFrame:
        """Read the table back in its original column order."""
        return read_table(self.spark, self.folder, self.schema)


def read_table(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a Parquet table, even an empty one, preserving the type and position of its partition columns."""
    return (
        spark.read.schema(schema)
        .parquet(folder)
        .selectExpr(*map(quoted_name, schema.names))
    )


def _observe_metrics(
    rows: DataFrame, figures: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    aggregates = [
        metric.alias(name)
        for name, metric in {"n_rows": count(lit(1)), **figures}.items()
    ]
    return rows.observe(observation, *aggregates), observation


def write_table(
    rows: DataFrame,
    folder: str,
    *,
    partition_by: str | None = None,
    figures: Mapping[str, Column] | None = None,
    values_per_row: int = 1,
) -> WriteResult:
    """Write ``rows`` as Parquet, overwriting previous output and computing the ``figures`` metrics in the same pass.

    Spark reads thousands of rows from a row group at once, so wide rows (high ``values_per_row``) get smaller groups.
    """
    filesystem.claim_output_dir(rows.sparkSession, folder)
    observed_df, observation = _observe_metrics(rows, figures or {})
    writer = observed_df.write.option("partitionOverwriteMode", "static")
    if values_per_row > _WIDE_ROW_THRESHOLD:
        rows_per_group = max(_VALUES_PER_ROW_GROUP // values_per_row, 1)
        writer = writer.option("parquet.block.row.count.limit", rows_per_group).option(
            "compression", "zstd"
        )
    writer.parquet(folder, "overwrite", partition_by)
    return WriteResult(rows.sparkSession, folder, rows.schema, observation.get)


def write_by_cohort(rows: DataFrame, folder: str) -> WriteResult:
    """Write ``rows`` partitioned by ``dataset``, without a shuffle.

    Each task writes one file per cohort that it holds, so the input should already be clustered by cohort or slice.
    """
    return write_table(rows, folder, partition_by="dataset")


def write_csv(rows: DataFrame, folder: str) -> int:
    """Write ``rows`` as CSV files with headers, overwriting previous output, and return the row count."""
    filesystem.claim_output_dir(rows.sparkSession, folder)
    rows, observation = _observe_metrics(rows, {})
    rows.write.csv(
        folder,
        "overwrite",
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["n_rows"]


def write_matrix_csv(
    rows: DataFrame, folder: str, array_col: str, value_names: Sequence[str]
) -> int:
    """Write ``rows`` as CSV, expanding ``array_col`` into one trailing column for each of ``value_names``.

    Lines are formatted directly from the array, so the query plan stays narrow even with thousands of names, and
    names may differ only in case. Returns the row count.
    """
    filesystem.claim_output_dir(rows.sparkSession, folder)
    leading_cols = [name for name in rows.columns if name != array_col]
    header = io.StringIO()
    csv.writer(header, lineterminator="").writerow([*leading_cols, *value_names])
    leading_values = expr(
        f"array({', '.join(f'CAST({quoted_name(name)} AS STRING)' for name in leading_cols)})"
    )
    cells = [transform(leading_values, csv_cell)] + (
        [format_csv_numbers(col(array_col))] if value_names else []
    )
    lines, observation = _observe_metrics(
        rows.select(concat_ws(",", *cells).alias(header.getvalue())), {}
    )
    # Each line is written as a single pre-quoted field, so the writer's own separator and quote are unused.
    lines.write.csv(
        folder,
        "overwrite",
        header=True,
        sep="\x1f",
        quote="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    return observation.get["n_rows"]
