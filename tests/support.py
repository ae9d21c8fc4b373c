"""Test helpers for loading test data, running DuckDB reference queries and comparing results."""

from __future__ import annotations

import csv
import gzip
import json
import math
import os
import uuid
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from cohortweave.operators.features import FeatureCatalogue, FeatureTable
from cohortweave.sources.lines import FileSet
from cohortweave.sources.tables import create_local_df

TOLERANCE = 1e-9


def data_dir(scale: str) -> str:
    """Return the test data directory for a scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(statement: str, directory: str) -> pa.Table:
    """Run a DuckDB statement with the Parquet tables in ``directory`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return pa.table(connection.sql(statement))


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, round(value, 6)
    return (0, 0) if value is None else (1, value)


def same(actual, expected) -> bool:
    """Return whether two values, or nested lists of values, are equal within floating-point tolerance."""
    if isinstance(actual, (list, tuple)) and isinstance(expected, (list, tuple)):
        return len(actual) == len(expected) and all(map(same, actual, expected))
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        return math.isclose(actual, expected, rel_tol=1e-11, abs_tol=TOLERANCE)
    return actual == expected


def assert_rows(actual: DataFrame | list, expected: list) -> None:
    """Assert that a result contains exactly the expected rows, ignoring order."""
    rows = actual.collect() if isinstance(actual, DataFrame) else actual
    actual_rows, expected_rows = (
        sorted(map(tuple, side), key=_sort_key) for side in (rows, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:10]}"
    for row, expected_row in zip(actual_rows, expected_rows):
        assert same(row, expected_row), f"{row} instead of {expected_row}"


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two Arrow tables have the same schema and rows, ignoring row order."""
    actual_schema, expected_schema = (
        from_arrow_schema(table.schema).simpleString() for table in (actual, expected)
    )
    assert (
        actual_schema == expected_schema
    ), f"{actual_schema} instead of {expected_schema}"
    assert_rows(
        *[list(zip(*table.to_pydict().values())) for table in (actual, expected)]
    )


def make_files(
    spark: SparkSession, directory: Path, files: dict[str, str | bytes], **options
) -> FileSet:
    """Write files keyed by relative path, gzipping those ending in ``.gz``, and return them as a ``FileSet``."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        data = content.encode() if isinstance(content, str) else content
        (directory / name).parent.mkdir(parents=True, exist_ok=True)
        (directory / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return FileSet(spark, str(directory), **options)


def read_csv_folder(directory: Path) -> list[dict[str, str]]:
    """Read all CSV part files in a directory, parsing each with its own header."""
    return [
        row
        for path in sorted(directory.glob("part-*"))
        for row in csv.DictReader(path.read_text().splitlines())
    ]


def read_report(directory: Path) -> dict:
    """Read the metrics from a job's ``report.json``."""
    return json.loads((directory / "report.json").read_text())


def make_feature_table(
    spark: SparkSession, values, labels=None, roles=None
) -> FeatureTable:
    """Build a feature table with sequential patient IDs starting at ``p0000``, converting NaN values to null."""
    values = np.asarray(values, dtype=float)
    labels = (
        [0] * len(values)
        if labels is None
        else [None if label is None else int(label) for label in labels]
    )
    roles = ["train"] * len(values) if roles is None else list(map(str, roles))
    rows = [
        (
            f"p{i:04d}",
            f"s{i:04d}",
            role,
            label,
            [None if math.isnan(x) else x for x in row],
        )
        for i, (role, label, row) in enumerate(zip(roles, labels, values.tolist()))
    ]
    schema = "patient_id string, sample_id string, cohort_role string, label_binary int, features array<double>"
    feature_names = [f"gene_{i:02d}" for i in range(values.shape[1])]
    return FeatureTable(
        create_local_df(spark, rows, schema), FeatureCatalogue.by_prefix(feature_names)
    )


def to_matrix(column: pd.Series) -> np.ndarray:
    """Convert a Series of lists to a 2D float array."""
    return np.array(column.tolist(), dtype=float)


def to_pandas_by_key(df: DataFrame, key: str = "patient_id") -> pd.DataFrame:
    """Convert a Spark DataFrame to pandas, indexed and sorted by its unique key."""
    return df.toArrow().to_pandas().set_index(key, verify_integrity=True).sort_index()


def distance_matrix(points: pd.DataFrame) -> pd.DataFrame:
    """Compute pairwise Euclidean distances by brute force, with infinity on the diagonal."""
    values = points.to_numpy()
    distances = np.array(
        [np.sqrt(((values - point) ** 2).sum(axis=1)) for point in values]
    )
    np.fill_diagonal(distances, np.inf)
    return pd.DataFrame(distances, points.index, points.index)


def brute_force_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    """Compute ROC AUC as the fraction of correctly ranked case-control pairs, counting ties as half."""
    differences = (
        scores[labels == 1].to_numpy()[:, None] - scores[labels == 0].to_numpy()
    )
    return float((np.sign(differences).mean() + 1) / 2)


@dataclass(frozen=True)
class PatientFrames:
    """The patient matrix in ``folder`` as pandas DataFrames indexed by patient ID, with missing values as NaN."""

    folder: str
    metadata: pd.DataFrame
    features: pd.DataFrame

    @classmethod
    def load(cls, folder: str) -> PatientFrames:
        pdf = (
            pd.read_parquet(f"{folder}/patient_features.parquet")
            .set_index("patient_id")
            .sort_index()
        )
        metadata_cols = [
            "sample_id",
            "dataset",
            "cohort_role",
            "city",
            "sample_year",
            "label_binary",
        ]
        return cls(
            folder,
            pdf[metadata_cols],
            pdf.drop(columns=metadata_cols).replace([np.inf, -np.inf], np.nan),
        )

    @property
    def labels(self) -> pd.Series:
        """Binary labels, excluding unlabelled patients."""
        return self.metadata.label_binary.dropna().astype(int)

    def in_role(self, role: str) -> pd.Index:
        """Return the IDs of patients with the given cohort role."""
        return self.metadata.index[self.metadata.cohort_role == role]

    def standardized(self, fit_ids: pd.Index) -> pd.DataFrame:
        """Standardise all patients using statistics from ``fit_ids``; missing values and constant features become 0."""
        fit_features = self.features.loc[fit_ids]
        return (
            (self.features - fit_features.mean())
            / fit_features.std(ddof=0).where(fit_features.nunique() > 1)
        ).fillna(0.0)


def count_jobs(spark, action, *args) -> int:
    """Count the Spark jobs triggered by calling ``action``, including those submitted from its threads."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action(*args)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))
