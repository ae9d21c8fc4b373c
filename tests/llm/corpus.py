"""Synthetic texts and DataFrame helpers for the text operator tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from itertools import product

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortweave.sources.tables import create_local_df
from tests.support import data_dir

WORDS = [
    "".join(syllables)
    for syllables in product(
        ["ka", "lo", "mé", "nu", "pri", "sta", "vö", "zen", "di", "ro"], repeat=3
    )
]

# Column names that the operators use internally, plus one that needs quoting.
INTERNAL_COLUMN_NAMES = (
    "doc",
    "row",
    "page",
    "_key",
    "_record",
    "_salt",
    "bytes",
    "node",
    "host",
    "n_rows",
    "words",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate synthetic text with ten words per sentence and four sentences per line."""
    words = random.Random(seed).choices(WORDS, k=n_words)
    sentences = [
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 4]) for start in range(0, len(sentences), 4)
    )


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text`` with three partitions."""
    return create_local_df(spark, rows, "doc_id long, text string").repartition(3)


def with_conflicting_columns(df: DataFrame, *output_cols: str) -> DataFrame:
    """Add a column with the sentinel value ``mine`` for each internal column name and each of ``output_cols``."""
    return df.withColumns(
        {name: lit("mine") for name in (*INTERNAL_COLUMN_NAMES, *output_cols)}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    """Assert that the internally named columns added by :func:`with_conflicting_columns` are unchanged."""
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )


def load_test_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    """Read a test table as a list of dicts."""
    return pq.read_table(f"{data_dir(scale)}/{table}.parquet").to_pylist()


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan printed by ``df.explain()``."""
    df.explain()
    return capsys.readouterr().out
