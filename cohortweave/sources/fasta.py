"""Readers for protein FASTA files (a ``>`` header and wrapped sequence lines per record) and their metadata tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substr,
    when,
)

from cohortweave.functions.text import trim_whitespace
from cohortweave.sources.lines import (
    FileSet,
    aggregate_per_file,
    read_lines,
    join_file_metadata,
)
from cohortweave.sources.tables import SCHEMAS, read_delimited

# Maps each output column to its header in the sequence database's TSV download.
ENTRY_HEADERS = {
    "entry_code": "Entry",
    "protein_names": "Protein names",
    "gene_names": "Gene Names",
    "organism": "Organism",
    "residues": "Sequence",
    "cell_location": "Subcellular location [CC]",
    "function_text": "Function [CC]",
}


def read_fasta(files: FileSet) -> DataFrame:
    """Read one row per FASTA record, with ``file_name``, ``entry_id``, ``description`` and ``residues``.

    The scan splits files at the start of each header, so large files are read in parallel and records do not have to
    be reassembled from their lines. Raises an error if there are no input files.
    """
    chunks = read_lines(files, separator="\n>")
    chunks = join_file_metadata(
        chunks, aggregate_per_file(chunks, F.min("position").alias("opens_at"))
    )
    text = col("line_text")
    is_first_chunk = col("position") == col("opens_at")
    # Only a file's first chunk retains its ">"; if it has none, it is preamble before the first record.
    record = when(is_first_chunk, substr(text, lit(2))).otherwise(text)
    records = chunks.where(~is_first_chunk | text.startswith(">")).select(
        "file_name", split(record, "\n", 2).alias("parts")
    )
    description = trim_whitespace(get("parts", 0))
    return records.select(
        "file_name",
        regexp_extract(description, r"^[^ \t]*", 0).alias("entry_id"),
        description.alias("description"),
        regexp_replace(coalesce(get("parts", 1), lit("")), r"\s+", "").alias(
            "residues"
        ),
    )


def read_protein_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV metadata download using the ``protein_entries`` schema."""
    entries = read_delimited(
        spark, path, SCHEMAS["protein_entries"], headers=ENTRY_HEADERS, separator="\t"
    )
    return entries.where(col("entry_code").isNotNull())
