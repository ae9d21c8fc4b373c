"""From raw documents to token ids: clean, deduplicate, decontaminate, redact and encode.

Each stage is a function of ``(spark, docs, sf_dir)``. All but the last preserve the input schema and recompute
``n_chars`` when they modify the text. Extra columns pass through regardless of name, ids may be null or
duplicated, texts may be of any length, and empty input produces empty output.

Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUT``, where ``DATA_DIR`` contains ``documents.parquet`` and
``benchmark.parquet``, and optionally a ``secret_detector.json`` written by ``SecretDetector.save``.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, struct

from cohortweave import filesystem
from cohortweave.llm import byte_bpe
from cohortweave.llm.columns import unique_column_name, text_of, with_struct_fields
from cohortweave.llm.decontamination import Decontaminator
from cohortweave.llm.near_duplicates import drop_near_duplicates
from cohortweave.llm.quality import QualityRules
from cohortweave.llm.queries import load_multilingual_vocabulary, read_corpus
from cohortweave.llm.secret_examples import generate_labeled_findings
from cohortweave.llm.secret_scan import SecretDetector
from cohortweave.llm.staging import materialize_steps
from cohortweave.session import build_session
from cohortweave.sources.tables import StudyTables


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty documents."""
    return _recompute_n_chars(QualityRules().apply(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the row with the smallest id.

    Texts without words are never treated as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    return Decontaminator(
        StudyTables(spark, sf_dir)["benchmark"], window_words=10
    ).drop_contaminated(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every secret with ``[REDACTED]``. No document is dropped, and null texts stay null.

    A saved detector keeps results consistent across runs; without one, a detector is trained on synthetic examples
    injected into ``docs``.
    """
    if filesystem.exists(spark, detector_path := f"{sf_dir}/secret_detector.json"):
        return _recompute_n_chars(
            SecretDetector.load(spark, detector_path).redact(docs)
        )
    return _recompute_n_chars(
        SecretDetector.train(generate_labeled_findings(docs)).redact(docs)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids``, ``n_tokens`` and ``round_trips`` (whether decoding restores the text).

    A null or empty text has no tokens. An input column with one of these names is kept with an underscore prefix.
    """
    conflicting_cols = [
        name
        for name in docs.columns
        if name.lower() in ("token_ids", "n_tokens", "round_trips")
    ]
    docs = docs.withColumnsRenamed(
        {name: unique_column_name(docs, name.lower()) for name in conflicting_cols}
    )
    text_df = docs.select(
        text_of("text").alias("text"), struct("*").dropFields("text").alias("others")
    )
    encoded_df = byte_bpe.encode(
        text_df,
        load_multilingual_vocabulary(spark),
        ("token_ids", "n_tokens", "decoded"),
    )
    round_trips = (col("decoded") == col("text").cast("binary")).alias("round_trips")
    result_col = unique_column_name(docs, "_encoded")
    result_df = encoded_df.select(
        "others.*", struct("token_ids", "n_tokens", round_trips).alias(result_col)
    )
    return with_struct_fields(result_df, col(result_col)).drop(result_col)


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, materializing each result in the shared directory."""
    steps = [
        (name, partial(stage_fn, spark, sf_dir=sf_dir)) for name, stage_fn in STAGES
    ]
    return materialize_steps(read_corpus(spark, sf_dir), steps)


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session(), args.data_dir).write.parquet(args.out)


if __name__ == "__main__":
    main()
