"""Predefined ``(spark, data_dir)`` queries that apply one text operator to a full table and summarize each row.

Long outputs are replaced with digests, so that two runs or two implementations can be compared cheaply.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_min,
    array_position,
    call_function,
    col,
    concat,
    concat_ws,
    format_string,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from cohortweave.errors import MissingInputError
from cohortweave.execution import new_scratch_path, repartition_if_small
from cohortweave.functions.arrays import prevent_inlining
from cohortweave.llm import byte_bpe, warc
from cohortweave.llm.chat_layouts import normalize_turns
from cohortweave.llm.chat_template import ChatTemplate, format_chats
from cohortweave.llm.collocations import top_k_collocations, score_collocations
from cohortweave.llm.columns import text_of, total_span_length
from cohortweave.llm.decontamination import Decontaminator
from cohortweave.llm.frequent_phrases import PhraseMiner
from cohortweave.llm.html_extraction import extract_main_text
from cohortweave.llm.line_dedup import LineIndex
from cohortweave.llm.near_duplicates import group_near_duplicates
from cohortweave.llm.periodic_runs import collapse_runs
from cohortweave.llm.quality import QUALITY_METRICS, QualityRules
from cohortweave.llm.repeated_spans import remove_repeated_spans
from cohortweave.llm.secret_examples import generate_labeled_findings
from cohortweave.llm.secret_patterns import LEARNED
from cohortweave.llm.secret_scan import SecretDetector
from cohortweave.llm.sharding import ShardLayout, write_shards
from cohortweave.sources.tables import StudyTables

N_SHARDS = 64
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def load_multilingual_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> byte_bpe.Vocabulary:
    """Load the BPE ranks from ``RANK_FILE`` in a local directory or URI, which defaults to ``TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise MissingInputError(
            f"set TOKENIZER_DIR to the folder that holds {RANK_FILE}"
        )
    base_uri = (
        directory if "://" in directory else f"file://{Path(directory).resolve()}"
    )
    return byte_bpe.Vocabulary.read(spark, f"{base_uri}/{RANK_FILE}")


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a full table, repartitioning it if it is only a few megabytes so that it does not run on a single core."""
    return repartition_if_small(
        StudyTables(spark, data_dir)[table], bytes_per_core=4 * 2**20
    )


def _n_bytes(content: Column) -> Column:
    return octet_length(content).cast("long").alias("n_bytes")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to Zstandard-compressed WARC files, read them back and return each record's metadata."""
    archive_dir = new_scratch_path(spark, "crawl")
    warc.write_archives(StudyTables(spark, data_dir)["pages"], archive_dir)
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, using the consensus DOM paths of its host."""
    extracted = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards and return each document's shard and slot."""
    docs = StudyTables(spark, data_dir)["documents"]
    sharded = write_shards(
        docs, new_scratch_path(spark, "shards"), ShardLayout.even(N_SHARDS)
    )
    return sharded.select("doc_id", "shard", "slot", _n_bytes(text_of("text")))


def describe_chats(
    records: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Format the JSON ``record`` of each ``conv_id``, then parse it back and summarize its turns and loss-span text."""
    chats = format_chats(normalize_turns(records, strict=True).drop("record"), template)
    loss_text = array_join(
        template.trained_texts(col("formatted"), col("loss_spans")), ""
    )
    parsed = chats.withColumn(
        "turns", prevent_inlining(template.read_turns(col("formatted")))
    )
    turn_strings = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parsed.withColumn("trained", prevent_inlining(loss_text)).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(turn_strings, ""), 256).alias("turns_sha256"),
        length("trained").cast("long").alias("loss_chars"),
        sha2("trained", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "layout",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all 200-byte substrings that occur more than once and return removal statistics for each document."""
    return remove_repeated_spans(read_corpus(spark, data_dir), min_bytes=200).select(
        "doc_id",
        _n_bytes(text_of("text")),
        total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the multilingual vocabulary and decode the token ids back to text."""
    outputs = ("n_tokens", "packed_ids", "decoded")
    return byte_bpe.encode(
        read_corpus(spark, data_dir), load_multilingual_vocabulary(spark), outputs
    ).select(
        "doc_id",
        "n_tokens",
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, linking documents that share 80% of their two-word shingles."""
    grouped = group_near_duplicates(
        read_corpus(spark, data_dir), shingle_words=2, similarity=0.8
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words of each document that are covered by benchmark 10-grams, and summarize the matching items."""
    decontaminator = Decontaminator(
        StudyTables(spark, data_dir)["benchmark"], window_words=10
    )
    return decontaminator.flag(read_corpus(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, line-cleaning statistics and whether it passes the filter."""
    evaluated = QualityRules().judge(read_corpus(spark, data_dir))
    n_removed_lines = size("removed_lines").cast("long").alias("n_removed_lines")
    return evaluated.select(
        "doc_id", *QUALITY_METRICS, "base_failed", "kept", n_removed_lines, "lost_chars"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document with the fixed rules and a network trained on synthetic in-corpus examples."""
    docs = read_corpus(spark, data_dir)
    kinds = ("assign", "access", "hex")

    def to_full_match(secret: Column) -> Column:
        kind_rank = array_position(lit([*kinds, LEARNED]), secret["kind"]).alias(
            "kind_no"
        )
        return struct(
            secret["match_start"].alias("start"),
            kind_rank,
            secret["kind"].alias("kind"),
            secret["end"].alias("end"),
        )

    def serialize_matches(secrets: Column) -> Column:
        matches = sort_array(transform(secrets, to_full_match))
        entries = transform(
            matches,
            lambda match: concat_ws(":", match["kind"], match["start"], match["end"]),
        )
        return array_join(entries, ",")

    def count_kind(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return (
        SecretDetector.train(generate_labeled_findings(docs))
        .scan(docs)
        .select(
            "doc_id",
            *map(count_kind, kinds),
            sha2(
                serialize_matches(
                    F.filter("secrets", lambda secret: secret["kind"] != LEARNED)
                ),
                256,
            ).alias("base_sha256"),
            serialize_matches(col("secrets")).alias("spans"),
            count_kind(LEARNED),
        )
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words that occur at least 100 times."""
    scored = score_collocations(
        read_corpus(spark, data_dir), PhraseMiner(min_count=100, max_words=5)
    )
    count_aliases = {"n_phrase": "a", "n_left": "l", "n_right": "r", "n_words": "n"}
    return (
        top_k_collocations(scored, 2000)
        .select("lang", "rank", "phrase", *count_aliases, "score")
        .withColumnsRenamed(count_aliases)
    )


def describe_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its longest run, and digests of all runs and the remaining words."""
    by_length = transform(
        "runs",
        lambda run: struct(
            -run["length"], run["start"], run["period"], run.alias("run")
        ),
    )
    longest = col("longest")
    run_strings = transform(
        "runs",
        lambda run: format_string(
            "%d,%d,%d\n", run["start"], run["length"], run["period"]
        ),
    )
    kept_words = trim(
        regexp_replace("collapsed", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return (
        collapse_runs(docs, min_words=12)
        .withColumn("longest", array_min(by_length)["run"])
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            call_function("div", 1000 * longest["length"], longest["period"]).alias(
                "exponent_milli"
            ),
            sha2(array_join(run_strings, ""), 256).alias("runs_sha256"),
            sha2(kept_words, 256).alias("collapsed_sha256"),
        )
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters that occur in 3+ documents, keeping them only in the last document."""
    docs = read_corpus(spark, data_dir)
    deduplicated = LineIndex.build(docs, min_chars=20).deduplicate(docs, min_docs=3)
    return deduplicated.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )
