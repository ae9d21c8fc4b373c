"""End-to-end pipeline tests on a corpus with one test case per stage. The credential is fake."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cohortweave.llm import byte_bpe, queries
from cohortweave.llm.secret_network import CharacterNetwork
from cohortweave.llm.secret_scan import SecretDetector
from cohortweave.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def corpus_folder(spark, tmp_path):
    def write_corpus(rows):
        docs = create_local_df(
            spark,
            [
                (doc_id, text, None, "web", text and len(text) or None)
                for doc_id, text in rows
            ],
            DOCUMENTS_SCHEMA,
        )
        with_conflicting_columns(
            docs, "kept", "n_words", "secrets", "decoded"
        ).write.parquet(f"{tmp_path}/documents.parquet")
        create_local_df(
            spark, [(0, generate_text(99, 25))], "item_id long, text string"
        ).write.parquet(f"{tmp_path}/benchmark.parquet")
        return str(tmp_path)

    return write_corpus


def test_pipeline_applies_all_stages(spark, corpus_folder):
    expected = {
        1: generate_text(1, 300),
        2: generate_text(2, 100),
        3: f'{generate_text(3, 100)} Use token = "[REDACTED]" here.',
        None: generate_text(4, 50),
    }
    expected[5] = generate_text(5, 60_000)
    rows = [
        (1, expected[1]),
        (2, f"Home | News | Shop\n{expected[2]}"),
        (3, expected[3].replace("[REDACTED]", "0f" * 20)),
    ]
    rows += [
        (None, expected[None]),
        (5, expected[5]),
        (1, expected[1]),
        (6, expected[1] + " One more."),
        (7, expected[2]),
    ]
    rows += [
        (8, f"{generate_text(8, 100)} {generate_text(99, 25)}"),
        (9, None),
        (10, ""),
        (11, "BUY!! NOW!! " * 40),
    ]
    result_df = corpus_pipeline.run(spark, corpus_folder(rows))
    assert "text" not in result_df.columns and result_df.first().decoded == "mine"
    actual = byte_bpe.decode(
        result_df, queries.load_multilingual_vocabulary(spark)
    ).collect()
    assert (
        len(actual) == len(expected)
        and {row.doc_id: row.decoded.decode() for row in actual} == expected
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in actual)
    assert all(
        row.n_chars == len(expected[row.doc_id])
        and row.kept == row.n_words == row.secrets == "mine"
        for row in actual
    )
    assert_conflicting_columns_preserved(actual)


def test_pipeline_handles_empty_input(spark, corpus_folder):
    assert corpus_pipeline.run(spark, corpus_folder([])).isEmpty()


@pytest.mark.parametrize(
    "name, kept_ids",
    [
        ("quality_rules", [3, 4, 4, None]),
        ("near_dedup", [1, 2, 3, 4, None]),
        ("decontamination", [1, 2, 3, 4, 4, None]),
        ("secret_scan", [1, 2, 3, 4, 4, None]),
        ("byte_bpe", [1, 2, 3, 4, 4, None]),
    ],
)
def test_each_stage_handles_edge_case_rows(spark, corpus_folder, name, kept_ids):
    texts = {
        1: None,
        2: "",
        3: generate_text(3, 60_000),
        4: generate_text(4, 50),
        None: generate_text(5, 50),
    }
    corpus_dir = corpus_folder([*texts.items(), (4, texts[4])])
    docs = with_conflicting_columns(
        spark.read.parquet(f"{corpus_dir}/documents.parquet"), "n_tokens", "Round_Trips"
    )
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, corpus_dir)
    actual = result_df.collect()
    assert Counter(row.doc_id for row in actual) == Counter(kept_ids)
    assert_conflicting_columns_preserved(actual)
    if name == "byte_bpe":
        assert all(
            row.round_trips and bool(row.n_tokens) == bool(texts[row.doc_id])
            for row in actual
        )
        assert all(row["_n_tokens"] == row["_round_trips"] == "mine" for row in actual)
    else:
        assert result_df.columns == docs.columns and all(
            row.text == texts[row.doc_id] for row in actual
        )


def test_redact_uses_saved_detector_without_retraining(spark, corpus_folder):
    corpus_dir = corpus_folder([(1, "Open build-2024.11.tar.gz now.")])
    always_positive_detector = SecretDetector(
        CharacterNetwork.untrained(np.random.default_rng(0)), 1.0, 0.0, -99.0, 1.0, 0.0
    )
    always_positive_detector.save(spark, f"{corpus_dir}/secret_detector.json")
    redacted_df = corpus_pipeline.redact(
        spark, spark.read.parquet(f"{corpus_dir}/documents.parquet"), corpus_dir
    )
    assert redacted_df.first().text == "Open [REDACTED] now."
