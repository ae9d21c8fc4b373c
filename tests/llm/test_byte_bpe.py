"""Test pre-tokenization against the reference regex, and token ids against tiktoken."""

import base64
import hashlib
import os
import random
import sys
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortweave.errors import UnusableDataError
from cohortweave.llm import byte_bpe, queries
from cohortweave.llm.batches import binary_array, byte_view
from cohortweave.llm.pretokenizer import LETTER, NUMBER, SPACE, Pretokenizer
from cohortweave.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    load_test_rows,
    with_conflicting_columns,
)
from tests.support import data_dir

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ALPHABET = "''' stmdrevlS\n\t\xa0　\x1c\x85 7²é中😀!.́"
PRETOKENIZER = Pretokenizer.build()


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], queries.RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(spark):
    return queries.load_multilingual_vocabulary(spark)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.text(ALPHABET, max_size=14), max_size=5))
def test_pretokenizer_matches_regex(texts):
    data, offsets = byte_view(pa.array(texts, pa.string()))
    pieces = binary_array(data, PRETOKENIZER.piece_offsets(data, offsets)).to_pylist()
    assert pieces == [
        piece.encode() for text in texts for piece in regex.findall(PATTERN, text)
    ]


@pytest.mark.parametrize(
    ("kind", "pattern"), [(LETTER, r"\p{L}"), (NUMBER, r"\p{N}"), (SPACE, r"\s")]
)
def test_character_classes_match_tiktoken_for_all_code_points(kind, pattern):
    all_chars = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    )
    single_byte_ranks = {bytes([byte]): byte for byte in range(256)}
    matcher = tiktoken.Encoding(
        "class", pat_str=pattern, mergeable_ranks=single_byte_ranks, special_tokens={}
    )
    expected = bytes(matcher.encode_ordinary(all_chars)).decode()
    assert np.flatnonzero(PRETOKENIZER.classes == kind).tolist() == list(
        map(ord, expected)
    )


@settings(max_examples=500, deadline=None)
@given(st.text("aabeénrst中", min_size=1, max_size=150))
def test_merge_pairs_matches_tiktoken(ranks, library, word):
    assert byte_bpe.merge_pairs(word.encode(), ranks) == library.encode_ordinary(word)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary, library):
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "<|endoftext|>",
        "\x00﻿",
        "a" * 30_000,
        " " * 5000 + "x",
        generate_text(0, 200_000),
        "same",
        "same",
    ]
    texts += ["".join(rng.choices(ALPHABET, k=60)) for _ in range(200)]
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, text) for text in texts]),
        "token_ids",
        "decoded",
    )
    actual = byte_bpe.decode(byte_bpe.encode(docs, vocabulary), vocabulary).collect()
    assert len(actual) == len(texts)
    for row in actual:
        assert (
            row.token_ids == library.encode_ordinary(row.text or "")
            and row.decoded == (row.text or "").encode()
        )
        assert row.token_ends == list(
            accumulate(map(len, library.decode_tokens_bytes(row.token_ids)))
        )
    assert_conflicting_columns_preserved(actual)


def test_handles_null_text_and_empty_input(spark, vocabulary):
    decoded_df = byte_bpe.decode(
        byte_bpe.encode(make_documents_df(spark, [(1, None)]), vocabulary), vocabulary
    )
    assert tuple(decoded_df.first()) == (1, None, [], [], b"")
    assert byte_bpe.encode(make_documents_df(spark, []), vocabulary).isEmpty()


def test_decode_returns_null_for_invalid_token_ids(spark, vocabulary, ranks):
    token_id_lists = [
        [ranks[b"a"]],
        None,
        [ranks[b"a"], 10**6],
        [-1],
        [None],
        [ranks[b"\xff"]],
    ]
    df = create_local_df(
        spark, enumerate(token_id_lists), "no int, token_ids array<int>"
    ).coalesce(1)
    assert [row.decoded for row in byte_bpe.decode(df, vocabulary).collect()] == [
        b"a",
        b"",
        None,
        None,
        None,
        b"\xff",
    ]


def test_vocabulary_requires_all_single_byte_tokens(spark):
    with pytest.raises(UnusableDataError):
        byte_bpe.Vocabulary.of(spark, {b"a": 0})


def test_query_matches_tiktoken(spark, library):
    def expected_row(doc):
        ids = np.array(library.encode_ordinary(doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(doc["text"].encode()).hexdigest(),
        )

    actual = queries.token_round_trips(spark, data_dir("sf0.01")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(expected_row, load_test_rows("documents", "sf0.01"))
    )
