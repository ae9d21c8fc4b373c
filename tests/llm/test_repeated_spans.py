"""Tests for suffix radix sorting and repeated span removal, checked against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cohortweave.llm import queries
from cohortweave.llm.repeated_spans import remove_repeated_spans
from cohortweave.llm.suffix_sort import split_runs, sort_suffixes
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    load_test_rows,
    with_conflicting_columns,
)
from tests.support import data_dir

REPETITIVE_BYTES_STRATEGY = st.lists(
    st.sampled_from([b"a", b"ab", b"\xff\x00", b"abababab", b"aaaaaaaaaaaa"]),
    min_size=30,
    max_size=80,
)


def brute_force_remove_spans(
    texts: list[str | None], width: int
) -> list[tuple[list, bytes]]:
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[pos : pos + width]
        for content in contents
        for pos in range(len(content) - width + 1)
    )
    results = []
    for content in contents:
        removed_mask = bytearray(len(content))
        for pos in range(len(content) - width + 1):
            if window_counts[content[pos : pos + width]] > 1:
                removed_mask[pos : pos + width] = b"\1" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(content, removed_mask) if not is_removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"\1+", removed_mask)], kept_bytes)
        )
    return results


def assert_matches_brute_force(actual: list, input_rows: list, width: int) -> None:
    expected = dict(
        zip(
            input_rows,
            brute_force_remove_spans([text for _, text in input_rows], width),
        )
    )
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(input_rows)
    for row in actual:
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected[
            row.doc_id, row.text
        ], row.doc_id


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(8, 30))
def test_suffixes_are_sorted_up_to_depth_and_grouped_by_window(parts, depth):
    content = b"".join(parts)
    starts = np.arange(len(content) - depth + 1)
    order, is_group_start = sort_suffixes(
        np.frombuffer(content, np.uint8), starts, starts == 0, depth
    )
    assert order.tolist() == sorted(
        starts.tolist(), key=lambda pos: content[pos : pos + depth]
    )
    windows = [content[pos : pos + depth] for pos in order]
    assert is_group_start.tolist() == [
        previous != window for previous, window in zip([None, *windows], windows)
    ]


@settings(deadline=None)
@given(REPETITIVE_BYTES_STRATEGY, st.integers(8, 24))
def test_runs_cover_each_window_once_and_equal_windows_share_a_radix_digit(
    parts, gram_size
):
    content, width = b"".join(parts), 24
    n_windows = len(content) - width + 1
    runs = split_runs(
        np.frombuffer(content, np.uint8),
        np.array([0]),
        np.array([n_windows]),
        width,
        gram_size,
    )
    assert [
        pos
        for start, run_length in zip(runs.starts, runs.n_windows)
        for pos in range(start, start + run_length)
    ] == list(range(n_windows))
    digit_by_window = {}
    for start, run_length, digit, may_recur in zip(
        runs.starts, runs.n_windows, runs.digits, runs.may_recur
    ):
        windows = [
            content[pos : pos + width] for pos in range(start, start + run_length)
        ]
        assert all(
            digit_by_window.setdefault(window, digit) == digit for window in windows
        )
        assert may_recur or len(set(windows)) == run_length


def test_handles_threshold_boundaries_overlaps_and_edge_case_rows(spark):
    passage = random.Random(0).randbytes(400).hex()
    at_threshold = passage[:200]
    below_threshold = passage[200:399]
    split_passage = passage[400:700]
    rows = [
        (1, f"A{at_threshold}B"),
        (2, f"C{at_threshold}D"),
        (3, f"E{below_threshold}F"),
        (4, f"G{below_threshold}H"),
    ]
    rows += [
        (5, split_passage),
        (6, split_passage[:150]),
        (7, split_passage[150:]),
        (8, "z" * 200),
        (9, "y" * 201),
        (10, "ab " * 40_000),
    ]
    rows += [
        (11, f"é{generate_text(1, 60)}é"),
        (12, f"©{generate_text(1, 60)}è"),
        (13, generate_text(2, 50) + generate_text(3, 30_000) + generate_text(2, 50)),
    ]
    rows += [
        (14, None),
        (15, ""),
        (16, generate_text(4, 50)),
        (16, generate_text(4, 50)),
        (16, generate_text(5, 50)),
    ]
    rows += [(None, generate_text(6, 50) + at_threshold), (None, generate_text(7, 50))]
    actual = remove_repeated_spans(
        with_conflicting_columns(
            make_documents_df(spark, rows), "removed_spans", "start", "digit"
        )
    ).collect()
    assert_matches_brute_force(actual, rows, 200)
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize("width", [13, 200])
def test_skewed_buckets_are_repartitioned_and_sorted_again(
    spark, no_broadcasts, staged_plans, width
):
    shared_text = generate_text(0, 60)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id % 170 + 1, 30)} {shared_text} {generate_text(-doc_id, 30)}",
        )
        for doc_id in range(200)
    ]
    rows += [(doc_id, shared_text) for doc_id in range(200, 300)] + [
        (doc_id, "the " * doc_id) for doc_id in range(300, 320)
    ]
    actual = remove_repeated_spans(
        make_documents_df(spark, rows), width, bucket_bytes=4 * width
    ).collect()
    assert_matches_brute_force(actual, rows, width)
    assert (
        sum("MapInArrow" in plan and "Sort [digit" in plan for plan in staged_plans)
        == 3
    )


def test_handles_empty_input(spark):
    assert remove_repeated_spans(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    docs = load_test_rows("documents")
    expected = [
        (
            doc["doc_id"],
            n_bytes := len(doc["text"].encode()),
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc, (spans, kept_bytes) in zip(
            docs, brute_force_remove_spans([doc["text"] for doc in docs], 200)
        )
    ]
    assert sorted(
        map(tuple, queries.repeated_passages(spark, data_dir("sf0.001")).collect())
    ) == sorted(expected)
