"""Tests for periodic run detection in synthetic texts, checked against brute force over all periods and positions."""

import hashlib
import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from cohortweave.llm import ntt
from cohortweave.llm.batches import byte_view
from cohortweave.llm.periodic_runs import collapse_runs, find_runs
from cohortweave.llm.queries import describe_runs
from cohortweave.llm.word_arrays import TokenizedWords
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    generate_text,
    load_test_rows,
    with_conflicting_columns,
)


def brute_force_runs(words, min_words=12):
    word_ids = np.unique([word.hex() for word in words], return_inverse=True)[1]
    period_by_span = {}
    for period in range(1, len(words) // 2 + 1):
        boundaries = np.flatnonzero(
            np.diff(
                np.concatenate(
                    [[False], word_ids[period:] == word_ids[:-period], [False]]
                )
            )
        )
        starts = boundaries[::2]
        lengths = boundaries[1::2] - boundaries[::2] + period
        is_run = lengths >= max(min_words, 2 * period)
        for span in zip(starts[is_run].tolist(), lengths[is_run].tolist()):
            period_by_span.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def brute_force_summary(words):
    runs = brute_force_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest_run = min(runs, key=lambda run: (-run[1], run[0], run[2]), default=None)
    serialized_runs = "".join("%d,%d,%d\n" % run for run in runs).encode()
    collapsed = b" ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    longest_run_stats = (
        (*longest_run, 1000 * longest_run[1] // longest_run[2])
        if longest_run
        else (None,) * 4
    )
    return (
        len(runs),
        *longest_run_stats,
        hashlib.sha256(serialized_runs).hexdigest(),
        hashlib.sha256(collapsed).hexdigest(),
    )


def collect_runs_by_text(texts, min_words):
    words = TokenizedWords.of(*byte_view(pa.array(texts, pa.string())))
    row_offsets = np.searchsorted(words.rows, range(len(texts)))
    runs_by_text = [[] for _ in texts]
    for start, end, period in zip(*find_runs(words, min_words)):
        runs_by_text[words.rows[start]].append(
            (start - row_offsets[words.rows[start]], end - start, period)
        )
    return runs_by_text


def make_fibonacci_text(n_words):
    previous, current = "a", "ab"
    while len(current) < n_words:
        previous, current = current, current + previous
    return " ".join(current[:n_words])


@pytest.mark.parametrize("prime, root", ntt.PRIMES)
def test_convolution_computes_squared_differences(prime, root):
    rng = np.random.default_rng(0)
    blocks, windows = (
        rng.integers(2**31, size=(n, 3), dtype=np.uint64) for n in (8, 23)
    )
    bigint_windows = windows.astype(object)
    expected = [
        ((blocks.astype(object) - bigint_windows[shift : shift + 8]) ** 2).sum(axis=0)
        % prime
        for shift in range(16)
    ]
    assert (
        ntt.squared_differences(blocks, windows, prime, root).tolist()
        == np.array(expected).tolist()
    )
    assert pow(root, (prime - 1) // 2, prime) == prime - 1


def test_sum_divisible_by_only_one_prime_is_not_a_match():
    windows = np.array([[ntt.PRIMES[0][0] + 1], [1]], np.uint64)
    assert ntt.find_occurrences(
        np.ones((1, 1), np.uint64), windows
    ).ravel().tolist() == [False, True]


@pytest.mark.parametrize("min_words", [2, 5, 12])
def test_runs_match_brute_force(min_words):
    rng = random.Random(min_words)
    texts = [
        " ".join(letters)
        for n in (0, 1, 2, 3, 9)
        for letters in product("ab", repeat=n)
    ]
    texts += [
        " ".join(rng.choices("abc"[: rng.randint(1, 3)], k=rng.randrange(200)))
        for _ in range(100)
    ]
    for period, prefix_length in product(range(1, 70), (0, 1, 5)):
        pattern = [f"w{i}" for i in range(period)]
        texts += [
            " ".join(
                ["x"] * prefix_length
                + (pattern * 12)[: max(12, 2 * period) - n_missing]
            )
            for n_missing in (0, 1)
        ]
    texts += [
        make_fibonacci_text(987),
        "a " * 300 + "b " + "a " * 300,
        ("a b " * 60 + "a ") * 2,
    ]
    assert collect_runs_by_text(texts, min_words) == [
        brute_force_runs(text.encode().split(), min_words) for text in texts
    ]


def test_finds_no_runs_when_convolution_reports_no_matches(monkeypatch):
    monkeypatch.setattr(
        ntt,
        "squared_differences",
        lambda blocks, windows, *_: windows[len(blocks) - 1 :] + 1,
    )
    assert collect_runs_by_text(["a " * 40, "a b c d e f g " * 9], 12) == [[], []]


def test_collapse_preserves_whitespace_and_handles_edge_case_rows(spark, capsys):
    repeated, collapsed = (
        " Title\n\n" + "buy  now\t" * n_repeats + "\nThe end é\n"
        for n_repeats in (7, 1)
    )
    rows = [
        (1, repeated),
        (1, repeated),
        (None, None),
        (2, ""),
        (3, " \n"),
        (4, generate_text(1, 200)),
        (5, "ha " * 11),
    ]
    result_df = collapse_runs(
        with_conflicting_columns(make_documents_df(spark, rows), "runs", "collapsed")
    )
    actual = result_df.collect()
    assert_conflicting_columns_preserved(actual)
    assert len(actual) == len(rows)
    for row in actual:
        expected = (
            ([(1, 14, 2)], 12, collapsed)
            if row.doc_id == 1
            else ([], 0, row.text or "")
        )
        assert (
            row.runs,
            row.n_dropped,
            row.collapsed,
        ) == expected and row.n_words == len((row.text or "").split())
    assert collapse_runs(make_documents_df(spark, [])).collect() == []
    assert "Exchange" not in get_physical_plan(
        collapse_runs(spark.range(3).selectExpr("string(id) AS text")), capsys
    )


def test_handles_very_long_texts_and_periods(spark):
    pattern = " ".join(f"w{i}" for i in range(70_001))
    rows = [
        (1, f"x {pattern} {pattern} w0 y"),
        (2, "a " * 100_000 + "b " + "a " * 100_000),
    ]
    actual = dict(
        collapse_runs(make_documents_df(spark, rows)).select("doc_id", "runs").collect()
    )
    assert actual == {
        1: [(1, 140_003, 70_001)],
        2: [(0, 100_000, 1), (100_001, 100_000, 1)],
    }


def test_run_summaries_match_brute_force(spark):
    rows = [(row["doc_id"], row["text"]) for row in load_test_rows("documents")]
    rows += [
        (-1, None),
        (-2, make_fibonacci_text(300)),
        (-3, "\x0b" + "a " * 12 + "\r\n x\xa0 " + "b c " * 6 + "\x1f"),
    ]
    expected = [
        (doc_id, *brute_force_summary((text or "").encode().split()))
        for doc_id, text in rows
    ]
    assert sorted(
        map(tuple, describe_runs(make_documents_df(spark, rows)).collect())
    ) == sorted(expected)
