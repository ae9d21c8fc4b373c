"""Tests for the MinHash signature index and near-duplicate clustering, checked against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, floor

from cohortweave.llm import queries
from cohortweave.llm.minhash import SignatureIndex, shingle_set
from cohortweave.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from cohortweave.llm.set_links import SetLinker
from cohortweave.sources.tables import create_local_df
from tests.llm.corpus import (
    WORDS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    load_test_rows,
    with_conflicting_columns,
)
from tests.support import data_dir


def brute_force_clusters(
    rows: list[tuple[int, str | None]], shingle_words: int
) -> list[tuple]:
    shingles, components = {}, {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_words + 1, 1)) if words else ()
        shingles[doc_id], components[doc_id] = {
            tuple(words[start : start + shingle_words]) for start in starts
        }, {doc_id}
    for left_id, right_id in combinations(shingles, 2):
        n_shared = len(shingles[left_id] & shingles[right_id])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[left_id]) + len(shingles[right_id]) - n_shared
        ):
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            doc_id == min(components[doc_id]),
        )
        for doc_id in shingles
    )


def summary(clustered_df) -> list[tuple]:
    return sorted(
        map(
            tuple,
            clustered_df.select(
                "doc_id", "n_shingles", "component_id", "kept"
            ).collect(),
        )
    )


def apply_random_edits(
    text: str, n_edits: int, seed: int, vocabulary: list[str] = WORDS
) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = rng.choice(vocabulary)
    return " ".join(words)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


@pytest.mark.parametrize(
    "index",
    [SignatureIndex(), SignatureIndex(4, 12, 2, 1), SignatureIndex(6, 3, 0, 16)],
)
def test_signatures_within_hamming_radius_always_share_a_key(spark, index):
    rng, rows = np.random.default_rng(0), []
    for pair_id in range(40):
        symbols = rng.integers(
            2**index.bits, size=(index.n_chunks, index.chunk_symbols)
        )
        error_mask = rng.permuted(
            np.tile(
                np.arange(index.chunk_symbols) <= index.chunk_errors,
                (index.n_chunks, 1),
            ),
            axis=1,
        )
        if pair_id < 30:
            error_mask.flat[rng.choice(np.flatnonzero(error_mask))] = False
        assert error_mask.sum() == index.radius + (pair_id >= 30)
        for side, variant in enumerate([symbols, symbols ^ error_mask]):
            rows.append(
                (
                    2 * pair_id + side,
                    (variant << np.arange(index.chunk_symbols) * index.bits)
                    .sum(axis=1)
                    .tolist(),
                )
            )
    keys_df = index.keys(
        create_local_df(spark, rows, "node long, signature array<long>")
    )
    collisions_df = (
        keys_df.groupBy(floor(col("node") / 2).alias("pair"), "key")
        .count()
        .where(col("count") == 2)
    )
    assert {row.pair for row in collisions_df.collect()} == set(range(30))


def test_signatures_estimate_jaccard_similarity():
    index = SignatureIndex.for_similarity(0.8)
    shingle_sets = [
        shingle_set(make_numbered_words(f"p{pair_id}_", start, start + 900).encode(), 1)
        for pair_id in range(200)
        for start in (0, 100)
    ]
    symbols = index.symbols(index.sign(shingle_sets))
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * index.n_symbols, rel=0.05)
    assert distances.std() == pytest.approx(np.sqrt(0.16 * index.n_symbols), rel=0.2)
    assert index.miss_chance(0.8) < 1e-5


def test_handles_threshold_boundaries_transitive_matches_and_short_texts(spark):
    rows = [
        (1, make_numbered_words("a", 0, 101)),
        (2, make_numbered_words("a", 0, 81)),
        (3, make_numbered_words("b", 0, 101)),
        (4, make_numbered_words("b", 0, 80)),
    ]
    rows += [
        (100 - step, make_numbered_words("c", 8 * step, 8 * step + 100))
        for step in range(30)
    ]
    rows += [
        (5, None),
        (6, ""),
        (7, " \n"),
        (8, "Word"),
        (9, " word\t"),
        (10, "É a"),
        (11, "é a"),
        (12, "é\xa0a"),
    ]
    rows += [
        (13, "x y x y x"),
        (-14, "y x y"),
        (15, generate_text(0, 150_000)),
        (16, apply_random_edits(generate_text(0, 150_000), 3000, 0)),
    ]
    clustered_df = group_near_duplicates(
        with_conflicting_columns(
            make_documents_df(spark, rows), "kept", "digest", "family"
        ),
        shingle_words=2,
    )
    assert summary(clustered_df) == brute_force_clusters(rows, 2)
    assert_conflicting_columns_preserved(clustered_df.drop("text").collect())


def test_large_candidate_groups_preserve_all_matches(
    spark, no_broadcasts, staged_plans
):
    base = generate_text(1, 150)
    variant = apply_random_edits(generate_text(1, 150), 12, 0)
    rng = random.Random(2)
    texts = [
        apply_random_edits(
            base, rng.randint(1, 14), seed, WORDS[: 2 if seed % 2 else None]
        )
        for seed in range(1, 260)
    ]
    texts += (
        [apply_random_edits(variant, 2, seed) for seed in range(40)]
        + [base] * 100
        + [generate_text(seed, 90) for seed in range(9, 40)]
    )
    rows = list(zip(rng.sample(range(10_000), len(texts)), texts))
    expected = brute_force_clusters(rows, 2)
    assert 40 < sum(is_kept for *_, is_kept in expected) < 200
    assert (
        summary(
            group_near_duplicates(
                make_documents_df(spark, rows), shingle_words=2, block_members=16
            )
        )
        == expected
    )
    assert any("array_intersect" in plan for plan in staged_plans)
    assert not any("Cartesian" in plan or "NestedLoop" in plan for plan in staged_plans)


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark, monkeypatch):
    def make_page(pair_id: int, n_changed: int) -> str:
        return f"{make_numbered_words('t', 0, 130)} {make_numbered_words(f'p{pair_id}_', n_changed, 60)} {make_numbered_words(f'q{pair_id}_', 0, n_changed)}"

    captured_dfs = []
    original_method = SetLinker._links_in_tiles
    monkeypatch.setattr(
        SetLinker,
        "_links_in_tiles",
        lambda self, df: captured_dfs.append(df) or original_method(self, df),
    )
    rows = [
        (2 * pair_id + side, make_page(pair_id, side * (1 + pair_id % 25)))
        for pair_id in range(400)
        for side in (0, 1)
    ]
    expected = brute_force_clusters(rows, 2)
    assert 400 < sum(is_kept for *_, is_kept in expected) < 500
    assert (
        summary(
            group_near_duplicates(
                make_documents_df(spark, rows), shingle_words=2, block_members=16
            )
        )
        == expected
    )
    assert captured_dfs[0].count() <= len(rows)


EDGE_CASE_ROWS = [
    (None, generate_text(1, 200)),
    (7, apply_random_edits(generate_text(1, 200), 1, 0)),
    (None, generate_text(2, 200)),
    (3, generate_text(3, 200)),
]
EDGE_CASE_ROWS += [
    (3, generate_text(3, 200)),
    (3, generate_text(4, 200)),
    (2, generate_text(4, 200)),
    (5, None),
    (6, None),
]


def test_handles_null_and_duplicate_ids(spark):
    actual = group_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS)).collect()
    expected = [
        (*row, component_id, component_id == row[0])
        for row, component_id in zip(EDGE_CASE_ROWS, [7, 7, None, 3, 3, 2, 2, 5, 6])
    ]
    assert Counter(
        (row.doc_id, row.text, row.component_id, row.kept) for row in actual
    ) == Counter(expected)


def test_deduplication_keeps_exactly_one_row_per_cluster(spark):
    input_df = with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "copy_no"
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(EDGE_CASE_ROWS[i] for i in (1, 2, 3, 6, 7, 8))


def test_handles_empty_input(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark):
    rows = [(doc["doc_id"], doc["text"]) for doc in load_test_rows("documents")]
    assert summary(
        queries.near_duplicate_groups(spark, data_dir("sf0.001"))
    ) == brute_force_clusters(rows, 2)
