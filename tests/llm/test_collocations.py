"""Test frequent phrase mining and collocation scores against brute-force counts on synthetic texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, spark_partition_id

from cohortweave.llm.collocations import top_k_collocations, lift, score_collocations
from cohortweave.llm.frequent_phrases import MAX_RECOUNTED_SHARDS, PhraseMiner
from cohortweave.sources.tables import create_local_df
from tests.llm.corpus import with_conflicting_columns

COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "n_phrase",
    "n_left",
    "n_right",
    "n_words",
    "score",
)


def make_corpus_df(spark, rows):
    return create_local_df(
        spark, rows, "doc_id long, lang string, text string"
    ).repartition(3)


def brute_force_collocations(rows, min_count, k, absorb_percent=100):
    counts_by_lang = defaultdict(Counter)
    for _, lang, text in rows:
        for segment in re.split(
            "[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = re.findall("[^ \t]+", segment)
            ngrams = (
                tuple(words[i : i + n])
                for n in range(1, 6)
                for i in range(len(words) - n + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    result = []
    for lang, freq in counts_by_lang.items():
        n_words = sum(count for words, count in freq.items() if len(words) == 1)
        frequent = {
            " ".join(words): words
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        scored = []
        for phrase, words in frequent.items():
            superphrases = (
                other
                for text, other in frequent.items()
                if other != words and f" {phrase} " in f" {text} "
            )
            if not any(
                100 * freq[other] >= absorb_percent * freq[words]
                for other in superphrases
            ):
                splits = [
                    (i, freq[words[:i]], freq[words[i:]]) for i in range(1, len(words))
                ]
                score, _, n_left, n_right = min(
                    (1000 * freq[words] * n_words // (a * b), i, a, b)
                    for i, a, b in splits
                )
                scored.append((phrase, freq[words], n_left, n_right, n_words, score))
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        result += [(lang, rank, *row) for rank, row in enumerate(scored[:k], start=1)]
    return sorted(result)


def collect_top_collocations(docs, miner, k, **options):
    top_k_df = top_k_collocations(score_collocations(docs, miner, **options), k)
    return sorted(map(tuple, top_k_df.select(*COLUMNS).collect()))


def make_edge_case_rows():
    rng = random.Random(3)
    words = [
        "a",
        "B",
        "c",
        "É",
        "é",
        "\U0001f600",
        "￮",
        "x\xa0y",
        "new york city",
        "of the",
        "of the",
    ]
    separators = [" "] * 9 + ["  ", "\t", ". ", ",", "\n", "\x0b", "\r", "?!"]

    def random_text():
        return "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(80))
        )

    rows = [
        (doc_id, rng.choice(["en", "en", "de", None, "und", ""]), random_text())
        for doc_id in range(150)
    ]
    return [
        *rows,
        *rows[:5],
        (None, "en", random_text()),
        (7, "en", None),
        (8, "xx", ""),
        (9, "fr", "la " * 3000),
    ]


@pytest.mark.parametrize(
    "miner, absorb_percent",
    [
        (PhraseMiner(min_count=7), 100),
        (PhraseMiner(min_count=7, n_shards=3, task_windows=60), 80),
    ],
    ids=["one slice", "crowded slices"],
)
def test_ranking_matches_brute_force(spark, miner, absorb_percent):
    rows = make_edge_case_rows()
    docs = with_conflicting_columns(
        make_corpus_df(spark, rows), "phrase", "n", "lot", "score"
    )
    assert collect_top_collocations(
        docs, miner, 40, absorb_percent=absorb_percent
    ) == brute_force_collocations(rows, 7, 40, absorb_percent)


def test_ranking_with_salted_joins_matches_brute_force(spark, no_broadcasts):
    rows = make_edge_case_rows()
    assert collect_top_collocations(
        make_corpus_df(spark, rows), PhraseMiner(min_count=5), 500
    ) == brute_force_collocations(rows, 5, 500)


def lots(spark, rows):
    return create_local_df(
        spark,
        [(b"en", shard_key, text.encode()) for shard_key, text in rows],
        "lang binary, lot long, text binary",
    )


def test_locally_frequent_candidates_are_counted_globally(spark):
    shard_counts = {
        "thinly spread": [2] * 4,
        "one sided": [5, 1, 1, 1],
        "false hope": [3, 1, 0, 0],
        "too rare": [1] * 4,
    }
    text_df = lots(
        spark,
        [
            (shard_key, f"{phrase}." * n)
            for phrase, counts in shard_counts.items()
            for shard_key, n in enumerate(counts)
        ],
    )
    miner = PhraseMiner(min_count=8, n_shards=4)
    candidates = miner.locally_frequent(
        text_df, miner.plan_shards(text_df, 100)
    ).collect()
    assert {row.phrase for row in candidates} == {
        b"thinly spread",
        b"one sided",
        b"false hope",
    }
    actual = miner.frequent_phrases(text_df, 100).collect()
    assert {row.phrase: row.n for row in actual} == {
        b"thinly spread": 8,
        b"one sided": 8,
    }


def test_shards_are_distributed_evenly_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": "5"})
    text = " ".join(f"w{i}" for i in range(100))
    text_df = lots(spark, [(shard_key, text) for shard_key in range(8)])
    n_shards = np.array([4, 8, 4, 4])
    candidates_df = PhraseMiner(min_count=1).locally_frequent(text_df, n_shards)
    assignments = set(candidates_df.select(spark_partition_id(), "slice_no").collect())
    slice_by_shard = np.repeat(range(4), n_shards).tolist()
    assert assignments == {
        (shard_index % 5, slice_no)
        for shard_index, slice_no in enumerate(slice_by_shard)
    }


def test_skewed_bigram_gets_more_shards(spark):
    text_df = lots(spark, [(i, f"of the w{i}. v{i} u{i}") for i in range(3000)])
    n_shards = sorted(PhraseMiner(task_windows=100).plan_shards(text_df, 15_000))
    assert n_shards[-1] >= 30 > MAX_RECOUNTED_SHARDS and n_shards[-2] == 4


def test_long_text_is_counted_without_truncation(spark):
    rows = [(1, "en", "to be or not " * 150_000 + "last words. " * 100)]
    assert collect_top_collocations(
        make_corpus_df(spark, rows), PhraseMiner(), 50
    ) == brute_force_collocations(rows, 100, 50)


@pytest.mark.parametrize(
    "rows", [[], [(1, None, None), (2, "en", " . ")]], ids=["no rows", "no words"]
)
def test_empty_corpus_returns_no_phrases(spark, rows):
    assert collect_top_collocations(make_corpus_df(spark, rows), PhraseMiner(), 5) == []


def test_lift_is_exact_beyond_64_bits(spark):
    big = 10**15
    rows = [
        (big + 1, big + 3, 3 * big + 7, 100 * big - 1),
        (big, big, big + 1, big),
        (100, 100, 100, 100 * big),
    ]
    counts_df = create_local_df(spark, rows, "a long, l long, r long, n long")
    actual = [
        row[0] for row in counts_df.select(lift(*map(col, counts_df.columns))).collect()
    ]
    assert actual == [
        1000 * n_phrase * n_words // (n_left * n_right)
        for n_phrase, n_left, n_right, n_words in rows
    ]
