"""Test winnowing-based decontamination against a brute-force search. The benchmark items are synthetic."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from cohortweave.llm import queries
from cohortweave.llm.decontamination import Decontaminator, Winnower, tokenize_words
from cohortweave.llm.staging import salted_join
from cohortweave.sources.tables import create_local_df
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    generate_text,
    load_test_rows,
    with_conflicting_columns,
)
from tests.support import data_dir

ITEMS_SCHEMA = "item_id long, text string"


def words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlaps(
    text: str | None, items: list[tuple]
) -> tuple[int, list[int], list[str]]:
    ids_by_window = defaultdict(set)
    for item_id, item_text in items:
        for start in range(max(len(words(item_text)) - 9, 1)):
            ids_by_window[words(item_text)[start : start + 10]].add(item_id)
    doc_words, hit_positions, matched_ids = words(text), set(), set()
    for length in {len(window) for window in ids_by_window if window}:
        for start in range(len(doc_words) - length + 1):
            if doc_words[start : start + length] in ids_by_window:
                hit_positions.update(range(start, start + length))
                matched_ids |= ids_by_window[doc_words[start : start + length]]
    return (
        len(doc_words),
        sorted(hit_positions),
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


def assert_matches_brute_force(actual: list, rows: list, items: list) -> None:
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        n_words, hit_positions, item_ids = brute_force_overlaps(row.text, items)
        assert (
            row.n_words,
            [pos for span in row.hit_spans for pos in range(*span)],
            row.item_ids,
        ) == (n_words, hit_positions, item_ids)
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            bool(hit_positions),
        )


def test_tokenize_words_matches_reference_regex(spark):
    text = "".join(
        f"X{chr(code)}y " for code in [*range(0x400), 0x2028, 0x3000, 0x1F600]
    )
    actual = (
        make_documents_df(spark, [(1, text)])
        .select(tokenize_words(col("text")))
        .first()[0]
    )
    assert tuple(word.encode() for word in actual) == words(text)


def test_handles_edge_case_rows_without_python_udfs(spark, staged_plans, capsys):
    item_words = generate_text(1, 30).split()
    items = [
        (9, " ".join(item_words)),
        (10, " ".join(item_words[5:20])),
        (10, " ".join(item_words[5:20])),
        (2, "Two—plus two?"),
    ]
    items += [(3, None), (4, "?!"), (None, "an item without a name")]
    rows = [
        (1, " ".join(item_words[:9])),
        (2, " ".join(item_words[:10])),
        (3, "x " + "_,\n".join(item_words[8:19]).title() + " y"),
    ]
    rows += [
        (4, "TWO—PLUS... two"),
        (5, "two plus two"),
        (6, None),
        (7, ""),
        (None, "An item without a name."),
    ]
    rows += [
        (8, generate_text(2, 100_000) + " ".join(item_words)),
        (2, " ".join(item_words[:10])),
        (2, "clean"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, rows), "n_hit", "item_ids", "fingerprint"
    )
    decontaminator = Decontaminator(
        with_conflicting_columns(create_local_df(spark, items, ITEMS_SCHEMA), "window")
    )
    flagged_df = decontaminator.flag(docs)
    actual = flagged_df.collect()
    assert_matches_brute_force(actual, rows, items)
    assert_conflicting_columns_preserved(actual)
    clean_df = decontaminator.drop_contaminated(docs)
    assert clean_df.columns == docs.columns and sorted(
        row.doc_id for row in clean_df.collect()
    ) == [1, 2, 5, 6, 7]
    plans = "".join([*staged_plans, get_physical_plan(flagged_df, capsys)])
    assert not any(
        keyword in plans
        for keyword in ("Python", "Arrow", "Pandas", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**20])
def test_handles_hash_ties_and_varying_item_lengths(
    spark, configure, max_broadcast_bytes
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(max_broadcast_bytes)
    items = [
        (
            length,
            " ".join(rng.choices("ab", k=length - 1) + ["c" if length < 6 else "a"]),
        )
        for length in range(1, 20)
    ]
    items += [(20, "a " * 14)]
    rows = [(i, " ".join(rng.choices("abc", [20, 10, 1], k=i))) for i in range(90)] + [
        (90, "a " * 500)
    ]
    decontaminator = Decontaminator(
        create_local_df(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_matches_brute_force(
        decontaminator.flag(make_documents_df(spark, rows)).collect(), rows, items
    )


@pytest.mark.parametrize(
    ("max_broadcast_bytes", "shuffled"),
    [(4096, ["window"]), (0, ["fingerprint", "window"])],
)
def test_salts_skewed_join_keys_for_large_benchmark(
    spark, no_broadcasts, staged_plans, max_broadcast_bytes, shuffled
):
    items = [(1, generate_text(1, 60)), (2, generate_text(1, 20))]
    rows = [
        (i, f"{generate_text(i + 2, 15)} {generate_text(1, 30) if i % 3 else ''}")
        for i in range(30)
    ]
    decontaminator = Decontaminator(
        create_local_df(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    assert_matches_brute_force(
        decontaminator.flag(make_documents_df(spark, rows)).collect(), rows, items
    )
    assert (
        sorted(
            set(
                re.findall(r"hashpartitioning\((\w+)#\w+, _salt", "".join(staged_plans))
            )
        )
        == shuffled
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2**26])
def test_repetitive_document_matches_many_items_sharing_a_window(
    spark, max_broadcast_bytes
):
    items = [(i, "la " * 10 + f"w{i}") for i in range(4000)]
    rows = [(1, "la " * 20_000), (2, "la " * 9 + "w7")]
    decontaminator = Decontaminator(
        create_local_df(spark, items, ITEMS_SCHEMA),
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = {
        row.doc_id: (row.n_hit, row.item_ids)
        for row in decontaminator.flag(make_documents_df(spark, rows)).collect()
    }
    assert actual == {1: (20_000, sorted(map(str, range(4000)))), 2: (10, ["7"])}


def test_salted_join_spreads_skewed_keys_and_matches_inner_join(
    spark, no_broadcasts, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    probe_df = spark.range(900).withColumn(
        "key", when(col("id") < 600, col("id") % 2).otherwise(col("id"))
    )
    lookup_df = create_local_df(
        spark,
        [(0, "a"), (0, "b"), (700, "c"), (None, "d"), (-1, "e")],
        "key long, name string",
    )
    rows = (
        salted_join(probe_df, lookup_df, "key", ["id"])
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:3] for row in rows) == Counter(
        map(tuple, probe_df.join(lookup_df, "key").collect())
    )
    assert len({row.task for row in rows if row.key == 0}) == 4


def test_winnowing_keeps_a_third_of_the_hashes(spark):
    fingerprints = (
        make_documents_df(spark, [(1, generate_text(0, 6000))])
        .select(Winnower(10).select(tokenize_words(col("text"))))
        .first()[0]
    )
    assert sum(fp.n_windows for fp in fingerprints) == 5991 and len(
        fingerprints
    ) == pytest.approx(2000, rel=0.05)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert (
        Decontaminator(create_local_df(spark, [(1, "a")], ITEMS_SCHEMA))
        .flag(make_documents_df(spark, []))
        .isEmpty()
    )
    flagged_df = Decontaminator(create_local_df(spark, [], ITEMS_SCHEMA)).flag(
        make_documents_df(spark, [(1, "a b")])
    )
    assert_matches_brute_force(flagged_df.collect(), [(1, "a b")], [])


def test_query_matches_brute_force(spark):
    items = [(item["item_id"], item["text"]) for item in load_test_rows("benchmark")]

    def expected_row(doc):
        n_words, hit_positions, ids = brute_force_overlaps(doc["text"], items)
        return (
            doc["doc_id"],
            n_words,
            len(hit_positions),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hit_positions),
        )

    actual = queries.benchmark_overlaps(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, actual)) == sorted(
        map(expected_row, load_test_rows("documents"))
    ) and any(row.n_hit for row in actual)
