"""Tests for the Maglev-style consistent hashing lookup table and shard assignment."""

from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from cohortweave.llm import queries
from cohortweave.llm.sharding import (
    ShardLayout,
    assign_shards,
    plan_moves,
    write_shards,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    generate_text,
    load_test_rows,
    with_conflicting_columns,
)
from tests.support import data_dir


def test_slots_are_assigned_round_robin_in_preference_order():
    layout, expected = ShardLayout.even(5, 101), {}
    assert all(
        sorted(layout.preferences(shard)) == list(range(101)) for shard in range(5)
    )
    for step in range(101):
        expected[
            next(slot for slot in layout.preferences(step % 5) if slot not in expected)
        ] = (step % 5)
    assert layout.owners() == [expected[slot] for slot in range(101)]


def test_slot_counts_are_proportional_to_weights():
    assert set(Counter(ShardLayout.even(64).owners()).values()) == {1024, 1025}
    slot_counts = Counter(ShardLayout({0: 1, 7: 3}, 4001).owners())
    assert abs(slot_counts[0] - 1000) <= 1 and abs(slot_counts[7] - 3000) <= 1


@pytest.mark.parametrize(
    "arguments",
    [({}, 7), ({0: 0}, 7), ({0: 1}, 9), ({0: 1, 1: 1, 2: 1}, 2), ({0: 1}, 2**31 - 1)],
)
def test_rejects_invalid_layouts(arguments):
    with pytest.raises(ValueError):
        ShardLayout(*arguments)


def test_adding_a_shard_moves_few_rows_between_existing_shards(spark):
    moves = plan_moves(
        spark.range(42_000), ShardLayout.even(20), ShardLayout.even(21), "id"
    ).collect()
    assert 1800 < sum(move.n_rows for move in moves if move.target == 20) < 2200
    assert sum(move.n_rows for move in moves if move.target != 20) < 420


def test_shard_assignment_avoids_shuffle_and_ignores_integer_width(spark, capsys):
    layout = ShardLayout.even(7, 701)
    input_df = spark.range(500)
    sharded_df = assign_shards(input_df, layout, "id")
    shard_by_slot = layout.owners()
    plan = get_physical_plan(sharded_df, capsys)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert all(row.shard == shard_by_slot[row.slot] for row in sharded_df.collect())
    assert (
        sharded_df.collect()
        == assign_shards(input_df.select(col("id").cast("int")), layout, "id").collect()
    )


def test_round_trips_edge_case_rows_and_layout(spark, tmp_path):
    rows = [
        (None, "a"),
        (None, None),
        (1, ""),
        (2, "b"),
        (2, "b"),
        (3, generate_text(0, 200_000)),
    ]
    layout = ShardLayout({0: 1.0, 5: 2.0}, 211)
    output_dir = str(tmp_path / "shards")
    written_rows = write_shards(
        with_conflicting_columns(
            make_documents_df(spark, rows), "shard", "SLOT", "_slot"
        ),
        output_dir,
        layout,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in written_rows) == Counter(rows)
    assert len({(row.doc_id, row.shard) for row in written_rows}) == 4 and {
        row.shard for row in written_rows
    } <= {0, 5}
    assert_conflicting_columns_preserved(written_rows)
    assert ShardLayout.load(spark, output_dir) == layout
    assert write_shards(
        make_documents_df(spark, []), str(tmp_path / "none"), layout
    ).isEmpty()


def test_query_writes_every_document_to_expected_shard(spark):
    actual = queries.sharded_documents(spark, data_dir("sf0.001")).collect()
    expected = [
        (doc["doc_id"], len(doc["text"].encode()))
        for doc in load_test_rows("documents")
    ]
    assert sorted((row.doc_id, row.n_bytes) for row in actual) == sorted(expected)
    shard_by_slot = ShardLayout.even(queries.N_SHARDS).owners()
    for row in actual:
        slot = int.from_bytes(
            xxhash.xxh64_digest(str(row.doc_id).encode(), seed=42), "big", signed=True
        ) % len(shard_by_slot)
        assert (row.slot, row.shard) == (slot, shard_by_slot[slot])
