"""Test document keys, spans, Arrow batches, salted lookups and connected components."""

import random
from contextlib import ExitStack
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    length,
    lit,
    md5,
    sort_array,
    spark_partition_id,
    when,
)

from cohortweave.llm import staging
from cohortweave.llm.batches import byte_view, align_batches_to_groups
from cohortweave.llm.columns import (
    document_key,
    complement_spans,
    merge_spans,
    prefix_sums,
    substrings,
)
from cohortweave.llm.components import connected_components
from cohortweave.llm.staging import SaltedLookup, bloom_prefilter
from cohortweave.sources.tables import create_local_df

SPANS_SCHEMA = "array<struct<start:int,end:int>>"


def test_documents_with_null_ids_have_distinct_keys(spark):
    text = md5(col("id").cast("string")).alias("text")
    docs = spark.range(400_000).select(lit(None).cast("long").alias("doc_id"), text)
    assert docs.select(document_key("doc_id", "text")).distinct().count() == 400_000


def test_merge_spans_preserves_coverage_and_merges_adjacent_spans(spark):
    rng = random.Random(0)
    cases = [
        [(start := rng.randrange(40), start + rng.randint(1, 9)) for _ in range(n % 9)]
        for n in range(60)
    ]
    df = create_local_df(spark, [(case,) for case in cases], f"spans {SPANS_SCHEMA}")
    for original, merged in df.select("spans", merge_spans(col("spans"))).collect():
        assert [pos for span in merged for pos in range(*span)] == sorted(
            {pos for span in original for pos in range(*span)}
        )
        assert all(prev.end < curr.start for prev, curr in zip(merged, merged[1:]))


def test_substrings_use_code_point_offsets_and_preserve_bom(spark):
    df = create_local_df(
        spark,
        [("\ufeffa😀\ufeffé", [(0, 2), (3, 4)])],
        f"text string, spans {SPANS_SCHEMA}",
    )
    text, spans = col("text"), col("spans")
    inside, outside = df.select(
        substrings(text, spans), substrings(text, complement_spans(spans, length(text)))
    ).first()
    assert inside == ["\ufeffa", "\ufeff"] and outside == ["", "😀", "é"]


def test_prefix_sums_handle_varying_array_lengths(spark):
    cases = [
        random.Random(size).choices(range(9), k=size)
        for size in (*range(35), 1023, 1024, 1025)
    ]
    df = create_local_df(spark, zip([*cases, None]), "values array<int>")
    actual = [row[0] for row in df.select(prefix_sums(col("values"))).collect()]
    assert actual == [*(list(accumulate(case)) for case in cases), None]


def test_byte_view_handles_sliced_array():
    data, offsets = byte_view(pa.array(["skip", "é", "", "ab"])[1:])
    assert data.tobytes() == "éab".encode() and offsets.tolist() == [0, 2, 2, 4]


def test_groups_are_not_split_across_batches():
    keys = np.repeat(np.arange(6), [1, 9, 2, 1, 5, 3])
    batches = [
        pa.record_batch({"key": chunk}) for chunk in np.split(keys, [0, 4, 8, 10, 19])
    ]
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ]
    assert sum(aligned, []) == keys.tolist() and all(
        prev[-1] != curr[0] for prev, curr in zip(aligned, aligned[1:])
    )


def test_materialize_steps_deletes_previous_step_output(spark):
    input_paths = []

    def step(df):
        input_paths.extend(Path(uri.removeprefix("file:")) for uri in df.inputFiles())
        return df.withColumn("id", col("id") + 1)

    assert (
        staging.materialize_steps(spark.range(1), [("step", step)] * 3).first().id == 3
    )
    assert input_paths and not any(path.exists() for path in input_paths)


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark, configure):
    configure({staging._SHUFFLE_CLEANUP_CONF: "false"})
    with ExitStack() as outer_stack:
        outer_stack.enter_context(staging._shuffle_cleanup(spark))
        with staging._shuffle_cleanup(spark):
            outer_stack.close()
            assert spark.conf.get(staging._SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(staging._SHUFFLE_CLEANUP_CONF) == "false"


def test_salted_lookup_spreads_skewed_key_across_partitions(
    spark, no_broadcasts, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    probe_df = spark.range(3000).withColumn(
        "key", when(col("id") < 2000, 0).otherwise(col("id") % 50 + 1)
    )
    lookup_df = (
        probe_df.where(col("key") != 7)
        .groupBy("key")
        .agg(count("*").alias("n_rows"), F.min("id").alias("first"))
    )
    joined_df = SaltedLookup.store(lookup_df, "key", "sizes").attach_to(
        probe_df, ["id"]
    )
    rows = joined_df.select(
        "id", "key", "first", spark_partition_id().alias("task")
    ).collect()
    assert sorted(row.id for row in rows) == list(range(3000))
    assert all(
        row.first == {0: 0, 7: None}.get(row.key, 1999 + row.key) for row in rows
    )
    assert len({row.task for row in rows if row.key == 0}) == 4


@pytest.mark.parametrize(("n_words", "most_passing"), [(2**20, 510), (1, 5000)])
def test_bloom_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, n_words, most_passing
):
    monkeypatch.setattr(staging, "MAX_SIEVE_WORDS", n_words)
    passing_ids = [
        row.id
        for row in bloom_prefilter(
            spark.range(5000), spark.range(0, 5000, 10), "id"
        ).collect()
    ]
    assert (
        set(range(0, 5000, 10)) <= set(passing_ids)
        and len(set(passing_ids)) == len(passing_ids) <= most_passing
    )


@pytest.mark.parametrize("links_per_task", [60, 10_000])
def test_connected_components_on_chain_star_and_pair_graphs(spark, links_per_task):
    chain = random.Random(1).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1100)),
        (-1, -2),
        (-2, -1),
        (5000, 5000),
    ]
    components_df = connected_components(
        create_local_df(spark, edges, "node long, other long"), links_per_task
    )
    groups = (
        components_df.groupBy("component")
        .agg(sort_array(collect_list("node")).alias("nodes"))
        .collect()
    )
    assert sorted(row.nodes for row in groups) == [
        [-2, -1],
        list(range(200)),
        list(range(1000, 1100)),
    ]
    assert all(row.component in row.nodes for row in groups)
