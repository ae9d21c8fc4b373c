"""Test that keyed tables and streams process each row exactly once across failures and restarts."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, raise_error, when

from cohortweave.errors import MissingInputError
from cohortweave.execution import get_shared_dir
from cohortweave.sources.ledger import KeyedTable, CommitLog
from cohortweave.sources.tables import SCHEMAS, create_local_df
from cohortweave.streaming import aggregates, feeds, series
from tests.support import assert_rows, make_files


@pytest.fixture(params=["before the record", "after the record"])
def fail_once(request, monkeypatch):
    """Return a function that makes the next batch fail once its rows are written, before or after the commit."""
    original_record = CommitLog.record

    def failing_record(*args):
        monkeypatch.setattr(CommitLog, "record", original_record)
        if request.param == "after the record":
            original_record(*args)
        raise RuntimeError("stopped by the test")

    return lambda: monkeypatch.setattr(CommitLog, "record", failing_record)


def test_keyed_table_handles_upserts_replays_and_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], compact_every=2)
    expected = {}
    with pytest.raises(MissingInputError):
        table.read()
    for changes in ({"a": 1, "b": 1}, {"a": None}, {"c": 3}, {}, {"b": 5}, {"a": 6}):
        table.upsert(create_local_df(spark, changes.items(), "key string, x int"))
        expected |= changes
        assert_rows(table.read(), list(expected.items()))
    table.upsert(create_local_df(spark, [("a", 99)], "key string, x int"), version=5)
    assert_rows(table.read(), list(expected.items()))
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "table_version=4",
        "table_version=5",
    }


def test_cleanup_deletes_only_versions_written_by_current_run(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), ["id"]).upsert(spark.range(1))
    table = KeyedTable(spark, str(tmp_path), ["id"], compact_every=2)
    for i in range(1, 7):
        table.upsert(spark.range(i, i + 1))
    assert sorted(path.name for path in tmp_path.glob("table_*")) == [
        f"table_version={version}" for version in (0, 4, 5, 6)
    ]
    assert len(CommitLog(spark, str(tmp_path)).names()) == 4 and table.superseded() == [
        f"{tmp_path}/table_version=0"
    ]
    assert_rows(table.read(), [(i,) for i in range(7)])


def test_series_ingest_leaves_no_staging_files_in_shared_dir(spark, tmp_path):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"))
    files_before = set(shared_dir.rglob("*.parquet"))
    input_files = make_files(
        spark,
        tmp_path / "inbox",
        {"A.txt": "!series_matrix_table_begin\nID\ts\np\t1\n"},
    )
    series.start_series_ingest(input_files, str(tmp_path)).awaitTermination()
    assert (
        series.read_committed_cells(spark, str(tmp_path)).count() == 1
        and set(shared_dir.rglob("*.parquet")) <= files_before
    )


def test_failed_upsert_leaves_table_readable(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["id"])
    table.upsert(spark.range(3).withColumn("x", lit(1)))
    with pytest.raises(Exception, match="stopped by the test"):
        table.upsert(
            spark.range(9).withColumn(
                "x",
                when(col("id") < 8, 2).otherwise(raise_error("stopped by the test")),
            )
        )
    assert_rows(table.read(), [(0, 1), (1, 1), (2, 1)])


def test_probe_moments_recover_after_crash(spark, tmp_path, fail_once):
    aggregate = aggregates.build_probe_moments_aggregate()
    input_dir = str(tmp_path / "inbox")
    output_dir = str(tmp_path / "out")

    def ingest_batch(*values):
        batch_df = create_local_df(
            spark,
            [("A", "s", probe, x) for probe, x in values],
            SCHEMAS["expression_cells"],
        )
        feeds.backfill(
            [batch_df], input_dir, lambda: aggregate.start(spark, input_dir, output_dir)
        )

    ingest_batch(("p", 1.0), ("q", None))
    fail_once()
    with pytest.raises(StreamingQueryException):
        ingest_batch(("p", 2.0), ("p", float("nan")), ("r", 7.0))
    ingest_batch(("p", 3.0))
    expected = [
        ("A", "p", 3, 1, 2, 1, 3),
        ("A", "q", 0, 1, None, None, None),
        ("A", "r", 1, 0, 7, None, 7),
    ]
    assert_rows(aggregate.table(spark, output_dir).read(), expected)


def test_series_files_are_ingested_exactly_once_after_crash(spark, tmp_path, fail_once):
    def ingest_file(name):
        input_files = make_files(
            spark,
            tmp_path / "inbox",
            {f"{name}.txt.gz": "!series_matrix_table_begin\nID\ts\np\t1\np\t3\nq\n"},
        )
        series.start_series_ingest(input_files, str(tmp_path)).awaitTermination()

    ingest_file("A")
    fail_once()
    with pytest.raises(StreamingQueryException):
        ingest_file("B")
    ingest_file("C")
    assert_rows(
        series.summarize_samples(series.read_committed_cells(spark, str(tmp_path))),
        [(name, "s", 3, 1, 2, 3) for name in "ABC"],
    )


def test_reads_only_committed_batches_without_listing_commit_log(
    spark, tmp_path, monkeypatch
):
    commit_log = CommitLog(spark, f"{tmp_path}/table")
    table_dir = tmp_path / "table"
    cells_df = create_local_df(
        spark, [("f", "A", "s", "p", float(i)) for i in range(6)], series.CELLS_SCHEMA
    )
    cells_df.withColumn("batch_no", col("intensity").cast("long")).write.parquet(
        str(table_dir), partitionBy="batch_no"
    )
    # Simulate a batch that is still being written.
    (table_dir / "batch_no=6").mkdir()
    (table_dir / "batch_no=6/part-0.parquet").write_bytes(b"PAR1")
    monkeypatch.delattr(CommitLog, "names")
    for batch_no in range(7):
        assert_rows(
            series.read_committed_cells(spark, str(tmp_path)).select("intensity"),
            list(zip(range(batch_no))),
        )
        commit_log.record(f"batch_no={batch_no}")


def backfill_and_read(spark, aggregate, batches, base_dir):
    batch_dfs = [create_local_df(spark, rows, aggregate.schema) for rows in batches]
    feeds.backfill(
        batch_dfs,
        f"{base_dir}/inbox",
        lambda: aggregate.start(spark, f"{base_dir}/inbox", str(base_dir)),
    )
    return aggregate.table(spark, str(base_dir)).read()


def test_serum_panels_handle_late_and_duplicate_records(spark, tmp_path):
    def make_panel(panel_id, day):
        return (
            panel_id,
            "s",
            datetime(2020, 1, day),
            datetime(2020, 6, 1),
            *[float(panel_id)] * 10,
        )

    batches = [
        [make_panel(1, 9), make_panel(1, 9)],
        [make_panel(2, 3), make_panel(1, 9)],
    ]
    result_df = backfill_and_read(
        spark, aggregates.build_serum_panels_aggregate(), batches, tmp_path
    )
    assert_rows(
        result_df.select("sample_id", "panel_id", "n_panels", "crp"), [("s", 1, 2, 1)]
    )


def test_air_means_include_readings_arriving_years_late(spark, tmp_path):
    def make_reading(obs_year, received_year, pm25):
        return (
            1,
            " Town",
            date(obs_year, 5, 1),
            datetime(received_year, 6, 1),
            pm25,
            *[None] * 12,
        )

    aggregate = aggregates.build_air_means_aggregate(
        create_local_df(
            spark, [("city_alias", "town", "Town", None, None)], SCHEMAS["lookups"]
        )
    )
    result_df = backfill_and_read(
        spark,
        aggregate,
        [
            [make_reading(2015, 2015, 1), make_reading(2020, 2020, 9)],
            [make_reading(2015, 2021, 3)],
        ],
        tmp_path,
    )
    assert_rows(
        result_df.select("obs_year", "n_readings", "n_late", "pm25"),
        [(2015, 2, 1, 2), (2020, 1, 0, 9)],
    )


def test_batch_splits_cover_each_row_once_and_preserve_arrival_order(spark):
    df = create_local_df(
        spark,
        [(i, datetime(2020, 1, 1 + i // 10)) for i in range(90)],
        "id int, at timestamp_ntz",
    )
    ids_by_time, ids_by_key = (
        [sorted(row.id for row in batch_df.collect()) for batch_df in batch_dfs]
        for batch_dfs in (
            feeds.split_by_arrival_time(df, "at"),
            feeds.split_by_key(df, "id"),
        )
    )
    assert all(ids_by_time + ids_by_key)
    assert sum(ids_by_time, []) == sorted(sum(ids_by_key, [])) == list(range(90))
