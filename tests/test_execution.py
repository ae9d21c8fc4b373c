"""Tests for query plan and staging behaviour that matters on a cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from cohortweave import execution
from cohortweave.errors import ForeignOutputError, UnusableDataError
from cohortweave.queries import (
    expression,
    expression_sql,
    features,
    files,
    files_sql,
    variants,
)
from cohortweave.sources.tables import write_csv, write_table
from tests.support import assert_same_rows, data_dir, run_sql

FORBIDDEN_PLAN_PATTERN = "Broadcast|Cartesian|SinglePartition|Python|Arrow"
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
}


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the physical plan of every Parquet write in a test, including staged tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (files.cohort_files_to_matrix, files_sql.MATRIX_FROM_FILES),
        (expression.export_cohort_matrices, expression_sql.COHORT_MATRICES),
    ],
    ids=["files", "export"],
)
def test_results_do_not_depend_on_broadcasts(spark, configure, query, statement):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    assert_same_rows(
        query(spark, data_dir("sf0.001")).toArrow(),
        run_sql(statement, data_dir("sf0.001")),
    )


def test_statistics_and_zscores_share_one_scan_of_cells(spark):
    result = expression.gene_zscores(spark, data_dir("sf0.001"))
    result.collect()
    final_plan = get_physical_plan(result).split("== Initial Plan ==")[0]
    assert len(re.findall(r"FileScan parquet \[[^\]]*intensity", final_plan)) == 1


def test_harmonize_scans_cells_once_and_pushes_down_gene_filter(spark, written_plans):
    expression.harmonize_cohorts(spark, data_dir("sf0.001"))
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*intensity", "".join(written_plans)))
        == 1
    )
    assert re.search(r"gene_level.*PushedFilters: \[[^\]]*In\(gene", written_plans[-1])


def test_only_small_inputs_are_repartitioned(spark):
    assert execution.estimate_size_bytes(spark.range(5)) == 40
    assert execution.estimate_size_bytes(spark.range(2**40)) == 2**43
    assert "Exchange" in get_physical_plan(
        execution.repartition_if_small(spark.range(100, numPartitions=1), by=["id"])
    )
    assert "Exchange" not in get_physical_plan(
        execution.repartition_if_small(spark.range(2**40), by=["id"])
    )


def test_staging_uses_shared_dir_and_cleans_up_temporary_tables(spark):
    shared_dir = execution.get_shared_dir(spark).removeprefix("file:")
    assert all(
        shared_dir in path
        for path in execution.stage(spark.range(3), "test").inputFiles()
    )
    with execution.staged_briefly(spark.range(3), "test") as staged_df:
        path = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert staged_df.count() == 3 and path.exists()
    assert not path.exists()


def test_only_managed_outputs_are_overwritten(spark, tmp_path):
    for n_rows in (3, 2):
        assert (
            write_table(spark.range(n_rows), str(tmp_path / "output")).read().count()
            == n_rows
        )
    spark.range(5).write.parquet(str(tmp_path / "theirs"))
    for write in (write_table, write_csv):
        with pytest.raises(ForeignOutputError):
            write(spark.range(1), str(tmp_path / "theirs"))
    assert spark.read.parquet(str(tmp_path / "theirs")).count() == 5


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(execution.collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(UnusableDataError):
        execution.collect_bounded(spark.range(4), 3, "rows")
