"""Exactly-once streaming ingestion of series-matrix files into a table of expression cells."""

from __future__ import annotations

from bisect import bisect_left

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from cohortweave import filesystem
from cohortweave.execution import staged_briefly
from cohortweave.sources.ledger import CommitLog
from cohortweave.sources.lines import FileSet, order_lines
from cohortweave.sources.series import SeriesFiles, expression_cells, matrix_markers
from cohortweave.sources.tables import create_local_df
from cohortweave.streaming import feeds

CELLS_SCHEMA = "file_name string, dataset string, sample_id string, probe_id string, intensity double"


def _batch_partition_name(batch_id: int) -> str:
    return f"batch_no={batch_id}"


def _count_committed_batches(commit_log: CommitLog) -> int:
    """Count committed batches. They commit in order from 0, so a binary search avoids listing the commit log."""
    upper_bound = 1
    while _batch_partition_name(upper_bound - 1) in commit_log:
        upper_bound *= 2
    return bisect_left(
        range(upper_bound),
        True,
        upper_bound // 2,
        key=lambda batch_id: _batch_partition_name(batch_id) not in commit_log,
    )


def start_series_ingest(
    input_files: FileSet, out_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append the cells of each new file in ``input_files`` to the output table. Files must arrive atomically.

    Each micro-batch writes its own partition, which is overwritten on retry and visible to readers only after commit.
    """
    commit_log = CommitLog(input_files.spark, f"{out_dir}/table")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partition_name = _batch_partition_name(batch_id)
        if partition_name in commit_log:
            return
        folder = filesystem.claim_output_dir(
            input_files.spark, f"{commit_log.folder}/{partition_name}"
        )
        with (
            staged_briefly(order_lines(batch_df, input_files), "lines") as lines,
            staged_briefly(matrix_markers(lines), "markers") as markers,
        ):
            expression_cells(SeriesFiles(lines, markers)).write.parquet(
                folder, mode="overwrite"
            )
        commit_log.record(partition_name)

    reader = input_files.spark.readStream.option(
        "maxBytesPerTrigger", feeds.MAX_BYTES_PER_BATCH
    )
    stream_df = reader.text(
        input_files.folder, lineSep="\n", recursiveFileLookup=True
    ).select("value", "_metadata")
    return feeds.start(
        stream_df.writeStream.foreachBatch(process_batch), out_dir, trigger_interval
    )


def read_committed_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the cells of all committed batches. Partition pruning excludes any batch still in progress."""
    commit_log = CommitLog(spark, f"{out_dir}/table")
    if not (n_committed := _count_committed_batches(commit_log)):
        return create_local_df(spark, [], CELLS_SCHEMA)
    cells = spark.read.schema(f"{CELLS_SCHEMA}, batch_no bigint").parquet(
        commit_log.folder
    )
    return cells.where(col("batch_no") < n_committed).drop("batch_no")


def summarize_samples(cells: DataFrame) -> DataFrame:
    """Return total and missing cell counts and the mean and maximum intensity per cohort and sample."""
    return cells.groupBy("dataset", "sample_id").agg(
        count("*").alias("n_cells"),
        count_if(col("intensity").isNull()).alias("n_missing"),
        avg("intensity").alias("mean_intensity"),
        F.max("intensity").alias("max_intensity"),
    )
