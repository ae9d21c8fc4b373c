"""Helpers for reading a directory as a stream, starting a streaming query and backfilling historical data."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx, unix_seconds
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from cohortweave.functions.draws import DEFAULT_SEED, uniform_index

# Maximum micro-batch size when processing a backlog.
MAX_BYTES_PER_BATCH = 64 * 2**30
N_BACKFILL_BATCHES = 3


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType | str
) -> DataFrame:
    """Read the Parquet files that arrive in ``input_dir`` as a streaming DataFrame with the given schema."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", MAX_BYTES_PER_BATCH)
        .parquet(input_dir)
    )


def start(
    writer: DataStreamWriter, out_dir: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query from its checkpoint in ``out_dir``, using ``trigger_interval`` if set, else ``availableNow``."""
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()


def split_by_arrival_time(
    df: DataFrame, arrival_col: str, n: int = N_BACKFILL_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``n`` consecutive batches of about equal size by ``arrival_col``, which must be non-null."""
    arrival_secs = unix_seconds(col(arrival_col).cast("timestamp"))
    bounds = (
        df.agg(
            percentile_approx(arrival_secs, [i / n for i in range(1, n)], 100)
        ).first()[0]
        or []
    )
    return [
        df.where((arrival_secs > low) & (arrival_secs <= high))
        for low, high in pairwise([-(2**62), *bounds, 2**62])
    ]


def split_by_key(
    df: DataFrame, key: str, n: int = N_BACKFILL_BATCHES
) -> list[DataFrame]:
    """Split ``df`` into ``n`` batches, keeping rows with the same ``key`` in the same batch."""
    return [
        df.where(uniform_index(key, n, "delivery", DEFAULT_SEED) == i) for i in range(n)
    ]


def backfill(
    batches: Iterable[DataFrame],
    input_dir: str,
    start_stream: Callable[[], StreamingQuery],
) -> None:
    """Append each batch to ``input_dir`` in turn, then restart the stream and wait for it to catch up."""
    for batch_df in batches:
        batch_df.write.parquet(input_dir, mode="append")
        start_stream().awaitTermination()
