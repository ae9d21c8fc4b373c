"""Execution helpers: shared scratch space, staged results, bounded collects and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from cohortweave import filesystem
from cohortweave.errors import UnusableDataError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_BYTES_PER_SPLIT = 32 * 2**20
_BYTE_UNITS = ("B", "KiB", "MiB", "GiB", "TiB", "PiB", "EiB")

_scratch_roots: dict[str, str] = {}


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="cohortweave-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory. Data written there is deleted when the application exits."""
    shared_dir = get_shared_dir(spark)
    if shared_dir not in _scratch_roots:
        _scratch_roots[shared_dir] = filesystem.create_temp_dir(
            spark, shared_dir, "cohortweave"
        )
    return f"{_scratch_roots[shared_dir]}/{label}-{uuid.uuid4().hex[:12]}"


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory and read them back.

    The staged table survives executor loss, supports column pruning, and has a known size, so Spark broadcasts it
    in later joins exactly when it is small.
    """
    return materialize_at(
        rows.sparkSession, rows, new_scratch_path(rows.sparkSession, label)
    )


def materialize_at(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new ``path`` and read them back in the session ``spark``."""
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def staged_briefly(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the staged data on exit so that long-running streams do not accumulate it."""
    spark = rows.sparkSession
    with filesystem.temporary_folder(
        spark, get_shared_dir(spark), f"cohortweave-{label}"
    ) as temp_dir:
        rows.write.parquet(f"{temp_dir}/rows")
        yield spark.read.schema(rows.schema).parquet(f"{temp_dir}/rows")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` in the shared directory, preserving partitioning and row order."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def estimate_size_bytes(rows: DataFrame) -> float:
    """Return the optimiser's size estimate for ``rows`` without running a job. Scans are estimated from file sizes."""
    plan = rows.sparkSession.sql(
        "EXPLAIN COST SELECT * FROM {rows}", rows=rows
    ).collect()[0][0]
    size, unit = re.search(r"Statistics\(sizeInBytes=(\S+) (\w+)", plan).groups()
    return float(size) * 1024 ** _BYTE_UNITS.index(unit)


def repartition_if_small(
    df: DataFrame, bytes_per_core: int = _BYTES_PER_SPLIT, by: Sequence[str] = ()
) -> DataFrame:
    """Repartition a scan that is too small to use all cores, ahead of expensive per-row work.

    Larger inputs are returned unchanged, so this never shuffles more than ``bytes_per_core`` per core. Passing the
    keys of a downstream aggregation as ``by`` avoids a second shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(n_cores, *by)
        if estimate_size_bytes(df) < n_cores * bytes_per_core
        else df
    )


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a table that is expected to be small. Raise instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise UnusableDataError(f"expected at most {limit} {description}")
    return collected


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently, so that small jobs can use idle task slots.

    A table shared by several actions must be stored or staged first. For in-memory rows, Spark evaluates array
    lambdas during planning, and concurrent threads race on the shared lambda variables and corrupt the results.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
