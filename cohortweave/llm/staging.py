"""Materialize intermediate tables in shared storage and join against them with salting to handle key skew."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from cohortweave import filesystem
from cohortweave.execution import new_scratch_path, stage, materialize_at

MAX_BROADCAST_KEYS = 16_384
MAX_COMMON_KEYS = 65_536
MAX_SIEVE_WORDS = 2**20
ROWS_PER_SALT = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class _ShuffleCleanup:
    """Temporarily enables shuffle file cleanup. The setting is session-wide, so the last active write restores it.

    Any other query started in the meantime also loses its shuffle files when it ends, and recomputes them if rerun.
    """

    def __init__(self) -> None:
        self._lock = threading.Lock()
        self._n_writes = Counter()
        self._before = {}

    def __reduce__(self) -> tuple:
        # Operators are pickled by value with everything their methods reference, but locks and sessions are unpicklable.
        return type(self), ()

    @contextmanager
    def __call__(self, spark: SparkSession) -> Iterator[None]:
        with self._lock:
            self._before.setdefault(spark, spark.conf.get(_SHUFFLE_CLEANUP_CONF))
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            self._n_writes[spark] += 1
        try:
            yield
        finally:
            with self._lock:
                self._n_writes -= Counter([spark])
                if spark not in self._n_writes:
                    spark.conf.set(_SHUFFLE_CLEANUP_CONF, self._before.pop(spark))


_shuffle_cleanup = _ShuffleCleanup()


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Stage ``rows`` and delete the upstream shuffle files, so a job only needs enough disk for its largest step."""
    with _shuffle_cleanup(rows.sparkSession):
        return stage(rows, label)


def materialize_steps(
    rows: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]
) -> DataFrame:
    """Apply and materialize each labelled step, then delete the previous result so that at most two exist at once."""
    spark, previous_path = rows.sparkSession, None
    owned_paths = filesystem.OwnedPaths(spark)
    for label, step in steps:
        result = step(rows)
        with _shuffle_cleanup(spark), owned_paths.making(
            new_scratch_path(spark, label)
        ) as path:
            rows = materialize_at(spark, result, path)
        owned_paths.discard(previous_path)
        previous_path = path
    return rows


def materialize_with_metrics(rows: DataFrame, label: str, *figures: Column) -> tuple:
    """Like :func:`materialize`, but also return the value of each aggregate in ``figures``, observed during the write."""
    observation = Observation()
    metrics = [metric.alias(str(i)) for i, metric in enumerate(figures)]
    return materialize(rows.observe(observation, *metrics), label), *(
        observation.get[str(i)] for i in range(len(metrics))
    )


@dataclass(frozen=True)
class SaltedLookup:
    """A materialized lookup table with one bounded-size row per ``key``.

    Its ``n_rows`` column holds the number of probe-side rows for each key, which determines the key's salt count.
    """

    rows: DataFrame
    key: str
    n_keys: int
    n_rows: int

    @classmethod
    def store(cls, rows: DataFrame, key: str, label: str) -> SaltedLookup:
        """Materialize ``rows`` as a lookup table so that it is computed only once."""
        materialized, n_keys, n_rows = materialize_with_metrics(
            rows, label, count("*"), F.sum("n_rows")
        )
        return cls(materialized, key, n_keys, n_rows or 0)

    def _n_salts(self) -> Column:
        max_salts = 4 * get_shuffle_partitions(self.rows.sparkSession)
        return least(floor(col("n_rows") / ROWS_PER_SALT) + 1, lit(max_salts)).cast(
            "int"
        )

    def with_salt_counts(self, rows: DataFrame) -> DataFrame:
        """Add ``_n_salts``, the number of salt buckets for each row's key. It is 1 except for hot keys.

        A hot key accounts for at least ``1 / MAX_COMMON_KEYS`` of all rows, so there are at most ``MAX_COMMON_KEYS``
        of them and they can be broadcast.
        """
        is_hot = col("n_rows") >= max(ROWS_PER_SALT, self.n_rows / MAX_COMMON_KEYS)
        hot_keys = self.rows.where(is_hot).select(
            self.key, self._n_salts().alias("_n_salts")
        )
        joined = rows.join(broadcast(hot_keys), self.key, "left")
        return joined.withColumn("_n_salts", coalesce("_n_salts", lit(1)))

    def attach_to(
        self, probe_df: DataFrame, salt_cols: list[str], how: str = "left"
    ) -> DataFrame:
        """Join the lookup table's value columns to ``probe_df``.

        Tables of up to ``MAX_BROADCAST_KEYS`` rows are broadcast. Larger tables use a shuffle join in which probe rows
        with hot keys are salted by a hash of ``salt_cols`` and the lookup row is replicated for each salt.
        """
        if self.n_keys <= MAX_BROADCAST_KEYS:
            return probe_df.join(broadcast(self.rows.drop("n_rows")), self.key, how)
        replicated = _explode_salts(
            self.rows.withColumn("_n_salts", self._n_salts()).drop("n_rows")
        )
        return (
            _add_salt(self.with_salt_counts(probe_df), salt_cols)
            .join(replicated, [self.key, "_salt"], how)
            .drop("_salt")
        )


def _add_salt(rows: DataFrame, salt_cols: list[str]) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(*salt_cols), "_n_salts").cast("int")
    ).drop("_n_salts")


def _explode_salts(rows: DataFrame) -> DataFrame:
    return rows.withColumn(
        "_salt", explode(sequence(lit(0), col("_n_salts") - 1))
    ).drop("_n_salts")


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys_df``, without shuffling ``rows``. A later join must drop false positives.

    Each key sets one hashed bit in a broadcast Bloom filter of at most ``MAX_SIEVE_WORDS`` 64-bit words. The false
    positive rate rises as the filter fills.
    """
    position = pmod(xxhash64(key), lit(64 * MAX_SIEVE_WORDS))
    word = shiftright(position, 6)
    bit = call_function("shiftleft", lit(1).cast("long"), (position % 64).cast("int"))
    bloom_filter = keys_df.groupBy(word.alias("_word")).agg(bit_or(bit).alias("_bits"))
    might_contain = (word == col("_word")) & (col("_bits").bitwiseAND(bit) != 0)
    return rows.join(broadcast(bloom_filter), might_contain, "left_semi")


def salted_join(
    probe_df: DataFrame, build_df: DataFrame, key: str, salt_cols: list[str]
) -> DataFrame:
    """Inner join two tables of any size. ``build_df`` may contain zero or more rows per key.

    ``probe_df`` is read twice: once to count its keys, and again for the join, where rows with hot keys are salted by
    a hash of ``salt_cols``.
    """
    probe_df, build_df = (
        df.withColumn("_key_hash", xxhash64(key)) for df in (probe_df, build_df)
    )
    key_counts = probe_df.groupBy("_key_hash").agg(count("*").alias("n_rows"))
    frequent_keys = SaltedLookup.store(
        key_counts.where(col("n_rows") >= ROWS_PER_SALT), "_key_hash", "frequent-keys"
    )
    salted = _add_salt(frequent_keys.with_salt_counts(probe_df), salt_cols).drop(
        "_key_hash"
    )
    replicated = _explode_salts(frequent_keys.with_salt_counts(build_df)).drop(
        "_key_hash"
    )
    return salted.join(replicated, [key, "_salt"]).drop("_salt")
