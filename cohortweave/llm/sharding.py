"""Assign rows to shards using a permutation-based lookup table (Maglev hashing, Eisenbud et al. 2016).

Slots are allocated almost exactly by weight, and adding or removing a shard moves few rows between the other shards.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from cohortweave import filesystem
from cohortweave.errors import ForeignOutputError
from cohortweave.llm.columns import named, unique_column_name
from cohortweave.sources.tables import write_table

# The lookup table is broadcast. This limit caps it at 8 MB of values, regardless of row count.
MAX_SLOTS = 2**20
LAYOUT_FILE = "_layout.json"


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % divisor for divisor in range(2, math.isqrt(number) + 1)
    )


@dataclass(frozen=True)
class ShardLayout:
    """Shard IDs with their ``weights``, and the number of lookup table slots, which must be prime.

    Keep ``n_slots`` fixed when adding or removing shards, and set it to at least 100 times the shard count.
    """

    weights: Mapping[int, float]
    n_slots: int = 65_537

    def __post_init__(self) -> None:
        if not self.weights or not all(
            0 < weight < math.inf for weight in self.weights.values()
        ):
            raise ValueError("a layout needs at least one shard, and positive weights")
        if not len(self.weights) <= self.n_slots <= MAX_SLOTS or not _is_prime(
            self.n_slots
        ):
            raise ValueError(
                f"n_slots must be a prime from the number of shards up to {MAX_SLOTS}"
            )

    @classmethod
    def even(cls, n_shards: int, n_slots: int = 65_537) -> ShardLayout:
        """Create a layout of equally weighted shards numbered 0 to ``n_shards - 1``."""
        return cls(dict.fromkeys(range(n_shards), 1.0), n_slots)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> ShardLayout:
        """Load the layout that :func:`write_shards` saved in ``folder``."""
        metadata = filesystem.read_json(spark, f"{folder}/{LAYOUT_FILE}")
        return cls(
            {int(shard): weight for shard, weight in metadata["weights"].items()},
            metadata["n_slots"],
        )

    def preferences(self, shard: int) -> Iterator[int]:
        """Yield all slots in the shard's preference order. Any stride visits every slot because ``n_slots`` is prime."""
        digest = hashlib.sha256(f"shard {shard}".encode()).digest()
        offset = int.from_bytes(digest[:8], "big") % self.n_slots
        stride = int.from_bytes(digest[8:16], "big") % (self.n_slots - 1) + 1
        return ((offset + rank * stride) % self.n_slots for rank in range(self.n_slots))

    def owners(self) -> list[int]:
        """Return the shard for each slot. Shards claim their most preferred free slot in weighted round-robin order."""
        preferences = {shard: self.preferences(shard) for shard in self.weights}
        heap = [(0.0, shard, 0) for shard in sorted(self.weights)]
        owners: list[int | None] = [None] * self.n_slots
        for _ in range(self.n_slots):
            _, shard, n_claimed = heap[0]
            owners[
                next(slot for slot in preferences[shard] if owners[slot] is None)
            ] = shard
            heapq.heapreplace(
                heap, ((n_claimed + 1) / self.weights[shard], shard, n_claimed + 1)
            )
        return owners


def assign_shards(
    df: DataFrame, layout: ShardLayout, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns by hashing the key and broadcast joining the lookup table, without a shuffle.

    The key is hashed as a string, so its integer width does not matter. Rows with equal keys, including null, share a
    shard. Empty input returns an empty result, and existing ``slot`` and ``shard`` columns are overwritten.
    """
    slot_col = unique_column_name(df, "_slot")
    shard_col = unique_column_name(df, "_shard")
    lookup = pa.table(
        {
            slot_col: pa.array(range(layout.n_slots), pa.int32()),
            shard_col: pa.array(layout.owners(), pa.int32()),
        }
    )
    slot = pmod(xxhash64(named(key_col).cast("string")), lit(layout.n_slots)).cast(
        "int"
    )
    assigned = df.withColumn(slot_col, slot).join(
        broadcast(df.sparkSession.createDataFrame(lookup)), slot_col
    )
    return assigned.withColumns({"slot": col(slot_col), "shard": col(shard_col)}).drop(
        slot_col, shard_col
    )


def plan_moves(
    df: DataFrame,
    old_layout: ShardLayout,
    new_layout: ShardLayout,
    key_col: str = "doc_id",
) -> DataFrame:
    """Count the rows (``n_rows``) that a layout change would move from each ``source`` shard to each ``target``."""
    keys = df.select(named(key_col).alias("key"))
    sources = assign_shards(keys, old_layout, "key").withColumnRenamed(
        "shard", "source"
    )
    assignments = assign_shards(sources, new_layout, "key").withColumnRenamed(
        "shard", "target"
    )
    return (
        assignments.where(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("n_rows"))
    )


def write_shards(
    df: DataFrame, folder: str, layout: ShardLayout, key_col: str = "doc_id"
) -> DataFrame:
    """Write ``df`` as Parquet partitioned by shard, save the layout alongside it, and return the written rows.

    Large shards are written by multiple tasks, so a hot key does not overload a single task. ``folder`` must not
    already contain files.
    """
    if filesystem.has_files(df.sparkSession, folder):
        raise ForeignOutputError(f"{folder} already holds files")
    assigned = assign_shards(df, layout, key_col).hint("rebalance", "shard")
    table = write_table(assigned, folder, partition_by="shard")
    metadata = {
        "key": key_col,
        "n_slots": layout.n_slots,
        "weights": dict(layout.weights),
        **table.figures,
    }
    filesystem.write_json(df.sparkSession, f"{folder}/{LAYOUT_FILE}", metadata)
    return table.read()
