"""Reduce the shuffle size of long-format tables by packing rows with the same keys into one row of arrays."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, col, collect_list, flatten, inline_outer
from pyspark.sql.types import ArrayType, StructField, StructType

from cohortweave.functions.matrices import to_list_array
from cohortweave.functions.segments import key_change_mask, concat_ranges
from cohortweave.operators.reshape import aggregate_to_wide

_BUFFER_ROWS = 2**17


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _BUFFER_ROWS:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_table(
    table: pa.Table, keys: Sequence[str], value_cols: Sequence[str]
) -> pa.Table:
    """Group by ``keys`` into arrays. Only the first row of each run of equal keys is hashed and sorted."""
    table, is_run_start = table.combine_chunks(), np.arange(len(table)) == 0
    for key in table.select(keys).columns:
        is_run_start[1:] |= pc.not_equal(key[1:], key[:-1]).fill_null(True).to_numpy()
    run_starts = np.flatnonzero(is_run_start)
    run_keys = table.select(keys).take(run_starts)
    codes = [
        key.combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        for key in run_keys.columns
    ]
    order = np.lexsort(
        [code.astype(np.min_scalar_type(code.max())) for code in reversed(codes)]
    )
    group_starts = np.flatnonzero(key_change_mask(*(code[order] for code in codes)))
    run_lengths = np.diff(run_starts, append=len(table))
    row_indexes = concat_ranges(run_starts[order], run_lengths[order])
    group_sizes = np.add.reduceat(run_lengths[order], group_starts)
    arrays = [
        to_list_array(table[name].take(row_indexes).combine_chunks(), group_sizes)
        for name in value_cols
    ]
    return pa.table(
        [*run_keys.take(order[group_starts]).columns, *arrays], [*keys, *value_cols]
    )


def pack_batches(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], value_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Pack the Arrow batches of one partition. This is the ``mapInArrow`` function used by :func:`pack`."""
    for table in _buffer_batches(batches):
        yield from _pack_table(table, keys, value_cols).to_batches()


def pack(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge nearby rows with equal ``keys`` into one row, collecting the other columns into arrays without a shuffle.

    Like a partial aggregation, this may emit multiple rows per key. It works best on input that is clustered by key.
    """
    value_cols = [name for name in df.columns if name not in keys]
    fields = [StructField(name, df.schema[name].dataType) for name in keys]
    fields += [
        StructField(name, ArrayType(df.schema[name].dataType)) for name in value_cols
    ]
    return df.mapInArrow(
        lambda batches: pack_batches(batches, keys, value_cols), StructType(fields)
    )


def unpack(packed: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Reverse :func:`pack` by exploding the ``value_cols`` arrays into one row per element, preserving column order."""
    key_cols = [name for name in packed.columns if name not in value_cols]
    return packed.select(*key_cols, inline_outer(arrays_zip(*value_cols))).select(
        *packed.columns
    )


def join_packed(
    long_df: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    gather_by: str | None = None,
) -> DataFrame:
    """Inner join ``long_df`` with ``other``, packing ``long_df`` first to reduce the shuffle size.

    The output is clustered by ``gather_by`` if given, though large groups may be split across partitions.
    """
    joined = pack(long_df, keys).join(other, list(keys))
    if gather_by:
        joined = joined.hint("rebalance", gather_by).sortWithinPartitions(gather_by)
    return unpack(joined, [name for name in long_df.columns if name not in keys])


def to_wide_packed(
    long_df: DataFrame, keys: Sequence[str], index: str, value: str, width: int
) -> DataFrame:
    """Return the same result as :func:`~cohortweave.operators.reshape.to_wide`, packing the rows first.

    With many keys, ``collect_list`` makes Spark sort all rows of a task, which spills to disk on large inputs.
    """
    packed = pack(
        long_df.select(*keys, col(index).alias("index"), col(value).alias("value")),
        keys,
    )
    entries = F.filter(
        arrays_zip("index", "value"), lambda entry: entry["index"].isNotNull()
    )
    return aggregate_to_wide(packed, keys, flatten(collect_list(entries)), width)
