"""Order-dependent operators that avoid shuffling a whole table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from cohortweave.execution import stage
from cohortweave.functions.arrays import constant_array, quoted_name

# ``monotonically_increasing_id`` stores the row number in this many low bits and the partition ID in the upper bits.
_ROW_BITS = 33


class NumberedRows(NamedTuple):
    """A DataFrame with consecutive row numbers, and its row count."""

    rows: DataFrame
    n_rows: int


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate to the last row per key by ``order_by``. Partial aggregation reduces hot keys before the shuffle."""
    value_cols = [quoted_name(name) for name in df.columns if name not in keys]
    deduplicated = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("last")
    )
    return deduplicated.select(*keys, "last.*")


def rank_top_k(df: DataFrame, order_by: Sequence[Column | str], k: int) -> DataFrame:
    """Return the top ``k`` rows by ``order_by`` with a 1-based ``rank_no``. The window only sees those ``k`` rows."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def exclusive_running_sum(
    value: Column | str, partition_by: Sequence[str], order_by: Column | str
) -> Column:
    """Sum ``value`` over the preceding rows of a window partition. Partitions must be of bounded size."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def is_in_first_n(df: DataFrame, key: str, n: int) -> Column:
    """Return a predicate matching the first ``n`` rows of ``df``, ordered by the unique column ``key``."""
    last_key = df.select(key).orderBy(key).limit(n).agg(F.max(key)).scalar()
    return coalesce(col(key) <= last_key, lit(False))


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> NumberedRows:
    """Add consecutive 0-based row numbers as ``output_col``, ordered by ``order_by``.

    Rows are range-partitioned and numbered within each partition; only the partition sizes are collected.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    with_ids = stage(
        sorted_df.withColumn(output_col, monotonically_increasing_id()), "ordered"
    )
    partition_id = shiftright(output_col, _ROW_BITS).cast("int")
    local_index = col(output_col) % (1 << _ROW_BITS)
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)), initial=0
        )
    )
    row_number = get(constant_array(offsets, "bigint"), partition_id) + local_index
    return NumberedRows(with_ids.withColumn(output_col, row_number), offsets[-1])
