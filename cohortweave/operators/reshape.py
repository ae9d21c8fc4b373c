"""Reshape between long format (for aggregation) and wide format with one array per row (for models and exports)."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from cohortweave.functions.arrays import null_double_array


def to_wide(
    long_df: DataFrame, keys: Sequence[str], index: str, value: str, width: Column | int
) -> DataFrame:
    """Pivot to one row per key with a ``features`` array of length ``width``, each value at its 0-based ``index``.

    Indexes must be unique per key. Missing positions are null; rows with a null index add their key but no value.
    Unlike ``pivot``, this has no per-column overhead, so the width can be in the thousands or vary by row.
    """
    entry = when(
        col(index).isNotNull(),
        struct(col(index).alias("index"), col(value).alias("value")),
    )
    return aggregate_to_wide(long_df, keys, collect_list(entry), width)


def aggregate_to_wide(
    df: DataFrame, keys: Sequence[str], entries: Column, width: Column | int
) -> DataFrame:
    """Pivot like :func:`to_wide`, given an aggregate ``entries`` that collects ``(index, value)`` structs per key."""
    grouped = df.groupBy(*keys).agg(sort_array(entries).alias("entries"))

    def prefix_length(n_entries: Column) -> Column:
        return coalesce(get("entries", n_entries - 1)["index"] + 1, lit(0))

    padded_entries = transform(
        "entries",
        lambda item, i: concat(
            null_double_array(item["index"] - prefix_length(i)), array(item["value"])
        ),
    )
    padded = concat(
        flatten(padded_entries),
        null_double_array(width - prefix_length(size("entries"))),
    )
    features = when(size("entries") == width, col("entries.value")).otherwise(padded)
    return grouped.select(*keys, features.alias("features"))


def to_long(df: DataFrame, keys: Sequence[Column | str] = ()) -> DataFrame:
    """Explode ``features`` into one row per element, with its 0-based ``index`` and its ``value``."""
    # For an inner explode Spark adds a check that the array is not empty, which would evaluate the array twice.
    return df.select(*keys, posexplode_outer("features").alias("index", "value")).where(
        col("index").isNotNull()
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
