"""Covariances and correlations between all features, using pairwise-complete observations.

Rows are never exploded into feature pairs. Each task uses matrix products to reduce its partition to a few
feature-by-feature matrices, which Spark then merges, so the shuffle size does not grow with the row count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    signum,
    sqrt,
    when,
)

from cohortweave.functions.matrices import to_matrix
from cohortweave.operators.features import FeatureTable

_PARTIAL_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"
# A centred sum of squares below this fraction of the raw sum has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


class _Moments(NamedTuple):
    """Pairwise count, mean of ``a`` and centred sums. Entry ``[a, b]`` covers the rows that have both features."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def _compute_moments(values: np.ndarray) -> _Moments:
    present = ~np.isnan(values)
    weights = present.astype(float)
    shift = np.nan_to_num(values[present.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(present, values - shift, 0.0)
    n = weights.T @ weights
    sums = shifted.T @ weights
    raw_squares = (shifted**2).T @ weights
    offset = sums / np.maximum(n, 1)
    moments = _Moments(
        n,
        shift[:, None] + offset,
        raw_squares - sums * offset,
        shifted.T @ shifted - sums * offset.T,
    )
    # If a feature is (nearly) constant on a pair's complete rows, re-centre it on those rows to avoid cancellation.
    for a, b in np.argwhere(moments.squares < _CANCELLATION_THRESHOLD * raw_squares):
        complete_rows = values[:, [a, b]][present[:, a] & present[:, b]]
        pair_mean = complete_rows[0] + (complete_rows - complete_rows[0]).mean(axis=0)
        x, y = (complete_rows - pair_mean).T
        moments.mean[a, b], moments.squares[a, b] = pair_mean[0], x @ x
        moments.products[a, b] = moments.products[b, a] = x @ y
    return moments


def _merge_moments(first: _Moments, second: _Moments) -> _Moments:
    """Merge the moments of two sets of rows (Chan, Golub and LeVeque 1983)."""
    n = first.n + second.n
    weight = second.n / np.maximum(n, 1)
    delta = second.mean - first.mean
    return _Moments(
        n,
        np.where(first.n > 0, first.mean + delta * weight, second.mean),
        first.squares + second.squares + first.n * weight * delta**2,
        first.products + second.products + first.n * weight * delta * delta.T,
    )


def _compute_partition_moments(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _compute_moments(to_matrix(batch["features"]))
        for batch in batches
        if batch.num_rows
    )
    if (first := next(batch_moments, None)) is None:
        return
    n, mean, squares, products = reduce(_merge_moments, batch_moments, first)
    a, b = np.nonzero(np.triu(n))
    yield pa.record_batch(
        {
            "a": a.astype(np.int32),
            "b": b.astype(np.int32),
            "n": n[a, b].astype(np.int64),
            "mean_a": mean[a, b],
            "mean_b": mean[b, a],
            "aa": squares[a, b],
            "bb": squares[b, a],
            "ab": products[a, b],
        }
    )


def compute_pairwise_moments(table: FeatureTable) -> DataFrame:
    """Compute ``n``, ``mean_a`` and the centred sums ``aa``, ``bb`` and ``ab`` for feature indexes ``a <= b``.

    Each pair uses the rows that have both features; pairs with no such rows are omitted. A feature that is constant
    on those rows has a sum of squares of exactly 0.
    """
    partials = table.rows.select("features").mapInArrow(
        _compute_partition_moments, _PARTIAL_SCHEMA
    )
    n = col("n")
    window = Window.partitionBy("a", "b")
    partials = partials.withColumns(
        {
            f"step_{x}": col(f"mean_{x}") - max_by(f"mean_{x}", n).over(window)
            for x in "ab"
        }
    )

    def centred_sum(x: str, y: str):
        delta_x = col(f"step_{x}")
        delta_y = col(f"step_{y}")
        between_partitions = F.sum(n * delta_x * delta_y) - F.sum(n * delta_x) * F.sum(
            n * delta_y
        ) / F.sum(n)
        return (F.sum(x + y) + between_partitions).alias(x + y)

    mean = (F.sum(n * col("mean_a")) / F.sum(n)).alias("mean_a")
    return partials.groupBy("a", "b").agg(
        F.sum(n).alias("n"),
        mean,
        centred_sum("a", "a"),
        centred_sum("b", "b"),
        centred_sum("a", "b"),
    )


def compute_correlations(table: FeatureTable) -> DataFrame:
    """Compute the Pearson correlation of each feature pair (names in ascending order); null if either is constant."""
    last_index = len(table.catalogue) - 1
    pairs = table.spark.range(0, last_index, numPartitions=1).select(
        col("id").cast("int").alias("a")
    )
    pairs = pairs.withColumn("b", explode(sequence(col("a") + 1, lit(last_index))))
    names = table.catalogue.name_at("a"), table.catalogue.name_at("b")
    r = when((col("aa") > 0) & (col("bb") > 0), col("ab") / (sqrt("aa") * sqrt("bb")))
    return pairs.join(compute_pairwise_moments(table), ["a", "b"], "left").select(
        least(*names).alias("feature_a"),
        greatest(*names).alias("feature_b"),
        coalesce("n", lit(0)).alias("n_pairs"),
        when(F.abs(r) > 1, signum(r)).otherwise(r).alias("correlation"),
    )
