"""Random splits, folds and samples with exact row counts, which ``sample`` and ``sampleBy`` only approximate.

Results are deterministic given the seed and the row keys, regardless of row order or partitioning.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    get,
    map_from_arrays,
    row_number,
    try_element_at,
    when,
)

from cohortweave.execution import collect_bounded
from cohortweave.functions.arrays import constant_array, map_lookup
from cohortweave.functions.draws import DEFAULT_SEED, uniform, uniform_index
from cohortweave.operators.features import LABEL

TEST_FRACTION = 0.2
N_FOLDS = 5
MAX_CLASSES = 100


class ShuffledRows(NamedTuple):
    """Rows with a random, zero-based ``class_rank`` within their class, and the row count of each class."""

    rows: DataFrame
    class_sizes: dict[int, int]
    label: str

    def per_class(self, values_by_class: Mapping[int, int]) -> Column:
        """Look up each row's class label in ``values_by_class``."""
        return map_lookup(values_by_class, self.label)

    def overall_rank(self) -> Column:
        """Return a contiguous, zero-based rank over all rows, ordered by class and then by ``class_rank``."""
        offsets = dict(
            zip(self.class_sizes, accumulate(self.class_sizes.values(), initial=0))
        )
        return self.per_class(offsets) + col("class_rank")


def class_sizes(df: DataFrame, label_col: str = LABEL) -> dict[int, int]:
    """Return the row count for each label, sorted by label."""
    return dict(
        sorted(collect_bounded(df.groupBy(label_col).count(), MAX_CLASSES, "classes"))
    )


def shuffle_within_classes(
    df: DataFrame, key_col: str, label_col: str, salt: str, seed: int = DEFAULT_SEED
) -> ShuffledRows:
    """Rank the rows of each class in random order. ``label_col`` must hold integers and ``key_col`` must be unique.

    A window partitioned by class alone would send half the table to one task. To avoid that skew, each class is
    range-bucketed by its random values. Buckets are ranked in parallel and offset by the sizes of preceding buckets.
    """
    n_buckets = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucketed_df = df.withColumn(
        "slice_no", uniform_index(key_col, n_buckets, salt, seed).cast("int")
    )
    counts = collect_bounded(
        bucketed_df.groupBy(label_col, "slice_no").count(),
        MAX_CLASSES * n_buckets,
        "class slices",
    )
    sizes, offsets = Counter(), {}
    for label, bucket, n_rows in sorted(counts):
        offsets.setdefault(label, [0] * n_buckets)[bucket] = sizes[label]
        sizes[label] += n_rows

    offset_map = map_from_arrays(
        constant_array(offsets, "bigint"),
        constant_array(offsets.values(), "array<bigint>"),
    )
    offset = get(try_element_at(offset_map, col(label_col).cast("bigint")), "slice_no")
    bucket_rank = row_number().over(
        Window.partitionBy(label_col, "slice_no").orderBy(
            uniform(key_col, salt, seed), key_col
        )
    )
    return ShuffledRows(
        bucketed_df.withColumn("class_rank", offset + bucket_rank - 1).drop("slice_no"),
        dict(sizes),
        label_col,
    )


def compute_holdout_quotas(
    sizes: Mapping[int, int], fraction: float | Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Allocate ``ceil(fraction * total rows)`` rows across classes by largest remainder. Ties go to the lower label."""
    n_rows = sum(sizes.values())
    n_holdout = math.ceil(Fraction(str(fraction)) * n_rows)
    quotas = {label: n_holdout * size // n_rows for label, size in sizes.items()}
    labels_by_remainder = sorted(
        sizes, key=lambda label: (-(n_holdout * sizes[label] % n_rows), label)
    )
    for label in labels_by_remainder[: n_holdout - sum(quotas.values())]:
        quotas[label] += 1
    return quotas


def split_stratified(
    df: DataFrame,
    key_col: str,
    label_col: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``subset`` (``test`` or ``train``) and ``class_test_rows``, the holdout quota of the row's class."""
    shuffled = shuffle_within_classes(df, key_col, label_col, "split", seed)
    quota = shuffled.per_class(compute_holdout_quotas(shuffled.class_sizes, test_share))
    subset = when(col("class_rank") < quota, "test").otherwise("train")
    return shuffled.rows.withColumns({"class_test_rows": quota, "subset": subset}).drop(
        "class_rank"
    )


def sample_stratified(
    df: DataFrame,
    key_col: str,
    size: int,
    label_col: str = LABEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``size`` rows from a larger DataFrame, preserving class proportions."""
    shuffled = shuffle_within_classes(df, key_col, label_col, "sample", seed)
    quotas = compute_holdout_quotas(
        shuffled.class_sizes, Fraction(size, sum(shuffled.class_sizes.values()))
    )
    return shuffled.rows.where(col("class_rank") < shuffled.per_class(quotas)).drop(
        "class_rank"
    )


def assign_folds(
    df: DataFrame,
    key_col: str,
    label_col: str = LABEL,
    n_folds: int = N_FOLDS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a zero-based ``fold_no``. Fold sizes differ by at most one, both within each class and overall."""
    shuffled = shuffle_within_classes(df, key_col, label_col, "folds", seed)
    return shuffled.rows.withColumn(
        "fold_no", (shuffled.overall_rank() % n_folds).cast("int")
    ).drop("class_rank")


def sample_with_replacement(
    df: DataFrame,
    n_draws: int,
    key_col: str,
    label_col: str = LABEL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample exactly ``n_draws`` rows uniformly with replacement across all classes, with a zero-based ``draw_no``."""
    shuffled = shuffle_within_classes(df, key_col, label_col, "pool", seed)
    pool_df = shuffled.rows.withColumn("pool_rank", shuffled.overall_rank())
    sampled_rank = uniform_index(
        "draw_no", sum(shuffled.class_sizes.values()), "draw", seed
    )
    draws_df = (
        df.sparkSession.range(n_draws)
        .toDF("draw_no")
        .withColumn("pool_rank", sampled_rank)
    )
    return draws_df.join(pool_df, "pool_rank").drop("pool_rank", "class_rank")


def sample_without_replacement(
    df: DataFrame,
    n_rows: int,
    size: int,
    key_col: str,
    salt: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample ``size`` of the ``n_rows`` rows in ``df`` (or all, if fewer) without replacement, in random order."""
    random_value = uniform(key_col, salt, seed)
    # Only rows with a small random value can be selected, so pre-filter to avoid each task returning a full sample.
    return (
        df.where(random_value < (2 * size + 100) / max(n_rows, 1))
        .orderBy(random_value, key_col)
        .limit(size)
    )
