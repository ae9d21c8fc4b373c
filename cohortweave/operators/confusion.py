"""Multiclass precision, recall, F1 and accuracy, with confidence intervals from a Poisson bootstrap.

Patients in a study share a laboratory and a population, so the bootstrap resamples whole *clusters*. Each replicate
gives each cluster a Poisson-distributed weight (Hanley and MacGibbon 2006), drawn independently of the other clusters.
The predictions are scanned once: only the per-cluster confusion counts are replicated, and they are partially
aggregated before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    create_map,
    explode,
    lit,
    map_from_arrays,
    percentile,
    sequence,
    stddev_samp,
    try_divide,
    when,
    xxhash64,
)

from cohortweave.execution import stage
from cohortweave.functions.draws import DEFAULT_SEED, uniform
from cohortweave.operators.features import LABEL

# A Poisson(1) draw exceeds this with probability below 1e-13.
_MAX_POISSON_COUNT = 15
_DRAWS_PER_TASK = 2**25
_MAX_TASKS = 50_000
_CELL_KEY = ("actual", "predicted")


def compute_confusion_matrix(
    predictions: DataFrame, label: str = LABEL, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_rows`` per group, ``actual`` class and ``predicted`` class, ignoring rows where either is missing."""
    label_pairs = predictions.select(
        *by, col(label).alias("actual"), col("prediction").alias("predicted")
    )
    return (
        label_pairs.dropna(subset=list(_CELL_KEY))
        .groupBy(*by, *_CELL_KEY)
        .agg(F.count("*").alias("n_rows"))
    )


def compute_class_metrics(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ``value`` of each ``metric`` per ``class_label`` from :func:`compute_confusion_matrix` output.

    Each class gets ``precision``, ``recall`` and ``f1``. A group's overall ``accuracy`` is reported with a null
    ``class_label``. Undefined metrics are null.
    """
    label, n = col("class_label"), col("n_rows")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, n).otherwise(0))

    class_labels = explode(array_distinct(array(*_CELL_KEY, lit(None))))
    class_counts = (
        counts.withColumn("class_label", class_labels)
        .groupBy(*by, "class_label")
        .agg(
            count_where(col("actual") == col("predicted")).alias("hits"),
            *[
                count_where(label.isNull() | (col(name) == label)).alias(f"n_{name}")
                for name in _CELL_KEY
            ],
        )
    )
    hits, n_actual, n_predicted = map(col, ("hits", "n_actual", "n_predicted"))
    ratios = {
        "precision": (hits, n_predicted),
        "recall": (hits, n_actual),
        "f1": (2 * hits, n_actual + n_predicted),
    }
    per_class = map_from_arrays(
        lit(list(ratios)), array(*[try_divide(*ratio) for ratio in ratios.values()])
    )
    metrics = when(
        label.isNull(), create_map(lit("accuracy"), try_divide(hits, n_actual))
    ).otherwise(per_class)
    return class_counts.select(*by, label, explode(metrics).alias("metric", "value"))


@dataclass(frozen=True)
class Bootstrap:
    """Percentile bootstrap intervals at a ``confidence`` level. Results depend on the seed, not on partitioning."""

    n_replicates: int = 1000
    confidence: float = 0.95
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.n_replicates < 1 or not 0 < self.confidence < 1:
            raise ValueError(
                "a bootstrap needs a replicate, and a confidence between 0 and 1"
            )

    def weight(self, cluster: Column, replicate_no: Column) -> Column:
        """Return a cluster's Poisson weight in a replicate. Replicate 0 is the original data, with weight 1."""
        draw = uniform(xxhash64(cluster, replicate_no), "bootstrap", self.seed)
        cdf = enumerate(
            accumulate(
                math.exp(-1) / math.factorial(count)
                for count in range(_MAX_POISSON_COUNT)
            )
        )
        weight_expr = reduce(
            lambda acc, entry: acc.when(draw < entry[1], entry[0]),
            cdf,
            when(replicate_no == 0, 1),
        )
        return weight_expr.otherwise(_MAX_POISSON_COUNT)

    def replicates(
        self,
        predictions: DataFrame,
        cluster: str,
        label: str = LABEL,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Run :func:`compute_class_metrics` per ``replicate_no``. Groups share the draws, so they are comparable."""
        counts = stage(
            compute_confusion_matrix(predictions, label, [*by, cluster]), "confusion"
        )
        n_cores = counts.sparkSession.sparkContext.defaultParallelism
        n_tasks = min(
            max(
                math.ceil(counts.count() * self.n_replicates / _DRAWS_PER_TASK), n_cores
            ),
            _MAX_TASKS,
        )
        replicate_nos = explode(sequence(lit(0), lit(self.n_replicates)))
        exploded = counts.repartitionByRange(
            n_tasks, *by, *_CELL_KEY, cluster
        ).withColumn("replicate_no", replicate_nos)
        n_rows = F.sum(
            col("n_rows") * self.weight(col(cluster), col("replicate_no"))
        ).alias("n_rows")
        return compute_class_metrics(
            exploded.groupBy(*by, "replicate_no", *_CELL_KEY).agg(n_rows),
            [*by, "replicate_no"],
        )

    def intervals(
        self,
        predictions: DataFrame,
        cluster: str,
        label: str = LABEL,
        by: Sequence[str] = (),
    ) -> DataFrame:
        """Return each class metric's ``estimate``, ``std_error`` and confidence bounds ``low`` and ``high``.

        The standard error and bounds use the ``n_replicates`` in which the metric is defined. Rows with a null
        ``cluster`` form one extra cluster. Pass the row key as ``cluster`` to resample individual rows. With only a
        few clusters, the intervals are too narrow.
        """
        is_original = col("replicate_no") == 0
        tail = (1 - self.confidence) / 2
        resampled = when(~is_original, col("value"))
        return (
            self.replicates(predictions, cluster, label, by)
            .groupBy(*by, "class_label", "metric")
            .agg(
                F.max(when(is_original, col("value"))).alias("estimate"),
                stddev_samp(resampled).alias("std_error"),
                percentile(resampled, tail).alias("low"),
                percentile(resampled, 1 - tail).alias("high"),
                F.count(resampled).alias("n_replicates"),
            )
        )
