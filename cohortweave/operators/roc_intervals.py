"""Confidence intervals for ROC AUCs and their differences (DeLong, DeLong and Clarke-Pearson 1988).

The *placement* of a case is the fraction of controls that score below it; that of a control is the fraction of cases
that score above it. Ties count as one half. The AUC is the mean placement of either class, and its variance is derived
from the placement variances. Placements need only one sort (Sun and Xu 2014), with no pairwise join or resampling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    get,
    lit,
    spark_partition_id,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from cohortweave.execution import stage
from cohortweave.operators.features import CLASSES, LABEL, FeatureTable
from cohortweave.operators.ordering import exclusive_running_sum
from cohortweave.operators.reshape import to_long
from cohortweave.operators.selection import join_feature_names

# The half-width of a 95% confidence interval, in standard errors.
Z_95 = 1.96


def with_placements(
    df: DataFrame, score: str, key: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each row's placement within its group as ``output_col``, or null if the other class is empty.

    Rows need a ``score``, a label of 0 or 1, and a ``key`` that spreads long runs of tied scores across partitions.
    After range partitioning, only a partition's minimum and maximum scores can tie with other partitions, so each forms
    its own *bin* and the scores in between form a third. Counts within a bin use a window function; counts across bins
    use one aggregated row per bin.
    """
    value, is_case = col(score), col(LABEL) == 1
    partitioned = df.repartitionByRange(*by, score, key).withColumn(
        "range_no", spark_partition_id()
    )
    window = Window.partitionBy(*by, "range_no").orderBy(score)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    with_bounds = partitioned.withColumns(
        {
            "lowest": F.min(score).over(full_window),
            "highest": F.max(score).over(full_window),
        }
    )
    is_inner = (value > col("lowest")) & (value < col("highest"))
    binned = with_bounds.withColumns(
        {"bin_score": when(is_inner, col("lowest")).otherwise(value), "inner": is_inner}
    )

    def count_inner_below(label: int) -> Column:
        count = count_if(col("inner") & (col(LABEL) == label))
        return (
            count.over(window)
            - count.over(window.rangeBetween(Window.currentRow, Window.currentRow)) / 2
        )

    n_below = (
        when(~col("inner"), 0)
        .when(is_case, count_inner_below(0))
        .otherwise(count_inner_below(1))
    )
    bin_keys = [*by, "bin_score", "inner"]
    binned = stage(
        binned.select(*df.columns, "bin_score", "inner", n_below.alias("below")),
        "placements",
    )
    bins = binned.groupBy(*bin_keys).agg(
        *[count_if(col(LABEL) == label).alias(f"n_{label}") for label in CLASSES]
    )

    def count_across_bins(label: int) -> Column:
        n = col(f"n_{label}")
        offset = exclusive_running_sum(n, by, struct("bin_score", "inner")) + when(
            col("inner"), 0
        ).otherwise(n / 2)
        return struct(
            offset.alias("before"), F.sum(n).over(Window.partitionBy(*by)).alias("n")
        )

    def fraction_below(class_col: str) -> Column:
        return try_divide(col("below") + col(class_col)["before"], col(class_col)["n"])

    bins = bins.select(
        *bin_keys,
        count_across_bins(0).alias("controls"),
        count_across_bins(1).alias("cases"),
    )
    placement = when(is_case, fraction_below("controls")).otherwise(
        1 - fraction_below("cases")
    )
    return binned.join(stage(bins, "bins"), bin_keys).select(
        *df.columns, placement.alias(output_col)
    )


def _estimate_auc(df: DataFrame, placement: Column, by: Sequence[str]) -> DataFrame:
    is_case = col(LABEL) == 1
    cases = when(is_case, placement)
    controls = when(~is_case, placement)
    variance = try_divide(var_samp(cases), F.count(cases)) + try_divide(
        var_samp(controls), F.count(controls)
    )
    return df.groupBy(*by).agg(
        count_if(is_case).alias("n_cases"),
        count_if(~is_case).alias("n_controls"),
        avg(cases).alias("estimate"),
        sqrt(variance).alias("std_error"),
    )


def _confidence_bounds(z: float) -> list[Column]:
    return [col("estimate") + sign * z * col("std_error") for sign in (-1, 1)]


def _filter_valid_scores(
    scores: DataFrame, score_cols: Sequence[str], key: str, by: Sequence[str]
) -> DataFrame:
    return (
        scores.where(col(LABEL).isin(*CLASSES))
        .select(*by, key, LABEL, *score_cols)
        .dropna(subset=list(score_cols))
    )


def compute_auc_intervals(
    scores: DataFrame, score: str, key: str, by: Sequence[str], z: float = Z_95
) -> DataFrame:
    """Compute ``roc_auc``, its ``std_error`` and confidence bounds clipped to [0, 1] for each group.

    Only labelled rows with a score are used. The AUC is null if a class is empty; the standard error and bounds are
    null if a class has fewer than two rows.
    """
    placements = with_placements(
        _filter_valid_scores(scores, [score], key, by), score, key, by, "placement"
    )
    low, high = (
        when(bound < 0, 0.0).when(bound > 1, 1.0).otherwise(bound)
        for bound in _confidence_bounds(z)
    )
    aucs = _estimate_auc(placements, col("placement"), by).withColumns(
        {"auc_low": low, "auc_high": high}
    )
    return aucs.withColumnRenamed("estimate", "roc_auc")


def compute_auc_differences(
    scores: DataFrame,
    score: str,
    baseline: str,
    key: str,
    by: Sequence[str],
    z: float = Z_95,
) -> DataFrame:
    """Compute the AUC of ``score`` minus that of ``baseline`` for each group, with confidence bounds.

    Only the ``n_paired`` rows that have both scores are used. Since both are measured on the same patients, this paired
    comparison has more statistical power than comparing two separate intervals.
    """
    placements = _filter_valid_scores(scores, [score, baseline], key, by)
    for name in (score, baseline):
        placements = with_placements(
            placements, name, key, by, f"{name}_placement"
        ).drop(name)
    low, high = _confidence_bounds(z)
    return _estimate_auc(
        placements, col(f"{score}_placement") - col(f"{baseline}_placement"), by
    ).select(
        *by,
        (col("n_cases") + col("n_controls")).alias("n_paired"),
        col("estimate").alias("difference"),
        low.alias("difference_low"),
        high.alias("difference_high"),
    )


def compare_scores(table: FeatureTable, z: float = Z_95) -> DataFrame:
    """Evaluate each feature as a diagnostic score and compare its AUC with that of the best feature.

    Combines :func:`compute_auc_intervals` and :func:`compute_auc_differences`. The ``best_feature`` has the highest AUC
    rounded to nine decimals; ties go to the first feature in the table.
    """
    df = table.rows.withColumn("row_hash", F.hash(table.key))
    keys = ["row_hash", LABEL]
    aucs = compute_auc_intervals(to_long(df, keys), "value", "row_hash", ["index"], z)
    aucs = stage(join_feature_names(table, aucs), "roc-areas")
    best = aucs.orderBy(F.round("roc_auc", 9).desc_nulls_last(), "index").first()
    paired = to_long(
        df.withColumn("rival", get("features", best["index"])), [*keys, "rival"]
    )
    differences = compute_auc_differences(
        paired, "value", "rival", "row_hash", ["index"], z
    )
    comparison = aucs.withColumn("best_feature", lit(best.feature)).join(
        differences, "index", "left"
    )
    return comparison.fillna(
        dict.fromkeys(("n_cases", "n_controls", "n_paired"), 0)
    ).drop("index")
