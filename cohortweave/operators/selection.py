"""Feature selection by variance and ANOVA F-score. Scores are computed from long-format data."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when

from cohortweave.functions.numeric import moments, stable_variance
from cohortweave.operators.features import LABEL, FeatureTable
from cohortweave.operators.ordering import rank_top_k
from cohortweave.operators.reshape import to_long

MIN_VARIANCE = 0.01


def exceeds_variance_threshold(threshold: float = MIN_VARIANCE) -> Column:
    """Return whether ``feature_variance`` is non-null and strictly above ``threshold``."""
    return coalesce(col("feature_variance") > threshold, lit(False))


def variances(long_df: DataFrame, feature_col: str, value_col: str) -> DataFrame:
    """Compute the non-null count ``n_values`` and the population variance ``feature_variance`` per feature."""
    return long_df.groupBy(feature_col).agg(
        count(value_col).alias("n_values"),
        stable_variance(value_col).alias("feature_variance"),
    )


def compute_anova_scores(
    long_df: DataFrame, feature_col: str, value_col: str, label_col: str = LABEL
) -> DataFrame:
    """Compute the :func:`variances` columns and the one-way ANOVA ``f_score`` against ``label_col`` in one pass.

    The score is null if the feature is constant, there are fewer than two classes, or there are no more values than
    classes. It is infinite if the class means differ but the within-class variance is zero.
    """
    return compute_anova_from_moments(
        long_df.groupBy(feature_col, label_col).agg(*moments(value_col)), feature_col
    )


def compute_anova_from_moments(moments_df: DataFrame, feature_col: str) -> DataFrame:
    """Compute ANOVA scores from one row of :func:`~cohortweave.functions.numeric.moments` per feature and class."""
    n = col("n")
    mean = col("mean")
    feature_window = Window.partitionBy(feature_col)
    grand_mean = try_divide(
        F.sum(n * mean).over(feature_window), F.sum(n).over(feature_window)
    )
    sums_df = (
        moments_df.withColumn("offset", mean - grand_mean)
        .groupBy(feature_col)
        .agg(
            F.sum(n).alias("n_values"),
            count(mean).alias("n_classes"),
            when(F.min(mean) == F.max(mean), 0.0)
            .otherwise(F.sum(n * col("offset") ** 2))
            .alias("between"),
            F.sum(n * col("variance")).alias("within"),
        )
    )
    n_values, n_classes, ss_between, ss_within = map(
        col, ("n_values", "n_classes", "between", "within")
    )
    f_ratio = (ss_between / (n_classes - 1)) / (ss_within / (n_values - n_classes))
    is_defined = (n_classes > 1) & (n_values > n_classes) & (ss_between + ss_within > 0)
    return sums_df.select(
        feature_col,
        "n_values",
        try_divide(ss_between + ss_within, n_values).alias("feature_variance"),
        when(is_defined, when(ss_within > 0, f_ratio).otherwise(math.inf)).alias(
            "f_score"
        ),
    )


def select_top_scores(scores_df: DataFrame, tie_break_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows of :func:`compute_anova_scores` with ``rank_no``. Scores equal to 6 decimals tie."""
    return rank_top_k(
        scores_df, [F.round("f_score", 6).desc_nulls_last(), tie_break_col], k
    )


def join_feature_names(table: FeatureTable, results_df: DataFrame) -> DataFrame:
    """Left join the ``feature`` names to ``results_df`` on ``index``. Features without a result get nulls."""
    names_df = table.catalogue.to_frame(table.spark).select(
        "feature", (col("position") - 1).alias("index")
    )
    return names_df.join(results_df, "index", "left")


def rank_features(table: FeatureTable) -> DataFrame:
    """Return every feature of a labelled table with ``index``, ``f_score`` and ``rank_no``, breaking ties by index."""
    scores_df = join_feature_names(
        table, compute_anova_scores(to_long(table.rows, [LABEL]), "index", "value")
    )
    return select_top_scores(scores_df, "index", len(table.catalogue))


def select_top_feature_indexes(table: FeatureTable, k: int) -> list[int]:
    """Return the indexes of the top ``k`` features from :func:`rank_features`, in ascending order."""
    return sorted(
        row["index"]
        for row in rank_features(table)
        .where(col("rank_no") <= k)
        .select("index")
        .collect()
    )


def build_variance_report(
    table: FeatureTable, threshold: float = MIN_VARIANCE
) -> DataFrame:
    """Return every feature with its variance and a ``kept`` flag for whether it exceeds ``threshold``."""
    variances_df = join_feature_names(
        table, variances(to_long(table.rows), "index", "value")
    ).fillna({"n_values": 0})
    return variances_df.select(
        "feature",
        "n_values",
        "feature_variance",
        exceeds_variance_threshold(threshold).alias("kept"),
    )
