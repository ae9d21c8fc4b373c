"""Binary classification of scores at the cutoff that maximises sensitivity plus specificity (Youden 1950)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, spark_partition_id, struct, when

from cohortweave.execution import stage
from cohortweave.operators.features import CLASSES, LABEL
from cohortweave.operators.ordering import exclusive_running_sum

_LABEL_BY_COUNT_COLUMN = {"n_controls": 0, "n_cases": 1}


def find_best_cutoffs(scores: DataFrame, score: str, by: Sequence[str]) -> DataFrame:
    """Find the best ``cutoff`` among each group's scores, with its ``sensitivity`` and ``specificity``.

    If ``case_above`` is true, scores above the cutoff are predicted as cases; otherwise scores at or below it are.
    Candidates are compared with exact integer arithmetic, and ties go to the lowest cutoff. Groups with no cases or no
    controls are omitted. Distinct scores are range-partitioned and running sums are computed per partition, so no task
    holds a whole group.
    """
    valid = scores.where(col(score).isNotNull() & col(LABEL).isin(*CLASSES))
    counts = valid.groupBy(*by, score).agg(
        *[
            count_if(col(LABEL) == label).alias(n)
            for n, label in _LABEL_BY_COUNT_COLUMN.items()
        ]
    )
    partitioned = stage(
        counts.repartitionByRange(*by, score).withColumn(
            "range_no", spark_partition_id()
        ),
        "ranged-scores",
    )
    range_key = [*by, "range_no"]
    offsets = (
        partitioned.groupBy(*range_key)
        .agg(*[F.sum(n).alias(n) for n in _LABEL_BY_COUNT_COLUMN])
        .select(
            *range_key,
            *[
                exclusive_running_sum(n, by, "range_no").alias(f"{n}_below")
                for n in _LABEL_BY_COUNT_COLUMN
            ],
            *[
                F.sum(n).over(Window.partitionBy(*by)).alias(f"{n}_all")
                for n in _LABEL_BY_COUNT_COLUMN
            ],
        )
    )
    total_controls, total_cases = (col(f"{n}_all") for n in _LABEL_BY_COUNT_COLUMN)
    running_sums = {
        n: col(f"{n}_below") + exclusive_running_sum(n, range_key, score) + col(n)
        for n in _LABEL_BY_COUNT_COLUMN
    }
    cumulative = partitioned.join(
        offsets.where((total_controls > 0) & (total_cases > 0)), range_key
    ).withColumns(running_sums)

    def multiply_exact(left: Column, right: Column) -> Column:
        return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")

    controls, cases = map(col, _LABEL_BY_COUNT_COLUMN)
    scaled_youden = multiply_exact(controls, total_cases) - multiply_exact(
        cases, total_controls
    )
    candidate = struct(
        -F.abs(scaled_youden),
        col(score).alias("cutoff"),
        (scaled_youden >= 0).alias("case_above"),
        (
            when(scaled_youden >= 0, total_cases - cases).otherwise(cases) / total_cases
        ).alias("sensitivity"),
        (
            when(scaled_youden >= 0, controls).otherwise(total_controls - controls)
            / total_controls
        ).alias("specificity"),
    )
    best = cumulative.groupBy(*by).agg(F.min(candidate).alias("best"))
    return best.select(
        *by, "best.cutoff", "best.case_above", "best.sensitivity", "best.specificity"
    )


def apply_cutoffs(
    scores: DataFrame, cutoffs: DataFrame, score: str, by: Sequence[str]
) -> DataFrame:
    """Add a ``prediction`` using :func:`find_best_cutoffs` output, dropping rows with no score or no cutoff."""
    joined = scores.where(col(score).isNotNull()).join(
        cutoffs.select(*by, "cutoff", "case_above"), list(by)
    )
    is_predicted_case = (col(score) > col("cutoff")) == col("case_above")
    return joined.select(
        *scores.columns, is_predicted_case.cast("int").alias("prediction")
    )
