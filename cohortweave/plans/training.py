"""Jobs that build scaled, balanced train and test sets from a patient matrix, and compare models on them."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial
from statistics import fmean
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortweave.errors import UnusableDataError
from cohortweave.execution import run_concurrently, stage
from cohortweave.functions.draws import DEFAULT_SEED
from cohortweave.functions.points import SPARSE
from cohortweave.operators.classification import cross_validate, prepare
from cohortweave.operators.features import LABEL, FeatureTable
from cohortweave.operators.learners import Boosting, Forest, Learner, RadialSvm
from cohortweave.operators.metrics import accuracy
from cohortweave.operators.neighbour_graph import GraphSearch
from cohortweave.operators.neighbours import (
    N_NEIGHBOURS,
    approximate_neighbours,
    nearest_neighbours,
)
from cohortweave.operators.oversampling import (
    ClassQuotas,
    sample_donor_metadata,
    oversample,
    generate_synthetic_rows,
    append_synthetic_rows,
)
from cohortweave.operators.reshape import union_by_name
from cohortweave.operators.sampling import TEST_FRACTION, split_stratified
from cohortweave.operators.scaling import FeatureStats
from cohortweave.operators.validation import count_shared
from cohortweave.sources.manifest import (
    read_catalogue,
    sample_statistics,
    write_catalogue,
    write_manifest,
)
from cohortweave.sources.reports import write_report_metrics
from cohortweave.sources.tables import (
    StudyTables,
    WriteResult,
    create_local_df,
    write_matrix_csv,
    write_table,
)

DEFAULT_LEARNERS = MappingProxyType(
    {"svm": RadialSvm(), "forest": Forest(), "boosting": Boosting()}
)
# Nearest-neighbour search factories by name, each taking a seed. "exact" is quadratic, "graph" is roughly linear with
# a measured recall of 95%, and "cells" is fast on clustered data.
NEIGHBOUR_SEARCH_FACTORIES = MappingProxyType(
    {
        "exact": lambda seed: nearest_neighbours,
        "graph": lambda seed: GraphSearch(seed=seed),
        "cells": lambda seed: partial(approximate_neighbours, seed=seed),
    }
)


@dataclass(frozen=True)
class Recipe:
    """Split and balancing settings. ``search`` is a ``NEIGHBOUR_SEARCH_FACTORIES`` key, used at any data size."""

    test_share: float = TEST_FRACTION
    n_neighbours: int = N_NEIGHBOURS
    search: str = "exact"
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.search not in NEIGHBOUR_SEARCH_FACTORIES:
            raise ValueError(
                f"the search must be one of {', '.join(NEIGHBOUR_SEARCH_FACTORIES)}"
            )

    def split(self, table: FeatureTable) -> FeatureTable:
        """Add a ``subset`` column to a labelled table using a stratified train/test split."""
        split_df = split_stratified(
            table.rows, table.key, test_share=self.test_share, seed=self.seed
        )
        return table.with_rows(split_df.drop("class_test_rows"))

    def balance(self, scaled: FeatureTable, quotas: ClassQuotas) -> FeatureTable:
        """Oversample the table with synthetic rows to meet the class quotas."""
        return oversample(
            scaled,
            quotas,
            self.n_neighbours,
            self.seed,
            NEIGHBOUR_SEARCH_FACTORIES[self.search](self.seed),
        )

    def synthetic_rows(self, scaled: FeatureTable, quotas: ClassQuotas) -> DataFrame:
        """Generate SMOTE rows. Raises if any class has at most ``n_neighbours`` rows, even if already balanced."""
        if min(quotas.sizes.values()) <= self.n_neighbours:
            raise UnusableDataError(
                f"each class needs more than {self.n_neighbours} rows, but found {quotas.sizes}"
            )
        return generate_synthetic_rows(
            scaled,
            quotas,
            self.n_neighbours,
            self.seed,
            NEIGHBOUR_SEARCH_FACTORIES[self.search](self.seed),
        )


def _write_training_outputs(
    splits: FeatureTable,
    stats: FeatureStats,
    recipe: Recipe,
    step_order: str,
    out_dir: str,
) -> WriteResult:
    """Write all rows to ``table``, partitioned by ``subset``, along with the manifest, catalogue and statistics."""
    subset = col("subset")
    counts = sample_statistics(
        train=subset == "train", test=subset == "test", synthetic=col("is_synthetic")
    )
    n_features = len(splits.catalogue)
    result = write_table(
        splits.rows,
        f"{out_dir}/table",
        partition_by="subset",
        figures=counts,
        values_per_row=n_features,
    )
    settings = {
        "order": step_order,
        "scaling": "standard",
        "balancing": "SMOTE",
        **vars(recipe),
    }
    write_manifest(
        splits.spark,
        out_dir,
        splits.catalogue,
        {name: result.figures[name] for name in counts},
        settings,
    )
    write_catalogue(splits.spark, out_dir, splits.catalogue)
    stats.save(splits.spark, f"{out_dir}/statistics.json")
    return result


def read_patient_matrix(spark: SparkSession, data_dir: str) -> FeatureTable:
    """Read a study's unscaled patient matrix, using its floating-point columns as features."""
    return FeatureTable.from_columns(StudyTables(spark, data_dir)["patient_features"])


def write_splits(train: FeatureTable, test: FeatureTable, out_dir: str) -> None:
    """Write existing train and test sets unchanged, in the layout that :func:`read_split` expects."""
    split_dfs = [
        table.rows.withColumn("subset", lit(subset))
        for subset, table in (("train", train), ("test", test))
    ]
    write_table(union_by_name(split_dfs), f"{out_dir}/table", partition_by="subset")
    write_catalogue(train.spark, out_dir, train.catalogue)


def read_split(
    spark: SparkSession, out_dir: str, subset: str | None = None
) -> FeatureTable:
    """Read the stored ``train`` or ``test`` split, or the full dataset by default."""
    full_table = FeatureTable(
        spark.read.parquet(f"{out_dir}/table"), read_catalogue(spark, out_dir)
    )
    return full_table if subset is None else full_table.where(col("subset") == subset)


def export_sets(spark: SparkSession, out_dir: str) -> None:
    """Export the stored splits to ``csv/full``, ``csv/train`` and ``csv/test``, with one column per feature."""
    for name, subset in (("full", None), ("train", "train"), ("test", "test")):
        table = read_split(spark, out_dir, subset)
        write_matrix_csv(
            table.rows, f"{out_dir}/csv/{name}", "features", table.catalogue.names
        )


def balance_then_split(
    patients: FeatureTable, out_dir: str, recipe: Recipe = Recipe()
) -> WriteResult:
    """Scale, impute and balance all labelled patients, then split them into train and test sets.

    Test data leaks into the scaling and the synthetic rows, so test scores are optimistic; prefer
    :func:`split_then_balance` for evaluation. Synthetic rows copy their metadata from randomly sampled patients.
    """
    labelled = patients.labelled()
    stats = FeatureStats.fit(labelled)
    quotas = ClassQuotas.binary(labelled.rows)
    scaled = labelled.with_features(stats.require_values().standardized_and_filled())
    synthetic = recipe.synthetic_rows(scaled, quotas)
    donor_metadata = sample_donor_metadata(
        scaled.rows.drop("features", SPARSE),
        quotas.n_synthetic,
        patients.key,
        recipe.seed,
    )
    synthetic_with_metadata = stage(
        synthetic.join(donor_metadata, patients.key), "synthetic"
    )
    result = _write_training_outputs(
        recipe.split(append_synthetic_rows(scaled, synthetic_with_metadata)),
        stats,
        recipe,
        "balance, then split",
        out_dir,
    )
    scaled_stats = FeatureStats.fit(scaled).features
    metrics = {
        "mean_after_scaling": fmean(summary.mean for summary in scaled_stats),
        "deviation_after_scaling": fmean(summary.deviation for summary in scaled_stats),
        "classes_before_balancing": quotas.sizes,
    }
    write_report_metrics(patients.spark, out_dir, metrics)
    return result


def split_then_balance(
    patients: FeatureTable, out_dir: str, recipe: Recipe = Recipe()
) -> WriteResult:
    """Split the labelled patients first, then scale and balance them with :func:`balance_training_rows`."""
    return balance_training_rows(
        recipe.split(patients.labelled()).staged("split"), out_dir, recipe
    )


def balance_training_rows(
    splits: FeatureTable,
    out_dir: str,
    recipe: Recipe = Recipe(),
    add_features: (
        Callable[[FeatureTable, FeatureStats], tuple[FeatureTable, FeatureStats]] | None
    ) = None,
) -> WriteResult:
    """Scale labelled patients using training statistics, balance only the training ``subset``, and write the result.

    No test data leaks into the training rows. Each synthetic row inherits the metadata of its base row.
    ``add_features`` adds extra features to the final splits and their statistics just before they are written.
    """
    is_train = col("subset") == "train"
    stats = FeatureStats.fit(splits.where(is_train))
    quotas = ClassQuotas.binary(splits.rows.where(is_train))
    scaled = splits.with_features(stats.require_values().standardized_and_filled())
    base_metadata = (
        splits.where(is_train)
        .rows.drop("features", SPARSE, LABEL)
        .withColumnRenamed(splits.key, "base_id")
    )
    synthetic = recipe.synthetic_rows(scaled.where(is_train), quotas).join(
        base_metadata, "base_id"
    )
    balanced = append_synthetic_rows(scaled, synthetic)
    if add_features:
        balanced, stats = add_features(balanced, stats)
    result = _write_training_outputs(
        balanced, stats, recipe, "split, then balance", out_dir
    )

    written_df = result.read()
    if n_shared := count_shared(
        written_df.where(is_train), written_df.where(~is_train), [splits.key]
    )[splits.key]:
        raise UnusableDataError(
            f"{n_shared} patients are in both the train and the test set"
        )
    return result


def compare_learners(
    train: FeatureTable,
    test: FeatureTable,
    out_dir: str,
    learners: Mapping[str, Learner] = DEFAULT_LEARNERS,
    cross_validated: tuple[str, ...] = ("boosting",),
    recipe: Recipe = Recipe(),
) -> WriteResult:
    """Impute, scale and balance the training rows, fit all learners concurrently, and write their accuracies.

    Each gets a ``test_accuracy``. Those in ``cross_validated`` also get a ``cv_accuracy`` on the balanced training set.
    """
    train, test = (
        t.with_rows(t.labelled().rows.select(t.key, LABEL, "features"))
        for t in (train, test)
    )
    stats = FeatureStats.fit(train)
    quotas = ClassQuotas.binary(train.rows)
    scaled = prepare(train, stats)
    n_balanced = stats.n_rows + quotas.n_synthetic
    balanced = append_synthetic_rows(
        scaled, recipe.synthetic_rows(scaled, quotas)
    ).staged("balanced")
    held_out = prepare(test, stats).staged("test")

    def compute_test_accuracy(name: str) -> tuple:
        predictions = learners[name].fit(balanced, n_balanced).predict(held_out)
        return (name, "test_accuracy", *accuracy(predictions).first())

    def compute_cv_accuracy(name: str) -> tuple:
        cv_results = cross_validate(balanced, learners[name], seed=recipe.seed)
        return name, "cv_accuracy", n_balanced, cv_results.first().cv_accuracy

    scores = run_concurrently(
        train.spark,
        *[partial(compute_test_accuracy, name) for name in learners],
        *[
            partial(compute_cv_accuracy, name)
            for name in learners
            if name in cross_validated
        ],
    )
    metrics = {
        "classes_before_balancing": quotas.sizes,
        "classes_after_balancing": ClassQuotas.binary(balanced.rows).sizes,
        **{f"{name}_{metric}": score for name, metric, _, score in scores},
    }
    write_report_metrics(train.spark, out_dir, metrics)
    scores_df = create_local_df(
        train.spark, scores, "model string, metric string, n_rows bigint, score double"
    )
    return write_table(scores_df, f"{out_dir}/table")


def compare_on_stored_sets(
    spark: SparkSession,
    splits_dir: str,
    out_dir: str,
    learners: Mapping[str, Learner] = DEFAULT_LEARNERS,
    recipe: Recipe = Recipe(),
) -> WriteResult:
    """Run :func:`compare_learners` on the train and test sets written to ``splits_dir`` by a job in this module."""
    train, test = (
        read_split(spark, splits_dir, subset) for subset in ("train", "test")
    )
    return compare_learners(train, test, out_dir, learners, recipe=recipe)
