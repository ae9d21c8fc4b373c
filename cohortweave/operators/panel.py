"""Diagnostic panel: a logistic regression on a few named features, small enough to interpret and deploy."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, get, lit, sort_array, struct, transform

from cohortweave import filesystem
from cohortweave.errors import UnusableDataError
from cohortweave.functions.arrays import array_sum, prevent_inlining, constant_array
from cohortweave.operators.features import LABEL, FeatureTable
from cohortweave.operators.scaling import FeatureStats
from cohortweave.operators.selection import select_top_feature_indexes

PANEL_SIZE = 8
N_CANDIDATES = 20
# Ridge (L2) penalties for the feature selection fit and the final fit. The latter only keeps coefficients finite.
_SCREENING_PENALTY = 1e-2
_FINAL_PENALTY = 1e-5


def _fit_logistic_regression(
    table: FeatureTable, stats: FeatureStats, penalty: float
) -> LogisticRegressionModel:
    train_df = table.rows.select(
        LABEL, array_to_vector(stats.standardized_and_filled()).alias("features")
    )
    return LogisticRegression(labelCol=LABEL, family="binomial", regParam=penalty).fit(
        train_df
    )


@dataclass(frozen=True)
class DiagnosticPanel:
    """A fitted panel: the training statistics of its features and their coefficients on the standardised scale."""

    stats: FeatureStats
    coefficients: tuple[float, ...]
    intercept: float

    @classmethod
    def train(
        cls,
        table: FeatureTable,
        size: int = PANEL_SIZE,
        n_candidates: int = N_CANDIDATES,
    ) -> DiagnosticPanel:
        """Select the panel's features and fit the model on the labelled rows of ``table``.

        The candidates are the features with the highest F-scores. Those with the largest absolute coefficients in a
        joint fit are selected, which favours features that add information over redundant ones.
        """
        labelled = table.labelled()
        candidates = labelled.take(
            select_top_feature_indexes(labelled, n_candidates)
        ).staged("candidates")
        stats = FeatureStats.fit(candidates)
        if not stats.n_rows:
            raise UnusableDataError("there are no labelled rows to train on")
        weights = _fit_logistic_regression(
            candidates, stats, _SCREENING_PENALTY
        ).coefficients.toArray()
        selected = sorted(
            sorted(
                range(len(weights)), key=lambda index: -round(abs(weights[index]), 6)
            )[:size]
        )
        stats = FeatureStats(
            stats.n_rows, tuple(stats.features[index] for index in selected)
        )
        model = _fit_logistic_regression(
            candidates.take(selected), stats, _FINAL_PENALTY
        )
        return cls(stats, tuple(model.coefficients.toArray().tolist()), model.intercept)

    @property
    def features(self) -> tuple[str, ...]:
        """The names of the panel's features."""
        return tuple(summary.feature for summary in self.stats.features)

    def explain(self, table: FeatureTable) -> DataFrame:
        """Return each row's metadata with its ``probability``, ``prediction`` and log-odds terms.

        The terms are the ``intercept`` and the ``contributions`` of the ``top_features``, sorted by descending absolute
        value. A missing value contributes 0.
        """
        panel = table.take(
            index
            for index, name in enumerate(table.catalogue.names)
            if name in self.features
        )
        if panel.catalogue.names != self.features:
            raise UnusableDataError(
                "the table's features are not the ones that were fitted"
            )
        coefficients = constant_array(self.coefficients, "double")

        def build_term(value: Column, index: Column) -> Column:
            product = value * get(coefficients, index) + 0.0
            return struct(
                0.0 - F.abs(product),
                panel.catalogue.name_at(index).alias("name"),
                product.alias("value"),
            )

        terms = sort_array(transform(self.stats.standardized_and_filled(), build_term))
        probability = 1 / (1 + exp(-(self.intercept + array_sum(col("terms.value")))))
        return panel.rows.withColumn("terms", prevent_inlining(terms)).select(
            *table.metadata,
            probability.alias("probability"),
            (probability > 0.5).cast("int").alias("prediction"),
            lit(self.intercept).alias("intercept"),
            col("terms.name").alias("top_features"),
            col("terms.value").alias("contributions"),
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model as two small JSON files."""
        self.stats.save(spark, f"{folder}/statistics.json")
        params = {
            "intercept": self.intercept,
            "coefficients": dict(zip(self.features, self.coefficients)),
        }
        filesystem.write_json(spark, f"{folder}/panel.json", params)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> DiagnosticPanel:
        """Load a model written by :meth:`save`."""
        params = filesystem.read_json(spark, f"{folder}/panel.json")
        stats = FeatureStats.load(spark, f"{folder}/statistics.json")
        return cls(stats, tuple(params["coefficients"].values()), params["intercept"])
