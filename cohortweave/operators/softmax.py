"""Multinomial logistic regression, stored as plain coefficients and scored with native column expressions."""

from __future__ import annotations

from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    exp,
    get,
    transform,
    zip_with,
)

from cohortweave import filesystem
from cohortweave.errors import UnusableDataError
from cohortweave.execution import checkpoint
from cohortweave.functions.arrays import array_sum, prevent_inlining, constant_array
from cohortweave.operators.features import FeatureTable
from cohortweave.operators.sampling import class_sizes


@dataclass(frozen=True)
class SoftmaxModel:
    """A fitted softmax classifier with one intercept per class and one weight per class and feature."""

    classes: list[str]
    features: list[str]
    intercepts: list[float]
    weights: list[list[float]]

    @classmethod
    def fit(
        cls, table: FeatureTable, label_col: str, reg_param: float = 0.01
    ) -> SoftmaxModel:
        """Fit with L2 regularisation on rows with a non-null label. Features must be scaled and contain no nulls."""
        labelled_df = table.rows.where(col(label_col).isNotNull())
        if len(classes := list(class_sizes(labelled_df, label_col))) < 2:
            raise UnusableDataError(
                f"a classifier needs two classes to learn from, but found {classes}"
            )
        class_index = (
            array_position(constant_array(classes, "string"), col(label_col)) - 1
        ).alias("label")
        train_df = checkpoint(
            labelled_df.select(
                class_index, array_to_vector(col("features")).alias("features")
            )
        )
        model = LogisticRegression(family="multinomial", regParam=reg_param).fit(
            train_df
        )
        intercepts = model.interceptVector.toArray().tolist()
        weights = model.coefficientMatrix.toArray().tolist()
        return cls(classes, list(table.catalogue.names), intercepts, weights)

    def predict(self, table: FeatureTable) -> DataFrame:
        """Return the metadata with the most probable class as ``prediction`` (first on ties) and its probability."""
        if list(table.catalogue.names) != self.features:
            raise UnusableDataError(
                "the table's features are not the ones that were fitted"
            )

        def compute_margin(weights: Column, intercept: Column) -> Column:
            return intercept + array_sum(
                zip_with(weights, "features", lambda weight, x: weight * x)
            )

        params = constant_array(self.weights, "array<double>"), constant_array(
            self.intercepts, "double"
        )
        df = table.rows.withColumn(
            "margins", prevent_inlining(zip_with(*params, compute_margin))
        )
        max_margin = array_max("margins")
        prediction = get(
            constant_array(self.classes, "string"),
            (array_position("margins", max_margin) - 1).cast("int"),
        )
        probability = 1 / array_sum(
            transform("margins", lambda margin: exp(margin - max_margin))
        )
        return df.select(
            *table.metadata,
            prediction.alias("prediction"),
            probability.alias("probability"),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a single JSON file."""
        filesystem.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SoftmaxModel:
        """Load a model written by :meth:`save`."""
        return cls(**filesystem.read_json(spark, path))
