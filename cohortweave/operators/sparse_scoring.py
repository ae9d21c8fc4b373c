"""Scoring of unscaled patient data with a linear model fitted on sparse datasets.

Sparse feature scaling is folded into the weights, and the non-zero weights are stored in a table keyed by feature
*name*. The cost per patient therefore depends only on the variants they carry, and the model remains valid after a new
catalogue release adds variants and reindexes the existing ones.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    get,
    inline,
    lit,
    struct,
    transform,
    zip_with,
)

from cohortweave import filesystem
from cohortweave.errors import MissingInputError, UnusableDataError
from cohortweave.execution import stage
from cohortweave.functions.arrays import array_sum, constant_array
from cohortweave.functions.points import SPARSE
from cohortweave.operators.scaling import FeatureStats
from cohortweave.operators.sparse import SparseTable
from cohortweave.sources.tables import create_local_df, write_table

_MODEL_PARAM_NAMES = ("intercept", "dense_weights", "presence_weight")


@dataclass(frozen=True)
class SparseScorer:
    """A logistic model with the ``stats`` of its dense features and a ``weight`` for each active sparse ``feature``."""

    stats: FeatureStats
    weights: DataFrame
    intercept: float
    dense_weights: list[float]
    presence_weight: float

    @classmethod
    def of(
        cls,
        coefficients: np.ndarray,
        intercept: float,
        stats: FeatureStats,
        catalogue_df: DataFrame,
    ) -> SparseScorer:
        """Build a scorer from a fit on :meth:`~SparseTable.vectors` standardised by ``stats`` and ``catalogue_df``."""
        n_dense = len(stats.features)
        sparse_coefs = coefficients[n_dense + 1 :]
        nonzero_indexes = np.flatnonzero(sparse_coefs)
        coefs_df = create_local_df(
            catalogue_df.sparkSession,
            zip(nonzero_indexes.tolist(), sparse_coefs[nonzero_indexes].tolist()),
            "index long, w double",
        )
        weights_df = coefs_df.join(catalogue_df, "index").select(
            "feature", (col("w") / col("deviation")).alias("weight")
        )
        return cls(
            stats,
            weights_df,
            intercept,
            coefficients[:n_dense].tolist(),
            float(coefficients[n_dense]),
        )

    def save(self, model_dir: str) -> None:
        """Write the weights, feature statistics and model parameters to ``model_dir``."""
        spark = self.weights.sparkSession
        write_table(self.weights, f"{model_dir}/weights")
        self.stats.save(spark, f"{model_dir}/statistics.json")
        filesystem.write_json(
            spark,
            f"{model_dir}/scorer.json",
            {name: getattr(self, name) for name in _MODEL_PARAM_NAMES},
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SparseScorer:
        """Load a scorer written by :meth:`save`."""
        if not filesystem.exists(spark, f"{model_dir}/scorer.json"):
            raise MissingInputError(f"{model_dir} holds no scorer")
        stats = FeatureStats.load(spark, f"{model_dir}/statistics.json")
        weights_df = spark.read.parquet(f"{model_dir}/weights")
        return cls(
            stats, weights_df, **filesystem.read_json(spark, f"{model_dir}/scorer.json")
        )

    def absent_from(self, patients: SparseTable) -> DataFrame:
        """Return the weighted features missing from the patients' catalogue. Scoring treats them as zero."""
        return self.weights.join(patients.catalogue, "feature", "left_anti")

    def _carried(self, patients: SparseTable) -> DataFrame:
        weights_df = stage(
            self.weights.join(patients.catalogue.select("feature", "index"), "feature"),
            "weights",
        )
        entries_df = patients.rows.select(
            patients.dense.key, inline(col(SPARSE)["entries"])
        ).join(weights_df, "index")
        effect = col("value") * col("weight")
        return entries_df.groupBy(patients.dense.key).agg(
            F.sum(effect).alias("sparse_effect"),
            F.min(struct(-F.abs(effect), "feature"))["feature"].alias("top_feature"),
        )

    def score(self, patients: SparseTable) -> DataFrame:
        """Score unscaled, staged ``patients`` and return their metadata with a ``probability`` and a ``prediction``.

        ``sparse_effect`` is the contribution of a patient's entries to the log odds, and ``top_feature`` is the sparse
        feature with the largest absolute contribution, if any. Dense features are also matched by name: extra ones are
        ignored, and missing ones raise ``UnusableDataError``.
        """
        index_by_name = {
            name: index for index, name in enumerate(patients.dense.catalogue.names)
        }
        feature_names = [summary.feature for summary in self.stats.features]
        if missing_features := [
            name for name in feature_names if name not in index_by_name
        ]:
            raise UnusableDataError(
                f"the patients lack features of the model: {', '.join(missing_features)}"
            )
        aligned_features = transform(
            constant_array(map(index_by_name.get, feature_names), "int"),
            lambda index: get("features", index),
        )
        df = patients.rows.withColumn("features", aligned_features)
        weights = constant_array(self.dense_weights, "double")
        dense_effect = array_sum(
            zip_with(
                self.stats.standardized_and_filled(),
                weights,
                lambda x, weight: x * weight,
            )
        )
        metadata_cols = [name for name in patients.dense.metadata if name != SPARSE]
        base_logit = (
            self.intercept
            + dense_effect
            + self.presence_weight * col(SPARSE)["presence"]
        )
        joined_df = df.select(*metadata_cols, base_logit.alias("base")).join(
            self._carried(patients), patients.dense.key, "left"
        )
        sparse_effect = coalesce("sparse_effect", lit(0.0))
        probability = 1 / (1 + exp(-col("base") - sparse_effect))
        prediction_cols = probability.alias("probability"), (probability > 0.5).cast(
            "int"
        ).alias("prediction")
        return joined_df.select(
            *metadata_cols,
            *prediction_cols,
            sparse_effect.alias("sparse_effect"),
            "top_feature",
        )
