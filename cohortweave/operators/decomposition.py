"""Principal component analysis (PCA) and low-dimensional angle encoding of patient features."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, zip_with

from cohortweave.errors import UnusableDataError
from cohortweave.functions.arrays import array_sum, prevent_inlining, constant_array
from cohortweave.operators.correlation import compute_pairwise_moments
from cohortweave.operators.features import FeatureCatalogue, FeatureTable
from cohortweave.operators.scaling import FeatureStats
from cohortweave.operators.selection import select_top_feature_indexes
from cohortweave.sources.tables import create_local_df

N_COMPONENTS = 8
N_SELECTED = 20
MAX_COVARIANCE_WIDTH = 2000


def normalize_signs(loadings: np.ndarray) -> np.ndarray:
    """Flip the sign of each component (row) as needed so that its largest-magnitude loading is positive."""
    return loadings * np.sign(
        np.take_along_axis(
            loadings, np.abs(loadings).argmax(axis=1, keepdims=True), axis=1
        )
    )


@dataclass(frozen=True)
class PrincipalComponents:
    """A fitted PCA. Rows of ``loadings`` are unit eigenvectors of the sample covariance, largest eigenvalue first."""

    catalogue: FeatureCatalogue
    centre: np.ndarray
    loadings: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(cls, table: FeatureTable, k: int = N_COMPONENTS) -> PrincipalComponents:
        """Fit the top ``k`` components of a table with no missing values, signed by :func:`normalize_signs`.

        The covariance matrix is computed in one distributed pass, and only that matrix is collected to the driver.
        Tables with more than ``MAX_COVARIANCE_WIDTH`` features are rejected; use
        :mod:`cohortweave.operators.wide_components` for those.
        """
        if (width := len(table.catalogue)) > MAX_COVARIANCE_WIDTH:
            raise UnusableDataError(
                f"{width} features are too many for a covariance matrix; use WideComponents"
            )
        moments = (
            compute_pairwise_moments(table)
            .where(col("n") > 1)
            .select("a", "b", "n", "mean_a", "ab")
            .toArrow()
        )
        if not moments.num_rows:
            raise UnusableDataError("principal components need at least two rows")
        a, b, n, mean, products = (column.to_numpy() for column in moments.columns)
        centre = np.zeros(width)
        covariance = np.zeros((width, width))
        centre[a[a == b]] = mean[a == b]
        covariance[a, b] = covariance[b, a] = products / (n - 1)

        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        loadings = normalize_signs(eigenvectors.T[::-1][:k])
        variances = np.maximum(eigenvalues[::-1][:k], 0.0)
        return cls(
            table.catalogue, centre, loadings, variances, float(np.trace(covariance))
        )

    def project(self, table: FeatureTable) -> FeatureTable:
        """Project the rows onto the components, with centring but no whitening."""
        axes = constant_array(self.loadings.tolist(), "array<double>")
        offsets = constant_array((self.loadings @ self.centre).tolist(), "double")

        def project_onto_axis(axis: Column, offset: Column) -> Column:
            return (
                array_sum(
                    zip_with("features", axis, lambda value, loading: value * loading)
                )
                - offset
            )

        inputs = table.with_features(prevent_inlining(col("features")))
        rows = inputs.with_features(zip_with(axes, offsets, project_onto_axis)).rows
        names = (f"component_{i}" for i in range(1, len(self.loadings) + 1))
        return FeatureTable(rows, FeatureCatalogue.of("component", names), table.key)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per component and feature, with the loading and the component's explained variance."""
        rows = [
            (
                i,
                feature,
                loading,
                variance,
                variance / self.total_variance if self.total_variance else None,
            )
            for i, (axis, variance) in enumerate(
                zip(self.loadings.tolist(), self.variances.tolist()), start=1
            )
            for feature, loading in zip(self.catalogue.names, axis)
        ]
        schema = "component_no int, feature string, loading double, explained_variance double, explained_share double"
        return create_local_df(spark, rows, schema)


def reduce_to_angles(
    table: FeatureTable,
    is_train: Column,
    n_selected: int = N_SELECTED,
    n_components: int = N_COMPONENTS,
) -> FeatureTable:
    """Encode each row as ``n_components`` angles, for classifiers that need low-dimensional, bounded input.

    Features are imputed and standardised, then the top ``n_selected`` are projected onto their principal components
    and rescaled to [0, pi]. Each step is fitted only on the labelled rows where ``is_train`` is true, so other rows
    may fall outside that range.
    """
    stats = FeatureStats.fit(table.where(is_train)).after_imputation()
    standardized = table.with_features(stats.standardized_and_filled())
    selected = standardized.take(
        select_top_feature_indexes(standardized.where(is_train), n_selected)
    )
    projected = PrincipalComponents.fit(selected.where(is_train), n_components).project(
        selected
    )
    return projected.with_features(
        FeatureStats.fit(projected.where(is_train)).rescaled(high=math.pi)
    )
