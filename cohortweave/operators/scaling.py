"""Imputation and scaling, fitted on one dataset and applicable to any other."""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    get,
    lit,
    size,
    sqrt,
    transform,
    zip_with,
)

from cohortweave import filesystem
from cohortweave.errors import UnusableDataError
from cohortweave.functions.arrays import constant_array
from cohortweave.functions.numeric import stable_mean, stable_variance
from cohortweave.operators.features import FeatureTable
from cohortweave.operators.reshape import to_long


@dataclass(frozen=True)
class FeatureSummary:
    """Summary statistics for one feature in the fitted data. ``deviation`` is the population standard deviation."""

    feature: str
    n_values: int = 0
    mean: float | None = None
    deviation: float | None = None
    minimum: float | None = None
    maximum: float | None = None


def _double_array(values: Iterable[float | None]) -> Column:
    return constant_array(values, "double")


@dataclass(frozen=True)
class FeatureStats:
    """Statistics for imputation, standardisation and min-max scaling: one summary per feature, fitted in one pass.

    The transform methods return a new expression for the ``features`` column and also work on streaming DataFrames.
    A feature with no values in the fitted data stays null.
    """

    n_rows: int
    features: tuple[FeatureSummary, ...]

    @classmethod
    def fit(cls, table: FeatureTable) -> FeatureStats:
        """Compute summary statistics for every feature of ``table``, ignoring missing values."""
        stats_df = (
            to_long(table.rows)
            .groupBy("index")
            .agg(
                count("*"),
                count("value"),
                stable_mean("value"),
                sqrt(stable_variance("value")),
                F.min("value"),
                F.max("value"),
            )
        )
        summaries = [FeatureSummary(name) for name in table.catalogue.names]
        n_rows = 0
        for index, n_rows, *stats in stats_df.collect():
            summaries[index] = FeatureSummary(table.catalogue.names[index], *stats)
        return cls(n_rows, tuple(summaries))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the statistics to a single JSON file."""
        filesystem.write_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FeatureStats:
        """Load statistics written by :meth:`save`."""
        payload = filesystem.read_json(spark, path)
        return cls(
            payload["n_rows"],
            tuple(FeatureSummary(**summary) for summary in payload["features"]),
        )

    def without_values(self) -> list[str]:
        """Return the names of features that are entirely null in the fitted data."""
        return [summary.feature for summary in self.features if not summary.n_values]

    def indexes_with_values(self) -> list[int]:
        """Return the indexes of features with at least one non-null value in the fitted data."""
        return [
            index for index, summary in enumerate(self.features) if summary.n_values
        ]

    def require_values(self) -> FeatureStats:
        """Return ``self``, or raise ``UnusableDataError`` listing any features that are entirely null."""
        if empty_features := self.without_values():
            raise UnusableDataError(
                f"features without any value: {', '.join(empty_features)}"
            )
        return self

    def after_imputation(self) -> FeatureStats:
        """Derive the statistics of the fitted data after mean imputation, without another pass."""
        adjusted_summaries = [
            (
                replace(s, deviation=s.deviation * math.sqrt(s.n_values / self.n_rows))
                if s.n_values
                else s
            )
            for s in self.features
        ]
        return replace(self, features=tuple(adjusted_summaries))

    def _means(self) -> Column:
        return _double_array(summary.mean for summary in self.features)

    def imputed(self) -> Column:
        """Replace each missing value with the feature's fitted mean."""
        return zip_with("features", self._means(), lambda x, mean: coalesce(x, mean))

    def standardized(self) -> Column:
        """Return ``(x - mean) / deviation``. Missing values stay null, and constant features are only centred."""
        means = self._means()
        stddevs = _double_array(s.deviation or 1.0 for s in self.features)
        return transform("features", lambda x, i: (x - get(means, i)) / get(stddevs, i))

    def standardized_and_filled(self) -> Column:
        """Return ``(x - mean) / deviation``, with 0 for missing values and constant features, so no nulls remain."""
        means = self._means()
        stddevs = _double_array(s.deviation or None for s in self.features)
        return transform(
            "features",
            lambda x, i: coalesce((x - get(means, i)) / get(stddevs, i), lit(0.0)),
        )

    def rescaled(
        self, features: Column | str = "features", low: float = 0.0, high: float = 1.0
    ) -> Column:
        """Min-max scale the fitted range to ``[low, high]``, without clipping. A constant feature maps to ``low``."""
        minima = _double_array(s.minimum for s in self.features)
        ranges = _double_array(
            (s.maximum - s.minimum or 1.0) if s.n_values else None
            for s in self.features
        )
        return transform(
            features,
            lambda x, i: low + (high - low) * ((x - get(minima, i)) / get(ranges, i)),
        )

    def count_outside_range(self) -> Column:
        """Count the values in each row that fall outside their feature's fitted range."""
        minima = _double_array(s.minimum for s in self.features)
        maxima = _double_array(s.maximum for s in self.features)
        return size(
            F.filter(
                "features", lambda x, i: ~x.between(get(minima, i), get(maxima, i))
            )
        )


def standardize(table: FeatureTable) -> FeatureTable:
    """Standardise ``table`` using its own statistics, with 0 for missing values and constant features."""
    return table.with_features(FeatureStats.fit(table).standardized_and_filled())


def scale_to_unit_range(table: FeatureTable) -> FeatureTable:
    """Min-max scale each feature of ``table`` to [0, 1]."""
    return table.with_features(FeatureStats.fit(table).rescaled())
