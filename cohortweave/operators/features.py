"""Feature table representation: metadata columns, one array of feature values, and a catalogue of feature names.

Using an array keeps query plans the same size for ten features or ten thousand, and feature names do not have to be
valid column names. Missing values in the array are always null, never NaN or infinite.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, get, lit, transform
from pyspark.sql.types import DoubleType, FloatType

from cohortweave.errors import UnusableDataError
from cohortweave.execution import stage
from cohortweave.functions.arrays import (
    prevent_inlining,
    constant_array,
    count_nulls,
    quoted_name,
)
from cohortweave.functions.numeric import finite
from cohortweave.sources.tables import create_local_df

LABEL = "label_binary"
CLASSES = (0, 1)


@dataclass(frozen=True)
class FeatureCatalogue:
    """The name and modality of each feature, in array order."""

    names: tuple[str, ...] = ()
    modalities: tuple[str, ...] = ()

    @classmethod
    def of(cls, modality: str, names: Iterable[str]) -> FeatureCatalogue:
        """Create a catalogue in which all features have the same modality."""
        names = tuple(names)
        return cls(names, (modality,) * len(names))

    @classmethod
    def by_prefix(cls, names: Sequence[str]) -> FeatureCatalogue:
        """Create a catalogue, using the text before the first underscore of each name as its modality."""
        return cls(tuple(names), tuple(name.partition("_")[0] for name in names))

    def __len__(self) -> int:
        return len(self.names)

    def __add__(self, other: FeatureCatalogue) -> FeatureCatalogue:
        return FeatureCatalogue(
            self.names + other.names, self.modalities + other.modalities
        )

    def take(self, indexes: Sequence[int]) -> FeatureCatalogue:
        """Return a catalogue of the features at the given indexes."""
        return FeatureCatalogue(
            tuple(self.names[i] for i in indexes),
            tuple(self.modalities[i] for i in indexes),
        )

    def indexes_of(self, *modalities: str) -> list[int]:
        """Return the indexes of the features that belong to the given modalities."""
        return [
            index
            for index, modality in enumerate(self.modalities)
            if modality in modalities
        ]

    def modality_sizes(self) -> dict[str, int]:
        """Return the number of features per modality."""
        return dict(Counter(self.modalities))

    def name_at(self, index: Column | str) -> Column:
        """Return an expression that looks up the feature name at ``index``."""
        return get(constant_array(self.names, "string"), index)

    def modality_at(self, index: Column | str) -> Column:
        """Return an expression that looks up the feature modality at ``index``."""
        return get(constant_array(self.modalities, "string"), index)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return one ``(feature, modality, position)`` row per feature, with 1-based positions."""
        rows = zip(self.names, self.modalities, range(1, len(self) + 1))
        return create_local_df(
            spark, rows, "feature string, modality string, position int"
        )


@dataclass(frozen=True)
class FeatureTable:
    """A DataFrame with an ``array<double>`` column ``features``, described by ``catalogue`` and unique on ``key``."""

    rows: DataFrame
    catalogue: FeatureCatalogue
    key: str = "patient_id"

    @classmethod
    def from_columns(
        cls, df: DataFrame, names: Sequence[str] | None = None, key: str = "patient_id"
    ) -> FeatureTable:
        """Assemble the named columns (default: all floating-point ones) into an array, keeping the rest as metadata."""
        if names is None:
            names = [
                field.name
                for field in df.schema
                if isinstance(field.dataType, (DoubleType, FloatType))
            ]
        if not names:
            raise UnusableDataError("the table has no feature columns")
        metadata = [quoted_name(name) for name in df.columns if name not in names]
        return cls(
            df.select(*metadata, finite_array(names).alias("features")),
            FeatureCatalogue.by_prefix(names),
            key,
        )

    @property
    def spark(self) -> SparkSession:
        """The SparkSession of the underlying DataFrame."""
        return self.rows.sparkSession

    @property
    def metadata(self) -> list[str]:
        """The names of all columns except ``features``."""
        return [name for name in self.rows.columns if name != "features"]

    def with_rows(self, df: DataFrame) -> FeatureTable:
        """Return a copy backed by ``df``, with the same catalogue and key."""
        return replace(self, rows=df)

    def with_features(self, features: Column) -> FeatureTable:
        """Return a copy with the ``features`` column replaced and the catalogue unchanged."""
        return self.with_rows(self.rows.withColumn("features", features))

    def staged(self, label: str) -> FeatureTable:
        """Materialize the table so that downstream consumers do not recompute it."""
        return self.with_rows(stage(self.rows, label))

    def where(self, condition: Column) -> FeatureTable:
        """Filter rows by ``condition``."""
        return self.with_rows(self.rows.where(condition))

    def labelled(self) -> FeatureTable:
        """Filter to rows labelled as a case or a control."""
        return self.where(col(LABEL).isin(*CLASSES))

    def in_role(self, role: str) -> FeatureTable:
        """Filter to rows from cohorts with the given role."""
        return self.where(col("cohort_role") == role)

    def complete(self) -> FeatureTable:
        """Filter to rows with no missing feature values. Nulls in metadata columns are ignored."""
        return self.where(count_nulls("features") == 0)

    def take(self, indexes: Iterable[int]) -> FeatureTable:
        """Select the features at the given indexes, preserving the table's feature order."""
        index_set = set(indexes)
        if not index_set:
            raise UnusableDataError("no feature is left")
        if len(index_set) == len(self.catalogue):
            return self
        mask = constant_array(
            (index in index_set for index in range(len(self.catalogue))), "boolean"
        )
        selected = self.with_features(
            F.filter("features", lambda _, index: get(mask, index))
        )
        return replace(selected, catalogue=self.catalogue.take(sorted(index_set)))

    def to_columns(self, suffix: str = "") -> DataFrame:
        """Return the metadata columns followed by one column per feature, named after the feature plus ``suffix``."""
        exprs = [
            f"features[{i}] AS {quoted_name(name + suffix)}"
            for i, name in enumerate(self.catalogue.names)
        ]
        df = self.rows.withColumn("features", prevent_inlining(col("features")))
        return df.selectExpr(*map(quoted_name, self.metadata), *exprs)


def is_labelled_training_row() -> Column:
    """Return a predicate matching rows from a training cohort that are labelled as a case or a control."""
    return coalesce(
        (col("cohort_role") == "train") & col(LABEL).isin(*CLASSES), lit(False)
    )


def finite_array(names: Sequence[str]) -> Column:
    """Combine the named numeric columns into an array of doubles, replacing non-finite values with null."""
    values = expr(
        f"array({', '.join(f'CAST({quoted_name(name)} AS DOUBLE)' for name in names)})"
    )
    return transform(values, finite)
