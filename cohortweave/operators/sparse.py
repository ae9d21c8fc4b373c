"""Features that are zero for most patients, such as one per variant, kept as their non-zero entries alone.

A row's *block* of such features is the struct column ``sparse``. Its ``entries`` are pairs of ``index`` and ``value``
by ascending index, and its ``presence`` is 1, or 0 if the whole block is missing, as for a patient without genotypes.

Standardising would fill a block, since zero becomes ``-mean / deviation``. That number is the same for all rows, so it
is kept once, as the feature's ``baseline`` in the catalogue, and a standardised feature is::

    its entry's value, or 0 without an entry, plus presence * baseline

A standardised block also holds its ``overlap``: the product of the baseline with the entries, plus half the presence
times the baseline's squared length. Distances follow from it without the baseline. All three parts are linear, so a
row between two others has the same form.

The catalogue is a table. Only the conversions to dense form hold a value for each feature in one place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    inline,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    try_divide,
    try_element_at,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from cohortweave.execution import collect_bounded, stage
from cohortweave.functions.arrays import array_sum, prevent_inlining, constant_array
from cohortweave.functions.matrices import row_blocks, to_list_array
from cohortweave.functions.numeric import moments
from cohortweave.functions.points import SPARSE, Points
from cohortweave.operators.features import LABEL, FeatureCatalogue, FeatureTable
from cohortweave.operators.sampling import class_sizes
from cohortweave.operators.scaling import FeatureSummary
from cohortweave.operators.selection import (
    select_top_scores,
    compute_anova_from_moments,
)

ENTRIES_TYPE = "array<struct<index: bigint, value: double>>"


def _make_entry(index: Column, value: Column) -> Column:
    return struct(index.cast("bigint").alias("index"), value.alias("value"))


def _entries_column() -> Column:
    return col(SPARSE)["entries"]


def _presence_column() -> Column:
    return col(SPARSE)["presence"]


def collect_entries(index: str, value: str) -> Column:
    """Aggregate: a group's values that are neither null nor zero, as entries. A group may hold each index once."""
    return sort_array(
        collect_list(when(col(value) != 0, _make_entry(col(index), col(value))))
    )


def make_sparse_block(entries: Column | str, is_present: Column) -> Column:
    """A block that is not standardised yet. Null entries count as none."""
    entries = coalesce(entries, array().cast(ENTRIES_TYPE))
    return struct(entries.alias("entries"), is_present.cast("double").alias("presence"))


def interpolate_blocks(base: Column, target: Column, gap: Column) -> Column:
    """The standardised block at ``gap`` of the way from ``base`` to ``target``. It has the entries of both."""

    def step(start: Column, end: Column) -> Column:
        start = coalesce(start, lit(0.0))
        end = coalesce(end, lit(0.0))
        return start + gap * (end - start)

    by_index = (map_from_entries(side["entries"]) for side in (base, target))
    mixed = map_entries(map_zip_with(*by_index, lambda _, start, end: step(start, end)))
    entries = sort_array(
        transform(mixed, lambda pair: _make_entry(pair["key"], pair["value"]))
    ).alias("entries")
    return struct(
        entries,
        *[
            step(base[part], target[part]).alias(part)
            for part in ("presence", "overlap")
        ],
    )


def densify_features(baselines: Sequence[float], position: int) -> Column:
    """The dense ``features`` with all those of the standardised block inserted at ``position``, in small batches."""
    baselines = np.array(baselines, float)

    def fill(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for features, blocks in batches:
            points = Points.of(pa.table({"features": features, SPARSE: blocks}))
            for rows in row_blocks(len(points), len(baselines)):
                some = points[rows]
                values = np.outer(some.sparse.presence, baselines) + 0.0
                entries = some.sparse.entries
                values[
                    np.repeat(np.arange(len(some)), entries.lengths), entries.indexes
                ] += entries.values
                values = np.hstack(
                    [some.dense[:, :position], values, some.dense[:, position:]]
                )
                yield to_list_array(
                    values.ravel(), np.full(len(values), values.shape[1])
                )

    return arrow_udf(fill, "array<double>")("features", SPARSE)


def moments_with_zeros(n_rows: Column) -> list[Column]:
    """From the :func:`~cohortweave.functions.numeric.moments` of a feature's entries, those of all ``n_rows``."""
    n, mean, variance = (coalesce(name, lit(0)) for name in ("n", "mean", "variance"))
    share = try_divide(n, n_rows)
    spread = share * variance + share * (1 - share) * mean**2
    return [n_rows.alias("n"), (share * mean).alias("mean"), spread.alias("variance")]


@dataclass(frozen=True)
class SparseTable:
    """A ``dense`` table whose rows also have a block of ``width`` sparse features.

    ``catalogue`` has the ``index``, from 0, and the name (``feature``) of each. They are all of one ``modality``.
    """

    dense: FeatureTable
    catalogue: DataFrame
    width: int
    modality: str

    @property
    def rows(self) -> DataFrame:
        """The metadata, the dense ``features`` and the ``sparse`` block."""
        return self.dense.rows

    def with_rows(self, rows: DataFrame) -> SparseTable:
        """Other rows with the same features."""
        return replace(self, dense=self.dense.with_rows(rows))

    def where(self, condition: Column) -> SparseTable:
        """The rows that meet a condition."""
        return self.with_rows(self.rows.where(condition))

    def staged(self, label: str) -> SparseTable:
        """The same table, computed once for all its later readers."""
        return self.with_rows(stage(self.rows, label))

    def statistics(self) -> DataFrame:
        """The catalogue with each feature's ``n_entries``, ``mean`` and population ``deviation``, zeros included.

        Rows whose block is missing do not count. The work grows with the entries, not with rows times features.
        """
        present = self.rows.where(_presence_column() == 1)
        seen = (
            present.select(inline(_entries_column()))
            .groupBy("index")
            .agg(*moments("value"))
        )
        _, mean, variance = moments_with_zeros(lit(present.count()))
        figures = (
            coalesce("n", lit(0)).alias("n_entries"),
            mean,
            sqrt(variance).alias("deviation"),
        )
        names = self.catalogue.select("index", "feature")
        return names.join(seen, "index", "left").select(*names.columns, *figures)

    def summaries(self, limit: int) -> list[FeatureSummary]:
        """The :meth:`statistics` of at most ``limit`` features by index, with their ranges, as for dense ones."""
        present = self.rows.where(_presence_column() == 1)
        ranges = (
            present.select(inline(_entries_column()))
            .groupBy("index")
            .agg(F.min("value"), F.max("value"))
        )
        listed = collect_bounded(
            self.statistics().join(ranges, "index", "left"), limit, "sparse features"
        )
        summaries, n_rows = [], present.count()
        for _, feature, n_entries, mean, deviation, *ends in sorted(listed):
            ends = (ends if n_entries else []) + ([0.0] if n_entries < n_rows else [])
            lowest = min(ends, default=None)
            highest = max(ends, default=None)
            summaries.append(
                FeatureSummary(feature, n_rows, mean, deviation, lowest, highest)
            )
        return summaries

    def scores(self) -> DataFrame:
        """The :func:`~cohortweave.operators.selection.anova_scores` of each ``index`` on the labelled rows.

        Standardising leaves the F-scores alone, since it only shifts and stretches the rows whose block is present.
        """
        labelled = self.rows.where((_presence_column() == 1) & col(LABEL).isNotNull())
        sizes = [
            {LABEL: label, "n_rows": n_rows}
            for label, n_rows in class_sizes(labelled).items()
        ]
        grid = self.catalogue.select(
            "index",
            inline(constant_array(sizes, f"struct<{LABEL}: int, n_rows: bigint>")),
        )
        seen = (
            labelled.select(LABEL, inline(_entries_column()))
            .groupBy("index", LABEL)
            .agg(*moments("value"))
        )
        classes = grid.join(seen, ["index", LABEL], "left").select(
            "index", *moments_with_zeros(col("n_rows"))
        )
        return compute_anova_from_moments(classes, "index")

    def strongest(self, k: int) -> list[int]:
        """The indexes of the ``k`` features with the best :meth:`scores`, ascending."""
        return sorted(
            row["index"]
            for row in select_top_scores(self.scores(), "index", k)
            .select("index")
            .collect()
        )

    def standardized(self, statistics: DataFrame) -> SparseTable:
        """The blocks standardised by the :meth:`statistics` of some rows, which join the catalogue with a ``baseline``.

        As for dense features, a missing block and a feature that was constant stand for zeros. The rows are read twice.
        """
        varies = col("deviation") > 0
        key = self.dense.key
        baseline = when(varies, -col("mean") / col("deviation")).otherwise(0.0)
        catalogue = stage(
            statistics.withColumn("baseline", baseline), "sparse-statistics"
        )
        squared_length = catalogue.agg(F.sum(col("baseline") ** 2)).first()[0] or 0.0

        cells = self.rows.select(key, inline(_entries_column())).join(
            catalogue.where(varies), "index"
        )
        cell = struct(
            _make_entry(col("index"), col("value") / col("deviation")).alias("entry"),
            "baseline",
        )
        scaled = cells.groupBy(key).agg(sort_array(collect_list(cell)).alias("cells"))
        product = array_sum(
            transform("cells", lambda one: one["entry"]["value"] * one["baseline"])
        )
        overlap = coalesce(product, lit(0.0)) + _presence_column() * squared_length / 2
        block = make_sparse_block("cells.entry", _presence_column()).withField(
            "overlap", overlap
        )
        rows = (
            self.rows.join(scaled, key, "left")
            .withColumn(SPARSE, block)
            .select(*self.rows.columns)
        )
        return replace(self.with_rows(rows), catalogue=catalogue)

    def densified(self, indexes: Sequence[int]) -> FeatureTable:
        """A standardised table as a dense one, in which the chosen sparse features follow the others."""
        wanted = constant_array(sorted(indexes), "bigint")
        listed = self.catalogue.where(array_contains(wanted, col("index"))).select(
            "index", "feature", "baseline"
        )
        chosen = sorted(collect_bounded(listed, len(indexes), "chosen features"))

        def value(index: Column, baseline: Column) -> Column:
            return (
                coalesce(try_element_at("by_index", index), lit(0.0))
                + _presence_column() * baseline
            )

        values = zip_with(
            wanted, constant_array((row.baseline for row in chosen), "double"), value
        )
        rows = self.rows.withColumn(
            "by_index", prevent_inlining(map_from_entries(_entries_column()))
        )
        rows = rows.withColumn("features", concat("features", values)).drop(
            "by_index", SPARSE
        )
        catalogue = self.dense.catalogue + FeatureCatalogue.of(
            self.modality, (row.feature for row in chosen)
        )
        return FeatureTable(rows, catalogue, self.dense.key)

    def vectors(self) -> Column:
        """Each row as a sparse MLlib vector: the dense features, the presence, and then the entries.

        A linear model on these can express any linear model on the standardised features. SQL has no constructor for
        such vectors, but reads them from JSON, which keeps the rows inside the JVM.
        """
        n_leading = len(self.dense.catalogue) + 1
        indexes = transform(_entries_column(), lambda entry: entry["index"] + n_leading)
        parts = struct(
            lit(0).alias("type"),
            lit(n_leading + self.width).alias("size"),
            concat(constant_array(range(n_leading), "bigint"), indexes).alias(
                "indices"
            ),
            concat(
                "features", array(_presence_column()), _entries_column()["value"]
            ).alias("values"),
        )
        document = to_json(struct(parts.alias("vector")))
        return from_json(document, StructType().add("vector", VectorUDT()))["vector"]
