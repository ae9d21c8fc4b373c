"""Balance any number of classes by interpolating between nearest neighbours (SMOTE, Chawla et al. 2002)."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, get, lit, size, struct, zip_with

from cohortweave.errors import UnusableDataError
from cohortweave.execution import stage
from cohortweave.functions.arrays import constant_array
from cohortweave.functions.draws import DEFAULT_SEED, uniform, uniform_index
from cohortweave.functions.points import SPARSE
from cohortweave.functions.text import format_padded_id
from cohortweave.operators.features import CLASSES, LABEL, FeatureTable
from cohortweave.operators.neighbours import (
    N_NEIGHBOURS,
    NeighbourSearch,
    nearest_neighbours,
    vector_columns,
)
from cohortweave.operators.reshape import union_by_name
from cohortweave.operators.sampling import (
    class_sizes,
    sample_with_replacement,
    shuffle_within_classes,
)
from cohortweave.operators.sparse import interpolate_blocks

Label = int | str


@dataclass(frozen=True)
class ClassQuotas:
    """Oversampling quotas derived from the class ``sizes`` of the ``label`` column, in ascending label order.

    Every class is oversampled to the size of the majority class, except those listed in ``spared``.
    """

    label: str
    sizes: dict[Label, int]
    spared: tuple[Label, ...] = ()

    @classmethod
    def of(cls, df: DataFrame, label_col: str) -> ClassQuotas:
        """Count the rows per class, ignoring null labels. Labels may be numbers or strings."""
        return cls(
            label_col, class_sizes(df.where(col(label_col).isNotNull()), label_col)
        )

    @classmethod
    def binary(cls, df: DataFrame) -> ClassQuotas:
        """Count controls and cases. Both classes are always included, with size 0 if absent."""
        return cls(LABEL, dict.fromkeys(CLASSES, 0) | cls.of(df, LABEL).sizes)

    def sparing(self, max_rows: int) -> ClassQuotas:
        """Return a copy that excludes classes with at most ``max_rows`` rows from oversampling."""
        return replace(
            self,
            spared=tuple(
                label for label in self.shortfalls if self.sizes[label] <= max_rows
            ),
        )

    @property
    def shortfalls(self) -> dict[Label, int]:
        """The number of synthetic rows needed for each oversampled class."""
        max_size = max(self.sizes.values(), default=0)
        return {
            label: max_size - n
            for label, n in self.sizes.items()
            if n < max_size and label not in self.spared
        }

    @property
    def n_synthetic(self) -> int:
        """The total number of synthetic rows across all classes."""
        return sum(self.shortfalls.values())

    @property
    def smallest(self) -> Label:
        """The class with the fewest rows; ties go to the highest label."""
        return min(reversed(self.sizes), key=self.sizes.get)


def synthetic_id(number: Column | str) -> Column:
    """Format a synthetic row number as an ID: ``SMOTE_0000``, ``SMOTE_0001``, and so on."""
    return format_padded_id("SMOTE_", number, 4)


def find_class_neighbours(
    table: FeatureTable,
    k: int = N_NEIGHBOURS,
    search: NeighbourSearch = nearest_neighbours,
) -> DataFrame:
    """Find the ``k`` nearest same-class neighbours of each row in a labelled, scaled table."""
    id_cols = col(table.key).alias("id"), col(LABEL).alias("class_no")
    points = stage(table.rows.select(*id_cols, *vector_columns(table.rows)), "points")
    return search(points, k).withColumnRenamed("id", table.key)


def find_minority_neighbours(
    table: FeatureTable,
    k: int = N_NEIGHBOURS,
    search: NeighbourSearch = nearest_neighbours,
) -> DataFrame:
    """Find the ``k`` nearest same-class neighbours of each minority-class row in a labelled, scaled table."""
    return find_class_neighbours(
        table.where(col(LABEL) == ClassQuotas.binary(table.rows).smallest), k, search
    )


def _generate_random_draws(
    table: FeatureTable, quotas: ClassQuotas, k: int, seed: int
) -> DataFrame:
    """Draw a base row, neighbour rank and interpolation factor for each synthetic row, numbered class by class."""
    end_offsets = constant_array(accumulate(quotas.shortfalls.values()), "bigint")
    class_no = size(F.filter(end_offsets, lambda end: end <= col("id")))
    class_size = get(
        constant_array((quotas.sizes[label] for label in quotas.shortfalls), "bigint"),
        class_no,
    )
    return table.spark.range(quotas.n_synthetic).select(
        col("id").alias("draw_no"),
        class_no.alias("class_no"),
        uniform_index("id", class_size, "base", seed).alias("class_rank"),
        (uniform_index("id", k, "neighbour", seed) + 1).cast("int").alias("rank_no"),
        uniform("id", "gap", seed).alias("gap"),
    )


def generate_synthetic_rows(
    table: FeatureTable,
    quotas: ClassQuotas,
    k: int = N_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    search: NeighbourSearch = nearest_neighbours,
) -> DataFrame:
    """Generate the synthetic rows that fill the ``quotas`` of a scaled table, numbered in ascending label order.

    Each row is interpolated by a random factor ``gap`` between a random row of its class (``base_id``) and a random one
    of that row's ``k`` nearest same-class neighbours (``neighbour_id``). A single neighbour search covers all classes
    and queries only the sampled base rows. Each oversampled class must have more than ``k`` rows.
    """
    for label in quotas.shortfalls:
        if quotas.sizes[label] <= k:
            raise UnusableDataError(
                f"class {label} has {quotas.sizes[label]} rows; growing it takes more than {k}"
            )
    labels = constant_array(
        quotas.shortfalls, table.rows.schema[quotas.label].dataType.simpleString()
    )
    class_no = (array_position(labels, col(quotas.label)) - 1).cast("int")
    vec_cols = vector_columns(table.rows)
    minority = table.rows.where(class_no >= 0).select(
        col(table.key).alias("id"), class_no.alias("class_no"), *vec_cols
    )
    points = stage(
        shuffle_within_classes(minority, "id", "class_no", "minority", seed).rows,
        "points",
    )
    draws = _generate_random_draws(table, quotas, k, seed)
    join_keys = ["class_no", "class_rank"]
    neighbours = search(points, k, queries=points.join(draws, join_keys, "left_semi"))
    targets = points.select(
        col("id").alias("neighbour_id"), struct(*vec_cols).alias("target")
    )
    pairs = (
        draws.join(points, join_keys)
        .join(neighbours, ["id", "rank_no"])
        .join(targets, "neighbour_id")
    )

    gap = col("gap")
    interpolated = {
        "features": zip_with(
            "features",
            "target.features",
            lambda base, target: base + gap * (target - base),
        ),
        SPARSE: interpolate_blocks(col(SPARSE), col("target")[SPARSE], gap),
    }
    return pairs.select(
        synthetic_id("draw_no").alias(table.key),
        get(labels, "class_no").alias(quotas.label),
        col("id").alias("base_id"),
        "neighbour_id",
        gap,
        *[interpolated[name].alias(name) for name in vec_cols],
    )


def append_synthetic_rows(table: FeatureTable, synthetic: DataFrame) -> FeatureTable:
    """Union the real and synthetic rows, adding an ``is_synthetic`` flag."""
    dfs = [
        df.withColumn("is_synthetic", lit(flag))
        for df, flag in ((table.rows, False), (synthetic, True))
    ]
    return table.with_rows(union_by_name(dfs))


def oversample(
    table: FeatureTable,
    quotas: ClassQuotas | None = None,
    k: int = N_NEIGHBOURS,
    seed: int = DEFAULT_SEED,
    search: NeighbourSearch = nearest_neighbours,
) -> FeatureTable:
    """Append the output of :func:`generate_synthetic_rows` to a scaled table, by default balancing cases and controls.

    The remaining metadata columns are null for synthetic rows.
    """
    return append_synthetic_rows(
        table,
        generate_synthetic_rows(
            table, quotas or ClassQuotas.binary(table.rows), k, seed, search
        ),
    )


def sample_donor_metadata(
    metadata: DataFrame,
    n_synthetic: int,
    key: str = "patient_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return metadata for ``n_synthetic`` synthetic IDs, each copied from a random labelled row (``donor_id``)."""
    donors = sample_with_replacement(
        metadata, n_synthetic, key, seed=seed
    ).withColumnRenamed(key, "donor_id")
    metadata_cols = [name for name in metadata.columns if name not in (key, LABEL)]
    return donors.select(synthetic_id("draw_no").alias(key), "donor_id", *metadata_cols)
