"""From measured probes to one standardised matrix on the genes that all cohorts share.

All tables are in long form and all cohorts share one plan. Jobs that stage their levels move them as blocks. Rows
are dealt out by slices of cohorts or by gene, so a cohort that holds much of the data spreads over the cluster like any
other. Windows over a cohort see one row per gene, which its platform bounds.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    log2,
    pmod,
    row_number,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortweave.execution import collect_bounded, repartition_if_small, stage
from cohortweave.functions.numeric import finite
from cohortweave.functions.text import trim_whitespace
from cohortweave.operators.blocks import (
    LEVELS_SCHEMA,
    SLICE_KEY,
    Cells,
    StagedLevels,
    pack_cell_blocks,
    pack_level_blocks,
)
from cohortweave.operators.ordering import keep_last
from cohortweave.operators.packing import to_wide_packed
from cohortweave.operators.reshape import union_by_name
from cohortweave.sources.tables import StudyTables, create_local_df

# What annotation tables write where a probe has no gene.
MISSING_GENE_MARKERS = ("", "---", "NA")
# A cohort with a level above this is taken to be on a linear scale; lower levels are raised to the floor for the log.
LINEAR_SCALE_THRESHOLD = 100.0
LOG_FLOOR = 1.0
MIN_STDDEV = 1e-9
TOP_GENES = 5000
# Far more gene names than any genome has.
MAX_GENES = 1_000_000

SAMPLE_COLUMNS = ("sample_id", "dataset", "cohort_role", "diagnosis", "label_binary")

_SAMPLE_KEY = ("dataset", "sample_id")
_SAMPLES_PER_SLICE = 256
_CELLS_PER_SLICE = 2**20


@dataclass(frozen=True)
class Measurements:
    """Measured cells with what is needed to interpret them.

    ``cells``: dataset, sample_id, probe_id, intensity. ``annotation``: one gene per platform and probe_id.
    ``samples``: one row per enrolled dataset and sample_id, with its platform.
    """

    cells: DataFrame
    annotation: DataFrame
    samples: DataFrame

    @classmethod
    def of_study(cls, tables: StudyTables) -> Measurements:
        """The loaded cohorts of a study."""
        annotation = resolve_annotation(tables["probe_genes"], order=["row_no"])
        samples = (
            tables["cohort_samples"]
            .join(tables["cohorts"], "dataset")
            .select("dataset", "sample_id", "platform")
        )
        # Unless staged, the samples are estimated at the product of both tables, and the join picks the wrong side.
        return cls(tables["expression_cells"], annotation, stage(samples, "samples"))

    def of_cohorts(self, cohorts: DataFrame) -> Measurements:
        """Only the datasets that ``cohorts`` lists."""
        return replace(self, samples=self.samples.join(cohorts, "dataset", "left_semi"))

    def without_cohorts(self, cohorts: DataFrame) -> Measurements:
        """All but the datasets that ``cohorts`` lists."""
        return replace(self, samples=self.samples.join(cohorts, "dataset", "left_anti"))


def resolve_annotation(listed: DataFrame, order: Sequence[str]) -> DataFrame:
    """One gene per platform and probe: that of the last row in ``order`` that names a real one."""
    cleaned = listed.select(
        "platform",
        trim_whitespace("probe_id").alias("probe_id"),
        trim_whitespace("gene").alias("gene"),
        *order,
    )
    usable = cleaned.where(
        (col("probe_id") != "") & ~col("gene").isin(*MISSING_GENE_MARKERS)
    )
    return keep_last(usable, ["platform", "probe_id"], order).drop(*order)


def filter_genes(rows: DataFrame, genes: Sequence[str]) -> DataFrame:
    """The rows whose ``gene`` is one of ``genes``, by a filter that reaches the scan of a stored table."""
    return rows.where(col("gene").isin(list(genes)))


def _compute_slice_counts(measured: Measurements) -> DataFrame:
    """Per enrolled cohort, the ``n_slices`` that bound both the samples and the annotated cells of a slice; staged."""
    widths = measured.annotation.groupBy("platform").agg(count("*").alias("n_probes"))
    n_cells = F.sum(
        greatest("n_probes", lit(_CELLS_PER_SLICE // _SAMPLES_PER_SLICE)) * col("count")
    )
    cohorts = (
        measured.samples.groupBy("dataset", "platform")
        .count()
        .join(widths, "platform")
        .groupBy("dataset")
    )
    return stage(
        cohorts.agg(ceil(n_cells / _CELLS_PER_SLICE).alias("n_slices")), "cohorts"
    )


def _assign_slices(rows: DataFrame, counts: DataFrame) -> DataFrame:
    slice_no = pmod(xxhash64("sample_id"), "n_slices").cast("int")
    return rows.join(counts, "dataset").select(
        *rows.columns, slice_no.alias("slice_no")
    )


def compute_gene_levels(measured: Measurements, by_cohort: bool = True) -> DataFrame:
    """Per enrolled sample and gene, the mean of the finite intensities of the gene's probes, and their number.

    With ``by_cohort`` the levels come out in slices of their cohort, so that an aggregation by cohort and gene shrinks
    before its own shuffle. That costs a second shuffle of the cells if the samples are too many to broadcast.
    """
    # Saying that genes are never null keeps the plan the same for all readers, so that they share one shuffle.
    annotation = measured.annotation.where(col("gene").isNotNull())
    cells = (
        _assign_slices(measured.cells, _compute_slice_counts(measured))
        if by_cohort
        else repartition_if_small(measured.cells, by=_SAMPLE_KEY)
    )
    mapped = cells.join(measured.samples, ["dataset", "sample_id"]).join(
        annotation, ["platform", "probe_id"]
    )
    keys = ["sample_id", "gene", "dataset"]
    intensity = finite("intensity")
    grouped = (
        mapped.repartition(*SLICE_KEY).groupBy(*keys, "slice_no")
        if by_cohort
        else mapped.groupBy(*keys)
    )
    return grouped.agg(
        avg(intensity).alias("gene_level"), count(intensity).alias("n_values")
    ).drop("slice_no")


def _average_slice(key: tuple, blocks: pa.Table, platforms: pa.Table) -> pa.Table:
    """The blocks of a slice's levels, from those of its cells and from each platform's samples, probes and genes."""
    if not (len(blocks) and len(platforms)):
        return LEVELS_SCHEMA.empty_table()
    cells = Cells.of(blocks)
    genes = pc.unique(pc.struct_field(pc.list_flatten(platforms["annotation"]), "gene"))
    samples, places, intensities = cells.samples.dictionary, [], []
    for enrolled, annotation in zip(platforms["enrolled"], platforms["annotation"]):
        found, probe_nos = cells.among(
            enrolled.values, annotation.values.field("probe_id")
        )
        gene_nos = (
            pc.index_in(annotation.values.field("gene"), genes)
            .to_numpy()
            .astype(np.int64)
        )
        places.append(
            gene_nos[probe_nos] * len(samples) + cells.samples.indices.to_numpy()[found]
        )
        intensities.append(cells.intensities[found])
    (places, owners), intensities = np.unique(
        np.concatenate(places), return_inverse=True
    ), np.concatenate(intensities)
    if not len(places):
        return LEVELS_SCHEMA.empty_table()
    known = np.isfinite(intensities)
    sums, counts = (
        np.bincount(owners[known], weights, len(places))
        for weights in (intensities[known], None)
    )
    return pack_level_blocks(
        key, samples, genes, places, sums / np.where(counts, counts, np.nan)
    )


def compute_packed_gene_levels(measured: Measurements) -> StagedLevels:
    """The :func:`gene_levels` staged as blocks, computed with the help of Python workers.

    The cells are shuffled once, as blocks, and each slice of a cohort meets its samples and its platform's probes.
    """
    counts = _compute_slice_counts(measured)
    cells = _assign_slices(
        measured.cells.select(*_SAMPLE_KEY, "probe_id", "intensity"), counts
    )
    probes = measured.annotation.where(col("gene").isNotNull()).groupBy("platform")
    probes = probes.agg(collect_list(struct("probe_id", "gene")).alias("annotation"))
    samples = _assign_slices(
        measured.samples.select(*_SAMPLE_KEY, "platform"), counts
    ).groupBy(*SLICE_KEY, "platform")
    platforms = samples.agg(collect_list("sample_id").alias("enrolled")).join(
        probes, "platform"
    )
    slices = (
        pack_cell_blocks(cells)
        .groupBy(*SLICE_KEY)
        .cogroup(platforms.groupBy(*SLICE_KEY))
    )
    return StagedLevels.stage(
        slices.applyInArrow(_average_slice, from_arrow_schema(LEVELS_SCHEMA))
    )


def _log2_level() -> Column:
    level = col("gene_level")
    return log2(when(level < LOG_FLOOR, LOG_FLOOR).otherwise(level))


def compute_gene_statistics(
    levels: DataFrame,
    linear_above: float = LINEAR_SCALE_THRESHOLD,
    skip_gaps: bool = True,
) -> DataFrame:
    """Per cohort and gene: ``was_logged``, and the ``mean``, ``deviation`` and ``gene_variance`` on that scale.

    Moments are taken on both scales at once and the cohort's is picked afterwards, which saves a pass over the
    levels. ``deviation`` is that of the population, ``gene_variance`` that of a sample. Without ``skip_gaps`` one
    missing level leaves the gene without a deviation, and so without z values, in its whole cohort.
    """

    def moments(value: Column) -> Column:
        return struct(avg(value).alias("mean"), var_pop(value).alias("variance"))

    level, n = col("gene_level"), col("n")
    both = levels.groupBy("dataset", "gene").agg(
        count(level).alias("n"),
        count("*").alias("n_samples"),
        F.max(level).alias("highest"),
        moments(level).alias("linear"),
        moments(_log2_level()).alias("logged"),
    )
    was_logged = coalesce(
        F.max("highest").over(Window.partitionBy("dataset")) > linear_above, lit(False)
    )
    chosen = when(col("was_logged"), col("logged")).otherwise(col("linear"))
    return both.withColumn("was_logged", was_logged).select(
        "dataset",
        "gene",
        "was_logged",
        chosen["mean"].alias("mean"),
        when(lit(skip_gaps) | (n == col("n_samples")), sqrt(chosen["variance"])).alias(
            "deviation"
        ),
        when(n > 1, chosen["variance"] * n / (n - 1)).alias("gene_variance"),
    )


def _select_scaling_params(statistics: DataFrame) -> DataFrame:
    return statistics.select("dataset", "gene", "was_logged", "mean", "deviation")


def _standardize_levels(joined: DataFrame, carried: Sequence[str] = ()) -> DataFrame:
    scaled = when(col("was_logged"), _log2_level()).otherwise(col("gene_level"))
    z = when(
        col("deviation") >= MIN_STDDEV,
        (col("scaled_level") - col("mean")) / col("deviation"),
    )
    joined = joined.withColumn("scaled_level", scaled)
    return joined.select(
        "sample_id",
        "gene",
        "dataset",
        "was_logged",
        "scaled_level",
        z.alias("z"),
        *carried,
    )


def compute_zscores(levels: DataFrame, statistics: DataFrame) -> DataFrame:
    """The levels of the genes in ``statistics`` on their cohort's scale, and standardised within cohort and gene.

    ``z`` is null for a missing level and for a gene that does not vary.
    """
    values = levels.select(*_SAMPLE_KEY, "gene", "gene_level")
    return _standardize_levels(
        values.join(_select_scaling_params(statistics), ["dataset", "gene"])
    )


def compute_packed_zscores(
    levels: StagedLevels, statistics: DataFrame, samples: DataFrame | None = None
) -> DataFrame:
    """The :func:`zscores` of staged ``levels``; if ``samples`` are given, only theirs and with their further columns.

    Rows come out slice by slice, so they shrink before a shuffle by sample, and need none to be stored by cohort.
    """
    samples = levels.samples() if samples is None else samples
    return _standardize_levels(
        levels.join(samples, _select_scaling_params(statistics)),
        samples.drop(*_SAMPLE_KEY).columns,
    )


def count_zscores(levels: StagedLevels, statistics: DataFrame) -> DataFrame:
    """Per cohort, the ``n_samples`` of its :func:`packed_zscores` and the ``n_values`` that are not null."""
    return levels.sizes(statistics, col("deviation") >= MIN_STDDEV)


def compute_packed_zscores_for_genes(
    levels: StagedLevels,
    statistics: DataFrame,
    genes: Sequence[str],
    samples: DataFrame | None = None,
) -> DataFrame:
    """The :func:`packed_zscores` of the named genes, for which alone ``levels`` and staged ``statistics`` are read."""
    wanted = replace(levels, blocks=filter_genes(levels.blocks, genes))
    return compute_packed_zscores(wanted, filter_genes(statistics, genes), samples)


def compute_zscores_for_genes(levels: DataFrame, genes: DataFrame) -> DataFrame:
    """The :func:`zscores` of some distinct ``genes`` only, and a row under an empty name for samples with others.

    All other genes shrink to each sample's highest level, since nothing else about them affects a cohort's scale.
    """
    marked = levels.join(
        genes.select("gene", col("gene").alias("wanted")), "gene", "left"
    )
    folded = marked.groupBy(
        "sample_id", coalesce("wanted", lit("")).alias("gene"), "dataset"
    )
    few = stage(folded.agg(F.max("gene_level").alias("gene_level")), "levels")
    return compute_zscores(few, compute_gene_statistics(few))


def select_most_variable_genes(
    statistics: DataFrame, n_genes: int = TOP_GENES
) -> DataFrame:
    """The statistics of each cohort's ``n_genes`` genes of highest variance, with ``rank_no``.

    Variance is compared before standardising, which would make it the same for all genes, and rounded so that the
    order of summation cannot decide a rank.
    """
    order = Window.partitionBy("dataset").orderBy(
        F.round("gene_variance", 9).desc_nulls_last(), "gene"
    )
    return statistics.withColumn("rank_no", row_number().over(order)).where(
        col("rank_no") <= n_genes
    )


def _count_cohorts(kept: DataFrame) -> Column:
    return kept.where(col("rank_no") == 1).agg(count("*")).scalar()


def get_shared_genes(kept: DataFrame) -> list[str]:
    """The sorted genes that every cohort of :func:`most_variable` keeps: never more than one cohort's list."""
    counts = kept.groupBy("gene").agg(
        count("*").alias("n"), count_if(col("rank_no") == 1).alias("n_first")
    )
    genes = collect_bounded(counts, MAX_GENES, "distinct genes")
    n_cohorts = sum(row.n_first for row in genes)
    return sorted(row.gene for row in genes if row.n == n_cohorts)


def compute_gene_overlap(kept: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Per gene of :func:`most_variable`, how many cohorts and platforms keep it, and whether all cohorts do."""
    by_platform = (
        kept.join(cohorts.select("dataset", "platform"), "dataset")
        .groupBy("gene", "platform")
        .count()
    )
    genes = by_platform.groupBy("gene").agg(
        F.sum("count").alias("n_cohorts"), count("*").alias("n_platforms")
    )
    return genes.withColumn("is_common", col("n_cohorts") == _count_cohorts(kept))


def compute_labelled_zscores(
    levels: StagedLevels, statistics: DataFrame, genes: Sequence[str], labels: DataFrame
) -> DataFrame:
    """The z values for ``genes`` of the samples that have a binary target, with their ``labels``."""
    targets = labels.where(col("label_binary").isNotNull()).select(*SAMPLE_COLUMNS)
    return compute_packed_zscores_for_genes(levels, statistics, genes, targets).select(
        "sample_id", "gene", *SAMPLE_COLUMNS[1:], "z"
    )


def stage_levels(
    measured: Measurements, n_genes: int = TOP_GENES
) -> tuple[StagedLevels, DataFrame]:
    """The :func:`gene_levels`, and the statistics of each cohort's :func:`most_variable` genes, both staged."""
    levels = compute_packed_gene_levels(measured)
    return levels, stage(
        select_most_variable_genes(compute_gene_statistics(levels.values()), n_genes),
        "kept-genes",
    )


def harmonize(
    measured: Measurements, labels: DataFrame, n_genes: int = TOP_GENES
) -> DataFrame:
    """All cohorts as one labelled, standardised matrix on the variable genes that they share.

    Samples without a target count in the statistics and are dropped only at the end. The cells are scanned, joined
    and shuffled once; the z values come from the staged levels of the shared genes.
    """
    levels, kept = stage_levels(measured, n_genes)
    return compute_labelled_zscores(levels, kept, get_shared_genes(kept), labels)


def merge_matrices(preferred: DataFrame, other: DataFrame) -> DataFrame:
    """Two stored matrices as one, on the genes of every one that has any. A sample in both keeps ``preferred`` rows.

    A matrix has no more genes than a cohort keeps, so their names are few.
    """
    listed = [
        {row.gene for row in matrix.select("gene").distinct().collect()}
        for matrix in (preferred, other)
    ]
    shared = listed[0] & listed[1] if all(listed) else listed[0] | listed[1]
    added = other.join(
        preferred.select("dataset", "sample_id").distinct(),
        ["dataset", "sample_id"],
        "left_anti",
    )
    return filter_genes(union_by_name([preferred, added]), sorted(shared))


def pivot_by_sample(matrix: DataFrame, genes: Sequence[str]) -> DataFrame:
    """One row per sample of a harmonised matrix, with its z for each of ``genes`` in the array ``features``."""
    places = create_local_df(
        matrix.sparkSession, zip(genes, range(len(genes))), "gene string, index int"
    )
    return to_wide_packed(
        matrix.join(places, "gene", "left"), SAMPLE_COLUMNS, "index", "z", len(genes)
    )
