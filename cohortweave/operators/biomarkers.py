"""Select genes that discriminate cases from controls, and compute pathway scores over gene sets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_intersect,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    get,
    lit,
    map_from_entries,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from cohortweave.execution import collect_bounded
from cohortweave.functions.arrays import array_sum, constant_array
from cohortweave.functions.numeric import divide_or_zero
from cohortweave.operators.expression import (
    SAMPLE_COLUMNS,
    pivot_by_sample,
    compute_zscores_for_genes,
)
from cohortweave.operators.features import LABEL, FeatureCatalogue, FeatureTable
from cohortweave.operators.reshape import to_long, to_wide
from cohortweave.operators.selection import (
    MIN_VARIANCE,
    compute_anova_scores,
    select_top_scores,
    exceeds_variance_threshold,
)

N_BIOMARKERS = 50
# Every sample gets a value for every gene set, so the set names are embedded in the query plan.
MAX_GENE_SETS = 100_000
# Differences between class means within this tolerance are treated as zero.
_DIFFERENCE_TOLERANCE = 1e-9


def score_genes(matrix: DataFrame) -> DataFrame:
    """Compute the variance and ANOVA F-score of each gene in a harmonised matrix."""
    return compute_anova_scores(matrix, "gene", "z")


def rank_genes(
    scores: DataFrame, k: int = N_BIOMARKERS, min_variance: float = MIN_VARIANCE
) -> DataFrame:
    """Return the top ``k`` genes from :func:`score_genes` by F-score, among those above the variance threshold."""
    top_genes = select_top_scores(
        scores.where(exceeds_variance_threshold(min_variance)), "gene", k
    )
    return top_genes.select("gene", "rank_no", "n_values", "f_score")


def collect_gene_sets(lookups: DataFrame) -> DataFrame:
    """Return one row per ``gene_set`` with its distinct member ``genes``."""
    gene_sets = lookups.where((col("kind") == "gene_set") & col("genes").isNotNull())
    return gene_sets.select(
        col("term").alias("gene_set"), array_distinct("genes").alias("genes")
    )


def get_selected_members(
    gene_sets: DataFrame, genes: Sequence[str]
) -> dict[str, list[str]]:
    """Map each gene set, sorted by name, to the subset of ``genes`` that belongs to it."""
    members = gene_sets.select(
        "gene_set", array_intersect(constant_array(genes, "string"), "genes")
    )
    return dict(sorted(collect_bounded(members, MAX_GENE_SETS, "gene sets")))


def build_biomarker_features(
    matrix: DataFrame, genes: Sequence[str], pathways: Mapping[str, Sequence[str]]
) -> FeatureTable:
    """Build one feature row per sample: the z-scores of ``genes`` sorted by name, then one score per pathway.

    A pathway score is the mean of the sample's non-null z-scores for the member genes (see
    :func:`get_selected_members`), or 0 if there are none.
    """
    gene_to_index = {gene: index for index, gene in enumerate(sorted(genes))}
    samples = pivot_by_sample(matrix, list(gene_to_index))

    def compute_pathway_score(indices: Column) -> Column:
        values = array_compact(transform(indices, lambda index: get("features", index)))
        return divide_or_zero(array_sum(values), size(values))

    member_indices = constant_array(
        ([gene_to_index[gene] for gene in members] for members in pathways.values()),
        "array<int>",
    )
    feature_rows = samples.withColumn(
        "features", concat("features", transform(member_indices, compute_pathway_score))
    )
    catalogue = FeatureCatalogue.of("gene", gene_to_index) + FeatureCatalogue.of(
        "pathway", (f"pathway_{name}" for name in pathways)
    )
    return FeatureTable(feature_rows, catalogue, key="sample_id")


def biomarkers_to_long(biomarkers: FeatureTable) -> DataFrame:
    """Unpivot the output of :func:`build_biomarker_features` to long format, with one row per sample and feature."""
    return to_long(biomarkers.rows, SAMPLE_COLUMNS).select(
        "sample_id",
        biomarkers.catalogue.modality_at("index").alias("modality"),
        biomarkers.catalogue.name_at("index").alias("feature"),
        *SAMPLE_COLUMNS[1:],
        col("value").alias("feature_value"),
    )


def biomarkers_from_long(
    long_df: DataFrame, catalogue: FeatureCatalogue
) -> FeatureTable:
    """Pivot long-format rows back into a feature table. This is the inverse of :func:`biomarkers_to_long`."""
    feature_indices = catalogue.to_frame(long_df.sparkSession).withColumn(
        "index", col("position") - 1
    )
    samples = to_wide(
        long_df.join(feature_indices, ["modality", "feature"]),
        SAMPLE_COLUMNS,
        "index",
        "feature_value",
        len(catalogue),
    )
    return FeatureTable(samples, catalogue, key="sample_id")


def score_gene_sets(levels: DataFrame, gene_sets: DataFrame) -> DataFrame:
    """Per sample and gene set, count the members with a z-score and compute their mean z-score (0 if none)."""
    set_names = [
        row.gene_set
        for row in collect_bounded(
            gene_sets.select("gene_set"), MAX_GENE_SETS, "gene sets"
        )
    ]
    members = gene_sets.select("gene_set", explode("genes").alias("gene")).where(
        col("gene") != ""
    )
    zscores = compute_zscores_for_genes(levels, members.select("gene").distinct())
    set_scores = (
        zscores.join(members, "gene", "left")
        .groupBy("sample_id", "gene_set")
        .agg(
            struct(count("z").alias("n_genes"), avg("z").alias("score")).alias("found")
        )
    )
    map_entry = when(col("gene_set").isNotNull(), struct("gene_set", "found"))
    samples = set_scores.groupBy("sample_id").agg(
        map_from_entries(collect_list(map_entry)).alias("by_set")
    )
    set_stats = try_element_at("by_set", "gene_set")
    return samples.withColumn(
        "gene_set", explode(constant_array(set_names, "string"))
    ).select(
        "sample_id",
        "gene_set",
        coalesce(set_stats["n_genes"], lit(0)).alias("n_genes"),
        coalesce(set_stats["score"], lit(0.0)).alias("score"),
    )


def check_replication(matrix: DataFrame) -> DataFrame:
    """Compute each gene's case-control difference in the training and validation cohorts, and whether signs agree."""

    def build_aggregations(role: str) -> list[Column]:
        z = when(col("cohort_role") == role, col("z"))
        case_mean, control_mean = (
            avg(when(col(LABEL) == label, z)) for label in (1, 0)
        )
        return [
            count(z).alias(f"n_{role}"),
            (case_mean - control_mean).alias(f"{role}_difference"),
        ]

    gene_stats = matrix.groupBy("gene").agg(
        *build_aggregations("train"), *build_aggregations("validation")
    )
    train_diff = col("train_difference")
    validation_diff = col("validation_difference")
    both_up = (train_diff > _DIFFERENCE_TOLERANCE) & (
        validation_diff > _DIFFERENCE_TOLERANCE
    )
    both_down = (train_diff < -_DIFFERENCE_TOLERANCE) & (
        validation_diff < -_DIFFERENCE_TOLERANCE
    )
    return gene_stats.withColumn(
        "replicates", coalesce(both_up | both_down, lit(False))
    )
