"""Queries on the loaded gene-expression cohorts: labels, gene expression levels and biomarkers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, try_element_at

from cohortweave.execution import new_scratch_path, stage
from cohortweave.operators import biomarkers, expression, labels
from cohortweave.operators.expression import Measurements
from cohortweave.plans.biomarkers import build_biomarker_table
from cohortweave.plans.cohort_store import CohortStore
from cohortweave.plans.cohorts import build_harmonized_matrix, compute_harmonized_matrix
from cohortweave.plans.diagnoses import (
    balance_classes,
    diagnose_held_out,
    diagnosed_biomarkers,
)
from cohortweave.plans.gene_space import build_gene_space
from cohortweave.sources.cohort_export import (
    read_cohort_matrices,
    write_cohort_matrices,
)
from cohortweave.sources.tables import StudyTables


def _levels(spark: SparkSession, data_dir: str, by_cohort: bool = True) -> DataFrame:
    return expression.compute_gene_levels(
        Measurements.of_study(StudyTables(spark, data_dir)), by_cohort
    )


def canonical_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each sample to a diagnosis and a binary target using its cohort's label rules."""
    tables = StudyTables(spark, data_dir)
    return labels.label_samples(tables["cohort_samples"], tables["cohorts"])


def label_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cohort's distinct raw labels and those that have no mapping rule."""
    tables = StudyTables(spark, data_dir)
    return labels.summarize_label_vocabulary(
        tables["cohort_samples"], tables["cohorts"]
    )


def collapse_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average probe intensities into one expression level per sample and gene."""
    return _levels(spark, data_dir, by_cohort=False)


def gene_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gene z-scores within each cohort, first log-transforming cohorts that appear to be on a linear scale."""
    levels = _levels(spark, data_dir)
    return expression.compute_zscores(
        levels, expression.compute_gene_statistics(levels)
    )


def top_variable_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 5,000 highest-variance genes of each cohort."""
    top_genes = expression.select_most_variable_genes(
        expression.compute_gene_statistics(_levels(spark, data_dir))
    )
    return top_genes.select("dataset", "gene", "rank_no", "gene_variance")


def common_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cohorts and platforms in which each gene is a top variable gene, and flag genes common to all."""
    top_genes = stage(
        top_variable_genes(spark, data_dir).drop("gene_variance"), "kept-genes"
    )
    return expression.compute_gene_overlap(
        top_genes, StudyTables(spark, data_dir)["cohorts"]
    )


def harmonize_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all loaded cohorts into one labelled, standardised matrix of their shared variable genes."""
    return build_harmonized_matrix(
        StudyTables(spark, data_dir), new_scratch_path(spark, "harmonized")
    ).read()


def biomarker_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 genes by case-control ANOVA F-score across all cohorts."""
    return biomarkers.rank_genes(
        biomarkers.score_genes(compute_harmonized_matrix(StudyTables(spark, data_dir)))
    )


def biomarker_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's values for the top 50 genes and the pathway scores computed from them."""
    tables = StudyTables(spark, data_dir)
    matrix = stage(compute_harmonized_matrix(tables), "matrix")
    return build_biomarker_table(
        matrix, tables["lookups"], new_scratch_path(spark, "biomarkers")
    ).read()


def pathway_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each sample on each gene set using all measured member genes, regardless of feature selection."""
    gene_sets = biomarkers.collect_gene_sets(StudyTables(spark, data_dir)["lookups"])
    return biomarkers.score_gene_sets(
        _levels(spark, data_dir, by_cohort=False), gene_sets
    )


def biomarker_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each gene's case-control difference in the training cohorts replicates in the held-out cohorts."""
    return biomarkers.check_replication(
        compute_harmonized_matrix(StudyTables(spark, data_dir))
    )


def balance_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the diagnosis classes by synthetically oversampling the diagnosed samples on the top 50 genes."""
    samples = diagnosed_biomarkers(StudyTables(spark, data_dir))
    balanced = balance_classes(
        samples, "diagnosis", new_scratch_path(spark, "diagnoses")
    ).read()
    return balanced.select(
        "sample_id",
        "is_synthetic",
        "diagnosis",
        "base_id",
        "neighbour_id",
        "gap",
        "features",
    )


def diagnosis_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out sample's diagnosis with a model fitted on the class-balanced training cohorts."""
    return diagnose_held_out(
        StudyTables(spark, data_dir), new_scratch_path(spark, "diagnosed")
    ).read()


def gene_space_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings of the top eight principal components over the union of the cohorts' selected genes."""
    measurements = Measurements.of_study(StudyTables(spark, data_dir))
    return build_gene_space(measurements, new_scratch_path(spark, "gene-space")).read()


def export_cohort_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each cohort as a samples-by-genes CSV table and read the export back."""
    export_dir = new_scratch_path(spark, "export")
    write_cohort_matrices(_levels(spark, data_dir), export_dir)
    return read_cohort_matrices(spark, export_dir).select(
        "dataset",
        "sample_id",
        get("genes", 0).alias("first_gene"),
        try_element_at("genes", lit(-1)).alias("last_gene"),
        "gene_levels",
    )


def append_new_cohorts(
    spark: SparkSession, data_dir: str, first_load_before: date = date(2019, 1, 1)
) -> DataFrame:
    """Load the early releases into a cohort store, incrementally append the rest, and list the stored cohorts."""
    tables = StudyTables(spark, data_dir)
    measurements = Measurements.of_study(tables)
    store = CohortStore(spark, new_scratch_path(spark, "cohort-store"))
    store.append(
        measurements.of_cohorts(
            tables["cohorts"].where(col("released_on") < first_load_before)
        )
    )
    store.append(measurements)
    return store.cohorts()
