"""Queries on variant associations and genotypes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortweave.execution import run_concurrently, new_scratch_path, stage
from cohortweave.operators import variants
from cohortweave.operators.labels import UNKNOWN, label_samples
from cohortweave.operators.quantiles import describe
from cohortweave.plans.variants import FindingStore, build_risk_table, genetic_risk
from cohortweave.sources.archive import restore_files
from cohortweave.sources.tables import StudyTables


def variant_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standardized effect size and expected homozygous carrier rate of each significant association."""
    hits = variants.filter_significant(StudyTables(spark, data_dir)["associations"])
    return variants.compute_variant_weights(hits, variants.summarize_effects(hits))


def top_association_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten significant associations with the smallest p-values."""
    top_hits = variants.strongest(
        variants.filter_significant(StudyTables(spark, data_dir)["associations"])
    )
    return top_hits.select(
        "rank_no",
        "assoc_id",
        "snp_id",
        "chromosome",
        "chr_pos",
        "p_value",
        "mapped_gene",
        "risk_allele",
    )


def genetic_risk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each genotyped sample's scores for the significant variants it carries, and its total burden."""
    tables = StudyTables(spark, data_dir)
    hits = variants.filter_significant(tables["associations"])
    return build_risk_table(
        hits, tables["genotypes"], new_scratch_path(spark, "risk")
    ).read()


def variant_score_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sparse sample-by-variant matrix: each significant variant, its index and each carrier's score.

    A variant with no carriers gets a single row with a null ``sample_id``.
    """
    tables = StudyTables(spark, data_dir)
    indexed = variants.number_variants(
        variants.filter_significant(tables["associations"])
    )
    scores = variants.explode_carried_scores(
        genetic_risk(tables["associations"], tables["genotypes"]), ["sample_id"]
    )
    return indexed.rows.join(scores, "snp_id").unionByName(
        indexed.rows.join(scores.select("snp_id").distinct(), "snp_id", "left_anti"),
        allowMissingColumns=True,
    )


def carrier_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the expected and observed homozygous carrier rates of each significant variant."""
    tables = StudyTables(spark, data_dir)
    return variants.compute_carrier_frequencies(
        variants.filter_significant(tables["associations"]), tables["genotypes"]
    )


def snp_label_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each variant's dosage and disease status."""
    tables = StudyTables(spark, data_dir)
    return variants.compute_label_correlation(
        tables["genotypes"], label_samples(tables["cohort_samples"], tables["cohorts"])
    )


def burden_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the genetic burden score per diagnosis."""
    tables = StudyTables(spark, data_dir)
    risk = genetic_risk(tables["associations"], tables["genotypes"])
    labeled = risk.join(
        label_samples(tables["cohort_samples"], tables["cohorts"]), "sample_id", "left"
    )
    burdens = stage(
        labeled.select("diagnosis", "genetic_burden_score").fillna(
            {"diagnosis": UNKNOWN}
        ),
        "burdens",
    )
    summary = describe(burdens, ["diagnosis"], "genetic_burden_score", population=True)
    return summary.withColumnRenamed("n_values", "n_samples")


def upsert_association_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all catalog downloads into the stored associations and return the merged table."""
    tables = StudyTables(spark, data_dir)
    store = FindingStore(spark, new_scratch_path(spark, "findings"))
    _, downloads = run_concurrently(
        spark,
        lambda: store.start(tables["associations"]),
        lambda: restore_files(tables["source_lines"], "association"),
    )
    store.merge(downloads)
    return store.read()
