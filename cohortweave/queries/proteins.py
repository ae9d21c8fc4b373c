"""Queries on pathogen protein sequences and serum panels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortweave.execution import new_scratch_path, repartition_if_small
from cohortweave.operators import proteins
from cohortweave.operators.proteins import ResidueConstants
from cohortweave.plans.proteins import build_protein_table, build_serum_table
from cohortweave.sources.archive import restore_files
from cohortweave.sources.reports import write_report_metrics
from cohortweave.sources.tables import StudyTables


def _cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    return proteins.clean(
        repartition_if_small(StudyTables(spark, data_dir)["protein_entries"])
    )


def _load_residue_constants(spark: SparkSession, data_dir: str) -> ResidueConstants:
    return ResidueConstants.from_lookups(StudyTables(spark, data_dir)["lookups"])


def clean_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep only the 20 standard residues and drop sequences that are too short to compute descriptors for."""
    entries = StudyTables(spark, data_dir)["protein_entries"]
    write_report_metrics(
        spark,
        new_scratch_path(spark, "sequences"),
        {"n_too_short": proteins.count_too_short(entries)},
    )
    return proteins.clean(entries).select(
        "entry_code", "cleaned", "seq_length", "n_removed"
    )


def residue_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each protein's sequence length and amino acid composition."""
    return _cleaned(spark, data_dir).select(
        "entry_code", "seq_length", proteins.composition().alias("aa_fractions")
    )


def protein_mass_hydropathy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's molecular weight and mean hydropathy (GRAVY)."""
    constants = _load_residue_constants(spark, data_dir)
    return _cleaned(spark, data_dir).select(
        "entry_code",
        constants.molecular_weight().alias("molecular_weight"),
        constants.gravy().alias("gravy"),
    )


def residue_class_fractions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's fractions of aromatic, helix, turn and sheet residues."""
    fraction_cols = [
        fraction.alias(name) for name, fraction in proteins.class_fractions().items()
    ]
    return _cleaned(spark, data_dir).select("entry_code", *fraction_cols)


def instability_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's instability index and flag unstable proteins."""
    index_col = _load_residue_constants(spark, data_dir).instability_index()
    scored = _cleaned(spark, data_dir).select(
        "entry_code", index_col.alias("instability_index")
    )
    return scored.withColumn(
        "is_unstable", proteins.is_unstable(col("instability_index"))
    )


def isoelectric_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pH at which each protein has no net charge."""
    ph = _load_residue_constants(spark, data_dir).isoelectric_point()
    return _cleaned(spark, data_dir).select("entry_code", ph.alias("isoelectric_point"))


def protein_kmer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each protein's overlapping 3-mer frequencies, indexed against a shared vocabulary."""
    return proteins.compute_kmer_frequencies(_cleaned(spark, data_dir))


def protein_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scaled descriptors, stability flag and database metadata for each FASTA record."""
    tables = StudyTables(spark, data_dir)
    files = restore_files(tables["source_lines"], "fasta")
    out_dir = new_scratch_path(spark, "proteins")
    constants = _load_residue_constants(spark, data_dir)
    return build_protein_table(
        files, constants, tables["protein_entries"], out_dir, all_columns=True
    ).read()


def serum_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sample's latest serum panel, min-max scaled to [0, 1]."""
    return build_serum_table(
        StudyTables(spark, data_dir)["serum_panels"], new_scratch_path(spark, "serum")
    ).read()
