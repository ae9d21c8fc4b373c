"""Compute physicochemical descriptors from protein sequences without shuffling the sequences."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from cohortweave.execution import collect_bounded
from cohortweave.functions import residues
from cohortweave.functions.arrays import prevent_inlining
from cohortweave.functions.numeric import round_half_up
from cohortweave.functions.residues import ALPHABET
from cohortweave.functions.text import null_if_empty
from cohortweave.operators.features import FeatureCatalogue, FeatureTable
from cohortweave.operators.ordering import number_rows
from cohortweave.operators.scaling import scale_to_unit_range

MIN_LENGTH = 10
INSTABILITY_THRESHOLD = 40.0
DESCRIPTION_LENGTH = 120

# The residues of each class; the classes overlap.
RESIDUE_CLASSES = {
    "aromaticity": "FWY",
    "ss_helix": "EMALK",
    "ss_turn": "NPGSD",
    "ss_sheet": "VIYFWLT",
}

# Decimal places for each scalar descriptor, in feature array order.
DECIMALS = {
    "seq_length": 0,
    "molecular_weight": 2,
    "isoelectric_point": 3,
    "instability_index": 3,
    "gravy": 4,
    "aromaticity": 4,
    "ss_helix": 4,
    "ss_turn": 4,
    "ss_sheet": 4,
}
FRACTION_NAMES = tuple(f"aa_{residue}" for residue in ALPHABET)
FRACTION_DECIMALS = 5
METADATA_COLUMNS = (
    "entry_code",
    "protein_names",
    "gene_names",
    "organism",
    "cell_location",
    "function_text",
)


@dataclass(frozen=True)
class ResidueConstants:
    """Constants keyed by one-letter residue code, or by dipeptide for ``pair_weight``.

    The descriptor methods return column expressions over the output of :func:`clean`.
    """

    mass: Mapping[str, float] = field(default_factory=dict)
    hydropathy: Mapping[str, float] = field(default_factory=dict)
    pair_weight: Mapping[str, float] = field(default_factory=dict)
    pk_positive: Mapping[str, float] = field(default_factory=dict)
    pk_negative: Mapping[str, float] = field(default_factory=dict)
    pk_first: Mapping[str, float] = field(default_factory=dict)
    pk_last: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def from_lookups(cls, lookups: DataFrame) -> ResidueConstants:
        """Collect the standard residues' constants from a study's lookup table. The alphabet bounds the row count."""
        tables = {table.name: {} for table in fields(cls)}
        kind, term = col("kind"), col("term")
        expected_length = when(kind == "pair_weight", 2).otherwise(1)
        is_standard = term.rlike(rf"\A[{ALPHABET}]+\z") & (
            length(term) == expected_length
        )
        constants_df = (
            lookups.select(kind, term, "amount")
            .where(kind.isin(*tables) & is_standard)
            .dropna()
        )
        for row in collect_bounded(
            constants_df, len(tables) * len(ALPHABET) ** 2, "residue constants"
        ):
            tables[row.kind][row.term] = row.amount
        return cls(
            **{name: dict(sorted(table.items())) for name, table in tables.items()}
        )

    def molecular_weight(self) -> Column:
        """Return the average molecular mass of the chain."""
        return residues.molecular_weight(col("counts"), col("seq_length"), self.mass)

    def gravy(self) -> Column:
        """Return the mean hydropathy of the residues (Kyte and Doolittle 1982)."""
        return residues.weighted_residue_sum(col("counts"), self.hydropathy) / col(
            "seq_length"
        )

    def instability_index(self) -> Column:
        """Return the instability index, computed from adjacent residue pairs."""
        return residues.instability(col("cleaned"), self.pair_weight)

    def isoelectric_point(self) -> Column:
        """Return the pH at which the protein carries no net charge."""
        return residues.isoelectric_ph(
            col("cleaned"),
            col("counts"),
            pk_positive=self.pk_positive,
            pk_negative=self.pk_negative,
            pk_first=self.pk_first,
            pk_last=self.pk_last,
        )


def _with_cleaned_sequence(records: DataFrame) -> DataFrame:
    cleaned = records.withColumn(
        "cleaned", prevent_inlining(residues.keep_standard_residues("residues"))
    )
    return cleaned.withColumn("seq_length", octet_length("cleaned"))


def clean(records: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Keep records with enough standard residues, adding ``cleaned``, ``seq_length``, ``n_removed`` and ``counts``."""
    valid_df = _with_cleaned_sequence(records).where(
        col("seq_length") >= max(min_length, 1)
    )
    return valid_df.withColumns(
        {
            "n_removed": length("residues") - col("seq_length"),
            "counts": residues.residue_counts(col("cleaned")),
        }
    )


def count_too_short(records: DataFrame, min_length: int = MIN_LENGTH) -> int:
    """Count the records with a non-null sequence that :func:`clean` drops as too short."""
    return (
        _with_cleaned_sequence(records)
        .where(col("seq_length") < max(min_length, 1))
        .count()
    )


def composition() -> Column:
    """Return the fraction of each residue in the alphabet, as an array expression over the output of :func:`clean`."""
    return transform("counts", lambda n: n / col("seq_length"))


def class_fractions(classes: Mapping[str, str] = RESIDUE_CLASSES) -> dict[str, Column]:
    """Return the fraction of residues in each class, as expressions over the output of :func:`clean`."""
    return {
        name: residues.count_residues_in(col("counts"), members) / col("seq_length")
        for name, members in classes.items()
    }


def compute_kmer_frequencies(
    cleaned: DataFrame, key: str = "entry_code", k: int = 3
) -> DataFrame:
    """Compute the count and frequency of each overlapping k-mer per protein in the output of :func:`clean`.

    ``kmer_no`` is the k-mer's 1-based position in the sorted vocabulary of all proteins. Counts are computed within
    each row by run-length encoding its sorted k-mers, so only the vocabulary is shuffled.
    """
    kmers = sort_array(regexp_extract_all("cleaned", lit(f"(?=(.{{{k}}}))")))
    kmers_df = cleaned.select(key, prevent_inlining(kmers).alias("words"))
    vocabulary = kmers_df.select(
        explode(array_distinct("words")).alias("kmer")
    ).distinct()
    vocabulary = number_rows(vocabulary, ["kmer"], "kmer_no").rows
    run_ends = array_compact(
        transform(
            "words", lambda kmer, i: when(~kmer.eqNullSafe(get("words", i + 1)), i + 1)
        )
    )

    def count_run(end: Column, i: Column) -> Column:
        n = end - coalesce(get("ends", i - 1), lit(0))
        return struct(
            get("words", end - 1).alias("kmer"),
            n.alias("n"),
            (n / size("words")).alias("frequency"),
        )

    counts = kmers_df.withColumn("ends", prevent_inlining(run_ends)).select(
        key, inline(transform("ends", count_run))
    )
    return counts.join(vocabulary, "kmer").select(
        key,
        "kmer",
        (col("kmer_no") + 1).cast("int").alias("kmer_no"),
        col("n").alias("n_occurrences"),
        "frequency",
    )


def is_unstable(index: Column, threshold: float = INSTABILITY_THRESHOLD) -> Column:
    """Return 1 if the rounded, unscaled instability index strictly exceeds ``threshold``, else 0."""
    return (round_half_up(index, DECIMALS["instability_index"]) > threshold).cast("int")


def compute_descriptors(
    records: DataFrame, constants: ResidueConstants
) -> FeatureTable:
    """Compute the 29 rounded descriptors and the stability flag for each FASTA record that meets the minimum length.

    A descriptor defaults to 0 if a constant it requires is missing.
    """
    unrounded = {
        "seq_length": col("seq_length"),
        "molecular_weight": constants.molecular_weight(),
        "isoelectric_point": constants.isoelectric_point(),
        "instability_index": col("instability_index"),
        "gravy": constants.gravy(),
        **class_fractions(),
    }
    scalars = array(
        *[
            coalesce(round_half_up(unrounded[name], places), lit(0.0))
            for name, places in DECIMALS.items()
        ]
    )
    fractions = transform(
        composition(), lambda fraction: round_half_up(fraction, FRACTION_DECIMALS)
    )
    df = (
        clean(records)
        .withColumn("instability_index", constants.instability_index())
        .select(
            "file_name",
            "entry_id",
            substring("description", 1, DESCRIPTION_LENGTH).alias("description"),
            coalesce(is_unstable(col("instability_index")), lit(0)).alias(
                "is_unstable"
            ),
            concat(scalars, fractions).alias("features"),
        )
    )
    return FeatureTable(
        df, FeatureCatalogue.of("protein", [*DECIMALS, *FRACTION_NAMES]), key="entry_id"
    )


def attach_entries(proteins: DataFrame, entries: DataFrame | None) -> DataFrame:
    """Left join database entries on the pipe-delimited accession in ``entry_id``. Metadata is null without a match."""
    if entries is None:
        return proteins.withColumns(
            {name: lit(None).cast("string") for name in METADATA_COLUMNS}
        )
    accession = null_if_empty(regexp_extract("entry_id", r"\|([^|]+)\|", 1))
    return proteins.join(
        entries.select(*METADATA_COLUMNS), accession == col("entry_code"), "left"
    )


def scale_descriptors(descriptors: FeatureTable) -> DataFrame:
    """Min-max scale each descriptor from :func:`compute_descriptors` to [0, 1] across all rows."""
    return scale_to_unit_range(descriptors).rows.select(
        "file_name",
        "entry_id",
        "description",
        *[get("features", index).alias(name) for index, name in enumerate(DECIMALS)],
        F.slice("features", len(DECIMALS) + 1, len(ALPHABET)).alias("aa_fractions"),
        "is_unstable",
    )
