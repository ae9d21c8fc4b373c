"""Variant weights, risk scores and carrier statistics computed from reported associations and genotypes."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    inline,
    lit,
    max_by,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortweave.functions.arrays import array_sum
from cohortweave.functions.numeric import stable_mean, stable_variance
from cohortweave.functions.text import to_natural, to_number, trim_to_null
from cohortweave.operators.features import LABEL
from cohortweave.operators.ordering import NumberedRows, number_rows, rank_top_k
from cohortweave.operators.reshape import union_by_name

SIGNIFICANCE_THRESHOLD = 5e-6
# Defaults for a missing effect size and a missing risk allele frequency.
DEFAULT_EFFECT = 1.0
DEFAULT_FREQUENCY = 0.1
# Added to the standard deviation of the effect sizes, so identical effects get weight 0 instead of dividing by zero.
STDDEV_FLOOR = 1e-8


class EffectSummary(NamedTuple):
    """Effect size statistics for the significant associations. ``deviation`` is the population standard deviation."""

    n_associations: int
    mean: float | None
    deviation: float | None
    minimum: float | None
    maximum: float | None


def parse_associations(
    associations_df: DataFrame, keep_cols: Sequence[str] = ("assoc_id",)
) -> DataFrame:
    """Select ``keep_cols``, followed by the catalogue's string columns parsed to typed columns with standard names."""
    return associations_df.select(
        *keep_cols,
        trim_to_null("snps").alias("snp_id"),
        trim_to_null("chr_id").alias("chromosome"),
        to_natural("chr_pos").alias("chr_pos"),
        to_number("p_value").alias("p_value"),
        trim_to_null("mapped_gene").alias("mapped_gene"),
        trim_to_null("risk_allele").alias("risk_allele"),
        trim_to_null("risk_allele_freq").alias("risk_allele_freq"),
        trim_to_null("trait").alias("trait"),
        to_natural("pubmed_id").alias("pubmed_id"),
        to_number("or_beta").alias("effect_size"),
        trim_to_null("ci_text").alias("ci_95"),
    )


def filter_significant(
    associations_df: DataFrame,
    threshold: float = SIGNIFICANCE_THRESHOLD,
    keep_cols: Sequence[str] = ("assoc_id",),
) -> DataFrame:
    """Apply :func:`parse_associations` and keep rows with a ``snp_id`` and a p-value strictly below ``threshold``."""
    return parse_associations(associations_df, keep_cols).where(
        (col("p_value") < threshold) & col("snp_id").isNotNull()
    )


def strongest(hits_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` significant associations with the smallest p-values, with ``rank_no``."""
    return rank_top_k(hits_df, ["p_value", "assoc_id"], k)


def number_variants(hits_df: DataFrame) -> NumberedRows:
    """Assign each distinct ``snp_id`` a zero-based ``variant_no`` in ascending order. Scales to any table size."""
    return number_rows(hits_df.select("snp_id").distinct(), ["snp_id"], "variant_no")


def _effect_size_or_default() -> Column:
    return coalesce("effect_size", lit(DEFAULT_EFFECT))


def carrier_probability(frequency_text: Column | str) -> Column:
    """Return the expected fraction of homozygous carriers: the square of the risk allele frequency."""
    frequency = to_number(frequency_text)
    return when(frequency != 0, frequency).otherwise(DEFAULT_FREQUENCY) ** 2


def summarize_effects(hits_df: DataFrame) -> EffectSummary:
    """Summarise the effect sizes of significant associations, pooling odds ratios and betas."""
    effect = col("effect")
    agg_exprs = (
        count(effect),
        stable_mean(effect),
        sqrt(stable_variance(effect)),
        F.min(effect),
        F.max(effect),
    )
    return EffectSummary(
        *hits_df.select(_effect_size_or_default().alias("effect"))
        .agg(*agg_exprs)
        .first()
    )


def compute_variant_weights(
    hits_df: DataFrame, effect_summary: EffectSummary
) -> DataFrame:
    """Compute ``weight`` (the standardised effect size) and ``carrier_probability`` per significant association."""
    mean = lit(effect_summary.mean).cast("double")
    stddev = lit(effect_summary.deviation).cast("double")
    return hits_df.select(
        "assoc_id",
        "snp_id",
        "p_value",
        _effect_size_or_default().alias("effect_size"),
        ((_effect_size_or_default() - mean) / (stddev + STDDEV_FLOOR)).alias("weight"),
        carrier_probability("risk_allele_freq").alias("carrier_probability"),
    )


def compute_risk_scores(
    genotypes_df: DataFrame, weights_df: DataFrame, count_repeats: bool = True
) -> DataFrame:
    """Compute ``genetic_burden_score`` and the sparse arrays ``carried_snps`` and ``snp_scores`` per genotyped sample.

    The per-variant score uses the variant's last association by ``assoc_id``. The burden uses all associations, so a
    finding reported twice counts twice, unless ``count_repeats`` is false. Associations are aggregated to one row per
    variant before the join to avoid fanning out genotype rows, and only carried variants are shuffled.
    """
    last_weight = max_by("weight", "assoc_id")
    variants_df = weights_df.groupBy("snp_id").agg(
        last_weight.alias("own_weight"),
        (F.sum("weight") if count_repeats else last_weight).alias("burden_weight"),
    )
    dosage = col("dosage")
    call = struct(
        "snp_id",
        (dosage * col("own_weight")).alias("score"),
        (dosage * col("burden_weight")).alias("burden"),
    )
    carried_df = genotypes_df.where(dosage != 0).join(
        variants_df.where(col("own_weight").isNotNull()), "snp_id"
    )
    calls_df = union_by_name(
        [
            carried_df.select("sample_id", call.alias("call")),
            genotypes_df.select("sample_id").distinct(),
        ]
    )
    samples_df = calls_df.groupBy("sample_id").agg(
        sort_array(collect_set("call")).alias("calls")
    )
    return samples_df.select(
        "sample_id",
        array_sum(col("calls.burden")).alias("genetic_burden_score"),
        col("calls.snp_id").alias("carried_snps"),
        col("calls.score").alias("snp_scores"),
    )


def explode_carried_scores(risk_df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Explode :func:`compute_risk_scores` output to one row of keys, ``snp_id`` and ``score`` per carried variant."""
    return risk_df.select(
        *key_cols,
        inline(arrays_zip("carried_snps", "snp_scores")).alias("snp_id", "score"),
    )


def _select_distinct_calls(genotypes_df: DataFrame) -> DataFrame:
    return (
        genotypes_df.select("sample_id", "snp_id", "dosage")
        .where(col("dosage").isNotNull())
        .distinct()
    )


def compute_carrier_frequencies(
    hits_df: DataFrame, genotypes_df: DataFrame
) -> DataFrame:
    """Compute the expected and observed fractions of homozygous carriers per significant variant.

    The expected fraction comes from the variant's last association by ``assoc_id``.
    """
    expected_df = hits_df.groupBy("snp_id").agg(
        count("*").alias("n_associations"),
        max_by(carrier_probability("risk_allele_freq"), "assoc_id").alias(
            "expected_share"
        ),
    )
    observed_df = (
        _select_distinct_calls(genotypes_df)
        .groupBy("snp_id")
        .agg(
            count("*").alias("n_called"),
            count_if(col("dosage") == 2).alias("n_homozygous"),
        )
    )
    joined_df = expected_df.join(observed_df, "snp_id", "left").fillna(
        {"n_called": 0, "n_homozygous": 0}
    )
    return joined_df.withColumn(
        "observed_share", try_divide("n_homozygous", "n_called")
    )


def compute_label_correlation(
    genotypes_df: DataFrame, labels_df: DataFrame
) -> DataFrame:
    """Compute the mean case and control dosages and the Pearson correlation of dosage and label, per variant."""
    calls_df = genotypes_df.where(col("dosage").isNotNull()).join(
        labels_df.where(col(LABEL).isNotNull()), "sample_id"
    )
    dosage = col("dosage")
    is_case = col(LABEL) == 1
    variants_df = (
        calls_df.select("sample_id", "snp_id", "dosage", LABEL)
        .distinct()
        .groupBy("snp_id")
        .agg(
            count_if(is_case).alias("n_cases"),
            count_if(~is_case).alias("n_controls"),
            avg(when(is_case, dosage)).alias("case_dosage"),
            avg(when(~is_case, dosage)).alias("control_dosage"),
            stable_variance(dosage).alias("variance"),
        )
    )
    # With a binary label, Pearson's r is the difference of the class means times the ratio of the standard deviations.
    case_fraction = col("n_cases") / (col("n_cases") + col("n_controls"))
    stddev_ratio = sqrt(try_divide(case_fraction * (1 - case_fraction), "variance"))
    correlation = (col("case_dosage") - col("control_dosage")) * stddev_ratio
    return variants_df.withColumn("correlation", correlation).drop("variance")
