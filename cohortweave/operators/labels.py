"""Map each cohort's raw labels to a standardised diagnosis and a binary target."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, get, lit, lower, when

from cohortweave.functions.text import folded
from cohortweave.operators.profiling import value_profile

DISEASE = "TB"
UNKNOWN = "unknown"
# Latent infection is neither a case nor a clean control.
EXCLUDED_DIAGNOSES = ("LTBI", UNKNOWN)


def map_diagnosis(label: Column, rules: Column) -> Column:
    """Return the diagnosis of the first cohort rule matching the lower-case ``label``, or ``unknown`` if none does."""
    first_match = get(F.filter(rules, lambda rule: rule["raw_label"] == label), 0)
    return coalesce(first_match["diagnosis"], lit(UNKNOWN))


def binary_target(
    diagnosis: Column,
    positive: str = DISEASE,
    excluded: Sequence[str] = EXCLUDED_DIAGNOSES,
) -> Column:
    """Return 1 for the ``positive`` diagnosis, null for ``excluded`` diagnoses, and 0 for any other."""
    return when(~diagnosis.isin(*excluded), (diagnosis == positive).cast("int"))


def label_samples(samples: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return each sample with its cohort role and the ``diagnosis`` and ``label_binary`` from its cohort's rules."""
    joined = samples.join(
        cohorts.select("dataset", "cohort_role", "label_rules"), "dataset", "left"
    )
    diagnosis = map_diagnosis(folded("raw_label"), col("label_rules"))
    diagnosed = joined.select(
        "sample_id", "dataset", "cohort_role", diagnosis.alias("diagnosis")
    )
    return diagnosed.withColumn("label_binary", binary_target(col("diagnosis")))


def summarize_label_vocabulary(samples: DataFrame, cohorts: DataFrame) -> DataFrame:
    """List the distinct raw labels of each cohort, and those that have no mapping rule."""
    profile = value_profile(samples, "raw_label", by=["dataset"])
    profile = profile.withColumnsRenamed(
        {"n_rows": "n_samples", "distinct_values": "raw_labels"}
    )
    joined = profile.join(
        cohorts.select("dataset", col("label_rules.raw_label").alias("covered")),
        "dataset",
        "left",
    )
    unmapped = F.filter(
        "raw_labels",
        lambda label: ~array_contains("covered", lower(label)).eqNullSafe(True),
    )
    return joined.withColumn("unmapped_labels", unmapped).drop("covered")
