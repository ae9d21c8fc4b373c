"""Build features per city and year from daily air readings, climate tables and national incidence rates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when, year

from cohortweave.execution import stage
from cohortweave.functions.arrays import count_nulls
from cohortweave.functions.numeric import finite
from cohortweave.functions.text import folded
from cohortweave.operators.features import FeatureCatalogue, FeatureTable, finite_array
from cohortweave.operators.scaling import FeatureStats
from cohortweave.sources.tables import AIR_MEASURES

# Maps each climate parameter in use to the output column for its annual mean.
CLIMATE_PARAMETERS = {"T2M": "t2m_mean", "RH2M": "rh2m_mean"}
MEASURES = (*CLIMATE_PARAMETERS.values(), *AIR_MEASURES, "incidence_per_100k")
SCALED_SUFFIX = "_scaled"
ENVIRONMENT_FEATURES = (*MEASURES, *(measure + SCALED_SUFFIX for measure in MEASURES))


def with_canonical_city(df: DataFrame, lookups: DataFrame) -> DataFrame:
    """Replace ``city`` with its canonical name, ignoring case and padding. Rows with unknown cities are dropped."""
    alias_rows = lookups.where((col("kind") == "city_alias") & col("city").isNotNull())
    aliases = alias_rows.select(col("term").alias("spelling"), "city")
    return (
        df.withColumn("spelling", folded("city"))
        .drop("city")
        .join(aliases, "spelling")
        .drop("spelling")
    )


def aggregate_annual_air(
    readings: DataFrame, lookups: DataFrame, *extra_counts: Column
) -> DataFrame:
    """Compute ``n_readings``, any ``extra_counts`` and the mean of each measure's finite values per city and year.

    ``readings`` may be a streaming DataFrame.
    """
    valid_readings = with_canonical_city(
        readings.where(col("reading_date").isNotNull()), lookups
    )
    means = [avg(finite(measure)).alias(measure) for measure in AIR_MEASURES]
    city_years = valid_readings.groupBy("city", year("reading_date").alias("obs_year"))
    return city_years.agg(count("*").alias("n_readings"), *extra_counts, *means)


def aggregate_annual_climate(readings: DataFrame, lookups: DataFrame) -> DataFrame:
    """Average each climate parameter per city and year, across all grid points and including duplicate rows."""
    parameter = col("parameter")
    filtered = with_canonical_city(
        readings.where(parameter.isin(*CLIMATE_PARAMETERS)), lookups
    )
    means = [
        avg(when(parameter == code, col("annual"))).alias(name)
        for code, name in CLIMATE_PARAMETERS.items()
    ]
    return filtered.groupBy("city", "obs_year").agg(*means)


def aggregate_annual_incidence(rates: DataFrame) -> DataFrame:
    """Return one row per year with ``n_rates``. A year with multiple rates is ambiguous and gets a null rate."""
    n_rates = count("*")
    return rates.groupBy("obs_year").agg(
        n_rates.alias("n_rates"),
        when(n_rates == 1, F.max("incidence_per_100k")).alias("incidence_per_100k"),
    )


def build_environment_features(
    climate: DataFrame, air: DataFrame, incidence: DataFrame
) -> DataFrame:
    """Return all measures, raw and scaled to [0, 1], for the city-years that have both climate and air data.

    Missing values are mean-imputed in the scaled columns and stay null in the raw columns.
    """
    merged = climate.join(air, ["city", "obs_year"]).join(incidence, "obs_year", "left")
    merged = stage(merged.select("city", "obs_year", *MEASURES), "city-years")
    table = FeatureTable(
        merged.withColumn("features", finite_array(MEASURES)),
        FeatureCatalogue.of("env", MEASURES),
    )
    stats = FeatureStats.fit(table)
    return table.with_features(stats.rescaled(stats.imputed())).to_columns(
        SCALED_SUFFIX
    )


def attach_city_year(samples: DataFrame, city_years: DataFrame) -> DataFrame:
    """Left join ``city_years`` to the samples on ``city`` and ``sample_year``; unmatched samples get nulls."""
    return samples.join(
        city_years.withColumnRenamed("obs_year", "sample_year"),
        ["city", "sample_year"],
        "left",
    )


def compute_exposure(samples: DataFrame, air: DataFrame) -> DataFrame:
    """Return the :func:`aggregate_annual_air` means for each sample.

    Missing values are imputed with the mean across samples, so city-years with more samples carry more weight.
    """
    joined = attach_city_year(samples, stage(air, "annual-air"))
    exposures = joined.select(
        "sample_id", col("n_readings").isNotNull().alias("matched"), *AIR_MEASURES
    )
    table = FeatureTable.from_columns(exposures, AIR_MEASURES, key="sample_id")
    imputed_columns = {
        "n_filled": count_nulls("features"),
        "features": FeatureStats.fit(table).imputed(),
    }
    return table.with_rows(table.rows.withColumns(imputed_columns)).to_columns()
