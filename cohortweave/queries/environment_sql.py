"""DuckDB SQL reference queries for :mod:`cohortweave.queries.environment`."""

from cohortweave.operators.environment import MEASURES
from cohortweave.queries.files_sql import ANNUAL_CLIMATE, COUNTRY_INCIDENCE
from cohortweave.queries.sql_parts import (
    CITY_ALIASES,
    expand_template,
    finite_or_null,
    summary,
    trim_whitespace,
    minmax_scale_sql,
)
from cohortweave.sources.tables import AIR_MEASURES


def _city_readings_sql(readings: str) -> str:
    return f"""(
SELECT known.city, year(reading_date)::INTEGER AS obs_year, received_at, {expand_template(finite_or_null("@") + " AS @", AIR_MEASURES)}
FROM {readings} AS air JOIN {CITY_ALIASES} AS known ON term = lower({trim_whitespace("air.city")}))"""


def _annual_air_sql(readings: str) -> str:
    return f"""
SELECT city, obs_year, count(*) AS n_readings, {expand_template("avg(@) AS @", AIR_MEASURES)}
FROM {_city_readings_sql(readings)}
WHERE obs_year IS NOT NULL
GROUP BY city, obs_year"""


CITY_READINGS = _city_readings_sql("air_quality")

ANNUAL_AIR = _annual_air_sql("air_quality")

AIR_SUMMARIES = f"""
SELECT city, measure, count(x) AS n_values, {summary("x")}
FROM (
    SELECT city, unnest({list(AIR_MEASURES)}) AS measure, unnest([{expand_template("@", AIR_MEASURES)}]) AS x FROM {CITY_READINGS}
)
GROUP BY city, measure"""

SAMPLE_EXPOSURE = f"""
SELECT sample_id, n_readings IS NOT NULL AS matched,
    list_sum([{expand_template("(@ IS NULL)::INTEGER", AIR_MEASURES)}])::INTEGER AS n_filled,
    {expand_template("coalesce(@, avg(@) OVER ()) AS @", AIR_MEASURES)}
FROM cohort_samples LEFT JOIN ({ANNUAL_AIR}) AS air ON air.city = cohort_samples.city AND obs_year = sample_year"""


def environment_features_sql(readings: str) -> str:
    """Build the query for raw and scaled measures per city and year, using the daily air quality ``readings``."""
    return f"""
SELECT city, obs_year, {expand_template("@", MEASURES)}, {expand_template(minmax_scale_sql("@_filled") + " AS @_scaled", MEASURES)}
FROM (
    SELECT *, {expand_template("coalesce(@, avg(@) OVER ()) AS @_filled", MEASURES)}
    FROM ({ANNUAL_CLIMATE})
    JOIN ({_annual_air_sql(readings)}) USING (city, obs_year)
    LEFT JOIN (
        SELECT obs_year, max(incidence_per_100k) AS incidence_per_100k
        FROM ({COUNTRY_INCIDENCE})
        GROUP BY obs_year
        HAVING count(*) = 1
    ) USING (obs_year)
)"""


ENVIRONMENT_FEATURES = environment_features_sql("air_quality")
