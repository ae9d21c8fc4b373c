"""DuckDB reference SQL for the final output of :mod:`cohortweave.queries.streams`, once all rows have arrived."""

from cohortweave.queries.environment_sql import CITY_READINGS
from cohortweave.queries.files_sql import EXPRESSION_CELLS
from cohortweave.queries.proteins_sql import CURRENT_PANELS
from cohortweave.queries.sql_parts import expand_template, finite_or_null
from cohortweave.sources.tables import AIR_MEASURES, SERUM_PROTEINS

LOADED_SAMPLE_SUMMARY = f"""
SELECT dataset, sample_id, count(*) AS n_cells, count(*) - count(intensity) AS n_missing,
    avg(intensity) AS mean_intensity, max(intensity) AS max_intensity
FROM ({EXPRESSION_CELLS})
GROUP BY dataset, sample_id"""

PROBE_MOMENTS = f"""
SELECT dataset, probe_id, count(x) AS n_values, count(*) - count(x) AS n_missing, avg(x) AS mean_intensity,
    var_samp(x) AS probe_variance, max(x) AS max_intensity
FROM (SELECT dataset, probe_id, {finite_or_null("intensity")} AS x FROM expression_cells)
GROUP BY dataset, probe_id"""

ANNUAL_AIR_WITH_LATE_COUNTS = f"""
SELECT city, obs_year, count(*) AS n_readings, count(*) FILTER (year(received_at) > obs_year) AS n_late,
    {expand_template("avg(@) AS @", AIR_MEASURES)}
FROM {CITY_READINGS}
WHERE obs_year IS NOT NULL
GROUP BY city, obs_year"""

PANELS_WITH_COUNTS = f"""
SELECT sample_id, panel_id, n_panels, {expand_template("@", SERUM_PROTEINS)}
FROM ({CURRENT_PANELS})
JOIN (SELECT sample_id, count(DISTINCT panel_id) AS n_panels FROM serum_panels GROUP BY sample_id) USING (sample_id)"""
