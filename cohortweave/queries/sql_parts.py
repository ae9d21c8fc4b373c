"""Shared SQL fragments for the DuckDB reference queries, which read the study tables by name."""

from __future__ import annotations

from collections.abc import Iterable

from cohortweave.sources.tables import AIR_MEASURES, SERUM_PROTEINS

# Feature columns of the input patient matrix, in schema order.
FEATURES = (
    *(f"gene_{i:02d}" for i in range(1, 51)),
    *(f"pathway_{i}" for i in range(1, 4)),
    *(f"snp_{i:02d}" for i in range(1, 19)),
    *(f"env_{measure}" for measure in ("t2m", "rh2m", *AIR_MEASURES)),
    *(f"serum_{protein}" for protein in SERUM_PROTEINS),
)


def expand_template(template: str, names: Iterable[str]) -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with commas."""
    return ", ".join(template.replace("@", name) for name in names)


def trim_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing ASCII whitespace."""
    return f"trim({expr}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"


def text_or_null(expr: str) -> str:
    """Return SQL that trims a string and converts an empty result to null."""
    return f"nullif({trim_whitespace(expr)}, '')"


def parse_decimal(expr: str) -> str:
    """Return SQL that parses a decimal string as a double, or yields null if it is invalid."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    return f"(CASE WHEN regexp_full_match({trim_whitespace(expr)}, '{pattern}') THEN TRY_CAST({trim_whitespace(expr)} AS DOUBLE) END)"


def parse_unsigned_int(expr: str) -> str:
    """Return SQL that parses a digits-only string as an integer, or yields null if it is invalid."""
    return f"(CASE WHEN regexp_full_match({trim_whitespace(expr)}, '[0-9]+') THEN TRY_CAST({trim_whitespace(expr)} AS BIGINT) END)"


def finite_or_null(expr: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"(CASE WHEN isfinite({expr}) THEN {expr} END)"


def minmax_scale_sql(expr: str) -> str:
    """Return SQL that min-max scales ``expr`` to [0, 1] over all rows. A constant column scales to 0."""
    return f"(({expr} - min({expr}) OVER ()) / coalesce(nullif(max({expr}) OVER () - min({expr}) OVER (), 0), 1))"


def diagnosis(label: str) -> str:
    """Return SQL that maps a raw label to a diagnosis using the first match in ``label_rules``."""
    return f"coalesce(list_filter(label_rules, lambda rule: rule.raw_label = {label})[1].diagnosis, 'unknown')"


def summary(expr: str, stddev_func: str = "stddev_samp") -> str:
    """Return SQL aggregates for the mean, standard deviation, min, quartiles and max. The count is not included."""
    return f"""avg({expr}) AS mean_value, {stddev_func}({expr}) AS std_value, min({expr}) AS min_value,
    quantile_cont({expr}, 0.25) AS q1, quantile_cont({expr}, 0.5) AS median, quantile_cont({expr}, 0.75) AS q3,
    max({expr}) AS max_value"""


def anova_sql(relation: str, feature: str, value: str) -> str:
    """Return SQL for each feature's ``n_values``, ``variance`` and two-class ANOVA ``f_score``.

    ``relation`` must have a ``label_binary`` column.
    """
    return f"""
SELECT {feature}, count({value}) AS n_values, var_pop({value}) AS variance,
    CASE WHEN count(DISTINCT label_binary) FILTER ({value} IS NOT NULL) < 2 OR count({value}) < 3
            OR min({value}) = max({value}) THEN NULL
        WHEN bool_and(class_is_constant) THEN 'infinity'::DOUBLE
        ELSE sum(pow(class_mean - overall_mean, 2)) FILTER ({value} IS NOT NULL)
            / (sum(pow({value} - class_mean, 2)) / (count({value}) - 2)) END AS f_score
FROM (
    SELECT *, avg({value}) OVER of_class AS class_mean, avg({value}) OVER (PARTITION BY {feature}) AS overall_mean,
        min({value}) OVER of_class = max({value}) OVER of_class AS class_is_constant
    FROM {relation}
    WINDOW of_class AS (PARTITION BY {feature}, label_binary)
)
GROUP BY {feature}"""


BINARY_TARGET = "(CASE WHEN diagnosis NOT IN ('LTBI', 'unknown') THEN (diagnosis = 'TB')::INTEGER END)"

CITY_ALIASES = (
    "(SELECT term, city FROM lookups WHERE kind = 'city_alias' AND city IS NOT NULL)"
)

FEATURE_NAMES = f"(SELECT unnest({list(FEATURES)}) AS feature, unnest(range({len(FEATURES)})) AS place)"

# The patient matrix unpivoted to one row per patient and feature; ``x`` is null for non-finite values.
FEATURE_CELLS = f"""(
SELECT patient_id, cohort_role, label_binary, feature, place, {finite_or_null("raw")} AS x
FROM (
    SELECT patient_id, cohort_role, label_binary, unnest({list(FEATURES)}) AS feature,
        unnest(range({len(FEATURES)})) AS place, unnest([{expand_template("@", FEATURES)}]) AS raw
    FROM patient_features
))"""
