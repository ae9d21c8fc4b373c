"""DuckDB reference SQL for the exact results of :mod:`cohortweave.queries.profiles`."""

from cohortweave.queries.sql_parts import (
    FEATURE_CELLS,
    FEATURE_NAMES,
    expand_template,
    summary,
)

_BREAKDOWNS = ["cohort_role", "dataset", "city", "sample_year"]
_MODALITIES = ["gene", "pathway", "snp", "env", "serum"]

CLASS_DISTRIBUTION = f"""
SELECT breakdown, group_value, label_text, count(*) AS n_patients,
    100 * count(*) / sum(count(*)) OVER (PARTITION BY breakdown, group_value) AS pct
FROM (
    SELECT unnest({["all", *_BREAKDOWNS]}) AS breakdown,
        unnest(['all', {expand_template("coalesce(@::VARCHAR, '(none)')", _BREAKDOWNS)}]) AS group_value,
        coalesce(label_binary::VARCHAR, '(none)') AS label_text
    FROM patient_features
)
GROUP BY breakdown, group_value, label_text"""

FEATURE_SUMMARIES = f"SELECT feature, count(x) AS n_values, {summary('x')} FROM {FEATURE_CELLS} GROUP BY feature"

MISSING_CELLS = f"""
SELECT coalesce(feature, '(total)') AS feature, n_cells, n_missing, n_missing / n_cells AS missing_share,
    n_patients_affected
FROM (
    SELECT feature, count(*) AS n_cells, count(*) - count(x) AS n_missing,
        count(DISTINCT patient_id) FILTER (x IS NULL) AS n_patients_affected
    FROM {FEATURE_CELLS}
    GROUP BY ROLLUP (feature)
)"""

# Each cell joined to its feature's training-set statistics.
CELLS_WITH_TRAINING_STATS = f"""(
SELECT * FROM {FEATURE_CELLS}
LEFT JOIN (
    SELECT feature, avg(x) AS mean, CASE WHEN min(x) = max(x) THEN 1 ELSE stddev_pop(x) END AS deviation,
        min(x) AS low, max(x) AS high
    FROM {FEATURE_CELLS}
    WHERE cohort_role = 'train'
    GROUP BY feature
) USING (feature))"""

SCALING_BY_ROLE = f"""
SELECT cohort_role, split_part(feature, '_', 1) AS modality, count(*)::INTEGER AS n_features,
    avg(centre) AS mean_of_means, avg(spread) AS mean_of_stds
FROM (
    SELECT cohort_role, feature, avg((x - mean) / deviation) AS centre, stddev_samp((x - mean) / deviation) AS spread
    FROM {CELLS_WITH_TRAINING_STATS}
    GROUP BY ALL
)
GROUP BY ALL"""

FEATURE_CORRELATIONS = f"""
WITH cells AS {FEATURE_CELLS}
SELECT feature_a, feature_b, count(a) AS n_pairs,
    CASE WHEN min(a) < max(a) AND min(b) < max(b) THEN corr(a, b) END AS correlation
FROM (
    SELECT one.feature AS feature_a, other.feature AS feature_b,
        CASE WHEN other.x IS NOT NULL THEN one.x END AS a, CASE WHEN one.x IS NOT NULL THEN other.x END AS b
    FROM cells AS one JOIN cells AS other ON one.patient_id = other.patient_id AND one.feature < other.feature
)
GROUP BY feature_a, feature_b"""

FEATURE_ROC_AUC = f"""
SELECT feature, count(x) FILTER (label_binary = 1) AS n_cases, count(x) FILTER (label_binary = 0) AS n_controls,
    (sum(mean_rank) FILTER (label_binary = 1) - n_cases * (n_cases + 1) / 2) / nullif(n_cases * n_controls, 0)
        AS roc_auc
FROM {FEATURE_NAMES}
LEFT JOIN (
    SELECT feature, x, label_binary,
        rank() OVER (PARTITION BY feature ORDER BY x) + (count(*) OVER (PARTITION BY feature, x) - 1) / 2 AS mean_rank
    FROM {FEATURE_CELLS}
    WHERE x IS NOT NULL AND label_binary IN (0, 1)
) USING (feature)
GROUP BY feature"""


def _placement_sql(score: str) -> str:
    """Return SQL for DeLong placement values.

    A row's overall midrank minus its within-class midrank is the number of opposite-class rows ranked below it.
    """

    def midrank_sql(partition_by: str) -> str:
        n_ties = f"count(*) OVER (PARTITION BY {partition_by}, {score})"
        return f"(rank() OVER (PARTITION BY {partition_by} ORDER BY {score}) + {n_ties} / 2)"

    n_opposite = "nullif(count(*) OVER (PARTITION BY feature) - count(*) OVER (PARTITION BY feature, label_binary), 0)"
    fraction_below = f"({midrank_sql('feature')} - {midrank_sql('feature, label_binary')}) / {n_opposite}"
    return f"if(label_binary = 1, {fraction_below}, 1 - {fraction_below})"


def _placement_stats_sql(placement: str, relation: str) -> str:
    return f"""
    SELECT feature, count(*) FILTER (label_binary = 1) AS n1, count(*) FILTER (label_binary = 0) AS n0,
        avg(p) FILTER (label_binary = 1) AS mean,
        sqrt(var_samp(p) FILTER (label_binary = 1) / n1 + var_samp(p) FILTER (label_binary = 0) / n0) AS error,
        mean - 1.96 * error AS low, mean + 1.96 * error AS high, place
    FROM {FEATURE_NAMES} LEFT JOIN (SELECT feature, label_binary, {placement} AS p FROM {relation}) USING (feature)
    GROUP BY feature, place"""


ROC_INTERVALS = f"""
WITH cells AS (SELECT * FROM {FEATURE_CELLS} WHERE x IS NOT NULL AND label_binary IN (0, 1)),
areas AS ({_placement_stats_sql(_placement_sql("x"), "cells")}),
best AS (SELECT feature FROM areas ORDER BY round(mean, 9) DESC NULLS LAST, place LIMIT 1),
pairs AS (FROM cells JOIN (SELECT patient_id, x AS rival FROM cells JOIN best USING (feature)) USING (patient_id)),
gaps AS ({_placement_stats_sql(f"{_placement_sql('x')} - {_placement_sql('rival')}", "pairs")})
SELECT feature, areas.n1 AS n_cases, areas.n0 AS n_controls, areas.mean AS roc_auc, areas.error AS std_error,
    if(areas.low < 0, 0, areas.low) AS auc_low, if(areas.high > 1, 1, areas.high) AS auc_high,
    (FROM best) AS best_feature, gaps.n1 + gaps.n0 AS n_paired, gaps.mean AS difference, gaps.low AS difference_low,
    gaps.high AS difference_high
FROM areas JOIN gaps USING (feature)"""

FEATURE_CUTOFFS = f"""
WITH cells AS (SELECT * FROM {FEATURE_CELLS} WHERE x IS NOT NULL AND label_binary IN (0, 1)),
counted AS (
    SELECT feature, x, sum(label_binary) OVER up_to AS cases, sum(1 - label_binary) OVER up_to AS controls,
        sum(label_binary) OVER whole AS all_cases, sum(1 - label_binary) OVER whole AS all_controls
    FROM cells WHERE cohort_role = 'train'
    WINDOW whole AS (PARTITION BY feature), up_to AS (PARTITION BY feature ORDER BY x)
),
gains AS (
    SELECT *, controls * all_cases - cases * all_controls AS gain FROM counted WHERE all_cases > 0 AND all_controls > 0
),
best AS (
    SELECT feature, x AS cutoff, gain >= 0 AS case_above,
        if(gain >= 0, all_cases - cases, cases) / all_cases AS train_sensitivity,
        if(gain >= 0, controls, all_controls - controls) / all_controls AS train_specificity
    FROM gains QUALIFY row_number() OVER (PARTITION BY feature ORDER BY abs(gain) DESC, x) = 1
),
verdicts AS (
    SELECT feature, label_binary, (((x > cutoff) = case_above)::INTEGER = label_binary)::INTEGER AS is_right
    FROM cells JOIN best USING (feature) WHERE cohort_role = 'validation'
)
SELECT feature, cutoff, case_above, train_sensitivity, train_specificity, count(is_right) AS n_held_out,
    avg(is_right) FILTER (label_binary = 1) AS sensitivity, avg(is_right) FILTER (label_binary = 0) AS specificity
FROM {FEATURE_NAMES} LEFT JOIN best USING (feature) LEFT JOIN verdicts USING (feature)
GROUP BY ALL"""

SPLIT_CHECKS = f"""
WITH cells AS {FEATURE_CELLS},
roles AS (
    SELECT cohort_role, count(patient_id) AS n_rows,
        count(*) FILTER (label_binary = 1) / nullif(count(patient_id), 0) AS positive_share,
        (SELECT count(*) FROM cells WHERE cells.cohort_role = named.cohort_role AND x IS NULL) AS n_missing
    FROM (VALUES ('train'), ('validation')) AS named (cohort_role) LEFT JOIN patient_features USING (cohort_role)
    GROUP BY named.cohort_role
),
spread AS (SELECT avg(x) AS mean, stddev_pop(x) AS deviation FROM cells WHERE cohort_role = 'train'),
train AS (SELECT * FROM patient_features WHERE cohort_role = 'train'),
held_out AS (SELECT * FROM patient_features WHERE cohort_role = 'validation')
SELECT cohort_role || '_rows' AS check_name, n_rows::DOUBLE AS observed, n_rows > 0 AS passed FROM roles
UNION ALL SELECT cohort_role || '_missing', n_missing, n_missing = 0 FROM roles
UNION ALL SELECT cohort_role || '_positive_share', positive_share, coalesce(positive_share > 0.48, false) FROM roles
UNION ALL SELECT 'feature_columns', count(*), count(*) = 96
    FROM (DESCRIBE patient_features) WHERE column_type IN ('DOUBLE', 'FLOAT')
UNION ALL SELECT 'train_mean', mean, coalesce(abs(mean) < 0.1, false) FROM spread
UNION ALL SELECT 'train_std', deviation, coalesce(abs(deviation - 1) < 0.1, false) FROM spread
UNION ALL SELECT 'shared_patient_ids', count(DISTINCT patient_id), count(*) = 0
    FROM train SEMI JOIN held_out USING (patient_id)
UNION ALL SELECT 'shared_sample_ids', count(DISTINCT sample_id), count(*) = 0
    FROM train SEMI JOIN held_out USING (sample_id)"""

MANIFEST = f"""
WITH names AS {FEATURE_NAMES}
SELECT (SELECT count(*) FROM names)::INTEGER AS total_features,
    {expand_template("(SELECT count(*) FROM names WHERE starts_with(feature, '@_'))::INTEGER AS n_@", _MODALITIES)},
    count(*) AS n_total, count(*) FILTER (cohort_role = 'train') AS n_train,
    count(*) FILTER (cohort_role = 'validation') AS n_validation,
    count(*) FILTER (label_binary = 1) AS n_cases, count(*) FILTER (label_binary = 0) AS n_controls,
    100 * n_cases / n_total AS pct_cases, 100 * n_controls / n_total AS pct_controls,
    (SELECT list(printf('%3d. %s', place + 1, feature) ORDER BY place) FROM names) AS feature_lines
FROM patient_features"""
