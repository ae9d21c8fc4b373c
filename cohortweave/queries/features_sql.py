"""DuckDB SQL equivalents of the queries in :mod:`cohortweave.queries.features` that need no eigendecomposition."""

from cohortweave.queries.profiles_sql import CELLS_WITH_TRAINING_STATS
from cohortweave.queries.sql_parts import FEATURE_CELLS, FEATURE_NAMES, anova_sql

COMPLETE_ROWS = f"""
SELECT patient_id, label_binary, list(x ORDER BY place) AS features
FROM {FEATURE_CELLS}
GROUP BY patient_id, label_binary
HAVING count(x) = count(*)"""

IMPUTED_ROWS = f"""
SELECT patient_id, cohort_role, (count(*) - count(x))::INTEGER AS n_imputed,
    list(coalesce(x, mean) ORDER BY place) AS features
FROM {CELLS_WITH_TRAINING_STATS}
GROUP BY patient_id, cohort_role"""

STANDARDIZED_ROWS = f"""
SELECT patient_id, cohort_role, list((x - mean) / deviation ORDER BY place) AS features
FROM {CELLS_WITH_TRAINING_STATS}
GROUP BY patient_id, cohort_role"""

MINMAX_SCALED_ROWS = f"""
SELECT patient_id, cohort_role, (count(*) FILTER (x < low OR x > high))::INTEGER AS n_outside,
    list((x - low) / (CASE WHEN low = high THEN 1 ELSE high - low END) ORDER BY place) AS features
FROM {CELLS_WITH_TRAINING_STATS}
GROUP BY patient_id, cohort_role"""

FEATURE_VARIANCES = f"""
SELECT feature, count(x) AS n_values, var_pop(x) AS feature_variance, coalesce(feature_variance > 0.01, false) AS kept
FROM {FEATURE_CELLS}
GROUP BY feature"""

FEATURE_RANKING = f"""
WITH training AS (SELECT * FROM {FEATURE_CELLS} WHERE cohort_role = 'train' AND label_binary IN (0, 1))
SELECT feature, f_score, (row_number() OVER (ORDER BY round(f_score, 6) DESC NULLS LAST, place))::INTEGER AS rank_no,
    rank_no <= 20 AS selected
FROM {FEATURE_NAMES} LEFT JOIN ({anova_sql("training", "feature", "x")}) USING (feature)"""
