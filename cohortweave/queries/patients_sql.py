"""DuckDB SQL equivalents of the queries in :mod:`cohortweave.queries.patients`."""

from cohortweave.operators.environment import ENVIRONMENT_FEATURES as ENVIRONMENT_NAMES
from cohortweave.queries.environment_sql import (
    ENVIRONMENT_FEATURES,
    environment_features_sql,
)
from cohortweave.queries.expression_sql import (
    BIOMARKER_TABLE,
    HARMONIZED_MATRIX,
    biomarker_table_sql,
)
from cohortweave.queries.files_sql import (
    AIR_LINES,
    DOWNLOADED_ASSOCIATIONS,
    MATRIX_FROM_FILES,
)
from cohortweave.queries.proteins_sql import SCALED_PANELS
from cohortweave.queries.sql_parts import anova_sql, expand_template
from cohortweave.queries.variants_sql import (
    GENETIC_RISK,
    INDEXED_VARIANTS,
    genetic_risk_sql,
)
from cohortweave.sources.tables import SERUM_PROTEINS

PATIENT_IDS = """
SELECT sample_id, dataset, row_number() OVER (ORDER BY dataset, sample_id) - 1 AS patient_no,
    printf('P%05d', patient_no) AS patient_id
FROM cohort_samples"""


def _patient_matrix_sql(
    biomarkers_sql: str, risk_sql: str, environment_sql: str
) -> str:
    return f"""
WITH biomarkers AS (
    SELECT sample_id, dataset, cohort_role, diagnosis, label_binary,
        coalesce(list(feature_value ORDER BY feature) FILTER (modality = 'gene'), []) AS gene_values,
        coalesce(list(feature_value ORDER BY feature) FILTER (modality = 'pathway'), []) AS pathway_values
    FROM ({biomarkers_sql})
    GROUP BY ALL
)
SELECT sample_id, printf('P%05d', row_number() OVER (ORDER BY sample_id, dataset) - 1) AS patient_id, dataset,
    cohort_role, diagnosis, label_binary, city, sample_year, gene_values, pathway_values, genetic_burden_score,
    carried_snps, snp_scores, [{expand_template("@", ENVIRONMENT_NAMES)}] AS env_values,
    [{expand_template("@", SERUM_PROTEINS)}] AS serum_values
FROM biomarkers
LEFT JOIN (SELECT sample_id, city, sample_year FROM cohort_samples) USING (sample_id)
LEFT JOIN ({risk_sql}) USING (sample_id)
LEFT JOIN ({SCALED_PANELS}) USING (sample_id)
LEFT JOIN (SELECT *, obs_year AS sample_year FROM ({environment_sql})) USING (city, sample_year)"""


PATIENT_MATRIX = _patient_matrix_sql(
    BIOMARKER_TABLE, GENETIC_RISK, ENVIRONMENT_FEATURES
)

_COMBINED_MATRIX = f"""
WITH loaded AS MATERIALIZED ({HARMONIZED_MATRIX}), downloaded AS MATERIALIZED ({MATRIX_FROM_FILES})
SELECT * FROM (
    SELECT * FROM loaded UNION ALL BY NAME SELECT * FROM downloaded ANTI JOIN loaded USING (dataset, sample_id)
)
WHERE (gene IN (SELECT gene FROM loaded) OR NOT EXISTS (FROM loaded))
    AND (gene IN (SELECT gene FROM downloaded) OR NOT EXISTS (FROM downloaded))"""

_DOWNLOADED_HITS = f"""(
SELECT row_number() OVER (ORDER BY file_name, line_no) AS assoc_id, snp_id, coalesce(effect_size, 1) AS effect_size
FROM ({DOWNLOADED_ASSOCIATIONS})
WHERE p_value < 5e-6 AND snp_id IS NOT NULL)"""

PATIENT_MATRIX_FROM_FILES = _patient_matrix_sql(
    biomarker_table_sql(_COMBINED_MATRIX),
    genetic_risk_sql(_DOWNLOADED_HITS),
    environment_features_sql(
        f"(SELECT *, NULL AS received_at FROM ({AIR_LINES}) WHERE status = 'ok')"
    ),
)

FEATURE_CATALOGUE = f"""
WITH patients AS MATERIALIZED ({PATIENT_MATRIX}),
cells AS (
    SELECT modality, feature, (modality = 'pathway')::INTEGER AS part, 0 AS place, feature_value AS x
    FROM ({BIOMARKER_TABLE})
    UNION ALL
    SELECT 'snp', 'snp_' || snp_id, 2, variant_no,
        CASE WHEN carried_snps IS NOT NULL THEN coalesce(snp_scores[list_position(carried_snps, snp_id)], 0) END
    FROM patients, ({INDEXED_VARIANTS})
    UNION ALL
    SELECT 'snp', 'genetic_burden_score', 3, 0, genetic_burden_score FROM patients
    UNION ALL
    SELECT 'env', unnest({list(ENVIRONMENT_NAMES)}), 4, generate_subscripts(env_values, 1), unnest(env_values)
    FROM patients
    UNION ALL
    SELECT 'serum', unnest({list(SERUM_PROTEINS)}), 5, generate_subscripts(serum_values, 1), unnest(serum_values)
    FROM patients
)
SELECT modality, feature, (row_number() OVER (ORDER BY part, place, feature))::INTEGER AS feature_no,
    count(*) - count(x) AS n_missing, count(*) FILTER (abs(x) > 1e-9) AS n_nonzero, avg(x) AS mean_value
FROM cells
GROUP BY modality, feature, part, place"""

VARIANT_FEATURE_SCORES = f"""
WITH cells AS MATERIALIZED (
    SELECT variant_no, label_binary, coalesce(snp_scores[list_position(carried_snps, snp_id)], 0) AS x
    FROM ({PATIENT_MATRIX}), ({INDEXED_VARIANTS})
    WHERE carried_snps IS NOT NULL
)
SELECT variant_no, 'snp_' || snp_id AS feature, count(*) FILTER (x <> 0) AS n_carriers, avg(x) AS mean_value,
    stddev_pop(x) AS std_value, f_score
FROM ({INDEXED_VARIANTS})
LEFT JOIN ({anova_sql("cells", "variant_no", "x")}) USING (variant_no)
LEFT JOIN cells USING (variant_no)
GROUP BY variant_no, snp_id, f_score"""
