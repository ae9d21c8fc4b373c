"""DuckDB SQL equivalents of the queries in :mod:`cohortweave.queries.expression`."""

from cohortweave.queries.sql_parts import (
    BINARY_TARGET,
    anova_sql,
    diagnosis,
    finite_or_null,
    text_or_null,
    trim_whitespace,
)


def standardized(levels_sql: str) -> str:
    """Build SQL that log-transforms linear-scale cohorts and adds each gene's z-scores and variance per cohort."""
    return f"""
SELECT *, var_samp(scaled_level) OVER of_gene AS gene_variance,
    CASE WHEN stddev_pop(scaled_level) OVER of_gene >= 1e-9
        THEN (scaled_level - avg(scaled_level) OVER of_gene) / stddev_pop(scaled_level) OVER of_gene END AS z
FROM (
    SELECT sample_id, gene, dataset, coalesce(max(gene_level) OVER (PARTITION BY dataset) > 100, false) AS was_logged,
        CASE WHEN was_logged AND gene_level IS NOT NULL THEN log2(greatest(gene_level, 1))
            ELSE gene_level END AS scaled_level
    FROM ({levels_sql})
)
WINDOW of_gene AS (PARTITION BY dataset, gene)"""


def top_variable_genes_sql(scores_relation: str) -> str:
    """Build SQL that selects the 5,000 highest-variance genes of each cohort from ``scores_relation``."""
    return f"""
SELECT dataset, gene,
    (row_number() OVER (PARTITION BY dataset ORDER BY round(gene_variance, 9) DESC NULLS LAST, gene))::INTEGER
        AS rank_no,
    gene_variance
FROM (SELECT dataset, gene, max(gene_variance) AS gene_variance FROM {scores_relation} GROUP BY ALL)
QUALIFY rank_no <= 5000"""


def harmonize_sql(levels_sql: str, labels_sql: str) -> str:
    """Build SQL for the labelled z-scores of the variable genes shared by all cohorts."""
    return f"""
WITH scores AS ({standardized(levels_sql)}),
kept AS ({top_variable_genes_sql("scores")}),
shared AS (SELECT gene FROM kept GROUP BY gene HAVING count(*) = (SELECT count(DISTINCT dataset) FROM kept))
SELECT sample_id, gene, dataset, cohort_role, diagnosis, label_binary, z
FROM scores JOIN shared USING (gene) JOIN ({labels_sql}) USING (dataset, sample_id)
WHERE label_binary IS NOT NULL"""


SAMPLE_LABELS = f"""
SELECT sample_id, dataset, cohort_role, {diagnosis("label")} AS diagnosis, {BINARY_TARGET} AS label_binary
FROM (SELECT sample_id, dataset, lower({trim_whitespace("raw_label")}) AS label FROM cohort_samples)
LEFT JOIN cohorts USING (dataset)"""

LABEL_VOCABULARY = f"""
SELECT dataset, n_samples, n_blank, len(raw_labels) AS n_distinct, raw_labels,
    list_filter(raw_labels, lambda word: NOT coalesce(list_contains(covered, lower(word)), false)) AS unmapped_labels
FROM (
    SELECT dataset, count(*) AS n_samples, count(*) - count(label) AS n_blank,
        list_sort(list_distinct(list(label))) AS raw_labels
    FROM (SELECT dataset, {text_or_null("raw_label")} AS label FROM cohort_samples)
    GROUP BY dataset
)
LEFT JOIN (SELECT dataset, list_transform(label_rules, lambda rule: rule.raw_label) AS covered FROM cohorts)
    USING (dataset)"""

GENE_LEVELS = f"""
SELECT sample_id, gene, dataset, avg({finite_or_null("intensity")}) AS gene_level, count({finite_or_null("intensity")}) AS n_values
FROM expression_cells
JOIN cohort_samples USING (dataset, sample_id)
JOIN cohorts USING (dataset)
JOIN (
    SELECT platform, probe_id, arg_max(gene, row_no) AS gene
    FROM (SELECT row_no, platform, {trim_whitespace("probe_id")} AS probe_id, {trim_whitespace("gene")} AS gene FROM probe_genes)
    WHERE probe_id <> '' AND gene NOT IN ('', '---', 'NA')
    GROUP BY platform, probe_id
) USING (platform, probe_id)
GROUP BY ALL"""

GENE_ZSCORES = f"SELECT sample_id, gene, dataset, was_logged, scaled_level, z FROM ({standardized(GENE_LEVELS)})"

VARIABLE_GENES = top_variable_genes_sql(f"({standardized(GENE_LEVELS)})")

GENE_OVERLAP = f"""
WITH kept AS ({VARIABLE_GENES})
SELECT gene, count(*) AS n_cohorts, count(DISTINCT platform) AS n_platforms,
    count(*) = (SELECT count(DISTINCT dataset) FROM kept) AS is_common
FROM kept JOIN cohorts USING (dataset)
GROUP BY gene"""

HARMONIZED_MATRIX = harmonize_sql(GENE_LEVELS, SAMPLE_LABELS)

_TOP_GENES = f"""
SELECT gene, (row_number() OVER (ORDER BY round(f_score, 6) DESC NULLS LAST, gene))::INTEGER AS rank_no, n_values,
    f_score
FROM ({anova_sql("matrix", "gene", "z")})
WHERE variance > 0.01
QUALIFY rank_no <= 50"""

_GENE_SETS = (
    "(SELECT term, genes FROM lookups WHERE kind = 'gene_set' AND genes IS NOT NULL)"
)

BIOMARKER_RANKING = f"WITH matrix AS ({HARMONIZED_MATRIX}) {_TOP_GENES}"


def biomarker_table_sql(matrix_sql: str) -> str:
    """Build SQL for each sample's values and pathway scores on the top-ranked genes of a harmonised matrix."""
    return f"""
WITH matrix AS ({matrix_sql}),
best AS ({_TOP_GENES}),
samples AS (SELECT DISTINCT sample_id, dataset, cohort_role, diagnosis, label_binary FROM matrix),
chosen AS (SELECT dataset, sample_id, gene, z FROM matrix JOIN best USING (gene)),
pathways AS (
    SELECT dataset, sample_id, term, avg(z) AS score
    FROM chosen JOIN (SELECT term, unnest(list_distinct(genes)) AS gene FROM {_GENE_SETS}) USING (gene)
    GROUP BY ALL
)
SELECT sample_id, 'gene' AS modality, gene AS feature, dataset, cohort_role, diagnosis, label_binary, z AS feature_value
FROM (SELECT *, unnest((SELECT list(gene) FROM best)) AS gene FROM samples)
LEFT JOIN chosen USING (dataset, sample_id, gene)
UNION ALL
SELECT sample_id, 'pathway', 'pathway_' || term, dataset, cohort_role, diagnosis, label_binary, coalesce(score, 0)
FROM (SELECT *, unnest((SELECT list(term) FROM {_GENE_SETS})) AS term FROM samples)
LEFT JOIN pathways USING (dataset, sample_id, term)"""


BIOMARKER_TABLE = biomarker_table_sql(HARMONIZED_MATRIX)

PATHWAY_SCORES = f"""
WITH scores AS ({GENE_ZSCORES}),
members AS (
    SELECT sample_id, term AS gene_set, z
    FROM scores JOIN (SELECT term, unnest(list_distinct(genes)) AS gene FROM {_GENE_SETS}) USING (gene)
)
SELECT sample_id, gene_set, count(z) AS n_genes, coalesce(avg(z), 0) AS score
FROM (
    SELECT sample_id, unnest((SELECT list(term) FROM {_GENE_SETS})) AS gene_set
    FROM (SELECT DISTINCT sample_id FROM scores)
)
LEFT JOIN members USING (sample_id, gene_set)
GROUP BY ALL"""

BIOMARKER_REPLICATION = f"""
SELECT gene,
    count(z) FILTER (cohort_role = 'train') AS n_train,
    avg(z) FILTER (cohort_role = 'train' AND label_binary = 1)
        - avg(z) FILTER (cohort_role = 'train' AND label_binary = 0) AS train_difference,
    count(z) FILTER (cohort_role = 'validation') AS n_validation,
    avg(z) FILTER (cohort_role = 'validation' AND label_binary = 1)
        - avg(z) FILTER (cohort_role = 'validation' AND label_binary = 0) AS validation_difference,
    coalesce((train_difference > 1e-9 AND validation_difference > 1e-9)
        OR (train_difference < -1e-9 AND validation_difference < -1e-9), false) AS replicates
FROM ({HARMONIZED_MATRIX})
GROUP BY gene"""

COHORT_MATRICES = f"""
WITH levels AS ({GENE_LEVELS})
SELECT dataset, sample_id, min(gene) AS first_gene, max(gene) AS last_gene,
    list(gene_level ORDER BY gene) AS gene_levels
FROM (SELECT DISTINCT dataset, sample_id FROM levels)
JOIN (SELECT DISTINCT dataset, gene FROM levels) USING (dataset)
LEFT JOIN levels USING (dataset, sample_id, gene)
GROUP BY ALL"""

STORED_COHORTS = f"""
WITH scores AS ({standardized(GENE_LEVELS)}),
runs AS (SELECT dataset, CASE WHEN released_on < DATE '2019-01-01' THEN 1 ELSE 2 END AS loaded_in_run FROM cohorts),
kept AS (SELECT dataset, gene, loaded_in_run FROM ({top_variable_genes_sql("scores")}) JOIN runs USING (dataset)),
held AS (SELECT dataset, gene, unnest(range(loaded_in_run, 3)) AS after_run FROM kept),
common AS (
    SELECT after_run, count(*) FILTER (n_holders = n_stored) AS n_common_genes
    FROM (SELECT after_run, gene, count(*) AS n_holders FROM held GROUP BY ALL)
    JOIN (SELECT after_run, count(DISTINCT dataset) AS n_stored FROM held GROUP BY ALL) USING (after_run)
    GROUP BY ALL
)
SELECT dataset, loaded_in_run, count(DISTINCT sample_id) AS n_samples, count(DISTINCT gene) AS n_genes,
    count(z) AS n_values, n_common_genes
FROM scores JOIN kept USING (dataset, gene) JOIN common ON after_run = loaded_in_run
GROUP BY ALL"""
