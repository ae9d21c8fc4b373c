"""DuckDB reference SQL for :mod:`cohortweave.queries.variants`."""

from cohortweave.queries.expression_sql import SAMPLE_LABELS
from cohortweave.queries.files_sql import DOWNLOADED_ASSOCIATIONS
from cohortweave.queries.sql_parts import (
    parse_unsigned_int,
    parse_decimal,
    summary,
    text_or_null,
)

_HITS = f"""(
SELECT * FROM (
    SELECT assoc_id, {text_or_null("snps")} AS snp_id, {text_or_null("chr_id")} AS chromosome,
        {parse_unsigned_int("chr_pos")} AS chr_pos, {parse_decimal("p_value")} AS p_value, {text_or_null("mapped_gene")} AS mapped_gene,
        {text_or_null("risk_allele")} AS risk_allele, coalesce({parse_decimal("or_beta")}, 1) AS effect_size,
        pow(coalesce(nullif({parse_decimal("risk_allele_freq")}, 0), 0.1), 2) AS carrier_probability
    FROM associations
)
WHERE p_value < 5e-6 AND snp_id IS NOT NULL)"""

_GENOTYPE_CALLS = "(SELECT DISTINCT sample_id, snp_id, dosage FROM genotypes)"


def variant_weights_sql(hits: str) -> str:
    """Return SQL that adds the standardized effect size as ``weight`` to the significant associations ``hits``."""
    weight = "(effect_size - avg(effect_size) OVER ()) / (stddev_pop(effect_size) OVER () + 1e-8)"
    return f"(SELECT *, {weight} AS weight FROM {hits})"


def genetic_risk_sql(hits: str) -> str:
    """Return SQL for each genotyped sample's burden and variant scores over the significant associations ``hits``."""
    return f"""
SELECT sample_id, coalesce(sum(dosage * weight), 0) AS genetic_burden_score,
    coalesce(list(snp_id ORDER BY snp_id) FILTER (dosage <> 0 AND is_last), []) AS carried_snps,
    coalesce(list(dosage * weight ORDER BY snp_id) FILTER (dosage <> 0 AND is_last), []) AS snp_scores
FROM {_GENOTYPE_CALLS}
LEFT JOIN (
    SELECT snp_id, weight, assoc_id = max(assoc_id) OVER (PARTITION BY snp_id) AS is_last FROM {variant_weights_sql(hits)}
) USING (snp_id)
GROUP BY sample_id"""


VARIANT_WEIGHTS = f"SELECT assoc_id, snp_id, p_value, effect_size, weight, carrier_probability FROM {variant_weights_sql(_HITS)}"

TOP_HITS = f"""
SELECT (row_number() OVER (ORDER BY p_value, assoc_id))::INTEGER AS rank_no, assoc_id, snp_id, chromosome, chr_pos,
    p_value, mapped_gene, risk_allele
FROM {_HITS}
QUALIFY rank_no <= 10"""

GENETIC_RISK = genetic_risk_sql(_HITS)

INDEXED_VARIANTS = f"""
SELECT snp_id, row_number() OVER (ORDER BY snp_id) - 1 AS variant_no FROM (SELECT DISTINCT snp_id FROM {_HITS})"""

SPARSE_VARIANT_SCORES = f"""
SELECT snp_id, variant_no, sample_id, score
FROM ({INDEXED_VARIANTS})
LEFT JOIN (SELECT sample_id, unnest(carried_snps) AS snp_id, unnest(snp_scores) AS score FROM ({GENETIC_RISK}))
    USING (snp_id)"""

CARRIER_RATES = f"""
SELECT snp_id, n_associations, expected_share, count(dosage) AS n_called, count(*) FILTER (dosage = 2) AS n_homozygous,
    n_homozygous / nullif(n_called, 0) AS observed_share
FROM (
    SELECT snp_id, count(*) AS n_associations, arg_max(carrier_probability, assoc_id) AS expected_share
    FROM {_HITS}
    GROUP BY snp_id
)
LEFT JOIN {_GENOTYPE_CALLS} USING (snp_id)
GROUP BY snp_id, n_associations, expected_share"""

LABEL_CORRELATION = f"""
SELECT snp_id, count(*) FILTER (label_binary = 1) AS n_cases, count(*) FILTER (label_binary = 0) AS n_controls,
    avg(dosage) FILTER (label_binary = 1) AS case_dosage, avg(dosage) FILTER (label_binary = 0) AS control_dosage,
    CASE WHEN min(dosage) < max(dosage) AND min(label_binary) < max(label_binary)
        THEN corr(dosage, label_binary) END AS correlation
FROM {_GENOTYPE_CALLS} JOIN ({SAMPLE_LABELS}) USING (sample_id)
WHERE dosage IS NOT NULL AND label_binary IS NOT NULL
GROUP BY snp_id"""

BURDEN_BY_DIAGNOSIS = f"""
SELECT coalesce(diagnosis, 'unknown') AS diagnosis, count(*) AS n_samples,
    {summary("genetic_burden_score", "stddev_pop")}
FROM ({GENETIC_RISK}) LEFT JOIN ({SAMPLE_LABELS}) USING (sample_id)
GROUP BY 1"""

MERGED_ASSOCIATIONS = f"""
WITH listed AS (
    SELECT {text_or_null("pubmed_id")} AS pubmed_id, {text_or_null("snps")} AS snp_id, {parse_decimal("p_value")} AS p_value,
        {parse_decimal("or_beta")} AS effect_size, false AS is_download, '' AS file_name, assoc_id AS line_no
    FROM associations
    UNION ALL
    SELECT paper, snp_id, p_value, effect_size, true, file_name, line_no FROM ({DOWNLOADED_ASSOCIATIONS})
)
SELECT pubmed_id, snp_id, p_value, effect_size, coalesce(p_value < 5e-6, false) AS significant,
    CASE WHEN NOT is_download THEN 'kept' WHEN bool_and(is_download) OVER finding THEN 'inserted'
        ELSE 'updated' END AS outcome
FROM listed
WHERE pubmed_id IS NOT NULL AND snp_id IS NOT NULL
WINDOW finding AS (PARTITION BY pubmed_id, snp_id)
QUALIFY row_number() OVER (finding ORDER BY is_download DESC, file_name DESC, line_no DESC) = 1"""
