"""DuckDB reference SQL for :mod:`cohortweave.queries.proteins`, with sequences exploded to one row per residue.

The isoelectric point requires root finding, so there is no reference SQL for it or for the table that includes it.
"""

from cohortweave.functions.residues import ALPHABET
from cohortweave.queries.sql_parts import (
    expand_template,
    finite_or_null,
    minmax_scale_sql,
)
from cohortweave.sources.tables import SERUM_PROTEINS


def _lookup_join_sql(kind: str, join_key: str) -> str:
    return f"LEFT JOIN (SELECT term AS {join_key}, amount AS {kind} FROM lookups WHERE kind = '{kind}') USING ({join_key})"


def _strict_sum_sql(column: str) -> str:
    return f"(CASE WHEN count({column}) = count(*) THEN fsum({column}) END)"


def _residue_fraction_sql(residues: str) -> str:
    return f"count(*) FILTER (contains('{residues}', residue)) / count(*)"


CLEANED_SEQUENCES = f"""
SELECT entry_code, upper(regexp_replace(residues, '[^{ALPHABET}{ALPHABET.lower()}]', '', 'g')) AS cleaned,
    length(cleaned)::INTEGER AS seq_length, (length(residues) - seq_length)::INTEGER AS n_removed
FROM protein_entries
WHERE seq_length >= 10"""

KMER_FREQUENCIES = f"""
SELECT entry_code, kmer, (dense_rank() OVER (ORDER BY kmer))::INTEGER AS kmer_no, count(*)::INTEGER AS n_occurrences,
    count(*) / (seq_length - 2) AS frequency
FROM (
    SELECT entry_code, seq_length, unnest(letters) || unnest(letters[2:]) || unnest(letters[3:]) AS kmer
    FROM (SELECT *, string_split(cleaned, '') AS letters FROM ({CLEANED_SEQUENCES}))
)
WHERE kmer IS NOT NULL
GROUP BY entry_code, seq_length, kmer"""

_RESIDUES = f"""(
SELECT entry_code, seq_length, unnest(letters) AS residue, unnest(letters) || unnest(letters[2:]) AS pair
FROM (SELECT *, string_split(cleaned, '') AS letters FROM ({CLEANED_SEQUENCES})))"""

RESIDUE_COMPOSITION = f"""
SELECT entry_code, seq_length, [{expand_template(_residue_fraction_sql("@"), ALPHABET)}] AS aa_fractions
FROM {_RESIDUES}
GROUP BY entry_code, seq_length"""

MASS_AND_HYDROPATHY = f"""
SELECT entry_code, {_strict_sum_sql("mass")} - (count(*) - 1) * 18.0153 AS molecular_weight,
    {_strict_sum_sql("hydropathy")} / count(*) AS gravy
FROM {_RESIDUES} {_lookup_join_sql("mass", "residue")} {_lookup_join_sql("hydropathy", "residue")}
GROUP BY entry_code"""

CLASS_FRACTIONS = f"""
SELECT entry_code, {_residue_fraction_sql("FWY")} AS aromaticity, {_residue_fraction_sql("EMALK")} AS ss_helix, {_residue_fraction_sql("NPGSD")} AS ss_turn,
    {_residue_fraction_sql("VIYFWLT")} AS ss_sheet
FROM {_RESIDUES}
GROUP BY entry_code"""

INSTABILITY = f"""
SELECT entry_code, 10 * {_strict_sum_sql("pair_weight")} / seq_length AS instability_index,
    (instability_index >= 40.0005 - 1e-9)::INTEGER AS is_unstable
FROM {_RESIDUES} {_lookup_join_sql("pair_weight", "pair")}
WHERE pair IS NOT NULL
GROUP BY entry_code, seq_length"""

CURRENT_PANELS = f"""
SELECT sample_id, panel_id, {expand_template(finite_or_null("@") + " AS @", SERUM_PROTEINS)}
FROM serum_panels
QUALIFY row_number() OVER (PARTITION BY sample_id ORDER BY measured_at DESC, panel_id DESC) = 1"""

SCALED_PANELS = f"""
SELECT sample_id, panel_id, {expand_template(minmax_scale_sql("@") + " AS @", SERUM_PROTEINS)} FROM ({CURRENT_PANELS})"""
