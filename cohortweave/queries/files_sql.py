"""DuckDB SQL equivalents of the queries in :mod:`cohortweave.queries.files`, run directly on the archived lines."""

from cohortweave.queries.expression_sql import harmonize_sql
from cohortweave.queries.sql_parts import (
    BINARY_TARGET,
    CITY_ALIASES,
    diagnosis,
    parse_unsigned_int,
    parse_decimal,
    trim_whitespace,
)
from cohortweave.sources.tables import AIR_MEASURES


def _first_line_no_sql(condition: str) -> str:
    return f"min(line_no) FILTER ({condition}) OVER (PARTITION BY file_name)"


def _section_lines_sql(kind: str, marker: str) -> str:
    begin_line, end_line = (
        _first_line_no_sql(f"starts_with(line_text, '!{marker}_table_{suffix}')")
        for suffix in ("begin", "end")
    )
    return f"""(
SELECT * FROM source_lines WHERE kind = '{kind}' QUALIFY line_no > {begin_line} AND coalesce(line_no < {end_line}, true))"""


def _data_rows_sql(lines_relation: str, cells_expr: str) -> str:
    """Build SQL for each file's data rows, with the parsed fields as ``cells`` and the header fields as ``names``."""
    return f"""(
SELECT *, first_value(cells) OVER in_file AS names
FROM (SELECT file_name, subject, line_no, {cells_expr} AS cells FROM {lines_relation})
WINDOW in_file AS (PARTITION BY file_name ORDER BY line_no)
QUALIFY row_number() OVER in_file > 1)"""


def _lines_of_kind_sql(kind: str) -> str:
    return f"(SELECT * FROM source_lines WHERE kind = '{kind}')"


def _column_index_sql(*headers: str) -> str:
    positions = ", ".join(f"list_position(names, '{header}')" for header in headers)
    return f"coalesce({positions})"


def _column_index_by_regex_sql(pattern: str) -> str:
    return f"list_position(list_transform(names, lambda name: regexp_matches(lower(name), '{pattern}')), true)"


def _cell_value_sql(header: str) -> str:
    return f"nullif(cells[{_column_index_sql(header)}], '')"


def _json_number_sql(path: str) -> str:
    return f"""(CASE WHEN json_type(reply, {path}) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
        THEN TRY_CAST(json_extract_string(reply, {path}) AS DOUBLE) END)"""


_TAB_CELLS = f"list_transform(string_split(line_text, chr(9)), lambda cell: {trim_whitespace('cell')})"
_SERIES_CELLS = f"""list_transform({_TAB_CELLS}, lambda cell: trim(cell, '"'))"""
_COMMA_CELLS = f"list_transform(string_split(line_text, ','), lambda cell: {trim_whitespace('cell')})"
_CSV_CELLS = """list_transform(
    regexp_extract_all(rtrim(line_text, chr(13)) || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda cell: CASE WHEN regexp_full_match(cell, '"(?:[^"]|"")*"') THEN replace(cell[2:-2], '""', '"') ELSE cell END
)"""

PROBE_ANNOTATION = f"""
SELECT platform, probe_id, gene
FROM (
    SELECT file_name, line_no, subject AS platform, cells[{_column_index_sql("ID")}] AS probe_id,
        cells[{_column_index_sql("ILMN_GENE", "SYMBOL", "GENE_SYMBOL", "GENE")}] AS gene
    FROM (
        SELECT * REPLACE (list_transform(names, lambda name: upper(name)) AS names)
        FROM {_data_rows_sql(_section_lines_sql("platform", "platform"), _TAB_CELLS)}
    )
)
WHERE probe_id <> '' AND gene NOT IN ('', '---', 'NA')
QUALIFY row_number() OVER (PARTITION BY platform, probe_id ORDER BY file_name DESC, line_no DESC) = 1"""

_MATRIX_LINES = f"(SELECT * FROM {_section_lines_sql('series', 'series_matrix')} WHERE {trim_whitespace('line_text')} <> '')"

EXPRESSION_CELLS = f"""
SELECT file_name, subject AS dataset, names[place] AS sample_id, cells[1] AS probe_id,
    {parse_decimal("cells[place]")} AS intensity
FROM (SELECT *, unnest(range(2, len(names) + 1)) AS place FROM {_data_rows_sql(_MATRIX_LINES, _SERIES_CELLS)})"""

LISTED_SAMPLES = f"""
WITH heads AS (
    SELECT file_name, dataset, line_no, line_text, lower(label_field) || ':' AS tag, {_SERIES_CELLS} AS cells
    FROM {_lines_of_kind_sql("series")} JOIN cohorts ON subject = dataset
    QUALIFY coalesce(line_no < {_first_line_no_sql("starts_with(line_text, '!series_matrix_table_begin')")}, true)
),
chosen AS (
    SELECT file_name, dataset, tag,
        arg_max(cells, line_no) FILTER (starts_with(line_text, '!Sample_geo_accession')) AS ids,
        arg_min(cells, line_no)
            FILTER (starts_with(line_text, '!Sample_characteristics_ch1') AND contains(lower(line_text), tag)) AS words
    FROM heads
    GROUP BY ALL
),
samples AS (
    SELECT file_name, (place - 1)::INTEGER AS sample_pos, dataset, ids[place] AS sample_id, lower(words[place]) AS word,
        CASE WHEN contains(word, tag) THEN {trim_whitespace("substr(word, strpos(word, tag) + length(tag))")} END AS follows,
        coalesce(nullif(follows, ''), 'unknown') AS label
    FROM (SELECT *, unnest(range(2, len(ids) + 1)) AS place FROM chosen)
)
SELECT file_name, sample_pos, dataset, sample_id, label AS raw_label, {diagnosis("label")} AS diagnosis
FROM samples JOIN cohorts USING (dataset)
WHERE sample_id <> ''"""

SERIES_AUDIT = f"""
WITH listed AS ({LISTED_SAMPLES}), measured AS ({EXPRESSION_CELLS})
SELECT file_name, dataset,
    (SELECT count(*) FROM listed WHERE file_name = audited.file_name) AS n_listed,
    (SELECT count(*) FROM listed WHERE file_name = audited.file_name AND diagnosis = 'unknown') AS n_unknown,
    (SELECT count(DISTINCT probe_id) FROM measured WHERE file_name = audited.file_name) AS n_probes,
    (SELECT count(DISTINCT sample_id) FROM measured WHERE file_name = audited.file_name) AS n_measured,
    (SELECT count(DISTINCT sample_id) FROM measured JOIN listed USING (file_name, sample_id)
        WHERE file_name = audited.file_name) AS n_matched,
    (SELECT count(*) FROM measured WHERE file_name = audited.file_name AND intensity IS NULL) AS n_missing,
    has_end_marker
FROM (
    SELECT file_name, dataset, bool_or(starts_with(line_text, '!series_matrix_table_end')) AS has_end_marker
    FROM {_lines_of_kind_sql("series")} JOIN cohorts ON subject = dataset
    GROUP BY ALL
) AS audited"""

_FILE_LEVELS = f"""
SELECT sample_id, gene, dataset, avg(intensity) AS gene_level
FROM ({EXPRESSION_CELLS})
SEMI JOIN listed USING (file_name, sample_id)
JOIN cohorts USING (dataset)
JOIN ({PROBE_ANNOTATION}) USING (platform, probe_id)
GROUP BY ALL"""

_FILE_LABELS = f"""
SELECT dataset, sample_id, cohort_role, diagnosis, {BINARY_TARGET} AS label_binary
FROM listed JOIN cohorts USING (dataset)
QUALIFY row_number() OVER (PARTITION BY dataset, sample_id ORDER BY file_name, sample_pos) = 1"""

MATRIX_FROM_FILES = f"""
WITH listed AS ({LISTED_SAMPLES})
SELECT dataset, sample_id, gene, cohort_role, diagnosis, label_binary, z
FROM ({harmonize_sql(_FILE_LEVELS, _FILE_LABELS)})"""

_CLIMATE_LINES = f"""(
SELECT *, upper({trim_whitespace("line_text")}) AS marker FROM {_lines_of_kind_sql("climate")}
QUALIFY line_no >= coalesce(
    {_first_line_no_sql("marker = '-END HEADER-'")} + 1, {_first_line_no_sql("starts_with(marker, 'PARAMETER,YEAR')")}
))"""

ANNUAL_CLIMATE = f"""
SELECT city, TRY_CAST(year_text AS INTEGER) AS obs_year, avg(annual) FILTER (parameter = 'T2M') AS t2m_mean,
    avg(annual) FILTER (parameter = 'RH2M') AS rh2m_mean
FROM (
    SELECT lower({trim_whitespace("subject")}) AS term, {_cell_value_sql("PARAMETER")} AS parameter, {_cell_value_sql("YEAR")} AS year_text,
        {parse_decimal(_cell_value_sql("ANN"))} AS annual
    FROM {_data_rows_sql(_CLIMATE_LINES, _COMMA_CELLS)}
)
JOIN {CITY_ALIASES} USING (term)
WHERE parameter IN ('T2M', 'RH2M') AND regexp_full_match(year_text, '[0-9]{{4}}') AND annual <> -999
GROUP BY ALL"""

YEARLY_WEATHER = f"""
WITH documents AS (
    SELECT file_name, subject, string_agg(line_text, chr(10) ORDER BY line_no) AS body
    FROM {_lines_of_kind_sql("weather")}
    GROUP BY ALL
),
years AS (
    SELECT file_name, subject, reply, unnest(json_keys(reply, '$.properties.parameter.T2M')) AS year_text
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body ELSE '{{}}' END AS reply FROM documents)
)
SELECT file_name, TRY_CAST(year_text AS INTEGER) AS obs_year, subject AS city,
    nullif({_json_number_sql("'/properties/parameter/T2M/' || year_text")}, -999) AS temperature,
    nullif({_json_number_sql("'/properties/parameter/RH2M/' || year_text")}, -999) AS humidity,
    {_json_number_sql("'$.geometry.coordinates[1]'")} AS latitude,
    {_json_number_sql("'$.geometry.coordinates[0]'")} AS longitude
FROM years
WHERE regexp_full_match(year_text, '[0-9]{{4}}')"""

FASTA_RECORDS = rf"""
SELECT file_name, regexp_extract(description, '^[^ \t]*') AS entry_id, description, residues
FROM (
    SELECT file_name, record_no, {trim_whitespace("arg_min(line_text, line_no)[2:]")} AS description,
        regexp_replace(
            coalesce(string_agg(line_text, '' ORDER BY line_no) FILTER (NOT is_header), ''), '[ \t\n\v\f\r]', '', 'g'
        ) AS residues
    FROM (
        SELECT *, starts_with(line_text, '>') AS is_header,
            count(*) FILTER (is_header) OVER (PARTITION BY file_name ORDER BY line_no) AS record_no
        FROM {_lines_of_kind_sql("fasta")}
    )
    WHERE record_no > 0
    GROUP BY file_name, record_no
)"""

COUNTRY_INCIDENCE = f"""
SELECT file_name, TRY_CAST(year_value AS INTEGER) AS obs_year, incidence_per_100k
FROM (
    SELECT file_name, {parse_decimal("cells[year_at]")} AS year_value, {parse_decimal("cells[rate_at]")} AS incidence_per_100k
    FROM (
        SELECT *, {_column_index_by_regex_sql("country")} AS country_at, {_column_index_by_regex_sql("year")} AS year_at,
            {_column_index_by_regex_sql("incidence|e_inc")} AS rate_at
        FROM {_data_rows_sql(_lines_of_kind_sql("incidence"), _CSV_CELLS)}
    )
    WHERE country_at IS NULL OR contains(lower(cells[country_at]), 'india')
)
WHERE year_value = obs_year AND incidence_per_100k IS NOT NULL"""

_AIR_VALUES = ", ".join(
    f"CASE WHEN status = 'ok' THEN numbers[{index}] END AS {measure}"
    for index, measure in enumerate(AIR_MEASURES, 1)
)

AIR_LINES = f"""
SELECT file_name, status, CASE WHEN status = 'ok' THEN nullif(cells[1], '') END AS city,
    CASE WHEN status = 'ok' THEN TRY_CAST(day_text AS DATE) END AS reading_date, {_AIR_VALUES}
FROM (
    SELECT file_name, cells, {trim_whitespace("cells[2]")} AS day_text,
        list_transform(cells[3:], lambda cell: {parse_decimal("cell")}) AS numbers,
        CASE WHEN len(cells) <> 15 THEN 'bad_width'
            WHEN NOT regexp_full_match(day_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                OR TRY_CAST(day_text AS DATE) IS NULL THEN 'bad_date'
            WHEN len(list_filter(cells[3:], lambda cell: {trim_whitespace("cell")} <> '' AND {parse_decimal("cell")} IS NULL)) > 0
                THEN 'bad_number'
            ELSE 'ok' END AS status
    FROM (
        SELECT file_name, {_CSV_CELLS} AS cells FROM {_lines_of_kind_sql("air")}
        WHERE line_no > 1 AND {trim_whitespace("line_text")} <> ''
    )
)"""

_P_VALUE_INDEX = f"coalesce({_column_index_sql('P-VALUE', 'PVALUE', 'pvalue', 'p_value', 'P_VALUE')}, {_column_index_by_regex_sql('p-?value')})"

DOWNLOADED_ASSOCIATIONS = f"""
SELECT file_name, line_no, {_cell_value_sql("PUBMEDID")} AS paper, {_cell_value_sql("SNPS")} AS snp_id, {_cell_value_sql("CHR_ID")} AS chromosome,
    {parse_unsigned_int(_cell_value_sql("CHR_POS"))} AS chr_pos, {parse_decimal("cells[p_value_at]")} AS p_value,
    {_cell_value_sql("MAPPED_GENE")} AS mapped_gene, {_cell_value_sql("STRONGEST SNP-RISK ALLELE")} AS risk_allele,
    {_cell_value_sql("RISK ALLELE FREQUENCY")} AS risk_allele_freq, {_cell_value_sql("DISEASE/TRAIT")} AS trait,
    {parse_unsigned_int(_cell_value_sql("PUBMEDID"))} AS pubmed_id, {parse_decimal(_cell_value_sql("OR or BETA"))} AS effect_size,
    {_cell_value_sql("95% CI (TEXT)")} AS ci_95
FROM (SELECT *, {_P_VALUE_INDEX} AS p_value_at FROM {_data_rows_sql(_lines_of_kind_sql("association"), _TAB_CELLS)})
WHERE p_value_at IS NOT NULL"""

SIGNIFICANT_DOWNLOADED_ASSOCIATIONS = f"""
SELECT * EXCLUDE (line_no, paper) FROM ({DOWNLOADED_ASSOCIATIONS}) WHERE p_value < 5e-6 AND snp_id IS NOT NULL"""
