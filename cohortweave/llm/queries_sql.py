"""DuckDB SQL equivalents of the queries in :mod:`cohortweave.llm.queries` that can be fully expressed in SQL."""

import string

_LOWERCASE_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"

ARCHIVE_RECORDS = """
SELECT page_id, payload_bytes, payload_digest, if(page_id < original, 'revisit', 'response') AS record_type,
    if(page_id < original, original, NULL) AS refers_to
FROM (
    SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
        if(strlen(payload) >= 1000, max(page_id) OVER (PARTITION BY payload), NULL) AS original
    FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)"""

_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)

BENCHMARK_OVERLAPS = f"""
WITH docs AS (SELECT doc_id, {_WORDS_SQL} AS words FROM documents),
windows AS (
    SELECT item_id::VARCHAR AS item_id, least(len(words), 10) AS n,
        unnest(list_transform(range(greatest(len(words) - 9, 1)), lambda i: words[i + 1:i + 10])) AS passage
    FROM (SELECT item_id, {_WORDS_SQL} AS words FROM benchmark)
    WHERE len(words) > 0
),
passages AS (
    SELECT doc_id, unnest(range(len(words) - n + 1)) AS first,
        unnest(list_transform(range(len(words) - n + 1), lambda i: words[i + 1:i + n])) AS passage
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list_distinct(list(item_id))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(first, first + n)) AS place FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM docs LEFT JOIN hits USING (doc_id)"""

PHRASE_COLLOCATIONS = rf"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang,
        regexp_extract_all(unnest(regexp_split_to_array({_LOWERCASE_TEXT_SQL}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
    FROM documents
),
counts AS MATERIALIZED (
    SELECT lang, words, count(*) AS a
    FROM (
        SELECT lang, unnest(list_transform(range(len(words) - k + 1), lambda i: words[i + 1:i + k])) AS words
        FROM pieces, range(1, 6) AS lengths(k)
    )
    GROUP BY ALL HAVING a >= 100
),
inner_parts AS (
    SELECT lang, words[first:last] AS words, a
    FROM counts, range(1, 6) AS firsts(first), range(1, 6) AS lasts(last)
    WHERE first < last AND last <= len(words) AND last - first + 1 < len(words)
),
cuts AS (
    SELECT lang, words, a, unnest(range(1, len(words))) AS k FROM counts ANTI JOIN inner_parts USING (lang, words, a)
),
scored AS (
    SELECT cuts.lang, array_to_string(cuts.words, ' ') AS phrase, cuts.a, heads.a AS l, tails.a AS r, n,
        (1000::HUGEINT * cuts.a * n // (heads.a::HUGEINT * tails.a))::BIGINT AS score
    FROM cuts
    JOIN counts AS heads ON heads.lang = cuts.lang AND heads.words = cuts.words[:k]
    JOIN counts AS tails ON tails.lang = cuts.lang AND tails.words = cuts.words[k + 1:]
    JOIN (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang) AS totals ON totals.lang = cuts.lang
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.words ORDER BY score, k) = 1
)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM scored
QUALIFY rank <= 2000"""

DEDUPLICATED_LINES = rf"""
WITH lines AS (
    SELECT doc_id, line_no, text,
        regexp_replace({_LOWERCASE_TEXT_SQL}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM (
        SELECT doc_id, generate_subscripts(parts, 1) AS line_no, unnest(parts) AS text
        FROM (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
    )
),
owners AS (
    SELECT key, max(doc_id) AS owner FROM lines WHERE length(key) >= 20 GROUP BY key HAVING count(DISTINCT doc_id) >= 3
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (doc_id < owner) AS n_dropped,
    sha256(coalesce(string_agg(text, chr(10) ORDER BY line_no) FILTER (coalesce(doc_id = owner, true)), ''))
        AS kept_sha256
FROM lines LEFT JOIN owners USING (key)
GROUP BY doc_id"""
