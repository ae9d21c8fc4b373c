"""Tests that text queries with a SQL equivalent match the results of running that SQL in DuckDB."""

import pytest

from cohortweave.llm import queries, queries_sql
from tests.support import assert_same_rows, data_dir, run_sql

STATEMENTS = {
    queries.archived_pages: queries_sql.ARCHIVE_RECORDS,
    queries.benchmark_overlaps: queries_sql.BENCHMARK_OVERLAPS,
    queries.deduplicated_lines: queries_sql.DEDUPLICATED_LINES,
    queries.phrase_collocations: queries_sql.PHRASE_COLLOCATIONS,
}


@pytest.mark.parametrize("query", STATEMENTS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    assert_same_rows(
        query(spark, data_dir("sf0.01")).toArrow(),
        run_sql(STATEMENTS[query], data_dir("sf0.01")),
    )
