"""Extract the main text of web pages using per-host consensus on container paths.

Scoring a page in isolation is unreliable: a long comment thread or a legal notice can outscore a short article. Pages
from the same host share templates, so the first pass scores each page's containers and aggregates path votes by host,
and the second pass extracts each page's text using the consensus paths.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    count,
    count_if,
    inline,
    lit,
    lower,
    make_valid_utf8,
    nullif,
    regexp_extract,
    sort_array,
    struct,
    xxhash64,
)

from cohortweave.functions.segments import slice_by_span
from cohortweave.llm.batches import SLICE_BYTES, byte_view, map_texts
from cohortweave.llm.columns import unique_column_name, text_of, with_struct_fields
from cohortweave.llm.html_containers import ScoredPage
from cohortweave.llm.staging import SaltedLookup, materialize

_VOTES_TYPE = pa.list_(
    pa.struct({"path": pa.int64(), "text_hash": pa.int64(), "is_best": pa.bool_()})
)
_EXTRACTION_TYPE = pa.struct(
    {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
)
_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:(?i)www\.)?(\[[^\]]*\]|[^/?#:\s]*)"


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.``, or null if the URL has no host."""
    return nullif(lower(regexp_extract(url, _HOST_PATTERN, 1)), lit(""))


def _host_key(url_col: str) -> Column:
    return xxhash64(extract_host(text_of(url_col)))


def _compute_votes(pages: pa.Array) -> pa.Array:
    def get_page_votes(page: ScoredPage) -> list[tuple[int, int, bool]]:
        best = page.best()
        return [
            (container.path, container.text_hash, container.path == best.path)
            for container in page.candidates
        ]

    return pa.array(
        [get_page_votes(ScoredPage(page)) for page in pages.to_pylist()], _VOTES_TYPE
    )


def count_path_votes(
    pages: DataFrame, *, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Count, per hashed ``host`` and ``path``, the distinct texts (``n_texts``), the distinct texts selected as a
    page's best (``n_votes``), and the selected containers including duplicates (``n_chosen``).

    Deduplicating by text means that a notice repeated on every page gets only one vote, regardless of its length.
    """
    votes = map_texts(
        _compute_votes,
        "array<struct<path:long,text_hash:long,is_best:boolean>>",
        col("html"),
    )
    host_df = pages.where(extract_host(text_of(url_col)).isNotNull())
    host_df = host_df.select(
        _host_key(url_col).alias("host"),
        make_valid_utf8(text_of(html_col)).alias("html"),
    )
    texts = host_df.select("host", inline(votes)).groupBy("host", "path", "text_hash")
    texts = texts.agg(count_if("is_best").alias("n_chosen"))
    return texts.groupBy("host", "path").agg(
        count("*").alias("n_texts"),
        count_if(col("n_chosen") > 0).alias("n_votes"),
        F.sum("n_chosen").alias("n_chosen"),
    )


def select_consensus_paths(
    vote_counts: DataFrame, min_votes: int = 3, min_share: float = 0.02
) -> SaltedLookup:
    """Return each host's consensus ``paths``, ordered by descending selection rate.

    A path qualifies if most of its texts were selected and it has at least ``min_votes`` votes and ``min_share`` of
    its host's votes. This allows multiple templates per host while capping the number of paths at ``1 / min_share``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be above 0 and at most 1")
    votes = materialize(vote_counts.where(col("n_votes") > 0), "path-votes")
    host_totals = votes.groupBy("host").agg(
        F.sum("n_votes").alias("host_votes"), F.sum("n_chosen").alias("n_rows")
    )
    candidates = votes.where(
        (col("n_votes") >= min_votes) & (2 * col("n_votes") > col("n_texts"))
    )
    consensus = candidates.join(host_totals, "host").where(
        col("n_votes") >= min_share * col("host_votes")
    )
    sort_key = struct(
        (col("n_votes") / col("n_texts")).alias("rate"), "n_votes", "path"
    )
    paths = sort_array(collect_list(sort_key), asc=False)["path"]
    return SaltedLookup.store(
        consensus.groupBy("host", "n_rows").agg(paths.alias("paths")),
        "host",
        "host-paths",
    )


def _extract_page(page: str, paths: list[int] | None) -> tuple[str, str | None, bool]:
    scored = ScoredPage(page)
    matched = scored.first_of(paths or ())
    if (selected := matched or scored.best()) is None:
        return "", None, False
    return (
        scored.text_of(selected),
        ">".join(node.step for node in reversed(selected.lineage())),
        matched is not None,
    )


def _extract_batches(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    for pages, paths in batches:
        for rows in slice_by_span(byte_view(pages)[1][:-1], SLICE_BYTES):
            yield pa.array(
                list(
                    map(_extract_page, pages[rows].to_pylist(), paths[rows].to_pylist())
                ),
                _EXTRACTION_TYPE,
            )


def extract_main_text(
    pages: DataFrame,
    host_paths: SaltedLookup | None = None,
    *,
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Add each page's main ``text``, the ``path`` of its container, and whether it was found ``by_consensus``.

    The text excludes menus, headers, footers, sidebars, notices, ads, forms, scripts, styles and reader comments.
    Character references are decoded, whitespace within a block is collapsed to a single space, and blocks are joined
    with newlines. ``host_paths`` is the output of :func:`select_consensus_paths`, computed from ``pages`` by default.

    A page with no host, or with no text at any consensus path, falls back to its own best container. Null HTML and
    boilerplate-only pages produce an empty text and a null path. Duplicate pages vote once. Pages are never truncated.
    Empty input produces empty output, and input columns with the same name as an output column are overwritten.
    """
    host_paths = host_paths or select_consensus_paths(
        count_path_votes(pages, url_col=url_col, html_col=html_col)
    )
    html = make_valid_utf8(text_of(html_col))
    keyed_df = pages.select(
        _host_key(url_col).alias("host"),
        F.hash(text_of(url_col), html).alias("page_hash"),
        struct("*").alias("page"),
    )
    paths_col = unique_column_name(pages, "_paths")
    joined_df = host_paths.attach_to(keyed_df, ["page_hash"]).select(
        "page.*", col("paths").alias(paths_col)
    )
    extract_udf = arrow_udf(
        _extract_batches, "text string, path string, by_consensus boolean"
    )
    return with_struct_fields(joined_df, extract_udf(html, col(paths_col))).drop(
        paths_col
    )
