"""Detect benchmark passages in training documents by winnowing, using only built-in Spark functions.

Winnowing keeps only the minimum word k-gram hash in each sliding window (Schleimer, Wilkerson and Aiken 2003).
Identical windows select the same fingerprint, so joining on fingerprints finds every shared span of at least a
window's length. Each hit is then expanded to the full windows that selected it and verified by comparing their words,
and the matches are merged into spans.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from cohortweave.functions.arrays import prevent_inlining
from cohortweave.llm.columns import (
    join_annotations,
    document_key,
    let,
    merge_spans,
    empty_spans,
    span,
    text_of,
    total_span_length,
)
from cohortweave.llm.staging import salted_join, materialize, materialize_with_metrics

# Words consist of ASCII letters, ASCII digits and any non-ASCII characters; everything else is a separator.
SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

MAX_BROADCAST_BYTES = 64 * 2**20

_BYTES_PER_ROW = 64


def tokenize_words(text: Column) -> Column:
    """Split text into words, lowercasing ASCII letters.

    Separators are first translated to spaces, because splitting on a space is several times faster than using a regex.
    """
    normalized = translate(
        text,
        string.ascii_uppercase + SEPARATORS,
        string.ascii_lowercase + " " * len(SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def _positions(n: Column) -> Column:
    return when(n > 0, sequence(lit(0), n - 1)).otherwise(F.array().cast("array<int>"))


def _map_sliding_windows(
    values: Column, length: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``length`` values. Avoids ``slice``, which copies the array in a lambda."""

    def map_windows(array: Column) -> Column:
        starts = _positions(F.size(array) - length + 1)
        return transform(
            starts,
            lambda start: combine(
                array[start], *[array[start + offset] for offset in range(1, length)]
            ),
        )

    return let(values, map_windows)


@dataclass(frozen=True)
class Winnower:
    """Fingerprints each sliding window of ``reach`` words with its minimum k-gram hash."""

    reach: int

    @property
    def gram(self) -> int:
        """The k-gram size in words: long enough to be rare, short enough for adjacent windows to share a minimum."""
        return self.reach - 2 * self.reach // 5

    def fingerprints(self, words: Column) -> Column:
        """Return the fingerprint of every full window, indexed by start position."""
        hashes = _map_sliding_windows(words, self.gram, xxhash64)
        return (
            _map_sliding_windows(hashes, self.reach - self.gram + 1, least)
            if self.reach > self.gram
            else hashes
        )

    def select(self, words: Column) -> Column:
        """Run-length encode the fingerprints as structs of ``fingerprint``, ``first`` window and ``n_windows``."""

        def encode_runs(min_hashes: Column) -> Column:
            def build_run(start: Column, next_start: Column) -> Column:
                n_windows = coalesce(next_start, F.size(min_hashes)) - start
                return struct(
                    min_hashes[start].alias("fingerprint"),
                    start.alias("first"),
                    n_windows.alias("n_windows"),
                )

            run_starts = F.filter(
                _positions(F.size(min_hashes)),
                lambda i: ~get(min_hashes, i - 1).eqNullSafe(min_hashes[i]),
            )
            return let(
                run_starts,
                lambda starts: transform(
                    starts, lambda start, i: build_run(start, get(starts, i + 1))
                ),
            )

        return let(self.fingerprints(words), encode_runs)


def _build_winnowers(window_words: int) -> list[Winnower]:
    """Build one winnower for full windows and a few for shorter items. Each handles lengths of ``reach`` or more."""
    shorter_sizes = [
        3**exponent
        for exponent in range(window_words.bit_length())
        if 2 * 3**exponent <= window_words
    ]
    return [Winnower(size) for size in (window_words, *reversed(shorter_sizes))]


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` per ``item_id``, with its ``length``, ``fingerprint`` and winnower ``reach``."""
    items = benchmark.select(
        col("item_id").cast("string"),
        prevent_inlining(tokenize_words(text_of("text"))).alias("words"),
    )
    n_windows = when(
        F.size("words") > 0, greatest(F.size("words") - window_words + 1, lit(1))
    )
    starts = items.withColumn("at", explode(_positions(n_windows)))
    windows = starts.select(
        "item_id", F.slice("words", col("at") + 1, window_words).alias("words")
    ).distinct()

    def fingerprint_if_long_enough(winnower: Winnower) -> Column:
        fingerprint = winnower.fingerprints(col("words"))[0].alias("fingerprint")
        return when(
            F.size("words") >= winnower.reach,
            struct(lit(winnower.reach).alias("reach"), fingerprint),
        )

    fingerprint_cols = inline(
        F.array(
            coalesce(*map(fingerprint_if_long_enough, _build_winnowers(window_words)))
        )
    )
    return windows.select(
        "item_id",
        array_join("words", " ").alias("window"),
        F.size("words").alias("length"),
        fingerprint_cols,
    )


def _build_probes(
    texts: DataFrame, window_sizes: list[int], window_words: int
) -> DataFrame:
    """Return each selected ``fingerprint`` per ``doc``, with the words of the windows that selected it (``around``)."""

    def winnow(words: Column) -> Column:
        selected = concat(*[Winnower(size).select(words) for size in window_sizes])
        return struct("doc", words.alias("words"), selected.alias("kept"))

    # Isolate the lambdas in their own step, so later steps use codegen, which passes the words along without copying.
    documents = texts.select(inline(F.array(let(tokenize_words(col("text")), winnow))))
    context_words = F.slice(
        "words", col("first") + 1, col("n_windows") + window_words - 1
    )
    return (
        documents.select("doc", "words", inline("kept"))
        .withColumn("around", context_words)
        .drop("words")
    )


def _extended(hits: DataFrame) -> DataFrame:
    """Expand fingerprint hits into one row per candidate window: ``doc``, ``start``, ``length`` and ``window`` text."""
    starts = hits.withColumn("at", explode(_positions(col("n_windows"))))
    in_bounds = starts.where(col("at") + col("length") <= F.size("around"))
    window = array_join(F.slice("around", col("at") + 1, col("length")), " ")
    return in_bounds.select(
        "doc",
        (col("first") + col("at")).alias("start"),
        "length",
        window.alias("window"),
    )


def find_overlaps(
    texts: DataFrame, windows: DataFrame, window_words: int, max_broadcast_bytes: int
) -> DataFrame:
    """Return the ``hit_spans`` and ``item_ids`` of each ``doc`` whose ``text`` contains a benchmark window.

    The benchmark fingerprints and the much larger windows table are each broadcast if they fit in
    ``max_broadcast_bytes``. When the fingerprints are broadcast, the corpus is only scanned and at most the hits are
    shuffled. A table over the limit uses a salted shuffle join to handle skew from passages shared by many documents.
    """
    row_bytes = octet_length(concat_ws("", "item_id", "window")) + _BYTES_PER_ROW
    windows, n_bytes, window_sizes = materialize_with_metrics(
        windows, "benchmark-windows", F.sum(row_bytes), collect_set("reach")
    )
    fingerprints = windows.select("fingerprint", "length").distinct()
    fingerprints, n_fingerprints = materialize_with_metrics(
        fingerprints, "benchmark-fingerprints", count("*")
    )
    probes = _build_probes(texts, sorted(window_sizes) or [window_words], window_words)
    if n_fingerprints * _BYTES_PER_ROW <= max_broadcast_bytes:
        hits = _extended(probes.join(broadcast(fingerprints), "fingerprint"))
    else:
        hits = _extended(
            salted_join(probes, fingerprints, "fingerprint", ["doc", "first"])
        )

    def join_on_window(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
        if (n_bytes or 0) <= max_broadcast_bytes:
            return df.join(broadcast(lookup_df), "window")
        return salted_join(
            materialize(df, "window-probes"), lookup_df, "window", df.columns
        )

    # To limit fan-out, join occurrences to distinct windows first, then join each document's distinct windows to items.
    matches = (
        join_on_window(hits, windows.select("window").distinct())
        .groupBy("doc")
        .agg(
            merge_spans(
                collect_set(span(col("start"), col("start") + col("length")))
            ).alias("hit_spans"),
            collect_set("window").alias("windows"),
        )
    )
    matches = materialize(matches, "held-windows")
    items = join_on_window(
        matches.select("doc", explode("windows").alias("window")),
        windows.select("window", "item_id"),
    )
    items = items.groupBy("doc").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    return materialize(matches.drop("windows").join(items, "doc"), "overlaps")


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for overlap with a ``benchmark`` that has ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item; a shorter, non-empty item is a single window. Null text
    is treated as empty. An item with a null ID still produces hits but is omitted from ``item_ids``. Duplicate items
    count once, and duplicate documents get identical results. Document IDs may be null or duplicated, and texts may be
    of any length. Empty input yields empty output, and an empty benchmark flags nothing. Existing columns with the
    same name as an output column are overwritten.
    """

    benchmark: DataFrame
    window_words: int = 10
    id_col: str = "doc_id"
    text_col: str = "text"
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def __post_init__(self) -> None:
        if self.window_words < 1:
            raise ValueError("a window needs at least one word")

    def _key(self) -> Column:
        return document_key(self.id_col, self.text_col)

    def _overlaps(self, docs: DataFrame) -> DataFrame:
        texts = docs.select(
            self._key().alias("doc"), text_of(self.text_col).alias("text")
        )
        windows = build_benchmark_windows(self.benchmark, self.window_words)
        return find_overlaps(
            texts, windows, self.window_words, self.max_broadcast_bytes
        )

    def flag(self, docs: DataFrame) -> DataFrame:
        """Add ``n_words``, the merged ``hit_spans`` in word offsets, their total length ``n_hit``, the sorted
        ``item_ids`` as strings, and a ``contaminated`` flag."""
        with_word_count = docs.withColumn(
            "n_words", F.size(tokenize_words(text_of(self.text_col))).cast("long")
        )
        spans = coalesce("hit_spans", empty_spans())
        return join_annotations(
            with_word_count, self._key(), self._overlaps(docs)
        ).withColumns(
            {
                "hit_spans": spans,
                "item_ids": coalesce("item_ids", F.array().cast("array<string>")),
                "n_hit": total_span_length(spans),
                "contaminated": F.size(spans) > 0,
            }
        )

    def drop_contaminated(self, docs: DataFrame) -> DataFrame:
        """Return the documents that contain no benchmark window, with their columns unchanged."""
        keyed = docs.select(self._key().alias("doc"), struct("*").alias("row"))
        return keyed.join(
            self._overlaps(docs).select("doc"), "doc", "left_anti"
        ).select("row.*")
