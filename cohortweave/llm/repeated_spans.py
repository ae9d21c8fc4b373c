"""Exact substring deduplication: remove every repeated passage in a corpus using a depth-limited suffix radix sort.

Suffixes are sorted only by their first ``min_bytes`` bytes, most significant digit first, and the groups that are
still tied at that depth are exactly the repeated windows. The passes are:

1. Adjacent suffixes share their leading digit (see :func:`cohortweave.llm.suffix_sort.split_runs`), so Spark computes
   bucket sizes from one narrow row per run. A run that is alone in its bucket needs no further work.
2. The remaining runs are shuffled to their buckets with their bytes and sorted within each task, eight bytes per digit.
3. A skewed bucket is salted across several tasks. Each task resolves its local repeats and emits one suffix per group,
   to be sorted again under a more selective digit. The last such digit depends on the whole window.

Hashes are only used for bucketing. Equality is always checked on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    least,
    lit,
    pmod,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from cohortweave.functions.segments import (
    lengths_to_offsets,
    slice_by_span,
    concat_ranges,
)
from cohortweave.llm.batches import (
    SLICE_BYTES,
    binary_array,
    byte_view,
    group_starts,
    align_batches_to_groups,
)
from cohortweave.llm.columns import (
    join_annotations,
    document_key,
    complement_spans,
    let,
    merge_spans,
    empty_spans,
    span,
    text_of,
)
from cohortweave.llm.staging import SaltedLookup, materialize, materialize_with_metrics
from cohortweave.llm.suffix_sort import (
    DIGIT_BYTES,
    split_runs,
    find_consecutive_runs,
    sort_suffixes,
)

MAX_WINDOW_BYTES = 2**20

_BUCKET_KEYS = ("digit", "part")
_SORT_BYTES = 2**17


def _gram_lengths(width: int) -> list[int]:
    """Return the n-gram length of each pass's bucket digit, going from long runs to single windows."""
    return [
        max(gram, DIGIT_BYTES)
        for gram in (DIGIT_BYTES * (width // 24), width - width // 8, width)
    ]


def _run_schema(df: DataFrame, extra_ddl: str) -> StructType:
    doc_field = StructField("doc", df.schema["doc"].dataType)
    return StructType(
        [
            doc_field,
            *StructType.fromDDL(f"start long, n_windows long, digit long, {extra_ddl}"),
        ]
    )


def _to_document_runs(
    batch: pa.RecordBatch,
    offsets: np.ndarray,
    starts: np.ndarray,
    n_windows: np.ndarray,
) -> dict:
    """Map runs in the concatenated bytes of ``batch`` to their source documents and document-relative offsets."""
    row_indices = np.searchsorted(offsets, starts, "right") - 1
    doc_starts = starts - offsets[row_indices] + batch["start"].to_numpy()[row_indices]
    return {
        "doc": batch["doc"].take(row_indices),
        "start": doc_starts,
        "n_windows": n_windows,
    }


def _generate_initial_runs(
    batches: Iterable[pa.RecordBatch], width: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_span(byte_view(batch["bytes"])[1][:-1], SLICE_BYTES):
            data, offsets = byte_view(batch["bytes"][row_slice])
            runs = split_runs(
                data, offsets[:-1], np.diff(offsets) - width + 1, width, gram
            )
            doc_runs = _to_document_runs(
                batch[row_slice], offsets, runs.starts, runs.n_windows
            )
            yield pa.record_batch(
                {**doc_runs, "digit": runs.digits, "may_recur": runs.may_recur}
            )


def _sort_complete_buckets(
    batch: pa.RecordBatch, width: int, next_gram: int
) -> Iterator[pa.RecordBatch]:
    data, offsets = byte_view(batch["bytes"])
    n_windows = np.diff(offsets) - width + 1
    is_group_start = np.zeros(n_windows.sum(), bool)
    is_group_start[lengths_to_offsets(n_windows)[group_starts(batch, _BUCKET_KEYS)]] = (
        True
    )
    order, is_group_start = sort_suffixes(
        data, concat_ranges(offsets[:-1], n_windows), is_group_start, width
    )

    is_unique = is_group_start & np.append(is_group_start[1:], True)
    repeats = _to_document_runs(
        batch, offsets, *find_consecutive_runs(order[~is_unique], len(data))
    )
    nulls = pa.nulls(len(repeats["start"]))
    yield pa.record_batch(
        {**repeats, "digit": nulls.cast(pa.int64()), "bytes": nulls.cast(pa.binary())}
    )

    is_salted = np.repeat(batch["n_parts"].to_numpy() > 1, n_windows)
    if is_salted.any():
        runs = split_runs(
            data,
            *find_consecutive_runs(order[is_group_start & is_salted], len(data)),
            width,
            next_gram,
        )
        lengths = runs.n_windows + width - 1
        run_bytes = binary_array(
            data[concat_ranges(runs.starts, lengths)], lengths_to_offsets(lengths)
        )
        doc_runs = _to_document_runs(batch, offsets, runs.starts, runs.n_windows)
        yield pa.record_batch({**doc_runs, "digit": runs.digits, "bytes": run_bytes})


def _sort_buckets(
    batches: Iterable[pa.RecordBatch], width: int, next_gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows, marked by a null digit, and the runs that the next pass must sort."""
    for batch in align_batches_to_groups(batches, _BUCKET_KEYS):
        bounds = np.append(group_starts(batch, _BUCKET_KEYS), len(batch))
        for bucket_slice in slice_by_span(
            byte_view(batch["bytes"])[1][bounds[:-1]], _SORT_BYTES
        ):
            yield from _sort_complete_buckets(
                batch[bounds[bucket_slice.start] : bounds[bucket_slice.stop]],
                width,
                next_gram,
            )


def _bucket_sizes(
    runs: DataFrame, width: int, bucket_bytes: int, *extra_aggs: Column
) -> DataFrame:
    n_parts = least(
        ceil(F.sum(col("n_windows") + width - 1) / bucket_bytes), count("*")
    )
    return runs.groupBy("digit").agg(
        count("*").alias("n_rows"), n_parts.alias("n_parts"), *extra_aggs
    )


def _find_candidate_runs(
    texts: DataFrame, width: int, gram: int, bucket_bytes: int
) -> DataFrame:
    """Return the runs that the leading digit does not rule out, with their bytes and their bucket's salt count."""
    runs = texts.withColumn("start", lit(0))
    runs = runs.mapInArrow(
        partial(_generate_initial_runs, width=width, gram=gram),
        _run_schema(texts, "may_recur boolean"),
    )
    runs = materialize(runs, "suffix-runs")
    buckets = _bucket_sizes(
        runs, width, bucket_bytes, bool_or("may_recur").alias("may_recur")
    )
    buckets = buckets.where((col("n_rows") > 1) | col("may_recur")).drop("may_recur")
    candidates = SaltedLookup.store(buckets, "digit", "suffix-buckets").attach_to(
        runs, ["doc", "start"], "inner"
    )
    candidates = candidates.groupBy("doc").agg(
        collect_set(struct("start", "n_windows", "digit", "n_parts")).alias("runs")
    )

    def attach_bytes(run: Column, content: Column) -> Column:
        start = (run["start"] + 1).cast("int")
        length = (run["n_windows"] + width - 1).cast("int")
        return run.withField("bytes", substring(content, start, length))

    runs_with_bytes = let(
        col("bytes"),
        lambda content: transform("runs", lambda run: attach_bytes(run, content)),
    )
    return texts.join(materialize(candidates, "wanted-runs"), "doc").select(
        "doc", inline(runs_with_bytes)
    )


def find_repeated_spans(
    texts: DataFrame, min_bytes: int, bucket_bytes: int
) -> DataFrame:
    """Given ``doc`` and ``bytes`` columns, return the ``removed_spans`` of each ``doc`` that contains repeats."""
    gram, *remaining_grams = _gram_lengths(min_bytes)
    runs = _find_candidate_runs(
        texts.where(F.length("bytes") >= min_bytes), min_bytes, gram, bucket_bytes
    )
    repeats = []
    while True:
        gram = remaining_grams.pop(0) if remaining_grams else min_bytes
        salt = pmod(xxhash64("doc", "start"), col("n_parts")).alias("part")
        partitioned = runs.select(
            "doc", "start", "digit", salt, "n_parts", "bytes"
        ).repartition(*_BUCKET_KEYS)
        sort_fn = partial(_sort_buckets, width=min_bytes, next_gram=gram)
        pass_output = partitioned.sortWithinPartitions(*_BUCKET_KEYS).mapInArrow(
            sort_fn, _run_schema(texts, "bytes binary")
        )
        pass_output, n_unresolved = materialize_with_metrics(
            pass_output, "sorted-suffixes", count("digit")
        )
        repeats.append(pass_output.where(col("digit").isNull()))
        if not n_unresolved:
            break
        runs = pass_output.where(col("digit").isNotNull())
        if remaining_grams:
            skewed_buckets = _bucket_sizes(runs, min_bytes, bucket_bytes).where(
                col("n_parts") > 1
            )
            runs = SaltedLookup.store(
                skewed_buckets, "digit", "crowded-buckets"
            ).attach_to(runs, ["doc", "start"])
            runs = runs.fillna({"n_parts": 1})
        else:
            runs = runs.withColumn("n_parts", lit(1))

    run_span = span(col("start"), col("start") + col("n_windows") + min_bytes - 1)
    spans_by_doc = (
        reduce(DataFrame.union, repeats)
        .groupBy("doc")
        .agg(collect_set(run_span).alias("spans"))
    )
    return materialize(
        spans_by_doc.select("doc", merge_spans(col("spans")).alias("removed_spans")),
        "repeated-spans",
    )


def remove_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 200,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    bucket_bytes: int = _SORT_BYTES,
) -> DataFrame:
    """Add each document's ``removed_spans`` (maximal spans, as UTF-8 byte offsets) and its remaining ``kept_bytes``.

    A byte is removed if it is covered by a substring of ``min_bytes`` bytes that also occurs elsewhere in the input, in
    the same document or another. Occurrences may overlap, and all of them are removed. Spans may end mid-character.

    Null texts and texts shorter than ``min_bytes`` have nothing removed. Every row counts as an occurrence, so
    duplicate rows match each other. Ids may be null or duplicated. ``bucket_bytes`` is the approximate maximum amount
    of text sorted as one bucket; it does not affect the result. Empty input produces empty output, and input columns
    with the same name as an output column are overwritten.
    """
    if not DIGIT_BYTES <= min_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"min_bytes must be from {DIGIT_BYTES} to {MAX_WINDOW_BYTES}")
    key = document_key(id_col, text_col)
    content = text_of(text_col).cast("binary")
    spans_df = find_repeated_spans(
        docs.select(key.alias("doc"), content.alias("bytes")), min_bytes, bucket_bytes
    )
    removed_spans = coalesce("removed_spans", empty_spans())

    def remove_spans(doc_bytes: Column) -> Column:
        def extract_gap(gap: Column) -> Column:
            return substring(
                doc_bytes, gap["start"] + 1, gap["end"] - gap["start"]
            ).cast("string")

        return array_join(
            transform(
                complement_spans(removed_spans, F.length(doc_bytes)), extract_gap
            ),
            "",
        ).cast("binary")

    return join_annotations(docs, key, spans_df).withColumns(
        {"removed_spans": removed_spans, "kept_bytes": let(content, remove_spans)}
    )
