"""Restore raw files from the study's archive table, which stores one row per line."""

from __future__ import annotations

import gzip
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    encode,
    floor,
    lit,
    regexp_replace,
    sha1,
    sort_array,
    struct,
    when,
)

from cohortweave import filesystem
from cohortweave.execution import new_scratch_path, stage
from cohortweave.sources.downloads import PATTERNS, DownloadFolder
from cohortweave.sources.lines import FileSet

# Published format of each file kind: its file name suffix, and its encoding if not UTF-8.
SUFFIXES = {
    "series": "_series_matrix.txt.gz",
    "platform": "_family.soft.gz",
    "association": ".association.tsv",
    "climate": ".climate.csv",
    "air": ".air.csv",
    "incidence": ".incidence.csv",
}
LATIN_1_KINDS = ("incidence",)

_LINES_PER_PART = 64
_INDEX_COLUMNS = ("stored_name", "file_name", "subject")


def _with_stored_names(archive: DataFrame, kinds: Sequence[str]) -> DataFrame:
    suffix = coalesce(
        *[when(col("kind") == kind, SUFFIXES.get(kind, ".txt")) for kind in kinds]
    )
    return archive.where(col("kind").isin(*kinds)).withColumn(
        "stored_name", concat(sha1("file_name"), suffix)
    )


def describe_archived_files(archive: DataFrame, kind: str, folder: str) -> FileSet:
    """Return the :class:`FileSet` that :func:`restore_files` will write to ``folder``, without restoring any files."""
    names = archive.select("kind", "file_name", "subject").distinct()
    return FileSet(
        archive.sparkSession,
        folder,
        index=stage(_with_stored_names(names, [kind]).drop("kind"), "index"),
    )


def restore_files(archive: DataFrame, kind: str, folder: str | None = None) -> FileSet:
    """Write the archived files of one kind, in their published format, to ``folder`` or a new scratch directory.

    Files are stored under a hash of their name, which prevents path traversal and keeps Spark from skipping them as
    hidden files. The returned index maps stored names back to the original names.
    """
    folder = folder or new_scratch_path(archive.sparkSession, f"{kind}-files")
    return FileSet(
        archive.sparkSession, folder, index=_restore_and_index(archive, [kind], folder)
    )


def restore_downloads(
    archive: DataFrame, kinds: Sequence[str] = tuple(PATTERNS)
) -> DownloadFolder:
    """Like :func:`restore_files`, but restore several kinds to one scratch directory in a single pass."""
    folder = new_scratch_path(archive.sparkSession, "downloads")
    return DownloadFolder(
        archive.sparkSession, folder, index=_restore_and_index(archive, kinds, folder)
    )


def _compress_parts(names: pa.Array, contents: pa.Array) -> pa.Array:
    parts = zip(names.to_pylist(), contents.to_pylist())
    return pa.array(
        [
            gzip.compress(part, 1) if name.endswith(".gz") else part
            for name, part in parts
        ],
        pa.binary(),
    )


def _restore_and_index(
    archive: DataFrame, kinds: Sequence[str], folder: str
) -> DataFrame:
    """Write the files and return their index.

    Each file's lines are sorted, encoded and compressed in parts, in parallel across tasks. Gzip members can be
    concatenated, so the task that writes the file only has to stream out the finished parts.
    """
    line = struct("line_no", concat("line_text", lit("\n")).alias("text"))
    part_no = floor(col("line_no") / _LINES_PER_PART).alias("part_no")
    parts = archive.groupBy("kind", "file_name", "subject", part_no)
    parts = parts.agg(
        array_join(sort_array(collect_list(line))["text"], "").alias("text")
    )
    latin_1 = encode(regexp_replace("text", r"[^\x00-\xFF]", "?"), "ISO-8859-1")
    content = when(col("kind").isin(*LATIN_1_KINDS), latin_1).otherwise(
        col("text").cast("binary")
    )
    if any(SUFFIXES.get(kind, "").endswith(".gz") for kind in kinds):
        content = arrow_udf(_compress_parts, "binary")("stored_name", content)
    parts = _with_stored_names(parts, kinds).select(
        *_INDEX_COLUMNS, "part_no", content.alias("content")
    )
    sorted_parts = parts.repartition("stored_name").sortWithinPartitions(
        "stored_name", "part_no"
    )
    write_partition = partial(
        _write_files, uri=filesystem.qualified_uri(archive.sparkSession, folder)
    )
    return stage(
        sorted_parts.mapInArrow(
            write_partition, sorted_parts.select(*_INDEX_COLUMNS).schema
        ),
        "index",
    )


def _write_files(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    """Write each file to a hidden temporary path, then rename it, so a failed task never exposes a partial file."""
    fs, folder = filesystem.resolve_uri_in_task(uri)
    fs.create_dir(folder)
    rows = (row for batch in batches for row in batch.to_pylist())
    for index_entry, parts in groupby(rows, key=itemgetter(*_INDEX_COLUMNS)):
        temp_path = f"{folder}/.{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for part in parts:
                stream.write(part["content"])
        fs.move(temp_path, f"{folder}/{index_entry[0]}")
        yield pa.RecordBatch.from_pylist([dict(zip(_INDEX_COLUMNS, index_entry))])
