"""Read text files into a DataFrame of ordered lines, the basis of all raw-file readers.

Study formats cannot be parsed one line at a time: markers delimit sections, and each file has its own header. Files
are therefore scanned once into a splittable table of lines, without loading a whole file into memory. Readers then
aggregate per-file metadata and join it back. The join key includes a chunk ID, so parsing stays distributed across
the cluster even when file sizes are heavily skewed.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import islice, takewhile

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    decode,
    explode,
    floor,
    greatest,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    struct,
    substr,
    when,
    xxhash64,
)

from cohortweave import filesystem
from cohortweave.errors import MissingInputError
from cohortweave.execution import repartition_if_small, stage
from cohortweave.functions.arrays import prevent_inlining
from cohortweave.functions.text import percent_decode, strip_invalid_utf8
from cohortweave.sources import gzip_members

# Regexes that extract a file's subject from its path: ``COH12`` from ``a/COH12_matrix.txt.gz``, ``new_town`` from
# ``a/new_town.csv``.
LEADING_ACCESSION = r"([^/_.]*)[^/]*$"
FILE_STEM = r"([^/.]*)[^/]*$"

# Chunk size limits. Chunks of long lines hold fewer lines, to stay within the approximate byte limit.
LINES_PER_CHUNK = 4096
BYTES_PER_CHUNK = 2**20
MAX_SPLIT_BYTES = 32 * 2**20


@dataclass(frozen=True)
class FileSet:
    """Plain or compressed text files whose names match ``pattern``, found recursively under a directory or glob.

    Each file has a ``file_name`` and a ``subject``: the cohort, platform or city that it describes. These default to
    its relative path and the value that ``subject_pattern`` extracts from it. An ``index`` with the columns
    ``stored_name`` (the relative path), ``file_name`` and ``subject`` overrides the defaults.

    All readers use Spark's file sources with the session's Hadoop configuration. If ``direct`` is true (the default
    only for mounted directories), tasks may also open files through PyArrow. This lets them stop early and read
    multi-member gzip files larger than ``split_bytes`` in parallel. Both modes return the same rows.
    """

    spark: SparkSession
    folder: str
    subject_pattern: str = LEADING_ACCESSION
    index: DataFrame | None = None
    pattern: str = "*"
    direct: bool | None = None
    split_bytes: int | None = None

    def is_direct(self) -> bool:
        """Return whether tasks may open the files directly through PyArrow."""
        return (
            filesystem.is_mounted(self.spark, self.folder)
            if self.direct is None
            else self.direct
        )

    def is_empty(self) -> bool:
        """Return whether the directory is missing or contains no matching files."""
        return not filesystem.has_files(self.spark, self.folder, self.pattern)

    def split_evenly(self) -> FileSet:
        """Return a copy with ``split_bytes`` sized for a few splits per core, capped at ``MAX_SPLIT_BYTES``."""
        n_bytes = self.scan("binaryFile").agg(F.sum("length")).first()[0] or 0
        bytes_per_split = n_bytes // (4 * self.spark.sparkContext.defaultParallelism)
        return replace(self, split_bytes=min(bytes_per_split + 1, MAX_SPLIT_BYTES))

    def scan(self, source: str = "text", **options: str) -> DataFrame:
        """Load all files with the given Spark data source. Raises ``MissingInputError`` if there are none."""
        if self.is_empty():
            raise MissingInputError(
                f"no files in {self.folder} are named {self.pattern}"
            )
        reader = self.spark.read.options(
            recursiveFileLookup="true", pathGlobFilter=self.pattern, **options
        )
        return reader.load(self.folder, source)

    def name_files(self, df: DataFrame) -> DataFrame:
        """Replace the ``file_path`` column of a scan with ``file_name`` and ``subject``."""
        root = filesystem.qualified_uri(
            self.spark, filesystem.glob_base_path(self.spark, self.folder)
        ).rstrip("/")
        path_suffix = substr("file_path", lit(len(root) + 2))
        relative_path = when(
            col("file_path") == root, root.rpartition("/")[2]
        ).otherwise(path_suffix)
        df = df.withColumn("stored_name", percent_decode(relative_path)).drop(
            "file_path"
        )
        columns = {
            "file_name": col("stored_name"),
            "subject": regexp_extract("stored_name", self.subject_pattern, 1),
        }
        if self.index is not None:
            df = df.join(self.index, "stored_name", "left")
            columns = {
                name: coalesce(name, fallback) for name, fallback in columns.items()
            }
        return df.withColumns(columns).drop("stored_name")


def order_lines(scan: DataFrame, files: FileSet, encoding: str = "UTF-8") -> DataFrame:
    """Convert a text scan to lines with ``file_name``, ``subject``, ``position``, ``chunk`` and ``line_text``.

    ``position`` increases monotonically within a file, even across splits. Invalid UTF-8 bytes are dropped. Stage the
    result before using it more than once.
    """
    return _with_line_metadata(
        repartition_if_small(_with_scan_position(scan)), files, encoding
    )


def _with_scan_position(scan: DataFrame) -> DataFrame:
    position_cols = col("_metadata.file_block_start").alias(
        "split"
    ), monotonically_increasing_id().alias("row")
    return scan.select("_metadata.file_path", *position_cols, "value")


def _with_line_metadata(
    df: DataFrame, files: FileSet, encoding: str = "UTF-8"
) -> DataFrame:
    raw = col("value").cast("string")
    text = (
        strip_invalid_utf8(raw)
        if encoding == "UTF-8"
        else decode(raw.cast("binary"), encoding)
    )
    lines = df.select(
        "file_path", struct("split", "row").alias("position"), text.alias("line_text")
    )
    return _assign_chunks(files.name_files(lines))


def _assign_chunks(lines: DataFrame) -> DataFrame:
    """Add a ``chunk`` ID that groups nearby lines whose byte lengths round up to the same power of two."""
    size = F.pow(
        2,
        ceil(
            log2(
                greatest(
                    octet_length("line_text"), lit(BYTES_PER_CHUNK // LINES_PER_CHUNK)
                )
            )
        ),
    )
    row_bucket = floor(col("position.row") / ceil(BYTES_PER_CHUNK / size))
    return lines.withColumn("chunk", xxhash64("position.split", size, row_bucket))


def read_lines(
    files: FileSet, *, encoding: str = "UTF-8", separator: str = "\n"
) -> DataFrame:
    """Read all files as ordered lines (see :func:`order_lines`). Raises ``MissingInputError`` if there are none."""
    scan = files.scan(lineSep=separator)
    if files.split_bytes is None or separator != "\n" or not files.is_direct():
        return stage(order_lines(scan, files, encoding), "lines")
    is_large_gzip = col("_metadata.file_name").endswith(".gz") & (
        col("_metadata.file_size") > files.split_bytes
    )
    large_gzip_files = (
        files.scan("binaryFile")
        .where(is_large_gzip)
        .select("_metadata.file_path", "length")
    )
    gzip_lines = gzip_members.read_splits(
        gzip_members.index_members(large_gzip_files, files.split_bytes)
    )
    other_lines = order_lines(scan.where(~is_large_gzip), files, encoding)
    return stage(
        other_lines.unionByName(_with_line_metadata(gzip_lines, files, encoding)),
        "lines",
    )


def read_lines_before(files: FileSet, marker: str) -> DataFrame:
    """Like :func:`read_lines`, but may omit everything after a file's first line that starts with ``marker``.

    This is useful when a short table is followed by gigabytes of other text. Direct reads close the file at the
    marker. Spark's scan cannot stop early, so it still decompresses the remainder, but does not store it.
    """
    if files.is_direct():
        paths = files.scan("binaryFile").select("_metadata.file_path")
        read_partition = partial(_read_until_marker, marker=marker.encode())
        leading_lines = paths.mapInArrow(
            read_partition, "file_path string, row long, value binary"
        ).withColumn("split", lit(0))
    else:
        scan = _with_scan_position(files.scan(lineSep="\n")).withColumn(
            "value", col("value").cast("binary")
        )
        leading_lines = scan.mapInArrow(
            partial(_truncate_at_marker, marker=marker), scan.schema
        )
    return stage(_with_line_metadata(leading_lines, files), "lines")


def _truncate_at_marker(
    batches: Iterable[pa.RecordBatch], marker: str
) -> Iterator[pa.RecordBatch]:
    """Drop the lines after the first marker in each split. Relies on a task reading its splits sequentially."""
    keep_filter = pc.scalar(True)
    for batch in batches:
        lines = pa.table(batch).filter(keep_filter)
        for match in lines.filter(pc.starts_with(lines["value"], marker)).to_pylist():
            is_other_split = (pc.field("file_path") != match["file_path"]) | (
                pc.field("split") != match["split"]
            )
            keep_filter = is_other_split | (pc.field("row") <= match["row"])
            lines = lines.filter(keep_filter)
        yield from lines.to_batches()


def _read_until_marker(
    batches: Iterable[pa.RecordBatch], marker: bytes
) -> Iterator[pa.RecordBatch]:
    for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
        fs, path = filesystem.resolve_uri_in_task(uri)
        with io.BufferedReader(fs.open_input_stream(path)) as stream:
            if stream.peek(3).startswith(codecs.BOM_UTF8):
                stream.read(3)
            numbered_lines = enumerate(
                takewhile(lambda line: not line.startswith(marker), stream)
            )
            while chunk := list(islice(numbered_lines, LINES_PER_CHUNK)):
                row_numbers, lines = [row for row, _ in chunk], [
                    line.removesuffix(b"\n") for _, line in chunk
                ]
                yield pa.record_batch(
                    {
                        "file_path": [uri] * len(chunk),
                        "row": row_numbers,
                        "value": lines,
                    }
                )


def first_position(condition: Column) -> Column:
    """Return an aggregate expression for the position of the first line that satisfies ``condition``."""
    return F.min(when(condition, col("position")))


def aggregate_per_file(lines: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per file with the given aggregates and the ``chunks`` that :func:`join_file_metadata` needs."""
    return lines.groupBy("file_name", "subject").agg(
        collect_set("chunk").alias("chunks"), *aggregates
    )


def join_file_metadata(lines: DataFrame, file_metadata: DataFrame) -> DataFrame:
    """Inner join lines to the per-file metadata from :func:`aggregate_per_file`."""
    chunk_metadata = file_metadata.withColumn("chunk", explode("chunks")).drop(
        "chunks", "subject"
    )
    return lines.join(chunk_metadata, ["file_name", "chunk"])


def find_markers(lines: DataFrame, begin: str, end: str) -> DataFrame:
    """Return the positions ``begins_at`` and ``ends_at`` of each file's first lines that start with the markers."""
    text = col("line_text")
    return aggregate_per_file(
        lines,
        first_position(text.startswith(begin)).alias("begins_at"),
        first_position(text.startswith(end)).alias("ends_at"),
    )


def filter_between_markers(lines: DataFrame, markers: DataFrame) -> DataFrame:
    """Keep the lines between the markers from :func:`find_markers`, or up to EOF if a file has no end marker."""
    position = col("position")
    in_section = (position > col("begins_at")) & (
        col("ends_at").isNull() | (position < col("ends_at"))
    )
    return join_file_metadata(lines, markers).where(in_section).select(*lines.columns)


def find_headers(lines: DataFrame) -> DataFrame:
    """Return the first of the given lines in each file as ``header``, with its position as ``header_at``."""
    return aggregate_per_file(
        lines,
        min_by("line_text", "position").alias("header"),
        F.min("position").alias("header_at"),
    )


def parse_data_rows(
    lines: DataFrame, headers: DataFrame, split_line: Callable[[str], Column]
) -> DataFrame:
    """Split the lines after each header from :func:`find_headers` into ``cells``, keeping other header metadata."""
    data_rows = join_file_metadata(lines, headers.drop("header")).where(
        col("position") > col("header_at")
    )
    return data_rows.drop("header_at").withColumn(
        "cells", prevent_inlining(split_line("line_text"))
    )
