"""Parallel reads of multi-member gzip files.

A gzip stream is not splittable, but block-compressed or concatenated files consist of members that decompress
independently. Tasks search the byte ranges of a file in parallel for the first member in each. A candidate offset is
accepted only if a complete member, including its checksum, decompresses from it. Each split then reads its members and
must end exactly where the next begins. Members may end mid-line; a line belongs to the split that contains the
preceding line feed.

This requires random access, so tasks open the files directly through PyArrow, which is configured separately.
"""

from __future__ import annotations

import codecs
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, col, explode, greatest, lead, lit, sequence

from cohortweave import filesystem

# Member header prefix (RFC 1952): the magic number followed by the "deflate" compression method.
MEMBER_START = b"\x1f\x8b\x08"

_READ_BUFFER_BYTES = 2**16
_MAX_DECOMPRESSED_BYTES = 2**20
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _decompress_members(
    file: pa.NativeFile, start: int
) -> Iterator[tuple[int, bytes, bool]]:
    """Yield ``(member offset, decompressed chunk, is end of member)`` from ``start`` to the end of the file."""
    position = start
    while (member_offset := position) < file.size():
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        pending = b""
        while not decompressor.eof:
            if not pending:
                pending = file.read_at(_READ_BUFFER_BYTES, position)
                position += len(pending)
            if not pending:
                raise zlib.error("the file ends inside a member")
            content = decompressor.decompress(pending, _MAX_DECOMPRESSED_BYTES)
            pending = decompressor.unconsumed_tail
            yield member_offset, content, decompressor.eof
        position -= len(decompressor.unused_data)


def _is_member_start(file: pa.NativeFile, offset: int) -> bool:
    try:
        return any(
            is_member_end for _, _, is_member_end in _decompress_members(file, offset)
        )
    except zlib.error:
        return False


def find_first_member(file: pa.NativeFile, start: int, end: int) -> int | None:
    """Return the offset of the first member that starts in ``[start, end)``, or ``None`` if there is none."""
    for offset in range(start, end, _READ_BUFFER_BYTES):
        buffer = file.read_at(
            min(_READ_BUFFER_BYTES, end - offset) + len(MEMBER_START) - 1, offset
        )
        for match in re.finditer(re.escape(MEMBER_START), buffer):
            if _is_member_start(file, offset + match.start()):
                return offset + match.start()
    return None


def iter_split_lines(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[list[bytes]]:
    """Yield batches of the lines that belong to the members in the byte range ``[start, end)``."""
    partial_line = bytearray()
    owns_line = start == 0
    is_past_end = False
    for member_offset, chunks in groupby(
        _decompress_members(file, start), itemgetter(0)
    ):
        if member_offset > end and not is_past_end:
            break
        is_past_end = member_offset >= end
        if is_past_end and not owns_line:
            return
        for _, content, _ in chunks:
            head, *rest = content.split(b"\n", 1 if is_past_end else -1)
            partial_line += head
            if rest:
                yield [bytes(partial_line)] * owns_line + rest[:-1]
                if is_past_end:
                    return
                partial_line = bytearray(rest[-1])
                owns_line = True
    if not is_past_end and end < file.size():
        raise zlib.error(f"no member ends at byte {end}")
    yield [bytes(partial_line)] if owns_line and partial_line else []


def _open_input_file(uri: str) -> pa.NativeFile:
    fs, path = filesystem.resolve_uri_in_task(uri)
    return fs.open_input_file(path)


def _iter_byte_ranges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, int, int]]:
    return (
        row
        for batch in batches
        for row in zip(
            *batch.select(["file_path", "start", "end"]).to_pydict().values()
        )
    )


def _repartition_ranges(byte_ranges: DataFrame) -> DataFrame:
    """Repartition to a fixed count. Each range is a small but expensive row, so avoid size-based coalescing."""
    n_partitions = int(
        byte_ranges.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return byte_ranges.repartition(n_partitions, "file_path", "start")


def index_members(files: DataFrame, split_bytes: int) -> DataFrame:
    """Build an index of ``start`` and ``end`` offsets that divides each file into splits of about ``split_bytes``.

    ``files`` must have ``file_path`` and ``length`` columns. A single-member file has one split. The index can be
    persisted and stays valid as long as the files do not change.
    """

    def find_member_offsets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for uri, start, end in _iter_byte_ranges(batches):
            with _open_input_file(uri) as file:
                if (
                    offset := start and find_first_member(file, start, end)
                ) is not None:
                    yield pa.record_batch(
                        {"file_path": [uri], "start": [offset], "length": [file.size()]}
                    )

    starts = explode(
        sequence(lit(0), greatest(col("length") - 1, lit(0)), lit(split_bytes))
    )
    byte_ranges = files.select("file_path", starts.alias("start")).withColumn(
        "end", col("start") + split_bytes
    )
    members = _repartition_ranges(byte_ranges).mapInArrow(
        find_member_offsets, "file_path string, start long, length long"
    )
    next_start = lead("start").over(Window.partitionBy("file_path").orderBy("start"))
    return members.select(
        "file_path", "start", coalesce(next_start, "length").alias("end")
    )


def read_splits(index: DataFrame) -> DataFrame:
    """Read the lines of all indexed splits as ``file_path``, ``split`` (start offset), ``row`` number and ``value``."""

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri, start, end in _iter_byte_ranges(batches):
            with _open_input_file(uri) as file:
                n_read = 0
                for lines in filter(None, iter_split_lines(file, start, end)):
                    if start == n_read == 0:
                        lines[0] = lines[0].removeprefix(codecs.BOM_UTF8)
                    row_numbers, n_read = range(
                        n_read, n_read + len(lines)
                    ), n_read + len(lines)
                    position_cols = {
                        "file_path": [uri] * len(lines),
                        "split": [start] * len(lines),
                        "row": row_numbers,
                    }
                    yield pa.record_batch({**position_cols, "value": lines})

    return _repartition_ranges(index).mapInArrow(
        read_partition, "file_path string, split long, row long, value binary"
    )
