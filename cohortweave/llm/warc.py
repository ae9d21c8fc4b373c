"""Write web pages to Zstandard-compressed WARC archives and read them back as a DataFrame.

Both directions support any path the session can access through its Hadoop configuration. Spark only loads binary files
whole, so tasks that can open the path directly stream the file instead and read large archives in parallel splits.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, islice
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    make_valid_utf8,
    max_by,
    monotonically_increasing_id,
    nullif,
    sha1,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cohortweave import filesystem
from cohortweave.errors import ForeignOutputError
from cohortweave.functions.segments import slice_by_span
from cohortweave.llm import warc_records, zstd_frames
from cohortweave.llm.batches import SLICE_BYTES, byte_view
from cohortweave.llm.columns import named, text_of
from cohortweave.llm.staging import SaltedLookup, get_shuffle_partitions, materialize
from cohortweave.llm.zstd_frames import CorruptArchiveError
from cohortweave.sources.tables import create_local_df

SUFFIX = ".warc.zst"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "headers": pa.map_(pa.string(), pa.string()),
        "error": pa.string(),
    }
)

_SAMPLE_RECORDS = 256
_SAMPLE_BYTES = 2**13
_BATCH_RECORDS = 2048


def _clear_first_serial(duplicates: DataFrame) -> DataFrame:
    """Set the lowest ``serial`` of each ``digest`` to null. The input is materialized to keep the serials stable."""
    duplicates = materialize(duplicates, "repeated-originals")
    min_serials = duplicates.groupBy("digest").agg(
        F.min("serial").alias("first"), count("*").alias("n_rows")
    )
    joined = SaltedLookup.store(min_serials, "digest", "first-originals").attach_to(
        duplicates, ["serial"]
    )
    return joined.withColumn("serial", nullif("serial", "first")).drop("first")


def plan_records(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """Return ``page_id``, ``url``, ``payload``, ``digest``, ``refers_to`` and ``serial`` for each page's WARC record.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID keeps the
    payload and the others become revisits that refer to it. Duplicate rows of that ID, and rows with a null ID, also
    keep their payload. Null HTML is treated as empty. Serials are unique, and null for exactly one row per duplicated
    payload: the row that revisits refer to.
    """
    payload = F.encode(make_valid_utf8(text_of("html")), "UTF-8")
    records = pages.select(
        named("page_id").cast("long").alias("page_id"),
        make_valid_utf8("url").alias("url"),
        payload.alias("payload"),
    ).withColumn("digest", sha1("payload"))
    page_counts = (
        records.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest", "page_id")
        .count()
    )
    digest_stats = page_counts.groupBy("digest").agg(
        F.max("page_id").alias("original"),
        (max_by("count", "page_id") > 1).alias("has_twins"),
        F.sum("count").alias("n_rows"),
    )
    duplicate_lookup = SaltedLookup.store(
        digest_stats.where(col("n_rows") > 1), "digest", "repeated-payloads"
    )
    is_original = coalesce(col("page_id") == col("original"), lit(False))
    has_duplicate_originals = col("has_twins")
    serial = when(~is_original | has_duplicate_originals, monotonically_increasing_id())
    records = duplicate_lookup.attach_to(records, ["page_id"]).withColumn(
        "serial", serial
    )
    if (
        duplicate_lookup.n_keys
        and not duplicate_lookup.rows.where(has_duplicate_originals).isEmpty()
    ):
        is_duplicate_original = is_original & has_duplicate_originals
        records = records.where(~is_duplicate_original).unionByName(
            _clear_first_serial(records.where(is_duplicate_original))
        )
    refers_to = when(col("page_id") < col("original"), col("original"))
    return records.select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to"), "serial"
    )


def _encode_archive(
    batches: Iterable[pa.RecordBatch], date: str, level: int
) -> Iterator[pa.RecordBatch]:
    """Encode a partition as one archive, yielding rows of complete frames. Only the last row has ``n_records`` set."""
    records = (
        warc_records.render(**row, date=date)
        for batch in batches
        for row_slice in slice_by_span(byte_view(batch["payload"])[1][:-1], SLICE_BYTES)
        for row in batch[row_slice].to_pylist()
    )
    sample_records = list(islice(records, _SAMPLE_RECORDS))
    if not sample_records:
        return
    dictionary_frame, encoder = zstd_frames.open_encoder(
        [record[:_SAMPLE_BYTES] for record in sample_records], level
    )

    def to_batch(frames: bytearray, n_records: int | None) -> pa.RecordBatch:
        return pa.record_batch(
            {"frames": [bytes(frames)], "n_records": pa.array([n_records], pa.int64())}
        )

    frames = bytearray(dictionary_frame)
    for n_records, record in enumerate(chain(sample_records, records), start=1):
        if len(frames) >= SLICE_BYTES:
            yield to_batch(frames, None)
            frames.clear()
        frames += encoder.compress(record)
    yield to_batch(frames, n_records)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 1000,
    fetched_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html``.

    Each task writes one archive with its own compression dictionary. Writes use Spark's commit protocol, so task
    retries do not duplicate records. See :func:`plan_records` for which pages become revisits. A missing URL is stored
    as ``about:blank``, and spaces and control characters in URLs are percent-encoded. Empty input writes no records,
    and duplicate rows get distinct record IDs. ``output_dir`` must not contain any files.

    Returns one row per archive with ``archive``, ``n_records`` and ``n_bytes``.
    """
    spark = pages.sparkSession
    if filesystem.has_files(spark, output_dir):
        raise ForeignOutputError(f"{output_dir} already holds files")
    date = (
        (fetched_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    encode = partial(_encode_archive, date=date, level=level)
    observation = Observation()
    encoded = plan_records(pages, min_revisit_bytes).mapInArrow(
        encode, "frames binary, n_records long"
    )
    partition_total = when(
        col("n_records").isNotNull(), struct(spark_partition_id(), "n_records")
    )
    encoded = encoded.withColumn("total", partition_total).observe(
        observation, collect_list("total").alias("totals")
    )
    # Spark's text writer passes bytes through but requires a line separator, so use an empty frame that readers skip.
    writer = (
        encoded.select(col("frames").cast("string"))
        .write.mode("append")
        .option("maxRecordsPerFile", 0)
    )
    writer.text(
        output_dir, compression="none", lineSep=zstd_frames.EMPTY_FRAME.decode()
    )

    record_counts = dict(observation.get["totals"])
    archives = []
    for file_name in filesystem.list_names(spark, output_dir):
        partition_id = int(file_name.split("-")[1])
        filesystem.rename(
            spark,
            f"{output_dir}/{file_name}",
            archive := f"{output_dir}/part-{partition_id:05d}{SUFFIX}",
        )
        if partition_id in record_counts:
            archives.append(
                (
                    archive,
                    record_counts[partition_id],
                    filesystem.get_size_bytes(spark, archive),
                )
            )
    filesystem.write_json(
        spark,
        f"{output_dir}/_crawl.json",
        {"fetched_at": date, "min_revisit_bytes": min_revisit_bytes},
    )
    return create_local_df(
        spark, archives, "archive string, n_records long, n_bytes long"
    )


def _open_archive(archive: str) -> BinaryIO:
    fs, path = filesystem.resolve_uri_in_task(archive)
    return io.BufferedReader(fs.open_input_file(path), SLICE_BYTES)


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _find_splits(
    files: Iterable[pa.RecordBatch], split_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split large archives at frame boundaries, which are found from the block headers without decompressing."""
    for archive, size in _iter_rows(files):
        starts = [0]
        if size > split_bytes:
            with _open_archive(archive) as stream:
                for frame in zstd_frames.iter_frames(stream, 0, size):
                    if frame.offset - starts[-1] >= split_bytes:
                        starts.append(frame.offset)
        yield pa.record_batch(
            {
                "archive": [archive] * len(starts),
                "start": starts,
                "end": [*starts[1:], size],
            }
        )


def _read_split(
    archive: str, start: int, end: int, content: bytes | None = None
) -> Iterator[dict[str, Any]]:
    with _open_archive(archive) if content is None else io.BytesIO(content) as stream:
        try:
            decoder = zstd_frames.open_decoder(stream)
        except CorruptArchiveError as exc:
            yield {"archive": archive, "offset": start, "error": f"dictionary: {exc}"}
            return
        for frame in zstd_frames.iter_frames(stream, start, end):
            try:
                fields = warc_records.parse_record(zstd_frames.decode(decoder, frame))
            except CorruptArchiveError as exc:
                fields = {"error": str(exc)}
            yield {"archive": archive, "offset": frame.offset, **fields}


def _read_splits(
    splits: Iterable[pa.RecordBatch], strict: bool
) -> Iterator[pa.RecordBatch]:
    records, n_bytes = [], 0
    for record in chain.from_iterable(
        _read_split(*split) for split in _iter_rows(splits)
    ):
        if strict and "error" in record:
            raise CorruptArchiveError(
                "{archive} at byte {offset}: {error}".format(**record)
            )
        records.append(record)
        n_bytes += len(record.get("payload") or b"")
        if len(records) >= _BATCH_RECORDS or n_bytes >= 4 * SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)
            records, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, RECORD_SCHEMA)


def read_archives(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    direct: bool | None = None,
    split_bytes: int = 64 * 2**20,
) -> DataFrame:
    """Read the ``.warc.zst`` files at ``path`` (a file, directory or glob) into one ``RECORD_SCHEMA`` row per record.

    Each frame must contain exactly one record, with the mandatory headers and with lengths and SHA-1 digests that match
    its content. If ``strict``, corrupt data fails the job. Otherwise it produces a row with only ``archive``,
    ``offset`` and ``error`` set, and reading resumes at the next frame.

    If ``direct``, tasks stream the archives through PyArrow, which is configured separately from Spark, and archives
    larger than ``split_bytes`` are split across tasks. Otherwise Spark loads each compressed archive whole into one
    task and rejects files over 2 GB. By default only mounted directories, which need no configuration, are read
    directly. Both modes return the same rows.
    """
    listing = spark.read.load(
        path, "binaryFile", pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    if filesystem.is_mounted(spark, path) if direct is None else direct:
        files = listing.select("_metadata.file_path", "length")
        find_splits = partial(_find_splits, split_bytes=split_bytes)
        splits = files.mapInArrow(find_splits, "archive string, start long, end long")
        splits = splits.repartition(get_shuffle_partitions(spark), "archive", "start")
    else:
        splits = listing.select(
            "_metadata.file_path", lit(0).alias("start"), "length", "content"
        )
    return splits.mapInArrow(
        partial(_read_splits, strict=strict), from_arrow_schema(RECORD_SCHEMA)
    )
