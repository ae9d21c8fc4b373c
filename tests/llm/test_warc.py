"""Tests for WARC round trips, third-party archives and corruption handling. All pages and corruption are synthetic."""

import hashlib
import random
from collections import Counter

import pytest
import zstandard

from cohortweave.errors import ForeignOutputError
from cohortweave.llm import queries, warc, warc_records, zstd_frames
from cohortweave.llm.zstd_frames import CorruptArchiveError
from cohortweave.sources.tables import create_local_df
from tests.llm.corpus import generate_text, load_test_rows, with_conflicting_columns
from tests.support import data_dir

PAGES_SCHEMA = "page_id long, url string, html string"


def sha1(payload: bytes) -> str:
    return hashlib.sha1(payload).hexdigest()


def record(page_id: int) -> bytes:
    payload = generate_text(page_id, 80).encode()
    return warc_records.render(
        page_id,
        f"http://a.example/{page_id}",
        payload,
        sha1(payload),
        None,
        "2020-01-01T00:00:00Z",
    )


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(content).to_bytes(4, "little") + content


def test_round_trip_with_revisits_and_edge_case_rows(spark, tmp_path, no_broadcasts):
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    shared_html = generate_text(1, 400)
    injected_header = "a\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n\x00"
    rows = [
        (1, "u", at_threshold),
        (3, "u", at_threshold),
        (2, "u", at_threshold),
        (4, "u", below_threshold),
        (5, "u", below_threshold),
    ]
    rows += [
        (6, None, None),
        (7, "http://b.example/a b\r\nX: y", ""),
        (8, "u", injected_header),
        (9, "u", generate_text(2, 300_000)),
    ]
    rows += [
        (page_id, "u", shared_html) for page_id in (*range(100, 400), 399, 100, None)
    ]
    output_dir = str(tmp_path / "a crawl")
    archives = warc.write_archives(
        with_conflicting_columns(
            create_local_df(spark, rows, PAGES_SCHEMA), "digest", "payload"
        ),
        output_dir,
    ).collect()
    records = warc.read_archives(spark, output_dir).collect()

    def expected_row(page_id, html):
        payload = (html or "").encode()
        original_id = {at_threshold: 3, shared_html: 399}.get(html)
        if original_id and page_id not in (original_id, None):
            return page_id, "revisit", original_id, len(payload), sha1(payload), None
        return page_id, "response", None, len(payload), sha1(payload), payload

    actual = [
        (
            r.page_id,
            r.record_type,
            r.refers_to,
            r.payload_bytes,
            r.payload_digest,
            r.payload,
        )
        for r in records
    ]
    assert Counter(actual) == Counter(
        expected_row(page_id, html) for page_id, _, html in rows
    )
    assert sum(archive.n_records for archive in archives) == len(rows)
    by_page_id = {row.page_id: row for row in records}
    assert (
        by_page_id[6].url == "about:blank"
        and by_page_id[7].url == "http://b.example/a%20b%0D%0AX:%20y"
    )
    assert (
        by_page_id[1].headers["warc-refers-to"]
        == by_page_id[3].headers["warc-record-id"]
    )
    by_record_id = {row.headers["warc-record-id"]: row for row in records}
    revisit_pairs = [
        (row, by_record_id[row.headers["warc-refers-to"]])
        for row in records
        if row.record_type == "revisit"
    ]
    assert len(by_record_id) == len(rows)
    assert all(
        (target.page_id, target.record_type) == (row.refers_to, "response")
        for row, target in revisit_pairs
    )
    with pytest.raises(ForeignOutputError):
        warc.write_archives(create_local_df(spark, rows[:1], PAGES_SCHEMA), output_dir)


def test_archives_start_with_a_dictionary_and_contain_one_frame_per_record(
    spark, tmp_path
):
    rows = [(page_id, "u", generate_text(page_id, 200)) for page_id in range(200)]
    warc.write_archives(
        create_local_df(spark, rows, PAGES_SCHEMA).coalesce(1), str(tmp_path)
    )
    content = next(tmp_path.glob("*.warc.zst")).read_bytes()
    assert content[:4] == bytes.fromhex("5d2a4d18")
    dictionary_end = 8 + int.from_bytes(content[4:8], "little")
    decompressor = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(zstandard.decompress(content[8:dictionary_end]))
    )
    remaining, records = content[dictionary_end:], []
    while remaining := remaining.removeprefix(zstd_frames.EMPTY_FRAME):
        stream = decompressor.decompressobj()
        records.append(stream.decompress(remaining))
        remaining = stream.unused_data
    assert len(records) == 200 and all(
        raw_record.startswith(b"WARC/1.1\r\n") for raw_record in records
    )


def test_round_trip_on_filesystem_accessible_only_to_spark(spark, spark_only_folder):
    uri, local_path = spark_only_folder
    rows = [
        (page_id, "u", random.Random(page_id).randbytes(30_000).hex())
        for page_id in range(90)
    ]
    archives = warc.write_archives(
        create_local_df(spark, rows, PAGES_SCHEMA).repartition(2), f"{uri}/crawl"
    ).collect()
    uri_records, local_records = (
        warc.read_archives(spark, f"{root}/crawl").drop("archive")
        for root in (uri, local_path)
    )
    uri_records = uri_records.orderBy("page_id").collect()
    assert [(row.page_id, row.url, row.payload.decode()) for row in uri_records] == rows
    assert uri_records == local_records.orderBy("page_id").collect()
    assert sorted(row.n_bytes for row in archives) == sorted(
        path.stat().st_size for path in local_path.glob("crawl/*.zst")
    )


def test_query_reports_revisit_records(spark, tmp_path):
    rng = random.Random(0)
    contents = [
        None,
        "",
        "x" * 999,
        "é" * 500,
        *(generate_text(seed, 200) for seed in range(40)),
    ]
    pages = {page_id: rng.choice(contents) for page_id in range(100)}
    rows = [(page_id, None, html) for page_id, html in pages.items()]
    create_local_df(spark, rows, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )

    def expected_row(page_id):
        payload = (pages[page_id] or "").encode()
        original_id = (
            max(other_id for other_id in pages if pages[other_id] == pages[page_id])
            if len(payload) >= 1000
            else page_id
        )
        return (
            page_id,
            len(payload),
            sha1(payload),
            *(
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            ),
        )

    assert sorted(queries.archived_pages(spark, str(tmp_path)).collect()) == list(
        map(expected_row, pages)
    )


def test_handles_empty_input(spark, tmp_path):
    assert warc.write_archives(
        create_local_df(spark, [], PAGES_SCHEMA), str(tmp_path)
    ).isEmpty()
    assert warc.read_archives(spark, str(tmp_path)).isEmpty()


def test_reads_uncompressed_dictionary_no_dictionary_and_streamed_frames_across_splits(
    spark, tmp_path
):
    records = list(map(record, range(300)))
    dictionary = zstandard.train_dictionary(4096, records)
    dictionary_compressed_frames = b"".join(
        map(zstandard.ZstdCompressor(dict_data=dictionary).compress, records[:150])
    )
    (tmp_path / "plain.warc.zst").write_bytes(
        make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
        + dictionary_compressed_frames
    )
    frames_without_content_size = map(
        zstandard.ZstdCompressor(write_content_size=False).compress, records[150:]
    )
    (tmp_path / "none.warc.zst").write_bytes(
        make_skippable_frame(0x184D2A50, zstd_frames.FRAME_MAGIC).join(
            frames_without_content_size
        )
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes=5000)
    assert sorted(row.page_id for row in records_df.collect()) == list(range(300))


def test_reports_corruption_and_reads_remaining_records(spark, tmp_path):
    frames = [
        zstandard.ZstdCompressor(write_checksum=True).compress(record(page_id))
        for page_id in range(6)
    ]
    frames[1] = frames[1][:-1] + bytes([frames[1][-1] ^ 1])
    frames[3] = random.Random(0).randbytes(50) + frames[3]
    (tmp_path / "a.warc.zst").write_bytes(b"".join(frames)[:-20])
    (tmp_path / "b.warc.zst").write_bytes(
        make_skippable_frame(0x184D2A5D, bytes(100))[:50]
    )
    records = (
        warc.read_archives(spark, str(tmp_path), strict=False)
        .orderBy("archive", "offset")
        .collect()
    )
    assert [row.page_id for row in records] == [0, None, 2, None, 3, 4, None, None]
    for row, expected_error in zip(
        [row for row in records if row.error],
        ["checksum", "no frame", "ends inside", "dictionary"],
    ):
        assert expected_error in row.error
    with pytest.raises(Exception, match="a.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path / "a*")).collect()


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.1", b"WARC/9.9", "version"),
        (b"WARC-Date", b"WARC-Late", "lacks warc-date"),
        (b"WARC-Target-URI:", b"WARC-Target URI", "not a field"),
        (b"2020-01-01T00:00:00Z", b"yesterday", "UTC time"),
        (
            b"response\r\nContent-Length: ",
            b"response\r\nContent-Length: 1",
            "content-length is",
        ),
        (
            b"response\r\nContent-Length: ",
            b"response\r\nContent-Length: x",
            "not a number",
        ),
        (b".\r\n\r\n", b"!\r\n\r\n", "payload-digest does not match"),
        (
            b"WARC-Page-ID",
            b"WARC-Block-Digest: sha1:" + b"0" * 40 + b"\r\nWARC-Page-ID",
            "block-digest does not",
        ),
        (b".\r\n\r\n", b".\r\n\r\n" + record(2), "does not end there"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_headers_lengths_and_digests_are_validated(old, new, fault):
    with pytest.raises(CorruptArchiveError, match=fault):
        warc_records.parse_record(record(1).replace(old, new))


def test_query_returns_every_page(spark):
    payloads = {
        page["page_id"]: page["html"].encode() for page in load_test_rows("pages")
    }
    actual = queries.archived_pages(spark, data_dir("sf0.001")).collect()
    assert sorted(map(tuple, actual)) == [
        (page_id, len(html), sha1(html), "response", None)
        for page_id, html in sorted(payloads.items())
    ]
