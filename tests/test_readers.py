"""Test the raw file readers on small synthetic files with defects seen in real data."""

import gzip
import random

import pytest

from cohortweave.errors import MissingInputError
from cohortweave.sources.archive import restore_files
from cohortweave.sources.fasta import read_fasta, read_protein_entries
from cohortweave.sources.lines import FileSet, read_lines
from cohortweave.sources.tables import SCHEMAS, read_delimited, create_local_df
from tests.support import assert_rows, make_files

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1024",
    "spark.sql.files.openCostInBytes": "16",
}

# The invalid byte in the second probe ID is synthetic, added for this test.
SERIES = (
    b'!Sample_geo_accession\t"OLD"\n'
    b'!Sample_geo_accession\t"S1"\t""\t"S3"\t"S4"\t"S5"\r\n'
    b'!Sample_characteristics_ch1\t"age: 3"\n'
    b'!Sample_characteristics_ch1\t"State (1):  PTB "\t"state (1): hc"\t""\t"state (1): other"\n'
    b'!Sample_characteristics_ch1\t"state (1): hc"\n'
    b"!series_matrix_table_begin\n"
    b" \t\r\n"
    b'"ID_REF"\t"S3"\t"S1"\t"EXTRA"\r\n'
    b'"p1"\t256\t"-3"\tnull\t9\n'
    b"p\xff2\tNA\t1e1\n"
    b"p1\n"
    b"!series_matrix_table_end\n"
    b'!Sample_geo_accession\t"LATE"\n'
    b"p9\t1\t2\t3"
)


@pytest.fixture
def cohorts(spark):
    rules = [("ptb", "TB"), ("ptb", "Other"), ("hc", "Control")]
    return create_local_df(
        spark,
        [(name, "PL", "train", "state (1)", rules, None) for name in "AB"],
        SCHEMAS["cohorts"],
    )


def test_read_lines_preserves_order_across_splits(spark, tmp_path, configure):
    configure(SMALL_SPLITS_CONF)
    files = make_files(
        spark,
        tmp_path,
        {
            f"{name}.txt": "".join(f"{i}\n" for i in range(3000))
            for name in ("a b%", "c+")
        },
    )
    lines = read_lines(files).orderBy("file_name", "position").collect()
    assert len({row.position.split for row in lines}) > 5
    assert [(row.subject, row.line_text) for row in lines] == [
        (name, str(i)) for name in ("a b%", "c+") for i in range(3000)
    ]


@pytest.mark.parametrize(
    ("kind", "encoding"), [("series", "UTF-8"), ("incidence", "ISO-8859-1")]
)
def test_archive_round_trip_with_unsafe_file_names(spark, kind, encoding):
    line_texts = ["première\r", "", "a\rb", "last"]
    file_names = ["../outside.txt", "_hidden", "dir/é ü.gz", "x" * 400]
    rows = [
        (name, line_no, kind, f"about {name}", line)
        for name in file_names
        for line_no, line in enumerate(line_texts, start=1)
    ]
    archive_df = create_local_df(
        spark,
        [*reversed(rows), ("other", 1, "air", "air", "skipped")],
        SCHEMAS["source_lines"],
    )
    lines_df = read_lines(restore_files(archive_df, kind), encoding=encoding).orderBy(
        "file_name", "position"
    )
    assert [(r.file_name, r.subject, r.line_text) for r in lines_df.collect()] == [
        (r[0], r[3], r[4]) for r in sorted(rows)
    ]


def test_read_fasta_handles_irregular_records(spark, tmp_path):
    files = {
        "a.fasta": "; comment > here\n\n>sp|P1|ONE a > b \r\nMK v\r\n\r\nx*\r\n>empty\n>>odd\tname\nAA\n >B\n>\n",
        "b.fasta.gz": ">same\nAC\n>same\nA\nC",
    }
    assert_rows(
        read_fasta(make_files(spark, tmp_path, files)).drop("file_name"),
        [
            ("sp|P1|ONE", "sp|P1|ONE a > b", "MKvx*"),
            ("empty", "empty", ""),
            (">odd", ">odd\tname", "AA>B"),
            ("", "", ""),
            *[("same", "same", "AC")] * 2,
        ],
    )


def test_read_fasta_handles_records_spanning_splits(spark, tmp_path, configure):
    configure(SMALL_SPLITS_CONF)
    line_counts = {f"r{i}": i % 37 + (900 if i == 50 else 0) for i in range(400)}
    files = make_files(
        spark,
        tmp_path,
        {
            "a.fasta": "".join(
                f">{name}\n" + "ACD\n" * n for name, n in line_counts.items()
            )
        },
    )
    assert_rows(
        read_fasta(files).select("entry_id", "residues"),
        [(name, "ACD" * n) for name, n in line_counts.items()],
    )


def test_read_delimited_tables(spark, tmp_path):
    make_files(
        spark,
        tmp_path,
        {
            "a.csv": 'PM2.5,town\n1.5,"Sé, ""A"""\nNR,B\n'.encode("latin-1"),
            "e.tsv": "Entry\tOrganism\nP1\tmade up\n",
        },
    )
    schema = "town string, pm25 double, absent int"
    df = read_delimited(
        spark,
        str(tmp_path / "a.csv"),
        schema,
        headers={"pm25": "PM2.5"},
        encoding="ISO-8859-1",
    )
    assert_rows(df, [('Sé, "A"', 1.5, None), ("B", None, None)])
    assert_rows(
        read_protein_entries(spark, str(tmp_path / "e.tsv")).select(
            "entry_code", "organism"
        ),
        [("P1", "made up")],
    )
    assert read_delimited(
        spark, str(tmp_path / "absent"), schema, required=False
    ).isEmpty()
    with pytest.raises(MissingInputError):
        read_delimited(spark, str(tmp_path / "absent"), schema)


def test_selects_files_by_path_glob_or_name_pattern(spark, tmp_path):
    make_files(
        spark,
        tmp_path,
        {"a/gwas-1.tsv": "x\n1\n", "b/gwas-2.tsv": "x\n2\n", "a/other.tsv": "y\n3\n"},
    )
    for files in (
        FileSet(spark, f"{tmp_path}/*/gwas-*.tsv"),
        FileSet(spark, str(tmp_path), pattern="gwas-*"),
    ):
        assert_rows(
            read_lines(files).select("file_name").distinct(),
            [("a/gwas-1.tsv",), ("b/gwas-2.tsv",)],
        )
    assert_rows(
        read_delimited(spark, f"{tmp_path}/*/gwas-*.tsv", "x int", required=False),
        [(1,), (2,)],
    )
    with pytest.raises(MissingInputError):
        read_delimited(spark, f"{tmp_path}/*.csv", "x int")
