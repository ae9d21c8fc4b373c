"""Test the study-level jobs and the CLI."""

import re
import shutil
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cohortweave import cli
from cohortweave.operators.expression import merge_matrices
from cohortweave.queries.variants_sql import INDEXED_VARIANTS
from cohortweave.sources.tables import create_local_df, write_table
from tests.support import (
    assert_rows,
    data_dir,
    make_files,
    run_sql,
)


def get_variant_feature_names(tables_dir):
    return [
        f"snp_{snp_id}"
        for snp_id in sorted(
            run_sql(INDEXED_VARIANTS, tables_dir)["snp_id"].to_pylist()
        )
    ]


def test_merge_matrices_keeps_shared_genes_and_prefers_loaded_samples(spark):
    def create_matrix_df(*rows):
        return create_local_df(
            spark, rows, "dataset string, sample_id string, gene string, z int"
        )

    loaded_rows = [("A", "s", "g", 1), ("A", "s", "h", 2)]
    downloaded_df = create_matrix_df(
        ("A", "s", "g", 3), ("B", "s", "g", 4), ("B", "s", "i", 5)
    )
    assert_rows(
        merge_matrices(create_matrix_df(*loaded_rows), downloaded_df).select("z"),
        [(1,), (4,)],
    )
    assert_rows(
        merge_matrices(create_matrix_df(), downloaded_df).select("z"),
        [(3,), (4,), (5,)],
    )


def test_cli_processes_raw_files_with_presets(spark, tmp_path):
    def run_job(job, files, *args):
        make_files(spark, tmp_path, files)
        cli.main(
            [
                job,
                "--out",
                str(tmp_path / "out" / job),
                *[arg if arg.startswith("--") else str(tmp_path / arg) for arg in args],
            ]
        )
        return spark.read.parquet(str(tmp_path / "out" / job / "table")).toPandas()

    # All file contents are synthetic test data.
    series = (
        "!Sample_geo_accession\ta\tb\n!Sample_characteristics_ch1\tillness: PTB\tillness: Control\n"
        "!series_matrix_table_begin\nID\ta\tb\np\t900\t2\n"
    )
    files = {
        "s/GSE19435_series_matrix.txt.gz": series,
        "p/GPL6947_family.soft.gz": "!platform_table_begin\nID\tSymbol\np\tMX1\n",
    }
    matrix = run_job("cohorts", files, "--series", "s", "--platforms", "p")
    assert dict(zip(matrix.diagnosis, matrix.z)) == pytest.approx(
        {"TB": 1, "Control": -1}
    )

    run_job(
        "air",
        {"day.csv": "header\nBangalore,2015-01-01,40" + "," * 12},
        "--files",
        "day.csv",
    )
    climate_files = {"c/nasa_bangalore.csv": "PARAMETER,YEAR,ANN\nT2M,2015,24\n"}
    environment = run_job(
        "environment", climate_files, "--climate", "c", "--air", "out/air/table"
    )
    assert environment[["city", "t2m_mean", "pm25"]].to_numpy().tolist() == [
        ["Bengaluru", 24, 40]
    ]

    files = {
        "f/a.fasta": ">sp|P1|X\nACDEFGHIKLM\n",
        "entries.tsv": "Entry\tProtein names\nP1\tmade up\n",
    }
    descriptors = run_job("proteins", files, "--fasta", "f", "--entries", "entries.tsv")
    assert descriptors.protein_names.tolist() == ["made up"] and not {
        "instability_index",
        "is_unstable",
    } & set(descriptors)
    assert run_job(
        "associations", {"d/a.tsv": "SNPS\tP-VALUE\nrs1\t1E-8\n"}, "--downloads", "d"
    ).snp_id.tolist() == ["rs1"]
    api_response = '{"properties": {"parameter": {"T2M": {"2015": 25}}}}'
    assert run_job(
        "weather", {"w/New_Town.json": api_response}, "--replies", "w"
    ).city.tolist() == ["New_Town"]


def test_every_query_is_documented():
    docs_text = (Path(cli.__file__).parents[1] / "docs/queries.md").read_text()
    assert re.findall(r"^\| `(\w+)` \|", docs_text, re.MULTILINE) == list(
        cli.get_named_queries()
    )


def test_cli_runs_named_query_and_exits_on_missing_input(spark, tmp_path):
    cli.main(
        [
            "query",
            "top_association_hits",
            "--tables",
            data_dir("sf0.001"),
            "--out",
            str(tmp_path),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "table")).count() == 10
    with pytest.raises(SystemExit, match="no files in"):
        cli.main(["air", "--files", str(tmp_path / "absent"), "--out", str(tmp_path)])
