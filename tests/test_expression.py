"""Tests for labels, gene levels, harmonisation and biomarkers against hand-computed results."""

import math

import pytest

from cohortweave.operators import biomarkers, expression
from cohortweave.operators.expression import Measurements
from cohortweave.operators.labels import label_samples, summarize_label_vocabulary
from cohortweave.operators.reshape import to_wide
from cohortweave.operators.selection import compute_anova_scores
from cohortweave.plans.cohort_store import CohortStore
from cohortweave.plans.cohorts import build_matrix_from_files
from cohortweave.sources.cohort_export import (
    read_cohort_matrices,
    write_cohort_matrices,
)
from cohortweave.sources.ledger import CommitLog
from cohortweave.sources.tables import SCHEMAS, create_local_df
from tests.support import assert_rows, make_files, read_csv_folder, read_report

Z = math.sqrt(1.5)
LEVELS_SCHEMA = "dataset string, sample_id string, gene string, gene_level double"
SAMPLES_SCHEMA = "dataset string, sample_id string, platform string"
LABEL_RULES = [("case", "TB"), ("témoin", "Control"), ("latent", "LTBI")]


def make_cohorts_df(spark, *names):
    return create_local_df(
        spark,
        [(name, f"P{name}", "train", "state", LABEL_RULES, None) for name in names],
        SCHEMAS["cohorts"],
    )


def make_measurements(spark, levels):
    """Build measurements with one probe per gene from ``{dataset: {gene: [level per sample]}}``."""
    cells = [
        (d, f"{d}{i}", gene, x)
        for d, genes in levels.items()
        for gene, xs in genes.items()
        for i, x in enumerate(xs)
    ]
    return Measurements(
        create_local_df(spark, cells, SCHEMAS["expression_cells"]),
        create_local_df(
            spark,
            {(f"P{d}", gene, gene) for d, _, gene, _ in cells},
            "platform string, probe_id string, gene string",
        ),
        create_local_df(
            spark, {(d, sample, f"P{d}") for d, sample, _, _ in cells}, SAMPLES_SCHEMA
        ),
    )


def test_label_rules_apply_only_to_their_own_cohort(spark):
    raw_labels = [
        ("s1", "A", " TÉMOIN\t"),
        ("s2", "A", "Case"),
        ("s3", "A", "latent"),
        ("s4", "A", None),
        ("s5", "A", "new"),
        ("s6", "X", "case"),
    ]
    samples = create_local_df(
        spark, raw_labels, "sample_id string, dataset string, raw_label string"
    )
    cohorts = make_cohorts_df(spark, "A")
    assert_rows(
        label_samples(samples, cohorts).select(
            "sample_id", "diagnosis", "label_binary"
        ),
        [
            ("s1", "Control", 0),
            ("s2", "TB", 1),
            ("s3", "LTBI", None),
            *[(s, "unknown", None) for s in ("s4", "s5", "s6")],
        ],
    )
    expected = [
        ("A", 5, 1, 4, ["Case", "TÉMOIN", "latent", "new"], ["new"]),
        ("X", 1, 0, 1, ["case"], ["case"]),
    ]
    assert_rows(summarize_label_vocabulary(samples, cohorts), expected)


def test_gene_level_is_the_mean_of_finite_probe_values(spark):
    annotation_rows = [
        (1, "PA", " p1 ", "OLD"),
        (2, "PA", "p1", "G"),
        (3, "PA", "p1", "NA"),
        (4, "PA", "p2", "G"),
        (5, "PA", "p3", "g"),
        (6, "PB", "p4", "G"),
    ]
    values = [
        ("p1", 1.0),
        ("p1", 1.0),
        ("p2", 4.0),
        ("p2", math.nan),
        ("p3", math.inf),
        ("p4", 9.0),
    ]
    measurements = Measurements(
        create_local_df(
            spark,
            [("A", sample, *value) for sample in ("s", "stray") for value in values],
            SCHEMAS["expression_cells"],
        ),
        expression.resolve_annotation(
            create_local_df(spark, annotation_rows, SCHEMAS["probe_genes"]), ["row_no"]
        ),
        create_local_df(
            spark, [("A", "s", "PA"), ("B", "stray", "PA")], SAMPLES_SCHEMA
        ),
    )
    assert_rows(
        expression.compute_gene_levels(measurements),
        [("s", "G", "A", 2.0, 3), ("s", "g", "A", None, 0)],
    )


def test_only_cohorts_with_levels_above_100_are_log_transformed(spark):
    measurements = make_measurements(
        spark,
        {"A": {"g": [256, -3, None]}, "B": {"g": [98, 99, 100], "flat": [0.1] * 3}},
    )
    levels = expression.compute_gene_levels(measurements)
    assert_rows(
        expression.compute_zscores(
            levels, expression.compute_gene_statistics(levels)
        ).select("was_logged", "scaled_level", "z"),
        [
            (True, 8, 1),
            (True, 0, -1),
            (True, None, None),
            (False, 98, -Z),
            (False, 99, 0),
            (False, 100, Z),
            *[(False, 0.1, None)] * 3,
        ],
    )
    strict_zscores = expression.compute_zscores(
        levels, expression.compute_gene_statistics(levels, skip_gaps=False)
    )
    assert_rows(strict_zscores.dropna().select("dataset"), [("B",)] * 3)


def test_harmonize_keeps_shared_variable_genes_and_drops_samples_last(spark):
    measurements = make_measurements(
        spark,
        {
            "A": {
                "shared": [1, 2, 3],
                "only_a": [0, 5, 9],
                "tie_loses": [4, 5, 6],
                "single": [1, None, None],
            },
            "B": {"shared": [7, 1], "only_a": [1, 1], "tie_loses": [0, 9]},
        },
    )
    raw_labels = [
        ("A0", "A", "case"),
        ("A1", "A", "témoin"),
        ("A2", "A", "latent"),
        ("B0", "B", "case"),
        ("B1", "B", None),
    ]
    labels = label_samples(
        create_local_df(
            spark, raw_labels, "sample_id string, dataset string, raw_label string"
        ),
        make_cohorts_df(spark, "A", "B"),
    )
    matrix = expression.harmonize(measurements, labels, n_genes=2)
    assert_rows(
        matrix.select("sample_id", "gene", "z"),
        [("A0", "shared", -Z), ("A1", "shared", 0), ("B0", "shared", 1)],
    )
    assert expression.harmonize(measurements, labels, n_genes=1).isEmpty()


def test_anova_f_scores(spark):
    groups = {
        "plain": [[1, 2, 3], [4, 5, 6]],
        "shifted": [[1e6 + x for x in (1, 2, 3)], [1e6 + x for x in (4, 5, 6)]],
        "three": [[1, 2], [3, 4], [5, 6]],
        "separated": [[0.1] * 7, [0.3] * 5],
        "constant": [[0.1] * 7, [0.1] * 5],
        "one_class": [[1, 2, 3], [None]],
        "two_values": [[1], [2]],
    }
    rows = [
        (name, label, x)
        for name, classes in groups.items()
        for label, xs in enumerate(classes)
        for x in xs
    ]
    long_df = create_local_df(
        spark, rows, "gene string, label_binary int, z double"
    ).repartition(5)
    scores = dict(
        compute_anova_scores(long_df, "gene", "z").select("gene", "f_score").collect()
    )
    expected = {"plain": 13.5, "shifted": 13.5, "three": 16, "separated": math.inf}
    assert scores == pytest.approx(dict.fromkeys(groups) | expected)


def test_to_wide_fills_missing_positions_with_null(spark):
    rows = [
        ("full", 1, 2.0),
        ("full", 0, 1.0),
        ("full", 2, None),
        ("gaps", 1, 5.0),
        ("ends", 2, 7.0),
        ("ends", 0, 6.0),
        ("none", None, 9.0),
    ]
    wide_df = to_wide(
        create_local_df(spark, rows, "key string, index int, x double"),
        ["key"],
        "index",
        "x",
        3,
    )
    assert_rows(
        wide_df,
        [
            ("full", [1, 2, None]),
            ("gaps", [None, 5, None]),
            ("ends", [6, None, 7]),
            ("none", [None] * 3),
        ],
    )


@pytest.fixture
def lookups(spark):
    gene_sets = {"both": ["a", "a", "b", "c", None], "none": ["zz", ""], "absent": None}
    return create_local_df(
        spark,
        [("gene_set", name, None, genes, None) for name, genes in gene_sets.items()],
        SCHEMAS["lookups"],
    )


def test_gene_set_scores_use_cohort_wide_scaling(spark, lookups):
    measurements = make_measurements(
        spark, {"A": {"a": [2, 4, 8], "other": [500, 1, 1, 1]}}
    )
    scores = biomarkers.score_gene_sets(
        expression.compute_gene_levels(measurements),
        biomarkers.collect_gene_sets(lookups),
    )
    expected_both = [
        ("A0", "both", 1, -Z),
        ("A1", "both", 1, 0),
        ("A2", "both", 1, Z),
        ("A3", "both", 0, 0),
    ]
    assert_rows(scores, expected_both + [(f"A{i}", "none", 0, 0) for i in range(4)])


def test_export_round_trips_and_overwrites_previous_output(spark, tmp_path):
    genes = ['a,"b', "C7ORF1", "C7orf1", "G-1.2"]
    export_dir = tmp_path / "export"
    rows = [
        ("big/one %", f"s{i}", gene, i / 3 + gene_idx)
        for i in range(40)
        for gene_idx, gene in enumerate(sorted(genes))
    ]
    levels = create_local_df(
        spark,
        [*rows, ("007", "x,y", "B", 1e-300), ("007", "z", "A", None)],
        LEVELS_SCHEMA,
    )
    write_cohort_matrices(
        create_local_df(spark, [("old", "s", "g", 1.0)], LEVELS_SCHEMA), str(export_dir)
    )
    write_cohort_matrices(levels, str(export_dir), cells_per_file=50)
    expected = [
        (
            "big/one %",
            f"s{i}",
            sorted(genes),
            [i / 3 + gene_idx for gene_idx in range(4)],
        )
        for i in range(40)
    ]
    expected += [
        ("007", "x,y", ["A", "B"], [None, 1e-300]),
        ("007", "z", ["A", "B"], [None, None]),
    ]
    assert sorted(
        map(tuple, read_cohort_matrices(spark, str(export_dir)).collect())
    ) == sorted(expected)
    big_cohort_dir = next(export_dir.glob("dataset=big*"))
    assert len(list(big_cohort_dir.glob("part-*"))) == 4
    assert {tuple(row) for row in read_csv_folder(big_cohort_dir)} == {
        ("sample_id", *sorted(genes))
    }


def make_series_text(name):
    return (
        f"!Sample_geo_accession\t{name}1\t{name}2\t{name}3\t{name}1\n"
        "!Sample_characteristics_ch1\tstate: case\tstate: témoin\tstate: latent\tstate: témoin\n"
        f"!series_matrix_table_begin\nID\t{name}1\t{name}2\t{name}3\tunlisted\np1\t1\t2\t3\t900\np2\t6\t4\t2\t900\n"
    )


def test_matrix_from_files_writes_all_outputs_and_overwrites_on_rerun(spark, tmp_path):
    platform_text = "!platform_table_begin\nID\tSymbol\np1\tC7orf1\np2\tC7ORF1\n"
    platforms = make_files(
        spark,
        tmp_path / "platforms",
        {"PA.soft.gz": platform_text, "PB.soft.gz": platform_text},
    )
    cohorts = make_cohorts_df(spark, "A", "B", "C")
    output_dir = tmp_path / "out"
    for run, names in enumerate(["AB", "AC"]):
        files = make_files(
            spark,
            tmp_path / f"series{run}",
            {f"{name}.txt.gz": make_series_text(name) for name in names},
        )
        matrix = build_matrix_from_files(files, platforms, cohorts, str(output_dir))
    expected = [
        ("A1", "C7orf1", 1, -Z),
        ("A1", "C7ORF1", 1, Z),
        ("A2", "C7orf1", 0, 0),
        ("A2", "C7ORF1", 0, 0),
    ]
    assert_rows(
        matrix.read().select("sample_id", "gene", "label_binary", "z"), expected
    )
    assert_rows(
        spark.read.parquet(str(output_dir / "cohorts")).groupBy("dataset").count(),
        [("A", 6)],
    )
    assert list(read_csv_folder(output_dir / "csv")[0])[-2:] == ["C7ORF1", "C7orf1"]
    assert [
        row["dataset"]
        for row in read_csv_folder(output_dir / "reports/cohorts_without_genes")
    ] == ["C"]
    assert read_report(output_dir) == {"n_samples": 2, "n_genes": 2, "n_values": 4}


def test_cohort_store_appends_only_new_cohorts_and_ignores_uncommitted_run(
    spark, tmp_path, monkeypatch
):
    measurements = make_measurements(
        spark,
        {"A": {"g": [1, 2], "h": [1, 1]}, "B": {"g": [1, 2, 3]}, "C": {"h": [1, 2]}},
    )
    store = CohortStore(spark, str(tmp_path))

    def append_cohorts(*names):
        return store.append(measurements.of_cohorts(make_cohorts_df(spark, *names)))

    def get_file_mtimes():
        return {
            path: path.stat().st_mtime_ns for path in tmp_path.glob("scores/*/*/part-*")
        }

    def raise_interrupt(*_):
        raise KeyboardInterrupt

    assert (append_cohorts(), append_cohorts("A"), store.common_genes()) == (
        0,
        1,
        ["g", "h"],
    )
    initial_mtimes = get_file_mtimes()
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(CommitLog, "record", raise_interrupt)
        append_cohorts("C")
    assert store.scores().count() == 4

    assert append_cohorts("A", "B") == 1
    final_mtimes = get_file_mtimes()
    assert append_cohorts("A", "B") == 0
    assert initial_mtimes.items() < final_mtimes.items() == get_file_mtimes().items()
    assert_rows(store.cohorts(), [("A", 2, 2, 2, 2, 2), ("B", 3, 3, 1, 3, 1)])
    assert_rows(store.scores().groupBy("dataset").count(), [("A", 4), ("B", 3)])
    assert (tmp_path / "common_genes.txt").read_text() == "g\n"
