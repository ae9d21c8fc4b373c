"""Tests that gene levels packed into blocks match the results of plain joins on synthetic data."""

import math
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, count_distinct

from cohortweave.execution import stage
from cohortweave.operators import expression
from cohortweave.operators.expression import Measurements
from cohortweave.sources.tables import SCHEMAS, create_local_df, write_by_cohort
from tests.test_execution import get_physical_plan
from tests.test_expression import SAMPLES_SCHEMA


@pytest.fixture(scope="module")
def measured(spark):
    """Shuffled cells with duplicates, nulls and unmatched rows; cohort A spans three slices and B two platforms."""
    intensities = [1.0, 2.0, None, 400.0, math.nan, 8.0, math.inf]
    cells = [
        (dataset, f"s{i}", f"p{probe}", intensities[(i + probe) % 7])
        for dataset, n_samples in {
            "A": 610,
            "B": 5,
            "no genes": 2,
            "not enrolled": 2,
        }.items()
        for i in range(n_samples)
        for probe in range(i % 2, 6)
    ]
    cells += [
        *cells[::9],
        ("A", None, "p1", 3.0),
        ("A", "s1", None, 3.0),
        (None, "s1", "p1", 3.0),
    ]
    annotation = [
        ("P", f"p{i}", gene) for i, gene in enumerate(["f", "g", "g", "h", None])
    ]
    annotation += [
        ("Q", "p1", "h"),
        ("Q", "p1", "i"),
        ("Q", None, "i"),
        ("R", "other", "g"),
    ]
    samples = [("A", f"s{i}", "P") for i in range(600)] + [
        ("no genes", "s0", "R"),
        ("no cells", "s0", "P"),
    ]
    samples += [
        ("B", "s0", "P"),
        ("B", "s0", "Q"),
        ("B", "s0", "Q"),
        ("B", "s1", "Q"),
        ("B", None, "P"),
    ]
    return Measurements(
        create_local_df(spark, cells, SCHEMAS["expression_cells"]).repartition(3),
        create_local_df(
            spark, annotation, "platform string, probe_id string, gene string"
        ),
        create_local_df(spark, samples, SAMPLES_SCHEMA),
    )


@pytest.fixture(scope="module")
def levels(measured):
    return expression.compute_packed_gene_levels(measured)


def test_levels_are_staged_as_one_row_per_slice_and_gene(measured, levels):
    expected = expression.compute_gene_levels(measured).drop("n_values").collect()
    actual = levels.join(
        levels.samples(), levels.blocks.select("dataset", "gene").distinct()
    )
    assert Counter(
        actual.select("sample_id", "gene", "dataset", "gene_level").collect()
    ) == Counter(expected)
    assert dict(levels.blocks.groupBy("dataset").count().collect()) == {
        "A": 3 * 3,
        "B": 4,
    }
    assert levels.n_levels == len(expected)


def test_packed_zscores_match_plain_join_with_duplicate_and_missing_samples(
    measured, levels
):
    statistics = stage(
        expression.compute_gene_statistics(levels.values()).where(col("gene") != "f"),
        "statistics",
    )
    samples = measured.samples.where(~col("sample_id").eqNullSafe("s7"))
    actual = expression.compute_packed_zscores(levels, statistics, samples)
    expected = expression.compute_zscores(
        expression.compute_gene_levels(measured), statistics
    ).join(samples, ["dataset", "sample_id"])
    assert Counter(actual.collect()) == Counter(
        expected.select(*actual.columns).collect()
    )


def test_empty_input_produces_no_levels(measured):
    levels, statistics = expression.stage_levels(
        Measurements(measured.cells.limit(0), measured.annotation, measured.samples)
    )
    assert (
        levels.n_levels == 0
        and expression.compute_packed_zscores(levels, statistics).isEmpty()
    )


def test_write_by_cohort_does_not_shuffle(spark, monkeypatch, tmp_path):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    df = spark.range(40, numPartitions=2).selectExpr(
        "id", "concat('c', id DIV 10) AS dataset"
    )
    assert (
        sorted(write_by_cohort(df, str(tmp_path / "table")).read().collect())
        == df.collect()
    )
    assert (
        len(list(tmp_path.glob("table/dataset=*/*.parquet"))) == 4
        and "Exchange" not in plans[0]
    )


@pytest.mark.parametrize("genes", ["fghi", "f", "i"])
def test_zscores_are_counted_without_being_computed(levels, genes):
    statistics = stage(
        expression.filter_genes(
            expression.compute_gene_statistics(levels.values()), genes
        ),
        "statistics",
    )
    scores = expression.compute_packed_zscores(levels, statistics)
    expected = scores.groupBy("dataset").agg(count_distinct("sample_id"), count("z"))
    actual = expression.count_zscores(levels, statistics)
    assert sorted(actual.collect()) == sorted(
        expected.collect()
    ) and "Arrow" not in get_physical_plan(actual)


def test_pivot_by_sample_packs_values_before_aggregating(spark):
    values = [
        ("s0", "b", 2.0),
        ("s1", "other", 3.0),
        ("s0", "a", None),
        (None, "c", 4.0),
        ("s0", "c", 5.0),
    ]
    schema = "sample_id string, gene string, z double, dataset string, cohort_role string, diagnosis string"
    matrix = create_local_df(
        spark,
        [(*row, "A", None, "TB", 1) for row in values],
        f"{schema}, label_binary int",
    )
    actual = expression.pivot_by_sample(matrix.repartition(2), ["a", "b", "c"])
    expected = {"s0": [None, 2.0, 5.0], "s1": [None] * 3, None: [None, None, 4.0]}
    assert dict(
        actual.select("sample_id", "features").collect()
    ) == expected and "MapInArrow" in get_physical_plan(actual)
