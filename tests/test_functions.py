"""Edge case tests for column expressions."""

import csv
import math
from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, corr

from cohortweave.functions import text
from cohortweave.functions.draws import uniform
from cohortweave.functions.numeric import finite, round_half_up
from cohortweave.sources.tables import create_local_df


def evaluate(spark, func, values, data_type="string"):
    return [
        row[0]
        for row in create_local_df(spark, zip(values), f"x {data_type}")
        .select(func(col("x")))
        .collect()
    ]


def test_to_number_parses_only_finite_decimals(spark):
    valid = {" 4E-6\r": 4e-6, "+.5": 0.5, "7.": 7.0, "-0": 0.0, "\t1e+2\v": 100.0}
    invalid = [
        "NaN",
        "inf",
        "Infinity",
        "1d",
        "0x1p3",
        "1,5",
        "0.1-0.3",
        "",
        ".",
        "1e",
        "1e999",
        "١٢",
        "1\n2",
        None,
    ]
    assert evaluate(spark, text.to_number, [*valid, *invalid]) == [*valid.values()] + [
        None
    ] * len(invalid)
    assert evaluate(spark, text.to_quoted_number, ['"1.5"\r', "2", '""', '1"5']) == [
        1.5,
        2.0,
        None,
        None,
    ]


def test_parses_non_negative_integers_and_iso_dates(spark):
    assert evaluate(
        spark, text.to_natural, [" 007 ", "-1", "1.0", "1;2", "9" * 30]
    ) == [7, None, None, None, None]
    date_strings = [
        " 2020-02-29",
        "2019-02-29",
        "2020-2-9",
        "2020-02-09T10",
        "0000-01-01",
    ]
    assert evaluate(spark, text.to_day, date_strings) == [
        date(2020, 2, 29),
        None,
        None,
        None,
        None,
    ]


def test_trimming_is_ascii_only_and_case_folding_is_unicode_aware(spark):
    assert evaluate(spark, text.folded, ["\t TÉMOIN\r", " a"]) == ["témoin", " a"]


def test_csv_cells_match_stdlib_csv_reader(spark):
    lines = [
        "a,b",
        ",,",
        '"a,b",c',
        '"say ""hi""",',
        '"",x\r',
        'in"side,"end"',
        '"' + "x," * 20000 + '",y',
    ]
    assert evaluate(spark, text.csv_cells, lines) == [
        next(csv.reader([line])) for line in lines
    ]


def test_csv_cell_round_trip(spark):
    values = ["plain", "a,b", '"', ' "x" ', ""]
    assert (
        evaluate(spark, lambda x: text.csv_cells(text.csv_cell(x))[0], values) == values
    )


def test_strip_invalid_utf8_preserves_literal_replacement_character(spark):
    # Synthetic corrupted byte sequences.
    raw = [b"a\xffb\xc3", "é�".encode() + b"\x80", "fine�".encode()]
    cleaned = evaluate(
        spark, lambda x: text.strip_invalid_utf8(x.cast("string")), raw, "binary"
    )
    assert cleaned == [data.decode(errors="ignore") for data in raw]


def test_ids_are_zero_padded_without_truncation(spark):
    assert evaluate(
        spark, lambda x: text.format_padded_id("P", x, 5), [7, 123456], "bigint"
    ) == ["P00007", "P123456"]


def test_finite_replaces_nan_and_infinity_with_null(spark):
    assert evaluate(
        spark, finite, [1.5, math.nan, math.inf, -math.inf, None], "double"
    ) == [1.5, None, None, None, None]


def test_exact_halves_round_toward_positive_infinity(spark):
    rounded = evaluate(
        spark, lambda x: round_half_up(x, 2), [2.675, -2.675, 1.005, 2.67499], "double"
    )
    assert rounded == [2.68, -2.67, 1.01, 2.67]


def test_draws_are_uniform_and_independent_across_salts(spark):
    draws = spark.range(50_000).select(
        uniform("id", "a", 1).alias("a"), uniform("id", "b", 1).alias("b"), "id"
    )
    min_draw, max_draw, mean, corr_ab, corr_with_id = draws.agg(
        F.min("a"), F.max("a"), avg("a"), corr("a", "b"), corr("a", "id")
    ).first()
    assert 0 <= min_draw < 0.001 and 0.999 < max_draw < 1
    assert max(abs(mean - 0.5), abs(corr_ab), abs(corr_with_id)) < 0.02
