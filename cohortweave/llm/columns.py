"""Column helpers shared by the text operators: output columns, document keys and spans.

A *span* is a struct of ``start`` (0-based) and ``end`` (exclusive).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    make_valid_utf8,
    sequence,
    size,
    sort_array,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from cohortweave.functions.arrays import prevent_inlining, quoted_name

_UTF32_BOM = b"\x00\x00\xfe\xff"


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots."""
    return col(quoted_name(name))


def text_of(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(named(name), lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it per element in a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name = f"_{base_name}"
    return base_name


def _flatten_struct(df: DataFrame, struct_name: str) -> DataFrame:
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: col(struct_name)[field] for field in fields}).drop(
        struct_name
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate ``struct`` once per row and add its fields as columns, overwriting any with the same name."""
    name = unique_column_name(df, "_record")
    return _flatten_struct(df.withColumn(name, prevent_inlining(struct)), name)


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null join key that distinguishes rows with null or duplicate IDs by their text.

    The text hash is 64-bit because an entire source may lack IDs, and a 32-bit hash collides within 100,000 texts.
    """
    return F.struct(
        named(id_col).alias("id"), xxhash64(text_of(text_col)).alias("text_hash")
    )


def join_annotations(
    docs: DataFrame, key: Column, annotations_df: DataFrame
) -> DataFrame:
    """Left join ``annotations_df`` onto ``docs``. It must have at most one row per ``key``, in its ``doc`` column."""
    key_name = unique_column_name(docs, "_key")
    struct_name = unique_column_name(docs, "_record")
    packed = annotations_df.select(
        col("doc").alias(key_name),
        F.struct(*annotations_df.drop("doc").columns).alias(struct_name),
    )
    return _flatten_struct(
        docs.withColumn(key_name, key).join(packed, key_name, "left").drop(key_name),
        struct_name,
    )


def span(start: Column, end: Column) -> Column:
    """Build the span ``[start, end)``."""
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    """Return an empty array of spans."""
    return F.array().cast("array<struct<start:int,end:int>>")


def merge_spans(spans: Column) -> Column:
    """Merge overlapping, adjacent and nested spans into a sorted array of maximal spans.

    With starts and ends sorted independently, a gap occurs exactly where a start is greater than the previous end.
    """

    def merge_sorted(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(get(starts, i + 1) > end, lit(True))
        )
        return zip_with(merged_starts, merged_ends, span)

    bounds = F.array(sort_array(spans["start"]), sort_array(spans["end"]))
    return let(bounds, lambda pair: merge_sorted(pair[0], pair[1]))


def complement_spans(spans: Column, length: Column) -> Column:
    """Return the ``n + 1`` possibly empty gaps around ``n`` sorted, disjoint ``spans`` in a text of ``length``."""
    starts = concat(F.array(lit(0)), spans["end"])
    ends = concat(spans["start"], F.array(length))
    return zip_with(starts, ends, span)


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of spans."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, x: acc + x["end"] - x["start"]
    )


def prefix_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array.

    Uses an ``O(n log n)`` scan with doubling strides. Appending one sum at a time would copy the array per element.
    """

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals, lambda total, i: total + coalesce(get(totals, i - stride), lit(0))
        )

    def scan(array: Column) -> Column:
        exponents = sequence(
            lit(0), floor(log2(greatest(size(array), lit(1)))).cast("int")
        )
        return aggregate(
            transform(exponents, lambda exponent: F.pow(2, exponent).cast("int")),
            array,
            scan_step,
        )

    return let(values, scan)


def substrings(text: Column, spans: Column) -> Column:
    """Extract the substring for each code point span, slicing a fixed-width UTF-32 copy to avoid a scan per span."""

    def extract(encoded: Column, text_span: Column) -> Column:
        content = substring(
            encoded,
            4 * text_span["start"] + 1,
            4 * (text_span["end"] - text_span["start"]),
        )
        return decode(concat(lit(_UTF32_BOM), content), "UTF-32")

    utf32_text = encode(make_valid_utf8(text), "UTF-32")
    return let(
        utf32_text,
        lambda encoded: transform(spans, lambda text_span: extract(encoded, text_span)),
    )
