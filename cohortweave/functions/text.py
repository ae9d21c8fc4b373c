"""Column expressions for cleaning strings and parsing typed values. Unparseable text returns null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    col,
    concat,
    format_string,
    is_valid_utf8,
    length,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    transform,
    url_decode,
    when,
)

from cohortweave.functions.numeric import finite

WHITESPACE = " \t\n\v\f\r"

_DECIMAL = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_DIGITS = r"\A[0-9]+\z"
_YEAR = r"\A[0-9]{4}\z"
_ISO_DAY = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
_REPLACEMENT_CHARACTER = "\ufffd"


def trim_whitespace(text: Column | str) -> Column:
    """Remove leading and trailing ASCII whitespace."""
    return btrim(text, lit(WHITESPACE))


def folded(text: Column | str) -> Column:
    """Trim and lower-case the text, producing the lookup key used for labels and city names."""
    return lower(trim_whitespace(text))


def strip_quotes(text: Column | str) -> Column:
    """Trim the text and remove its enclosing double quotes."""
    return btrim(trim_whitespace(text), lit('"'))


def is_blank(text: str) -> Column:
    """Return whether the named column is empty or contains only whitespace."""
    return ~col(text).rlike(r"\S")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def trim_to_null(text: Column | str) -> Column:
    """Trim the text, returning null if the result is empty."""
    return null_if_empty(trim_whitespace(text))


def to_number(text: Column | str) -> Column:
    """Parse a decimal number, ignoring padding. ``NaN``, ``inf``, ``1d`` and hexadecimal values return null."""
    text = col(text) if isinstance(text, str) else text
    return when(text.rlike(rf"\A\s*+{_DECIMAL}\s*+\z"), finite(text.try_cast("double")))


def to_quoted_number(text: Column) -> Column:
    """Parse a number like :func:`to_number`, allowing enclosing double quotes."""
    is_number = text.rlike(rf'\A\s*+"*+\s*+{_DECIMAL}\s*+"*+\s*+\z')
    return when(is_number, finite(replace(text, lit('"')).try_cast("double")))


def to_natural(text: Column | str) -> Column:
    """Parse a non-negative integer from text that contains only digits after trimming."""
    digits = trim_whitespace(text)
    return when(digits.rlike(_DIGITS), digits.try_cast("bigint"))


def parse_year(text: Column) -> Column:
    """Parse a year from text that is exactly four digits."""
    return when(text.rlike(_YEAR), text.try_cast("int"))


def to_day(text: Column | str) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    trimmed = trim_whitespace(text)
    return when(trimmed.rlike(_ISO_DAY), trimmed.try_cast("date"))


def strip_invalid_utf8(text: Column) -> Column:
    """Remove bytes that are not valid UTF-8."""
    marker = lit(_REPLACEMENT_CHARACTER)
    # make_valid_utf8 marks invalid bytes with U+FFFD, so temporarily swap existing U+FFFD for a Unicode noncharacter.
    placeholder = lit("\ufdd0")
    repaired = make_valid_utf8(replace(text, marker, placeholder))
    return when(is_valid_utf8(text), text).otherwise(
        replace(replace(repaired, marker), placeholder, marker)
    )


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes in a path, preserving plus signs."""
    return when(
        text.contains("%"), url_decode(replace(text, lit("+"), lit("%2B")))
    ).otherwise(text)


def split_tsv_line(line: Column | str) -> Column:
    """Split an unquoted, tab-separated line into fields."""
    return split(line, "\t")


def csv_cells(line: Column | str) -> Column:
    """Split a CSV line into any number of fields. Quoted fields may contain commas and doubled quotes."""
    line = rtrim(line, lit("\r"))

    def unquote(field: Column) -> Column:
        unescaped = replace(
            field.substr(lit(2), length(field) - 2), lit('""'), lit('"')
        )
        return when(field.rlike(rf"\A{_QUOTED}\z"), unescaped).otherwise(field)

    fields = regexp_extract_all(concat(line, lit(",")), lit(f"({_QUOTED}|[^,]*+),"), 1)
    return when(line.contains('"'), transform(fields, unquote)).otherwise(
        split(line, ",")
    )


def csv_cell(value: Column) -> Column:
    """Format a value as a CSV field, quoting it when needed. Null becomes an empty field."""
    text = coalesce(value.cast("string"), lit(""))
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return when(text.rlike(r'[",\r\n]'), quoted).otherwise(text)


def format_csv_numbers(values: Column) -> Column:
    """Format an array of numbers as comma-separated fields. Nulls become empty fields."""
    return array_join(values.cast("array<string>"), ",", "")


def format_padded_id(prefix: str, number: Column | str, digits: int) -> Column:
    """Format an id as ``prefix`` plus the number, zero-padded to at least ``digits`` digits and never truncated."""
    return format_string(f"%s%0{digits}d", lit(prefix), number)
