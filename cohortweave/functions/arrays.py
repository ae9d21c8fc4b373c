"""Array literals, and lookups in arrays of header names and field values."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    array_repeat,
    coalesce,
    col,
    explode,
    from_json,
    lit,
    lower,
    map_from_arrays,
    size,
    transform,
    try_element_at,
    when,
)


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array literal that stays a single plan node regardless of its length. ``None`` becomes null."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def map_lookup(mapping: Mapping[int, int], key_col: str) -> Column:
    """Look up the column ``key_col`` in a small integer mapping, returning null for missing keys."""
    lookup_map = map_from_arrays(
        constant_array(mapping, "bigint"), constant_array(mapping.values(), "bigint")
    )
    return try_element_at(lookup_map, col(key_col).cast("bigint"))


def prevent_inlining(value: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark cannot inline it into downstream expressions."""
    return explode(array(value))


def quoted_name(name: str) -> str:
    """Quote and escape a column name that may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def _index_of(values: Column, target: object) -> Column:
    position = array_position(values, target)
    return when(position > 0, (position - 1).cast("int"))


def index_of_first(names: Column, candidates: Sequence[str]) -> Column:
    """Return the 0-based index in ``names`` of the first of ``candidates`` that is present, or null if none is."""
    return coalesce(*[_index_of(names, candidate) for candidate in candidates])


def index_containing(names: Column, substrings: Sequence[str]) -> Column:
    """Return the 0-based index of the first name containing any lowercase substring (ignoring case), or null."""
    matches = transform(
        names,
        lambda name: reduce(
            or_, [lower(name).contains(substring) for substring in substrings]
        ),
    )
    return _index_of(matches, True)


def count_nulls(values: Column | str) -> Column:
    """Count the null elements in an array."""
    return size(F.filter(values, lambda value: value.isNull()))


def array_sum(values: Column) -> Column:
    """Sum an array of doubles, returning 0 if it is empty and null if it contains a null."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def null_double_array(length: Column | int) -> Column:
    """Build an array of ``length`` null doubles."""
    return array_repeat(lit(None).cast("double"), lit(length).cast("int"))
