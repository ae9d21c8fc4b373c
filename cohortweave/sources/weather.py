"""Parse saved weather API responses: one JSON document per file, with a year-to-value map per parameter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    concat,
    from_json,
    get,
    inline,
    lit,
    map_entries,
    map_keys,
    schema_of_variant,
    struct,
    transform,
    try_element_at,
    when,
)

from cohortweave.functions.numeric import finite
from cohortweave.functions.text import parse_year
from cohortweave.sources.climate import GAP_VALUE
from cohortweave.sources.lines import FileSet

# Values are declared as variants so that a single value of the wrong type does not invalidate the whole map.
RESPONSE_SCHEMA = """struct<
    geometry: struct<coordinates: array<variant>>,
    properties: struct<parameter: struct<T2M: map<string, variant>, RH2M: map<string, variant>>>
>"""
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _number(value: Column) -> Column:
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return when(is_number, finite(value.try_cast("double")))


def _parse_measurement(value: Column) -> Column:
    number = _number(value)
    return when(number != GAP_VALUE, number)


def _get_last_value(entries: Column, key: Column) -> Column:
    return try_element_at(
        F.filter(entries, lambda entry: entry["key"] == key), lit(-1)
    )["value"]


def read_weather_responses(files: FileSet) -> DataFrame:
    """Return one row per file with ``city``, ``latitude``, ``longitude``, ``years``, and a ``problem`` if invalid.

    The ``years`` array follows the keys of the temperature map. For duplicate keys, the last value is used.
    """
    documents = files.name_files(
        files.scan(wholetext="true").select("_metadata.file_path", "value")
    )
    # Spark's parser tolerates errors inside a declared field and ignores text after the first value. To validate the
    # response, wrap it in an envelope: the parser only reaches the trailing flag if it skips one well-formed value.
    envelope = concat(lit('{"reply":'), "value", lit(',"is_complete":true}'))
    responses = documents.select(
        "file_name",
        "subject",
        from_json(envelope, "is_complete boolean", _STRICT_JSON_OPTIONS)[
            "is_complete"
        ].alias("is_complete"),
        from_json("value", RESPONSE_SCHEMA, _STRICT_JSON_OPTIONS).alias("reply"),
    )

    temperature = col("reply.properties.parameter.T2M")
    humidity = col("reply.properties.parameter.RH2M")
    year_keys = F.filter(
        array_distinct(map_keys(temperature)), lambda key: parse_year(key).isNotNull()
    )
    years = transform(
        year_keys,
        lambda key: struct(
            parse_year(key).alias("obs_year"),
            _parse_measurement(_get_last_value(map_entries(temperature), key)).alias(
                "temperature"
            ),
            _parse_measurement(_get_last_value(map_entries(humidity), key)).alias(
                "humidity"
            ),
        ),
    )
    error_reason = when(col("is_complete").isNull(), "malformed JSON").when(
        temperature.isNull(), "no temperatures"
    )
    return responses.select(
        "file_name",
        col("subject").alias("city"),
        _number(get("reply.geometry.coordinates", 1)).alias("latitude"),
        _number(get("reply.geometry.coordinates", 0)).alias("longitude"),
        when(error_reason.isNull(), years).alias("years"),
        error_reason.alias("problem"),
    )


def explode_yearly_weather(responses: DataFrame) -> DataFrame:
    """Explode the output of :func:`read_weather_responses` into one row per file and year."""
    yearly_df = responses.select(
        "file_name", "city", "latitude", "longitude", inline("years")
    )
    return yearly_df.select(
        "file_name",
        "obs_year",
        "city",
        "temperature",
        "humidity",
        "latitude",
        "longitude",
    )
