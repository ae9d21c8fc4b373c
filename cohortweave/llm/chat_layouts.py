"""Normalize chat records with different JSON layouts into canonical turns, using only built-in Spark functions.

A record's schema *fingerprint* is a hash of its nested field paths. Each distinct fingerprint is matched once against
the declared layouts, and each record is then converted using the layout matched to its fingerprint.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    flatten,
    length,
    lit,
    map_entries,
    octet_length,
    parse_json,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from cohortweave.functions.arrays import prevent_inlining
from cohortweave.llm.columns import (
    let,
    named,
    unique_column_name,
    text_of,
    with_struct_fields,
)
from cohortweave.llm.staging import SaltedLookup

TURNS_TYPE = "array<struct<role:string,text:string>>"
# Field paths are traversed to this depth, or to that of the deepest path required by a layout if greater.
MIN_DEPTH = 4

# Spark's JSON parser rejects strings over 20 million UTF-16 code units, so strings are chunked well below that limit.
MAX_STRING_CHARS = 2**20

_NODES_TYPE = "array<struct<path:string,value:variant>>"
_STRING_OR_REST = r'(?s)"(?:[^"\\]++|\\.)*+"|[^"]++|"'
# Matches one character of a JSON string: a literal, an escaped surrogate pair, or any other escape sequence.
_CHARACTER = r"(?s:[^\\]|\\u[dD][89abAB]..\\u....|\\u....|\\.)"


def parse_record(record: Column) -> Column:
    """Parse JSON text into a variant, splitting very long strings into arrays of chunks. Invalid JSON returns null.

    For large records Spark cannot distinguish malformed JSON from an exceeded size limit, so both raise an error.
    """

    def chunk_long_string(token: Column) -> Column:
        content = substr(token, lit(2), length(token) - 2)
        chunks = regexp_extract_all(
            content, lit(f"{_CHARACTER}{{1,{MAX_STRING_CHARS}}}+"), 0
        )
        json_array = concat(lit('["'), array_join(chunks, '","'), lit('"]'))
        return when(
            token.startswith('"') & (octet_length(token) > MAX_STRING_CHARS), json_array
        ).otherwise(token)

    chunked = array_join(
        transform(
            regexp_extract_all(record, lit(_STRING_OR_REST), 0), chunk_long_string
        ),
        "",
    )
    is_large = octet_length(record) > 16 * MAX_STRING_CHARS
    return when(is_large, parse_json(chunked)).otherwise(try_parse_json(record))


def _get_field(value: Column, path: str, kind: str = "string") -> Column:
    return try_variant_get(
        value, f"${path}" if path.startswith("[") else f"$.{path}", kind
    )


def _get_text(value: Column, path: str) -> Column:
    """Extract the text at ``path`` from a string, or from an array of strings or objects with a ``text`` field."""

    def to_text(part: Column) -> Column:
        return when(
            schema_of_variant(part) == "STRING", part.try_cast("string")
        ).otherwise(_get_field(part, "text"))

    parts = transform(_get_field(value, path, "array<variant>"), to_text)
    return coalesce(array_join(parts, ""), _get_field(value, path), lit(""))


def _make_turn(role: Column, text: Column) -> Column:
    return struct(
        coalesce(role, lit("")).alias("role"), coalesce(text, lit("")).alias("text")
    )


@dataclass(frozen=True)
class FieldsMapping:
    """Maps the non-empty ``fields``, joined by a blank line, to a single turn with the given ``role``.

    The first field is required unless the turn is ``optional``. An optional turn with no text is omitted.
    """

    role: str
    fields: Sequence[str]
    optional: bool = False

    def required_paths(self) -> list[str]:
        """Return the field paths that this mapping requires."""
        return [] if self.optional else [self.fields[0]]

    def turns(self, record: Column) -> Column:
        """Extract this mapping's turns from a parsed record."""
        texts = array_remove(
            array(*[_get_text(record, path) for path in self.fields]), ""
        )
        turns = array(_make_turn(lit(self.role), array_join(texts, "\n\n")))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessagesMapping:
    """Maps each object in the array at ``path`` to a turn. Roles in ``aliases`` are renamed; others are unchanged."""

    path: str
    role_field: str
    text_field: str
    aliases: Mapping[str, str] = field(default_factory=dict)

    def required_paths(self) -> list[str]:
        """Return the field paths that this mapping requires."""
        return [f"{self.path}[].{self.role_field}", f"{self.path}[].{self.text_field}"]

    def turns(self, record: Column) -> Column:
        """Extract this mapping's turns from a parsed record."""

        def to_turn(message: Column) -> Column:
            role = _get_field(message, self.role_field)
            alias_cases = [
                when(role == alias, canonical)
                for alias, canonical in self.aliases.items()
            ]
            return _make_turn(
                coalesce(*alias_cases, role), _get_text(message, self.text_field)
            )

        return transform(_get_field(record, self.path, "array<variant>"), to_turn)


@dataclass(frozen=True)
class ExchangesMapping:
    """Maps each pair of texts in the optional array at ``path`` to a user turn and an assistant turn."""

    path: str

    def required_paths(self) -> list[str]:
        """Return the field paths that this mapping requires."""
        return []

    def turns(self, record: Column) -> Column:
        """Extract this mapping's turns from a parsed record."""

        def to_turns(pair: Column) -> Column:
            prompt = _get_text(pair, "[0]")
            response = _get_text(pair, "[1]")
            return array(
                _make_turn(lit("user"), prompt), _make_turn(lit("assistant"), response)
            )

        return flatten(
            transform(_get_field(record, self.path, "array<variant>"), to_turns)
        )


@dataclass(frozen=True)
class ChatLayout:
    """A named record layout that concatenates the turns of the mappings in ``parts``, in order."""

    name: str
    parts: Sequence[FieldsMapping | MessagesMapping | ExchangesMapping]

    def required_paths(self) -> list[str]:
        """Return the field paths that a record must have to match. Extra paths are ignored."""
        return [path for part in self.parts for path in part.required_paths()]

    def turns(self, record: Column) -> Column:
        """Extract all turns from a parsed record."""
        return concat(
            *[
                coalesce(part.turns(record), array().cast(TURNS_TYPE))
                for part in self.parts
            ]
        )


_SYSTEM_MAPPING = FieldsMapping("system", ["system", "system_prompt"], optional=True)


def _single_turn_layout(name: str, prompt: Sequence[str], answer: str) -> ChatLayout:
    return ChatLayout(
        name,
        [
            _SYSTEM_MAPPING,
            ExchangesMapping("history"),
            FieldsMapping("user", prompt),
            FieldsMapping("assistant", [answer]),
        ],
    )


# Common layouts in public instruction datasets. Each record uses the first layout that matches.
LAYOUTS = (
    ChatLayout(
        "messages", [_SYSTEM_MAPPING, MessagesMapping("messages", "role", "content")]
    ),
    ChatLayout(
        "speakers",
        [
            _SYSTEM_MAPPING,
            MessagesMapping(
                "conversations", "from", "value", {"human": "user", "gpt": "assistant"}
            ),
        ],
    ),
    _single_turn_layout("instruction_output", ["instruction", "input"], "output"),
    _single_turn_layout("instruction_response", ["instruction", "context"], "response"),
    _single_turn_layout("prompt_completion", ["prompt"], "completion"),
    _single_turn_layout("prompt_response", ["prompt"], "response"),
    _single_turn_layout("question_answer", ["question"], "answer"),
)


def _children(node: Column) -> Column:
    def make_child(suffix: Column, value: Column) -> Column:
        return struct(concat(node["path"], suffix).alias("path"), value.alias("value"))

    entries = map_entries(node["value"].try_cast("map<string,variant>"))
    return coalesce(
        transform(
            entries,
            lambda entry: make_child(concat(lit("."), entry["key"]), entry["value"]),
        ),
        transform(
            node["value"].try_cast("array<variant>"),
            lambda element: make_child(lit("[]"), element),
        ),
        array().cast(_NODES_TYPE),
    )


def field_paths(record: Column, depth: int) -> Column:
    """Return a parsed record's sorted, distinct field paths, such as ``messages[].role``, up to ``depth`` levels."""

    def collect_paths(nodes: Column, levels: int) -> Column:
        children = flatten(transform(nodes, _children))
        if levels == 1:
            return children["path"]
        return let(
            children,
            lambda child_nodes: concat(
                child_nodes["path"], collect_paths(child_nodes, levels - 1)
            ),
        )

    paths = collect_paths(
        array(struct(lit("").alias("path"), record.alias("value"))), depth
    )
    return sort_array(
        transform(array_distinct(paths), lambda path: regexp_replace(path, r"^\.", ""))
    )


def _add_schema_fingerprint(
    records: DataFrame, layouts: Sequence[ChatLayout], json_col: str
) -> DataFrame:
    required_paths = [path for layout in layouts for path in layout.required_paths()]
    depth = max(
        [
            MIN_DEPTH,
            *(1 + path.count(".") + path.count("[]") for path in required_paths),
        ]
    )
    parsed = records.select(
        struct("*").alias("row"),
        F.hash(named(json_col)).alias("record_hash"),
        prevent_inlining(parse_record(named(json_col))).alias("record"),
    )
    with_paths = parsed.withColumn(
        "paths", prevent_inlining(field_paths(col("record"), depth))
    )
    return with_paths.withColumn("fingerprint", xxhash64("paths"))


def build_schema_registry(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    *,
    json_col: str = "record",
) -> DataFrame:
    """Return one row per ``fingerprint`` with its ``paths``, ``n_rows`` and first matching ``layout``, or null.

    Rows with a null layout identify schemas that still need a mapping.
    """
    schemas = _add_schema_fingerprint(records, layouts, json_col).groupBy(
        "fingerprint", "paths"
    )

    def match_layout(layout: ChatLayout) -> Column:
        missing_paths = array_except(
            lit(layout.required_paths()).cast("array<string>"), "paths"
        )
        return when(size(missing_paths) == 0, layout.name)

    return schemas.agg(count("*").alias("n_rows")).withColumn(
        "layout", coalesce(*map(match_layout, layouts))
    )


def normalize_turns(
    records: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    *,
    json_col: str = "record",
    strict: bool = False,
) -> DataFrame:
    """Add each JSON record's ``fingerprint``, ``layout`` and ``turns``, an array of ``role`` and ``text`` structs.

    Null roles and texts become empty strings. Records that are null, are invalid JSON or match no layout are kept
    with a null layout and null turns, or fail the job if ``strict`` is set. Texts may be any length up to Spark's
    128 MiB limit per parsed record; a larger record always fails the job. Duplicate records are preserved, an empty
    input produces an empty result, and input columns that share a name with an output are overwritten.
    """
    if not layouts or len({layout.name for layout in layouts}) < len(layouts):
        raise ValueError("layouts must be at least one, with distinct names")
    schemas = build_schema_registry(records, layouts, json_col=json_col)
    registry = SaltedLookup.store(schemas.drop("paths"), "fingerprint", "schemas")
    matched = registry.attach_to(
        _add_schema_fingerprint(records, layouts, json_col), ["record_hash"]
    )
    turns = coalesce(
        *[
            when(col("layout") == layout.name, layout.turns(col("record")))
            for layout in layouts
        ]
    )
    if strict:
        turns = coalesce(
            turns,
            raise_error(
                concat_ws(" ", lit("no layout fits a record with paths"), "paths")
            ),
        )
    result_col = unique_column_name(records, "_converted")
    converted = matched.select(
        "row.*", struct("fingerprint", "layout", turns.alias("turns")).alias(result_col)
    )
    return with_struct_fields(converted, col(result_col)).drop(result_col)


def aggregate_turns(rows: DataFrame) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into canonical ``turns`` per conversation.

    Rows are sorted by turn (nulls last), then by role and text. Null roles and texts become empty strings, duplicate
    rows are preserved, and rows with a null id form one conversation. Other columns are ignored, and an empty input
    produces an empty result.
    """
    message = struct(
        text_of("role").alias("role"), text_of("text").alias("text")
    ).alias("said")
    sorted_turns = sort_array(
        collect_list(struct(col("turn").isNull(), "turn", message))
    )
    return rows.groupBy("conv_id").agg(sorted_turns["said"].alias("turns"))
