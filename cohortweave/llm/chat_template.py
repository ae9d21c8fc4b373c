"""Render chat turns as training text with a loss mask, and parse them back, using only built-in Spark functions."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat,
    get,
    isnotnull,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from cohortweave.llm.columns import (
    let,
    named,
    prefix_sums,
    span,
    substrings,
    with_struct_fields,
)


@dataclass(frozen=True)
class ChatTemplate:
    """Chat format: ``begin``, then ``role_mark``, the role, ``text_mark``, the text and ``turn_end`` for each turn.

    These four markers and the ``reserved`` strings are *control strings*. Roles and texts are escaped by doubling
    backslashes and inserting one after the first character of each control string. This prevents a text from
    injecting a turn and is fully reversible.
    """

    begin: str = "<s>"
    role_mark: str = "<|role|>"
    text_mark: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: Sequence[str] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|im_start|>",
        "<|im_end|>",
        "<|endoftext|>",
    )

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        markers = (self.role_mark, self.text_mark, self.turn_end)
        has_overlap = any(
            other.startswith(marker[i:])
            for marker in markers
            for other in markers
            for i in range(1, len(marker))
        )
        if has_overlap or sum(
            marker in other for marker in markers for other in markers
        ) > len(markers):
            raise ValueError(
                "the marks of a turn must not overlap or contain each other"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """The strings that never appear in escaped text."""
        return self.begin, self.role_mark, self.text_mark, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        """Escape all control strings in ``text``. Null becomes an empty string."""
        pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.control_strings
        )
        return regexp_replace(
            replace(coalesce(text, lit("")), lit("\\"), lit("\\\\")), pattern, r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape`."""
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def render(self, turns: Column, trained_roles: Sequence[str]) -> Column:
        """Return a struct of the ``formatted`` text and the ``loss_spans`` covering the texts of ``trained_roles``."""

        def render_turn(turn: Column) -> Column:
            header = concat(
                lit(self.role_mark), self.escape(turn["role"]), lit(self.text_mark)
            )
            is_trained = turn["role"].isin(list(trained_roles))
            return struct(
                header.alias("head"),
                self.escape(turn["text"]).alias("body"),
                is_trained.alias("is_trained"),
            )

        def build_loss_span(turn: Column, cumulative_length: Column) -> Column:
            end = len(self.begin) + cumulative_length - len(self.turn_end)
            return when(turn["is_trained"], span(end - length(turn["body"]), end))

        def assemble(rendered_turns: Column) -> Column:
            texts = transform(
                rendered_turns,
                lambda turn: concat(turn["head"], turn["body"], lit(self.turn_end)),
            )
            spans = zip_with(
                rendered_turns, prefix_sums(transform(texts, length)), build_loss_span
            )
            return struct(
                concat(lit(self.begin), array_join(texts, "")).alias("formatted"),
                F.filter(spans, isnotnull).alias("loss_spans"),
            )

        return let(transform(turns, render_turn), assemble)

    def read_turns(self, formatted: Column) -> Column:
        """Parse formatted text back into its turns."""

        def parse_turn(parts: Column) -> Column:
            role = substr(parts[0], lit(len(self.role_mark) + 1))
            return struct(
                self.unescape(role).alias("role"),
                self.unescape(get(parts, 1)).alias("text"),
            )

        raw_turns = array_remove(
            split(
                substr(formatted, lit(len(self.begin) + 1)), re.escape(self.turn_end)
            ),
            "",
        )
        return transform(
            raw_turns,
            lambda raw_turn: let(
                split(raw_turn, re.escape(self.text_mark), 2), parse_turn
            ),
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Return the unescaped texts covered by the loss mask."""
        return transform(substrings(formatted, loss_spans), self.unescape)


def format_chats(
    chats: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    turns_col: str = "turns",
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Add each conversation's ``formatted`` text and ``loss_spans`` (one per trained turn, in code points).

    Each row is one conversation of any length. Null roles and texts are treated as empty. An empty turns array
    renders as just the template's ``begin``, and a null array yields nulls. Empty input yields empty output, and
    existing columns with the same name as an output column are overwritten.
    """
    return with_struct_fields(chats, template.render(named(turns_col), trained_roles))
