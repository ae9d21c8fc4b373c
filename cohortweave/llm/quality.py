"""Clean documents line by line, and filter out those that are too short, too repetitive or lose too much text."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    btrim,
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    split,
    struct,
    transform,
    when,
)

from cohortweave.llm.batches import map_texts
from cohortweave.llm.columns import let, unique_column_name, text_of, with_struct_fields

# Site navigation lines, and phrases that identify a short line as boilerplate.
NAVIGATION_LINES = (
    "back to top",
    "click here",
    "continue reading",
    "home",
    "learn more",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
BOILERPLATE_PHRASES = (
    "©",
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "our newsletter",
    "lorem ipsum",
)
MAX_BOILERPLATE_BYTES = 240
MAX_BYTES_PER_PHRASE = 60
MAX_CHARS_PER_MENU_ENTRY = 30
REPEAT_WINDOW_WORDS = 8

QUALITY_METRICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)

# Matches copyright notices, placeholder text, and wording that refers to the site or addresses the visitor.
_BOILERPLATE_HINT_PATTERN = r"©|reserv|réserv|vorbehalten|lorem|\b(?:we|our|you|your|please|this (?:web)?site)\b"
_WHITE_SPACE = " \t\n\x0b\x0c\r"
_SYMBOLS = b"#*$%&|<>"
_NOT_WORD_CHARACTER_STARTS = _WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))


def fails_punctuation(line: Column) -> Column:
    """Flag lines that have no sentence-ending punctuation, or too many symbol runs such as ``!!`` and ``###``."""
    has_sentence_end = line.rlike(
        r"""[.!?…][\p{Pe}\p{Pf}"'“]*(?:\s|$)|[。！？।؟]|:\s*$"""
    )
    n_symbol_runs = regexp_count(line, lit(r"[!?#*$%&]{2,}"))
    return ~has_sentence_end | (n_symbol_runs * 25 > length(line))


def fails_navigation(line: Column) -> Column:
    """Flag navigation lines: menus of short entries between separators, or links such as "Read more"."""
    n_separators = regexp_count(line, lit(r"[|>»›·•](?<=\s.)(?!\S)"))
    is_menu = let(
        n_separators,
        lambda n: (n > 1) & (length(line) <= (n + 1) * MAX_CHARS_PER_MENU_ENTRY),
    )
    is_short = octet_length(line) <= MAX_CHARS_PER_MENU_ENTRY
    return is_menu | (
        is_short
        & lower(btrim(line, lit(f"{_WHITE_SPACE}.!…>»›"))).isin(*NAVIGATION_LINES)
    )


def fails_boilerplate(line: Column) -> Column:
    """Flag short lines that contain any of ``BOILERPLATE_PHRASES``, ignoring case.

    The line must also contain little other text or match ``_BOILERPLATE_HINT_PATTERN``. This avoids flagging ordinary
    sentences that only mention something like a privacy policy.
    """
    n_bytes = octet_length(line)

    def is_boilerplate(lowered: Column) -> Column:
        n_phrases = sum(
            lowered.contains(phrase).cast("int") for phrase in BOILERPLATE_PHRASES
        )
        return let(
            n_phrases,
            lambda n: (n > 0)
            & (
                (n_bytes <= n * MAX_BYTES_PER_PHRASE)
                | lowered.rlike(_BOILERPLATE_HINT_PATTERN)
            ),
        )

    return (n_bytes <= MAX_BOILERPLATE_BYTES) & let(lower(line), is_boilerplate)


LINE_RULES = {
    "navigation": fails_navigation,
    "boilerplate": fails_boilerplate,
    "punctuation": fails_punctuation,
}


def _count_repeated_words(words: list[bytes]) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by exact comparison."""
    ngrams = zip(
        *(islice(words, offset, None) for offset in range(REPEAT_WINDOW_WORDS))
    )
    hashes = np.fromiter(map(hash, ngrams), np.int64)
    sorted_hashes = np.sort(hashes)
    duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    if not len(duplicate_hashes):
        return 0
    candidates = np.flatnonzero(
        duplicate_hashes.take(np.searchsorted(duplicate_hashes, hashes), mode="clip")
        == hashes
    ).tolist()
    counts = Counter(
        tuple(words[start : start + REPEAT_WINDOW_WORDS]) for start in candidates
    )
    starts = [
        start
        for start in candidates
        if counts[tuple(words[start : start + REPEAT_WINDOW_WORDS])] > 1
    ]
    return int(np.minimum(np.diff([*starts, len(words)]), REPEAT_WINDOW_WORDS).sum())


def _compute_metrics(texts: pa.Array) -> pa.Array:
    def compute_text_metrics(text: bytes) -> tuple[int, ...]:
        words = text.split()
        lines = list(filter(bytes.strip, text.split(b"\n")))
        word_chars = len(text.translate(None, _NOT_WORD_CHARACTER_STARTS))
        n_symbols = len(text) - len(text.translate(None, _SYMBOLS))
        return (
            len(words),
            word_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            _count_repeated_words(words),
        )

    return pa.array(
        list(map(compute_text_metrics, texts.to_pylist())),
        pa.struct(dict.fromkeys(QUALITY_METRICS, pa.int64())),
    )


@dataclass(frozen=True)
class QualityRules:
    """Removes lines that fail any of ``line_rules``, then applies document-level quality filters.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than ``max_repeat_percent`` of
    its words are covered by 8-grams that occur more than once in it. It is also rejected if the removed lines make up
    more than ``max_lost_percent`` of its characters. A percentage exactly at its threshold passes.

    Words are split on ASCII whitespace and lines on line feeds; blank lines are always kept. A null text has no words
    and is rejected. Each row is evaluated independently and in full, without a shuffle. Empty input gives empty output.
    Input columns with the same name as an output column are overwritten.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    max_lost_percent: int = 40
    line_rules: Mapping[str, Callable[[Column], Column]] = field(
        default_factory=LINE_RULES.copy
    )

    def clean_lines(self, text: Column) -> Column:
        """Return a struct of ``clean_text`` and ``removed_lines``, each with a 1-based ``line_no``, ``rule`` and ``n_chars``."""

        def evaluate_line(line: Column, i: Column) -> Column:
            failed_rules = [
                when(predicate(line), name)
                for name, predicate in self.line_rules.items()
            ]
            rule = when(
                line.rlike(r"\S"), coalesce(*failed_rules, lit(None).cast("string"))
            )
            return struct(
                (i + 1).alias("line_no"), rule.alias("rule"), line.alias("line")
            )

        def build_result(lines: Column) -> Column:
            kept_lines = F.filter(lines, lambda line: line["rule"].isNull())["line"]
            removed_lines = transform(
                F.filter(lines, lambda line: line["rule"].isNotNull()),
                lambda line: line.withField("n_chars", length(line["line"])).dropFields(
                    "line"
                ),
            )
            return struct(
                array_join(kept_lines, "\n").alias("clean_text"),
                removed_lines.alias("removed_lines"),
            )

        return let(transform(split(text, "\n"), evaluate_line), build_result)

    def judge(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Add the ``QUALITY_METRICS`` of the original text, plus ``clean_text``, ``removed_lines``, ``lost_chars``,
        ``base_failed`` and ``kept``.

        ``word_chars`` counts the code points in words, ``n_symbols`` counts the characters in ``#*$%&|<>``, and
        ``n_dup_lines`` counts the non-blank lines that duplicate an earlier line.
        """
        text = text_of(text_col)
        original_col = unique_column_name(docs, "_text")
        metrics = map_texts(
            _compute_metrics,
            ", ".join(f"{name} long" for name in QUALITY_METRICS),
            text.cast("binary"),
        )
        cleaned_df = with_struct_fields(
            with_struct_fields(docs.withColumn(original_col, text), metrics),
            self.clean_lines(col(original_col)),
        )
        lost_chars = aggregate(
            col("removed_lines.n_chars"), lit(0).cast("long"), lambda acc, x: acc + x
        )
        n_words = col("n_words")
        base_failed = (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        is_kept = ~base_failed & (
            100 * lost_chars
            <= self.max_lost_percent * length(original_col).cast("long")
        )
        return cleaned_df.withColumns(
            {"lost_chars": lost_chars, "base_failed": base_failed, "kept": is_kept}
        ).drop(original_col)

    def apply(self, docs: DataFrame, *, text_col: str = "text") -> DataFrame:
        """Return the documents that pass the filters, with their text cleaned and all other columns unchanged."""
        evaluated_df = self.judge(
            docs.select(text_of(text_col).alias("text"), struct("*").alias("row"))
        )
        cleaned_col = unique_column_name(docs, "_cleaned")
        filtered_df = evaluated_df.where("kept").select(
            "row.*", col("clean_text").alias(cleaned_col)
        )
        return filtered_df.withColumn(text_col, col(cleaned_col)).drop(cleaned_col)
