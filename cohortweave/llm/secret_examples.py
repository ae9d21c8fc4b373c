"""Synthetic training data for an unlabeled corpus: fake credentials and hard negatives, embedded in corpus text.

Manually reviewed findings train a better detector, and can replace or supplement these examples.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from cohortweave.llm.columns import text_of
from cohortweave.llm.secret_formats import (
    FORMATS,
    SECRET_FORMATS,
    SyntheticExampleGenerator,
)
from cohortweave.llm.secret_network import CHARS_AFTER, CHARS_BEFORE
from cohortweave.llm.secret_patterns import find_candidates
from cohortweave.operators.sampling import sample_without_replacement
from cohortweave.sources.tables import create_local_df

FINDINGS_SCHEMA = "before string, candidate string, after string, is_secret boolean"
EXAMPLES_SCHEMA = "format string, text string, start int, end int, is_secret boolean"

_FALLBACK_PROSE = "Please read the general notes about service settings, then open your account and update every record."


class SyntheticExample(NamedTuple):
    """A row of ``EXAMPLES_SCHEMA``: a text with a value of the given format at ``text[start:end]``."""

    format: str
    text: str
    start: int
    end: int
    is_secret: bool


def generate_examples(
    docs: DataFrame,
    n_examples: int = 15_000,
    *,
    formats: Sequence[str] = FORMATS,
    n_snippets: int = 2000,
    snippet_chars: int = 160,
    text_col: str = "text",
    seed: int = 0,
) -> list[SyntheticExample]:
    """Generate ``n_examples`` values, cycling through ``formats``, and embed each between snippets of ``docs``.

    A snippet of ``snippet_chars`` characters is taken from each of ``n_snippets`` texts sampled by hash, or from every
    text if there are fewer. The snippets only provide context and vocabulary for the examples.
    """
    texts = docs.select(make_valid_utf8(text_of(text_col)).alias("text"))
    texts = texts.withColumn("text_hash", xxhash64("text"))
    start = (
        pmod("text_hash", greatest(length("text") - snippet_chars, lit(1))).cast("int")
        + 1
    )
    snippets_df = texts.select(
        "text_hash", substring("text", start, snippet_chars).alias("snippet")
    )
    sampled_rows = sample_without_replacement(
        snippets_df, docs.count(), n_snippets, "text_hash", "snippets", seed
    ).collect()
    snippets = sorted({_FALLBACK_PROSE, *(row.snippet for row in sampled_rows)})
    rng = random.Random(seed)
    generator = SyntheticExampleGenerator(
        rng, sorted(set(re.findall("[a-z]{3,14}", " ".join(snippets).lower())))
    )

    def build_example(format_name: str) -> SyntheticExample:
        prefix, value, suffix = getattr(generator, format_name)()
        before = (
            rng.choice([rng.choice(snippets) + rng.choice("    \n(")] * 9 + [""])
            + prefix
        )
        after = suffix + rng.choice(
            [rng.choice([" ", " ", ". ", ", ", "\n"]) + rng.choice(snippets)] * 9 + [""]
        )
        return SyntheticExample(
            format_name,
            before + value + after,
            len(before),
            len(before) + len(value),
            format_name in SECRET_FORMATS,
        )

    return [build_example(formats[i % len(formats)]) for i in range(n_examples)]


def _label_candidates(
    examples: Sequence[SyntheticExample],
) -> Iterator[tuple[str, str | None, str, bool]]:
    texts = [example.text for example in examples]
    unmatched = dict.fromkeys(examples)
    for candidate in find_candidates(pa.array(texts, pa.string()), texts):
        example, text = examples[candidate.row], texts[candidate.row]
        if candidate.start < example.end and example.start < candidate.end:
            unmatched.pop(example, None)
            before = text[: candidate.start][-CHARS_BEFORE:]
            after = text[candidate.end :][:CHARS_AFTER]
            yield before, text[
                candidate.start : candidate.end
            ], after, example.is_secret
    yield from (
        (missed.text[: missed.end], None, "", True)
        for missed in unmatched
        if missed.is_secret
    )


def generate_labeled_findings(
    docs: DataFrame, n_examples: int = 15_000, **options
) -> DataFrame:
    """Return the labeled candidates found in the output of :func:`generate_examples`, which receives ``options``.

    A secret that no pattern matches gets a row with a null candidate, so that it counts as a false negative.
    """
    findings = dict.fromkeys(
        _label_candidates(generate_examples(docs, n_examples, **options))
    )
    return create_local_df(docs.sparkSession, findings, FINDINGS_SCHEMA)
