"""Tests for line-level and document-level quality filters. The low-quality samples are synthetic."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col

from cohortweave.llm import queries
from cohortweave.llm.quality import QUALITY_METRICS, QualityRules
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    load_test_rows,
    with_conflicting_columns,
)
from tests.support import data_dir

LINE_CASES = {
    "A plain sentence.": None,
    "Is it? “Yes, it is.” ": None,
    "It costs $5 & is 30% off!": None,
    "One sentence ends. The next was cut off in the": None,
    "The steps are these:": None,
    "这是一句话。": None,
    "Where x > 1 and y > 2, the two curves never meet anywhere on the whole of the plane that we drew.": None,
    " \t": None,
    "The regulator fined the company on Monday because its privacy policy had misled customers.": None,
    "By going on to browse any of these pages, you agree to the terms of use that apply in the region.": "boilerplate",
    "Home | News | Sport | Contact.": "navigation",
    "Shop › Garden › Tools": "navigation",
    "Read more...": "navigation",
    "We use cookies to improve your visit.": "boilerplate",
    "Copyright 2020. ALL RIGHTS RESERVED.": "boilerplate",
    "cheap pills best price": "punctuation",
    "BUY!! NOW!! CHEAP!!": "punctuation",
    "win$$$ big### today.***": "punctuation",
}


def brute_force_metrics(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    first_index_by_line = {line: i for i, line in reversed(list(enumerate(lines)))}
    n_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_dup_lines = sum(
        first_index_by_line[line] < i and bool(re.search(r"[^\x20\x09-\x0D]", line))
        for i, line in enumerate(lines)
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeated_words,
        base_failed,
    )


def get_quality_metrics(row) -> tuple:
    return tuple(row[name] for name in (*QUALITY_METRICS, "base_failed"))


def test_removes_lines_and_reports_matching_rule(spark):
    row = (
        QualityRules()
        .judge(make_documents_df(spark, [(1, "\n".join(LINE_CASES))]))
        .first()
    )
    assert row.clean_text == "\n".join(
        line for line, rule in LINE_CASES.items() if not rule
    )
    expected = [
        (line_number, rule, len(line))
        for line_number, (line, rule) in enumerate(LINE_CASES.items(), start=1)
        if rule
    ]
    assert list(map(tuple, row.removed_lines)) == expected and row.lost_chars == sum(
        n_chars for *_, n_chars in expected
    )


def test_handles_threshold_boundaries_and_edge_case_rows(spark):
    repeated_phrase = generate_text(1, 12)
    body = generate_text(2, 120)[:598].replace("\n", " ") + "."
    expected_kept = {
        generate_text(3, 19): False,
        generate_text(3, 20): True,
        f"{repeated_phrase} {generate_text(4, 56)} {repeated_phrase}": True,
        f"{repeated_phrase} {generate_text(4, 55)} {repeated_phrase}": False,
        f"{body}\n{'x' * 400}": True,
        f"{body}\n{'x' * 401}": False,
        "a " * 30: False,
        "é\xa0😀\x0b<b>\x1c#\r\n\n\nsame.\nsame.\nsame. \n": False,
        generate_text(5, 200_000): True,
        "": False,
        None: False,
    }
    input_df = with_conflicting_columns(
        make_documents_df(
            spark, [(None, text) for text in [*expected_kept, generate_text(3, 20)]]
        ),
        "kept",
        "_text",
    )
    actual = QualityRules().judge(input_df).collect()
    assert len(actual) == len(expected_kept) + 1
    assert all(
        get_quality_metrics(row) == brute_force_metrics(row.text)
        and row.kept == expected_kept[row.text]
        for row in actual
    )
    assert_conflicting_columns_preserved(actual)
    filtered_df = QualityRules().apply(input_df)
    texts = [row.text for row in filtered_df.where(col("kept") == "mine").collect()]
    assert filtered_df.columns == input_df.columns and len(texts) == 5 and body in texts


def test_query_filter_decisions_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    rule_by_line = LINE_CASES | {generate_text(seed, 10): None for seed in range(30)}
    texts = [
        "\n".join(rng.sample(sorted(rule_by_line), rng.randint(1, 8)))
        for _ in range(300)
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    actual = queries.quality_verdicts(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(actual, texts, strict=True):
        n_removed_chars = sum(
            len(line) for line in text.split("\n") if rule_by_line[line]
        )
        assert (row.lost_chars, row.kept) == (
            n_removed_chars,
            not brute_force_metrics(text)[-1]
            and 100 * n_removed_chars <= 40 * len(text),
        )
    assert len({(row.base_failed, row.kept) for row in actual}) == 3


def test_handles_custom_rules_and_empty_input(spark):
    rules = QualityRules(
        min_words=1, line_rules={"quoted": lambda line: line.startswith(">")}
    )
    assert (
        rules.apply(make_documents_df(spark, [(1, "> old\nthe new words")]))
        .first()
        .text
        == "the new words"
    )
    assert rules.apply(make_documents_df(spark, [])).isEmpty()


def test_query_matches_brute_force_and_quality_labels(spark):
    actual = {
        row.doc_id: row
        for row in queries.quality_verdicts(spark, data_dir("sf0.01")).collect()
    }
    expected = {
        doc["doc_id"]: brute_force_metrics(doc["text"])
        for doc in load_test_rows("documents", "sf0.01")
    }
    assert {
        doc_id: get_quality_metrics(row) for doc_id, row in actual.items()
    } == expected
    labeled_rows = [
        (label["quality"], actual[label["doc_id"]])
        for label in load_test_rows("labels", "sf0.01")
    ]
    high_quality_kept = [
        row.kept for quality, row in labeled_rows if quality and not row.base_failed
    ]
    low_quality_kept = [row.kept for quality, row in labeled_rows if not quality]
    assert sum(high_quality_kept) >= 0.98 * len(high_quality_kept) and sum(
        low_quality_kept
    ) <= 0.05 * len(low_quality_kept)
