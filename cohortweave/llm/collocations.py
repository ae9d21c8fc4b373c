"""Rank collocations per language by lift: how much more often a phrase occurs than expected from its parts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    max_by,
    min_by,
    posexplode,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    xxhash64,
)

from cohortweave.llm.columns import named, text_of
from cohortweave.llm.frequent_phrases import PhraseMiner, count_words
from cohortweave.llm.staging import (
    SaltedLookup,
    salted_join,
    materialize,
    materialize_with_metrics,
)
from cohortweave.operators.ordering import number_rows

UNKNOWN_LANGUAGE = "und"
SCORE_SCALE = 1000


def lift(n_phrase: Column, n_left: Column, n_right: Column, n_words: Column) -> Column:
    """Compute ``floor(1000 * n_phrase * n_words / (n_left * n_right))`` using decimals wide enough for 10^17 words."""
    n_phrase, n_left, n_right, n_words = (
        count.cast("decimal(19, 0)") for count in (n_phrase, n_left, n_right, n_words)
    )
    return call_function("div", n_phrase * n_words * SCORE_SCALE, n_left * n_right)


def _slice_phrase(start: Column | int, n_words: Column) -> Column:
    return array_join(F.slice("words", start, n_words), " ")


def _drop_subsumed_phrases(phrases: DataFrame, absorb_percent: int) -> DataFrame:
    """Drop phrases that mostly occur inside a longer phrase.

    Counts never increase as a phrase grows, so it is enough to check phrases that are one word longer.
    """
    subphrase_length = size("words") - 1
    subphrase = explode(
        array(_slice_phrase(1, subphrase_length), _slice_phrase(2, subphrase_length))
    ).alias("phrase")
    extensions = (
        phrases.where(subphrase_length > 1)
        .select("lang", subphrase, "n")
        .groupBy("lang", "phrase")
    )
    joined = phrases.join(
        extensions.agg(F.max("n").alias("n_longer")), ["lang", "phrase"], "left"
    )
    return joined.where(
        coalesce(100 * col("n_longer") < absorb_percent * col("n"), lit(True))
    )


def _min_score_splits(
    phrases: DataFrame, counts: DataFrame, totals: SaltedLookup
) -> DataFrame:
    """Return the lowest-scoring split of each phrase, with its score and the counts of its two parts."""
    split_pos, n_words = col("cut"), size("words")
    splits = phrases.withColumn("cut", explode(sequence(lit(1), n_words - 1)))
    sides = posexplode(
        array(
            _slice_phrase(1, split_pos),
            _slice_phrase(split_pos + 1, n_words - split_pos),
        )
    ).alias("side", "text")
    parts = splits.select("lang", "phrase", "n", "cut", sides).withColumn(
        "part", struct("lang", "text")
    )
    part_counts = counts.select(
        struct("lang", col("phrase").alias("text")).alias("part"),
        col("n").alias("n_part"),
    )
    split_counts = (
        salted_join(parts, part_counts, "part", ["phrase"])
        .groupBy("lang", "phrase", "n", "cut")
        .agg(
            min_by("n_part", "side").alias("n_left"),
            max_by("n_part", "side").alias("n_right"),
        )
    )
    score = lift(*map(col, ("n", "n_left", "n_right", "n_words"))).alias("score")
    by_phrase = totals.attach_to(split_counts, ["phrase"], "inner").groupBy(
        "lang", "phrase", "n", "n_words"
    )
    min_splits = by_phrase.agg(
        F.min(struct(score, "cut", "n_left", "n_right")).alias("weakest")
    )
    return min_splits.select(
        "lang", "phrase", col("n").alias("n_phrase"), "n_words", "weakest.*"
    )


def score_collocations(
    docs: DataFrame,
    miner: PhraseMiner = PhraseMiner(),
    absorb_percent: int = 100,
    *,
    id_col: str = "doc_id",
    lang_col: str = "lang",
    text_col: str = "text",
) -> DataFrame:
    """Return one row per ``lang`` and frequent ``phrase``, with its count ``n_phrase`` and its ``score``.

    ASCII letters are lowercased. Texts are split into segments on ``.,;:!?`` and line breaks, and segments into words
    on spaces and tabs. Phrases never cross segments, and overlapping occurrences are all counted. Splitting a phrase
    after ``cut`` words gives two parts that occur ``n_left`` and ``n_right`` times among the language's ``n_words``.
    The score is the minimum :func:`lift` over all splits, with ties going to the earliest split. A phrase is dropped
    if a longer frequent phrase containing it occurs at least ``absorb_percent`` percent as often.

    Null text is treated as empty and a null language as ``und``. Rows are not deduplicated and texts are not
    truncated. IDs are only used for sharding and may be null; other columns are ignored. Empty input yields empty
    output.
    """
    texts = docs.select(
        coalesce(named(lang_col).cast("string"), lit(UNKNOWN_LANGUAGE))
        .cast("binary")
        .alias("lang"),
        shiftrightunsigned(xxhash64(named(id_col), text_of(text_col)), 2).alias("lot"),
        text_of(text_col).cast("binary").alias("text"),
    )
    string_casts = {name: col(name).cast("string") for name in ("lang", "phrase")}
    word_counts, n_words = materialize_with_metrics(
        count_words(texts).withColumns(string_casts), "word-counts", F.sum("n")
    )
    phrases = miner.frequent_phrases(texts, n_words or 0).withColumns(string_casts)

    max_phrases = ceil(F.sum("n") / miner.min_count).alias("n_rows")
    totals = SaltedLookup.store(
        word_counts.groupBy("lang").agg(F.sum("n").alias("n_words"), max_phrases),
        "lang",
        "totals",
    )
    counts = phrases.unionByName(word_counts.where(col("n") >= miner.min_count))
    candidates = _drop_subsumed_phrases(
        phrases.withColumn("words", split("phrase", " ")), absorb_percent
    )
    return _min_score_splits(candidates, counts, totals)


def top_k_collocations(scored: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` phrases per language, with a 1-based ``rank``.

    Phrases are ordered by score descending, then count descending, then phrase bytes. Row numbers come from one
    distributed sort, so no single task has to rank a whole language.
    """
    descending_keys = {"minus_score": -col("score"), "minus_count": -col("n_phrase")}
    numbered = number_rows(
        materialize(scored.withColumns(descending_keys), "scores"),
        ["lang", *descending_keys, "phrase"],
        "rank",
    ).rows
    rank_offsets = numbered.groupBy("lang").agg(
        F.min("rank").alias("first"), F.count("*").alias("n_rows")
    )
    ranked = SaltedLookup.store(rank_offsets, "lang", "first-ranks").attach_to(
        numbered, ["phrase"], "inner"
    )
    ranked = ranked.withColumn("rank", col("rank") - col("first") + 1)
    return ranked.where(col("rank") <= k).drop("first", *descending_keys)
