"""Count all frequent phrases in a corpus exactly with the Partition algorithm (Savasere, Omiecinski and Navathe 1995).

A phrase that occurs ``min_count`` times must occur at least ``min_count / n`` times in one of ``n`` shards. So:

1. Partition the documents into shards and mine each shard exhaustively at that lower support threshold.
2. Take the union of the locally frequent phrases as candidates. It includes every globally frequent phrase.
3. Count every candidate in every shard and sum the counts.

If each shard had to fit in one task, there would soon be so many that the local support dropped to one. The shard
count is therefore kept small, and each shard is processed in *slices*: hash buckets on a phrase's first two words. The
number of slices scales with the corpus. A slice skewed by a very common bigram is split into more shards, with its
support threshold lowered proportionally.

The shuffled records are *windows* (the longest phrase starting at each word), pre-aggregated and packed per batch of
texts. Hashes are only used for partitioning; phrases are always compared by their bytes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count_if, explode, get, lit, sequence

from cohortweave.functions.arrays import constant_array
from cohortweave.functions.matrices import to_list_array
from cohortweave.functions.segments import (
    key_change_mask,
    lengths_to_offsets,
    slice_by_span,
)
from cohortweave.llm.batches import SLICE_BYTES, byte_view, mix64
from cohortweave.llm.staging import (
    get_shuffle_partitions,
    materialize,
    materialize_with_metrics,
)
from cohortweave.llm.word_arrays import (
    TokenizedWords,
    is_any_of,
    join_parts,
    extract_phrases,
)

# Phrases never cross a delimiter; spaces and tabs separate the words within a phrase.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"
WORD_SEPARATORS = b" \t"

MAX_SLICES = 2**20
# Every candidate is replicated to every shard of its slice. Above this many shards it is cheaper to mine at a support
# of one, which makes the local counts complete so that they only need to be summed.
MAX_RECOUNTED_SHARDS = 16

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_WINDOWS_PER_BATCH = 2**18
# Long documents are distributed across shards in chunks of this many words.
_WORDS_PER_CHUNK = 4096
_SHARD_KEYS = ("lang", "slice_no", "n_shards", "shard_no")
_COUNTS_SCHEMA = "lang binary, slice_no long, n_shards long, phrase binary, n long"


@dataclass(frozen=True)
class _TokenizedBatch:
    """Tokenized texts of a single language.

    For each word, ``left`` is the number of words remaining in its delimited segment, including itself, and ``lots``
    holds its sharding key.
    """

    lang: bytes
    words: pa.Array
    left: np.ndarray
    lots: np.ndarray

    @classmethod
    def of(cls, texts: pa.RecordBatch) -> _TokenizedBatch:
        data, offsets = byte_view(texts["text"])
        words = TokenizedWords.of(
            _LOWER_CASE[data], offsets, PHRASE_DELIMITERS + WORD_SEPARATORS
        )
        positions = np.arange(len(words))
        is_segment_start = key_change_mask(
            words.rows,
            np.searchsorted(
                np.flatnonzero(is_any_of(data, PHRASE_DELIMITERS)), words.starts
            ),
        )
        segment_ends = np.append(np.flatnonzero(is_segment_start), len(words))[
            np.cumsum(is_segment_start)
        ]
        positions_in_text = (
            positions - np.searchsorted(words.starts, offsets)[words.rows]
        )
        sharding_keys = (
            texts["lot"].to_numpy()[words.rows] + positions_in_text // _WORDS_PER_CHUNK
        )
        return cls(
            texts["lang"][0].as_py(),
            words.values,
            segment_ends - positions,
            sharding_keys,
        )

    def windows(self, n_slices: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and slice number of each window."""
        encoded = self.words.dictionary_encode()
        starts = np.flatnonzero(self.left > 1)
        hashes = np.fromiter(
            map(
                xxhash.xxh3_64_intdigest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            ),
            np.uint64,
        )
        hashes = hashes[encoded.indices.to_numpy()]
        return starts, (
            mix64(hashes[starts] * np.uint64(3) + hashes[starts + 1]) % n_slices
        ).astype(np.int64)

    def labelled(self, **columns) -> pa.RecordBatch:
        """Build a record batch from ``columns``, with a ``lang`` column prepended."""
        batch = pa.record_batch(columns)
        return batch.add_column(
            0, "lang", pa.repeat(pa.scalar(self.lang, pa.binary()), len(batch))
        )


def _batch_by_language(batches: Iterable[pa.RecordBatch]) -> Iterator[_TokenizedBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch.filter(pc.equal(batch["lang"], lang))
            for row_slice in slice_by_span(
                byte_view(texts["text"])[1][:-1], 2 * SLICE_BYTES
            ):
                yield _TokenizedBatch.of(texts[row_slice])


def count_words(texts: DataFrame) -> DataFrame:
    """Return the count ``n`` of each word (``phrase``) per ``lang``, given rows of ``lang``, ``lot`` and ``text``."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_language(batches):
            words, counts = pc.value_counts(batch.words).flatten()
            yield batch.labelled(phrase=words, n=counts)

    partial_counts = texts.mapInArrow(
        count_partition, "lang binary, phrase binary, n long"
    )
    return partial_counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _pack_windows(
    batch: _TokenizedBatch,
    starts: np.ndarray,
    slices: np.ndarray,
    n_shards: np.ndarray,
    max_words: int,
) -> pa.RecordBatch:
    """Return one row per slice and shard: its distinct ``windows``, newline-delimited, and counts (``weights``)."""
    shards = batch.lots[starts] % n_shards[slices]
    windows = extract_phrases(
        batch.words, starts, np.minimum(batch.left[starts], max_words)
    ).dictionary_encode()
    max_shards = int(shards.max()) + 1
    n_distinct = len(windows.dictionary)
    keys = (slices * max_shards + shards) * n_distinct + windows.indices.to_numpy()
    keys, weights = np.unique(keys, return_counts=True)
    group_ids, sizes = np.unique(keys // n_distinct, return_counts=True)
    return batch.labelled(
        slice_no=group_ids // max_shards,
        n_shards=n_shards[group_ids // max_shards],
        shard_no=group_ids % max_shards,
        windows=join_parts(windows.dictionary.take(keys % n_distinct), sizes, b"\n"),
        weights=to_list_array(weights.astype(np.int32), sizes),
    )


def _count_prefixes(
    shard: pa.Table, predicate: Callable[[pa.Array, np.ndarray], np.ndarray]
) -> pa.Table:
    """Count a shard's phrases by increasing length, keeping and extending only those that satisfy ``predicate``."""
    windows = pc.split_pattern(
        pc.split_pattern(shard["windows"].combine_chunks(), "\n").flatten(), " "
    )
    words = windows.values
    offsets = windows.offsets.to_numpy()
    weights = pc.list_flatten(shard["weights"]).to_numpy()
    lengths = np.diff(offsets)
    active, results = np.arange(len(windows)), []
    for n_words in range(2, int(lengths.max()) + 1):
        active = active[lengths[active] >= n_words]
        encoded = extract_phrases(
            words, offsets[active], np.full(len(active), n_words)
        ).dictionary_encode()
        codes = encoded.indices.to_numpy()
        counts = np.bincount(codes, weights[active]).astype(np.int64)
        keep_mask = predicate(encoded.dictionary, counts)
        results.append(
            pa.table(
                {"phrase": encoded.dictionary.filter(keep_mask), "n": counts[keep_mask]}
            )
        )
        active = active[keep_mask[codes]]
    phrase_counts = pa.concat_tables(results)
    keys = {
        name: pa.repeat(shard[name][0], len(phrase_counts)) for name in _SHARD_KEYS[:-1]
    }
    return pa.table(
        {**keys, "phrase": phrase_counts["phrase"], "n": phrase_counts["n"]}
    )


def _count_candidates(shard: pa.Table, candidates: pa.Table) -> pa.Table:
    if not shard.num_rows:
        return candidates.select([*_SHARD_KEYS[:-1], "phrase"]).append_column(
            "n", [np.zeros(len(candidates), np.int64)]
        )
    candidate_phrases = candidates["phrase"].combine_chunks()
    return _count_prefixes(
        shard,
        lambda phrases, _: pc.is_in(phrases, candidate_phrases).to_numpy(
            zero_copy_only=False
        ),
    )


@dataclass(frozen=True)
class PhraseMiner:
    """Finds phrases of two to ``max_words`` words that occur at least ``min_count`` times in a language.

    Input rows have a binary ``lang``, a binary ``text`` and ``lot``, a numeric sharding key. ``n_shards`` and
    ``task_windows`` (the approximate maximum number of windows per task) only affect performance, never the result.
    """

    min_count: int = 100
    max_words: int = 5
    n_shards: int = 4
    task_windows: int = 2**19

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.n_shards, self.task_windows) < 1
            or self.max_words < 2
        ):
            raise ValueError(
                "counts and sizes must be positive, and a phrase has at least two words"
            )

    def local_support(self, n_shards: int) -> int:
        """Return the minimum count a phrase needs in one of ``n_shards`` shards to become a candidate."""
        return (
            math.ceil(self.min_count / n_shards)
            if n_shards <= MAX_RECOUNTED_SHARDS
            else 1
        )

    def plan_shards(self, texts: DataFrame, n_words: int) -> np.ndarray:
        """Return the shard count for each slice, based on its size. There are at most ``MAX_SLICES`` slices."""
        n_slices = min(
            max(math.ceil(n_words / (self.n_shards * self.task_windows)), 1), MAX_SLICES
        )

        def count_slice_windows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sizes = np.zeros(n_slices, np.int64)
            for batch in _batch_by_language(batches):
                sizes += np.bincount(batch.windows(n_slices)[1], minlength=n_slices)
            yield pa.record_batch(
                {"slice_no": np.flatnonzero(sizes), "n": sizes[sizes > 0]}
            )

        sizes = texts.mapInArrow(count_slice_windows, "slice_no long, n long").groupBy(
            "slice_no"
        )
        required_shards = sizes.agg(
            ceil(F.sum("n") / self.task_windows).alias("n_shards")
        )
        skewed_slices = required_shards.where(col("n_shards") > self.n_shards).toArrow()
        n_shards = np.full(n_slices, self.n_shards)
        n_shards[skewed_slices["slice_no"].to_numpy()] = skewed_slices[
            "n_shards"
        ].to_numpy()
        return n_shards

    def _dealt(self, texts: DataFrame, n_shards: np.ndarray) -> DataFrame:
        def shard_windows(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _batch_by_language(batches):
                starts, slices = batch.windows(len(n_shards))
                for chunk in slice_by_span(np.arange(len(starts)), _WINDOWS_PER_BATCH):
                    yield _pack_windows(
                        batch, starts[chunk], slices[chunk], n_shards, self.max_words
                    )

        schema = "lang binary, slice_no long, n_shards long, shard_no long, windows binary, weights array<int>"
        return texts.mapInArrow(shard_windows, schema)

    def _by_shard(self, df: DataFrame, n_shards: np.ndarray) -> GroupedData:
        """Group by shard, assigning shards to tasks round-robin. Hashing so few large shards would cause heavy skew."""
        n_tasks = min(int(n_shards.sum()), get_shuffle_partitions(df.sparkSession))
        shard_offset = get(
            constant_array(lengths_to_offsets(n_shards).tolist(), "bigint"),
            col("slice_no").cast("int"),
        )
        assigned = df.withColumn(
            "task_no", ((shard_offset + col("shard_no")) % n_tasks).cast("int")
        )
        return assigned.repartitionById(n_tasks, "task_no").groupBy(
            "task_no", *_SHARD_KEYS
        )

    def locally_frequent(self, texts: DataFrame, n_shards: np.ndarray) -> DataFrame:
        """Return one row per ``phrase`` and shard in which its count ``n`` meets the local support threshold."""

        def mine_shard(shard: pa.Table) -> pa.Table:
            support = self.local_support(shard["n_shards"][0].as_py())
            return _count_prefixes(shard, lambda _, counts: counts >= support)

        return self._by_shard(self._dealt(texts, n_shards), n_shards).applyInArrow(
            mine_shard, _COUNTS_SCHEMA
        )

    def frequent_phrases(self, texts: DataFrame, n_words: int) -> DataFrame:
        """Return each frequent ``phrase`` per ``lang`` with its exact count ``n``. ``n_words`` estimates corpus size."""
        n_shards = self.plan_shards(texts, n_words)
        needs_recount = col("n_shards") <= MAX_RECOUNTED_SHARDS
        local_counts, n_to_recount = materialize_with_metrics(
            self.locally_frequent(texts, n_shards),
            "candidates",
            count_if(needs_recount),
        )
        counts = local_counts.where(~needs_recount)
        if n_to_recount:
            candidates = local_counts.where(needs_recount).drop("n").distinct()
            candidates = candidates.withColumn(
                "shard_no", explode(sequence(lit(0), col("n_shards") - 1))
            )
            shards = self._by_shard(
                self._dealt(texts, n_shards).where(needs_recount), n_shards
            )
            recounted = shards.cogroup(
                self._by_shard(candidates, n_shards)
            ).applyInArrow(_count_candidates, _COUNTS_SCHEMA)
            counts = counts.unionByName(recounted)
        totals = counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
        return materialize(totals.where(col("n") >= self.min_count), "frequent-phrases")
