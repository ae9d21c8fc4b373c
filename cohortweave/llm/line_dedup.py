"""Deduplicate lines across documents by probing a compact index instead of joining on lines.

The distinct hashes of repeated lines are partitioned into shards. Each shard is a minimal perfect hash function that
indexes three arrays: a fingerprint to reject lines that are not in the index, the number of documents containing the
line, and the owner document that keeps it. This takes about 20 bytes per line, regardless of line length.

A small index is broadcast, so the documents only need to be scanned. A larger index stays distributed: line hashes are
shuffled to its shards, and the line numbers to drop are joined back. Line text is never shuffled on its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain, compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_set,
    count,
    explode,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from cohortweave import filesystem
from cohortweave.errors import ForeignOutputError, MissingInputError
from cohortweave.functions.segments import lengths_to_offsets, slice_by_span
from cohortweave.llm.batches import SLICE_BYTES, byte_view
from cohortweave.llm.columns import (
    join_annotations,
    document_key,
    unique_column_name,
    text_of,
    with_struct_fields,
)
from cohortweave.llm.perfect_hash import PerfectHash
from cohortweave.llm.staging import materialize, materialize_with_metrics
from cohortweave.sources.ledger import CommitLog

MIN_LINE_CHARS = 20
MIN_DOCUMENTS = 3
LINES_PER_SHARD = 2**16
PROBES_PER_TASK = 2**19
MAX_BROADCAST_BYTES = 32 * 2**20

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_MAX_COUNT = 2**32 - 1
_SHARD_SCHEMA = "shard_no long, level_words array<int>, words binary, fingerprints binary, counts binary, owners binary"
_RESULT_TYPE = "n_lines long, n_dropped long, kept_text binary"


class _Lines:
    """A batch of texts split into lines.

    ``places`` holds the indices of the lines with at least ``min_chars`` code points, and ``hashes`` their hashes.
    """

    def __init__(self, texts: pa.Array, min_chars: int) -> None:
        by_text = [text.split(b"\n") for text in texts.to_pylist()]
        self.values = list(chain.from_iterable(by_text))
        self.offsets = lengths_to_offsets(list(map(len, by_text)))
        keys = [line.strip().lower() for line in self.values]
        mask = [
            len(key[: 4 * min_chars].translate(None, _CONTINUATION_BYTES)) >= min_chars
            for key in keys
        ]
        self.places = np.flatnonzero(mask)
        self.rows = np.searchsorted(self.offsets, self.places, "right") - 1
        self.hashes = np.frombuffer(
            b"".join(map(xxhash.xxh3_128_digest, compress(keys, mask))), "<i8"
        ).reshape(-1, 2)

    def without(self, drop_indices: np.ndarray) -> pa.Array:
        """Drop the lines at ``drop_indices`` and return the result struct for each text."""
        keep = np.ones(len(self.values), bool)
        keep[drop_indices] = False
        texts = [
            b"\n".join(compress(self.values[start:end], keep[start:end]))
            for start, end in pairwise(self.offsets)
        ]
        n_dropped = np.diff(lengths_to_offsets(~keep)[self.offsets])
        columns = [np.diff(self.offsets), n_dropped, pa.array(texts, pa.binary())]
        return pa.StructArray.from_arrays(
            columns, ["n_lines", "n_dropped", "kept_text"]
        )


def _iter_line_slices(
    texts: pa.Array, min_chars: int
) -> Iterator[tuple[slice, _Lines]]:
    return (
        (rows, _Lines(texts[rows], min_chars))
        for rows in slice_by_span(byte_view(texts)[1][:-1], SLICE_BYTES)
    )


def _stack_hashes(table: pa.Table) -> np.ndarray:
    return np.column_stack([table["route"].to_numpy(), table["fingerprint"].to_numpy()])


def _build_shard(lines: pa.Table) -> pa.Table:
    keys = _stack_hashes(lines).view(np.uint64)
    perfect_hash = PerfectHash.build(keys)
    lines = lines.take(np.argsort(perfect_hash.slots(keys)))
    arrays = {
        "words": perfect_hash.words,
        "fingerprints": lines["fingerprint"].to_numpy().astype("<i8"),
        "counts": np.minimum(lines["n_docs"].to_numpy(), _MAX_COUNT).astype("<u4"),
        "owners": lines["owner"].to_numpy().astype("<i8"),
    }
    level_words = pa.array([perfect_hash.level_words], pa.list_(pa.int32()))
    serialized = {name: [values.tobytes()] for name, values in arrays.items()}
    return pa.table(
        {"shard_no": lines["shard_no"][:1], "level_words": level_words, **serialized}
    )


class _Shard:
    """An index shard deserialized for lookups."""

    def __init__(self, row: Mapping) -> None:
        self._function = PerfectHash(
            np.frombuffer(row["words"], "<u8"), row["level_words"]
        )
        self._fingerprints, self._owners = (
            np.frombuffer(row[name], "<i8") for name in ("fingerprints", "owners")
        )
        self._counts = np.frombuffer(row["counts"], "<u4")

    def drops(
        self, hashes: np.ndarray, doc_hashes: np.ndarray, min_docs: int
    ) -> np.ndarray:
        """Return a mask of the lines that occur in at least ``min_docs`` documents and are owned by another one."""
        slots = self._function.slots(hashes.view(np.uint64))
        is_indexed = (slots >= 0) & (self._fingerprints[slots] == hashes[:, 1])
        return (
            is_indexed
            & (self._counts[slots] >= min_docs)
            & (self._owners[slots] != doc_hashes)
        )


def _hash_lines(
    docs: DataFrame, min_chars: int, id_col: str, text_col: str
) -> DataFrame:
    """Return ``doc``, ``line_no`` and the two hash halves (``route``, ``fingerprint``) for each long enough line."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, lines in _iter_line_slices(batch["text"], min_chars):
                doc_keys = batch["doc"][rows].take(lines.rows)
                line_nos = lines.places - lines.offsets[lines.rows]
                yield pa.record_batch(
                    [doc_keys, line_nos, *lines.hashes.T],
                    ["doc", "line_no", "route", "fingerprint"],
                )

    texts = docs.select(
        document_key(id_col, text_col).alias("doc"),
        text_of(text_col).cast("binary").alias("text"),
    )
    key_type = texts.schema["doc"].dataType.simpleString()
    return texts.mapInArrow(
        hash_batches, f"doc {key_type}, line_no long, route long, fingerprint long"
    )


def _shard_no(n_shards: int) -> Column:
    return pmod("route", lit(n_shards))


@dataclass(frozen=True)
class LineIndex:
    """A sharded index of the lines with at least ``min_chars`` code points that occur in two or more documents.

    Lines are compared by a 128-bit hash after trimming ASCII whitespace and lowercasing A-Z. Each line is owned by the
    document with the largest id that contains it, with nulls ordered first. Rows with the same id and text count as one
    document; rows that share only an id are separate documents, with ties broken by a hash of the text.
    """

    shards: DataFrame
    n_shards: int
    n_bytes: int
    min_chars: int

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        min_chars: int = MIN_LINE_CHARS,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        lines_per_shard: int = LINES_PER_SHARD,
    ) -> LineIndex:
        """Index all documents. Counts are partially aggregated before the shuffle, so common lines cause no skew."""
        doc_lines = (
            _hash_lines(docs, min_chars, id_col, text_col).drop("line_no").distinct()
        )
        lines = doc_lines.groupBy("route", "fingerprint").agg(
            count("*").alias("n_docs"), xxhash64(F.max("doc")).alias("owner")
        )
        repeated, n_lines = materialize_with_metrics(
            lines.where(col("n_docs") > 1), "repeated-lines", count("*")
        )
        n_shards = max(math.ceil(n_lines / lines_per_shard), 1)
        groups = repeated.withColumn("shard_no", _shard_no(n_shards)).groupBy(
            "shard_no"
        )
        size = F.sum(
            sum(length(name) for name in ("words", "fingerprints", "counts", "owners"))
        )
        shards, n_bytes = materialize_with_metrics(
            groups.applyInArrow(_build_shard, _SHARD_SCHEMA), "line-index", size
        )
        return cls(shards, n_shards, n_bytes or 0, min_chars)

    def save(self, folder: str) -> None:
        """Write the index to a new ``folder`` so that later documents can be deduplicated against it.

        A document whose text has changed since indexing counts as a new document and no longer owns its former lines.
        """
        spark = self.shards.sparkSession
        if filesystem.has_files(spark, folder):
            raise ForeignOutputError(f"{folder} already holds files")
        self.shards.write.parquet(f"{folder}/shards")
        CommitLog(spark, folder).record(
            "index",
            {name: size for name, size in vars(self).items() if name != "shards"},
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LineIndex:
        """Load an index written by :meth:`save`. Raise ``MissingInputError`` if it was only partially written."""
        if "index" not in (commit_log := CommitLog(spark, folder)):
            raise MissingInputError(f"{folder} holds no complete line index")
        return cls(
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards"),
            **commit_log.facts("index"),
        )

    def _probe_in_place(
        self, docs: DataFrame, min_docs: int, id_col: str, text_col: str
    ) -> DataFrame:
        broadcast_shards = docs.sparkSession.sparkContext.broadcast(
            self.shards.toArrow().to_pylist()
        )
        n_shards = self.n_shards
        min_chars = self.min_chars

        def deduplicate_batches(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            shards = {row["shard_no"]: _Shard(row) for row in broadcast_shards.value}
            for texts, keys in batches:
                for rows, lines in _iter_line_slices(texts, min_chars):
                    shard_nos = lines.hashes[:, 0] % n_shards
                    doc_hashes = keys[rows].to_numpy()[lines.rows]
                    drop_mask = np.zeros(len(shard_nos), bool)
                    for shard_no in shards.keys() & set(shard_nos.tolist()):
                        in_shard = shard_nos == shard_no
                        drop_mask[in_shard] = shards[shard_no].drops(
                            lines.hashes[in_shard], doc_hashes[in_shard], min_docs
                        )
                    yield lines.without(lines.places[drop_mask])

        text = text_of(text_col).cast("binary")
        doc_hash = xxhash64(document_key(id_col, text_col))
        return with_struct_fields(
            docs, arrow_udf(deduplicate_batches, _RESULT_TYPE)(text, doc_hash)
        )

    def _lines_to_drop(
        self, probes: DataFrame, min_docs: int, probes_per_task: int
    ) -> DataFrame:
        """Return the ``line_nos`` to drop from each ``doc``.

        To handle skew, probes are salted and each shard is replicated once per ``probes_per_task`` probes it receives.
        """
        probes = materialize(
            probes.withColumn("shard_no", _shard_no(self.n_shards)), "line-probes"
        )
        loads = probes.groupBy("shard_no").agg(
            ceil(count("*") / probes_per_task).alias("n_copies")
        )
        loads = materialize(loads, "shard-loads")
        probes = probes.join(loads, "shard_no").withColumn(
            "copy_no", pmod(xxhash64("doc", "line_no"), "n_copies")
        )
        salts = explode(sequence(lit(0), col("n_copies") - 1))
        replicas = (
            self.shards.join(loads, "shard_no")
            .withColumn("copy_no", salts)
            .drop("n_copies")
        )

        def probe_shard(batch: pa.Table, shard: pa.Table) -> pa.Table:
            mask = np.zeros(len(batch), bool)
            if len(batch) and len(shard):
                mask = _Shard(shard.to_pylist()[0]).drops(
                    _stack_hashes(batch), batch["holder"].to_numpy(), min_docs
                )
            return batch.select(["doc", "line_no"]).filter(mask)

        grouped = (
            probes.drop("n_copies")
            .withColumn("holder", xxhash64("doc"))
            .groupBy("shard_no", "copy_no")
        )
        grouped = grouped.cogroup(replicas.groupBy("shard_no", "copy_no"))
        dropped = grouped.applyInArrow(
            probe_shard, probes.select("doc", "line_no").schema
        )
        return materialize(
            dropped.groupBy("doc").agg(collect_set("line_no").alias("line_nos")),
            "dropped-lines",
        )

    def _cut(
        self, docs: DataFrame, dropped: DataFrame, id_col: str, text_col: str
    ) -> DataFrame:
        min_chars = self.min_chars
        temp_col = unique_column_name(docs, "_line_nos")

        def drop_lines(
            batches: Iterator[tuple[pa.Array, pa.Array]],
        ) -> Iterator[pa.Array]:
            for texts, line_nos in batches:
                for rows, lines in _iter_line_slices(texts, min_chars):
                    doc_offsets = lines.offsets[
                        pc.list_parent_indices(line_nos[rows]).to_numpy()
                    ]
                    yield lines.without(
                        doc_offsets + line_nos[rows].flatten().to_numpy()
                    )

        joined = join_annotations(
            docs,
            document_key(id_col, text_col),
            dropped.withColumnRenamed("line_nos", temp_col),
        )
        result = arrow_udf(drop_lines, _RESULT_TYPE)(
            text_of(text_col).cast("binary"), col(temp_col)
        )
        return with_struct_fields(joined, result).drop(temp_col)

    def deduplicate(
        self,
        docs: DataFrame,
        min_docs: int = MIN_DOCUMENTS,
        *,
        id_col: str = "doc_id",
        text_col: str = "text",
        max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
        probes_per_task: int = PROBES_PER_TASK,
    ) -> DataFrame:
        """Add each document's line count (``n_lines``), dropped line count (``n_dropped``) and ``kept_text``.

        A line that occurs in at least ``min_docs`` indexed documents is dropped from every document except its owner,
        which keeps all occurrences. The remaining lines are left unchanged and joined with newlines. ``docs`` need not
        be the indexed documents. The index is broadcast if its size is at most ``max_broadcast_bytes``; the result is
        the same either way.

        A null or empty text counts as one empty line. Texts are never truncated, duplicate rows get identical results,
        and empty input produces empty output. Input columns with the same name as an output column are overwritten;
        all others pass through.
        """
        if min_docs < 2:
            raise ValueError(
                "a line is only repeated if at least two documents hold it"
            )
        if self.n_bytes <= max_broadcast_bytes:
            result = self._probe_in_place(docs, min_docs, id_col, text_col)
        else:
            probes = _hash_lines(docs, self.min_chars, id_col, text_col)
            result = self._cut(
                docs,
                self._lines_to_drop(probes, min_docs, probes_per_task),
                id_col,
                text_col,
            )
        return result.withColumn("kept_text", col("kept_text").cast("string"))
