"""Encode texts with a byte-level BPE vocabulary and decode token ids. Neither operation requires a shuffle."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from cohortweave import filesystem
from cohortweave.errors import UnusableDataError
from cohortweave.functions.segments import lengths_to_offsets, slice_by_span
from cohortweave.llm.batches import SLICE_BYTES, binary_array, byte_view, map_texts
from cohortweave.llm.columns import named, text_of, with_struct_fields
from cohortweave.llm.pretokenizer import Pretokenizer

# The vocabulary is broadcast, so its id range and total size are capped.
MAX_IDS = 2**20
MAX_VOCABULARY_BYTES = 2**24

OUTPUT_TYPES = {
    "token_ids": "array<int>",
    "n_tokens": "long",
    "packed_ids": "binary",
    "token_ends": "array<int>",
    "decoded": "binary",
}

_ID_TYPE = np.dtype("<u4")
_CACHE_PIECES = 2**19
_CACHE_PIECE_BYTES = 64


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode one pre-tokenized piece by repeatedly merging the lowest-ranked pair, breaking ties to the left.

    A piece that is already a token maps directly to its id. Candidate pairs are kept in a heap, so encoding takes
    ``O(n log n)`` time for a piece of any length.
    """
    if piece in ranks:
        return [ranks[piece]]
    size = len(piece)
    ends = list(range(1, size + 2))
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := ranks.get(piece[pos : pos + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = ends[start]
        if middle < 0 or ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, -1, start
        if (
            start > 0
            and (rank := ranks.get(piece[prev_starts[start] : end])) is not None
        ):
            heapq.heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := ranks.get(piece[start : ends[end]])) is not None:
            heapq.heappush(heap, (rank, start, ends[end]))
    return [
        ranks[piece[start : ends[start]]] for start in range(size) if ends[start] >= 0
    ]


@dataclass(frozen=True)
class Vocabulary:
    """Byte-level BPE merge ranks, broadcast to the executors. A token's rank is its id."""

    ranks: Broadcast
    tokens: Broadcast
    scan_tables: Broadcast

    @classmethod
    def of(cls, spark: SparkSession, ranks: Mapping[bytes, int]) -> Vocabulary:
        """Validate and broadcast ``ranks``."""
        if any(bytes([byte]) not in ranks for byte in range(256)) or len(
            set(ranks.values())
        ) < len(ranks):
            raise UnusableDataError(
                "a byte-level vocabulary needs every single byte, and no rank twice"
            )
        if (
            not all(0 <= rank < MAX_IDS for rank in ranks.values())
            or sum(map(len, ranks)) > MAX_VOCABULARY_BYTES
        ):
            raise UnusableDataError(
                f"a vocabulary may have ids below {MAX_IDS} and {MAX_VOCABULARY_BYTES} bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary()
        )
        return cls(
            *map(
                spark.sparkContext.broadcast,
                (dict(ranks), tokens, asdict(Pretokenizer.build())),
            )
        )

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Load a rank file with one base64-encoded token and its rank per line."""
        lines = map(
            str.split, filter(str.strip, filesystem.read_text(spark, path).splitlines())
        )
        return cls.of(
            spark, {base64.b64decode(token): int(rank) for token, rank in lines}
        )


def _encode_lists(
    texts: pa.Array, vocabulary: Vocabulary, cache: dict[bytes, bytes]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the offsets of each text's ids."""
    ranks = vocabulary.ranks.value

    def encode_piece(piece: bytes) -> bytes:
        packed = np.array(merge_pairs(piece, ranks), _ID_TYPE).tobytes()
        if len(piece) <= _CACHE_PIECE_BYTES:
            cache[piece] = packed
        return packed

    if len(cache) > _CACHE_PIECES:
        cache.clear()
    data, offsets = byte_view(texts)
    piece_offsets = Pretokenizer(**vocabulary.scan_tables.value).piece_offsets(
        data, offsets
    )
    pieces = binary_array(data, piece_offsets).dictionary_encode()
    encoded_pieces = [
        cache.get(piece) or encode_piece(piece)
        for piece in pieces.dictionary.to_pylist()
    ]
    packed, packed_offsets = byte_view(
        pa.array(encoded_pieces, pa.large_binary()).take(pieces.indices)
    )
    return (
        packed.view(_ID_TYPE),
        packed_offsets[np.searchsorted(piece_offsets, offsets)] // _ID_TYPE.itemsize,
    )


def _decode_lists(
    ids: np.ndarray, offsets: np.ndarray, tokens: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    """Return the decoded bytes of each id list (null if any id is unknown) and each token's end offset within them."""
    token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
    data, token_offsets = byte_view(token_bytes.fill_null(b""))
    has_unknown = (
        np.diff(np.searchsorted(np.flatnonzero(token_bytes.is_null()), offsets)) > 0
    )
    texts = binary_array(data, token_offsets[offsets]).take(
        pa.array(np.arange(len(offsets) - 1), mask=has_unknown)
    )
    return texts, token_offsets[1:] - np.repeat(
        token_offsets[offsets[:-1]], np.diff(offsets)
    )


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, outputs: Sequence[str], cache: dict
) -> pa.Array:
    ids, offsets = _encode_lists(texts, vocabulary, cache)

    def to_list_array(values: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.astype(np.int32)
        )

    columns = {
        "token_ids": to_list_array(ids),
        "n_tokens": pa.array(np.diff(offsets)),
        "packed_ids": binary_array(ids.view(np.uint8), offsets * _ID_TYPE.itemsize),
    }
    if not set(outputs) <= set(columns):
        decoded, token_ends = _decode_lists(ids, offsets, vocabulary.tokens.value)
        columns |= {"token_ends": to_list_array(token_ends), "decoded": decoded}
    return pa.StructArray.from_arrays([columns[name] for name in outputs], outputs)


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    outputs: Sequence[str] = ("token_ids", "token_ends"),
    *,
    text_col: str = "text",
) -> DataFrame:
    """Encode each text and add the requested ``outputs`` columns in a single pass through one Python worker.

    Supported outputs are ``token_ids``; ``n_tokens``; ``packed_ids``, the ids as little-endian unsigned 32-bit
    integers, the format that trainers memory-map; ``token_ends``, the end byte offset of each token in the text; and
    ``decoded``, the result of applying :func:`decode` to the ids.

    Texts are encoded in full, and strings that look like special tokens are treated as ordinary text. Null or empty
    text has no tokens, and invalid UTF-8 is treated as U+FFFD. Each task keeps a bounded cache of encoded pieces.
    An empty input produces an empty result, and input columns that share a name with an output are overwritten.
    """
    encode_texts = partial(
        _encode_texts, vocabulary=vocabulary, outputs=list(outputs), cache={}
    )
    result_type = ", ".join(f"{name} {OUTPUT_TYPES[name]}" for name in outputs)
    return with_struct_fields(
        docs, map_texts(encode_texts, result_type, make_valid_utf8(text_of(text_col)))
    )


def decode(
    df: DataFrame, vocabulary: Vocabulary, *, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a binary ``decoded`` column.

    A null list decodes to empty bytes. A list containing a null or unknown id decodes to null.
    """

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths = batch.value_lengths().fill_null(0).to_numpy()
            for row_slice in slice_by_span(
                lengths_to_offsets(lengths)[:-1], SLICE_BYTES // _ID_TYPE.itemsize
            ):
                ids = batch[row_slice].flatten().fill_null(-1).to_numpy()
                yield _decode_lists(
                    ids, lengths_to_offsets(lengths[row_slice]), vocabulary.tokens.value
                )[0]

    return df.withColumn("decoded", arrow_udf(decode_ids, "binary")(named(ids_col)))
