"""Block storage for long-format cohort tables: each row packs many values from one slice of a cohort's samples.

A cell block is dictionary-encoded: it stores its distinct ``samples`` and ``probes`` once, and each cell as two indices
into those lists plus an intensity. A level block holds one gene's expression levels for one slice. This amortizes
Spark's per-row shuffle, join and storage overhead over many values. Blocks are sparse: absent values are not stored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    count_distinct,
    explode,
    length,
    lit,
    sequence,
    size,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from cohortweave.execution import new_scratch_path
from cohortweave.functions.matrices import to_list_array
from cohortweave.functions.segments import lengths_to_offsets, concat_ranges
from cohortweave.operators.packing import pack_batches
from cohortweave.sources.tables import write_table

SLICE_KEY = ["dataset", "slice_no"]
LEVELS_SCHEMA = pa.schema(
    {
        "dataset": pa.string(),
        "slice_no": pa.int32(),
        "samples": pa.list_(pa.string()),
        "gene": pa.string(),
        "sample_nos": pa.binary(),
        "gene_level": pa.list_(pa.float64()),
    }
)

_CELLS_SCHEMA = (
    "dataset string, slice_no int, samples array<string>, sample_nos binary, probes array<string>, probe_nos binary, "
    "intensities binary"
)
_ROWS_PER_BATCH = 2**15
_MIN_LEVELS_PER_TASK = 2**17
_MAX_LEVELS_PER_TASK = 2**21


def _to_bytes(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets, pa.py_buffer(values.tobytes())]
    )


def _from_bytes(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def _dictionary_encode_lists(lists: pa.ListArray) -> tuple[pa.Array, pa.Array]:
    """Dictionary-encode each list separately, returning its distinct values and its elements' packed int32 indices."""
    encoded = lists.flatten().dictionary_encode()
    lengths = lists.value_lengths().to_numpy()
    block_indices = np.repeat(np.arange(len(lengths)), lengths)
    dictionary_size = len(encoded.dictionary)
    pairs = pa.array(
        block_indices * dictionary_size + encoded.indices.to_numpy()
    ).dictionary_encode()
    pair_block_indices, codes = np.divmod(pairs.dictionary.to_numpy(), dictionary_size)
    distinct_counts = np.bincount(pair_block_indices, minlength=len(lengths))
    local_indices = (
        pairs.indices.to_numpy() - lengths_to_offsets(distinct_counts)[block_indices]
    )
    return to_list_array(encoded.dictionary.take(codes), distinct_counts), _to_bytes(
        local_indices.astype(np.int32), lengths
    )


def _to_dictionary_array(
    dictionaries: pa.ChunkedArray, packed_indices: pa.ChunkedArray
) -> pa.DictionaryArray:
    """Invert :func:`_dictionary_encode_lists`, returning a flat array with one dictionary shared by all blocks."""
    encoded = pc.list_flatten(dictionaries).combine_chunks().dictionary_encode()
    block_offsets = lengths_to_offsets(pc.list_value_length(dictionaries).to_numpy())[
        :-1
    ]
    indices = _from_bytes(packed_indices, np.int32) + np.repeat(
        block_offsets, pc.binary_length(packed_indices).to_numpy() // 4
    )
    return encoded.take(indices)


def _inner_join_indices(
    left: pa.DictionaryArray, right: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Inner join two string arrays, returning the ``left`` and ``right`` indices of all matching pairs."""
    right_codes = (
        pc.index_in(right, left.dictionary).fill_null(len(left.dictionary)).to_numpy()
    )
    counts = np.bincount(right_codes, minlength=len(left.dictionary))
    left_codes = left.indices.to_numpy()
    right_indices = np.argsort(right_codes, kind="stable")[
        concat_ranges(lengths_to_offsets(counts)[left_codes], counts[left_codes])
    ]
    return np.repeat(np.arange(len(left)), counts[left_codes]), right_indices


def _join_on_sample_and_name(
    samples: pa.DictionaryArray,
    names: pa.DictionaryArray,
    sample_keys: pa.Array,
    name_keys: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Inner join values on sample and name, returning value, sample key and name key indices. Duplicates fan out."""
    sample_matches, sample_indices = _inner_join_indices(samples, sample_keys)
    name_matches, name_indices = _inner_join_indices(
        names.take(sample_matches), name_keys
    )
    return sample_matches[name_matches], sample_indices[name_matches], name_indices


class Cells(NamedTuple):
    """A task's cells as parallel arrays of sample, probe and intensity. Missing intensities are NaN."""

    samples: pa.DictionaryArray
    probes: pa.DictionaryArray
    intensities: np.ndarray

    @classmethod
    def of(cls, blocks: pa.Table) -> Cells:
        """Unpack and concatenate the cells of blocks produced by :func:`pack_cell_blocks`."""
        samples, probes = (
            _to_dictionary_array(blocks[f"{prefix}s"], blocks[f"{prefix}_nos"])
            for prefix in ("sample", "probe")
        )
        return cls(samples, probes, _from_bytes(blocks["intensities"], np.float64))

    def among(
        self, samples: pa.Array, probes: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Inner join the cells with ``samples`` and ``probes``, returning the cell and probe index of each match."""
        cell_indices, _, probe_indices = _join_on_sample_and_name(
            self.samples, self.probes, samples, probes
        )
        return cell_indices, probe_indices


def pack_cell_blocks(cells: DataFrame) -> DataFrame:
    """Pack nearby ``cells`` of a slice into blocks without a shuffle. Cells with a null sample or probe are dropped."""
    value_columns = ["sample_id", "probe_id", "intensity"]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for packed in pack_batches(batches, SLICE_KEY, value_columns):
            *keys, samples, probes, intensities = packed.columns
            intensity_bytes = _to_bytes(
                intensities.flatten().to_numpy(False),
                intensities.value_lengths().to_numpy(),
            )
            names = [
                *SLICE_KEY,
                "samples",
                "sample_nos",
                "probes",
                "probe_nos",
                "intensities",
            ]
            yield pa.record_batch(
                [
                    *keys,
                    *_dictionary_encode_lists(samples),
                    *_dictionary_encode_lists(probes),
                    intensity_bytes,
                ],
                names,
            )

    valid_cells = cells.dropna(subset=value_columns[:2]).withColumn(
        "intensity", col("intensity").cast("double")
    )
    return valid_cells.select(*SLICE_KEY, *value_columns).mapInArrow(
        pack_partition, _CELLS_SCHEMA
    )


def pack_level_blocks(
    slice_key: tuple,
    samples: pa.Array,
    genes: pa.Array,
    flat_indices: np.ndarray,
    levels: np.ndarray,
) -> pa.Table:
    """Pack one slice into a header row listing its samples, followed by one row per gene. NaN levels become null.

    ``flat_indices`` must be ascending and give the row-major position of each level in a genes-by-samples matrix.
    """
    gene_indices, sample_indices = np.divmod(flat_indices, len(samples))
    gene_indices, lengths = np.unique(gene_indices, return_counts=True)
    is_used, lengths = np.bincount(
        sample_indices, minlength=len(samples)
    ) > 0, np.append(0, lengths)
    columns = [
        *(pa.repeat(key_value, len(lengths)) for key_value in slice_key),
        to_list_array(samples.filter(is_used), np.where(lengths, 0, is_used.sum())),
        pa.concat_arrays([pa.nulls(1, genes.type), genes.take(gene_indices)]),
        _to_bytes((np.cumsum(is_used, dtype=np.int32) - 1)[sample_indices], lengths),
        to_list_array(pa.array(levels, from_pandas=True), lengths),
    ]
    return pa.table(columns, schema=LEVELS_SCHEMA)


def _columns(structs: pa.StructArray, indices: np.ndarray) -> list[pa.Array]:
    return [column.take(indices) for column in structs.flatten()]


def _join_slice_levels(
    blocks: pa.Table, lookup: pa.Table, schema: pa.Schema
) -> pa.Table:
    """Join a slice's levels with the sample and gene attributes in its single ``lookup`` row, ordered by sample."""
    if not (len(blocks) and len(lookup)):
        return schema.empty_table()
    sample_ids, by_sample, by_gene = (
        lookup[name][0].values for name in ("samples", "by_sample", "by_gene")
    )
    levels = blocks["gene_level"].combine_chunks()
    samples = pa.DictionaryArray.from_arrays(
        _from_bytes(blocks["sample_nos"], np.int32), sample_ids
    )
    genes = pa.DictionaryArray.from_arrays(
        pc.list_parent_indices(levels), blocks["gene"].combine_chunks()
    )
    level_indices, sample_indices, gene_indices = _join_on_sample_and_name(
        samples, genes, by_sample.field("sample_id"), by_gene.field("gene")
    )
    order = np.argsort(sample_indices, kind="stable")
    columns = [
        pa.repeat(lookup["dataset"][0], len(level_indices)),
        levels.flatten().take(level_indices[order]),
    ]
    columns += _columns(by_sample, sample_indices[order]) + _columns(
        by_gene, gene_indices[order]
    )
    return pa.Table.from_batches(
        pa.table(columns, schema=schema).to_batches(_ROWS_PER_BATCH), schema
    )


@dataclass(frozen=True)
class StagedLevels:
    """Materialized gene levels: ``slices`` lists each slice's samples; ``blocks`` holds at most ``n_levels`` values."""

    slices: DataFrame
    blocks: DataFrame
    n_levels: int

    @classmethod
    def stage(cls, level_blocks: DataFrame) -> StagedLevels:
        """Materialize the output of :func:`pack_level_blocks` in the shared scratch directory."""
        metrics = {"n_levels": F.sum(size("gene_level"))}
        table = write_table(
            level_blocks,
            new_scratch_path(level_blocks.sparkSession, "levels"),
            figures=metrics,
        )
        slices = table.read().where(col("gene").isNull()).select(*SLICE_KEY, "samples")
        blocks = table.read().where(col("gene").isNotNull()).drop("samples")
        return cls(slices, blocks, table.figures["n_levels"] or 0)

    def samples(self) -> DataFrame:
        """Return one row per ``dataset`` and ``sample_id`` with at least one gene, without reading any levels."""
        return self.slices.select("dataset", explode("samples").alias("sample_id"))

    def values(self) -> DataFrame:
        """Explode the blocks into one row per ``gene_level``, with its ``dataset`` and ``gene``."""
        return self.blocks.select(
            "dataset", "gene", explode("gene_level").alias("gene_level")
        )

    def sizes(self, genes: DataFrame, is_counted: Column) -> DataFrame:
        """Per dataset, count the samples that have any of its ``genes`` (``n_samples``) and their ``n_values``.

        ``genes`` must be distinct per dataset. ``n_values`` counts the non-null levels of the genes that satisfy
        ``is_counted``. The levels themselves are not shuffled.
        """
        n_non_null = size(array_compact("gene_level")).alias("n_known")
        blocks = self.blocks.select(*SLICE_KEY, "gene", "sample_nos", n_non_null).join(
            genes, ["dataset", "gene"]
        )
        n_values = F.sum(when(is_counted, col("n_known")).otherwise(0)).alias(
            "n_values"
        )
        sample_lists = blocks.groupBy(*SLICE_KEY, "sample_nos").agg(n_values)
        exploded = sample_lists.withColumn(
            "start", explode(sequence(lit(1), length("sample_nos"), lit(4)))
        )
        return exploded.groupBy("dataset").agg(
            count_distinct("slice_no", substring("sample_nos", "start", 4)).alias(
                "n_samples"
            ),
            F.sum(when(col("start") == 1, col("n_values"))).alias("n_values"),
        )

    def join(self, by_sample: DataFrame, by_gene: DataFrame) -> DataFrame:
        """Inner join the long-format levels with ``by_sample`` (dataset, sample_id) and ``by_gene`` (dataset, gene).

        Both tables are cogrouped with the blocks, which are shuffled once and only then unpacked into rows per slice.
        """
        sample_schema, gene_schema = (
            df.drop("dataset").schema for df in (by_sample, by_gene)
        )
        sample_attrs = self.slices.select(
            *SLICE_KEY, explode("samples").alias("sample_id")
        )
        sample_attrs = sample_attrs.join(by_sample, ["dataset", "sample_id"]).groupBy(
            *SLICE_KEY
        )
        sample_attrs = sample_attrs.agg(
            collect_list(struct(*sample_schema.names)).alias("by_sample")
        )
        gene_attrs = by_gene.groupBy("dataset").agg(
            collect_list(struct(*gene_schema.names)).alias("by_gene")
        )
        lookups = self.slices.join(sample_attrs, SLICE_KEY).join(gene_attrs, "dataset")

        # Blocks are far smaller than their unpacked rows, so partition by level count instead of coalescing by size.
        n_cores = self.blocks.sparkSession.sparkContext.defaultParallelism
        min_partitions = min(n_cores, self.n_levels // _MIN_LEVELS_PER_TASK + 1)
        n_partitions = max(
            min_partitions, math.ceil(self.n_levels / _MAX_LEVELS_PER_TASK)
        )
        blocks, lookups = (
            df.repartition(n_partitions, *SLICE_KEY).groupBy(*SLICE_KEY)
            for df in (self.blocks, lookups)
        )
        fields = [
            *StructType.fromDDL("dataset string, gene_level double"),
            *sample_schema,
            *gene_schema,
        ]
        schema = StructType(
            [StructField(field.name, field.dataType) for field in fields]
        )
        arrow_schema = to_arrow_schema(schema)
        return blocks.cogroup(lookups).applyInArrow(
            lambda left, right: _join_slice_levels(left, right, arrow_schema), schema
        )
