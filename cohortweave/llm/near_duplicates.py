"""Group near-duplicate documents by a multi-index Hamming join of their MinHash signatures.

1. Documents with identical shingle sets are deduplicated into one *node*, so any number of copies costs one row.
2. Nodes are bucketed by their multi-index hash keys. Every pair within the index's radius shares a bucket.
3. Buckets emit spanning edges rather than all pairs. The connected components are the candidate clusters (``family``).
4. Within each cluster, edges are verified on the full sets (:mod:`cohortweave.llm.set_links`) and closed transitively.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from cohortweave.functions.segments import key_change_mask, lengths_to_offsets
from cohortweave.llm.batches import map_texts, align_batches_to_groups
from cohortweave.llm.columns import (
    join_annotations,
    document_key,
    named,
    text_of,
    with_struct_fields,
)
from cohortweave.llm.components import connected_components, merge_labels
from cohortweave.llm.minhash import SignatureIndex, shingle_set
from cohortweave.llm.set_links import SetLinker
from cohortweave.llm.staging import SaltedLookup, materialize, bloom_prefilter

MAX_BLOCK_SIZE = 64

# Signatures are much smaller than shingle sets, so a signature bucket may be this many times the block size.
_BLOCKS_PER_BUCKET = 4
_SKETCH_TYPE = "n_shingles long, digest binary, signature array<long>"


def _compute_sketches(
    texts: pa.Array, shingle_words: int, index: SignatureIndex
) -> pa.Array:
    shingle_sets = [shingle_set(text, shingle_words) for text in texts.to_pylist()]
    sizes = pa.array(map(len, shingle_sets), pa.int64())
    digests = pa.array(
        [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in shingle_sets],
        pa.binary(),
    )
    return pa.StructArray.from_arrays(
        [sizes, digests, index.sign(shingle_sets)],
        ["n_shingles", "digest", "signature"],
    )


def _compute_shingles(texts: pa.Array, shingle_words: int) -> pa.Array:
    shingle_sets = [shingle_set(text, shingle_words) for text in texts.to_pylist()]
    offsets = lengths_to_offsets(list(map(len, shingle_sets))).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate(shingle_sets).view(np.int64)
    )


def _link_buckets(
    batches: Iterable[pa.RecordBatch], index: SignatureIndex, limit: int
) -> Iterator[pa.RecordBatch]:
    """Connect bucket members whose signatures are within Hamming distance ``limit``, emitting one edge per node."""
    for batch in align_batches_to_groups(batches, ["key"]):
        nodes, first_rows, node_indices = np.unique(
            batch["node"].to_numpy(), return_index=True, return_inverse=True
        )
        symbols = index.symbols(batch["signature"].take(first_rows))
        is_bucket_start = np.append(key_change_mask(batch["key"].to_numpy()), True)
        labels = np.arange(len(nodes))
        rows = np.arange(len(batch))
        for offset in count(1):
            rows = rows[~is_bucket_start[rows + offset]]
            if not len(rows):
                break
            unmerged_rows = rows[
                labels[node_indices[rows]] != labels[node_indices[rows + offset]]
            ]
            left = node_indices[unmerged_rows]
            right = node_indices[unmerged_rows + offset]
            is_within_limit = (symbols[left] != symbols[right]).sum(axis=1) <= limit
            labels = merge_labels(labels, left[is_within_limit], right[is_within_limit])
        yield pa.record_batch({"node": nodes, "other": nodes[labels]})


def cluster_signatures(
    signatures_df: DataFrame, index: SignatureIndex, limit: int, max_bucket_size: int
) -> DataFrame:
    """Return the cluster (``family``) of each node that has a candidate, given materialized ``node``, ``signature`` rows.

    Nodes that share a key and differ in at most ``limit`` symbols are always in the same cluster. Buckets larger than
    ``max_bucket_size`` are never collected in one task: all their members join one cluster, which can only add candidates.
    """
    keys_df = index.keys(signatures_df)
    min_node_if_oversized = when(F.count("*") > max_bucket_size, F.min("node")).alias(
        "first"
    )
    buckets_df = (
        keys_df.groupBy("key")
        .agg(F.count("*").alias("n_rows"), min_node_if_oversized)
        .where(col("n_rows") > 1)
    )
    members_df = materialize(
        SaltedLookup.store(buckets_df, "key", "buckets").attach_to(
            keys_df, ["node"], "inner"
        ),
        "bucket-members",
    )
    small_buckets_df = (
        members_df.where(col("first").isNull())
        .join(signatures_df, "node")
        .select("key", "node", "signature")
    )
    link_fn = partial(_link_buckets, index=index, limit=limit)
    edges_df = (
        small_buckets_df.repartition("key")
        .sortWithinPartitions("key")
        .mapInArrow(link_fn, "node long, other long")
    )
    star_edges_df = members_df.where(col("first").isNotNull()).select("node", "first")
    return connected_components(edges_df.union(star_edges_df)).withColumnRenamed(
        "component", "family"
    )


def _find_duplicate_groups(
    texts: DataFrame,
    shingle_words: int,
    similarity: float,
    index: SignatureIndex | None,
    block_members: int,
) -> DataFrame:
    """Return each distinct ``doc`` with ``n_shingles`` and its canonical document (``leader``), given ``doc``, ``text`` rows."""
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    index = index or SignatureIndex.for_similarity(similarity)
    sketch_fn = partial(_compute_sketches, shingle_words=shingle_words, index=index)
    sketches_df = materialize(
        with_struct_fields(texts, map_texts(sketch_fn, _SKETCH_TYPE, col("text"))).drop(
            "text"
        ),
        "sketches",
    )

    min_doc = F.min(struct(col("doc.id").isNull(), "doc"))["doc"]
    nodes_df = sketches_df.where(col("n_shingles") > 0).groupBy(
        "digest", "n_shingles", "signature"
    )
    nodes_df = nodes_df.agg(min_doc.alias("doc"), F.count("*").alias("n_copies"))
    nodes_df = materialize(
        nodes_df.withColumn("node", monotonically_increasing_id()), "distinct-sets"
    )

    limit = index.plausible_distance(similarity)
    clusters_df = cluster_signatures(
        nodes_df, index, limit, _BLOCKS_PER_BUCKET * block_members
    )
    shingles = map_texts(
        partial(_compute_shingles, shingle_words=shingle_words),
        "array<long>",
        col("text"),
    )
    candidates_df = materialize(nodes_df.join(clusters_df, "node"), "candidates")
    members_df = (
        bloom_prefilter(texts, candidates_df, "doc")
        .join(candidates_df, "doc")
        .dropDuplicates(["doc"])
    )
    members_df = materialize(
        members_df.select(
            "family", "node", "signature", "n_shingles", shingles.alias("shingles")
        ),
        "sets",
    )
    linker = SetLinker(
        Fraction(similarity).limit_denominator(10**6), index, block_members
    )
    components_df = connected_components(linker.links(members_df))

    grouped_df = nodes_df.join(components_df, "node", "left").where(
        col("component").isNotNull() | (col("n_copies") > 1)
    )
    grouped_df = grouped_df.withColumn("component", coalesce("component", "node"))
    canonical_df = grouped_df.groupBy("component").agg(
        min_doc.alias("leader"), F.count("*").alias("n_rows")
    )
    canonical_lookup = SaltedLookup.store(
        canonical_df, "component", "leaders"
    ).attach_to(grouped_df, ["node"], "inner")
    canonical_lookup = SaltedLookup.store(
        canonical_lookup.select("digest", "leader", col("n_copies").alias("n_rows")),
        "digest",
        "groups",
    )
    result_df = canonical_lookup.attach_to(sketches_df, ["doc"]).select(
        "doc", "n_shingles", coalesce("leader", "doc").alias("leader")
    )
    return result_df.dropDuplicates(["doc"])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    index: SignatureIndex | None = None,
    block_members: int = MAX_BLOCK_SIZE,
) -> DataFrame:
    """Annotate each document with ``n_shingles``, its ``component_id`` and a ``kept`` flag.

    Two documents are linked if the Jaccard similarity of their full shingle sets is at least ``similarity``. The
    component id is the smallest id in the connected component, and the document with that id is kept. There are no
    false positives. By default, a pair exactly at the threshold is missed with probability below 1e-5, and more similar
    pairs are missed far less often.

    Null texts and texts without words have no shingles and are never linked. Rows with null or duplicate ids are
    processed like any other, with null ids sorting last, and duplicate rows get identical results. Empty input gives
    empty output. Input columns with the same name as an output column are overwritten. ``block_members`` limits the
    number of sets that one task compares.
    """
    key = document_key(id_col, text_col)
    texts = docs.select(
        key.alias("doc"), text_of(text_col).cast("binary").alias("text")
    )
    groups_df = _find_duplicate_groups(
        texts, shingle_words, similarity, index, block_members
    )
    is_kept = col("doc.id").eqNullSafe(col("leader.id"))
    annotations_df = groups_df.select(
        "doc",
        "n_shingles",
        col("leader.id").alias("component_id"),
        is_kept.alias("kept"),
    )
    return join_annotations(docs, key, annotations_df)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    index: SignatureIndex | None = None,
) -> DataFrame:
    """Deduplicate to exactly one row per :func:`group_near_duplicates` group, leaving its columns unchanged.

    The row with the smallest id is kept. Ties between rows with the same id and text are broken arbitrarily.
    """
    key = document_key(id_col, text_col).alias("doc")
    texts = docs.select(key, text_of(text_col).cast("binary").alias("text"))
    groups_df = _find_duplicate_groups(
        texts, shingle_words, similarity, index, MAX_BLOCK_SIZE
    )
    duplicates_df = materialize(
        groups_df.where(col("doc") != col("leader")).select("doc"), "near-duplicates"
    )
    rows_df = docs.select(
        key, struct(*map(named, docs.columns)).alias("row"), lit(True).alias("stays")
    )
    # A near-duplicate's tombstone sorts before its data rows, so one shuffle removes both near and exact duplicates.
    flagged_df = rows_df.unionByName(
        duplicates_df.withColumn("stays", lit(False)), allowMissingColumns=True
    )
    row_number = F.row_number().over(Window.partitionBy("doc").orderBy("stays"))
    return (
        flagged_df.withColumn("copy_no", row_number)
        .where((col("copy_no") == 1) & col("stays"))
        .select("row.*")
    )
