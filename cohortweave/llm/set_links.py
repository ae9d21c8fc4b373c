"""Verify links within each candidate group (``family``) on full shingle sets, without materializing all pairs.

A normal-sized family is a single *tile*, in which one task compares members that are not yet connected. An oversized
family is first pruned in linear time: members with too many unique shingles cannot match anything, and members that
match the family's most representative member, its *hub*, need not be compared with each other. Only the remaining
*unmatched* members are compared with the others, in tiles of two bounded-size blocks.

Pages generated from one template are similar enough to form a single family in which nearly all members are unmatched.
Such a family is first split by prefix filtering (Chaudhuri, Ganti and Kaushik 2006): sets that meet the similarity
threshold must share one of their rarest shingles, so only sets with such a shingle in common are compared, and the
template's shingles have no effect.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from cohortweave.functions.segments import lengths_to_offsets, concat_ranges
from cohortweave.llm.batches import group_starts, align_batches_to_groups
from cohortweave.llm.components import merge_labels
from cohortweave.llm.minhash import SignatureIndex
from cohortweave.llm.staging import SaltedLookup, materialize

# A set's weight grows by one per this many shingles, so blocks of long documents hold fewer members.
_SHINGLES_PER_WEIGHT_UNIT = 4096
# Each block of unmatched members replicates the family once more. Above this many blocks, try splitting the family.
_MAX_OPEN_BLOCKS = 8
_TILE_KEY = ("family", "first_block", "second_block")


def _meets_jaccard_threshold(similarity: Fraction, n_shared, n_union):
    """Check ``n_shared / n_union >= similarity`` using integer arithmetic. Accepts arrays or columns."""
    return n_shared * similarity.denominator >= n_union * similarity.numerator


def _label_tile_components(
    tile: pa.RecordBatch, similarity: Fraction, symbols: np.ndarray, max_distance: int
) -> np.ndarray:
    """Label each row of a tile with the index of the first row in its connected component."""
    sizes = tile["n_shingles"].to_numpy()
    blocks = tile["block"].to_numpy()
    vocabulary, codes = np.unique(
        tile["shingles"].flatten().to_numpy(), return_inverse=True
    )
    offsets = lengths_to_offsets(sizes)
    in_current_set = np.zeros(len(vocabulary), bool)
    labels = np.arange(len(tile))
    sides = labels if tile["first_block"][0] == tile["second_block"][0] else blocks
    for row in range(len(tile) - 1):
        candidates = row + np.flatnonzero(
            (labels[row:] != labels[row]) & (sides[row:] != sides[row])
        )
        candidates = candidates[
            (symbols[candidates] != symbols[row]).sum(axis=1) <= max_distance
        ]
        if not len(candidates):
            continue
        row_codes = codes[offsets[row] : offsets[row + 1]]
        in_current_set[row_codes] = True
        hits = in_current_set[
            codes[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        in_current_set[row_codes] = False
        n_shared = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        matches = candidates[
            _meets_jaccard_threshold(
                similarity, n_shared, sizes[row] + sizes[candidates] - n_shared
            )
        ]
        labels = merge_labels(labels, np.full(len(matches), row), matches)
    return labels


def _link_tiles(
    batches: Iterable[pa.RecordBatch], similarity: Fraction, index: SignatureIndex
) -> Iterator[pa.RecordBatch]:
    max_distance = index.plausible_distance(float(similarity))
    for batch in align_batches_to_groups(batches, _TILE_KEY):
        symbols = index.symbols(batch["signature"])
        roots = [
            start
            + _label_tile_components(
                batch[start:end], similarity, symbols[start:end], max_distance
            )
            for start, end in pairwise(
                [*group_starts(batch, _TILE_KEY).tolist(), len(batch)]
            )
        ]
        yield pa.record_batch(
            {"node": batch["node"], "other": batch["node"].take(np.concatenate(roots))}
        )


@dataclass(frozen=True)
class SetLinker:
    """Links sets with Jaccard similarity of at least ``similarity``, in blocks of about ``block_members`` sets."""

    similarity: Fraction
    index: SignatureIndex
    block_members: int

    def _n_blocks(self, condition: Column) -> Column:
        max_weight = max(self.block_members // 4, 1)
        weight = least(
            1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT_UNIT), lit(max_weight)
        )
        return ceil(F.sum(when(condition, weight).otherwise(0)) / self.block_members)

    def _thin(self, oversized: DataFrame) -> DataFrame:
        """Prune members that cannot match. Return each remaining ``node``, with its family's ``hub`` if they match."""
        shingle_counts = oversized.select(
            "family", "node", explode("shingles").alias("shingle")
        ).groupBy("family", "shingle")
        shingle_counts = shingle_counts.agg(
            F.min("node").alias("node"), count("*").alias("n_holders")
        )
        unique_counts = (
            shingle_counts.where(col("n_holders") == 1)
            .groupBy("node")
            .agg(count("*").alias("n_private"))
        )
        viable = (
            oversized.drop("signature", "shingles")
            .join(unique_counts, "node", "left")
            .fillna({"n_private": 0})
        )
        viable = viable.where(
            _meets_jaccard_threshold(
                self.similarity, col("n_shingles") - col("n_private"), col("n_shingles")
            )
        )
        viable = materialize(viable, "viable-members")

        hub_node = F.min(struct(col("n_private") / col("n_shingles"), "node"))["node"]
        shingle_sets = oversized.select("node", "shingles")
        hubs = (
            viable.groupBy("family", "n_blocks")
            .agg(hub_node.alias("node"))
            .join(shingle_sets, "node")
        )
        block_ids = explode(sequence(lit(0), col("n_blocks") - 1)).alias("block")
        hubs = hubs.select(
            "family",
            block_ids,
            col("node").alias("hub"),
            col("shingles").alias("hub_shingles"),
        )
        salted = viable.join(shingle_sets, "node").withColumn(
            "block", pmod(xxhash64("node"), col("n_blocks"))
        )
        n_shared = size(array_intersect("shingles", "hub_shingles")).cast("long")
        is_linked = _meets_jaccard_threshold(
            self.similarity,
            n_shared,
            col("n_shingles") + size("hub_shingles") - n_shared,
        )
        hub_pairs = salted.join(hubs, ["family", "block"])
        return materialize(
            hub_pairs.select("node", when(is_linked, col("hub")).alias("hub")),
            "hub-links",
        )

    def _block_counts(
        self, members: DataFrame, *keys: str, **extra_aggs: Column
    ) -> DataFrame:
        """Count rows, unmatched blocks (``n_open``) and hub-matched blocks (``n_settled``) per group left to compare."""
        is_unmatched = col("hub").isNull()
        groups = members.groupBy(*keys).agg(
            count("*").alias("n_rows"),
            self._n_blocks(is_unmatched).alias("n_open"),
            self._n_blocks(~is_unmatched).alias("n_settled"),
            *[agg.alias(name) for name, agg in extra_aggs.items()],
        )
        return groups.where((col("n_open") > 0) & (col("n_rows") > 1))

    def _rarest_shingles(self, members: DataFrame) -> DataFrame:
        """Return a row per member and shared prefix ``token``. A prefix has one more shingle than a match may lack."""
        member_cols = ["family", "node", "hub", "n_shingles"]
        tokens = members.select(*member_cols, explode("shingles").alias("token"))
        tokens = tokens.withColumn("token", xxhash64("family", "token"))
        token_counts = tokens.groupBy("token").agg(
            count("*").alias("n_rows"), count("*").alias("n_holders")
        )
        shared_tokens = SaltedLookup.store(
            token_counts.where(col("n_rows") > 1), "token", "shared-shingles"
        )
        rarest_first = sort_array(collect_list(struct("n_holders", "token")))
        by_rarity = (
            shared_tokens.attach_to(tokens, ["node"])
            .groupBy(*member_cols)
            .agg(rarest_first.alias("all"))
        )
        max_missing_numerator = col("n_shingles") * (1 - self.similarity).numerator
        prefix_length = (
            call_function(
                "div", max_missing_numerator, lit((1 - self.similarity).denominator)
            ).cast("int")
            + 1
        )
        return by_rarity.select(
            *member_cols, inline(F.slice("all", 1, prefix_length))
        ).where(col("n_holders") > 1)

    def _split_by_prefix(self, members: DataFrame, sizes: SaltedLookup) -> DataFrame:
        """Split a family into one per distinct set of members sharing a prefix token, if that produces fewer rows."""
        wide_families = SaltedLookup.store(
            sizes.rows.where(col("n_open") > _MAX_OPEN_BLOCKS),
            "family",
            "wide-families",
        )
        prefixes = materialize(
            self._rarest_shingles(wide_families.attach_to(members, ["node"], "inner")),
            "prefixes",
        )
        members_hash = struct(
            *[bit_xor(xxhash64(lit(seed), "node")) for seed in range(2)]
        )
        buckets = self._block_counts(
            prefixes, "family", "token", roll=members_hash
        ).groupBy("family", "roll", "n_rows", "n_open")
        buckets = materialize(
            buckets.agg(F.min("token").alias("token")).drop("roll"), "prefix-buckets"
        )

        n_copies = col("n_rows") * col("n_open")
        costs = wide_families.rows.join(
            buckets.groupBy("family").agg(F.sum(n_copies).alias("n_split")),
            "family",
            "left",
        )
        to_split = costs.where(coalesce("n_split", lit(0)) < n_copies).select(
            "family", "n_rows"
        )
        split_families = SaltedLookup.store(
            to_split.withColumn("is_split", lit(True)), "family", "split-families"
        )
        selected_buckets = split_families.attach_to(buckets, ["token"], "inner").select(
            "token", "n_rows"
        )
        assignments = SaltedLookup.store(
            selected_buckets, "token", "chosen-buckets"
        ).attach_to(prefixes, ["node"], "inner")
        assignments = assignments.select("node", col("token").alias("family"))
        unsplit = (
            split_families.attach_to(members, ["node"])
            .where(col("is_split").isNull())
            .drop("is_split")
        )
        return unsplit.unionByName(members.drop("family").join(assignments, "node"))

    def _deal_to_tiles(self, members: DataFrame) -> DataFrame:
        """Pair each block of unmatched members with every block in its family. Unmatched blocks are numbered first."""
        sizes = SaltedLookup.store(
            self._block_counts(members, "family"), "family", "straggler-blocks"
        )
        if not sizes.rows.where(col("n_open") > _MAX_OPEN_BLOCKS).isEmpty():
            members = self._split_by_prefix(members, sizes)
            sizes = SaltedLookup.store(
                self._block_counts(members, "family"), "family", "straggler-blocks"
            )
        is_unmatched = col("hub").isNull()
        n_open = col("n_open")
        n_settled = col("n_settled")
        node_hash = xxhash64("node")
        block = when(is_unmatched, pmod(node_hash, n_open)).otherwise(
            n_open + pmod(node_hash, n_settled)
        )
        partners = sequence(
            lit(0), when(is_unmatched, n_open + n_settled).otherwise(n_open) - 1
        )
        assigned = sizes.attach_to(members, ["node"], "inner").withColumn(
            "block", block
        )
        return assigned.withColumn("partner", explode(partners))

    def links(self, members: DataFrame) -> DataFrame:
        """Return ``node``-``other`` edges with the same connected components as all similar pairs within each family.

        ``members`` is a materialized table of ``family``, ``node``, ``signature``, ``shingles`` and ``n_shingles``.
        """
        n_blocks = self._n_blocks(lit(True)).alias("n_blocks")
        sizes = members.groupBy("family").agg(count("*").alias("n_rows"), n_blocks)
        oversized_families = SaltedLookup.store(
            sizes.where(col("n_blocks") > 1), "family", "crowded-families"
        )
        members = oversized_families.attach_to(members, ["node"])
        single_block = members.where(col("n_blocks").isNull()).withColumns(
            {"block": lit(0), "partner": lit(0)}
        )
        if not oversized_families.n_keys:
            return self._links_in_tiles(single_block)
        oversized = members.where(col("n_blocks").isNotNull())
        pruned = self._thin(oversized)
        assigned = single_block.unionByName(
            self._deal_to_tiles(oversized.join(pruned, "node")),
            allowMissingColumns=True,
        )
        return self._links_in_tiles(assigned).union(
            pruned.where(col("hub").isNotNull())
        )

    def _links_in_tiles(self, assigned: DataFrame) -> DataFrame:
        tile_cols = [
            least("block", "partner").alias("first_block"),
            greatest("block", "partner").alias("second_block"),
        ]
        tiles = assigned.select(
            "family", *tile_cols, "block", "node", "signature", "n_shingles", "shingles"
        )
        link_partition = partial(
            _link_tiles, similarity=self.similarity, index=self.index
        )
        return (
            tiles.repartition(*_TILE_KEY)
            .sortWithinPartitions(*_TILE_KEY)
            .mapInArrow(link_partition, "node long, other long")
        )
