"""Connected components of a graph of any size, by randomised contraction (Bögeholz, Brand and Todor 2020)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from cohortweave.llm.staging import SaltedLookup, materialize, materialize_with_metrics

EDGES_PER_TASK = 2**20


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of each ``left``/``right`` row pair. A label is the lowest row index in its component."""
    while (is_unmerged := labels[left] != labels[right]).any():
        left = labels[left[is_unmerged]]
        right = labels[right[is_unmerged]]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots := labels[labels], labels):
            labels = roots
    return labels


def _label_components_locally(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    edges = [
        np.column_stack([batch["node"].to_numpy(), batch["other"].to_numpy()])
        for batch in batches
    ]
    if edges:
        nodes, endpoints = np.unique(np.concatenate(edges).ravel(), return_inverse=True)
        labels = merge_labels(np.arange(len(nodes)), endpoints[::2], endpoints[1::2])
        yield pa.record_batch({"node": nodes, "component": nodes[labels]})


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction round and return the node-to-parent mapping and the edges between parents.

    A node's ``parent`` is the node with the lowest hash among itself and its neighbours.
    """
    symmetric_edges = edges.union(edges.select("other", "node"))

    def hash_rank(name: str) -> Column:
        return struct(xxhash64(lit(seed), name).alias("rank"), col(name).alias("id"))

    min_hash_node = F.min(least(hash_rank("node"), hash_rank("other")))["id"]
    parents = symmetric_edges.groupBy("node").agg(
        min_hash_node.alias("parent"), count("*").alias("n_rows")
    )
    parents = SaltedLookup.store(parents, "node", "parents")
    for _ in range(2):
        edges = (
            parents.attach_to(edges, ["other"], "inner")
            .select("other", "parent")
            .toDF("node", "other")
        )
    return parents.rows.select("node", "parent"), edges


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` in an edge list of ``node`` and ``other`` with its ``component``, the ID of a member node.

    The graph is contracted until at most ``edges_per_task`` edges remain, which are then processed in a single task.
    Each round removes a constant fraction of the nodes in expectation. Self-loops are ignored.
    """
    levels = []
    while True:
        canonical_edges = edges.select(
            least("node", "other").alias("node"),
            greatest("node", "other").alias("other"),
        )
        distinct_edges = canonical_edges.where(col("node") != col("other")).distinct()
        edges, n_edges = materialize_with_metrics(distinct_edges, "links", count("*"))
        if n_edges <= edges_per_task:
            break
        parents, edges = _contract_graph(edges, len(levels))
        levels.append(parents)

    components = materialize(
        edges.coalesce(1).mapInArrow(
            _label_components_locally, "node long, component long"
        ),
        "components",
    )
    for parents in reversed(levels):
        child_counts = parents.groupBy("parent").agg(count("*").alias("n_rows"))
        lookup = SaltedLookup.store(
            child_counts.join(components.withColumnRenamed("node", "parent"), "parent"),
            "parent",
            "contracted",
        )
        expanded = lookup.attach_to(parents, ["node"])
        components = materialize(
            expanded.select("node", coalesce("component", "parent").alias("component")),
            "components",
        )
    return components
