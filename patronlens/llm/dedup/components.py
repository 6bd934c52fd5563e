"""Compute connected components by iterative graph contraction.

Each task runs union-find on a bounded partition of the edges and proposes a representative for every node in it.
Nodes are relabelled with their lowest-ranked proposal until no edges remain. Each iteration eliminates a steady
fraction of the nodes regardless of graph topology. No task needs all edges of a node or all nodes of a component.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.support.ragged import mix64
from patronlens.sources.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-isolated ``node`` of the bigint edges ``a``, ``b`` to its component representative, ``leader``."""
    mappings = []
    while True:
        canonical_edges = edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())
        num_tasks = ceil(edges.count() / links_per_task)
        propose = partial(_propose_representatives, seed=len(mappings))
        partitioned_edges = (
            edges.repartitionByRange(num_tasks, "a", "b")
            if num_tasks > 1
            else edges.coalesce(1)
        )
        proposals = partitioned_edges.mapInArrow(
            propose, "node bigint, leader bigint, rank bigint"
        )
        if num_tasks <= 1:
            last_mapping = materialize(proposals.drop("rank"))
            return reduce(
                lambda acc, mapping: _relabel_nodes(mapping, "leader", acc),
                reversed(mappings),
                last_mapping,
            )
        mappings.append(
            materialize(
                proposals.groupBy("node").agg(
                    F.min_by("leader", "rank").alias("leader")
                )
            )
        )
        edges = _relabel_nodes(
            _relabel_nodes(edges, "a", mappings[-1]), "b", mappings[-1]
        )


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union each ``a[i]``, ``b[i]`` in place in ``roots``, which maps every node to the smallest in its component."""
    while (is_disjoint := roots[a] != roots[b]).any():
        a = roots[a[is_disjoint]]
        b = roots[b[is_disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((ancestors := roots[roots]) != roots).any():
            roots[:] = ancestors


def _propose_representatives(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node of its component within this partition.

    Ranks are reseeded on every iteration so that a chain of ascending ids contracts as fast as any other.
    """
    edge_batches = [np.column_stack([batch["a"], batch["b"]]) for batch in batches]
    if not edge_batches:
        return
    endpoints = np.concatenate(edge_batches).ravel()
    ranks, indices, inverse = np.unique(
        mix64(endpoints ^ seed).view(np.int64), return_index=True, return_inverse=True
    )
    nodes = endpoints[indices]
    roots = np.arange(len(ranks))
    union_components(roots, inverse[::2], inverse[1::2])
    yield pa.record_batch({"node": nodes, "leader": nodes[roots], "rank": ranks[roots]})


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    lookup = mapping.select(
        F.col("node").alias(column), F.col("leader").alias("new_name")
    )
    return (
        df.join(lookup, column, "left")
        .withColumn(column, F.coalesce("new_name", column))
        .select(df.columns)
    )
