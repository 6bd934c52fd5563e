"""Find edges between 64-bit fingerprints within a given Hamming distance, using pigeonhole blocking.

If two fingerprints differ in at most ``d`` bits and are split into ``b`` blocks, at least ``b - d`` blocks are equal.
Fingerprints are therefore bucketed on every combination of ``b - d`` blocks and compared only within a bucket. Skewed
buckets are split into cells that are compared pairwise, so no candidates are dropped and no task holds a whole bucket.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.dedup.components import union_components
from patronlens.llm.support.ragged import from_lists, segment_ids, slice_by_total_length
from patronlens.sources.scratch import materialize

BITS = 64
MAX_DISTANCE = 12
CELL_SIZE = 1024
# More blocks are used once unrelated fingerprints would fill buckets beyond this size.
_EXPECTED_BUCKET_SIZE = 32
_COMPARISON_BATCH_SIZE = 2**17


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return bit masks such that any two fingerprints within ``max_distance`` are equal under at least one."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"max_distance must lie between 0 and {MAX_DISTANCE}: {max_distance}"
        )
    num_blocks = max_distance + 2
    while (
        num_fingerprints >> (BITS * (num_blocks - max_distance) // num_blocks)
        > _EXPECTED_BUCKET_SIZE
    ):
        num_blocks += 1
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return [
        sum(subset) for subset in combinations(block_masks, num_blocks - max_distance)
    ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that form the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be materialized and have distinct ``fingerprint`` values.
    """
    cells = materialize(
        _build_candidate_cells(
            fingerprints,
            build_block_masks(max_distance, fingerprints.count()),
            cell_size,
        )
    )
    unsplit = cells.filter(F.col("cells") == 1).select("members")
    exploded = cells.filter(F.col("cells") > 1).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("cells") - 1))
    )
    left = exploded.filter(F.col("cell") < F.col("other")).select(
        "bucket", "cell", "other", "members"
    )
    right = exploded.filter(F.col("cell") > F.col("other")).select(
        "bucket",
        F.col("other").alias("cell"),
        F.col("cell").alias("other"),
        F.col("members").alias("partners"),
    )
    pairs = left.join(right, ["bucket", "cell", "other"]).select(
        F.concat("members", "partners").alias("members")
    )
    edges = unsplit.union(pairs).mapInArrow(
        partial(_verify_candidates, max_distance=max_distance), "a bigint, b bigint"
    )
    # A retried task may produce a different spanning forest. Materialize so a shuffle cannot mix the two attempts.
    return materialize(edges)


def _build_candidate_cells(
    fingerprints: DataFrame, masks: list[int], cell_size: int
) -> DataFrame:
    """Return ``members`` per ``bucket`` and ``cell``, with the cell count as ``cells``. Skip singleton buckets."""
    signed_masks = np.array(masks, dtype=np.uint64).view(np.int64).tolist()
    with_masks = fingerprints.select(
        "fingerprint",
        F.explode(F.lit(signed_masks).cast("array<bigint>")).alias("mask"),
    )
    bucket_key = F.xxhash64("mask", F.col("fingerprint").bitwiseAND(F.col("mask")))
    bucketed = with_masks.select("fingerprint", bucket_key.alias("bucket"))
    cell_counts = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / cell_size).alias("cells")
    )
    joined = bucketed.join(
        materialize(cell_counts.filter(F.col("cells") > 1)), "bucket", "left"
    ).fillna({"cells": 1})
    cell_id = F.pmod(F.xxhash64("fingerprint"), F.col("cells")).alias("cell")
    cells = joined.groupBy("bucket", "cells", cell_id).agg(
        F.collect_list("fingerprint").alias("members")
    )
    return cells.filter((F.col("cells") > 1) | (F.size("members") > 1))


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        member_lists = batch["members"]
        for chunk in slice_by_total_length(
            member_lists.value_lengths().to_numpy(), _COMPARISON_BATCH_SIZE
        ):
            yield _find_spanning_edges(*from_lists(member_lists[chunk]), max_distance)


def _find_spanning_edges(
    members: np.ndarray, offsets: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Compare all pairs in each list and return a spanning forest of the matches, with fewer edges than members."""
    nodes, node_idx = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    bits = members.view(np.uint64)
    list_ends = offsets[segment_ids(offsets) + 1]
    left_idx, shift = np.arange(len(members)), 1
    while len(left_idx := left_idx[left_idx + shift < list_ends[left_idx]]):
        match_idx = left_idx[
            np.bitwise_count(bits[left_idx] ^ bits[left_idx + shift]) <= max_distance
        ]
        union_components(roots, node_idx[match_idx], node_idx[match_idx + shift])
        shift += 1
    is_non_root = nodes[roots] != nodes
    return pa.record_batch({"a": nodes[roots[is_non_root]], "b": nodes[is_non_root]})
