"""Compute the corpus-wide count for every n-gram occurrence, without pruning or broadcasting.

Each block sends its distinct n-grams and their local counts to shards partitioned by hash. Each shard sums the counts
and returns the totals to each block in request order. A frequent n-gram is therefore shuffled only once per block, and
n-grams are shuffled as packed arrays rather than one row each.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronlens.llm.language_model.blocks import DELETED, RETAINED, Block
from patronlens.llm.language_model.varints import pack, unpack
from patronlens.llm.support.ragged import from_binary, lengths_to_offsets, to_binary
from patronlens.sources.scratch import materialize

NGRAMS_PER_SHARD = 2**20

_REQUEST_SCHEMA = (
    "shard bigint, block bigint, role bigint, hashes binary, counts binary"
)
_RESPONSE_SCHEMA = "shard bigint, block bigint, totals binary, retained binary, distinct_in_shard bigint"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def count_ngrams(
    blocks_df: DataFrame,
    order: int,
    num_tokens: int,
    ngrams_per_shard: int = NGRAMS_PER_SHARD,
) -> DataFrame:
    """Count n-grams of length ``order`` in blocks totalling ``num_tokens`` tokens, and materialize the responses.

    ``totals`` covers all training documents. ``retained`` excludes DELETED ones and is only set for DELETED blocks.
    """
    build_requests = partial(
        _build_count_requests,
        order=order,
        shards=max(1, ceil(num_tokens / ngrams_per_shard)),
    )
    requests_df = blocks_df.mapInArrow(build_requests, _REQUEST_SCHEMA).repartition(
        "shard"
    )
    # Each shard reads its requests twice: to aggregate, then to respond. Spark's sorter buffers them and can spill.
    two_pass_df = requests_df.withColumn(
        "answering", F.explode(F.lit([False, True]))
    ).sortWithinPartitions("shard", "answering")
    responses_df = two_pass_df.mapInArrow(
        partial(_build_count_responses, backlog=2 * ngrams_per_shard), _RESPONSE_SCHEMA
    )
    return _materialise_and_clean_shuffle(responses_df).withColumn(
        "order", F.lit(order)
    )


def map_counted_blocks(
    blocks_df: DataFrame,
    responses_df: DataFrame,
    counts_col: str,
    func: Callable[[Block, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each block and its per-token n-gram counts for each order, read from ``counts_col``."""

    def apply_to_block(block_table: pa.Table, responses: pa.Table) -> pa.Table:
        (row,) = block_table.combine_chunks().to_batches()
        block = Block(row)
        responses = responses.sort_by("shard")
        counts_by_order = []
        for order, hashes in enumerate(
            block.ngrams(pc.max(responses["order"]).as_py()), start=1
        ):
            totals = unpack(
                responses["counts"]
                .filter(pc.equal(responses["order"], order))
                .combine_chunks()
            )
            counts_by_order.append(totals[np.unique(hashes, return_inverse=True)[1]])
        return func(block, counts_by_order)

    counts_df = responses_df.select(
        "block", "order", "shard", F.col(counts_col).alias("counts")
    ).filter(F.length("counts") > 0)
    return (
        blocks_df.groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(apply_to_block, schema)
    )


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], order: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        Block(batch.slice(i, 1)) for batch in batches for i in range(len(batch))
    ):
        *_, ngrams = block.ngrams(order)
        hashes, counts = np.unique(ngrams, return_counts=True)
        shard_ids, sizes = np.unique((hashes >> 32) * shards >> 32, return_counts=True)
        yield pa.record_batch(
            {
                "shard": shard_ids.astype(np.int64),
                "block": np.full(len(shard_ids), block.number),
                "role": np.full(len(shard_ids), block.role),
                "hashes": to_binary(hashes, lengths_to_offsets(sizes)),
                "counts": pack(counts, lengths_to_offsets(sizes)),
            }
        )


def _build_count_responses(
    batches: Iterator[pa.RecordBatch], backlog: int
) -> Iterator[pa.RecordBatch]:
    for _, shard_batches in groupby(_split_by_shard_and_phase(batches), itemgetter(0)):
        counter = _ShardCounter(backlog)
        for _, is_response_phase, requests in shard_batches:
            if is_response_phase:
                yield counter.answer(requests)
            else:
                counter.add(requests)


def _split_by_shard_and_phase(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.RecordBatch]]:
    """Split batches wherever ``shard`` or ``answering`` changes, and yield both values with each slice."""
    for batch in batches:
        keys, starts = np.unique(
            np.asarray(batch["shard"]) * 2 + np.asarray(batch["answering"]),
            return_index=True,
        )
        for key, (start, end) in zip(keys.tolist(), pairwise([*starts, len(batch)])):
            yield *divmod(key, 2), batch[start:end]


class _ShardCounter:
    """Counts for one shard. Holds its distinct n-grams plus about ``backlog`` entries, regardless of block count."""

    def __init__(self, backlog: int):
        self._backlog = backlog
        self._parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self._unsummed = 0

    def add(self, requests: pa.RecordBatch) -> None:
        hashes, offsets = _unpack_hashes(requests)
        role = np.repeat(requests["role"].to_numpy(), np.diff(offsets))
        counts = unpack(requests["counts"])
        retained = counts * (role == RETAINED)
        self._parts.append(
            (hashes.copy(), retained + counts * (role == DELETED), retained)
        )
        self._unsummed += len(hashes)
        if self._unsummed > self._backlog:
            self._sum_up()

    def answer(self, requests: pa.RecordBatch) -> pa.RecordBatch:
        if self._unsummed:
            self._sum_up()
        ((sorted_hashes, totals, retained),) = self._parts
        hashes, offsets = _unpack_hashes(requests)
        indices = np.searchsorted(sorted_hashes, hashes)
        sizes = np.diff(offsets)
        is_deleted = requests["role"].to_numpy() == DELETED
        return pa.record_batch(
            {
                "shard": requests["shard"],
                "block": requests["block"],
                "totals": pack(totals[indices], offsets),
                "retained": pack(
                    retained[indices[np.repeat(is_deleted, sizes)]],
                    lengths_to_offsets(sizes * is_deleted),
                ),
                "distinct_in_shard": np.full(len(requests), np.count_nonzero(totals)),
            }
        )

    def _sum_up(self) -> None:
        hashes, *counts = map(np.concatenate, zip(*self._parts))
        sort_indices = np.argsort(hashes)
        hashes = hashes[sort_indices]
        starts = np.flatnonzero(np.append(True, hashes[1:] != hashes[:-1]))
        self._parts = [
            (
                hashes[starts],
                *(np.add.reduceat(count[sort_indices], starts) for count in counts),
            )
        ]
        self._unsummed = 0


def _unpack_hashes(requests: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = from_binary(requests["hashes"])
    return data.view("<u8"), byte_offsets // 8


def _materialise_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` and eagerly delete its shuffle files, so only one order's requests are on disk at a time."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
