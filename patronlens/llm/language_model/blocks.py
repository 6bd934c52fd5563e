"""Encode the corpus as blocks: rows of about a million tokens each, at half the size of the raw text.

Words and n-grams are identified by 64-bit hashes. A pair collides with probability 2 ** -64, which merges their counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from patronlens.llm.language_model.varints import pack, unpack
from patronlens.llm.support.ragged import from_binary, lengths_to_offsets, mix64
from patronlens.llm.support.tasks import set_default_arrow_batch_size, text_slices
from patronlens.llm.support.words import NOT_SPACE, split_words
from patronlens.sources.scratch import materialize

BLOCK_BYTES = 6 * 2**20

# Document roles. DELETED documents are included in the counts, except when they are used to fit the mixture weights.
SCORED_ONLY, RETAINED, DELETED = range(3)

_BLOCK_SCHEMA = """role int, documents bigint, tokens bigint, doc_ids array<bigint>, lengths binary, vocabulary binary,
    ranks binary"""
# Words are never empty or whitespace, so these are safe sentinels for the end and beginning of a document.
_EOS_HASH = xxh64_intdigest(b"")
_BOS_HASH = xxh64_intdigest(b" ")


def encode_blocks(df: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encode ``doc_id`` and ``text`` into a materialized table of blocks, each with an id and a single ``role``."""

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: dict[int, pa.RecordBatch] = {}
        for batch in batches:
            for role in batch["role"].unique().to_pylist():
                role_batch = batch.filter(pc.equal(batch["role"], role))
                role_batch = (
                    pa.concat_batches([pending[role], role_batch])
                    if role in pending
                    else role_batch
                )
                *full_blocks, pending[role] = (
                    role_batch[part]
                    for part in text_slices(role_batch["text"], block_bytes)
                )
                yield from (_encode_block(block, role) for block in full_blocks)
        yield from (_encode_block(block, role) for role, block in pending.items())

    set_default_arrow_batch_size(df.sparkSession)
    return materialize(
        df.mapInArrow(encode_partition, _BLOCK_SCHEMA).withColumn(
            "block", F.monotonically_increasing_id()
        )
    )


class Block:
    """The decoded tokens of one row produced by :func:`encode_blocks`."""

    def __init__(self, row: pa.RecordBatch):
        self.number = row["block"][0].as_py()
        self.role = row["role"][0].as_py()
        self.doc_ids = row["doc_ids"].flatten()
        self.offsets = lengths_to_offsets(unpack(row["lengths"]))
        self._words = from_binary(row["vocabulary"])[0].view("<u8")[
            unpack(row["ranks"])
        ]

    def ngrams(self, order: int) -> Iterator[np.ndarray]:
        """Yield the hashes of the n-grams ending at each token, for n from 1 to ``order``."""
        yield (hashes := self._words)
        for _ in range(1, order):
            yield (hashes := mix64(self.preceding(hashes, _BOS_HASH)) + self._words)

    def preceding(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each document, using ``fill_value`` for the first token."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1]] = fill_value
        return shifted


def _encode_block(batch: pa.RecordBatch, role: int) -> pa.RecordBatch:
    words = split_words(batch["text"], NOT_SPACE)
    hashes = np.array(
        [
            *map(xxh64_intdigest, words.vocabulary.to_numpy(zero_copy_only=False)),
            _EOS_HASH,
        ],
        "<u8",
    )
    codes = np.insert(words.codes, words.offsets[1:], len(hashes) - 1)
    codes_by_frequency = np.argsort(-np.bincount(codes))
    return pa.record_batch(
        {
            "role": pa.array([role], pa.int32()),
            "documents": [len(batch)],
            "tokens": [len(codes)],
            "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
            "lengths": pack(np.diff(words.offsets) + 1, np.array([0, len(batch)])),
            "vocabulary": [hashes[codes_by_frequency].tobytes()],
            "ranks": pack(
                np.argsort(codes_by_frequency)[codes], np.array([0, len(codes)])
            ),
        }
    )
