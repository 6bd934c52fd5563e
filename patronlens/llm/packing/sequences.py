"""Build training sequences from documents in a single scan with no shuffle.

Each task tokenises its documents and packs them one pool at a time. A pool holds about a thousand sequences: small
enough to fit in memory, and large enough to keep unused capacity under 1% without splitting any document that fits in
a sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from patronlens.llm.packing.differencing import Piece, pack_windows
from patronlens.llm.support.ragged import slice_by_total_length
from patronlens.llm.support.tasks import (
    SLICE_BYTES,
    BroadcastModel,
    set_default_arrow_batch_size,
    text_slices,
    sanitise_text,
)
from patronlens.llm.tokens.encoding import TOKEN_ID_DTYPE, TokenEncoder

# Smaller partitions are coalesced, because each task adds about one sequence's worth of padding.
_MIN_DOCUMENTS_PER_TASK = 1024
_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [
        ("n_tokens", pa.int64()),
        ("token_ids", pa.binary()),
        ("pieces", pa.list_(_PIECE_TYPE)),
    ]
)

_Document = tuple[int | None, np.ndarray]


@dataclass(frozen=True)
class SequenceFormat:
    """Packing settings. ``max_growth`` is the fraction of extra sequences allowed to avoid splitting documents."""

    capacity: int
    end_id: int
    pad_id: int = 0
    max_growth: float = 0.03
    pool_sequences: int = 1024

    def __post_init__(self):
        if self.capacity < 1 or self.pool_sequences < 1 or self.max_growth < 0:
            raise ValueError(
                f"capacity and pool_sequences must be positive, and max_growth not negative: {self}"
            )

    def padding(self, n_tokens: int) -> int:
        """Return the padding needed to reach capacity, or 0 for power-of-two lengths, which can be batched as is."""
        return 0 if n_tokens.bit_count() == 1 else self.capacity - n_tokens


def pack_documents(
    documents: DataFrame, tokenizer_path: str, config: SequenceFormat
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens`` (excluding padding), ``token_ids`` and ``pieces``.

    ``token_ids`` holds little-endian uint32 ids, including padding. Each piece records its ``doc_id``, its ``start``
    and ``length`` within the document's ``doc_tokens`` tokens, and its ``offset`` in the sequence. Sequence ids are
    unique but not consecutive. Output is deterministic for the same files and settings, including across task retries;
    documents of equal length are placed in input order.

    ``end_id`` is appended to each document's tokens, so a null or empty text produces only that id. Long texts span
    multiple sequences. Null ids and duplicate rows are processed normally, empty input returns no rows, and other
    columns are ignored. The tokenizer file is only needed on the driver.
    """
    encoder = BroadcastModel(
        documents.sparkSession,
        TokenEncoder(Path(tokenizer_path).read_text(encoding="utf-8")),
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pool in _group_into_pools(
            _tokenise_documents(batches, encoder.value, config.end_id),
            config.pool_sequences * config.capacity,
        ):
            windows = pack_windows(
                [len(ids) for _, ids in pool], config.capacity, config.max_growth
            )
            for chunk in slice_by_total_length(
                [config.capacity * TOKEN_ID_DTYPE.itemsize] * len(windows), SLICE_BYTES
            ):
                yield pa.RecordBatch.from_pylist(
                    [
                        _build_sequence(window, pool, config)
                        for window in windows[chunk]
                    ],
                    _SEQUENCE_SCHEMA,
                )
            pool.clear()

    set_default_arrow_batch_size(documents.sparkSession)
    texts = documents.select(
        F.col("doc_id").cast("bigint"), sanitise_text().alias("text")
    )
    n_partitions = max(1, documents.count() // _MIN_DOCUMENTS_PER_TASK)
    sequences = texts.coalesce(n_partitions).mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA)
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def build_piece_manifest(sequences: DataFrame) -> DataFrame:
    """Return one row per piece, with its ``sequence_id`` and the CRC-32 of its token ids as stored in the sequence."""
    byte_width = TOKEN_ID_DTYPE.itemsize
    checksum = F.crc32(
        F.substring(
            "token_ids", F.col("offset") * byte_width + 1, F.col("length") * byte_width
        )
    )
    return sequences.select("sequence_id", "token_ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        checksum.alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def _tokenise_documents(
    batches: Iterator[pa.RecordBatch], encoder: TokenEncoder, end_id: int
) -> Iterator[_Document]:
    for batch in batches:
        for chunk in text_slices(batch["text"]):
            ids, offsets = encoder.encode(batch["text"][chunk])
            pa.default_memory_pool().release_unused()
            ids_with_eos = np.insert(ids, offsets[1:], end_id)
            yield from zip(
                batch["doc_id"][chunk].to_pylist(),
                np.split(ids_with_eos, (offsets + np.arange(len(offsets)))[1:]),
            )


def _group_into_pools(
    documents: Iterator[_Document], tokens_per_pool: int
) -> Iterator[list[_Document]]:
    pool, n_tokens = [], 0
    for doc_id, ids in documents:
        pool.append((doc_id, ids))
        n_tokens += len(ids)
        if n_tokens >= tokens_per_pool:
            yield pool
            pool, n_tokens = [], 0
    if pool:
        yield pool


def _build_sequence(
    window: list[Piece], pool: list[_Document], config: SequenceFormat
) -> dict:
    token_chunks, pieces, offset = [], [], 0
    for doc_idx, start, length in window:
        doc_id, ids = pool[doc_idx]
        token_chunks.append(ids[start : start + length])
        pieces.append((doc_id, start, length, len(ids), offset))
        offset += length
    token_chunks.append(np.full(config.padding(offset), config.pad_id, TOKEN_ID_DTYPE))
    return {"n_tokens": offset, "token_ids": b"".join(token_chunks), "pieces": pieces}
