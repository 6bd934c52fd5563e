"""Vectorised word splitting for Arrow batches, without allocating a Python object per word."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from patronlens.llm.support.ragged import (
    from_binary,
    lengths_to_offsets,
    segment_ids_at,
    to_binary,
)

# Lookup tables marking word bytes. All non-ASCII bytes are included, so words remain valid UTF-8.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte >= 128 or bytes([byte]).isalnum() for byte in range(256))


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words: ragged ``codes`` into ``vocabulary``, plus each word's byte span in the batch."""

    texts: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    first_bytes: np.ndarray
    end_bytes: np.ndarray

    def numbered_by(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each word's index in the given vocabulary, or -1 if it is out of vocabulary."""
        return (
            pc.index_in(self.vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)[self.codes]
        )

    def character_spans(
        self, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert batch-level word ranges ``start:end`` to character spans within their source texts."""
        data, text_offsets = from_binary(self.texts)
        continuation_positions = np.flatnonzero(data & 0xC0 == 0x80)
        byte_positions = np.stack(
            [
                text_offsets[segment_ids_at(self.offsets, start)],
                self.first_bytes[start],
                self.end_bytes[end - 1],
            ]
        )
        text_start, char_start, char_end = byte_positions - np.searchsorted(
            continuation_positions, byte_positions
        )
        return char_start - text_start, char_end - text_start


def split_words(
    texts: pa.Array, word_bytes: bytes, *, fold_case: bool = True
) -> WordBatch:
    """Split each text into maximal runs of the bytes marked in ``word_bytes``. ``fold_case`` lowercases ASCII only."""
    data, text_offsets = from_binary(texts)
    raw = data.tobytes()
    is_word_byte = np.frombuffer(raw.translate(word_bytes), dtype=bool)
    continues_word = np.zeros(len(raw) + 1, dtype=bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    word_starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    word_ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_data = raw.translate(
        None, bytes(byte for byte in range(256) if not word_bytes[byte])
    )
    word_data = np.frombuffer(word_data.lower() if fold_case else word_data, np.uint8)
    encoded = to_binary(
        word_data, lengths_to_offsets(word_ends - word_starts)
    ).dictionary_encode()
    offsets = np.searchsorted(word_starts, text_offsets)
    return WordBatch(
        texts,
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        word_starts,
        word_ends,
    )
