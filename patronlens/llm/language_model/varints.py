"""Varint encoding of non-negative integers (7 bits per byte). Suits word ranks and n-gram counts, as most are small."""

import numpy as np
import pyarrow as pa

from patronlens.llm.support.ragged import from_binary, lengths_to_offsets, to_binary

_CONTINUATION_BIT = 0x80


def pack(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Varint-encode a ragged integer array into one binary value per segment."""
    sizes = np.ones(len(values), dtype=np.uint8)
    for bits in range(7, int(values.max(initial=0)).bit_length(), 7):
        sizes += values >= 1 << bits
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], dtype=np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        data[positions] = values.astype(np.uint8) | _CONTINUATION_BIT
        remaining = np.flatnonzero(values >= _CONTINUATION_BIT)
        values = values[remaining] >> 7
        positions = positions[remaining] + 1
    data[byte_offsets[1:] - 1] -= _CONTINUATION_BIT
    return to_binary(data, byte_offsets[offsets])


def unpack(packed: pa.Array) -> np.ndarray:
    """Decode the varints in all binary values into one flat array."""
    data, _ = from_binary(packed)
    last_positions = np.flatnonzero(data < _CONTINUATION_BIT)
    sizes = np.diff(last_positions, prepend=-1)
    values = data[last_positions].astype(np.int64)
    remaining = np.flatnonzero(sizes > 1)
    bytes_read = 1
    while len(remaining):
        values[remaining] = (
            values[remaining] << 7
            | data[last_positions[remaining] - bytes_read] - _CONTINUATION_BIT
        )
        bytes_read += 1
        remaining = remaining[sizes[remaining] > bytes_read]
    return values
