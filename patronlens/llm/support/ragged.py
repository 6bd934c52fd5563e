"""Ragged arrays: variable-length segments in one flat array, with segment ``i`` at ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def segment_ids_at(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Like :func:`segment_ids`, but only for the elements at ``positions``."""
    return np.searchsorted(offsets, positions, side="right") - 1


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer ``values`` in each segment."""
    return np.diff(lengths_to_offsets(values)[offsets])


def slice_by_total_length(lengths: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive segments with total length at most ``limit``. A longer segment gets its own slice."""
    offsets = lengths_to_offsets(lengths)
    start = 0
    while start < len(lengths):
        end = max(start + 1, int(segment_ids_at(offsets, offsets[start] + limit)))
        yield slice(start, end)
        start = end


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array. The array must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each segment."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def from_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return lists.flatten().to_numpy(), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def to_lists(values: pa.Array, parent_indices: np.ndarray, n_lists: int) -> pa.Array:
    """Group ``values`` into ``n_lists`` lists. The values must already be sorted by ``parent_indices``."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(parent_indices, np.arange(n_lists + 1)), pa.int32()),
        values,
    )


def find_in_sorted(sorted_values: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in ``sorted_values``, or -1 if it is missing."""
    if not len(sorted_values):
        return np.full(len(targets), -1)
    indices = np.minimum(
        np.searchsorted(sorted_values, targets), len(sorted_values) - 1
    )
    return np.where(sorted_values[indices] == targets, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed
