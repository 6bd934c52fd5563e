"""Codec for the broker's wire format: a five-byte header followed by one Avro binary record.

Spark's Avro connector is an optional package, and it silently repairs invalid UTF-8 that should be reported. The
record has just ten flat fields, so this module encodes and decodes it field by field, vectorized over Arrow batches.
"""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.domain import EVENT_FIELDS, EVENT_PROPERTIES, EVENT_TYPES

# Pickle this module by value so executors can run its UDFs without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A zero magic byte followed by the big-endian schema id.
HEADER = b"\x00\x00\x00\x00\x01"

_ID_FIELDS = ("event_id", "customer_id", "account_id")
TEXT_FIELDS = (
    *_ID_FIELDS,
    "campaign_id",
    "product_id",
    "product_category",
    "email_subject",
)

_RECORD_SCHEMA = """
    event_id binary, customer_id binary, account_id binary, event_type string, event_ms bigint,
    campaign_id binary, product_id binary, product_category binary, amount double, email_subject binary,
    well_formed boolean
"""
_MAX_VARINT_BYTES = 10


def decode_record(payload: Column) -> Column:
    """Decode a message into a struct, leaving text as bytes. Field values are undefined unless ``well_formed``."""
    return F.arrow_udf(decode_batch, _RECORD_SCHEMA)(payload)


def encode_record() -> Column:
    """Encode a flat event row. The result is undefined if an id or the event time is null, or the type is unknown."""
    return F.arrow_udf(encode_batch, "binary")(
        F.struct(*EVENT_FIELDS, *EVENT_PROPERTIES)
    )


def decode_batch(payloads: pa.Array) -> pa.Array:
    """Decode an Arrow batch of messages on the executor for :func:`decode_record`."""
    reader = _BatchReader(payloads)
    all_rows = np.ones(len(payloads), dtype=bool)
    fields = {name: reader.read_bytes(all_rows) for name in _ID_FIELDS}
    fields["event_type"] = pa.array(EVENT_TYPES).take(
        reader.read_index(len(EVENT_TYPES))
    )
    fields["event_ms"] = pa.array(reader.read_long(all_rows))
    for name in EVENT_PROPERTIES:
        is_present = reader.read_index(2) == 1
        fields[name] = (
            reader.read_bytes(is_present)
            if name in TEXT_FIELDS
            else reader.read_double(is_present)
        )
    fields["well_formed"] = pa.array(reader.ok)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def encode_batch(events: pa.Array) -> pa.Array:
    """Encode an Arrow batch of events on the executor for :func:`encode_record`."""
    parts = [HEADER, *(_write_text(events.field(name)) for name in _ID_FIELDS)]
    parts.append(
        _write_long(pc.index_in(events.field("event_type"), pa.array(EVENT_TYPES)))
    )
    parts.append(_write_long(events.field("event_ms")))
    for name in EVENT_PROPERTIES:
        values = events.field(name)
        parts.append(_write_long(values.is_valid()))
        encoded = _write_text(values) if name in TEXT_FIELDS else _write_double(values)
        parts.append(pc.if_else(values.is_valid(), encoded, b""))
    return pc.binary_join_element_wise(*parts, b"")


class _BatchReader:
    """Vectorized Avro reader with one cursor per message.

    A malformed message has its ``ok`` flag cleared and is skipped by subsequent reads.
    """

    def __init__(self, payloads: pa.Array):
        payloads = payloads.cast(pa.large_binary()).fill_null(b"")
        _, offsets, self.buffer = payloads.buffers()
        bounds = np.frombuffer(
            offsets, np.int64, len(payloads) + 1, payloads.offset * 8
        )
        self.data = np.frombuffer(self.buffer, np.uint8)
        self.end = bounds[1:]
        self.position = np.minimum(bounds[:-1] + len(HEADER), self.end)
        self.ok = self.position < self.end

    def read_long(self, row_mask: np.ndarray) -> np.ndarray:
        zigzag = np.zeros(len(row_mask), np.uint64)
        rows = np.flatnonzero(row_mask & self.ok)
        self.ok[rows] = False
        for byte_index in range(_MAX_VARINT_BYTES):
            rows = rows[self.position[rows] < self.end[rows]]
            byte = self.data[self.position[rows]]
            self.position[rows] += 1
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << (7 * byte_index)
            # The tenth byte of a 64-bit varint can carry only one bit.
            self.ok[rows] = byte < (0x80 if byte_index < _MAX_VARINT_BYTES - 1 else 2)
            rows = rows[byte >= 0x80]
            if not rows.size:
                break
        return (zigzag >> 1).astype(np.int64) ^ -(zigzag & 1).astype(np.int64)

    def read_index(self, num_choices: int) -> np.ndarray:
        index = self.read_long(self.ok)
        self.ok &= (index >= 0) & (index < num_choices)
        return np.where(self.ok, index, 0)

    def read_bytes(self, row_mask: np.ndarray) -> pa.Array:
        start = self._advance(self.read_long(row_mask))
        # Build a zero-copy view of the batch buffer: even entries are the values, odd entries the gaps between them.
        offsets = np.append(
            np.column_stack([start, self.position]).ravel(), len(self.data)
        )
        slices = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), self.buffer],
        )
        return slices.take(pa.array(2 * np.arange(len(row_mask)), mask=~row_mask)).cast(
            pa.binary()
        )

    def read_double(self, row_mask: np.ndarray) -> pa.Array:
        start = self._advance(8 * row_mask)
        is_valid = row_mask & self.ok
        values = np.zeros(len(row_mask))
        values[is_valid] = (
            self.data[start[is_valid, None] + np.arange(8)].view("<f8").ravel()
        )
        return pa.array(values, mask=~is_valid)

    def _advance(self, length: np.ndarray) -> np.ndarray:
        start = self.position
        self.ok &= (length >= 0) & (length <= self.end - start)
        self.position = start + np.where(self.ok, length, 0)
        return start


def _write_long(values: pa.Array) -> pa.Array:
    signed = values.cast(pa.int64()).fill_null(0).to_numpy()
    zigzag = ((signed << 1) ^ (signed >> 63)).view(np.uint64)
    bit_width = int(zigzag.max(initial=1)).bit_length()
    remaining = zigzag[:, None] >> np.arange(0, bit_width, 7, dtype=np.uint64)
    byte_mask = remaining > 0
    byte_mask[:, 0] = True
    varint_bytes = np.where(remaining > 0x7F, remaining | 0x80, remaining).astype(
        np.uint8
    )
    return _build_binary_array(varint_bytes[byte_mask], byte_mask.sum(axis=1))


def _write_text(text: pa.Array) -> pa.Array:
    return pc.binary_join_element_wise(
        _write_long(pc.binary_length(text)), text.cast(pa.binary()), b""
    )


def _write_double(values: pa.Array) -> pa.Array:
    return _build_binary_array(
        values.fill_null(0.0).to_numpy().astype("<f8"), np.full(len(values), 8)
    )


def _build_binary_array(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    )
