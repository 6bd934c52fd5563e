"""Pure-Python reference implementation of the Avro wire format, used to validate the vectorised codec."""

import io
import struct

from patronlens.domain import EVENT_PROPERTIES, EVENT_TYPES

HEADER = b"\0\0\0\0\1"
IDS = ("event_id", "customer_id", "account_id")


def encode_long(value: int) -> bytes:
    zigzag = 2 * value if value >= 0 else -2 * value - 1
    encoded = bytearray()
    while zigzag > 127:
        zigzag, low_bits = divmod(zigzag, 128)
        encoded.append(128 + low_bits)
    return bytes([*encoded, zigzag])


def encode_string(text: str) -> bytes:
    return encode_long(len(text.encode())) + text.encode()


def encode(event: dict) -> bytes:
    message = HEADER + b"".join(encode_string(event[name]) for name in IDS)
    message += encode_long(EVENT_TYPES.index(event["event_type"])) + encode_long(
        event["event_ms"]
    )
    for name in EVENT_PROPERTIES:
        value = (event["properties"] or {}).get(name)
        if value is None:
            message += b"\0"
        else:
            message += b"\2" + (
                struct.pack("<d", value) if name == "amount" else encode_string(value)
            )
    return message


def decode(message: bytes | None) -> dict | None:
    """Decode a message into a flattened event, or return None if it is malformed."""
    buffer = io.BytesIO((message or b"")[5:])

    def read_bytes(size: int) -> bytes:
        if not 0 <= size <= len(buffer.getvalue()) - buffer.tell():
            raise ValueError("out of bytes")
        return buffer.read(size)

    def read_long() -> int:
        zigzag = 0
        for position in range(10):
            (byte,) = read_bytes(1)
            zigzag += byte % 128 * 128**position
            if byte < 128 and zigzag < 2**64:
                return -(zigzag + 1) // 2 if zigzag % 2 else zigzag // 2
        raise ValueError("number too long")

    def read_index(num_choices: int) -> int:
        return range(num_choices).index(read_long())

    try:
        event = {name: read_bytes(read_long()).decode() for name in IDS}
        event.update(event_type=EVENT_TYPES[read_index(5)], event_ms=read_long())
        for name in EVENT_PROPERTIES:
            if not read_index(2):
                event[name] = None
            else:
                event[name] = (
                    struct.unpack("<d", read_bytes(8))[0]
                    if name == "amount"
                    else read_bytes(read_long()).decode()
                )
    except ValueError:
        return None
    return event
