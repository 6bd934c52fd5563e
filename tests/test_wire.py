"""Test the broker wire format against a byte-by-byte reference codec."""

from datetime import UTC

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronlens.domain import EVENT_FIELDS, EVENT_PROPERTIES, EVENT_TYPES
from patronlens.functions import wire
from patronlens.operators.events import decode_frames
from patronlens.queries.events import event_frame_decode, event_publish_job
from patronlens.sources import broker
from patronlens.sources.tables import EVENT_FRAMES
from tests import plain_avro
from tests.builders import T, event, make_df
from tests.support import collect_rows, collect_sorted_values

TEXTS = st.text() | st.just("x" * 9000)
PROPERTIES = {name: st.none() | TEXTS for name in EVENT_PROPERTIES} | {
    "amount": st.none() | st.floats(allow_nan=False)
}
EVENTS = st.fixed_dictionaries(
    {
        **dict.fromkeys(plain_avro.IDS, TEXTS),
        "event_type": st.sampled_from(EVENT_TYPES),
        "event_ms": st.integers(-(2**63), 2**63 - 1),
        "properties": st.fixed_dictionaries(PROPERTIES),
    }
)
NUMBER_TYPES = {"event_ms": pa.int64(), "amount": pa.float64()}
FLAT_EVENT_TYPE = pa.struct(
    {
        name: NUMBER_TYPES.get(name, pa.string())
        for name in (*EVENT_FIELDS, *EVENT_PROPERTIES)
    }
)


def record_to_event(record):
    """Convert a decoded record to the reference codec's format, or return None if it is malformed."""
    try:
        event = {
            name: value.decode() if isinstance(value, bytes) else value
            for name, value in record.items()
        }
    except UnicodeDecodeError:
        return None
    return event if event.pop("well_formed") else None


@st.composite
def damaged_messages(draw):
    """Generate a synthetic message with bytes inserted, replaced or truncated."""
    message = plain_avro.encode(draw(EVENTS))
    offset = draw(st.integers(0, len(message)))
    return (
        message[:offset]
        + draw(st.binary(max_size=12))
        + message[offset + draw(st.sampled_from([0, 1, 10**6])) :]
    )


@settings(deadline=None, derandomize=True)
@given(st.lists(EVENTS, max_size=8))
def test_batch_encoding_matches_reference_codec_and_round_trips(events):
    flat_events = [
        {**{name: event[name] for name in EVENT_FIELDS}, **event["properties"]}
        for event in events
    ]
    messages = wire.encode_batch(pa.array(flat_events, FLAT_EVENT_TYPE))
    assert messages.to_pylist() == [plain_avro.encode(event) for event in events]
    assert [
        record_to_event(record) for record in wire.decode_batch(messages).to_pylist()
    ] == flat_events


@settings(deadline=None, derandomize=True, max_examples=300)
@given(st.lists(st.none() | st.binary() | damaged_messages(), max_size=8))
def test_corrupt_message_does_not_affect_rest_of_batch(messages):
    batch = pa.array([b"sliced away", *messages], pa.binary())[1:]
    decoded = [
        record_to_event(record) for record in wire.decode_batch(batch).to_pylist()
    ]
    assert repr(decoded) == repr([plain_avro.decode(message) for message in messages])


def test_decode_status_reports_failure_reason():
    valid_message = plain_avro.encode(event())
    prefix = wire.HEADER + b"\0\0\0"
    null_properties = b"\0" * 5
    # Synthetic messages, deliberately corrupted.
    cases = [
        (None, "too_short"),
        (wire.HEADER, "too_short"),
        (b"other" + valid_message[5:] + b"trailer", "ok"),
        (prefix + b"\x80\0\x82\x80\0" + null_properties, "ok"),
        (valid_message[:-1], "malformed"),
        (wire.HEADER + b"\1" + valid_message[7:], "malformed"),
        (prefix + b"\x0a\0" + null_properties, "malformed"),
        (prefix + b"\0\0\4" + null_properties, "malformed"),
        (prefix + b"\0" + b"\xff" * 10 + b"\1" + null_properties, "malformed"),
        (wire.HEADER + b"\6\xed\xa0\x80" + valid_message[7:], "malformed"),
    ]
    frames = make_df(
        EVENT_FRAMES,
        [{"frame_id": n, "payload": payload} for n, (payload, _) in enumerate(cases)],
    )
    decoded_df = decode_frames(frames)
    assert collect_sorted_values(decoded_df, "frame_id", "status") == [
        (n, status) for n, (_, status) in enumerate(cases)
    ]
    assert set(
        collect_sorted_values(
            decoded_df.filter("status != 'ok'"), "event_type", "event_ms"
        )
    ) == {(None, None)}


@pytest.mark.parametrize("key", ["é", None])
def test_messages_round_trip_through_broker_records(spark, key):
    messages = spark.createDataFrame(
        [(key, b"\0\1")], "message_key string, payload binary"
    )
    record = collect_rows(broker.messages_to_records(messages))[0]
    records = spark.createDataFrame(
        [
            (record["key"], record["value"], partition, 7, T.replace(tzinfo=UTC))
            for partition in (0, 1)
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    frames = broker.records_to_frames(records)
    assert (
        collect_sorted_values(frames, "message_key", "payload", "arrived_at")
        == [(key, b"\0\1", T)] * 2
    )
    assert len(set(collect_sorted_values(frames, "frame_id"))) == 2
