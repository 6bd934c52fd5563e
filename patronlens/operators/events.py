"""Customer event flattening, validation, and conversion to and from broker messages.

Every operator that takes ``events`` expects the flattened schema.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronlens.domain import EVENT_FIELDS, EVENT_PROPERTIES, EVENT_TYPES, PURCHASE_MADE
from patronlens.functions import wire
from patronlens.functions.columns import (
    all_of,
    any_of,
    evaluate_once,
    null_if_empty,
    or_default,
)
from patronlens.functions.times import from_millis, millis

_ID_COLUMNS = ("event_id", "account_id", "customer_id")


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def purchase_amount() -> Column:
    """Return the amount for purchase events and null for all others."""
    return F.when(is_type(PURCHASE_MADE), F.col("amount"))


def filter_as_of(events: DataFrame, as_of: datetime) -> DataFrame:
    return events.filter(F.col("event_ms") <= millis(as_of))


def flatten(nested_events: DataFrame) -> DataFrame:
    """Expand the ``properties`` struct into top-level columns."""
    return nested_events.select(
        *EVENT_FIELDS,
        "properties.*",
        *nested_events.drop(*EVENT_FIELDS, "properties").columns
    )


def unflatten(events: DataFrame) -> DataFrame:
    """Nest the property columns in a ``properties`` struct. Inverse of :func:`flatten`."""
    extra_columns = [
        column
        for column in events.columns
        if column not in (*EVENT_FIELDS, *EVENT_PROPERTIES)
    ]
    return events.select(
        *EVENT_FIELDS, F.struct(*EVENT_PROPERTIES).alias("properties"), *extra_columns
    )


def extract_account_id(customer_id: Column) -> Column:
    """Extract the account id before the last colon of a customer id, or null if there is no colon."""
    suffix_length = F.length(F.substring_index(customer_id, ":", -1)) + 1
    return F.when(
        customer_id.contains(":"),
        F.left(customer_id, F.length(customer_id) - suffix_length),
    )


def validate(events: DataFrame, latest: datetime | None = datetime.max) -> DataFrame:
    """Add ``event_time`` and the first validation ``error``, and convert empty string properties to null.

    A valid timestamp is after the epoch and, if ``latest`` is given, no later than ``latest``.
    """
    text_columns = {
        name: null_if_empty(name)
        for name in EVENT_PROPERTIES
        if name in wire.TEXT_FIELDS
    }
    is_valid_time = (
        F.col("event_ms").between(1, millis(latest))
        if latest
        else F.col("event_ms") > 0
    )
    error = (
        F.when(
            any_of(null_if_empty(name).isNull() for name in _ID_COLUMNS), "missing_id"
        )
        .when(~or_default(is_type(*EVENT_TYPES), False), "unknown_type")
        .when(~or_default(is_valid_time, False), "bad_time")
        .when(
            extract_account_id(F.col("customer_id")) != F.col("account_id"),
            "account_mismatch",
        )
    )
    return events.withColumns(
        {
            **text_columns,
            "event_time": F.when(is_valid_time, from_millis("event_ms")),
            "error": error,
        }
    )


def decode_frames(frames: DataFrame) -> DataFrame:
    """Decode each ``payload`` and add a ``status`` (ok, too_short or malformed). Event fields are null unless ok."""
    record = F.col("record")
    strings = {name: record[name].cast("string") for name in wire.TEXT_FIELDS}
    is_valid = record["well_formed"] & all_of(
        or_default(F.is_valid_utf8(value), True) for value in strings.values()
    )
    status = (
        F.when(or_default(F.length("payload"), 0) <= len(wire.HEADER), "too_short")
        .when(is_valid, "ok")
        .otherwise("malformed")
    )
    fields = {
        name: F.when(F.col("status") == "ok", strings.get(name, record[name]))
        for name in (*EVENT_FIELDS, *EVENT_PROPERTIES)
    }
    decoded = frames.withColumn(
        "record", evaluate_once(wire.decode_record(F.col("payload")))
    )
    return (
        decoded.withColumn("status", evaluate_once(status))
        .withColumns(fields)
        .drop("record")
    )


def decode_valid_events(frames: DataFrame) -> DataFrame:
    """Decode broker messages into events, dropping messages that fail to decode."""
    return (
        decode_frames(frames)
        .filter(F.col("status") == "ok")
        .select(*EVENT_FIELDS, *EVENT_PROPERTIES, "arrived_at")
    )


def fits_wire_format() -> Column:
    """Check that an event has all required fields and a type supported by the wire format."""
    return all_of(F.col(name).isNotNull() for name in EVENT_FIELDS) & is_type(
        *EVENT_TYPES
    )


def encode_messages(events: DataFrame, *, keep_unfit: bool = False) -> DataFrame:
    """Encode each event that fits the wire format as a message keyed by customer id.

    With ``keep_unfit``, unencodable events are retained with a null ``payload``. The input columns are retained
    too, but all except ``event_id`` are null in the encoded rows.
    """
    is_encodable = fits_wire_format()
    message_columns = {
        "message_key": F.col("customer_id"),
        "payload": F.when(is_encodable, wire.encode_record()),
    }
    if keep_unfit:
        event_columns = {
            name: F.when(~is_encodable, F.col(name))
            for name in events.drop("event_id").columns
        }
        return events.withColumns(event_columns | message_columns)
    return (
        events.filter(is_encodable)
        .withColumns(message_columns)
        .select("event_id", *message_columns)
    )
