"""Archive broker messages to the events table, the source for all jobs that read event history."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from patronlens.operators.events import flatten, unflatten, decode_valid_events
from patronlens.sources.tables import CUSTOMER_EVENTS
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.runner import start_query


def start(
    messages: DataFrame,
    output: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Decode each valid message and append its event exactly once, with its broker arrival time."""
    events = unflatten(decode_valid_events(messages))
    return start_query(
        "event-archive",
        events,
        lambda batch: batch.append(output, CUSTOMER_EVENTS),
        checkpoint,
        every,
    )


def read_archived_events(output: Warehouse) -> DataFrame:
    """Return the archived events with a flattened schema."""
    return flatten(output.read(CUSTOMER_EVENTS, missing_ok=True))
