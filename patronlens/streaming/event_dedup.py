"""Deduplicate redelivered events in the stream."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.domain import PROFILE_KEY, WINDOWS
from patronlens.functions.times import from_millis
from patronlens.operators.events import flatten, unflatten
from patronlens.operators.grouping import aggregate, union_by_name
from patronlens.sources.tables import CUSTOMER_EVENTS, Table
from patronlens.sources.warehouse import SideOutput, Warehouse
from patronlens.streaming.runner import MicroBatch, batch_time, start_query

UNIQUE_EVENTS = Table("unique_events", CUSTOMER_EVENTS.schema)
QUARANTINED_EVENTS = Table(
    "set_aside_events", f"{CUSTOMER_EVENTS.schema}, reason string"
)

MAX_DELAY = max(WINDOWS.values())

# Sort order that determines which duplicate within a batch is kept.
_DEDUP_ORDER = ["arrived_at", "event_ms", "amount", *PROFILE_KEY, "event_type"]
# The ``reason`` on marker rows for previously seen ids. Duplicates of these ids are dropped, not quarantined.
_KNOWN_ID_MARKER = "known_id"


def start(
    events: DataFrame,
    output: Warehouse,
    checkpoint: str,
    every: timedelta | None = None,
) -> list[StreamingQuery]:
    """Append the first occurrence of each event id, and quarantine rows that have no id or arrive too late.

    Events must be in arrival order.
    """
    is_too_late = F.coalesce(
        from_millis("event_ms") < F.col("arrived_at") - MAX_DELAY, F.col("event_ms") < 0
    )
    reason = F.when(F.col("event_id") == "", "missing_id").when(is_too_late, "too_late")
    quarantine = SideOutput(QUARANTINED_EVENTS, F.col("reason").isNotNull())

    def write_unique_events(batch: MicroBatch) -> None:
        batch.append(
            output,
            UNIQUE_EVENTS,
            unflatten(_deduplicate_events(batch.rows)),
            aside=quarantine,
        )

    events_with_markers = _with_known_id_markers(events.withColumn("reason", reason))
    return [
        start_query(
            "event-dedup", events_with_markers, write_unique_events, checkpoint, every
        )
    ]


def _with_known_id_markers(events: DataFrame) -> DataFrame:
    """Add a marker row for each valid event (null ``reason``) whose id was kept by an earlier batch, one per id.

    The state stores only ids and never expires them, because a duplicate can have any event time. This uses an
    aggregation rather than ``dropDuplicates``, which would shuffle all duplicates of an id to one task.
    """
    seen = events.filter(F.col("reason").isNull()).select(
        "event_id", batch_time().alias("seen_at")
    )
    ids = seen.groupBy("event_id").agg(
        (F.min("seen_at") == F.max("seen_at")).alias("is_new")
    )
    return union_by_name(
        events,
        ids.filter(~F.col("is_new")).select(
            "event_id", F.lit(_KNOWN_ID_MARKER).alias("reason")
        ),
    )


def _deduplicate_events(events: DataFrame) -> DataFrame:
    """Keep the first row for each id without a marker, plus all rows that have a quarantine ``reason``.

    Quarantined rows are grouped by their source position, so they are neither merged nor skewed onto one task.
    """
    reason = F.col("reason")
    other_columns = events.drop("event_id", "reason", *_DEDUP_ORDER).columns
    indexed = events.withColumn(
        "_position", F.when(reason != _KNOWN_ID_MARKER, F.monotonically_increasing_id())
    )
    first_row = F.min(F.struct(*_DEDUP_ORDER, *other_columns)).alias("first")
    groups = aggregate(
        indexed, ["event_id", "_position"], first_row, F.max(reason).alias("reason")
    )
    return groups.filter(~reason.eqNullSafe(_KNOWN_ID_MARKER)).select(
        "event_id", "first.*", "reason"
    )


def unique_events(output: Warehouse) -> DataFrame:
    """Return the deduplicated events with a flattened schema."""
    return flatten(output.read(UNIQUE_EVENTS, missing_ok=True))
