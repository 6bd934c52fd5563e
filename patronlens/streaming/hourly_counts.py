"""Compute rolling-window event counts from a table of hourly aggregates."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.domain import PROFILE_KEY, WINDOWS
from patronlens.functions.numbers import floor_div
from patronlens.functions.times import HOUR_MS, millis
from patronlens.plans.runs import run_label
from patronlens.sources.tables import Table
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.clock import Clock, time_on, wall_clock
from patronlens.streaming.runner import MicroBatch, start_query

# ``hour`` is hours since the epoch. Rows with the same key and hour are partial counts and must be summed.
HOURLY_COUNTS = Table(
    "hourly_counts",
    "account_id string, customer_id string, event_type string, hour bigint, events bigint",
)
RETENTION = max(WINDOWS.values())

_KEY = [*PROFILE_KEY, "event_type"]


def start(
    events: DataFrame,
    output: Warehouse,
    checkpoint: str,
    clock: Clock = wall_clock,
    every: timedelta | None = None,
    batches_per_fold: int = 50,
) -> StreamingQuery:
    """Append each batch's hourly counts, periodically compacting the table and dropping expired hours.

    Expiry is based on ``clock`` rather than event time, so a future-dated event cannot evict other data.
    """

    def write_counts(batch: MicroBatch) -> None:
        min_hour = _epoch_hour(time_on(clock) - RETENTION)
        counts = (
            batch.rows.filter(F.col("event_ms") >= min_hour * HOUR_MS)
            .groupBy(*_KEY, floor_div("event_ms", HOUR_MS).alias("hour"))
            .agg(F.count("*").alias("events"))
        )
        if batch.number % batches_per_fold:
            batch.append(output, HOURLY_COUNTS, counts)
        else:
            stored = output.read(HOURLY_COUNTS, missing_ok=True)
            batch.replace(
                output,
                HOURLY_COUNTS,
                _merge_hourly_counts(counts.unionByName(stored), min_hour),
            )

    # Events expired at startup stay expired, so filter the stream itself to push the predicate down to the source.
    recent = events.filter(
        F.col("event_ms") >= _epoch_hour(time_on(clock) - RETENTION) * HOUR_MS
    ).select(*_KEY, "event_ms")
    return start_query("hourly-counts", recent, write_counts, checkpoint, every)


def expire_hourly_counts(output: Warehouse, as_of: datetime) -> None:
    """Delete hours that are past retention at ``as_of``. Call only while the stream is stopped."""
    stored = output.read(HOURLY_COUNTS, missing_ok=True)
    min_hour = _epoch_hour(as_of - RETENTION)
    if not stored.filter(F.col("hour") < min_hour).isEmpty():
        output.replace(
            HOURLY_COUNTS,
            _merge_hourly_counts(stored, min_hour),
            run_label("expiry", as_of),
            instead_of=stored,
        )


def get_window_counts(output: Warehouse, as_of: datetime) -> DataFrame:
    """Return event counts per profile and event type for each window ending at ``as_of``, truncated to the hour."""
    hour = F.col("hour")
    count_exprs = [
        F.sum(
            F.when(hour >= _epoch_hour(as_of - duration), F.col("events")).otherwise(0)
        ).alias(f"count_{name}")
        for name, duration in WINDOWS.items()
    ]
    stored = output.read(HOURLY_COUNTS, missing_ok=True)
    return (
        stored.filter(
            (hour >= _epoch_hour(as_of - RETENTION)) & (hour < _epoch_hour(as_of))
        )
        .groupBy(*_KEY)
        .agg(*count_exprs)
    )


def _epoch_hour(timestamp: datetime) -> int:
    return millis(timestamp) // HOUR_MS


def _merge_hourly_counts(counts: DataFrame, min_hour: int) -> DataFrame:
    return (
        counts.filter(F.col("hour") >= min_hour)
        .groupBy(*_KEY, "hour")
        .agg(F.sum("events").alias("events"))
    )
