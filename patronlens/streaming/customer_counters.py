"""Maintain sliding-window counters per customer from broker messages.

Each message is decoded once into a recent-events table stored next to the checkpoint. Its rows do not depend on the
current time. At each clock reading, counters are recomputed for profiles whose events entered or left a window, and
a new version is written for each counter that changed.
"""

from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import cached_property
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from patronlens.domain import PROFILE_KEY, WINDOWS
from patronlens.functions.columns import any_of, or_default
from patronlens.functions.times import timestamp_literal, millis, is_in_window
from patronlens.operators.counter_store import current_counters
from patronlens.operators.counters import counter_changes
from patronlens.operators.events import purchase_amount, decode_valid_events
from patronlens.operators.grouping import union_by_name
from patronlens.operators.joins import KeyFilter
from patronlens.sources.folders import Folder
from patronlens.sources.scratch import materialize, scratch_scope
from patronlens.sources.tables import CUSTOMER_COUNTERS, Table
from patronlens.sources.warehouse import Warehouse
from patronlens.streaming.clock import Clock, ClockLog, time_on, wall_clock
from patronlens.streaming.runner import MicroBatch, await_queries, start_query

# ``first_reading`` is the index of the first clock reading after the event was stored.
RECENT_EVENTS = Table(
    "recent_events",
    """account_id string, customer_id string, event_type string, campaign_id string, product_category string,
    amount double, event_ms bigint, arrived_at timestamp_ntz, first_reading int""",
    sorted_by=("event_ms",),
)
# The counters table plus a ``retired`` tombstone flag, set on zero-valued versions with no events left in the window.
COUNTER_VERSIONS = replace(
    CUSTOMER_COUNTERS, schema=f"{CUSTOMER_COUNTERS.schema}, retired boolean"
)

RETENTION = max(WINDOWS.values())
# The recent-events table is rewritten without expired events once the oldest has been expired for this long.
_EXPIRY_SLACK = timedelta(days=1)


@dataclass(frozen=True)
class CounterStream:
    """Streaming job that writes counters to ``output`` and keeps its state under ``checkpoint``.

    With ``awaits_arrival``, an event counts only once the clock reaches its arrival time, so replaying a backlog
    reproduces the live results. ``writes_zeros`` also records counters that are created or retired with a sum of 0.
    """

    output: Warehouse
    checkpoint: str
    name: str = "customer-counters"
    awaits_arrival: bool = False
    writes_zeros: bool = True

    def start(
        self,
        messages: DataFrame,
        clock: Clock = wall_clock,
        every: timedelta | None = None,
    ) -> StreamingQuery:
        """Update the counters after each batch, and also when idle if ``every`` is set and ``clock`` is callable."""

        def update_counters(batch: MicroBatch) -> None:
            self._store(batch)
            self.advance(batch.reading.time)

        events = self._countable(messages, time_on(clock))
        if every and callable(clock):
            ticks = messages.sparkSession.readStream.load(
                format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
            )
            events = union_by_name(
                events, ticks.select(F.lit(None).cast("bigint").alias("event_ms"))
            )
        return start_query(
            self.name, events, update_counters, self.checkpoint, every, clock
        )

    def catch_up(self, messages: DataFrame, *reading_times: datetime) -> None:
        """Store all new messages, then advance through ``reading_times``, skipping any before the last reading."""
        times = sorted(map(time_on, reading_times))
        await_queries(
            start_query(
                self.name,
                self._countable(messages, times[0]),
                self._store,
                self.checkpoint,
                None,
            )
        )
        for time in times:
            if time >= self._last_time(default=time):
                self.advance(time)

    def advance(self, time: datetime) -> None:
        """Advance the clock monotonically to ``time`` and append the changed counters. Requires no new input."""
        index = len(self._readings)
        with scratch_scope():
            if index:
                self._write_changes(index - 1)
            reading = self._readings.take(
                index, max(time, self._last_time(default=time))
            )
            self._write_changes(index)
            if index:
                self._let_go(reading.time, f"expiry-{index}")

    @cached_property
    def state(self) -> Warehouse:
        return Warehouse(self.output.spark, f"{self.checkpoint}/{self.name}-tables")

    @cached_property
    def _readings(self) -> ClockLog:
        return ClockLog(self.output.spark, f"{self.state.root}/readings")

    def _last_time(self, default: datetime) -> datetime:
        last_reading = self._readings.get(len(self._readings) - 1)
        return last_reading.time if last_reading else default

    def _countable(self, messages: DataFrame, earliest_reading: datetime) -> DataFrame:
        events = decode_valid_events(messages).filter(
            F.col("event_ms") >= millis(earliest_reading - RETENTION)
        )
        return events.withColumn("amount", purchase_amount()).drop(
            "event_id", "email_subject"
        )

    def _store(self, batch: MicroBatch) -> None:
        events = batch.rows.filter(F.col("event_ms").isNotNull())
        self.state.append(
            RECENT_EVENTS,
            events.withColumn("first_reading", F.lit(len(self._readings))),
            batch.label,
        )

    def _write_changes(self, index: int) -> None:
        """Idempotently write a reading's changes. Readings are logged first, so a retry gives the same result."""
        label = f"{self.name}-{Folder(self.output.spark, self.state.root).write_once('id', uuid4().hex)}-{index}"
        if label in self.output.labels(COUNTER_VERSIONS):
            return
        events = self.state.read(RECENT_EVENTS, missing_ok=True)
        if index:
            affected_profiles = (
                events.filter(self._may_have_moved(index))
                .select(*PROFILE_KEY)
                .distinct()
            )
            events = KeyFilter(materialize(affected_profiles)).prefilter(events)
        changes = counter_changes(
            events, self._in_windows(index - 1), self._in_windows(index)
        )
        if not self.writes_zeros:
            changes = changes.filter(or_default("before", 0) != or_default("after", 0))
        versions = changes.select(
            *PROFILE_KEY,
            "metric_name",
            or_default("after", 0.0).alias("metric_value"),
            timestamp_literal(self._readings.get(index).version).alias("computed_at"),
            F.col("after").isNull().alias("retired"),
        )
        self.output.append(COUNTER_VERSIONS, versions, label)

    def _in_windows(self, index: int) -> dict[str, Column]:
        """Return a predicate per window that matches the events counted in it at reading ``index``."""
        if index < 0:
            return dict.fromkeys(WINDOWS, F.lit(False))
        time = self._readings.get(index).time
        is_visible = F.col("first_reading") <= index
        if self.awaits_arrival:
            is_visible &= F.col("arrived_at") <= timestamp_literal(time)
        return {
            name: is_visible & is_in_window(duration, time)
            for name, duration in WINDOWS.items()
        }

    def _may_have_moved(self, index: int) -> Column:
        """Match events that are new or crossed a window boundary, using range predicates that allow data skipping."""
        previous = self._readings.get(index - 1).time
        now = self._readings.get(index).time
        offsets = (timedelta(0), *WINDOWS.values())
        predicates = [
            F.col("event_ms").between(millis(previous - offset), millis(now - offset))
            for offset in offsets
        ]
        if self.awaits_arrival:
            predicates.append(
                F.col("arrived_at").between(
                    timestamp_literal(previous), timestamp_literal(now)
                )
            )
        return (F.col("first_reading") == index) | any_of(predicates)

    def _let_go(self, time: datetime, label: str) -> None:
        events = self.state.read(RECENT_EVENTS, missing_ok=True)
        if not events.filter(
            F.col("event_ms") < millis(time - RETENTION - _EXPIRY_SLACK)
        ).isEmpty():
            self.state.replace(
                RECENT_EVENTS,
                events.filter(F.col("event_ms") >= millis(time - RETENTION)),
                label,
            )


def counters(output: Warehouse) -> DataFrame:
    """Return the latest version of each counter, excluding retired counters."""
    latest = current_counters(output.read(COUNTER_VERSIONS, missing_ok=True))
    return latest.filter(~or_default("retired", False)).drop("computed_at", "retired")
