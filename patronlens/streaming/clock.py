"""Injectable clock for streaming jobs. Readings are persisted so that replays are deterministic."""

import json
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import SparkSession

from patronlens.functions.times import to_naive_utc
from patronlens.sources.folders import Folder

# A fixed timestamp, or a callable that returns the current time.
Clock = datetime | Callable[[], datetime]


def wall_clock() -> datetime:
    return datetime.now(UTC).replace(microsecond=0)


def time_on(clock: Clock) -> datetime:
    return to_naive_utc(clock() if callable(clock) else clock)


class ClockReading(NamedTuple):
    """A clock time and the ``version`` timestamp for rows written at that time.

    The version is the time truncated to seconds, as in batch jobs, and bumped if needed to be strictly increasing.
    """

    time: datetime
    version: datetime


class ClockLog:
    """Log of a job's clock readings, numbered from 0 and stored in a directory next to its checkpoint."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def __len__(self) -> int:
        return sum(name.isdigit() for name in self._folder.children())

    def get(self, index: int) -> ClockReading | None:
        payload = self._folder.read(str(index))
        return (
            ClockReading(*map(datetime.fromisoformat, json.loads(payload)))
            if payload
            else None
        )

    def take(self, index: int, clock: Clock) -> ClockReading:
        """Return the reading at ``index``, recording it from ``clock`` if it does not exist yet."""
        time, prev = time_on(clock), self.get(index - 1)
        version = max(
            time.replace(microsecond=0),
            prev.version + timedelta(seconds=1) if prev else datetime.min,
        )
        self._folder.write_once(
            str(index), json.dumps([time.isoformat(), version.isoformat()])
        )
        return self.get(index)
