"""UTC time arithmetic that is independent of the session time zone.

Tables store either epoch milliseconds or UTC timestamps without a time zone. A naive ``datetime`` is treated as UTC.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronlens.functions.columns import ColumnOrName, as_column
from patronlens.functions.numbers import floor_div

EPOCH = datetime(1970, 1, 1)
HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def to_naive_utc(dt: datetime) -> datetime:
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def millis(value: datetime | timedelta) -> int:
    """Convert a datetime to epoch milliseconds, or a timedelta to milliseconds."""
    duration = to_naive_utc(value) - EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(milliseconds=1)


def timestamp_literal(dt: datetime) -> Column:
    """Return a UTC ``timestamp_ntz`` literal for comparison with stored timestamps."""
    return F.lit(to_naive_utc(dt).isoformat()).cast("timestamp_ntz")


def to_seconds(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch seconds, truncating the fraction. Much cheaper than :func:`to_millis`."""
    return (as_column(timestamp) - timestamp_literal(EPOCH)).cast("bigint")


def to_millis(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to epoch milliseconds, rounding down."""
    seconds = (as_column(timestamp) - timestamp_literal(EPOCH)).cast("decimal(18,6)")
    return F.floor(seconds * 1000).cast("bigint")


def from_millis(epoch_ms: ColumnOrName) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    epoch_ms = as_column(epoch_ms)
    in_range = epoch_ms.between(millis(datetime.min), millis(datetime.max))
    return from_millis_unchecked(F.when(in_range, epoch_ms))


def from_millis_unchecked(epoch_ms: Column) -> Column:
    """Like :func:`from_millis`, but without the range check. Values must fit in a timestamp."""
    return F.timestamp_add("MILLISECOND", epoch_ms, timestamp_literal(EPOCH))


def is_in_window(
    duration: timedelta, as_of: datetime, epoch_ms: ColumnOrName = "event_ms"
) -> Column:
    """Check whether ``epoch_ms`` is between ``as_of - duration`` and ``as_of``, inclusive."""
    return as_column(epoch_ms).between(millis(as_of - duration), millis(as_of))


def to_epoch_day(epoch_ms: ColumnOrName = "event_ms") -> Column:
    """Convert epoch milliseconds to UTC days since the epoch."""
    return floor_div(epoch_ms, DAY_MS)


def day_to_date(epoch_day: ColumnOrName) -> Column:
    return F.date_from_unix_date(as_column(epoch_day).cast("int"))


def calendar_days_since(epoch_ms: ColumnOrName, as_of: datetime) -> Column:
    """Return the number of UTC calendar days from ``epoch_ms`` to ``as_of``."""
    return millis(as_of) // DAY_MS - to_epoch_day(epoch_ms)


def month_key(timestamp: ColumnOrName) -> Column:
    """Format the timestamp as ``yyyyMM``."""
    date = as_column(timestamp).cast("date")
    return F.lpad((F.year(date) * 100 + F.month(date)).cast("string"), 6, "0")


def parse_iso_millis(text: ColumnOrName) -> Column:
    """Parse an ISO-8601 timestamp with ``Z`` or an offset into epoch milliseconds. Return null for other input."""
    text = as_column(text)
    with_seconds = F.regexp_replace(text, r"(T\d\d:\d\d)(?=[Z+-])", "$1:00")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN),
        F.unix_millis(with_seconds.try_cast("timestamp")),
    )
