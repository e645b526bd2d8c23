"""Arithmetic on UTC timestamps stored as TIMESTAMP_NTZ.

Spark's `date_trunc`, `timestamp_diff` and `unix_seconds` first convert these timestamps using the session time zone,
which shifts them around DST transitions. These expressions use only intervals, so the session time zone has no effect.
"""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000

# Default time zone for query start times in reports.
DEFAULT_TIME_ZONE = "Asia/Calcutta"

# The warehouse logs unfinished scans with a placeholder timestamp earlier than this cutoff.
PLACEHOLDER_CUTOFF = datetime(2001, 1, 1)

_EPOCH = datetime(1970, 1, 1)
_SECONDS_BEFORE_EPOCH = int((_EPOCH - datetime.min).total_seconds())


class Horizon(NamedTuple):
    """A lookback window. Months are calendar months, with the day clamped to the end of a shorter month."""

    name: str
    months: int = 0
    hours: int = 0


# Lookback windows for table usage reports: one month, one week, one day, six hours and three hours.
HORIZONS = (
    Horizon("m1", months=1),
    Horizon("w1", hours=7 * 24),
    Horizon("d1", hours=24),
    Horizon("h6", hours=6),
    Horizon("h3", hours=3),
)


def timestamp_literal(ts: datetime | str) -> Column:
    """Build a TIMESTAMP_NTZ literal in UTC. Naive timestamps are assumed to be UTC."""
    parsed = datetime.fromisoformat(ts) if isinstance(ts, str) else ts
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(UTC).replace(tzinfo=None)
    return F.expr(f"TIMESTAMP_NTZ '{parsed.isoformat()}'")


def seconds(num_seconds: int | Column) -> Column:
    """Return an interval of `num_seconds` seconds."""
    return F.expr("INTERVAL 1 SECOND") * num_seconds


def previous_microsecond(ts: Column) -> Column:
    """Subtract one microsecond to convert an exclusive upper bound to an inclusive one."""
    return ts - F.expr("INTERVAL 1 MICROSECOND")


def epoch_seconds(ts: Column) -> Column:
    """Convert to Unix seconds, rounding down. Counting from year 1 keeps the cast from rounding pre-1970 times up."""
    return (ts - timestamp_literal(datetime.min)).cast("bigint") - _SECONDS_BEFORE_EPOCH


def from_epoch_seconds(unix_seconds: Column) -> Column:
    """Convert Unix seconds to a timestamp."""
    return timestamp_literal(_EPOCH) + seconds(unix_seconds)


def period_index(ts: Column, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing `ts`, counted from the Unix epoch."""
    return F.floor(epoch_seconds(ts) / period_seconds)


def floor_time(ts: Column, period_seconds: int) -> Column:
    """Round `ts` down to the start of its fixed-length period."""
    return from_epoch_seconds(period_index(ts, period_seconds) * period_seconds)


def micros_between(start: Column, end: Column) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    return ((end - start).cast("decimal(18,6)") * MICROS_PER_SECOND).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional days."""
    return micros_between(start, end) / (DAY * MICROS_PER_SECOND)


def scan_seconds(start: Column, end: Column) -> Column:
    """Count the second boundaries crossed from `start` to `end`, matching how the warehouse measures scan duration."""
    return epoch_seconds(end) - epoch_seconds(start)


def horizon_start(as_of: Column, horizon: Horizon) -> Column:
    """Return the start of the lookback window ending at `as_of`."""
    start = (
        as_of - F.make_ym_interval(months=F.lit(horizon.months))
        if horizon.months
        else as_of
    )
    return start - seconds(horizon.hours * HOUR) if horizon.hours else start


def to_local_time(ts: Column, time_zone: str = DEFAULT_TIME_ZONE) -> Column:
    """Convert the UTC timestamp `ts` to local time in `time_zone`."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), ts)
