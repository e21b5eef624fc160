"""Column expressions for version timestamps, refresh weeks and durations.

All values are computed from the Unix epoch, so results do not depend on the session time zone.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    concat,
    lit,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    translate,
    try_make_timestamp_ntz,
    unix_micros,
    unix_seconds,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_WEEK = 7 * 24 * 3600 * MICROS_PER_SECOND

# Datasets are refreshed on Mondays at 08:00 UTC; this is the first such time after the epoch.
_FIRST_REFRESH_MICROS = (
    int(datetime(1970, 1, 5, 8, tzinfo=UTC).timestamp()) * MICROS_PER_SECOND
)


def as_utc(dt: datetime) -> datetime:
    """Convert `dt` to UTC. Naive datetimes are treated as UTC, not system local time."""
    return dt.replace(tzinfo=UTC) if dt.tzinfo is None else dt.astimezone(UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Return `dt` as a timestamp literal."""
    return lit(as_utc(dt))


def _format_utc(ts: Column | str) -> Column:
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", unix_seconds(ts), epoch).cast("string")


def format_version_timestamp(ts: Column | str) -> Column:
    """Format `ts` in UTC as yyyyMMddHHmmss, which sorts chronologically."""
    return translate(_format_utc(ts), "-: ", "")


def format_iso_timestamp(ts: Column | str) -> Column:
    """Format `ts` in UTC as yyyy-MM-ddTHH:mm:ssZ."""
    return concat(translate(_format_utc(ts), " ", "T"), lit("Z"))


def truncate_to_second(ts: Column | str) -> Column:
    """Truncate `ts` to whole seconds."""
    return timestamp_seconds(unix_seconds(ts))


def is_valid_timestamp(ts_str: Column) -> Column:
    """Check whether a 14-digit string is a valid Gregorian timestamp in year 1 or later."""
    year = substring(ts_str, 1, 4).cast("int")
    month, day, hour, minute, second = (
        substring(ts_str, start, 2).cast("int") for start in (5, 7, 9, 11, 13)
    )
    ts = try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return ts.isNotNull() & (year >= 1) & (second < 60)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in microseconds."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return `end` minus `start` in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def total_micros(micros: Column) -> Column:
    """Sum durations as exact decimals; a bigint would overflow at a few billion typical runs."""
    return F.sum(micros.cast("decimal(28, 0)"))


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity, with no floating-point error."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def ceil_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards positive infinity."""
    return -floor_div(-dividend, divisor)


def week_number(ts: Column | str) -> Column:
    """Return the sequential index of the week containing `ts`. Each week starts at a refresh."""
    return floor_div(unix_micros(ts) - _FIRST_REFRESH_MICROS, MICROS_PER_WEEK)


def week_start(week_index: Column) -> Column:
    """Return the refresh timestamp at which week `week_index` starts."""
    return timestamp_micros(week_index * MICROS_PER_WEEK + _FIRST_REFRESH_MICROS)


def next_refresh(ts: Column | str) -> Column:
    """Return the first refresh timestamp at or after `ts`."""
    return week_start(
        ceil_div(unix_micros(ts) - _FIRST_REFRESH_MICROS, MICROS_PER_WEEK)
    )
