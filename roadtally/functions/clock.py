"""UTC time arithmetic.

Spark's calendar functions depend on the session time zone. These helpers use epoch microseconds
instead, so a job returns the same results in any session.
"""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
WEEK = timedelta(weeks=1)
EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
HOURS_OF_DAY = range(24)

# A datetime or epoch microseconds. Timestamps read from the data always use microseconds,
# because a sensor can report a year outside the range that datetime supports.
TimestampLike = datetime | int

# The epoch fell on a Thursday.
_MONDAY_TO_EPOCH = 3 * DAY


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // MICROSECOND


def to_interval_string(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{to_micros(duration)} microseconds"


def to_utc(ts: datetime) -> datetime:
    """Convert a datetime to UTC, treating naive datetimes as already in UTC."""
    return ts.astimezone(UTC) if ts.tzinfo else ts.replace(tzinfo=UTC)


def epoch_micros(ts: TimestampLike | None) -> int | None:
    """Convert a timestamp to epoch microseconds."""
    return to_micros(to_utc(ts) - EPOCH) if isinstance(ts, datetime) else ts


def utc_midnight(day: date | None) -> datetime | None:
    """Return midnight UTC at the start of the given date."""
    return None if day is None else datetime(day.year, day.month, day.day, tzinfo=UTC)


def timestamp_literal(ts: TimestampLike | None) -> Column:
    """Return a timestamp literal, or a null timestamp for None."""
    return F.timestamp_micros(F.lit(epoch_micros(ts)).cast("long"))


def add_duration(ts: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp; a day is always 24 hours."""
    return F.timestamp_micros(F.unix_micros(ts) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the microseconds from `start` to `end`, negative if `end` is earlier."""
    return F.unix_micros(end) - F.unix_micros(start)


def micros_into_period(ts: Column | str, period: timedelta) -> Column:
    """Return the timestamp's offset in microseconds within its epoch-aligned period."""
    return F.pmod(F.unix_micros(ts), F.lit(to_micros(period)))


def floor_to(ts: Column | str, period: timedelta) -> Column:
    """Round a timestamp down to an epoch-aligned period boundary."""
    return F.timestamp_micros(F.unix_micros(ts) - micros_into_period(ts, period))


def ceil_to(ts: Column | str, period: timedelta) -> Column:
    """Round a timestamp up to an epoch-aligned period boundary."""
    return floor_to(add_duration(ts, period - MICROSECOND), period)


def is_period_boundary(ts: Column | str, period: timedelta) -> Column:
    """Check whether a timestamp falls on an epoch-aligned period boundary."""
    return micros_into_period(ts, period) == 0


def period_number(ts: Column | str, period: timedelta) -> Column:
    """Return the number of periods from the epoch to the timestamp, rounded down."""
    return F.call_function(
        "div", F.unix_micros(floor_to(ts, period)), F.lit(to_micros(period))
    )


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date."""
    return F.date_from_unix_date(period_number(ts, DAY).cast("int"))


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return _units_into_period(ts, DAY, HOUR)


def utc_weekday(ts: Column | str) -> Column:
    """Return the UTC day of the week, 1 for Monday to 7 for Sunday."""
    return _units_into_period(add_duration(ts, _MONDAY_TO_EPOCH), WEEK, DAY) + 1


def is_utc_weekend(ts: Column | str) -> Column:
    """Check whether a timestamp falls on a Saturday or Sunday in UTC."""
    return utc_weekday(ts) >= 6


def week_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its week, Monday 00:00 UTC."""
    return add_duration(
        floor_to(add_duration(ts, _MONDAY_TO_EPOCH), WEEK), -_MONDAY_TO_EPOCH
    )


def format_utc_time(ts: Column | str, *, seconds: bool = False) -> Column:
    """Format the UTC time of day as HH:mm, or as HH:mm:ss if `seconds` is set."""
    parts = [utc_hour(ts), _units_into_period(ts, HOUR, MINUTE)]
    if seconds:
        parts.append(_units_into_period(ts, MINUTE, SECOND))
    padded_parts = [F.lpad(part.cast("string"), 2, "0") for part in parts]
    return F.when(F.isnotnull(ts), F.concat_ws(":", *padded_parts))


def _units_into_period(ts: Column | str, period: timedelta, unit: timedelta) -> Column:
    return F.call_function(
        "div", micros_into_period(ts, period), F.lit(to_micros(unit))
    ).cast("int")
