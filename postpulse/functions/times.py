"""Post timestamp parsing and local date and time conversion.

All functions operate on epoch time, so results are independent of the session time zone.
"""

from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    date_sub,
    find_in_set,
    floor,
    from_utc_timestamp,
    lit,
    pmod,
    raise_error,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR
MICROS_PER_SECOND = 1_000_000

# JSON writer options that preserve microseconds, which Spark drops by default.
JSON_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}

_WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Matches the fixed-width format `Wed Dec 28 17:00:00 +0000 2022`.
_POST_TIME_PATTERN = (
    rf"\A(?:{'|'.join(_WEEKDAYS)}) (?:{'|'.join(_MONTHS)}) \d\d "
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d [+-]\d{4} (?!0000)\d{4}\z"
)


def parse_time_ignoring_offset(text: Column) -> Column:
    """Parse a post timestamp as UTC, ignoring its offset.

    Returns null unless the text matches the format exactly and the date is valid.
    """
    month = find_in_set(substring(text, 5, 3), lit(",".join(_MONTHS))).cast("string")
    date_str = concat_ws("-", substring(text, 27, 4), month, substring(text, 9, 2))
    hour, minute, second = (
        substring(text, pos, 2).try_cast("int") for pos in (12, 15, 18)
    )
    midnight = unix_date(date_str.try_cast("date")).cast("long") * SECONDS_PER_DAY
    epoch_seconds = midnight + hour * SECONDS_PER_HOUR + minute * 60 + second
    return when(text.rlike(_POST_TIME_PATTERN), timestamp_seconds(epoch_seconds))


def parse_post_time(text: Column, strict: bool = False) -> Column:
    """Parse a post timestamp with offset ``+0000``.

    Any other text returns null, or fails the job if ``strict``. Null input always returns null.
    """
    ts = when(substring(text, 21, 5) == "+0000", parse_time_ignoring_offset(text))
    if not strict:
        return ts
    parse_error = raise_error(concat(lit("not a UTC post time: "), text))
    return coalesce(ts, when(text.isNotNull(), parse_error))


def _local_seconds(ts: Column, tz: str) -> Column:
    return unix_seconds(from_utc_timestamp(ts, tz))


def local_date(ts: Column, tz: str) -> Column:
    """Return a timestamp's date in a named time zone or at an offset such as ``+07:00``."""
    return date_from_unix_date(
        floor(_local_seconds(ts, tz) / SECONDS_PER_DAY).cast("int")
    )


def local_hour(ts: Column, tz: str) -> Column:
    """Return a timestamp's hour of day (0-23) in the given time zone."""
    return pmod(floor(_local_seconds(ts, tz) / SECONDS_PER_HOUR), lit(24))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def window_start(ts: Column, seconds: int) -> Column:
    """Return the start of the timestamp's epoch-aligned tumbling window of length ``seconds``."""
    epoch_seconds = unix_seconds(ts)
    return timestamp_seconds(epoch_seconds - pmod(epoch_seconds, lit(seconds)))


def add_seconds(ts: Column, seconds: int) -> Column:
    """Add elapsed seconds to a timestamp, regardless of local clock changes such as DST."""
    return timestamp_micros(unix_micros(ts) + seconds * MICROS_PER_SECOND)


def micros_between(start: Column, end: Column) -> Column:
    """Return the elapsed microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end``, rounded down to whole seconds."""
    return unix_seconds(timestamp_micros(micros_between(start, end)))


def previous_local_day(as_of: datetime, tz: str) -> date:
    """Return the previous calendar day in ``tz`` for a job that runs at ``as_of``."""
    if as_of.tzinfo is None:
        raise ValueError(f"the run time needs a time zone: {as_of}")
    local_tz = datetime.strptime(tz, "%z").tzinfo if tz[0] in "+-" else ZoneInfo(tz)
    return as_of.astimezone(local_tz).date() - timedelta(days=1)
