"""Column expressions for birthdays, ages and calendar periods. All timestamps are ``timestamp_ntz`` in UTC."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    hour,
    instr,
    left,
    octet_length,
    rpad,
    substring,
    timestamp_add,
    weekday,
    when,
    year,
)

# A date, optionally followed by a time with up to seven fractional digits and a UTC offset of at most 14 hours.
BIRTHDAY_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d"
    r"(?:[T ](?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,7})?"
    r"(?:Z|[+-](?:(?:0\d|1[0-3]):[0-5]\d|14:00))?)?\z"
)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _has_offset(text: Column) -> Column:
    return (octet_length(text) > len("YYYY-MM-DD hh:mm:ss")) & (
        substring(text, -3, 1) == ":"
    )


def _parse_offset_minutes(text: Column) -> Column:
    """Parse a trailing ``+hh:mm`` or ``-hh:mm`` offset into signed minutes."""
    sign = when(substring(text, -6, 1) == "-", -1).otherwise(1)
    hours = substring(text, -5, 2).try_cast("int")
    minutes = substring(text, -2, 2).try_cast("int")
    return sign * (hours * 60 + minutes)


def offset_minutes(text: Column) -> Column:
    """Return the signed UTC offset of a valid birthday string in minutes, or 0 if it has none."""
    return when(_has_offset(text), _parse_offset_minutes(text)).otherwise(0)


def birthday_to_utc(text: Column) -> Column:
    """Parse a birthday string into a UTC timestamp truncated to microseconds, or null if invalid.

    Spark's cast alone is more permissive and drops the offset. Applying an offset can only push a
    timestamp outside years 1 to 9999 from one of those two years, so only they are range-checked.
    """
    local_ts = left(text, octet_length(text) - len("+hh:mm")).try_cast("timestamp_ntz")
    utc_ts = timestamp_add("MINUTE", -_parse_offset_minutes(text), local_ts)
    in_range = ~substring(text, 1, 4).isin("0001", "9999") | year(utc_ts).between(
        1, 9999
    )
    parsed_ts = when(~_has_offset(text), text.try_cast("timestamp_ntz")).when(
        in_range, utc_ts
    )
    return when(text.rlike(BIRTHDAY_PATTERN), parsed_ts)


def as_of_year(as_of: date | None) -> int:
    """Return the reference year for age calculations, defaulting to the current UTC year."""
    return (as_of or datetime.now(timezone.utc)).year


def age(birthday: Column | str, as_of: date | None = None) -> Column:
    """Compute age as a calendar-year difference, not completed years. Negative for a future birth year."""
    return as_of_year(as_of) - year(birthday)


def format_timestamp(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DD hh:mm:ss``, adding six fractional digits only if the fraction is nonzero."""
    text = timestamp.cast("string")
    dot_pos = instr(text, ".")
    return when(dot_pos > 0, rpad(text, dot_pos + 6, "0")).otherwise(text)


def week_start(timestamp: Column) -> Column:
    """Return the Monday of the timestamp's week. Avoids ``date_trunc``, which uses the session time zone."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))


def hour_start(timestamp: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_add(
        "HOUR", hour(timestamp), timestamp.cast("date").cast("timestamp_ntz")
    )


def to_micros(timestamp: Column) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch without losing precision."""
    seconds = (timestamp - expr(_EPOCH)).cast("decimal(19, 6)")
    return (seconds * 1_000_000).cast("bigint")


def from_micros(micros: Column) -> Column:
    """Convert epoch microseconds to a timestamp. Inverse of :func:`to_micros`."""
    return timestamp_add("MICROSECOND", micros.cast("bigint"), expr(_EPOCH))
