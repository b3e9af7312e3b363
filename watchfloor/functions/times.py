"""Microsecond timestamp arithmetic, UTC calendar helpers and strict ISO-8601 parsing.

All functions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    lpad,
    overlay,
    pmod,
    regexp_replace,
    replace,
    timestamp_add,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from watchfloor.functions.numbers import floor_div, int_div

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

Instant = datetime | date | str

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Accepted timezone-aware formats: with seconds, without seconds, and compact (no separators).
_ZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)\z"
_WITH_SECONDS_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?" + _ZONE_PATTERN
_WITHOUT_SECONDS_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d" + _ZONE_PATTERN
_COMPACT_PATTERN = rf"(\d{{4}})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)(?={_ZONE_PATTERN})"


def to_micros(seconds: float) -> int:
    """Convert a non-negative duration from seconds to whole microseconds."""
    if not seconds >= 0:
        raise ValueError(f"a length of time must be 0 seconds or more, got {seconds}")
    return round(seconds * SECOND)


def to_utc(value: Instant) -> datetime:
    """Convert a job parameter to a UTC datetime. Dates and naive values are treated as UTC."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    elif not isinstance(value, datetime):
        value = datetime(value.year, value.month, value.day)
    return (
        value.astimezone(timezone.utc)
        if value.tzinfo
        else value.replace(tzinfo=timezone.utc)
    )


def timestamp_lit(value: Instant) -> Column:
    """Build a timestamp literal from a job parameter."""
    return timestamp_micros(lit(_epoch_micros(value)))


def _epoch_micros(value: Instant) -> int:
    return (to_utc(value) - _EPOCH) // timedelta(microseconds=1)


def add_micros(timestamp: Column | str, micros: int) -> Column:
    """Shift a timestamp by an exact number of microseconds."""
    return timestamp_micros(unix_micros(timestamp) + micros)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return micros_between(start, end) / SECOND


def time_bucket(timestamp: Column | str, width: Column | int) -> Column:
    """Return a timestamp's bucket index, using epoch-aligned buckets of ``width`` microseconds."""
    return floor_div(unix_micros(timestamp), width)


def utc_day(timestamp: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return time_bucket(timestamp, DAY).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(utc_day(timestamp))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of the UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, 0 to 23."""
    return int_div(pmod(unix_micros(timestamp), lit(DAY)), HOUR).cast("int")


def parse_zoned_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 timestamp ending in ``Z`` or an offset. Return null for any other input.

    Spark's cast validates the date and truncates fractional seconds to microseconds, but it also accepts date-only
    values, named zones and padding, and rejects the two short formats. The patterns handle both differences.
    """
    # Nearly all values take the fast path, which costs one regex match and one cast. An offset can only push
    # a timestamp out of the supported range in the first or last year.
    is_fast_path = text.rlike(rf"\A(?!000[01]|9999){_WITH_SECONDS_PATTERN}")
    return when(is_fast_path, text.try_cast("timestamp")).when(
        _is_valid_zoned_timestamp(text), _cast_iso_timestamp(text)
    )


def timestamp_error_reason(text: Column) -> Column:
    """Classify a timestamp that failed to parse as naive (only missing a time zone) or malformed."""
    return when(
        _is_valid_zoned_timestamp(concat(text, lit("Z"))), "naive_timestamp"
    ).otherwise("bad_timestamp")


def _cast_iso_timestamp(text: Column) -> Column:
    return (
        when(text.rlike(rf"\A{_WITH_SECONDS_PATTERN}"), text)
        .when(
            text.rlike(rf"\A{_WITHOUT_SECONDS_PATTERN}"),
            overlay(text, lit(":00"), 17, 0),
        )
        .when(
            text.rlike(rf"\A{_COMPACT_PATTERN}"),
            regexp_replace(text, _COMPACT_PATTERN, "$1-$2-$3T$4:$5:$6"),
        )
        .try_cast("timestamp")
    )


def _is_valid_zoned_timestamp(text: Column) -> Column:
    """Check that the text parses and its year is 1 to 9999, both as written and in UTC."""
    min_micros = _epoch_micros(datetime.min)
    max_micros = _epoch_micros(datetime.max)
    # Compare the distance from the range's midpoint, as ``between`` would duplicate the whole parsing expression.
    in_range = (
        F.abs(unix_micros(_cast_iso_timestamp(text)) * 2 - (min_micros + max_micros))
        <= max_micros - min_micros
    )
    return ~text.startswith("0000") & in_range


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO-8601 in UTC, with six fractional digits, or none for whole seconds."""
    micros = unix_micros(timestamp)
    fraction = pmod(micros, lit(SECOND))
    wall_clock = timestamp_add(
        "MICROSECOND", micros - fraction, lit("1970-01-01").cast("timestamp_ntz")
    )
    fraction_suffix = when(fraction == 0, "").otherwise(
        concat(lit("."), lpad(fraction.cast("string"), 6, "0"))
    )
    return concat(
        replace(wall_clock.cast("string"), lit(" "), lit("T")),
        fraction_suffix,
        lit("Z"),
    )
