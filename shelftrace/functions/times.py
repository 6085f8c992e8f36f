"""Helpers for timezone-naive local timestamps, independent of the session time zone and daylight saving time."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelftrace.functions.numbers import floor_divide

MICROS_PER_DAY = 86_400_000_000
ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?\z"
_FILE_TIMESTAMP_PATTERN = r"(\d{4})(\d\d)(\d\d)_(\d\d)(\d\d)(\d\d)"


def time_literal(value: datetime | None) -> Column:
    """Create a ``timestamp_ntz`` literal. ``lit`` alone would interpret the value in the Python process's time zone."""
    return F.lit(value and value.isoformat()).cast("timestamp_ntz")


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` with a ``T`` or space separator and optional fractional seconds, or return null."""
    return F.regexp_extract(text, _ISO_TIME_PATTERN, 0).try_cast("timestamp_ntz")


def parse_stamp(name: Column) -> Column:
    """Parse the first ``YYYYMMDD_HHMMSS`` timestamp in a file name, or return null if it is missing or invalid."""
    return parse_time(
        F.regexp_replace(
            F.regexp_extract(name, _FILE_TIMESTAMP_PATTERN, 0),
            _FILE_TIMESTAMP_PATTERN,
            "$1-$2-$3 $4:$5:$6",
        )
    )


def format_file_timestamp(time: Column) -> Column:
    """Format a timestamp as ``YYYYMMDD_HHMMSS`` for use in file names."""
    return F.translate(F.substring(time.cast("string"), 1, 19), " -:", "_")


def format_iso(time: Column) -> Column:
    """Format a timestamp as ISO 8601 with a ``T`` separator and no time zone."""
    return F.translate(time.cast("string"), " ", "T")


def calendar_date(time: Column) -> Column:
    """Return the date part of a timestamp."""
    return time.cast("date")


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return F.date_sub(day, F.weekday(day))


def epoch_micros(time: Column) -> Column:
    """Return microseconds since the timezone-naive epoch. ``unix_micros`` would first apply the session time zone."""
    return F.call_function(
        "div",
        time - F.expr("TIMESTAMP_NTZ '1970-01-01'"),
        F.expr("INTERVAL '0.000001' SECOND"),
    )


def time_of_day(time: Column) -> Column:
    """Format the time of day as ``HH:MM:SS.ffffff``."""
    time_part = F.substring_index(time.cast("string"), " ", -1)
    return F.rpad(
        F.when(time_part.contains("."), time_part).otherwise(
            F.concat(time_part, F.lit("."))
        ),
        15,
        "0",
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (end - start).cast("decimal(20,6)")


def whole_days_between(start: Column, end: Column) -> Column:
    """Return the number of 24-hour periods from ``start`` to ``end``, floored so that minus one hour gives -1."""
    return floor_divide(epoch_micros(end) - epoch_micros(start), MICROS_PER_DAY)
