"""Timestamp parsing and date arithmetic.

Timestamps are timezone-naive. Unlike ``date_format``, ``date_trunc`` and ``timestampdiff``, these
functions never convert them to the session time zone, so daylight saving cannot shift them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    extract,
    lit,
    make_dt_interval,
    month,
    rpad,
    trunc,
    when,
    year,
)

from cartstrata.functions.text import as_column

SECONDS_PER_DAY = 86_400

# A cast alone would also accept partial dates such as "2024" and silently drop a time zone.
_TIMESTAMP_PATTERN = (
    r"\A\s*+(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d++)?)?\s*+\z"
)


def read_time(text: Column | str) -> Column:
    """Parse ``YYYY-MM-DD[ HH:MM:SS[.fraction]]``; null if invalid. Time defaults to midnight."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def format_timestamp(timestamp: Column | str) -> Column:
    """Format as ``YYYY-MM-DD HH:MM:SS``, with six decimals if there are fractional seconds."""
    text = as_column(timestamp).cast("string")
    padded = rpad(text, len("YYYY-MM-DD HH:MM:SS.ffffff"), "0")
    return when(text.contains("."), padded).otherwise(text)


def exact_seconds(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from start to end, with microsecond precision."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def elapsed_days(start: Column | str, end: Column | str) -> Column:
    """Return the number of 24-hour periods from start to end, floored.

    23:00 to 01:00 the next day is 0, unlike ``datediff``, and minus one hour is -1.
    """
    interval = as_column(end) - as_column(start)
    truncated_days = extract(lit("DAY"), interval)
    return truncated_days - (interval < make_dt_interval(truncated_days)).cast("int")


def fractional_days(start: Column | str, end: Column | str) -> Column:
    return exact_seconds(start, end).cast("double") / SECONDS_PER_DAY


def truncate_to_day(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Return the calendar days from start to end; negative if the end date is earlier."""
    return datediff(truncate_to_day(end), truncate_to_day(start))


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")


def truncate_to_quarter(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's calendar quarter."""
    return trunc(truncate_to_day(timestamp), "quarter")


def month_index(date: Column | str) -> Column:
    """Return an absolute month number, so that consecutive months differ by 1."""
    return year(date) * 12 + month(date)
