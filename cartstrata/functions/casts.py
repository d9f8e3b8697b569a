"""Strict casts that raise on invalid values instead of returning null, regardless of ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    to_timestamp_ntz,
    when,
)

from cartstrata.functions.numbers import read_number
from cartstrata.functions.text import quoted
from cartstrata.functions.times import read_time


def strict_time(name: str, pattern: str | None = None) -> Column:
    """Parse a string column as a timestamp. Null or empty input gives null; invalid input raises.

    ``pattern`` is a Spark datetime pattern for sources with non-ISO timestamps.
    """
    text = col(quoted(name))
    timestamp = to_timestamp_ntz(text, lit(pattern)) if pattern else read_time(text)
    return when(
        text != "", coalesce(timestamp, _raise_cast_error(name, "timestamp_ntz"))
    )


def strict_cast(name: str, source_type: str, target_type: str) -> Column:
    """Cast a column to the target type, failing the job if a value cannot be converted."""
    value = col(quoted(name))
    if source_type == "string" and target_type == "timestamp_ntz":
        return strict_time(name)
    if source_type == "string" and target_type.startswith(
        ("double", "float", "decimal")
    ):
        converted = read_number(value, target_type)
    else:
        converted = value.try_cast(target_type)
    return when(
        value.isNotNull(), coalesce(converted, _raise_cast_error(name, target_type))
    )


def _raise_cast_error(name: str, target_type: str) -> Column:
    message = lit(f"Column {name} holds a value that is not a readable {target_type}: ")
    return raise_error(concat(message, col(quoted(name)).cast("string")))
