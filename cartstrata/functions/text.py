"""String cleaning and normalization."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    split,
    upper,
    when,
)

# Strings that spreadsheets and data tools write to CSV files to represent null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# The lookbehind keeps matching linear when the text has a long run of internal whitespace.
_OUTER_WHITE_SPACE = r"(?U)\A\s+|(?<!\s)\s++\z"


def quoted(name: str) -> str:
    """Quote a column name for Spark. Header names may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def without_null_words(
    text: Column | str, words: Sequence[str] = NULL_MARKERS
) -> Column:
    """Replace values that exactly match one of ``words`` with null."""
    text = as_column(text)
    # A single literal, split at planning time, is much faster to build than one per marker.
    null_markers = split(lit("\n".join(words)), "\n")
    return when(~array_contains(null_markers, text), text)


def five_digit_zip(text: Column | str) -> Column:
    """Extract the first five consecutive digits, or null. Short zip codes are not padded."""
    return regexp_substr(text, lit("[0-9]{5}"))


def strip_white_space(text: Column | str) -> Column:
    """Strip surrounding Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return regexp_replace(text, _OUTER_WHITE_SPACE, "")


def clean_category(text: Column | str) -> Column:
    """Trim and lowercase a category, preserving accents and internal spaces."""
    return lower(strip_white_space(text))


def normalize_state_code(text: Column | str) -> Column:
    """Trim and uppercase a state code, returning null if it is blank."""
    return nullif(upper(strip_white_space(text)), lit(""))
