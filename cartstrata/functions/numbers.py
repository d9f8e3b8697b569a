"""Numeric parsing and arithmetic.

Monetary values stay decimal until they are reported. A sum of doubles depends on row order, so it
is non-deterministic and could change how ties between customers or categories are resolved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide, when

from cartstrata.functions.text import as_column

AMOUNT_TYPE = "decimal(28,6)"
TOTAL_TYPE = "decimal(38,6)"

_NUMBER_PATTERN = (
    r"\A\s*+[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?0*[0-9]{1,3})?\s*+\z"
)


def is_number(text: Column | str) -> Column:
    """Check whether the text is a decimal number. ``12,90``, ``R$ 5`` and ``NaN`` are not."""
    return as_column(text).rlike(_NUMBER_PATTERN)


def read_number(text: Column | str, data_type: str = AMOUNT_TYPE) -> Column:
    """Parse text as a number, returning null if it is invalid or overflows ``data_type``."""
    text = as_column(text)
    return when(is_number(text), text.try_cast(data_type))


def parse_review_score(text: Column | str) -> Column:
    """Parse a review score as an integer; null unless the text is exactly one of ``1`` to ``5``."""
    text = as_column(text)
    return when(text.isin("1", "2", "3", "4", "5"), text.try_cast("int"))


def item_total(price: Column | str, freight: Column | str) -> Column:
    """Return price plus freight, treating nulls as 0."""
    return coalesce(price, lit(0)) + coalesce(freight, lit(0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )
