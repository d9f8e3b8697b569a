"""Shared aggregate expressions. All support map-side partial aggregation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

from cartstrata.functions.text import as_column


def leading(name: Column | str, by: Column | str) -> Column:
    """Return the non-null ``name`` with the highest ``by``, breaking ties by ascending name."""
    name = as_column(name)
    sort_key = struct((-as_column(by)).alias("behind"), name.alias("name"))
    return F.min(when(name.isNotNull(), sort_key))["name"]


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value``, optionally filtered by ``where``. Return 0 if there is nothing to sum."""
    filtered_value = (
        as_column(value) if where is None else when(where, as_column(value))
    )
    return coalesce(F.sum(filtered_value), lit(0))
