"""Row-level inspection of any stored table: previews, duplicates and check violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id

from cartstrata.functions.text import quoted
from cartstrata.operators.joins import join_lookup
from cartstrata.operators.reshape import data_columns, union_all
from cartstrata.quality.gate import (
    ROW_VIOLATION_CONDITIONS,
    find_missing_columns,
    add_missing_columns,
)
from cartstrata.quality.keys import has_null, find_exact_duplicates
from cartstrata.schema import (
    EXPORTS,
    MART,
    MART_TYPES,
    PERSON_ID,
    POSITION,
    REJECTED_MART,
)
from cartstrata.sources.scratch import materialize
from cartstrata.sources.warehouse import AUDIT, GOLD, Warehouse

KNOWN_KEYS = {table.name: table.key for table in EXPORTS} | {MART: (PERSON_ID,)}


def inspect_rows(
    df: DataFrame,
    key: Sequence[str],
    conditions: Mapping[str, str] | None = None,
    count: int = 10,
) -> DataFrame:
    """Return each row once per applicable ``finding``, with its key's row count as ``key_rows``.

    The findings are ``preview`` for the ``count`` rows with the smallest fully non-null keys,
    ``key_unique`` for all rows with a duplicate key, ``duplicate_row`` for all but one of each set
    of identical rows, and the name of each SQL condition in ``conditions`` that the row matches.
    Duplicate detection is null-safe.
    """
    columns = list(map(quoted, data_columns(df)))
    key_columns = list(map(quoted, key))
    duplicate_keys = (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("key_rows"))
        .where("key_rows > 1")
    )
    with_counts = join_lookup(
        df.select(*columns), materialize(duplicate_keys), key, nulls_match=True
    )
    # Gold tables have no position column, so assign unique IDs to distinguish identical rows.
    duplicates = with_counts.where("key_rows > 1").withColumn(
        POSITION, monotonically_increasing_id()
    )
    duplicates = materialize(duplicates)
    findings = {
        "preview": with_counts.where(~has_null(key)).orderBy(*key_columns).limit(count),
        "duplicate_row": find_exact_duplicates(duplicates),
        "key_unique": duplicates,
        **{
            name: with_counts.where(condition)
            for name, condition in (conditions or {}).items()
        },
    }
    key_rows = coalesce("key_rows", lit(1)).alias("key_rows")
    return union_all(
        matches.select(lit(name).alias("finding"), key_rows, *columns)
        for name, matches in findings.items()
    )


def inspect_table(
    spark: SparkSession,
    location: str,
    layer: str = GOLD,
    name: str = MART,
    key: Sequence[str] | None = None,
    count: int = 10,
) -> DataFrame:
    """Preview a stored table from any layer and list its duplicate rows and keys.

    ``key`` is required for tables other than the nine exports and the mart.
    """
    df = Warehouse(spark, location).table(layer, name).read()
    return inspect_rows(df, key or KNOWN_KEYS[name], count=count)


def refused_mart_inspection(
    spark: SparkSession, location: str, count: int = 10
) -> DataFrame:
    """Preview the mart last rejected by the quality gate and list the rows failing each check."""
    rejected_mart = Warehouse(spark, location).table(AUDIT, REJECTED_MART).read()
    findings = inspect_rows(
        add_missing_columns(rejected_mart), [PERSON_ID], ROW_VIOLATION_CONDITIONS, count
    )
    return findings.drop(*find_missing_columns(rejected_mart, MART_TYPES))
