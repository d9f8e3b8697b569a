"""Deduplication and top-N selection per key.

Spark plans a ``row_number`` with a small limit as a ``WindowGroupLimit`` on both sides of the
shuffle. Each map task therefore emits at most that many rows per key, so a hot key with a third of
the table's rows costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number

from cartstrata.operators.screening import key_hash, bloom_split_by_hash
from cartstrata.schema import POSITION


def top_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``limit`` rows per key, ranked from 1. Null is treated as a regular key."""
    rank = row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn(rank_col, rank).where(f"{rank_col} <= {limit:d}")


def keep_first(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str] = (POSITION,)
) -> DataFrame:
    """Deduplicate by key, keeping the first row by ``order_by`` (source order by default).

    Unlike ``dropDuplicates``, the result doesn't depend on how the input is stored or partitioned.
    """
    return top_per_key(rows, key, order_by, 1, "_rank").drop("_rank")


def drop_repeats(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate like :func:`keep_first`, optimized for wide stored tables with few duplicates.

    Only key hashes and potential duplicates are shuffled. The trade-off is that the input is
    scanned three times and must be deterministic.
    """
    duplicate_hashes = (
        rows.groupBy(key_hash(key).alias("hash")).count().where("count > 1")
    )
    candidates_df, unique_df = bloom_split_by_hash(
        rows, duplicate_hashes.select("hash"), key
    )
    return unique_df.unionByName(keep_first(candidates_df, key))
