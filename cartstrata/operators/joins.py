"""Skew-aware equi-joins that split hot keys across tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from cartstrata.functions.text import quoted

_ROUTE = "_route"


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can always split a skewed partition.

    Spark splits a hot key only if both inputs come directly from the join's own shuffle and
    nothing downstream relies on that partitioning. A side that was just deduplicated or aggregated
    by the join key breaks this, and the whole hot key silently ends up in one task. Adding a
    derived column to the join key gives the join a partitioning that no other operator shares.

    An inner join can be split on both sides; left, semi and anti joins on the left. There is no
    broadcast hint: Spark broadcasts a side only if its size is under the session's threshold.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    # Almost always true, so it compresses well, but the optimizer cannot constant-fold it.
    derived_key = xxhash64(*map(quoted, join_keys)) != 0
    left, right = (df.withColumn(_ROUTE, derived_key) for df in (left, right))
    if not nulls_match:
        return left.join(right, [*join_keys, _ROUTE], how).drop(_ROUTE)
    right_aliases = {name: f"_their_{i}" for i, name in enumerate([*join_keys, _ROUTE])}
    condition = expr(
        " AND ".join(
            f"{quoted(name)} <=> {alias}" for name, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        _ROUTE, *right_aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Left-join ``lookup_df``, which must have at most one row per key. ``df`` may be skewed."""
    return skew_join(df, lookup_df, on, "left", nulls_match=nulls_match)


def left_join_many(
    parents: DataFrame,
    children: DataFrame,
    on: str,
    child_keys: DataFrame | None = None,
) -> DataFrame:
    """Perform a one-to-many left join where ``children`` may be skewed on the join key.

    Spark cannot split the right side of a left join, so this unions an inner join with the
    unmatched parents. To find those more cheaply, pass ``child_keys``: a DataFrame that has the
    same values of ``on`` as ``children`` and costs less to compute.
    """
    # Null-safe joins push no filter down to the parents, so both joins reuse the same shuffle.
    has_key = col(on).isNotNull()
    matched_df = skew_join(parents, children.where(has_key), on, nulls_match=True)
    distinct_keys = (
        (children if child_keys is None else child_keys)
        .where(has_key)
        .select(on)
        .distinct()
    )
    unmatched_df = skew_join(parents, distinct_keys, on, "left_anti", nulls_match=True)
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)
