"""Distributed row numbers, running totals and lag/lead for groups too large for one task.

A window sends each group, or the whole table, through a single task. Here the rows are instead
range-partitioned into similarly sized slices, so a large group spans many of them. Each slice is
processed independently and then adjusted by a carry: an aggregate of the group's other slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from cartstrata.sources.scratch import materialize

_SLICE = "_slice"
_POSITION = "_place"
_GLOBAL_GROUP = "_only_group"
_CARRY = "_carry"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROWS_PER_TASK = 1 << 33


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows. Create with :meth:`of`, add columns, then call :meth:`result`."""

    rows: DataFrame
    group_by: tuple[str, ...]
    is_filtered: bool = False

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[Column | str],
        group_by: Sequence[str] = (),
    ) -> OrderedRows:
        """Range-partition and sort the rows. ``order_by`` must not have ties within a group.

        Range boundaries are sampled, so the result is materialized to ensure that every downstream
        step and retried task sees the same slices.
        """
        sort_cols = [*group_by, *order_by]
        helper_cols = {
            _SLICE: spark_partition_id(),
            _POSITION: monotonically_increasing_id(),
            _GLOBAL_GROUP: lit(0),
        }
        partitioned_df = (
            df.repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumns(helper_cols)
        )
        return cls(materialize(partitioned_df), tuple(group_by) or (_GLOBAL_GROUP,))

    def with_row_number(self, name: str) -> OrderedRows:
        """Add a 1-based row number per group. Numbering a whole table needs no further shuffle."""
        if self.is_filtered or self.group_by != (_GLOBAL_GROUP,):
            return self.with_running_sums({name: lit(1)})
        df = self._with_carry({name: count("*")}, F.sum)
        row_number = (
            col(_POSITION) % ROWS_PER_TASK + 1 + coalesce(col(_CARRY)[name], lit(0))
        )
        return self._extended(df, {name: row_number})

    def with_running_sums(self, values: Mapping[str, Column | str]) -> OrderedRows:
        """Add running sums of non-null values per group, up to and including the current row."""
        sums = {name: F.sum(value) for name, value in values.items()}
        window = self._in_slice().rowsBetween(Window.unboundedPreceding, 0)
        running_sums = {
            name: sum_expr.over(window) + coalesce(col(_CARRY)[name], lit(0))
            for name, sum_expr in sums.items()
        }
        return self._extended(self._with_carry(sums, F.sum), running_sums)

    def with_latest(self, name: str, value: Column) -> OrderedRows:
        """Add ``value`` forward-filled with the last non-null value in its group."""
        last_in_slice = max_by(value, when(value.isNotNull(), col(_POSITION)))
        window = self._in_slice().rowsBetween(Window.unboundedPreceding, 0)
        filled_value = coalesce(_last_non_null(value).over(window), col(_CARRY)[name])
        df = self._with_carry({name: last_in_slice}, _last_non_null)
        return self._extended(df, {name: filled_value})

    def with_previous(self, name: str, value: Column) -> OrderedRows:
        """Add the lag of ``value``, which must be non-null. A group's first row gets null."""
        lag_value = coalesce(lag(value).over(self._in_slice()), col(_CARRY)[name])
        df = self._with_carry({name: max_by(value, _POSITION)}, last)
        return self._extended(df, {name: lag_value})

    def with_next(self, name: str, value: Column) -> OrderedRows:
        """Add the lead of ``value``, which must be non-null. A group's last row gets null."""
        lead_value = coalesce(lead(value).over(self._in_slice()), col(_CARRY)[name])
        df = self._with_carry({name: min_by(value, _POSITION)}, last, backwards=True)
        return self._extended(df, {name: lead_value})

    def where(self, condition: Column) -> OrderedRows:
        """Filter rows within their slices, materializing to avoid recomputing earlier steps."""
        return replace(
            self, rows=materialize(self.rows.where(condition)), is_filtered=True
        )

    def result(self) -> DataFrame:
        return self.rows.drop(_SLICE, _POSITION, _GLOBAL_GROUP)

    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(_SLICE, *self.group_by).orderBy(_POSITION)

    def _extended(self, df: DataFrame, columns: dict[str, Column]) -> OrderedRows:
        return replace(self, rows=df.withColumns(columns).drop(_CARRY))

    def _with_carry(
        self,
        agg_exprs: Mapping[str, Column],
        combine: Callable[[Column | str], Column],
        backwards: bool = False,
    ) -> DataFrame:
        """Join each row to the combined aggregates of its group's earlier (or later) slices."""
        slice_aggs = self.rows.groupBy(_SLICE, *self.group_by).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        window = (
            Window.partitionBy(*self.group_by)
            .orderBy(desc(_SLICE) if backwards else _SLICE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        join_key = struct(_SLICE, *self.group_by).alias("_part")
        carry = struct(*(combine(name).over(window).alias(name) for name in agg_exprs))
        carry_df = (
            slice_aggs.select(
                join_key, carry.alias(_CARRY), count("*").over(window).alias("_slices")
            )
            .where("_slices > 0")
            .drop("_slices")
        )
        # Safe to broadcast: only one group can cross each boundary, so it has fewer rows than slices.
        return (
            self.rows.select("*", join_key)
            .join(broadcast(carry_df), "_part", "left")
            .drop("_part")
        )


def _last_non_null(value: Column | str) -> Column:
    return last(value, ignorenulls=True)
