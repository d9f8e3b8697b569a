"""Test helpers for building small tables and comparing results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from cartstrata.schema import (
    EXPORTS,
    LANDING_FILES,
    ORDER_UPDATES,
    POSITION,
    SourceTable,
)

ALL_TABLES = (*EXPORTS, ORDER_UPDATES, LANDING_FILES)
ARROW_TYPES = {
    "bigint": pa.int64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(
    path: Path, table: SourceTable, rows: Iterable[Sequence | Mapping]
) -> None:
    """Write rows as Parquet. Missing values are null, and positions follow the input order."""
    schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in table.types.items()
    )
    columns = [name for name in schema.names if name != POSITION]
    records = [
        {
            POSITION: position,
            **(row if isinstance(row, Mapping) else dict(zip(columns, row))),
        }
        for position, row in enumerate(rows, start=1)
    ]
    # Write in reverse to catch code that relies on physical row order.
    pq.write_table(pa.Table.from_pylist(records[::-1], schema), path)


def write_exports(folder: Path, **rows: Iterable[Sequence | Mapping]) -> str:
    """Write every source table to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        write_table(folder / f"{table.name}.parquet", table, rows.pop(table.name, []))
    assert not rows, f"unknown tables: {list(rows)}"
    return str(folder)


def duckdb_rows(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as conn:
        for table in ALL_TABLES:
            conn.read_parquet(f"{folder}/{table.name}.parquet").create_view(table.name)
        return conn.sql(sql).to_arrow_table()


def to_sorted_tuples(rows: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples.

    Float columns come last in the sort key so that rounding errors cannot reorder rows.
    """
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    sort_columns = sorted(
        range(table.num_columns), key=lambda i: pa.types.is_floating(table[i].type)
    )
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(row[i] is not None, row[i]) for i in sort_columns]
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding errors."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    schemas = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert schemas[0] == schemas[1], f"{schemas[0]} != {schemas[1]}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(
        to_sorted_tuples(actual), to_sorted_tuples(expected)
    ):
        assert actual_row == expected_row or all(
            map(_approx_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the shuffle bytes written by ``action``.

    Automatic broadcast joins are disabled to simulate large tables.
    """

    def get_total_shuffle_bytes() -> int:
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    initial_bytes = get_total_shuffle_bytes()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        action()
    return get_total_shuffle_bytes() - initial_bytes


@contextmanager
def computed_ahead(
    request: pytest.FixtureRequest, compute: Callable[..., object]
) -> Iterator[Callable[..., object]]:
    """Run ``compute`` concurrently for a module's selected test cases and yield a result getter.

    On tiny tables, job runtime is dominated by Spark scheduling overhead.
    """
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {frozenset(case.items()): pool.submit(compute, **case) for case in cases}
    try:
        yield lambda **case: futures[frozenset(case.items())].result()
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def _approx_equal(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-10)
    return actual == expected
