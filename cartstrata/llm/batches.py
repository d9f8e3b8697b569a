"""Helpers for applying NumPy functions to a DataFrame in size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cartstrata.functions.text import quoted
from cartstrata.llm.arrays import is_run_start

Columns = Sequence[np.ndarray | pa.Array | list]

# Small enough for a chunk's temporary arrays to roughly fit in the CPU cache.
CHUNK_BYTES = 1 << 20


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return df.mapInArrow(process_batches, schema)


def flat_map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], tuple[np.ndarray, Columns]],
    ddl: str,
    passthrough_cols: Sequence[str],
    text_col: str = "text",
) -> DataFrame:
    """Flat-map chunks of texts to rows with ``passthrough_cols`` and the columns in ``ddl``.

    ``func`` receives whole texts, with nulls as empty strings, and returns each output row's input
    index along with the new columns. New columns replace passthrough columns of the same name.
    """
    added_schema = StructType.fromDDL(ddl)
    retained_cols = [
        quoted(name)
        for name in passthrough_cols
        if name.lower() not in added_schema.names
    ]
    input_df = df.select(*retained_cols, coalesce(text_col, lit("")))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for *passthrough_arrays, texts in (
            chunk.columns for chunk in split_batches(batches, -1)
        ):
            parent_indices, columns = func(texts)
            yield [
                *(values.take(parent_indices) for values in passthrough_arrays),
                *columns,
            ]

    # mapInArrow rejects some input column names, so rename the columns by position.
    renamed_df = input_df.toDF(*(f"c{i}" for i in range(len(input_df.columns))))
    return map_batches(
        renamed_df,
        process_batches,
        StructType([*input_df.schema.fields[:-1], *added_schema.fields]),
    )


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    ddl: str,
    passthrough_cols: Sequence[str],
    text_col: str = "text",
) -> DataFrame:
    """Like :func:`flat_map_texts`, but with exactly one output row per text."""
    return flat_map_texts(
        df,
        lambda texts: (np.arange(len(texts)), func(texts)),
        ddl,
        passthrough_cols,
        text_col,
    )


def split_batches(
    batches: Iterable[pa.RecordBatch],
    column: int | str,
    target_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``target_bytes`` of ``column``, never splitting a value."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch.column(column)).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(is_run_start(cumulative_bytes // target_bytes)),
                len(batch),
            ]
        ):
            yield batch.slice(start, end - start)
