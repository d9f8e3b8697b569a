"""Materialize intermediate results in shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from cartstrata.session import is_local
from cartstrata.sources.storage import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Snappy, Spark's default, cannot compress IDs and other high-entropy strings.
COMPRESSION = "zstd"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only a local session may leave it unset."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local(spark):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cartstrata-"))
    return spark.sparkContext.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder in shared storage that is deleted when the application exits."""
    folder = OwnedFolder(spark, get_shared_folder(spark), prefix)
    folder.remove_at_exit()
    return folder.path


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to shared storage and read them back to truncate their lineage.

    Unlike a checkpoint, Parquet allows column pruning and gives the planner accurate size stats.
    """
    return _write_and_read(rows, create_scratch_folder(rows.sparkSession, "step"))


def materialize_with_metrics(
    rows: DataFrame, **measures: Column
) -> tuple[DataFrame, dict]:
    """Materialize the rows and compute aggregate metrics in the same pass."""
    observation = Observation()
    metric_columns = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_columns)), observation.get


@contextmanager
def staged(rows: DataFrame, **options: str) -> Iterator[DataFrame]:
    """Materialize the rows for the duration of a ``with`` block.

    The files are deleted on exit so that they don't accumulate during a long run. ``options`` are
    passed to the Parquet writer.
    """
    folder = OwnedFolder(
        rows.sparkSession, get_shared_folder(rows.sparkSession), "step"
    )
    try:
        yield _write_and_read(rows, folder.path, **options)
    finally:
        folder.remove()


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def _write_and_read(rows: DataFrame, folder: str, **options: str) -> DataFrame:
    rows.write.option("compression", COMPRESSION).options(**options).parquet(
        f"{folder}/rows"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")
