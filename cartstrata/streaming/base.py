"""Base class and shared helpers for streaming jobs.

These jobs accept arbitrarily late data, so no watermark could bound a state store. Their state is
instead kept in warehouse tables, where it can grow with the data and be queried, and each
micro-batch is an ordinary batch job with map-side aggregation and splittable joins. History is
partitioned by week, and a batch reads only the partitions its rows need, however late they arrive.

On restart, Spark replays the last micro-batch. Every write carries the batch's label, so tables
that already committed it are skipped. A job with several tables first logs the batch's new rows
and derives the other tables from that log entry, so a replay applies exactly the same changes.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import floor, unix_date
from pyspark.sql.streaming import StreamingQuery

from cartstrata.functions.times import truncate_to_day
from cartstrata.schema import SourceTable
from cartstrata.sources.warehouse import Table, Warehouse

BYTES_PER_BATCH = 64 << 30
BATCHES_PER_COMPACTION = 25
WEEK = "week"


def read_feed(
    spark: SparkSession,
    folder: str,
    table: SourceTable,
    bytes_per_batch: int = BYTES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from a folder using the table's declared schema."""
    reader = spark.readStream.schema(table.ddl).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    return reader.parquet(folder)


def epoch_week(timestamp: Column | str) -> Column:
    """Return the number of weeks since the Unix epoch, so that consecutive weeks differ by 1."""
    return floor(unix_date(truncate_to_day(timestamp)) / 7)


def collect_week_partitions(rows: DataFrame, margin: int = 0) -> set[str]:
    """Return the rows' week partitions, plus ``margin`` weeks on either side.

    The collect is safe because its size is bounded by the number of calendar weeks.
    """
    weeks = rows.select(WEEK).distinct().collect()
    return {
        str(week + offset) for (week,) in weeks for offset in range(-margin, margin + 1)
    }


class StreamJob(ABC):
    """A streaming job that updates warehouse tables and stores its checkpoint in the warehouse."""

    name: str

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._tables: list[Table] = []

    def table(self, layer: str, name: str) -> Table:
        """Register a table that this job writes and periodically compacts."""
        self._tables.append(self.warehouse.table(layer, name))
        return self._tables[-1]

    def start(
        self, stream_df: DataFrame, every: str | None = None, expire: bool = False
    ) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        ``every`` is the trigger interval, such as "1 minute". Without it, the query processes all
        available data and stops.

        With ``expire``, each batch first deletes the superseded files written by this run, so
        storage use stays close to the tables' size. Readers must then finish before the next batch.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            stream_df.writeStream.foreachBatch(partial(self._on_batch, expire=expire))
            .option("checkpointLocation", f"{self.warehouse.root}/_streams/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, blocking until done."""
        self.start(stream_df).awaitTermination()

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables, passing ``label`` to every write."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main table as of the last completed batch."""

    def _on_batch(self, batch: DataFrame, batch_id: int, expire: bool) -> None:
        for table in self._tables:
            if expire and table.exists():
                table.expire()
        self.apply(batch, f"{self.name} batch {batch_id}")
        if (batch_id + 1) % BATCHES_PER_COMPACTION == 0:
            for table in self._tables:
                table.compact()
