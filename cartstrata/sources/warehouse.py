"""A layered warehouse of Parquet tables with atomic commits.

Spark's overwrite mode deletes the old data before the new data exists. Here every write goes to a
new folder and is then committed by a small numbered JSON manifest that lists the table's paths::

    <warehouse>/<layer>/<table>/load-<id>/part-*.parquet
    <warehouse>/<layer>/<table>/_versions/0000000007.json

Readers use the latest version, so they never see a failed or partial write. Published files are
immutable and are retained until expired. Each table expects one writer at a time.
"""

from __future__ import annotations

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import asdict, dataclass
from posixpath import dirname
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, struct
from pyspark.sql.types import StructType

from cartstrata.functions.text import quoted
from cartstrata.operators.joins import join_lookup, skew_join
from cartstrata.operators.screening import bloom_split
from cartstrata.sources.scratch import COMPRESSION, create_scratch_folder, staged
from cartstrata.sources.storage import StorageEntry, OwnedFolder, Storage

log = logging.getLogger(__name__)

BRONZE = "bronze"
SILVER = "silver"
GOLD = "gold"
AUDIT = "audit"
STATE = "state"
LAYERS = (BRONZE, SILVER, GOLD, AUDIT, STATE)

SMALL_FILE_BYTES = 8 << 20

_PARTITION = "partition_value"
_FILE = "_file"


class MissingTableError(LookupError):
    """The table has never been published."""


class CommitLog:
    """A folder of sequentially numbered JSON entries, where the latest is the current state."""

    def __init__(self, storage: Storage, folder: str):
        self._storage = storage
        self._folder = folder
        self._seen = 0

    def latest(self) -> dict | None:
        if not self._seen:
            names = [entry.name for entry in self._storage.entries(self._folder)]
            self._seen = int(names[-1].removesuffix(".json")) if names else 0
        while self._storage.exists(self._entry_path(self._seen + 1)):
            self._seen += 1
        if not self._seen:
            return None
        return json.loads(self._storage.read_text(self._entry_path(self._seen)))

    def add(self, entry: dict) -> None:
        """Commit an entry under its ``number``; fail if another writer already used that number."""
        self._storage.create_text(self._entry_path(entry["number"]), json.dumps(entry))

    def _entry_path(self, number: int) -> str:
        return f"{self._folder}/{number:010d}.json"


@dataclass(frozen=True)
class Version:
    """A published table snapshot. ``paths`` are folders or files relative to the table's folder."""

    number: int
    paths: list[str]
    schema: dict
    rows_written: int
    label: str | None
    partition_by: str | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)


_UNPUBLISHED = Version(number=0, paths=[], schema={}, rows_written=0, label=None)


class ExpiryResult(NamedTuple):
    """The bytes freed by expiring a table, and the superseded paths left from earlier runs."""

    bytes_freed: int
    paths_left: list[str]


class Table:
    """A versioned warehouse table. Every write logs and records its row count.

    A write may carry a ``label``, an idempotency key that identifies its run or micro-batch. If the
    current version already has that label, the write is a replay after a restart and is skipped.
    """

    def __init__(self, warehouse: Warehouse, layer: str, name: str):
        self.spark = warehouse.spark
        self.name = f"{layer}.{name}"
        self.folder = f"{warehouse.root}/{layer}/{name}"
        self._storage = warehouse.storage
        self._journal = CommitLog(warehouse.storage, f"{self.folder}/_versions")

    def version(self) -> Version:
        entry = self._journal.latest()
        return Version(**entry) if entry else _UNPUBLISHED

    def exists(self) -> bool:
        return self.version().number > 0

    def holds(self, label: str | None) -> bool:
        """Return whether the current version has this label."""
        return label is not None and label == self.version().label

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, or some of its partitions. Later writes don't affect it."""
        version = self._published()
        paths = [
            p
            for p in version.paths
            if partitions is None or _parse_partition_value(p) in partitions
        ]
        return self._scan(paths, version.columns)

    def read_or_empty(
        self, template_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table if it exists, or return no rows with the schema of ``template_df``."""
        return (
            self.read(partitions)
            if self.exists()
            else self._scan([], template_df.schema)
        )

    def read_storage(self) -> DataFrame:
        """Read all data files in the table's folder, including superseded ones."""
        reader = self.spark.read.schema(self._published().columns)
        return reader.parquet(self.folder, recursiveFileLookup=True)

    def replace(
        self,
        rows: DataFrame,
        *,
        label: str | None = None,
        check: Callable[[DataFrame], object] | None = None,
        unless_empty: bool = False,
    ) -> int:
        """Overwrite the table and return the number of rows written.

        ``check`` validates the written data before the commit, and may raise to abort it. With
        ``unless_empty``, an empty write leaves an existing table unchanged.
        """
        if self.holds(label):
            return self.version().rows_written
        return self._publish(self.version(), rows, [], label, None, check, unless_empty)

    def revise(self, rows: DataFrame) -> None:
        """Overwrite the table but keep its label, so the write that set it isn't applied again."""
        base_version = self._published()
        self._publish(
            base_version, rows, [], base_version.label, base_version.partition_by
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        partition_by: str,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given ``partitions``, or all, with one folder per partition value."""
        base_version = self.version()
        retained_paths = (
            []
            if partitions is None
            else [
                p
                for p in base_version.paths
                if _parse_partition_value(p) not in partitions
            ]
        )
        self._publish(base_version, rows, retained_paths, None, partition_by)

    def append(
        self,
        rows: DataFrame,
        *,
        label: str | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Append rows and return them as stored. A replay returns the rows originally written."""
        if not self.holds(label):
            base_version = self.version()
            self._publish(base_version, rows, base_version.paths, label, partition_by)
        version = self.version()
        load_folder = version.paths[-1].split("/")[0] if version.rows_written else None
        return self._scan([load_folder] if load_folder else [], version.columns)

    def merge(
        self,
        changes: DataFrame,
        key_columns: Sequence[str],
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        *,
        label: str | None = None,
    ) -> None:
        """Merge changes into a table with one row per key, using null-safe key matching.

        ``merge_fn(existing_df, changes)`` receives the existing rows whose keys appear in
        ``changes``, and returns one row per key in ``changes``. Unchanged rows are skipped, new
        keys go to new files, and a file is rewritten only if one of its rows changes.
        """
        if self.holds(label):
            return
        base_version = self.version()
        if not base_version.number:
            self._publish(
                base_version,
                merge_fn(self._scan([], changes.schema), changes),
                [],
                label,
                None,
            )
            return

        columns = list(map(quoted, base_version.columns.names))
        change_keys = changes.select(*key_columns).distinct()
        possible_matches, _ = bloom_split(self._with_files(), changes, key_columns)
        with staged(
            skew_join(
                possible_matches, change_keys, key_columns, "semi", nulls_match=True
            )
        ) as existing_df:
            old_values_df = existing_df.select(
                *key_columns, _FILE, struct(*columns).alias("_old")
            )
            merged_df = join_lookup(
                merge_fn(existing_df.drop(_FILE), changes),
                old_values_df,
                key_columns,
                nulls_match=True,
            )
            changed_df = merged_df.where(
                ~struct(*columns).eqNullSafe(col("_old"))
            ).drop("_old")
            with staged(changed_df) as upserts_df:

                def apply_upserts(rows: DataFrame) -> DataFrame:
                    updated_keys = upserts_df.where(isnotnull(_FILE)).select(
                        *key_columns
                    )
                    candidates_df, unmatched_df = bloom_split(
                        rows, updated_keys, key_columns
                    )
                    retained_df = skew_join(
                        candidates_df,
                        updated_keys,
                        key_columns,
                        "anti",
                        nulls_match=True,
                    )
                    return unmatched_df.unionByName(retained_df).unionByName(
                        upserts_df.drop(_FILE)
                    )

                self._rewrite(
                    base_version, _list_data_files(upserts_df), apply_upserts, label
                )

    def upsert(
        self, rows: DataFrame, key_columns: Sequence[str], *, label: str | None = None
    ) -> None:
        """Insert the rows, one per key, replacing any existing rows with the same keys."""
        self.merge(rows, key_columns, lambda existing_df, changes: changes, label=label)

    def delete(self, key_dfs: Sequence[DataFrame]) -> None:
        """Atomically delete the rows that match a value in any of the single-column ``key_dfs``.

        Each is matched against the table column of the same name, and nulls never match. Only files
        with matching rows are rewritten, and only rows that pass the Bloom filter are shuffled.
        """
        base_version = self._published()
        affected_files = set()
        for key_df in key_dfs:
            candidates_df, _ = bloom_split(self._with_files(), key_df, key_df.columns)
            affected_files |= _list_data_files(
                skew_join(candidates_df, key_df, key_df.columns, "semi")
            )

        def apply_deletes(rows: DataFrame) -> DataFrame:
            candidates_df = rows.limit(0)
            for key_df in key_dfs:
                possible_matches, rows = bloom_split(rows, key_df, key_df.columns)
                candidates_df = candidates_df.unionByName(possible_matches)
            for key_df in key_dfs:
                candidates_df = skew_join(candidates_df, key_df, key_df.columns, "anti")
            return rows.unionByName(candidates_df)

        if affected_files:
            self._rewrite(base_version, affected_files, apply_deletes)

    def compact(self) -> None:
        """Compact each partition's small files into larger ones without changing any rows."""
        base_version = self._published()
        files = (file for path in base_version.paths for file in self._entries(path))
        small_files = [
            _to_relative_path(file.path)
            for file in files
            if file.size < SMALL_FILE_BYTES
        ]
        counts_by_partition = Counter(map(_parse_partition_value, small_files))
        if files_to_compact := {
            file
            for file in small_files
            if counts_by_partition[_parse_partition_value(file)] > 1
        }:
            self._rewrite(
                base_version, files_to_compact, lambda rows: rows.hint("rebalance")
            )

    def superseded(self) -> list[str]:
        """Return the full paths of loads, partitions and files not in the current version."""
        current_paths = set(self._published().paths)
        # A path has at most three levels: load, partition and file.
        ancestor_paths = {
            ancestor
            for path in current_paths
            for ancestor in (dirname(path), dirname(dirname(path)))
        }

        def find_unreferenced(paths: list[str]) -> Iterator[str]:
            for path in paths:
                if path in ancestor_paths:
                    yield from find_unreferenced(self._children(path))
                elif path not in current_paths:
                    yield f"{self.folder}/{path}"

        names = [entry.name for entry in self._storage.entries(self.folder)]
        return list(
            find_unreferenced([name for name in names if name.startswith("load-")])
        )

    def expire(self) -> ExpiryResult:
        """Delete the superseded files written by this run. Readers of older versions will fail.

        The library only deletes files that it created in the current run, so superseded files
        from earlier runs are reported for their owner to remove.
        """
        bytes_freed, remaining_paths = 0, []
        for path in self.superseded():
            size = self._storage.size(path)
            if self._storage.remove_own(path):
                bytes_freed += size
            else:
                remaining_paths.append(path)
        if remaining_paths:
            log.warning(
                "%s: %d superseded paths of earlier runs remain",
                self.name,
                len(remaining_paths),
            )
        return ExpiryResult(bytes_freed, remaining_paths)

    def _published(self) -> Version:
        version = self.version()
        if not version.number:
            raise MissingTableError(
                f"{self.name} has not been loaded into {self.folder}"
            )
        return version

    def _scan(self, paths: Sequence[str], schema: StructType) -> DataFrame:
        if not paths:
            # limit(0) tells the optimizer that the relation is empty, so it can eliminate joins.
            return self.spark.createDataFrame([], schema).limit(0)
        full_paths = (f"{self.folder}/{path}" for path in paths)
        return self.spark.read.schema(schema).parquet(
            *full_paths, recursiveFileLookup=True
        )

    def _with_files(self) -> DataFrame:
        has_files = bool(self._published().paths)
        file_path = (
            col("_metadata.file_path") if has_files else lit(None).cast("string")
        )
        return self.read().withColumn(_FILE, file_path)

    def _rewrite(
        self,
        base_version: Version,
        files: set[str],
        transform: Callable[[DataFrame], DataFrame],
        label: str | None = None,
    ) -> None:
        """Apply ``transform`` to the rows in ``files`` and publish the result in their place."""
        existing_df = self._scan(sorted(files), base_version.columns)
        rows = transform(existing_df).select(*map(quoted, existing_df.columns))
        retained_paths = self._paths_without(base_version.paths, files)
        self._publish(
            base_version,
            rows,
            retained_paths,
            label or base_version.label,
            base_version.partition_by,
        )

    def _paths_without(self, paths: Sequence[str], files: set[str]) -> list[str]:
        """Exclude ``files`` from ``paths``, expanding affected folders to their remaining files."""
        affected_folders = {dirname(file) for file in files}
        path_groups = [
            self._children(path) if path in affected_folders else [path]
            for path in paths
        ]
        return [path for group in path_groups for path in group if path not in files]

    def _children(self, path: str) -> list[str]:
        return [_to_relative_path(entry.path) for entry in self._entries(path)]

    def _entries(self, path: str) -> list[StorageEntry]:
        return self._storage.entries(f"{self.folder}/{path}")

    def _publish(
        self,
        base_version: Version,
        rows: DataFrame,
        retained_paths: list[str],
        label: str | None,
        partition_by: str | None,
        check: Callable[[DataFrame], object] | None = None,
        unless_empty: bool = False,
    ) -> int:
        if retained_paths and _column_types(rows.schema) != _column_types(
            base_version.columns
        ):
            raise ValueError(
                f"The columns of {self.name} differ from {rows.schema.simpleString()}"
            )
        if retained_paths and partition_by != base_version.partition_by:
            raise ValueError(
                f"{self.name} is partitioned by {base_version.partition_by}"
            )

        load_folder = OwnedFolder(self.spark, self.folder, "load")
        try:
            rows_written = _write(rows, load_folder.path, partition_by)
            added_paths = (
                self._children(load_folder.name) if partition_by else [load_folder.name]
            )
            if check:
                check(self._scan(added_paths, rows.schema))
        except Exception:
            load_folder.remove()
            raise
        if unless_empty and base_version.number and not rows_written:
            load_folder.remove()
            return 0

        schema = rows.schema.jsonValue()
        version = Version(
            base_version.number + 1,
            retained_paths + added_paths,
            schema,
            rows_written,
            label,
            partition_by,
        )
        self._journal.add(asdict(version))
        log.info(
            "%s: wrote %d rows as version %d", self.name, rows_written, version.number
        )
        return rows_written


class Warehouse:
    """A root folder of table layers, each created on first write.

    Without a ``root``, the warehouse is temporary and is deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        root = root or create_scratch_folder(spark, "warehouse")
        self.spark = spark
        self.storage = Storage(spark, root)
        self.root = self.storage.absolute(root)

    def is_in_use(self) -> bool:
        """Return whether the bronze, silver or gold layer exists."""
        return any(
            self.storage.exists(f"{self.root}/{layer}")
            for layer in (BRONZE, SILVER, GOLD)
        )

    def refreshes(self) -> CommitLog:
        return CommitLog(self.storage, f"{self.root}/_refreshes")

    def table(self, layer: str, name: str) -> Table:
        return Table(self, layer, name)

    def tables(self, layer: str) -> dict[str, Table]:
        """Return the published tables of a layer, keyed by name."""
        names = [entry.name for entry in self.storage.entries(f"{self.root}/{layer}")]
        return {
            name: table for name in names if (table := self.table(layer, name)).exists()
        }

    def all_tables(self) -> list[Table]:
        return [table for layer in LAYERS for table in self.tables(layer).values()]


def _write(rows: DataFrame, path: str, partition_by: str | None) -> int:
    """Write Parquet to a new, empty folder and return the row count observed during the write."""
    if partition_by:
        # Partitioning by a copy keeps the column in the files, so each folder is self-contained.
        # Rebalancing produces few files per partition while still splitting large partitions.
        rows = rows.withColumn(_PARTITION, col(partition_by)).hint(
            "rebalance", _PARTITION
        )
    observation = Observation()
    writer = rows.observe(observation, count("*").alias("rows")).write.mode("append")
    writer.parquet(
        path, partitionBy=_PARTITION if partition_by else None, compression=COMPRESSION
    )
    return observation.get["rows"]


def _list_data_files(rows: DataFrame) -> set[str]:
    """Return the relative paths of the data files that contain the rows.

    At most one path per data file is collected to the driver, as in Spark's own file listing.
    """
    return set(
        map(
            _to_relative_path,
            rows.select(_FILE).dropna().distinct().toArrow()[_FILE].to_pylist(),
        )
    )


def _to_relative_path(path: str) -> str:
    """Convert a full path to the form stored in a version, which starts at the load folder."""
    return path[path.rindex("/load-") + 1 :]


def _parse_partition_value(path: str) -> str:
    return path.partition(f"/{_PARTITION}=")[2].split("/")[0]


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
