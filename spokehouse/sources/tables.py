"""Tables stored as plain Parquet folders.

Each write is staged in a hidden folder and committed by rename, so an interrupted job leaves the table unchanged.
The folder name includes an ID that makes retries idempotent. No data is overwritten or deleted. Like Spark's own
checkpoints, this relies on atomic folder renames and on one writer per table at a time.
"""

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import expr, regexp_extract
from pyspark.sql.types import StructType

from spokehouse.operators.joins import KeySet
from spokehouse.sources.filesystem import FileSystem, TemporaryFolder
from spokehouse.sources.scratch import cached, scratch_path, scratch_scope
from spokehouse.sources.versions import Version, VersionedFolder, WriteId

_log = logging.getLogger(__name__)
_parse_schema = cache(StructType.fromDDL)


class Partitioning(NamedTuple):
    """A partition column and the SQL expression for its string value, which must be valid in a folder name."""

    column: str = "part"
    expression: str = "'all'"


def partition_by_month(column: str, date_expr: str) -> Partitioning:
    """Partition by the month of a date or wall-clock timestamp, such as ``2025-03``, using ``none`` for nulls."""
    return Partitioning(column, f"coalesce(left(string(date({date_expr})), 7), 'none')")


def partition_by_load_month(loaded_at: str) -> Partitioning:
    return partition_by_month(
        "load_month", f"date_from_unix_date(int(unix_seconds({loaded_at}) DIV 86400))"
    )


@dataclass(frozen=True)
class TableSpec:
    """A table's path under the warehouse root, its schema and, for keyed tables, its key columns and partitioning."""

    path: str
    ddl: str
    keys: tuple[str, ...] = ()
    partitioning: Partitioning = Partitioning()

    @property
    def schema(self) -> StructType:
        return _parse_schema(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


class AppendTable:
    """A table that stores each append in its own ``batch=<id>`` folder. Any Parquet reader can read it."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self.path = f"{root}/{spec.path}"
        self._files = FileSystem(spark, root)

    def batch_ids(self) -> list[str]:
        return [name.removeprefix("batch=") for name in self._files.names(self.path)]

    def append(
        self, df: DataFrame, batch_id: str | None = None, unless_empty: bool = False
    ) -> None:
        """Append ``df``, unless a batch with this ID already exists."""
        self._publish(df, f"batch={batch_id or uuid4()}", unless_empty)

    def read(self) -> DataFrame:
        return self._scan([self.path] if self._files.exists(self.path) else [])

    def read_batches(self, *batch_ids: str) -> DataFrame:
        return self._scan([f"{self.path}/batch={batch_id}" for batch_id in batch_ids])

    def read_stream(self) -> DataFrame:
        """Stream the table's existing and future rows. Each micro-batch contains all appends since the previous one."""
        self._files.make_folder(self.path)
        return self.spark.readStream.schema(self.spec.schema).parquet(
            self.path, recursiveFileLookup=True
        )

    def retract(self, condition: Column) -> None:
        """Remove the rows that match ``condition`` by rewriting the affected batches.

        The originals are kept as hidden ``_retracted`` folders. Each corrected copy is fully written before it
        replaces the original, so a retry completes an interrupted retraction.
        """
        batch_id_col = regexp_extract(
            "_metadata.file_path", r"/batch=([^/]+)/[^/]+$", 1
        )
        for (batch_id,) in (
            self.read().where(condition).select(batch_id_col).distinct().collect()
        ):
            self._publish(
                self.read_batches(batch_id).where(~condition.eqNullSafe(True)),
                f"_corrected-{batch_id}",
            )
        for name in self._files.glob(self.path, "_corrected-*"):
            batch_id = name.removeprefix("_corrected-")
            batch_path = f"{self.path}/batch={batch_id}"
            if self._files.exists(batch_path):
                self._files.rename(
                    batch_path, f"{self.path}/_retracted-{batch_id}-{uuid4().hex}"
                )
            self._files.rename(f"{self.path}/{name}", batch_path)

    def _publish(self, df: DataFrame, name: str, unless_empty: bool = False) -> None:
        if self._files.exists(f"{self.path}/{name}"):
            return
        with TemporaryFolder(self.spark, self.path, "_unfinished") as staging:
            _compressed_writer(df.to(self.spec.schema)).parquet(
                staged_path := f"{staging}/rows"
            )
            if not (unless_empty and self._scan([staged_path]).isEmpty()):
                _commit_folder(self._files, staged_path, f"{self.path}/{name}")

    def _scan(self, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(self.spec.schema).parquet(
            *folders, recursiveFileLookup=True
        )


class KeyedTable(VersionedFolder):
    """A table with one row per key, using null-safe key matching.

    Writes replace whole partitions (copy-on-write), so a read is a plain scan of the latest copy of each.
    """

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        super().__init__(FileSystem(spark, root), f"{root}/{spec.path}")
        self.spark = spark
        self.spec = spec

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version``, by default the latest. Version 0 is the empty table."""
        return self._rows(self.partitions(version).values())

    def scan(self) -> DataFrame:
        """Read the current rows with their partition column, so that filters on it can prune partitions."""
        return self._scan(self.partitions().values())

    def rows_for(self, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching ``keys_df``, which has some or all key columns and is read three times."""
        keys = KeySet(keys_df)
        partitions = self.partitions()
        return keys.among(
            self._rows([partitions[name] for name in self._holding(keys, partitions)])
        )

    def written_by(self, write_id: WriteId) -> DataFrame:
        """Read the partitions committed by the given write."""
        write_paths = (
            f"{self.path}/{version.name}"
            for version in self.versions()
            if version.write_id == write_id
        )
        return self._rows(
            [
                f"{path}/{name}"
                for path in write_paths
                for name in self._files.names(path)
            ]
        )

    def replace(self, df: DataFrame, write_id: WriteId | None = None) -> None:
        """Replace the table's entire contents with ``df``."""
        if not self.has_applied(write_id):
            staging = _unfinished(self.path)
            self._write(df, staging)
            _commit_folder(
                self._files,
                staging,
                f"{self.path}/{Version(self.latest_version() + 1, True, write_id).name}",
            )

    def update(
        self,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
        write_id: WriteId | None = None,
    ) -> None:
        """Replace the rows from ``rows_for(keys_df)`` with ``transform(rows)``, deleting any that it omits.

        Only the affected partitions are rewritten, and their unchanged rows are copied without a shuffle.
        """
        if self.has_applied(write_id):
            return
        partitions = self.partitions()
        if not partitions:
            return self.replace(transform(self.read()), write_id)
        with scratch_scope(self.spark):
            keys = KeySet(keys_df).narrowed_to(self.read())
            staging = _unfinished(self.path)
            matched = self._holding(keys, partitions)
            self._write(
                transform(
                    keys.among(self._rows([partitions[name] for name in matched]))
                ),
                staging,
            )
            affected = matched | (partitions.keys() & self._files.names(staging))
            self._write(
                keys.not_among(self._rows([partitions[name] for name in affected])),
                staging,
                is_clustered=True,
            )
        for name in affected:
            # A partition with no remaining rows needs an empty folder to supersede its previous version.
            self._files.make_folder(f"{staging}/{name}")
        _commit_folder(
            self._files,
            staging,
            f"{self.path}/{Version(self.latest_version() + 1, False, write_id).name}",
        )

    def upsert(
        self, df: DataFrame, write_id: WriteId | None = None, delete_when: str = "false"
    ) -> None:
        """Upsert ``df``, which must have at most one row per key. Rows matching ``delete_when`` delete their key."""
        with cached(df):
            self.update(
                df.select(*self.spec.keys),
                lambda _: df.where(f"({delete_when}) IS NOT TRUE"),
                write_id,
            )

    def _holding(self, keys: KeySet, partitions: dict[str, str]) -> set[str]:
        """Find the partitions that may contain any of the keys, scanning only the key columns."""
        if len(partitions) <= 1:
            return set(partitions)
        column = self.spec.partitioning.column
        partition_values = (
            keys.among(self._scan(partitions.values())).select(column).distinct()
        )
        return {f"{column}={value}" for (value,) in partition_values.collect()}

    def _write(self, df: DataFrame, folder: str, is_clustered: bool = False) -> None:
        column, expression = self.spec.partitioning
        df = df.to(self.spec.schema)
        if self.spec.partitioning == Partitioning():
            _compressed_writer(df).parquet(f"{folder}/{column}=all", "append")
        else:
            df = df.withColumn(column, expr(expression))
            _compressed_writer(
                df if is_clustered else df.hint("rebalance", column)
            ).parquet(folder, "append", column)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = _parse_schema(
            f"{self.spec.ddl}, write string, {self.spec.partitioning.column} string"
        )
        reader = self.spark.read.schema(schema)
        # limit(0) tells the optimizer that the table is empty, so the first merge needs no join.
        df = (
            reader.option("basePath", self.path).parquet(*folders)
            if folders
            else reader.parquet().limit(0)
        )
        return df.drop("write")

    def _rows(self, folders: Collection[str]) -> DataFrame:
        return self._scan(folders).drop(self.spec.partitioning.column)


@dataclass(frozen=True)
class Warehouse:
    """The root folder for a deployment's tables and streaming checkpoints."""

    spark: SparkSession
    root: str

    @classmethod
    def temporary(cls, spark: SparkSession) -> Self:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, scratch_path(spark, "warehouse"))

    def append_table(self, spec: TableSpec) -> AppendTable:
        return AppendTable(self.spark, self.root, spec)

    def keyed_table(self, spec: TableSpec) -> KeyedTable:
        return KeyedTable(self.spark, self.root, spec)

    def store(
        self, spec: TableSpec, df: DataFrame, write_id: WriteId | None = None
    ) -> DataFrame:
        """Replace a keyed table and return its stored rows."""
        table = self.keyed_table(spec)
        table.replace(df, write_id)
        return table.read()

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"


def _compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd writer. Old partition versions stay on disk, which justifies a stronger codec than the default."""
    return df.write.option("compression", "zstd")


def _unfinished(table_path: str) -> str:
    return f"{table_path}/_unfinished-{uuid4().hex}"


def _commit_folder(fs: FileSystem, staging: str, target: str) -> None:
    fs.rename(staging, target)
    _log.info("published %s", target)
