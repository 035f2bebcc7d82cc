"""Loaders that append landed files to the raw tables.

Each raw table's lineage records which files it contains. A recorded path is never reloaded, regardless of which job
loaded it or whether its content has changed, so loads are idempotent and resumable.
"""

import logging
from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, split

from spokehouse.feeds import (
    BIKES,
    FILE_NAME,
    LOADED_AT,
    RENTALS,
    ROW_NUMBER,
    STATIONS,
    USERS,
    Feed,
)
from spokehouse.functions.times import instant
from spokehouse.ingest.csv_records import read_csv
from spokehouse.ingest.json_records import read_json_arrays, read_ndjson
from spokehouse.operators.joins import union_all
from spokehouse.sources.landing import LandedFile, LandingFolder, iter_file_batches
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.tables import TableSpec, Warehouse
from spokehouse.sources.versions import WriteId

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Loader(ABC):
    """Base loader for files in the feed's folder that end with ``suffix``."""

    feed: Feed
    suffix: str

    def takes(self, path_column: str) -> Column:
        path = col(path_column)
        return path.startswith(f"{self.feed.folder}/") & path.endswith(self.suffix)

    @abstractmethod
    def read(self, landing: LandingFolder, files: Sequence[LandedFile]) -> DataFrame:
        """Return ``file_path``, ``record_number`` and the feed's columns for each accepted record."""


@dataclass(frozen=True)
class CsvLoader(Loader):
    all_or_nothing: bool = False

    def read(self, landing: LandingFolder, files: Sequence[LandedFile]) -> DataFrame:
        return read_csv(landing, files, self.feed, self.all_or_nothing)


class NdjsonLoader(Loader):
    def read(self, landing: LandingFolder, files: Sequence[LandedFile]) -> DataFrame:
        return read_ndjson(landing, files, self.feed)


class JsonArrayLoader(Loader):
    def read(self, landing: LandingFolder, files: Sequence[LandedFile]) -> DataFrame:
        return read_json_arrays(landing, files, self.feed)


STATION_CSV = CsvLoader(STATIONS, ".csv")
BIKE_CSV = CsvLoader(BIKES, ".csv")
USER_CSV = CsvLoader(USERS, "", all_or_nothing=True)
RENTAL_CSV = CsvLoader(RENTALS, ".csv")
RENTAL_NDJSON = NdjsonLoader(RENTALS, ".ndjson")
RENTAL_JSON_ARRAY = JsonArrayLoader(RENTALS, ".json")

CSV_LOADERS = (STATION_CSV, BIKE_CSV, USER_CSV, RENTAL_CSV)
JSON_LOADERS = (RENTAL_NDJSON, RENTAL_JSON_ARRAY)


def with_lineage(records: DataFrame, loaded_at: datetime) -> DataFrame:
    renamed = records.withColumnsRenamed(
        {"file_path": FILE_NAME, "record_number": ROW_NUMBER}
    )
    return renamed.withColumn(LOADED_AT, instant(loaded_at))


def get_loaded_files(warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Return the ``file_path`` of every file loaded into the feed's raw table.

    Paths are tracked in a small state table, which is first updated from the lineage of any unprocessed batches. Other
    batches are not listed or read, and an interrupted run cannot leave the two tables inconsistent.
    """
    raw_table = warehouse.append_table(feed.raw_table)
    state_table = warehouse.keyed_table(
        TableSpec(f"state/loaded_{feed.name}", "batch_id string, file_path string")
    )
    batch_ids = raw_table.batch_ids()
    write_id = WriteId("appends", len(batch_ids))
    if batch_ids and not state_table.has_applied(write_id):
        processed_ids = {
            row.batch_id
            for row in state_table.read().select("batch_id").dropna().collect()
        }
        new_ids = [batch_id for batch_id in batch_ids if batch_id not in processed_ids]
        new_paths = (
            raw_table.read_batches(*new_ids)
            .select(col(FILE_NAME).alias("file_path"))
            .distinct()
        )
        batch_markers = warehouse.spark.range(1).select(
            explode(split(lit("/".join(new_ids)), "/")).alias("batch_id")
        )
        state_table.replace(
            union_all([state_table.read(), new_paths, batch_markers]).hint("rebalance"),
            write_id,
        )
    return state_table.read().select("file_path")


def load_new_files(
    warehouse: Warehouse,
    landing: LandingFolder,
    loader: Loader,
    listing: DataFrame,
    loaded_at: datetime,
) -> None:
    """Append the files in ``listing`` that have not been loaded yet. A file is never split across batches."""
    table = warehouse.append_table(loader.feed.raw_table)
    for files in iter_file_batches(
        listing.join(get_loaded_files(warehouse, loader.feed), "file_path", "left_anti")
    ):
        _log.info(
            "loading %d files from %s/%s", len(files), landing.root, loader.feed.folder
        )
        with scratch_scope(table.spark):
            table.append(
                with_lineage(loader.read(landing, files), loaded_at), unless_empty=True
            )


def load_incremental(
    warehouse: Warehouse, landing: LandingFolder, loader: Loader, loaded_at: datetime
) -> DataFrame:
    """Load all new landed files for ``loader`` and return the full raw table."""
    load_new_files(
        warehouse,
        landing,
        loader,
        landing.listing(loader.feed.folder, loader.suffix),
        loaded_at,
    )
    return warehouse.append_table(loader.feed.raw_table).read()


def import_history(warehouse: Warehouse, feed: Feed, history: DataFrame) -> None:
    """Seed a raw table with rows that were loaded elsewhere. Subsequent calls are no-ops."""
    warehouse.append_table(feed.raw_table).append(history, batch_id="history")
