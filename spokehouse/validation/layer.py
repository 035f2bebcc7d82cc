"""Build the validated layer, either as lazy DataFrames for reports or as stored tables for the refresh jobs."""

from datetime import datetime

from pyspark.sql import DataFrame

from spokehouse.feeds import BIKES, PARENT_FEEDS, RENTALS, STATIONS, USERS, Feed, Layer
from spokehouse.session import run_concurrently
from spokehouse.settings import DEFAULT_THRESHOLDS, YEAR_END, Thresholds
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.tables import Warehouse
from spokehouse.sources.versions import WriteId
from spokehouse.validation import bikes, rentals, stations, users

VALIDATED_TABLES = {
    STATIONS: stations.TABLE,
    BIKES: bikes.TABLE,
    USERS: users.TABLE,
    RENTALS: rentals.TABLE,
}


def validated_parent(
    feed: Feed, raw: DataFrame, as_of: datetime, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Validate the raw stations, bikes or riders."""
    if feed == STATIONS:
        return stations.build_validated_stations(raw, as_of)
    validate = {BIKES: bikes.validated_bikes, USERS: users.validated_users}[feed]
    return validate(raw, as_of, limits)


def validated_parents(
    raw: Layer, as_of: datetime, limits: Thresholds = DEFAULT_THRESHOLDS
) -> rentals.Parents:
    return {
        feed: validated_parent(feed, raw.of(feed), as_of, limits)
        for feed in PARENT_FEEDS
    }


def validated_layer(
    raw: Layer, as_of: datetime, limits: Thresholds = DEFAULT_THRESHOLDS
) -> Layer:
    """Return the four validated tables as lazy DataFrames, so that reports benefit from column pruning."""
    parents = validated_parents(raw, as_of, limits)
    return Layer(
        *parents.values(),
        rentals.validated_rentals(raw.rentals, parents, as_of, limits),
    )


def rebuild_parents(
    warehouse: Warehouse,
    raw: Layer,
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    write_id: WriteId | None = None,
) -> rentals.Parents:
    """Overwrite and return the validated station, bike and rider tables."""

    def rebuild_table(feed: Feed) -> DataFrame:
        return warehouse.store(
            VALIDATED_TABLES[feed],
            validated_parent(feed, raw.of(feed), as_of, limits),
            write_id,
        )

    return dict(
        zip(
            PARENT_FEEDS, run_concurrently(warehouse.spark, rebuild_table, PARENT_FEEDS)
        )
    )


def rebuild_rentals(
    warehouse: Warehouse,
    raw: DataFrame,
    parents: rentals.Parents,
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    write_id: WriteId | None = None,
) -> DataFrame:
    """Overwrite and return the validated rentals table."""
    table = warehouse.keyed_table(rentals.TABLE)
    if not table.has_applied(write_id):
        with scratch_scope(warehouse.spark):
            table.replace(
                rentals.validated_rentals(raw, parents, as_of, limits, keys_first=True),
                write_id,
            )
    return table.read()


def rebuild_validated_layer(
    warehouse: Warehouse,
    raw: Layer,
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    write_id: WriteId | None = None,
) -> Layer:
    """Overwrite and return the four validated tables, starting with the parents.

    A full rebuild from the raw rows picks up rentals whose rider, bike or station arrived late.
    """
    parents = rebuild_parents(warehouse, raw, as_of, limits, write_id)
    return Layer(
        *parents.values(),
        rebuild_rentals(warehouse, raw.rentals, parents, as_of, limits, write_id),
    )


def read_validated_layer(warehouse: Warehouse) -> Layer:
    """Read the four validated tables as of the last refresh."""
    return Layer(
        *read_validated_parents(warehouse).values(),
        warehouse.keyed_table(rentals.TABLE).read(),
    )


def read_validated_parents(warehouse: Warehouse) -> rentals.Parents:
    """Read the validated stations, bikes and riders as of the last refresh."""
    tables = {
        feed: warehouse.keyed_table(VALIDATED_TABLES[feed]) for feed in PARENT_FEEDS
    }
    if not all(table.latest_version() for table in tables.values()):
        raise FileNotFoundError(
            f"{warehouse.root} has no validated layer yet; run a refresh first"
        )
    return {feed: table.read() for feed, table in tables.items()}


class ValidatedDataset(Dataset):
    """A dataset with lazy, validated views as of the end of the reporting year."""

    def stations(self) -> DataFrame:
        return stations.build_validated_stations(self.raw(STATIONS), YEAR_END)

    def bikes(self) -> DataFrame:
        return bikes.validated_bikes(self.raw(BIKES), YEAR_END)

    def users(self) -> DataFrame:
        return users.validated_users(self.raw(USERS), YEAR_END)

    def parents(self) -> rentals.Parents:
        return {STATIONS: self.stations(), BIKES: self.bikes(), USERS: self.users()}

    def layer(self) -> Layer:
        return validated_layer(self.raw_layer(), YEAR_END)

    def trips(self) -> DataFrame:
        return rentals.latest_trips(self.raw(RENTALS))
