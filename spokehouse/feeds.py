"""Definitions of the four source feeds: landing folders, schemas and lineage columns."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.functions.times import instant
from spokehouse.sources.tables import TableSpec, Warehouse

FILE_NAME = "_metadata_filename"
ROW_NUMBER = "_metadata_file_row_number"
LOADED_AT = "_load_timestamp"

# These columns uniquely identify a raw row. Sorting by them in ascending order gives the arrival order.
ARRIVAL_ORDER = (LOADED_AT, FILE_NAME, ROW_NUMBER)
ARRIVAL_TYPE = f"struct<{LOADED_AT} timestamp, {FILE_NAME} string, {ROW_NUMBER} bigint>"


@dataclass(frozen=True)
class Feed:
    """A source feed definition. All columns are ingested as strings, and the first is the natural key."""

    name: str
    folder: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def record_schema(self) -> str:
        return ", ".join(f"{column} string" for column in self.columns)

    @property
    def raw_table(self) -> TableSpec:
        """Spec of the append-only table that stores the feed's unmodified records with lineage columns."""
        lineage_ddl = f"{FILE_NAME} string, {ROW_NUMBER} bigint, {LOADED_AT} timestamp"
        return TableSpec(
            f"raw/raw_{self.name}.parquet", f"{self.record_schema}, {lineage_ddl}"
        )


def _make_feed(name: str, folder: str, columns: str) -> Feed:
    return Feed(name, folder, tuple(columns.split()))


# Column order matches the field order in each feed's source files.
STATIONS = _make_feed(
    "stations",
    "Stations",
    "station_id station_name latitude longitude capacity neighborhood city_zone install_date status",
)
BIKES = _make_feed(
    "bikes",
    "Bikes",
    "bike_id bike_type status purchase_date last_service_date odometer_km battery_level firmware_version",
)
USERS = _make_feed(
    "users",
    "Users",
    """user_id customer_name dob gender email phone address city state region kyc_status
    registration_date is_student corporate_id""",
)
RENTALS = _make_feed(
    "rentals",
    "Rentals",
    """rental_id user_id bike_id start_station_id end_station_id start_time end_time duration_sec
    distance_km price plan_type channel device_info start_gps end_gps is_flagged""",
)
PARENT_FEEDS = (STATIONS, BIKES, USERS)
FEEDS = (*PARENT_FEEDS, RENTALS)


class Layer(NamedTuple):
    """A warehouse layer (raw or validated), with one DataFrame per feed."""

    stations: DataFrame
    bikes: DataFrame
    users: DataFrame
    rentals: DataFrame

    def of(self, feed: Feed) -> DataFrame:
        return getattr(self, feed.name)

    def loaded_before(self, cutoff: datetime | None) -> Layer:
        """Return a snapshot of the raw layer containing the rows loaded strictly before ``cutoff``."""
        return Layer(*(loaded_before(df, cutoff) for df in self))


def read_raw_tables(warehouse: Warehouse) -> Layer:
    return Layer(*(warehouse.append_table(feed.raw_table).read() for feed in FEEDS))


def read_raw_streams(warehouse: Warehouse) -> Layer:
    return Layer(
        *(warehouse.append_table(feed.raw_table).read_stream() for feed in FEEDS)
    )


def loaded_before(raw_df: DataFrame, cutoff: datetime | None) -> DataFrame:
    """Return the raw rows loaded strictly before ``cutoff``, or all rows if it is None."""
    return raw_df if cutoff is None else raw_df.where(col(LOADED_AT) < instant(cutoff))
