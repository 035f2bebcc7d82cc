"""Dimension tables: bikes and stations are overwritten, and riders are a slowly changing dimension (SCD Type 2)."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame

from spokehouse.feeds import loaded_before
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.merge import deferred_versions, new_versions
from spokehouse.settings import Run
from spokehouse.sources.tables import KeyedTable, TableSpec, partition_by_month
from spokehouse.sources.versions import WriteId
from spokehouse.validation.users import validated_users

BIKE_TABLE = TableSpec(
    "curated/dim_bikes",
    "bike_id string, bike_type string, status string, battery_level bigint, is_active boolean",
    keys=("bike_id",),
)
STATION_TABLE = TableSpec(
    "curated/dim_stations",
    "station_id string, station_name string, city_zone string, capacity bigint, is_active boolean",
    keys=("station_id",),
)
USER_TABLE = TableSpec(
    "curated/dim_users",
    "user_id string, email string, city string, start_date date, end_date date, is_current boolean",
    keys=("user_id", "start_date"),
    # Current versions share one partition, so past months of expired versions are never rewritten.
    partitioning=partition_by_month("end_month", "end_date"),
)

# SCD2 tracked columns: a change to any of them creates a new rider version.
VERSIONED_COLUMNS = ("email", "city")


def bike_dimension(bikes: DataFrame) -> DataFrame:
    """Return one row per bike with a non-null id, including bikes that failed validation."""
    return bikes.where("bike_id IS NOT NULL").selectExpr(
        "bike_id",
        "bike_type",
        "status",
        "bigint(round(battery_level)) AS battery_level",
        "status = 'ACTIVE' AS is_active",
    )


def station_dimension(stations: DataFrame) -> DataFrame:
    """Return one row per station with a non-null id, including stations that failed validation."""
    return stations.where("station_id IS NOT NULL").selectExpr(
        "station_id",
        "station_name",
        "city_zone",
        "capacity",
        "status = 'ACTIVE' AS is_active",
    )


def merge_user_versions(
    dim_table: KeyedTable,
    users: DataFrame,
    effective_date: date,
    write_id: WriteId | None = None,
    deferred: bool = False,
) -> None:
    """Merge validated riders into the SCD2 dimension table.

    With ``deferred``, a new version is inserted one run after the previous version expires. A deferred merge is
    not idempotent, so pass a ``write_id``.
    """
    build_versions = deferred_versions if deferred else new_versions
    current_df = dim_table.scan().where("end_month = 'none'")
    dim_table.upsert(
        build_versions(current_df, users, "user_id", VERSIONED_COLUMNS, effective_date),
        write_id,
    )


def replay_user_versions(
    dim_table: KeyedTable,
    raw_users: DataFrame,
    runs: Iterable[Run],
    deferred: bool = False,
) -> None:
    """Backfill the dimension's history by validating and merging the raw riders as of each run in ``runs``."""
    for run in runs:
        users = validated_users(loaded_before(raw_users, run.loaded_before), run.as_of)
        merge_user_versions(dim_table, users, run.day, run.write_id, deferred)


def with_rider_version(trips: DataFrame, dim_users: DataFrame) -> DataFrame:
    """Join each trip to the rider version effective on its start date, with nulls where none matches.

    A rider has at most one version per day, so this point-in-time lookup is an equi-join with a date range predicate.
    """
    effective_condition = "date(start_time) >= version_start AND (end_date IS NULL OR date(start_time) < end_date)"
    versions = dim_users.withColumnRenamed("start_date", "version_start")
    return lookup_join(trips, versions, "user_id", condition=effective_condition).drop(
        "end_date"
    )
