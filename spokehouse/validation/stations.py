"""Validation of docking stations."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import trim, upper, when

from spokehouse.feeds import ARRIVAL_ORDER
from spokehouse.functions import geo, parsing
from spokehouse.functions.rules import standardize
from spokehouse.functions.times import instant
from spokehouse.operators.dedup import latest_per_key
from spokehouse.sources.tables import TableSpec
from spokehouse.validation.verdicts import with_dq_status

TABLE = TableSpec(
    "validated/stations",
    """station_id string, station_name string, latitude double, longitude double, capacity bigint,
    neighborhood string, city_zone string, install_date date, status string, dq_status string,
    dq_reason string, validated_at timestamp""",
    keys=("station_id",),
)

# Source values for each canonical station status.
STATUS_ALIASES = {
    "ACTIVE": ("active", "in_service"),
    "INACTIVE": ("inactive", "out_of_service"),
}

# Conditions that make a station invalid, in priority order.
DQ_RULES = {
    "MISSING_ID": "station_id IS NULL",
    "MISSING_NAME": "station_name IS NULL",
    "INVALID_GEO": "latitude IS NULL OR longitude IS NULL",
    "INVALID_CAPACITY": "capacity IS NULL",
}

# Keep the record with the latest install date. A null install date takes precedence over any other.
PRECEDENCE = ("install_date IS NULL", "install_date", *ARRIVAL_ORDER)

COORDINATE_DECIMAL_PLACES = 6


def validate_station_records(raw: DataFrame) -> DataFrame:
    """Clean and validate every record, preserving lineage columns. Supports streaming DataFrames."""
    capacity = parsing.whole_number("capacity")
    cleaned_df = raw.withColumns(
        {
            "station_name": trim("station_name"),
            "latitude": parsing.parse_rounded_number(
                "latitude", COORDINATE_DECIMAL_PLACES
            ),
            "longitude": parsing.parse_rounded_number(
                "longitude", COORDINATE_DECIMAL_PLACES
            ),
            "capacity": when(capacity >= 0, capacity),
            "city_zone": upper(trim("city_zone")),
            "install_date": parsing.date("install_date"),
            "status": standardize("status", STATUS_ALIASES, "UNKNOWN"),
        }
    )
    return with_dq_status(cleaned_df, DQ_RULES)


def build_validated_stations(raw: DataFrame, as_of: datetime) -> DataFrame:
    """Return one cleaned row per station, with data quality status."""
    deduplicated_df = latest_per_key(
        validate_station_records(raw), TABLE.keys, PRECEDENCE
    )
    return deduplicated_df.withColumn("validated_at", instant(as_of)).to(TABLE.schema)


def filter_valid_coordinates(stations_df: DataFrame) -> DataFrame:
    """Return the stations with a non-null id and valid coordinates, adding a ``position`` point column.

    Validation accepts out-of-range coordinates, such as a latitude of 999, so the range is checked here.
    """
    with_position_df = stations_df.withColumn(
        "position", geo.position("latitude", "longitude")
    )
    return with_position_df.where("station_id IS NOT NULL AND position IS NOT NULL")
