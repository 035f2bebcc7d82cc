"""Validation of rentals, and the *trips* used by downstream analyses.

A trip is the latest version, by arrival order, of a rental with a non-null id. A validated rental must also have a
valid rider, bike and start station.

By default each step is lazy, which suits reports that read only a few columns. Jobs that write full rows should set
``keys_first``: the keys are then evaluated eagerly, and only rows that cannot be resolved by key alone are shuffled.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from spokehouse.feeds import ARRIVAL_ORDER, BIKES, STATIONS, USERS, Feed
from spokehouse.functions import parsing
from spokehouse.functions.rules import any_rule_matches, flags
from spokehouse.functions.times import instant
from spokehouse.operators.dedup import drop_superseded, latest_per_key
from spokehouse.operators.joins import KeySet, lookup_join
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.tables import TableSpec
from spokehouse.validation.verdicts import filter_valid

TABLE = TableSpec(
    "validated/rentals",
    """rental_id string, user_id string, bike_id string, start_station_id string, end_station_id string,
    start_time timestamp_ntz, end_time timestamp_ntz, duration_sec bigint, distance_km double, price double,
    channel string, start_gps string, end_gps string, _load_timestamp timestamp, speed_kmh double,
    ultra_short_trip_flag int, unrealistic_speed_flag int, dq_status string, validated_at timestamp""",
    keys=("rental_id",),
)

# Maps each typed column to its raw source column and parser. The source system's own anomaly flag is renamed
# to avoid a collision with the fact table's is_flagged.
TYPED_COLUMNS = {
    "start_time": ("start_time", parsing.clock_time),
    "end_time": ("end_time", parsing.clock_time),
    "duration_sec": ("duration_sec", parsing.whole_number),
    "distance_km": ("distance_km", parsing.number),
    "price": ("price", parsing.number),
    "start_point": ("start_gps", parsing.point),
    "end_point": ("end_gps", parsing.point),
    "source_mark": ("is_flagged", parsing.boolean),
}

# Conditions that make a rental invalid. Nulls and negative prices (refunds) are allowed.
DQ_RULES = {
    "END_BEFORE_START": "end_time < start_time",
    "NEGATIVE_DURATION": "duration_sec < 0",
    "NEGATIVE_DISTANCE": "distance_km < 0",
}

# Maps each parent feed to the rental's foreign key column and validity flag column.
PARENT_LINKS = {
    STATIONS: ("start_station_id", "station_ok"),
    BIKES: ("bike_id", "bike_ok"),
    USERS: ("user_id", "user_ok"),
}
HAS_VALID_PARENTS = "user_ok AND bike_ok AND station_ok"

Parents = dict[Feed, DataFrame]


def parse_rentals(raw: DataFrame) -> DataFrame:
    """Parse every rental version, preserving lineage. Supports streaming DataFrames and any subset of raw columns."""
    parsed_columns = {
        name: parse(source)
        for name, (source, parse) in TYPED_COLUMNS.items()
        if source in raw.columns
    }
    return raw.withColumns(parsed_columns).drop("is_flagged")


def latest_rentals(raw: DataFrame, keys_first: bool = False) -> DataFrame:
    """Return the latest parsed version of each rental by arrival order. Rows with a null id count as one rental.

    Parsing before deduplication reduces the shuffle size and prevents downstream filters from parsing a value twice.
    """
    deduplicate = drop_superseded if keys_first else latest_per_key
    return deduplicate(parse_rentals(raw), TABLE.keys, ARRIVAL_ORDER)


def latest_trips(raw: DataFrame) -> DataFrame:
    """Return the latest version of each rental with a non-null id, regardless of parent validity or data quality."""
    return latest_rentals(raw.where("rental_id IS NOT NULL"))


def speed_kmh() -> Column:
    """Return the average speed over the lock-reported duration, or null if the duration is not positive."""
    return expr("if(duration_sec > 0, distance_km / (duration_sec / 3600D), NULL)")


def label_rentals(
    parsed_df: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add speed, the two anomaly flags and the data quality status."""
    anomaly_rules = {
        "ultra_short_trip_flag": f"duration_sec < {limits.ultra_short_sec}",
        "unrealistic_speed_flag": f"speed_kmh > {limits.unrealistic_speed_kmh}",
    }
    dq_status = when(any_rule_matches(DQ_RULES), "INVALID").otherwise("VALID")
    return parsed_df.withColumn("speed_kmh", speed_kmh()).withColumns(
        {**flags(anomaly_rules), "dq_status": dq_status}
    )


def filter_valid_parents(
    rentals_df: DataFrame, parents: Parents, keys_first: bool = False
) -> DataFrame:
    """Drop the rentals whose rider, bike or start station is unknown or invalid."""
    if keys_first:
        return (
            with_parent_flags(rentals_df, parents, keys_first)
            .where(HAS_VALID_PARENTS)
            .select(rentals_df.columns)
        )
    for feed, (foreign_key, _) in PARENT_LINKS.items():
        valid_ids_df = filter_valid(parents[feed]).selectExpr(
            f"{feed.key} AS {foreign_key}"
        )
        rentals_df = lookup_join(rentals_df, valid_ids_df, foreign_key, "left_semi")
    return rentals_df


def with_parent_flags(
    rentals_df: DataFrame, parents: Parents, keys_first: bool = False
) -> DataFrame:
    """Add ``user_ok``, ``bike_ok`` and ``station_ok`` without dropping any rentals."""
    for feed, (foreign_key, flag_column) in PARENT_LINKS.items():
        valid_ids_df = filter_valid(parents[feed]).selectExpr(
            f"{feed.key} AS {foreign_key}", f"true AS {flag_column}"
        )
        if keys_first:
            rentals_df = KeySet(valid_ids_df.select(foreign_key).dropna()).mark(
                rentals_df, flag_column
            )
        else:
            rentals_df = lookup_join(rentals_df, valid_ids_df, foreign_key).fillna(
                {flag_column: False}
            )
    return rentals_df


def explode_parent_links(rentals_df: DataFrame) -> DataFrame:
    """Return one row per rental and parent, with the parent's feed name as ``entity`` and its key as ``id``."""
    stack_args = ", ".join(
        f"'{feed.name}', {foreign_key}"
        for feed, (foreign_key, _) in PARENT_LINKS.items()
    )
    return rentals_df.selectExpr(
        "*", f"stack({len(PARENT_LINKS)}, {stack_args}) AS (entity, id)"
    )


def validated_rentals(
    raw: DataFrame,
    parents: Parents,
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    keys_first: bool = False,
) -> DataFrame:
    """Return one parsed row, with data quality status, per rental whose latest version has valid parents."""
    admitted_df = filter_valid_parents(
        latest_rentals(raw, keys_first), parents, keys_first
    )
    return (
        label_rentals(admitted_df, limits)
        .withColumn("validated_at", instant(as_of))
        .to(TABLE.schema)
    )
