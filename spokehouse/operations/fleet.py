"""Identify bikes that need maintenance or were relocated between trips."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, expr, max_by, struct, when

from spokehouse.functions.rules import all_matching_rules
from spokehouse.functions.times import date_literal, seconds_between
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import with_range_slices, with_previous
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.validation.bikes import health_fault_rules, is_healthy
from spokehouse.validation.verdicts import filter_valid


def service_worklist(
    bikes: DataFrame,
    trips: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return valid bikes that fail health checks, with their faults, usage since last service and last station."""
    faults = array_join(
        all_matching_rules(health_fault_rules(date_literal(as_of), thresholds)), ","
    ).alias("faults")
    unhealthy = (
        filter_valid(bikes)
        .where(~is_healthy(as_of, thresholds))
        .select("bike_id", faults, "last_service_date")
    )

    is_after_service = expr(
        "last_service_date IS NULL OR date(start_time) > last_service_date"
    )
    ridden_km = when(
        is_after_service & (col("distance_km") > 0),
        col("distance_km").cast("decimal(31, 12)"),
    )
    usage = (
        lookup_join(
            trips.where("start_time IS NOT NULL"), unhealthy, "bike_id", "inner"
        )
        .groupBy("bike_id")
        .agg(
            count_if(is_after_service).alias("trips_since_service"),
            F.sum(ridden_km).cast("double").alias("km_since_service"),
            max_by("end_station_id", struct("start_time", "rental_id")).alias(
                "last_station_id"
            ),
        )
    )
    return unhealthy.drop("last_service_date").join(usage, "bike_id", "left").fillna(0)


def find_relocations(trips: DataFrame) -> DataFrame:
    """Return trips whose start station differs from the end station of the bike's previous trip."""
    order_cols = ["start_time", "rental_id"]
    lag_cols = ["end_station_id", "end_time"]
    bike_trips = trips.dropna(subset=["bike_id", "start_time"]).select(
        "bike_id", "start_station_id", *order_cols, *lag_cols
    )
    lagged = with_previous(
        with_range_slices(bike_trips, ["bike_id"], order_cols),
        ["bike_id"],
        order_cols,
        lag_cols,
    )
    return lagged.where("start_station_id != previous.end_station_id").select(
        "rental_id",
        "bike_id",
        col("previous.rental_id").alias("previous_rental_id"),
        col("previous.end_station_id").alias("from_station_id"),
        col("start_station_id").alias("to_station_id"),
        seconds_between("previous.end_time", "start_time").alias("idle_sec"),
    )
