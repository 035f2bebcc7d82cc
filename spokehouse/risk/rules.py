"""Compute the inputs for each risk rule and select the trips that match it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, expr, floor, lit

from spokehouse.functions.geo import distance_km
from spokehouse.functions.times import ntz_to_epoch_seconds
from spokehouse.operators.joins import lookup_join
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import materialize
from spokehouse.validation.stations import filter_valid_coordinates

# Only a device string with a serial number identifies a single handset. Model names and kiosks do not.
IS_HANDSET = "contains(device_info, '#')"


def short_trips(trips: DataFrame, thresholds: Thresholds) -> DataFrame:
    return trips.where(
        f"duration_sec < {thresholds.short_trip_sec} AND user_id IS NOT NULL AND start_time IS NOT NULL"
    )


def filter_repeated_short_trips(
    short_rentals: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return short trips with another by the same rider in the trailing window, adding the count ``short_trips_24h``.

    Trips are pre-aggregated per second. Each count is assigned to its own window-sized time bucket and the next,
    so a window partition holds at most two buckets' worth of seconds, even for a skewed account. The sliding
    sum is the difference of two running sums, because Spark recomputes a sliding frame for every row.
    """
    window_sec = thresholds.repeat_window_sec
    per_second = (
        short_rentals.groupBy("user_id", "start_time")
        .agg(count("*").alias("trips"))
        .withColumn("second", ntz_to_epoch_seconds("start_time"))
        .withColumn("own_period", floor(col("second") / window_sec))
        .withColumn("period", expr("explode(array(own_period, own_period + 1))"))
    )
    bucket_window = Window.partitionBy("user_id", "period").orderBy("second")
    running_total = F.sum("trips").over(bucket_window)
    expired_total = F.sum("trips").over(
        bucket_window.rangeBetween(Window.unboundedPreceding, -window_sec - 1)
    )
    repeats = (
        per_second.withColumn(
            "short_trips_24h", running_total - coalesce(expired_total, lit(0))
        )
        .where("period = own_period AND short_trips_24h >= 2")
        .select("user_id", "start_time", "short_trips_24h")
    )
    return lookup_join(short_rentals, repeats, ["user_id", "start_time"], "inner")


def filter_shared_handset_trips(
    handset_trips: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return trips from handsets used by at least ``shared_handset_accounts`` accounts, adding ``account_count``."""
    handsets = handset_trips.groupBy("device_info").agg(
        count_distinct("user_id").alias("account_count")
    )
    shared_handsets = handsets.where(
        col("account_count") >= thresholds.shared_handset_accounts
    )
    return lookup_join(handset_trips, shared_handsets, "device_info", "inner")


def filter_zero_battery_trips(trips: DataFrame, bikes: DataFrame) -> DataFrame:
    """Return trips on e-bikes whose validated battery level is zero. That reading applies to all of a bike's trips."""
    zero_battery_bikes = bikes.where(
        "bike_type = 'EBIKE' AND battery_level = 0"
    ).select("bike_id")
    return lookup_join(trips, zero_battery_bikes, "bike_id", "left_semi")


def with_station_offsets(
    trips: DataFrame, stations: DataFrame, *endpoints: str
) -> DataFrame:
    """Add ``<endpoint>_offset_km``, the GPS-to-station distance (null if unknown), for "start", "end" or both."""
    positions = filter_valid_coordinates(stations)
    for endpoint in endpoints:
        joined = lookup_join(
            trips,
            positions.selectExpr(f"station_id AS {endpoint}_station_id", "position"),
            f"{endpoint}_station_id",
        )
        trips = joined.withColumn(
            f"{endpoint}_offset_km", distance_km(f"{endpoint}_point", "position")
        ).drop("position")
    return trips


def is_gps_mismatch(thresholds: Thresholds) -> str:
    return f"greatest(start_offset_km, end_offset_km) > {thresholds.gps_mismatch_km}"


def is_outside_geofence(thresholds: Thresholds) -> str:
    return f"1000 * start_offset_km > {thresholds.geofence_m}"


def find_repeated_short_trips(
    trips: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    short_rentals = materialize(
        short_trips(trips, thresholds).select(
            "rental_id", "user_id", "start_time", "duration_sec"
        )
    )
    return filter_repeated_short_trips(short_rentals, thresholds)


def find_gps_mismatches(
    trips: DataFrame, stations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    mismatches = with_station_offsets(trips, stations, "start", "end").where(
        is_gps_mismatch(thresholds)
    )
    return mismatches.select(
        "rental_id",
        "start_station_id",
        "end_station_id",
        "start_offset_km",
        "end_offset_km",
    )


def find_starts_outside_geofence(
    trips: DataFrame, stations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    violations = with_station_offsets(trips, stations, "start").where(
        is_outside_geofence(thresholds)
    )
    return violations.selectExpr(
        "rental_id", "start_station_id", "1000 * start_offset_km AS offset_m"
    )


def find_zero_battery_starts(trips: DataFrame, bikes: DataFrame) -> DataFrame:
    return filter_zero_battery_trips(
        trips.select("rental_id", "bike_id", "user_id", "start_time"), bikes
    )


def find_device_reuse(
    trips: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    handset_trips = materialize(
        trips.where(IS_HANDSET).select("rental_id", "user_id", "device_info")
    )
    return filter_shared_handset_trips(handset_trips, thresholds)
