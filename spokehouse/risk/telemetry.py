"""Detect trips with inconsistent locations, conflicting records or outlier values."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    greatest,
    lead,
    least,
    lit,
    percentile_approx,
    struct,
)

from spokehouse.feeds import ARRIVAL_ORDER, LOADED_AT
from spokehouse.functions.geo import distance_km
from spokehouse.functions.times import explode_date_range, seconds_between, to_utc_date
from spokehouse.operations.routes import ROUTE
from spokehouse.operators.dedup import latest_per_key
from spokehouse.operators.intervals import overlapping_pairs
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.medians import median_and_deviation
from spokehouse.operators.nearest import with_nearest_site
from spokehouse.operators.ordered import with_range_slices, with_previous
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import materialize
from spokehouse.validation.bikes import label_bikes
from spokehouse.validation.stations import filter_valid_coordinates

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def match_start_stations(
    trips: DataFrame, stations: DataFrame, radius_km: float = 1
) -> DataFrame:
    """Find the station nearest to each reported start point and flag whether it matches the recorded station."""
    starts = trips.where("start_point IS NOT NULL").select(
        "rental_id", "start_station_id", "start_point"
    )
    sites = filter_valid_coordinates(stations).selectExpr(
        "station_id AS site_id", "position"
    )
    return with_nearest_site(
        starts, "rental_id", "start_point", sites, radius_km
    ).selectExpr(
        "rental_id",
        "start_station_id",
        "site_id AS nearest_station_id",
        "1000 * site_km AS distance_m",
        "(site_id = start_station_id) IS TRUE AS matches_recorded",
    )


def find_double_bookings(trips: DataFrame) -> DataFrame:
    """Return all pairs of trips on the same bike that overlap in time."""
    return overlapping_pairs(
        trips, "bike_id", "rental_id", "start_time", "end_time"
    ).select(
        least("earlier.rental_id", "later.rental_id").alias("rental_id_a"),
        greatest("earlier.rental_id", "later.rental_id").alias("rental_id_b"),
        "bike_id",
        seconds_between(
            "later.start_time", "least(earlier.end_time, later.end_time)"
        ).alias("overlap_sec"),
    )


def find_impossible_travel(
    trips: DataFrame, stations: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return trips that start too far from the rider's previous start to be reachable in the elapsed time.

    Stations within the GPS tolerance of each other are never flagged, which allows renting for a friend nearby.
    Only starts whose GPS fix confirms the station are considered, so incorrect station coordinates or IDs do not
    cause false positives.
    """
    order_by = ["start_time", "rental_id"]
    location_cols = ["start_station_id", "position"]
    positions = filter_valid_coordinates(stations).selectExpr(
        "station_id AS start_station_id", "position"
    )
    starts = lookup_join(
        trips.dropna(subset=["user_id", "start_time"]),
        positions,
        "start_station_id",
        "inner",
    )
    confirmed = starts.where(
        distance_km("start_point", "position") <= thresholds.gps_mismatch_km
    )
    sliced = with_range_slices(
        confirmed.select("user_id", *order_by, *location_cols), ["user_id"], order_by
    )
    consecutive_starts = with_previous(
        sliced, ["user_id"], order_by, location_cols
    ).select(
        "rental_id",
        "user_id",
        col("previous.rental_id").alias("previous_rental_id"),
        col("previous.start_station_id").alias("from_station_id"),
        col("start_station_id").alias("to_station_id"),
        seconds_between("previous.start_time", "start_time").alias("gap_sec"),
        distance_km("previous.position", "position").alias("apart_km"),
    )
    reachable_km = greatest(
        col("gap_sec") / 3600 * thresholds.rider_travel_kmh,
        lit(thresholds.gps_mismatch_km),
    )
    return consecutive_starts.where(col("apart_km") > reachable_km)


def find_duration_outliers(
    trips: DataFrame, max_mads: float = 5, min_trips: int = 10
) -> DataFrame:
    """Return trips more than ``max_mads`` median absolute deviations from their route's median duration."""
    durations = materialize(
        trips.select("rental_id", *ROUTE, "duration_sec")
        .dropna()
        .where("duration_sec > 0")
    )
    route_stats = median_and_deviation(
        durations, ROUTE, "duration_sec", min_trips
    ).where("mad > 0")
    outliers = lookup_join(
        durations,
        route_stats,
        ROUTE,
        "inner",
        f"abs(duration_sec - median) > {max_mads} * mad",
    )
    return outliers.withColumnsRenamed({"median": "median_sec", "mad": "mad_sec"})


def find_low_battery_starts(
    trips: DataFrame,
    raw_bikes: DataFrame,
    max_age_days: int = 7,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return e-bike trips where the latest report loaded in the preceding ``max_age_days`` days showed a low battery.

    Each day's last report is exploded over the dates on which it is the most recent one. This turns the as-of
    lookup into an equi-join with at most one match per trip.
    """
    reports = label_bikes(raw_bikes).withColumn("reported_on", to_utc_date(LOADED_AT))
    next_report_date = lead("reported_on").over(
        Window.partitionBy("bike_id").orderBy("reported_on")
    )
    low_battery_days = (
        latest_per_key(reports, ["bike_id", "reported_on"], ARRIVAL_ORDER)
        .withColumn(
            "fresh_until",
            least(next_report_date, date_add("reported_on", max_age_days)),
        )
        .where(f"bike_type = 'EBIKE' AND battery_level < {thresholds.low_battery_pct}")
        .withColumn(
            "ride_date", explode_date_range(date_add("reported_on", 1), "fresh_until")
        )
        .select("bike_id", "ride_date", "reported_on", "battery_level")
    )
    starts = trips.selectExpr(
        "rental_id", "bike_id", "start_time", "date(start_time) AS ride_date"
    )
    return lookup_join(
        starts, low_battery_days, ["bike_id", "ride_date"], "inner"
    ).drop("ride_date")


def station_quantiles(trips: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate percentiles of duration, distance and price per start station using mergeable sketches."""

    def summarize(measure: str) -> Column:
        quantiles = percentile_approx(
            col(measure).cast("double"), list(QUANTILES.values()), int(1 / rank_error)
        )
        return struct(count(measure).alias("value_count"), quantiles.alias("at")).alias(
            measure
        )

    measures = ["duration_sec", "distance_km", "price"]
    per_station = (
        trips.where("start_station_id IS NOT NULL")
        .groupBy("start_station_id")
        .agg(*map(summarize, measures))
    )
    quantile_exprs = (
        f"summary.at[{index}] AS {name}" for index, name in enumerate(QUANTILES)
    )
    return (
        per_station.unpivot("start_station_id", measures, "measure", "summary")
        .selectExpr(
            "start_station_id", "measure", "summary.value_count", *quantile_exprs
        )
        .where("value_count > 0")
    )
