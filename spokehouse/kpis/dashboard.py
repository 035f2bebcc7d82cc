"""Trends and breakdowns of the headline KPIs."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    expr,
    greatest,
    grouping_id,
    lead,
    least,
    lit,
    max_by,
    struct,
    trunc,
)

from spokehouse.feeds import LOADED_AT, Layer
from spokehouse.functions.numbers import (
    sum_amounts,
    round_money,
    divide_money,
    percentage,
    price_aggregates,
)
from spokehouse.functions.rules import any_rule_matches
from spokehouse.functions.times import explode_date_range, month_start, to_utc_date
from spokehouse.kpis.headline import IS_ANOMALY, anomaly_score
from spokehouse.operators.dedup import latest_per_key
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import TableSpec
from spokehouse.validation import bikes
from spokehouse.validation.verdicts import filter_valid

CUBE_DIMENSIONS = ("month_start", "channel", "city_zone", "bike_type")
CUBE_TABLE = TableSpec(
    "curated/revenue_cube",
    """rolled_up int, month_start date, channel string, city_zone string, bike_type string,
    total_rentals bigint, anomalies bigint, total_revenue double, avg_revenue double""",
    keys=("rolled_up", *CUBE_DIMENSIONS),
)


def monthly_anomaly_score(rentals: DataFrame) -> DataFrame:
    """Compute the anomaly score per start month. Rentals with no start time are grouped under a null month."""
    return anomaly_score(
        rentals.withColumn("month_start", month_start("start_time")), "month_start"
    )


def channel_shares(rentals: DataFrame) -> DataFrame:
    """Compute each channel's percentage of all rentals."""
    counts = materialize(
        rentals.groupBy("channel").agg(count("*").alias("total_rentals"))
    )
    with_total = counts.withColumn(
        "all_rentals", counts.agg(F.sum("total_rentals")).scalar()
    )
    return with_total.select(
        "channel",
        "total_rentals",
        percentage("total_rentals", "all_rentals").alias("share_pct"),
    )


def daily_engagement(
    rentals: DataFrame,
    users: DataFrame,
    first_day: date,
    last_day: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute, per day, the riders active in the trailing window as a percentage of valid riders registered to date.

    Each ride day opens an activity interval that ends when the window expires or the rider's next ride day begins.
    A rider's intervals never overlap, so counting them gives an exact distinct rider count without
    exploding each ride into every window that contains it.
    """
    start = lit(first_day)
    end = lit(last_day)
    lookback_days = thresholds.active_days - 1
    ride_days = (
        rentals.selectExpr("user_id", "date(start_time) AS day")
        .where(col("day").between(first_day - timedelta(days=lookback_days), last_day))
        .distinct()
    )
    next_ride_day = lead("day").over(Window.partitionBy("user_id").orderBy("day"))
    active = ride_days.select(
        greatest("day", start).alias("since"),
        least(date_add("day", lookback_days), date_sub(next_ride_day, 1), end).alias(
            "until"
        ),
        lit(1).alias("active_count"),
    )
    registered = filter_valid(users).select(
        greatest("registration_date", start).alias("since"),
        end.alias("until"),
        lit(1).alias("total_count"),
    )
    date_spine = rentals.sparkSession.range(1).select(
        start.alias("since"), end.alias("until")
    )

    sums = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("active_count", "total_count")
    ]
    intervals = (
        union_all([active, registered, date_spine])
        .where("since <= until")
        .groupBy("since", "until")
        .agg(*sums)
    )
    daily = (
        intervals.withColumn("report_date", explode_date_range("since", "until"))
        .groupBy("report_date")
        .agg(*sums)
    )
    return daily.withColumn(
        "engagement_ratio", percentage("active_count", "total_count")
    )


def monthly_fleet_health(
    raw_bikes: DataFrame,
    first_day: date,
    last_day: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute fleet health and per-fault counts as of each month end, using only the reports loaded by then.

    Reports are deduplicated per bike and month, and the top-ranked one to date is forward-filled over months with none.
    """
    first_month, last_month = (lit(day.replace(day=1)) for day in (first_day, last_day))
    reports = bikes.label_bikes(raw_bikes).withColumn(
        "since", greatest(trunc(to_utc_date(LOADED_AT), "month"), first_month)
    )
    bike_window = Window.partitionBy("bike_id").orderBy("since")
    state = struct(
        "status", "battery_level", "last_service_date", "odometer_km", "dq_status"
    )
    intervals = latest_per_key(
        reports.where(col("since") <= last_month),
        ["bike_id", "since"],
        bikes.DEDUP_ORDER,
    ).select(
        max_by(state, struct(*bikes.DEDUP_ORDER)).over(bike_window).alias("state"),
        "since",
        coalesce(add_months(lead("since").over(bike_window), -1), last_month).alias(
            "until"
        ),
    )
    snapshots = intervals.selectExpr(
        "state.*", "explode(sequence(since, until, INTERVAL 1 MONTH)) AS month_start"
    )

    fault_rules = bikes.health_fault_rules("add_months(month_start, 1)", thresholds)
    counts = (
        filter_valid(snapshots)
        .groupBy("month_start")
        .agg(
            *(
                expr(f"count_if({condition}) AS {fault.lower()}_faults")
                for fault, condition in fault_rules.items()
            ),
            count_if(~any_rule_matches(fault_rules)).alias("healthy_bikes"),
            count("*").alias("total_bikes"),
        )
    )
    return counts.withColumn(
        "fleet_health_index", percentage("healthy_bikes", "total_bikes")
    )


def build_revenue_cube(validated: Layer) -> DataFrame:
    """Aggregate the valid rentals over every subset of ``CUBE_DIMENSIONS``.

    ``rolled_up`` is the grouping ID: one bit per rolled-up dimension, with the month as the most significant. Rentals
    are pre-aggregated to the finest grain, so the cube's 16x row expansion applies to aggregates, not to rentals.
    """
    zones = filter_valid(validated.stations).selectExpr(
        "station_id AS start_station_id", "city_zone"
    )
    bike_types = filter_valid(validated.bikes).select("bike_id", "bike_type")
    rentals = lookup_join(
        lookup_join(filter_valid(validated.rentals), zones, "start_station_id"),
        bike_types,
        "bike_id",
    )
    pre_aggregated = (
        rentals.withColumn("month_start", month_start("start_time"))
        .groupBy(*CUBE_DIMENSIONS)
        .agg(
            count("*").alias("total_rentals"),
            count_if(expr(IS_ANOMALY)).alias("anomalies"),
            *price_aggregates(),
        )
    )
    measures = [
        F.sum(column).alias(column)
        for column in ("total_rentals", "anomalies", "price_count")
    ]
    measures.append(sum_amounts("price_sum").alias("price_sum"))
    cube = pre_aggregated.cube(*CUBE_DIMENSIONS).agg(
        grouping_id().alias("rolled_up"), *measures
    )
    revenue_columns = {
        "total_revenue": round_money("price_sum"),
        "avg_revenue": divide_money("price_sum", "price_count"),
    }
    return cube.withColumns(revenue_columns).to(CUBE_TABLE.schema)
