"""Utilization metrics for fleet sizing: bikes used, usage time and peak concurrency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, floor, row_number, sequence

from spokehouse.functions.times import SECONDS_PER_DAY, ntz_to_epoch_seconds
from spokehouse.operators.joins import lookup_join

_ZONE_DAY_KEYS = ["city_zone", "day"]


def daily_utilization(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute distinct bikes used, usage time, and peak concurrency with its earliest time, per start zone and date.

    Only trips with a bike id and timestamps spanning one second to one day count. Overlapping trips of a bike count once.
    Departures and returns are netted per second before each window, so a window partition has at most one row per second.
    """
    epoch_cols = (
        ntz_to_epoch_seconds("start_time").alias("start"),
        ntz_to_epoch_seconds("end_time").alias("end"),
    )
    intervals = trips.dropna(subset="bike_id").select(
        "bike_id", "start_station_id", *epoch_cols
    )
    zones = stations.selectExpr("station_id AS start_station_id", "city_zone")
    day_start_sql = f"day * {SECONDS_PER_DAY}"
    events = (
        lookup_join(
            intervals.where(f"end - start BETWEEN 1 AND {SECONDS_PER_DAY}"),
            zones,
            "start_station_id",
        )
        .withColumn(
            "day",
            explode(
                sequence(
                    *(floor(expr(t) / SECONDS_PER_DAY) for t in ("start", "end - 1"))
                )
            ),
        )
        .selectExpr(
            *_ZONE_DAY_KEYS,
            "bike_id",
            f"start - {day_start_sql} AS start",
            f"end - {day_start_sql} AS end",
        )
        .selectExpr(
            "*",
            f"stack(2, greatest(start, 0), 1, least(end, {SECONDS_PER_DAY}), -1) AS (second, step)",
        )
    )
    is_first_of_day = (
        row_number().over(
            Window.partitionBy(*_ZONE_DAY_KEYS, "bike_id").orderBy("second")
        )
        == 1
    )
    bike_events = _with_running_level(events, [*_ZONE_DAY_KEYS, "bike_id"]).withColumns(
        {
            "step": expr("int(level > 0) - int(level - step > 0)"),
            "is_first": is_first_of_day,
        }
    )
    peak = expr("max(struct(level, -second AS earliness)) AS peak")
    return (
        _with_running_level(
            bike_events, _ZONE_DAY_KEYS, "count_if(is_first) AS new_bikes"
        )
        .groupBy(*_ZONE_DAY_KEYS)
        .agg(
            F.sum("new_bikes").alias("bikes_used"),
            expr("-sum(step * second) AS bike_seconds"),
            peak,
        )
        .selectExpr(
            "city_zone",
            "date_from_unix_date(int(day)) AS usage_date",
            "bikes_used",
            "bike_seconds",
            "peak.level AS peak_bikes_out",
            "cast(usage_date AS timestamp_ntz) - make_dt_interval(0, 0, 0, peak.earliness) AS peak_time",
        )
    )


def _with_running_level(
    events: DataFrame, keys: Sequence[str], *extra_aggs: str
) -> DataFrame:
    """Sum ``step`` per key and second, and add its running total as ``level``."""
    net_steps = events.groupBy(*keys, "second").agg(
        F.sum("step").alias("step"), *map(expr, extra_aggs)
    )
    return net_steps.withColumn(
        "level", F.sum("step").over(Window.partitionBy(*keys).orderBy("second"))
    )
