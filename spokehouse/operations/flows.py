"""Station departure and arrival metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

TRIP_ENDS = ("start_station_id", "start_time", "end_station_id", "end_time")


def station_events(trips: DataFrame, weight: str = "1") -> DataFrame:
    """Unpivot each trip into two events with ``station_id``, ``event_time``, ``departures`` and ``arrivals``.

    The departure and arrival are filtered independently: each is kept if its station and time are not null.
    """
    events = trips.selectExpr(
        f"""stack(2, start_station_id, start_time, {weight}, 0, end_station_id, end_time, 0, {weight})
        AS (station_id, event_time, departures, arrivals)"""
    )
    return events.where("station_id IS NOT NULL AND event_time IS NOT NULL")


def flow_totals() -> list[Column]:
    """Return the aggregate expressions for ``departures``, ``arrivals`` and ``net_flow``."""
    departures = F.sum("departures")
    arrivals = F.sum("arrivals")
    return [
        departures.alias("departures"),
        arrivals.alias("arrivals"),
        (arrivals - departures).alias("net_flow"),
    ]


def flow_per_second(trips: DataFrame) -> DataFrame:
    """Aggregate events by station and second, which caps each station at 86,400 rows per day."""
    return station_events(trips).groupBy("station_id", "event_time").agg(*flow_totals())


def flow_per_day(trips: DataFrame) -> DataFrame:
    return (
        station_events(trips)
        .groupBy("station_id", expr("date(event_time) AS flow_date"))
        .agg(*flow_totals())
    )


def rebalancing_loads(trips: DataFrame) -> DataFrame:
    """Compute each station's ``load`` (bikes to deliver or collect) as the sum of its absolute daily net flows."""
    return (
        flow_per_day(trips)
        .groupBy("station_id")
        .agg(expr("sum(abs(net_flow)) AS load"))
    )


def daily_stock_requirements(trips: DataFrame) -> DataFrame:
    """Compute each station's daily flow, and the bikes and free docks needed at midnight to meet all demand."""
    day_window = Window.partitionBy("station_id", "flow_date").orderBy("event_time")
    return (
        flow_per_second(trips)
        .withColumn("flow_date", expr("date(event_time)"))
        .withColumn("balance", F.sum("net_flow").over(day_window))
        .groupBy("station_id", "flow_date")
        .agg(
            *flow_totals(),
            expr("greatest(-min(balance), 0) AS bikes_needed"),
            expr("greatest(max(balance), 0) AS docks_needed"),
        )
    )
