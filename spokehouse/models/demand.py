"""A top-down forecast of each station's daily departures.

Most stations have too few trips for a per-station model. Instead, the network's weekly total is extrapolated with a
damped trend, then disaggregated by each station's recent share and day-of-week seasonality. The seasonality of
low-volume stations is shrunk toward the network's.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, datediff, expr, lit

from spokehouse.functions.times import explode_date_range
from spokehouse.sources.scratch import materialize


@dataclass(frozen=True)
class DemandModel:
    """Forecast hyperparameters. At ``pattern_trips`` trips, station and network seasonality have equal weight."""

    trend_weeks: int = 8
    weekly_damping: float = 0.8
    share_half_life_days: float = 120
    pattern_trips: float = 500


def forecast_departures(
    trips: DataFrame,
    history_start: date,
    first_day: date,
    last_day: date,
    model: DemandModel = DemandModel(),
) -> DataFrame:
    """Return predicted and actual daily departures from ``first_day`` to ``last_day`` for stations with history."""
    daily_counts = materialize(
        trips.selectExpr("start_station_id AS station_id", "date(start_time) AS day")
        .where(
            col("station_id").isNotNull() & col("day").between(history_start, last_day)
        )
        .groupBy("station_id", "day")
        .agg(count("*").alias("departures"))
        .withColumn("age", datediff(lit(first_day), "day"))
    )
    history = daily_counts.where("age > 0")
    station_days = (
        history.groupBy("station_id")
        .agg(_summarize_history(model).alias("own"))
        .withColumn("network", history.agg(_summarize_history(model)).scalar())
        .withColumn("day", explode_date_range(lit(first_day), lit(last_day)))
        .withColumn("weeks_ahead", datediff("day", lit(first_day)) / 7)
    )
    damped_weeks = (
        f"(pow({model.weekly_damping}, weeks_ahead) - 1) / ln({model.weekly_damping})"
    )
    weekly_total = f"greatest(network.mean_week + network.slope * ({model.trend_weeks / 2} + {damped_weeks}), 0)"
    pseudo_count = (
        f"{model.pattern_trips} * network.by_weekday[weekday(day)] / network.trips"
    )
    weekday_share = f"(own.by_weekday[weekday(day)] + {pseudo_count}) / (own.trips + {model.pattern_trips})"
    return station_days.join(
        daily_counts.where("age <= 0"), ["station_id", "day"], "left"
    ).selectExpr(
        "station_id",
        "day AS forecast_date",
        "coalesce(departures, 0) AS actual_departures",
        f"{weekly_total} * own.recent / network.recent * {weekday_share} AS predicted_departures",
    )


def _summarize_history(model: DemandModel) -> Column:
    """Aggregate the history into the forecast's summary statistics. All are sums, so zero-trip days need no rows."""
    weeks = model.trend_weeks
    trend_departures = f"if(age <= {7 * weeks}, departures, 0)"
    centred_week = f"({(weeks - 1) / 2}D - (age - 1) div 7)"
    weekday_sums = ", ".join(
        f"sum(if(weekday(day) = {weekday}, departures, 0))" for weekday in range(7)
    )
    return expr(f"""struct(
            sum(departures) AS trips,
            array({weekday_sums}) AS by_weekday,
            sum(departures * pow(0.5, age / {model.share_half_life_days})) AS recent,
            sum({trend_departures}) / {weeks} AS mean_week,
            sum({trend_departures} * {centred_week}) / {weeks * (weeks**2 - 1) / 12}D AS slope
        )""")
