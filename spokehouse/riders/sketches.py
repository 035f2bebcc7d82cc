"""Daily HyperLogLog sketches for estimating distinct riders over any date range without rescanning trips."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
)

from spokehouse.functions.times import explode_date_range
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.tables import TableSpec

TABLE = TableSpec(
    "curated/daily_riders",
    "ride_date date, channel string, trip_count bigint, riders binary",
    keys=("ride_date", "channel"),
)

# 2**14 buckets give a standard error of 0.8% in at most 16 kB.
SKETCH_BITS = 14


def daily_summaries(trips: DataFrame) -> DataFrame:
    """Return the trip count and an HLL sketch of rider IDs for each day and channel."""
    grouped = trips.dropna(subset=["user_id", "start_time"]).groupBy(
        expr("date(start_time) AS ride_date"), "channel"
    )
    # Prefix the IDs because the sketch ignores empty strings.
    rider_sketch = hll_sketch_agg(expr("'#' || user_id"), SKETCH_BITS)
    return grouped.agg(count("*").alias("trip_count"), rider_sketch.alias("riders"))


def riders_between(summaries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return the trip count and estimated distinct riders per channel over a date range."""
    return (
        summaries.where(col("ride_date").between(first_day, last_day))
        .groupBy("channel")
        .agg(*_summary_aggregates())
    )


def trailing_riders(
    summaries: DataFrame,
    first_day: date,
    last_day: date,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the trip count and estimated distinct riders per channel over each report date's trailing window."""
    lookback_days = thresholds.active_days - 1
    in_range = summaries.where(
        col("ride_date").between(first_day - timedelta(days=lookback_days), last_day)
    )
    start = greatest("ride_date", lit(first_day))
    end = least(date_add("ride_date", lookback_days), lit(last_day))
    return (
        in_range.withColumn("report_date", explode_date_range(start, end))
        .groupBy("report_date", "channel")
        .agg(*_summary_aggregates())
    )


def _summary_aggregates() -> list[Column]:
    approx_riders = hll_sketch_estimate(hll_union_agg("riders"))
    return [
        F.sum("trip_count").alias("trip_count"),
        approx_riders.alias("approx_riders"),
    ]
