"""Revenue by rider segment, and restatements of monthly figures after month end."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lag, struct, trunc

from spokehouse.feeds import ARRIVAL_ORDER, LOADED_AT
from spokehouse.functions.numbers import (
    amount,
    sum_amounts,
    round_money,
    divide_money,
    price_aggregates,
)
from spokehouse.functions.rules import first_matching_rule
from spokehouse.functions.times import month_start, to_utc_date
from spokehouse.operators.dedup import latest_per_key
from spokehouse.operators.joins import lookup_join
from spokehouse.validation.rentals import parse_rentals
from spokehouse.validation.verdicts import filter_valid

# Riders are assigned to the first matching segment, defaulting to PRIVATE.
SEGMENTS = {"CORPORATE": "corporate_user_flag = 1", "STUDENT": "student_flag = 1"}


def revenue_by_segment(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Compute rider count, trip count and revenue per segment and price plan, for valid riders only.

    Trips are pre-aggregated per rider and plan before the join, which also gives an exact distinct rider count.
    """
    segments = filter_valid(users).select(
        "user_id", first_matching_rule(SEGMENTS, "PRIVATE").alias("segment")
    )
    per_rider = trips.groupBy("user_id", "plan_type").agg(
        count("*").alias("trip_count"), *price_aggregates()
    )
    sums = [F.sum(name).alias(name) for name in ("trip_count", "price_count")]
    sums.append(sum_amounts("price_sum").alias("price_sum"))
    grouped = lookup_join(per_rider, segments, "user_id", "inner").groupBy(
        "segment", "plan_type"
    )
    return grouped.agg(count("*").alias("rider_count"), *sums).select(
        "segment",
        "plan_type",
        "rider_count",
        "trip_count",
        round_money("price_sum").alias("total_revenue"),
        divide_money("price_sum", "price_count").alias("revenue_per_trip"),
        divide_money("price_sum", "rider_count").alias("revenue_per_rider"),
    )


def compute_restatements(raw_rentals: DataFrame) -> DataFrame:
    """Compute the change in rental count and revenue per ride month and load month, with running totals.

    Rentals are deduplicated to the latest version per load month, so window partitions stay small however often a
    rental is resent. Each remaining version adds its own price and reverses that of the previous version.
    """
    versions = parse_rentals(raw_rentals.dropna(subset="rental_id")).withColumns(
        {
            "load_month": trunc(to_utc_date(LOADED_AT), "month"),
            "sale": struct(month_start("start_time").alias("ride_month"), "price"),
        }
    )
    changes = (
        latest_per_key(versions, ["rental_id", "load_month"], ARRIVAL_ORDER)
        .withColumn(
            "replaced",
            lag("sale").over(Window.partitionBy("rental_id").orderBy("load_month")),
        )
        .selectExpr("load_month", "stack(2, 1, sale, -1, replaced) AS (sign, entry)")
        .where("entry IS NOT NULL")
        .groupBy("entry.ride_month", "load_month")
        .agg(
            F.sum("sign").alias("rental_change"),
            sum_amounts(amount("sign * nvl(entry.price, 0)")).alias("price_sum"),
        )
        .where(
            "rental_change != 0 OR double(price_sum.whole) != -double(price_sum.fraction)"
        )
    )
    running_window = Window.partitionBy("ride_month").orderBy("load_month")
    running_sums = (
        F.sum(f"price_sum.{part}").over(running_window).alias(part)
        for part in ("whole", "fraction")
    )
    return changes.withColumn("price_sum_so_far", struct(*running_sums)).select(
        "ride_month",
        "load_month",
        "rental_change",
        round_money("price_sum").alias("revenue_change"),
        F.sum("rental_change").over(running_window).alias("rentals_to_date"),
        round_money("price_sum_so_far").alias("revenue_to_date"),
    )
