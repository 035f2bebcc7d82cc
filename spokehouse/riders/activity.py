"""Dormancy and retention. Trips are aggregated per rider before any join to avoid skew from frequent riders."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, expr, lag, lead, when

from spokehouse.functions.numbers import percentage
from spokehouse.functions.rules import first_matching_rule
from spokehouse.functions.times import clock, month_start
from spokehouse.operators.joins import lookup_join
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.validation.verdicts import filter_valid

LIFECYCLE_STAGES = ("new", "retained", "returned", "lapsed")


def classify_riders(
    trips: DataFrame,
    users: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Classify each valid rider as ACTIVE, DORMANT or NEVER (no trips), and add the days since their last trip."""
    trip_stats = trips.groupBy("user_id").agg(
        count("start_time").alias("trip_count"), F.max("start_time").alias("last_start")
    )
    last_start = col("last_start")
    segment = (
        when(last_start.isNull(), "NEVER")
        .when(
            last_start >= clock(as_of - timedelta(days=thresholds.active_days)),
            "ACTIVE",
        )
        .otherwise("DORMANT")
    )
    riders = (
        filter_valid(users)
        .select("user_id")
        .join(trip_stats, "user_id", "left")
        .fillna({"trip_count": 0})
    )
    return riders.withColumns(
        {"idle_days": datediff(clock(as_of), last_start), "segment": segment}
    )


def cohort_retention(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Compute monthly retention of valid riders by registration cohort, starting with the registration month."""
    cohorts = (
        filter_valid(users)
        .select("user_id", month_start("registration_date").alias("cohort_month"))
        .dropna()
    )
    ride_months = (
        trips.select("user_id", month_start("start_time").alias("ride_month"))
        .dropna()
        .distinct()
    )
    active_counts = (
        ride_months.join(cohorts, "user_id")
        .where("ride_month >= cohort_month")
        .groupBy(
            "cohort_month",
            expr("int(months_between(ride_month, cohort_month)) AS months_since"),
        )
        .agg(count("*").alias("active_riders"))
    )
    cohort_sizes = cohorts.groupBy("cohort_month").agg(count("*").alias("cohort_size"))
    return lookup_join(active_counts, cohort_sizes, "cohort_month", "inner").select(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_riders",
        percentage("active_riders", "cohort_size").alias("retention_pct"),
    )


def monthly_lifecycle(trips: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Count riders by month and lifecycle stage to explain month-over-month changes in active riders.

    An active rider is new, retained from the previous month, or returned after a gap. A rider who was active in the
    previous month but not the current one has lapsed. The window functions run over one row per rider and month.
    """
    rider_window = Window.partitionBy("user_id").orderBy("month")
    ride_months = (
        trips.select("user_id", month_start("start_time").alias("month"))
        .dropna()
        .distinct()
        .withColumns(
            {
                "earlier": lag("month").over(rider_window),
                "later": lead("month").over(rider_window),
            }
        )
    )
    stage = first_matching_rule(
        {"new": "earlier IS NULL", "retained": "earlier = add_months(month, -1)"},
        "returned",
    )
    rider_stages = ride_months.withColumn("active_as", stage).selectExpr(
        """stack(2, month, active_as, add_months(month, 1), if(later = add_months(month, 1), NULL, 'lapsed'))
        AS (month_start, stage)"""
    )
    stage_counts = (
        count_if(col("stage") == name).alias(f"{name}_riders")
        for name in LIFECYCLE_STAGES
    )
    return (
        rider_stages.dropna()
        .where(col("month_start").between(first_day.replace(day=1), last_day))
        .groupBy("month_start")
        .agg(count_if(col("stage") != "lapsed").alias("active_riders"), *stage_counts)
    )
