"""The five headline KPIs. Channels are grouped by exact match, and a null channel forms its own group.

KPIs over the validated rentals or the fact table also accept their pre-aggregated subtotals, with the same result.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, expr, lit, when

from spokehouse.curated.fact import START_MONTH
from spokehouse.feeds import Layer
from spokehouse.functions.numbers import (
    sum_amounts,
    round_money,
    divide_money,
    percentage,
    price_aggregates,
)
from spokehouse.functions.times import as_utc, clock
from spokehouse.operators.joins import union_all
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.validation.bikes import is_healthy
from spokehouse.validation.verdicts import filter_valid

IS_ANOMALY = "ultra_short_trip_flag = 1 OR unrealistic_speed_flag = 1"

# Column holding the number of rentals aggregated into a subtotal row.
_SUBTOTAL = "subtotal_rentals"


def anomaly_score(rentals: DataFrame, *group_cols: str) -> DataFrame:
    """Compute the share of validated rentals that are ultra-short or unrealistically fast, overall or per group."""
    anomalies = _count_rentals(rentals, IS_ANOMALY).alias("anomalies")
    counts = rentals.groupBy(*group_cols).agg(
        anomalies, _count_rentals(rentals).alias("total")
    )
    return counts.withColumn("anomaly_percentage", percentage("anomalies", "total"))


def average_revenue(rentals: DataFrame) -> DataFrame:
    """Compute the rental count and average price per channel, including invalid rentals."""
    return _channel_totals(rentals).select(
        "channel",
        "total_rentals",
        divide_money("price_sum", "price_count").alias("avg_revenue"),
    )


def revenue_by_channel(fact: DataFrame) -> DataFrame:
    """Compute the rental count, average price and revenue per channel over valid fact rows, including flagged ones."""
    return _channel_totals(filter_valid(fact)).select(
        "channel",
        "total_rentals",
        divide_money("price_sum", "price_count").alias("avg_rental_revenue"),
        round_money("price_sum").alias("total_revenue"),
    )


def rider_engagement(
    fact: DataFrame,
    users: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the number of riders with a recent rental as a percentage of valid riders.

    The fact table retains rentals of riders who later became invalid, so the ratio can exceed 100. If ``fact`` has
    its partition column, partition pruning limits the scan to the most recent months.
    """
    window_start = _active_window_start(as_of, thresholds)
    recent = fact.where(col("start_time") >= clock(window_start))
    if START_MONTH in fact.columns:
        recent = recent.where(col(START_MONTH) >= f"{window_start:%Y-%m}")
    active = recent.agg(count_distinct("user_id").alias("active_count"))
    registered = filter_valid(users).agg(count("*").alias("total_count"))
    counts = union_all([active, registered]).agg(
        *(F.max(name).alias(name) for name in ("active_count", "total_count"))
    )
    return counts.withColumn(
        "active_rider_engagement_ratio", percentage("active_count", "total_count")
    )


def fleet_health(
    bikes: DataFrame, as_of: datetime, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the percentage of valid bikes that are healthy."""
    healthy_count = count_if(is_healthy(as_of, thresholds)).alias("healthy_bikes")
    counts = filter_valid(bikes).agg(healthy_count, count("*").alias("total_bikes"))
    return counts.withColumn(
        "fleet_health_index", percentage("healthy_bikes", "total_bikes")
    )


def rental_subtotals(rentals: DataFrame, *group_cols: str) -> DataFrame:
    """Pre-aggregate validated rentals to the coarsest grain that supports the KPIs for any slice of ``group_cols``."""
    grouped = rentals.groupBy(
        *group_cols, "channel", "ultra_short_trip_flag", "unrealistic_speed_flag"
    )
    return grouped.agg(count("*").alias(_SUBTOTAL), *price_aggregates())


def fact_subtotals(
    fact: DataFrame, as_of: datetime, thresholds: Thresholds, *group_cols: str
) -> DataFrame:
    """Pre-aggregate the fact table for the KPIs. Distinct counts are not additive, so active riders stay separate."""
    active_user_id = when(
        col("start_time") >= clock(_active_window_start(as_of, thresholds)),
        col("user_id"),
    )
    grouped = fact.groupBy(
        *group_cols, "channel", "dq_status", active_user_id.alias("user_id")
    )
    return grouped.agg(
        count("*").alias(_SUBTOTAL),
        *price_aggregates(),
        F.max("start_time").alias("start_time"),
    )


def register_kpi_views(
    validated: Layer,
    fact: DataFrame,
    as_of: datetime,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, DataFrame]:
    """Register the five KPIs as temp views for ``spark.sql`` and return them keyed by view name."""
    kpis = {
        "kpi_anomaly_score": anomaly_score(validated.rentals),
        "kpi_avg_revenue": average_revenue(validated.rentals),
        "kpi_rider_engagement": rider_engagement(
            fact, validated.users, as_of, thresholds
        ),
        "kpi_fleet_health": fleet_health(validated.bikes, as_of, thresholds),
        "kpi_revenue_by_channel": revenue_by_channel(fact),
    }
    return {name: register_view(kpi, name) for name, kpi in kpis.items()}


def register_view(kpi: DataFrame, name: str) -> DataFrame:
    kpi.createOrReplaceTempView(name)
    return kpi


def unpivot_kpis(kpis: dict[str, DataFrame]) -> DataFrame:
    """Unpivot the KPIs into one long-format table of ``kpi``, ``channel``, ``metric`` and ``value``."""

    def unpivot_kpi(name: str, kpi: DataFrame) -> DataFrame:
        metrics = [
            col(column).cast("double").alias(column)
            for column in kpi.columns
            if column != "channel"
        ]
        channel = (
            col("channel") if "channel" in kpi.columns else lit(None).cast("string")
        )
        return kpi.unpivot(
            [lit(name).alias("kpi"), channel.alias("channel")],
            metrics,
            "metric",
            "value",
        )

    return union_all(unpivot_kpi(name, kpi) for name, kpi in kpis.items())


def _active_window_start(as_of: datetime, thresholds: Thresholds) -> datetime:
    return as_utc(as_of) - timedelta(days=thresholds.active_days)


def _count_rentals(rentals: DataFrame, condition: str = "true") -> Column:
    if _SUBTOTAL in rentals.columns:
        return expr(f"coalesce(sum({_SUBTOTAL}) FILTER (WHERE {condition}), 0)")
    return count_if(expr(condition))


def _channel_totals(rentals: DataFrame) -> DataFrame:
    subtotal_aggs = [
        sum_amounts("price_sum").alias("price_sum"),
        F.sum("price_count").alias("price_count"),
    ]
    price_aggs = subtotal_aggs if _SUBTOTAL in rentals.columns else price_aggregates()
    return rentals.groupBy("channel").agg(
        _count_rentals(rentals).alias("total_rentals"), *price_aggs
    )
