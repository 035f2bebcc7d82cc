"""Predict the probability that a rider takes no trips in the next period."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil

from spokehouse.functions.times import (
    SECONDS_PER_DAY,
    ntz_to_epoch_seconds,
    epoch_seconds,
)
from spokehouse.models.logistic import fit_logistic, probability
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import materialize

# A month of inactivity is a weak signal for an occasional rider but strong for a daily one, hence log_rides_missed.
FEATURES = {
    "log_idle_days": "log1p(idle_days)",
    "log_trips": "log1p(prior_trips)",
    "log_trips_last_month": "log1p(last_month)",
    "log_trips_last_quarter": "log1p(last_quarter)",
    "log_daily_rate": "ln(daily_rate)",
    "log_rides_missed": "log1p(daily_rate * idle_days)",
}

# Cap on trip age, so that a single outlier date cannot distort a rider's trip rate.
_LOOKBACK_DAYS = 365


def predict_dormancy(
    trips: DataFrame,
    cutoff: datetime,
    training_periods: int = 3,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the dormancy probability and actual outcome for each rider with a trip before ``cutoff``.

    The model is trained on snapshots from earlier periods, whose labels were already known at the cutoff.
    Later trips are used only to populate ``went_dormant``.
    """
    snapshots = materialize(
        _build_feature_snapshots(
            trips, cutoff, training_periods, thresholds.active_days
        )
    )
    model = fit_logistic(
        snapshots.where("periods_back > 0"), list(FEATURES), "went_dormant"
    )
    current = snapshots.where("periods_back = 0")
    return current.select(
        "user_id",
        "prior_trips",
        "went_dormant",
        probability(model).alias("probability"),
    )


def _build_feature_snapshots(
    trips: DataFrame, cutoff: datetime, periods: int, period_days: int
) -> DataFrame:
    """Build point-in-time features and labels per rider, as of the cutoff and each whole period before it."""
    days_before = ceil(
        (epoch_seconds(cutoff) - ntz_to_epoch_seconds("start_time")) / SECONDS_PER_DAY
    )
    rider_stats = (
        trips.dropna(subset=["user_id", "start_time"])
        .select("user_id", days_before.alias("days_before"))
        .withColumn("periods_back", F.expr(f"explode(sequence(0, {periods}))"))
        .withColumn("age", F.expr(f"days_before - periods_back * {period_days}"))
        .groupBy("user_id", "periods_back")
        .agg(
            F.expr("count_if(age > 0) AS prior_trips"),
            F.expr("count_if(age BETWEEN 1 AND 30) AS last_month"),
            F.expr("count_if(age BETWEEN 1 AND 90) AS last_quarter"),
            F.expr(
                f"least(min(age) FILTER (WHERE age > 0), {_LOOKBACK_DAYS}) AS idle_days"
            ),
            F.expr(f"least(max(age), {_LOOKBACK_DAYS}) AS known_days"),
            F.expr(f"count_if(age <= 0 AND age > -{period_days}) = 0 AS went_dormant"),
        )
        .where("prior_trips > 0")
        .withColumn(
            "daily_rate",
            F.expr(f"prior_trips / (known_days - idle_days + {period_days})"),
        )
    )
    # Rounding to one decimal costs negligible accuracy and lets many riders collapse into one weighted training row.
    features = (f"rint(10 * {expr}) / 10 AS {name}" for name, expr in FEATURES.items())
    return rider_stats.selectExpr(
        "user_id", "periods_back", "prior_trips", "went_dormant", *features
    )
