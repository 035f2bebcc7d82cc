"""Named queries that fit a model on a data directory and return its predictions alongside held-out outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.functions.times import clock
from spokehouse.models import anomaly, fares
from spokehouse.models.demand import forecast_departures
from spokehouse.models.dormancy import predict_dormancy
from spokehouse.models.usage import cluster_stations
from spokehouse.settings import (
    DEFAULT_THRESHOLDS,
    FIRST_DAY,
    LAST_DAY,
    OCTOBER_RUN,
    YEAR_END,
)
from spokehouse.sources.scratch import materialize, scratch_path
from spokehouse.validation.layer import ValidatedDataset


def anomaly_probability_model(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Predict each fourth-quarter trip's anomaly probability with a model trained on earlier labeled trips."""
    dataset = ValidatedDataset(spark, data_dir)
    signals = materialize(
        anomaly.extract_trip_signals(dataset.trips(), dataset.stations())
    )
    is_training = col("start_time") < clock(OCTOBER_RUN.at)
    model = anomaly.fit(
        signals.where(is_training), model_path or scratch_path(spark, "anomaly-model")
    )
    return anomaly.score(model, signals.where(~is_training))


def fare_audit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each fourth-quarter trip's price with the expected price from tariffs fitted on earlier trips."""
    dataset = ValidatedDataset(spark, data_dir)
    trips = materialize(fares.priced_trips(dataset.trips(), dataset.bikes()))
    is_training = col("start_time") < clock(OCTOBER_RUN.at)
    return fares.audit_fares(
        trips.where(~is_training), fares.fit_tariffs(trips.where(is_training))
    )


def rider_dormancy_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each rider's probability of taking no trips in the last 30 days of the year."""
    cutoff = YEAR_END - timedelta(days=DEFAULT_THRESHOLDS.active_days)
    return predict_dormancy(ValidatedDataset(spark, data_dir).trips(), cutoff)


def station_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each station's daily departures in December from the previous eleven months."""
    return forecast_departures(
        ValidatedDataset(spark, data_dir).trips(),
        FIRST_DAY,
        LAST_DAY.replace(day=1),
        LAST_DAY,
    )


def station_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into four clusters by arrival time distribution."""
    return cluster_stations(ValidatedDataset(spark, data_dir).trips())
