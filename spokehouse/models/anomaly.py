"""Predict the probability that a trip is anomalous, using the source system's noisy labels for training."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from spokehouse.functions.rules import flags
from spokehouse.functions.times import seconds_between
from spokehouse.models.logistic import fit_logistic, probability
from spokehouse.risk.rules import with_station_offsets
from spokehouse.validation.rentals import speed_kmh

# Binary features. Multiple thresholds let the model learn that extreme values are data errors and plausible ones fraud.
SIGNALS = {
    "no_duration": "duration_sec IS NULL",
    "instant": "duration_sec <= 0",
    "under_a_minute": "duration_sec < 60",
    "under_two_minutes": "duration_sec < 120",
    "over_two_hours": "duration_sec > 7200",
    "clocked_under_two_minutes": "clocked_sec BETWEEN 0 AND 119",
    "ends_before_start": "clocked_sec < 0",
    "clocks_disagree": "abs(clocked_sec - duration_sec) > 60",
    "over_40_kmh": "speed_kmh > 40",
    "over_60_kmh": "speed_kmh > 60",
    "motionless": "distance_km = 0 AND duration_sec > 300",
    "no_distance": "distance_km IS NULL",
    "starts_200_m_off": "start_offset_km > 0.2",
    "starts_1_km_off": "start_offset_km > 1",
    "starts_100_km_off": "start_offset_km > 100",
    "ends_1_km_off": "end_offset_km > 1",
    "ends_100_km_off": "end_offset_km > 100",
    "at_night": "hour(start_time) < 5",
    "expensive": "price > 200",
    "pay_as_you_go": "plan_type = 'payg'",
}


def extract_trip_signals(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each trip's id, start time and ``SIGNALS`` features, with ``source_mark`` as the ``label``."""
    metrics = {
        "speed_kmh": speed_kmh(),
        "clocked_sec": seconds_between("start_time", "end_time"),
    }
    features = (
        with_station_offsets(trips, stations, "start", "end")
        .withColumns(metrics)
        .withColumns(flags(SIGNALS))
    )
    return features.selectExpr(
        "rental_id", "start_time", "source_mark AS label", *SIGNALS
    )


def fit(signals: DataFrame, model_path: str) -> PipelineModel:
    """Train on the labeled trips and save the model to a new directory, readable with ``PipelineModel.load``."""
    model = fit_logistic(signals.dropna(subset="label"), list(SIGNALS), "label")
    model.save(model_path)
    return model


def score(model: PipelineModel, signals: DataFrame) -> DataFrame:
    return signals.select("rental_id", "label", probability(model).alias("probability"))
