"""Tests comparing approximate and model-based queries with brute-force results and holdout data."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array

from spokehouse.models import anomaly
from spokehouse.models import queries as models
from spokehouse.models.demand import forecast_departures
from spokehouse.models.dormancy import predict_dormancy
from spokehouse.models.usage import cluster_stations
from spokehouse.riders.queries import approx_active_riders
from spokehouse.riders.sketches import daily_summaries, riders_between
from spokehouse.risk.queries import approx_trip_quantiles
from spokehouse.validation.layer import ValidatedDataset
from tests.brute_force import area_under_roc
from tests.comparison import to_dict_by_key, run_sql_definition, rows


@pytest.fixture(params=["usual_data", "messy_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def run_definition_as_pandas(data_dir, name) -> pd.DataFrame:
    return run_sql_definition(data_dir, name).to_pandas()


def test_approx_active_riders_are_within_five_percent(spark, data_dir):
    estimates = approx_active_riders(spark, data_dir).toPandas()
    joined = run_definition_as_pandas(data_dir, "exact_active_riders").merge(
        estimates, "outer", ["report_date", "channel", "trip_count"]
    )
    assert (
        (joined.approx_riders - joined.riders).abs()
        <= np.maximum(2, 0.05 * joined.riders)
    ).all()


def test_daily_sketches_merge_over_date_range_at_high_cardinality(spark):
    trips = spark.range(300_000).selectExpr(
        "string(id div 3) AS user_id",
        "make_timestamp_ntz(2025, 1, 1 + id % 3, 0, 0, 0) AS start_time",
        "'app' AS channel",
    )
    ((_, trip_count, rider_count),) = riders_between(
        daily_summaries(trips), date(2025, 1, 2), date(2025, 1, 9)
    ).collect()
    assert (trip_count, rider_count) == (200_000, pytest.approx(100_000, rel=0.03))


def test_approx_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    values = (
        run_definition_as_pandas(data_dir, "trips")
        .melt("start_station_id", ["duration_sec", "distance_km", "price"])
        .dropna()
    )
    groups = {
        key: np.sort(group.value)
        for key, group in values.groupby(["start_station_id", "variable"])
    }
    estimates = approx_trip_quantiles(spark, data_dir).collect()
    assert sorted(row[:3] for row in estimates) == sorted(
        (*key, len(group)) for key, group in groups.items()
    )
    for row in estimates:
        for quantile, estimate in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            ranks = np.flatnonzero(groups[row[:2]] == estimate) + 1
            assert (
                np.abs(ranks - quantile * row.value_count).min()
                <= 0.005 * row.value_count + 1
            )


def test_usage_clusters_are_a_converged_kmeans_solution(spark, data_dir):
    clustered = (
        models.station_usage_clusters(spark, data_dir)
        .toPandas()
        .sort_values("station_id")
    )
    trips = run_definition_as_pandas(data_dir, "trips").dropna(
        subset=["end_station_id", "end_time"]
    )
    counts = pd.crosstab(trips.end_station_id, trips.end_time.dt.hour // 4)
    profiles = np.stack(clustered.profile)
    assert list(clustered.station_id) == list(counts.index)
    np.testing.assert_allclose(
        profiles * clustered.arrivals.to_numpy()[:, None], counts
    )

    assert set(clustered.cluster_id) == {0, 1, 2, 3}
    centroids = np.stack(
        [profiles[clustered.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(profiles)), clustered.cluster_id]
        <= distances.min(axis=1) + 1e-9
    ).all()


def test_clustering_handles_fewer_profiles_than_clusters(spark):
    arrivals = [
        ("a", datetime(2025, 1, 1, 1)),
        ("b", datetime(2025, 1, 1, 2)),
        ("c", datetime(2025, 1, 1, 9)),
    ]
    trips = spark.createDataFrame(
        [*arrivals, (None, None)], "end_station_id string, end_time timestamp_ntz"
    )
    clusters = to_dict_by_key(cluster_stations(trips), "station_id", "cluster_id")
    assert clusters["a"] == clusters["b"] != clusters["c"]


def test_anomaly_model_meets_holdout_auc_and_calibration_targets_and_reloads(
    spark, usual_data, tmp_path
):
    scored = models.anomaly_probability_model(
        spark, usual_data, str(tmp_path / "model")
    ).toPandas()
    holdout = run_definition_as_pandas(usual_data, "trips").query(
        "start_time >= '2025-10-01'"
    )
    assert sorted(scored.rental_id) == sorted(holdout.rental_id)
    labeled = scored.dropna(subset="label").astype({"label": bool})
    assert area_under_roc(labeled.label, labeled.probability) >= 0.75
    assert labeled.probability.mean() == pytest.approx(labeled.label.mean(), abs=0.02)

    dataset = ValidatedDataset(spark, usual_data)
    rescored = PipelineModel.load(str(tmp_path / "model")).transform(
        anomaly.extract_trip_signals(dataset.trips(), dataset.stations())
    )
    reloaded_scores = to_dict_by_key(
        rescored.withColumn("chance", vector_to_array(rescored.probability)[1]),
        "rental_id",
        "chance",
    )
    np.testing.assert_allclose(
        scored.probability, scored.rental_id.map(reloaded_scores)
    )


def test_dormancy_model_meets_auc_target_without_data_leakage(spark, usual_data):
    cutoff = datetime(2025, 12, 2)
    scored = (
        models.rider_dormancy_model(spark, usual_data).toPandas().set_index("user_id")
    )
    trips = run_definition_as_pandas(usual_data, "trips")
    assert (
        scored.prior_trips.to_dict()
        == trips[trips.start_time < cutoff].user_id.value_counts().to_dict()
    )
    returning_user_ids = trips[
        trips.start_time.between(cutoff, "2026-01-01", inclusive="left")
    ].user_id
    assert (scored.went_dormant != scored.index.isin(returning_user_ids)).all()
    assert area_under_roc(scored.went_dormant, scored.probability) >= 0.8

    pre_cutoff_trips = (
        ValidatedDataset(spark, usual_data).trips().where("start_time < '2025-12-02'")
    )
    assert (
        to_dict_by_key(
            predict_dormancy(pre_cutoff_trips, cutoff), "user_id", "probability"
        )
        == scored.probability.to_dict()
    )


@pytest.mark.parametrize(
    "query", [models.anomaly_probability_model, models.rider_dormancy_model]
)
def test_models_return_valid_probabilities_for_messy_data(spark, messy_data, query):
    scored = query(spark, messy_data).toPandas()
    assert len(scored) and scored.probability.between(0, 1).all()


def test_forecast_beats_seasonal_naive_baseline_without_data_leakage(spark, usual_data):
    forecast = (
        models.station_demand_forecast(spark, usual_data)
        .toPandas()
        .sort_values(["station_id", "forecast_date"])
    )
    trips = run_definition_as_pandas(usual_data, "trips").dropna(
        subset=["start_station_id", "start_time"]
    )
    counts = Counter(zip(trips.start_station_id, trips.start_time.dt.date))
    training_stations = {
        station
        for station, day in counts
        if date(2025, 1, 1) <= day <= date(2025, 11, 30)
    }
    station_days = [
        (station, date(2025, 12, day))
        for station in sorted(training_stations)
        for day in range(1, 32)
    ]
    assert list(zip(forecast.station_id, forecast.forecast_date)) == station_days

    actual = np.array([counts[station_day] for station_day in station_days])
    baseline = np.array(
        [
            counts[station, date(2025, 11, 24 + day.weekday())]
            for station, day in station_days
        ]
    )
    predicted = forecast.predicted_departures.to_numpy()
    assert list(forecast.actual_departures) == list(actual) and (predicted >= 0).all()
    assert ((predicted - actual) ** 2).sum() <= 0.75 * ((baseline - actual) ** 2).sum()
    assert predicted.sum() == pytest.approx(actual.sum(), rel=0.3)

    pre_cutoff_trips = (
        ValidatedDataset(spark, usual_data).trips().where("start_time < '2025-12-01'")
    )
    history_only_forecast = forecast_departures(
        pre_cutoff_trips, date(2025, 1, 1), date(2025, 12, 1), date(2025, 12, 31)
    )
    np.testing.assert_allclose(
        [row[-1] for row in rows(history_only_forecast)], predicted
    )


def test_fare_model_beats_median_price_baseline(spark, usual_data):
    trips = run_definition_as_pandas(usual_data, "trips").query(
        "price >= 0 and duration_sec >= 0 and distance_km >= 0"
    )
    audited = models.fare_audit_model(spark, usual_data).toPandas()
    assert sorted(audited.rental_id) == sorted(
        trips[trips.start_time >= "2025-10-01"].rental_id
    )
    baseline_error = (
        (audited.price - trips[trips.start_time < "2025-10-01"].price.median())
        .abs()
        .median()
    )
    assert (
        audited.expected_price >= 0
    ).all() and audited.price_gap.abs().median() <= 0.01 * baseline_error
