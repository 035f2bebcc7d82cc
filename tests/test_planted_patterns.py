"""Test the models and service areas on small synthetic datasets with known patterns and edge-case rows."""

import random
from datetime import date, datetime, timedelta

import pytest

from spokehouse.feeds import RENTALS, STATIONS
from spokehouse.models import queries as models
from spokehouse.operations.queries import station_service_areas
from tests.brute_force import area_under_roc
from tests.comparison import to_dict_by_key
from tests.samples import write_dataset

EDGE_CASE_RIDES = [
    dict.fromkeys(RENTALS.columns),
    dict.fromkeys(RENTALS.columns[1:]) | {"start_time": "2025-11-11 11:11:11"},
    dict.fromkeys(RENTALS.columns[1:], "junk"),
    {
        "user_id": "ancient",
        "start_station_id": None,
        "start_time": "0001-01-01 00:00:00",
    },
    {
        "user_id": "unborn",
        "start_station_id": "unbuilt",
        "start_time": "9999-12-31 23:59:59",
    },
]


@pytest.fixture
def luck():
    return random.Random(0)


@pytest.fixture
def dataset(tmp_path):
    def write(rides, stations=({},)):
        rentals = [
            {"rental_id": f"R{i}"} | ride
            for i, ride in enumerate([*rides, *EDGE_CASE_RIDES])
        ]
        return write_dataset(
            tmp_path,
            {RENTALS: rentals + rentals[:5], STATIONS: stations},
            files={},
            grants=[],
        )

    return write


def make_timestamp_for_day(day_offset: int) -> str:
    return str(datetime(2025, 1, 1, 8) + timedelta(days=day_offset))


def test_anomaly_model_predicts_flagged_rides(spark, dataset, luck):
    def make_ride():
        anomaly = luck.choice(
            [{}] * 8 + [{"duration_sec": "30"}, {"end_gps": "10.5,20"}]
        )
        is_flagged = luck.random() < (0.9 if anomaly else 0.01)
        return anomaly | {
            "start_time": make_timestamp_for_day(luck.randrange(365)),
            "end_time": None,
            "is_flagged": str(is_flagged),
        }

    scored = models.anomaly_probability_model(
        spark, dataset(make_ride() for _ in range(2000))
    ).toPandas()
    assert scored.probability.between(0, 1).all() and scored.label.isna().any()
    labeled = scored.dropna(subset="label").astype({"label": bool})
    assert area_under_roc(labeled.label, labeled.probability) > 0.9
    assert labeled.probability.mean() == pytest.approx(labeled.label.mean(), abs=0.02)


def test_dormancy_model_predicts_inactive_riders_stay_dormant(spark, dataset, luck):
    last_active_days = {
        f"U{i}": luck.choice([365, luck.randrange(60, 330)]) for i in range(80)
    }
    rides = (
        {"user_id": user_id, "start_time": make_timestamp_for_day(day)}
        for user_id, last_day in last_active_days.items()
        for day in range(luck.randrange(9), last_day, 9)
    )
    scored = models.rider_dormancy_model(spark, dataset(rides)).toPandas()
    assert set(scored.user_id) == {*last_active_days, "ancient"}
    assert area_under_roc(scored.went_dormant, scored.probability) > 0.95


def test_demand_forecast_captures_weekly_seasonality(spark, dataset):
    def get_departure_count(station, day):
        return {"busy": 3, "quiet": 1}[station] * (1 if day.weekday() >= 5 else 2)

    rides = (
        {"start_station_id": station, "start_time": make_timestamp_for_day(day_offset)}
        for station in ("busy", "quiet")
        for day_offset in range(365)
        for _ in range(
            get_departure_count(station, date(2025, 1, 1) + timedelta(days=day_offset))
        )
    )
    forecast = models.station_demand_forecast(spark, dataset(rides)).collect()
    assert len(forecast) == 2 * 31
    for station, day, actual, predicted in forecast:
        assert (
            actual
            == get_departure_count(station, day)
            == pytest.approx(predicted, rel=0.03)
        )


def test_service_areas_split_town_with_double_load_by_district(spark, dataset):
    # The first two districts form one town. Each district is a line of stations with no cross-district rides.
    latitudes = {"north": "10.01", "south": "10.0", "village": "40"}
    stations = [
        {"station_id": f"{district}{i}", "latitude": latitude, "longitude": f"20.0{i}"}
        for district, latitude in latitudes.items()
        for i in range(4)
    ]
    stations[-1]["latitude"] = "999"
    rides = [
        {"start_station_id": f"{district}{start}", "end_station_id": f"{district}{end}"}
        for district in latitudes
        for start, end in [(0, 2), (1, 3)] * 5
    ]
    invalid_stations = [
        {"station_id": None},
        {"station_id": "unused", "latitude": "junk"},
    ]
    areas = to_dict_by_key(
        station_service_areas(spark, dataset(rides, stations + invalid_stations)),
        "station_id",
        "area_id",
    )
    assert areas.pop("unused") is None
    members = {
        area: {station for station in areas if areas[station] == area}
        for area in areas.values()
    }
    assert sorted(map(sorted, members.values())) == [
        [f"{district}{i}" for i in range(4)] for district in latitudes
    ]


def test_service_areas_balance_load_between_city_and_village(spark, dataset):
    stations = [
        {
            "station_id": f"city{n}",
            "latitude": f"{10 + n // 20 / 200:.3f}",
            "longitude": f"{20 + n % 20 / 200:.3f}",
        }
        for n in range(400)
    ]
    stations += [
        {"station_id": f"village{n}", "latitude": f"40.0{n}"} for n in range(2)
    ]
    pairs = zip(stations[::2], stations[1::2])
    rides = [
        {"start_station_id": start["station_id"], "end_station_id": end["station_id"]}
        for start, end in pairs
    ]
    loads = (
        station_service_areas(spark, dataset(rides, stations))
        .toPandas()
        .groupby("area_id")
        .rebalancing_load.sum()
    )
    assert len(loads) > 100 and loads.max() <= 1.5 * loads.min()


def test_fare_model_learns_tariff_despite_price_outliers(spark, dataset, luck):
    def make_fare_and_ride(day):
        plan = luck.choice(["payg", "annual"])
        minutes = luck.randrange(1, 60)
        km = luck.randrange(9)
        fare = 10 + 2 * minutes if plan == "payg" else km / 2
        charged = luck.choice([fare] * 18 + [0, 10**9])
        values = {
            "duration_sec": 60 * minutes,
            "distance_km": km,
            "price": charged,
            "start_time": make_timestamp_for_day(day),
        }
        return fare, {name: str(value) for name, value in values.items()} | {
            "plan_type": plan
        }

    fares, rides = zip(*(make_fare_and_ride(i % 365) for i in range(730)))
    edge_cases = [
        {"duration_sec": "9" * 18},
        {
            "plan_type": "new",
            "bike_id": None,
            "start_time": make_timestamp_for_day(300),
        },
    ]
    predicted = to_dict_by_key(
        models.fare_audit_model(spark, dataset([*rides, *edge_cases])),
        "rental_id",
        "expected_price",
    )
    assert predicted["R731"] >= 0
    holdout_indices = [i for i in range(730) if i % 365 >= 273]
    assert [predicted[f"R{i}"] for i in holdout_indices] == pytest.approx(
        [fares[i] for i in holdout_indices], abs=0.1
    )
