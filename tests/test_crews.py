from collections import Counter, defaultdict
from datetime import datetime

import pytest

from spokehouse.operations.crews import assign_stations
from spokehouse.operations.flows import rebalancing_loads
from spokehouse.operations.queries import crew_assignments
from spokehouse.sources.dataset import CREWS_SCHEMA
from spokehouse.validation.layer import ValidatedDataset

# Length of 0.01 degrees of longitude at the equator.
STEP_KM = 1.11195


def run_crew_assignment(spark, stations, crews):
    """Assign stations to crews. ``stations`` maps each ID to (longitude on the equator, single-day departure count)."""
    departures = [
        (station_id, datetime(2025, 5, 1), None, None)
        for station_id, (_, n) in stations.items()
        for _ in range(n)
    ]
    trips_df = spark.createDataFrame(
        departures,
        "start_station_id string, start_time timestamp_ntz, end_station_id string, end_time timestamp_ntz",
    )
    stations_df = spark.createDataFrame(
        [
            (station_id, 0.0, longitude)
            for station_id, (longitude, _) in stations.items()
            if station_id != "unlisted"
        ],
        "station_id string, latitude double, longitude double",
    )
    assignments = assign_stations(
        trips_df, stations_df, spark.createDataFrame(crews, CREWS_SCHEMA)
    ).collect()
    return {
        (row.station_id, row.crew_id): (row.bike_count, row.depot_km)
        for row in assignments
    }


def test_distant_crew_is_assigned_nearest_stations_until_loads_balance(strained):
    stations = {"west": (0.0, 4), "middle": (0.01, 4), "east": (0.02, 3)}
    assert run_crew_assignment(
        strained, stations, [(1, "A", 0.0, 0.0), (2, "A", 0.0, 0.1)]
    ) == {
        ("west", 1): (4, 0),
        ("middle", 1): (2, pytest.approx(STEP_KM, 1e-4)),
        ("middle", 2): (2, pytest.approx(9 * STEP_KM, 1e-4)),
        ("east", 2): (3, pytest.approx(8 * STEP_KM, 1e-4)),
    }


@pytest.mark.parametrize("latitude", [None, float("nan"), 332.6])
def test_missing_or_invalid_depot_defaults_to_busiest_station(spark, latitude):
    crews = [(1, "A", 0.0, 0.0), (2, "A", latitude, 0.0)]
    result = run_crew_assignment(spark, {"quiet": (0.0, 2), "busy": (0.05, 4)}, crews)
    assert result["busy", 2] == (3, 0) and result["quiet", 1] == (2, 0)


def test_unreachable_stations_have_null_crew_id(spark):
    stations = {
        "near": (0.0, 1),
        "remote": (5.0, 2),
        "unplaced": (None, 3),
        "unlisted": (0.0, 4),
        "other": (9.0, 5),
    }
    crews = [
        (1, "A", 0.0, 0.0),
        (2, "A", 0.0, 0.01),
        (3, "B", 0.0, 9.0),
        (4, None, 0.0, 5.0),
        (5, "C", 50.0, 50.0),
    ]
    assert run_crew_assignment(spark, stations, crews) == {
        ("near", 1): (1, 0),
        ("other", 3): (5, 0),
        ("remote", None): (2, None),
        ("unplaced", None): (3, None),
        ("unlisted", None): (4, None),
    }


def test_assignments_cover_all_load_evenly_with_few_shared_stations(spark, usual_data):
    dataset = ValidatedDataset(spark, usual_data)
    station_loads = Counter()
    crew_loads_by_city = defaultdict(Counter)
    assignments = crew_assignments(spark, usual_data).collect()
    for row in assignments:
        station_loads[row.station_id] += row.bike_count
        crew_loads_by_city[row.city][row.crew_id] += row.bike_count
    assert station_loads == dict(
        rebalancing_loads(dataset.trips()).where("load > 0").collect()
    )
    assert crew_loads_by_city.pop(None, Counter()).total() < 0.1 * station_loads.total()
    crews = {
        (crew.city, crew.crew_id) for crew in dataset.rebalancing_crews().collect()
    }
    assert {
        (city, crew_id)
        for city, loads in crew_loads_by_city.items()
        for crew_id in loads
    } == crews
    assert all(
        max(loads.values()) - min(loads.values()) <= 1
        for loads in crew_loads_by_city.values()
    )
    assert len(assignments) - len(station_loads) < len(crews)
