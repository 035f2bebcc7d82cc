"""Boundary tests for the risk rules and smaller reports, with hand-calculated expected results."""

from datetime import date

import pytest

from spokehouse.feeds import FEEDS
from spokehouse.kpis import queries as kpis
from spokehouse.operations import queries as operations
from spokehouse.quality import queries as quality
from spokehouse.riders import queries as riders
from spokehouse.risk import queries as risk
from tests.comparison import rows
from tests.samples import write_dataset

SECONDS_PER_DAY = 24 * 3600


@pytest.fixture
def data(spark, tmp_path):
    """Return a factory that writes a test dataset and returns the query arguments.

    Feeds without overrides get one default record. Rental IDs are numbered from 0.
    """

    def write_inputs(rentals=({},), **parent_records):
        records = parent_records | {
            "rentals": [
                {"rental_id": f"R{i}"} | rental for i, rental in enumerate(rentals)
            ]
        }
        return spark, write_dataset(
            tmp_path, {feed: records.get(feed.name, [{}]) for feed in FEEDS}, {}, []
        )

    return write_inputs


def test_repeated_short_trips_flags_trips_under_two_minutes_within_24_hours(data):
    trips = [
        ("01 08:00:00", 119),
        ("01 09:00:00", 120),
        ("02 08:00:00", 119),
        ("03 08:00:01", 119),
    ]
    query_args = data(
        [
            {"start_time": f"2025-03-{ts}", "duration_sec": str(seconds)}
            for ts, seconds in trips
        ]
    )
    assert rows(
        risk.repeated_short_trips(*query_args), "rental_id", "short_trips_24h"
    ) == [("R2", 2)]


def test_geofence_radius_is_200m_and_gps_tolerance_is_1km(data):
    # 0.001 degrees of latitude is 111.19 metres.
    gps_points = ["10.00179,20", "10.0018,20", "10.00899,20", "10.009,20", "junk"]
    query_args = data(
        [*({"start_gps": point} for point in gps_points), {"end_gps": "10.009,20"}]
    )
    assert rows(risk.outside_geofence(*query_args), "rental_id") == [
        ("R1",),
        ("R2",),
        ("R3",),
    ]
    assert rows(risk.gps_mismatch(*query_args), "rental_id") == [("R3",), ("R5",)]


def test_zero_battery_starts_flags_only_ebikes_at_exactly_zero(data):
    bikes = [
        {"battery_level": "0"},
        {"battery_level": "0.1"},
        {"battery_level": "0", "bike_type": "classic"},
    ]
    bikes = [bike | {"bike_id": f"B{i}"} for i, bike in enumerate(bikes)]
    query_args = data([{"bike_id": bike["bike_id"]} for bike in bikes], bikes=bikes)
    assert rows(risk.zero_battery_starts(*query_args), "rental_id") == [("R0",)]


def test_device_reuse_requires_three_accounts_and_ignores_generic_model_names(data):
    accounts = {
        "Phone #1": ["a", "b", "c"],
        "Phone #2": ["a", "b", "b", None],
        "Phone": ["a", "b", "c"],
    }
    query_args = data(
        [
            {"device_info": device, "user_id": uid}
            for device, users in accounts.items()
            for uid in users
        ]
    )
    assert (
        rows(risk.device_reuse(*query_args), "device_info", "account_count")
        == [("Phone #1", 3)] * 3
    )


def test_catalog_lists_all_anomalies_and_trend_counts_trips_by_highest_severity(data):
    query_args = data(
        [
            {"start_gps": "11,20"},
            {"distance_km": "10.1"},
            {"start_gps": "10.002,20"},
            {"distance_km": "10"},
        ]
    )
    assert rows(
        risk.anomaly_catalog(*query_args), "rental_id", "rule_name", "severity"
    ) == [
        ("R0", "gps_mismatch", "HIGH"),
        ("R0", "outside_geofence", "LOW"),
        ("R1", "unrealistic_speed", "MED"),
        ("R2", "outside_geofence", "LOW"),
    ]
    assert rows(risk.risk_score_trend(*query_args)) == [
        (date(2025, 3, 1), 4, 1, 1, 1, 25)
    ]


def test_low_battery_report_applies_from_next_day_for_one_week_or_until_next_report(
    data,
):
    battery_reports = {"2025-03-01": "14", "2025-03-20": "0", "2025-03-22": "15"}
    query_args = data(
        [{"start_time": f"2025-03-{day:02d} 08:00:00"} for day in (1, 2, 8, 9, 22, 23)],
        bikes=[
            {"loaded": loaded_at, "battery_level": level}
            for loaded_at, level in battery_reports.items()
        ],
    )
    assert rows(risk.low_battery_starts(*query_args), "rental_id", "battery_level") == [
        ("R1", 14),
        ("R2", 14),
        ("R4", 0),
    ]


def test_station_is_unavailable_while_empty_or_full(data):
    # Each station starts with one bike in two docks. One bike leaves S1 after 73 days and fills S2 after 146.
    rental = {
        "end_station_id": "S2",
        "start_time": "2025-03-15 00:00:00",
        "end_time": "2025-05-27 00:00:00",
    }
    query_args = data(
        [rental],
        stations=[
            {"capacity": "2"},
            {"station_id": "S2", "capacity": "2", "city_zone": "B-1"},
        ],
    )
    stations_df = operations.station_availability(*query_args)
    assert rows(stations_df) == [
        ("S1", 2, 73 * SECONDS_PER_DAY, 20, 0),
        ("S2", 2, 146 * SECONDS_PER_DAY, 40, 2),
    ]
    zones_df = operations.zone_availability(*query_args)
    assert rows(zones_df, "city_zone", "stations", "availability_pct") == [
        (None, 2, 30),
        ("A-1", 1, 20),
        ("B-1", 1, 40),
    ]


def test_blocking_parents_aggregates_rentals_by_missing_parent_and_reason(data):
    rentals = [
        {},
        {"user_id": "U2"},
        {"user_id": "U2", "price": "2.5", "bike_id": "lost"},
        {"start_station_id": None},
    ]
    assert rows(
        quality.blocking_parents(
            *data(rentals, users=[{}, {"user_id": "U2", "email": None}])
        )
    ) == [
        ("bikes", "lost", "NOT_DELIVERED", 1, 2.5),
        ("stations", None, "NOT_NAMED", 1, 10),
        ("users", "U2", "INVALID_EMAIL", 2, 12.5),
    ]


def test_fact_drift_reports_columns_not_updated_by_merge(data):
    late_load = {"loaded": "2025-08-01"}
    rentals = [{}, {}, {"user_id": "U2"}, late_load | {"rental_id": "R0", "price": "9"}]
    rentals.append(late_load | {"rental_id": "R1", "channel": "kiosk"})
    query_args = data(
        rentals,
        users=[{}, {"user_id": "U2"}, late_load | {"user_id": "U2", "email": None}],
    )
    assert rows(quality.fact_drift(*query_args)) == [
        ("R1", "STALE", "channel"),
        ("R2", "WITHDRAWN", None),
    ]


def test_fleet_health_uses_latest_report_as_of_month_end(data):
    battery_reports = {
        "2025-01-01": "80",
        "2025-03-31 23:59:59": "24",
        "2025-05-01": "25",
    }
    query_args = data(
        bikes=[
            {"loaded": ts, "battery_level": level}
            for ts, level in battery_reports.items()
        ]
    )
    actual = rows(
        kpis.fleet_health_trend(*query_args),
        "month_start",
        "healthy_bikes",
        "total_bikes",
    )
    assert actual == [
        (date(2025, month, 1), int(month not in (3, 4)), 1) for month in range(1, 13)
    ]


def test_rider_lifecycle_tracks_new_retained_lapsed_and_returned_stages(data):
    query_args = data(
        [
            {"start_time": f"2025-{day} 08:00:00"}
            for day in ("01-31", "02-01", "02-02", "04-30")
        ]
    )
    stage_columns = (
        "new_riders",
        "retained_riders",
        "lapsed_riders",
        "returned_riders",
    )
    actual = rows(
        riders.rider_lifecycle_trend(*query_args), "month_start", *stage_columns
    )
    assert [row[1:] for row in actual] == [
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (0, 0, 1, 0),
        (0, 0, 0, 1),
        (0, 0, 1, 0),
    ]


def test_segment_revenue_classifies_student_with_corporate_id_as_corporate(data):
    users = [
        {},
        {"user_id": "U2", "is_student": "1"},
        {"user_id": "U3", "is_student": "1", "corporate_id": "C"},
    ]
    rentals = [
        {},
        {"price": "5"},
        {"price": None},
        {"user_id": "U2"},
        {"user_id": "U3"},
        {"user_id": "unknown"},
    ]
    assert rows(kpis.segment_revenue(*data(rentals, users=users))) == [
        ("CORPORATE", "payg", 1, 1, 10, 10, 10),
        ("PRIVATE", "payg", 1, 3, 15, 7.5, 15),
        ("STUDENT", "payg", 1, 1, 10, 10, 10),
    ]
