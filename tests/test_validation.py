"""Test validation rules at their boundaries. Each case pairs overrides to a valid record with the expected output."""

from dataclasses import replace
from datetime import datetime

import pytest

from spokehouse.feeds import BIKES, FILE_NAME, RENTALS, STATIONS, USERS
from spokehouse.settings import DEFAULT_THRESHOLDS
from spokehouse.validation.bikes import is_healthy, validated_bikes
from spokehouse.validation.layer import validated_layer
from tests.comparison import to_dict_by_key, rows
from tests.samples import NEW_YEAR, raw, raw_layer

CASES = {
    STATIONS: [
        (
            {"station_name": "  ", "city_zone": " a-1\t"},
            {"station_name": "", "city_zone": "A-1\t", "dq_reason": "OK"},
        ),
        (
            {"station_name": None, "latitude": None},
            {"dq_reason": "MISSING_NAME", "dq_status": "INVALID"},
        ),
        ({"longitude": "n/a", "capacity": "-1"}, {"dq_reason": "INVALID_GEO"}),
        ({"latitude": "999"}, {"latitude": 999, "dq_status": "VALID"}),
        ({"capacity": "-1"}, {"capacity": None, "dq_reason": "INVALID_CAPACITY"}),
        ({"capacity": "0"}, {"capacity": 0, "dq_reason": "OK"}),
        ({"capacity": "12.5"}, {"capacity": 13}),
        ({"status": "In_Service"}, {"status": "ACTIVE"}),
        ({"status": "out_of_service"}, {"status": "INACTIVE"}),
        ({"status": " active"}, {"status": "UNKNOWN", "dq_status": "VALID"}),
    ],
    BIKES: [
        (
            {"bike_type": " Regular ", "battery_level": "150"},
            {"bike_type": "CLASSIC", "dq_reason": "OK"},
        ),
        ({"bike_type": None, "odometer_km": None}, {"dq_reason": "INVALID_TYPE"}),
        (
            {"odometer_km": "-0.1", "battery_level": None},
            {"dq_reason": "INVALID_ODOMETER"},
        ),
        (
            {"battery_level": "100.1"},
            {
                "battery_level": None,
                "dq_reason": "INVALID_BATTERY",
                "low_battery_flag": 0,
            },
        ),
        ({"last_service_date": "2019-12-31"}, {"dq_reason": "INVALID_SERVICE_DATE"}),
        ({"battery_level": "14.9"}, {"low_battery_flag": 1}),
        ({"battery_level": "15"}, {"low_battery_flag": 0}),
        ({"bike_type": "classic", "battery_level": "0"}, {"low_battery_flag": 0}),
        ({"odometer_km": "50000"}, {"high_usage_flag": 0}),
        ({"odometer_km": "50000.1"}, {"high_usage_flag": 1}),
        ({"last_service_date": "2025-07-05"}, {"service_overdue_flag": 0}),
        ({"last_service_date": "2025-07-04"}, {"service_overdue_flag": 1}),
        ({"last_service_date": None}, {"service_overdue_flag": 0, "dq_reason": "OK"}),
        (
            {"firmware_version": "  "},
            {"firmware_version": "  ", "firmware_issue_flag": 1},
        ),
        ({"status": "in_use"}, {"status": "UNKNOWN"}),
    ],
    USERS: [
        ({"customer_name": None, "dob": None}, {"dq_reason": "MISSING_NAME"}),
        ({"dob": "unknown"}, {"dq_reason": "MISSING_DOB", "age": None}),
        ({"dob": "2016-01-01", "email": None}, {"dq_reason": "INVALID_AGE", "age": 10}),
        ({"dob": "2015-12-31"}, {"dq_reason": "OK", "age": 11}),
        ({"email": "Ada.T+x@Example.TEST"}, {"email": "ada.t+x@example.test"}),
        ({"email": "ada@example.test\n"}, {"dq_reason": "INVALID_EMAIL"}),
        ({"email": " ada@example.test"}, {"dq_reason": "INVALID_EMAIL"}),
        ({"email": "ada@exampletest", "phone": None}, {"dq_reason": "INVALID_EMAIL"}),
        ({"phone": "+990123456789"}, {"phone": "0123456789"}),
        ({"phone": "00123"}, {"phone": "123", "dq_reason": "OK"}),
        ({"phone": "555-0100", "kyc_status": "?"}, {"dq_reason": "INVALID_PHONE"}),
        ({"kyc_status": "Failed"}, {"kyc_status": "REJECTED", "dq_reason": "OK"}),
        ({"kyc_status": "verified "}, {"dq_reason": "INVALID_KYC"}),
        (
            {"gender": None, "is_student": "maybe"},
            {"gender": "OTHER", "is_student": None, "student_flag": 0},
        ),
        (
            {"corporate_id": "", "is_student": "Y"},
            {"corporate_user_flag": 1, "student_flag": 1},
        ),
    ],
    RENTALS: [
        ({"duration_sec": "59"}, {"ultra_short_trip_flag": 1, "dq_status": "VALID"}),
        (
            {"duration_sec": "59.5", "distance_km": "1"},
            {"ultra_short_trip_flag": 0, "unrealistic_speed_flag": 0},
        ),
        ({"duration_sec": "60", "distance_km": "1.001"}, {"unrealistic_speed_flag": 1}),
        (
            {"duration_sec": "0"},
            {"speed_kmh": None, "ultra_short_trip_flag": 1, "dq_status": "VALID"},
        ),
        ({"duration_sec": "-1"}, {"speed_kmh": None, "dq_status": "INVALID"}),
        (
            {"duration_sec": None, "end_time": "pending"},
            {"ultra_short_trip_flag": 0, "dq_status": "VALID"},
        ),
        ({"distance_km": "-0.1"}, {"dq_status": "INVALID"}),
        ({"distance_km": "NaN"}, {"distance_km": None, "unrealistic_speed_flag": 0}),
        ({"end_time": "2025-03-01 07:59:59"}, {"dq_status": "INVALID"}),
        (
            {"end_time": "2025-03-01T08:00:00+09:00"},
            {"end_time": datetime(2025, 3, 1, 8), "dq_status": "VALID"},
        ),
        (
            {"price": "-3", "end_station_id": "nowhere"},
            {"price": -3, "dq_status": "VALID"},
        ),
    ],
}


@pytest.mark.parametrize("feed", CASES, ids=lambda feed: feed.name)
def test_validation_rules_at_boundary_values(spark, feed):
    records = [
        {feed.key: str(i), **overrides} for i, (overrides, _) in enumerate(CASES[feed])
    ]
    validated_df = validated_layer(
        raw_layer(spark, **{feed.name: records}), NEW_YEAR
    ).of(feed)
    results = {row[feed.key]: row for row in validated_df.collect()}
    for i, (overrides, expected) in enumerate(CASES[feed]):
        assert {
            column: results[str(i)][column] for column in expected
        } == expected, overrides


@pytest.mark.parametrize(
    ("feed", "dated", "label", "winner"),
    [
        (STATIONS, "install_date", "neighborhood", "undated"),
        (BIKES, "last_service_date", "firmware_version", "tie, arrived later"),
        (USERS, "registration_date", "address", "tie, arrived later"),
    ],
    ids=["stations", "bikes", "users"],
)
def test_deduplication_keeps_expected_record_per_key(spark, feed, dated, label, winner):
    records = [
        {dated: "soon", label: "undated"},
        {dated: "2025-02-01", label: "tie"},
        {dated: "2025-02-01", label: "tie, arrived later"},
        {dated: "2025-01-01", label: "stale", "loaded": "2025-06-01"},
        {feed.key: None, label: "no id"},
        {feed.key: None, label: "no id, arrived later"},
    ]
    validated_df = validated_layer(
        raw_layer(spark, **{feed.name: records}), NEW_YEAR
    ).of(feed)
    assert to_dict_by_key(validated_df, "dq_reason", label) == {
        "OK": winner,
        "MISSING_ID": "no id, arrived later",
    }


def test_rental_deduplication_orders_by_load_time_then_file_then_row(spark):
    versions = [
        {"price": "1", "loaded": "2025-02-01", FILE_NAME: "b"},
        {"price": "2", "loaded": "2025-02-01", FILE_NAME: "b"},
        {"price": "3", "loaded": "2025-02-01", FILE_NAME: "a"},
        {"price": "4", "loaded": "2025-01-01", FILE_NAME: "c"},
    ]
    assert rows(
        validated_layer(raw_layer(spark, rentals=versions), NEW_YEAR).rentals, "price"
    ) == [(2,)]


def test_orphaned_rentals_are_dropped_without_fallback_to_older_version(spark):
    layer = raw_layer(
        spark,
        users=[{}, {"user_id": "child", "dob": "2020-01-01"}, {"user_id": None}],
        rentals=[
            {"rental_id": "kept"},
            {"rental_id": None},
            {"rental_id": "invalid rider", "user_id": "child"},
            {"rental_id": "no rider", "user_id": None},
            {"rental_id": "padded bike", "bike_id": " B1"},
            {"rental_id": "moved"},
            {"rental_id": "moved", "start_station_id": "S9"},
        ],
    )
    assert rows(validated_layer(layer, NEW_YEAR).rentals, "rental_id") == [
        (None,),
        ("kept",),
    ]


def test_bike_health_at_boundary_values_and_with_custom_thresholds(spark):
    cases = {
        "on every limit": {
            "battery_level": "25",
            "odometer_km": "8000",
            "last_service_date": "2025-07-05",
        },
        "unknowns": {
            "bike_type": "classic",
            "battery_level": None,
            "last_service_date": None,
        },
        "flat classic": {"bike_type": "classic", "battery_level": "24.9"},
        "worn": {"odometer_km": "8000.1"},
        "overdue": {"last_service_date": "2025-07-04"},
        "being ridden": {"status": "in_use"},
    }
    bikes_df = validated_bikes(
        raw(
            spark,
            BIKES,
            *({"bike_id": name, **fields} for name, fields in cases.items())
        ),
        NEW_YEAR,
    )
    assert rows(bikes_df.where(is_healthy(NEW_YEAR)), "bike_id") == [
        ("on every limit",),
        ("unknowns",),
    ]
    lenient_thresholds = replace(DEFAULT_THRESHOLDS, healthy_odometer_km=9000)
    assert ("worn",) in rows(
        bikes_df.where(is_healthy(NEW_YEAR, lenient_thresholds)), "bike_id"
    )
