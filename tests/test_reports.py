"""Test reports on small inputs whose results can be verified by hand."""

from datetime import date, datetime, timedelta

import pytest

from spokehouse.feeds import RENTALS, STATIONS
from spokehouse.kpis.revenue import compute_restatements
from spokehouse.operations.stock import bounded_availability
from spokehouse.operations.utilization import daily_utilization
from spokehouse.quality.positions import find_misplaced_stations
from spokehouse.quality.raw_feeds import daily_volumes
from spokehouse.risk.telemetry import find_impossible_travel
from spokehouse.validation.rentals import latest_trips
from spokehouse.validation.stations import build_validated_stations
from tests.comparison import rows
from tests.samples import NEW_YEAR, raw, raw_layer


def make_stations_at_latitudes(spark, **latitudes):
    records = (
        {"station_id": station_id, "latitude": latitude}
        for station_id, latitude in latitudes.items()
    )
    return build_validated_stations(raw(spark, STATIONS, *records), NEW_YEAR)


def trips(spark, *records):
    return latest_trips(
        raw(
            spark,
            RENTALS,
            *({"rental_id": f"R{n}"} | record for n, record in enumerate(records)),
        )
    )


def test_impossible_travel_requires_gps_confirmed_start_and_excessive_speed(spark):
    stations_df = make_stations_at_latitudes(
        spark, home="10", next_door="10.005", far="11", nowhere="999", misplaced="40"
    )
    gps_fixes = {
        "home": "10,20",
        "next_door": "10.005,20",
        "far": "11,20",
        "nowhere": "10,20",
        "misplaced": "10,20",
    }
    starts = {
        "08:00": "home",
        "08:01": "next_door",
        "08:02": "nowhere",
        "08:30": "far",
        "09:30": "home",
    }
    records = (
        {
            "start_time": f"2025-03-01 {start_time}:00",
            "start_station_id": station,
            "start_gps": gps_fixes[station],
        }
        for start_time, station in (starts | {"09:40": "misplaced"}).items()
    )
    result_df = find_impossible_travel(trips(spark, *records), stations_df)
    assert rows(result_df, "from_station_id", "to_station_id", "gap_sec") == [
        ("next_door", "far", 29 * 60)
    ]


def test_misplaced_station_detection_is_robust_to_gps_outliers(spark):
    stations_df = make_stations_at_latitudes(
        spark, right="10", shifted="10.01", nowhere="999", unvisited="999"
    )
    gps_fixes = ["10,20", "10,20", "10,20", "0,0", "junk"]
    names = ("right", "shifted", "nowhere", "unlisted")
    trips_df = trips(
        spark,
        *(
            {"start_station_id": name, "start_gps": fix}
            for name in names
            for fix in gps_fixes
        ),
    )
    misplaced_df = find_misplaced_stations(trips_df, stations_df, min_fixes=4)
    assert rows(
        misplaced_df,
        "station_id",
        "observed_latitude",
        "observed_longitude",
        "offset_m",
    ) == [
        ("nowhere", 10, 20, None),
        ("shifted", 10, 20, pytest.approx(1112, abs=1)),
    ]


def test_restatements_move_corrected_revenue_between_months_and_ignore_duplicates(
    spark,
):
    correction = {"start_time": "2025-02-28 08:00:00", "price": "12"}
    versions = [
        {"loaded": "2025-03-02"},
        {"loaded": "2025-04-02"},
        correction | {"loaded": "2025-05-02"},
    ]
    february, march, may = (date(2025, month, 1) for month in (2, 3, 5))
    assert rows(
        compute_restatements(raw(spark, RENTALS, *versions, {"rental_id": None}))
    ) == [
        (february, may, 1, 12, 1, 12),
        (march, march, 1, 10, 1, 10),
        (march, may, -1, -10, 0, 0),
    ]


def test_missing_low_and_high_daily_volumes_raise_alerts(spark):
    counts = [12, 12, 12, 12, 12, 0, 3, 37, 4]
    days = [date(2025, 3, 1) + timedelta(days=n) for n in range(len(counts))]
    layer = raw_layer(
        spark,
        rentals=[
            {"loaded": str(day)}
            for day, count in zip(days, counts)
            for _ in range(count)
        ],
    )
    volumes_df = daily_volumes(layer, days[5], days[-1], lookback_days=5)
    assert volumes_df.count() == 4 * 4
    assert rows(volumes_df.where("alert != 'NONE'"), "load_date", "alert") == [
        *zip(days[5:], ["MISSING", "LOW", "HIGH"])
    ]


def test_new_feed_with_constant_volume_raises_no_alerts(spark):
    days = [date(2025, 1, day) for day in range(1, 21)]
    layer = raw_layer(
        spark, rentals=[{"loaded": str(day)} for day in days for _ in range(50)]
    )
    volumes_df = daily_volumes(layer, days[0], days[-1]).where("entity = 'rentals'")
    assert (
        rows(volumes_df, "usual_rows", "alert")
        == [(None, "NONE")] * 7 + [(50, "NONE")] * 13
    )


def test_daily_utilization_merges_overlapping_trips_and_splits_at_midnight(spark):
    spans = [
        ("A", "1 22:00", "1 23:00"),
        ("A", "1 22:30", "2 00:10"),
        ("B", "1 21:00", "1 22:00"),
    ]
    spans += [
        ("B", "1 23:30", "2 00:00"),
        ("C", "1 08:00", "2 08:01"),
        (None, "1 08:00", "1 09:00"),
    ]
    records = (
        {"bike_id": b, "start_time": f"2025-03-0{s}:00", "end_time": f"2025-03-0{e}:00"}
        for b, s, e in spans
    )
    assert rows(
        daily_utilization(
            trips(spark, *records), make_stations_at_latitudes(spark, S1="10")
        )
    ) == [
        ("A-1", date(2025, 3, 1), 2, 3.5 * 3600, 2, datetime(2025, 3, 1, 23, 30)),
        ("A-1", date(2025, 3, 2), 1, 600, 1, datetime(2025, 3, 2)),
    ]
