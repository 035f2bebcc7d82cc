"""Test the streaming jobs with out-of-order input and mid-batch failures."""

from dataclasses import replace
from pathlib import Path

import pytest

from spokehouse.curated import tasks
from spokehouse.curated.fact import TABLE as CURATED_FACT
from spokehouse.curated.fact import load_fact
from spokehouse.feeds import BIKES, FEEDS, RENTALS, STATIONS, USERS, read_raw_streams
from spokehouse.streaming import admission, bursts, refresh
from spokehouse.validation.layer import validated_layer
from tests.comparison import rows
from tests.samples import NEW_YEAR, raw, raw_layer


@pytest.fixture
def streams(warehouse):
    return read_raw_streams(warehouse)


def append_raw_records(warehouse, feed, *records):
    warehouse.append_table(feed.raw_table).append(raw(warehouse.spark, feed, *records))


def test_admission_status_tracks_user_arrival_and_invalidation(warehouse, streams):
    job = admission.admission_job(warehouse, streams, NEW_YEAR)
    steps = [
        ([feed for feed in FEEDS if feed != USERS], {}, (False, True, True, "WAITING")),
        ([USERS], {}, (True, True, True, "ADMITTED")),
        (
            [USERS],
            {"email": None, "loaded": "2025-02-01"},
            (False, True, True, "WAITING"),
        ),
    ]
    for feeds, record, expected in steps:
        for feed in feeds:
            append_raw_records(warehouse, feed, record)
        job.drain()
        assert rows(admission.admissions(warehouse)) == [("R1", *expected)]


def test_refresh_stream_merges_pending_rental_once_and_ignores_stale_version(
    warehouse, streams, stop_before_publishing
):
    job = refresh.refresh_job(warehouse, streams, NEW_YEAR)
    fact_table, pending_table = map(
        warehouse.keyed_table, (CURATED_FACT, refresh.PENDING_TABLE)
    )
    for feed in (STATIONS, BIKES, USERS):
        append_raw_records(warehouse, feed, {})
    append_raw_records(
        warehouse,
        RENTALS,
        {},
        {"rental_id": None, "bike_id": "late", "duration_sec": "5"},
    )
    job.drain()
    assert (
        rows(fact_table.read(), "rental_id"),
        rows(pending_table.read(), "rental_id"),
    ) == ([("R1",)], [(None,)])

    append_raw_records(warehouse, BIKES, {"bike_id": "late", "loaded": "2025-02-01"})
    append_raw_records(warehouse, RENTALS, {"price": "99", "loaded": "2024-12-01"})
    stop_before_publishing(refresh.PENDING_TABLE.path)
    with pytest.raises(Exception, match="stopped before publishing"):
        job.drain()
    job.drain()
    assert rows(fact_table.read(), "rental_id", "price", "is_flagged") == [
        (None, 10, True),
        ("R1", 10, False),
    ]
    assert pending_table.read().isEmpty() and fact_table.latest_version() == 2


def test_late_arriving_trip_merges_two_bursts(warehouse, streams):
    job = bursts.bursts_job(warehouse, streams.rentals)
    alerts_table = warehouse.keyed_table(bursts.TABLE)
    for days, expected in (((1, 2, 4, 5), [(2,), (2,)]), ((3,), [(5,)])):
        trips = (
            {
                "rental_id": f"R{n}",
                "duration_sec": "9",
                "start_time": f"2025-03-0{n} 08:00:00",
            }
            for n in days
        )
        append_raw_records(warehouse, RENTALS, *trips)
        job.drain()
        assert rows(alerts_table.read(), "trip_count") == expected


def test_refresh_stream_flags_bulk_loaded_anomalies_and_logs_tasks(
    spark, warehouse, streams
):
    job = refresh.refresh_job(warehouse, streams, NEW_YEAR)
    fact_table = warehouse.keyed_table(CURATED_FACT)
    for feed in FEEDS:
        append_raw_records(warehouse, feed, {})
    job.drain()
    speed_anomaly = {
        "rental_id": "bulk",
        "distance_km": "50",
        "start_time": "2025-01-01 08:00:00",
    }
    load_fact(
        fact_table,
        validated_layer(raw_layer(spark, rentals=[speed_anomaly]), NEW_YEAR).rentals,
        NEW_YEAR,
    )
    append_raw_records(warehouse, RENTALS, {"price": "11", "loaded": "2025-02-01"})
    job.drain()
    assert rows(fact_table.read(), "rental_id", "is_flagged") == [
        ("R1", False),
        ("bulk", True),
    ]
    log_df = warehouse.append_table(tasks.TABLE).read().where("task != 'capture'")
    assert rows(
        log_df, "batch_id", "task", "rows_inserted", "rows_updated", "row_count"
    ) == [
        (1, "flag", 0, 0, 1),
        (1, "merge", 1, 0, 1),
        (2, "flag", 0, 1, 2),
        (2, "merge", 0, 1, 2),
    ]


def test_new_valid_user_does_not_trigger_scan_of_admitted_rentals(warehouse, streams):
    job = admission.admission_job(warehouse, streams, NEW_YEAR)
    for feed in (STATIONS, BIKES, USERS):
        append_raw_records(warehouse, feed, {})
    append_raw_records(warehouse, RENTALS, {}, {"rental_id": "R2", "user_id": "late"})
    job.drain()
    # Deliberately corrupt the admitted rentals' files so that any attempt to read them fails.
    admitted_files = list(
        Path(warehouse.keyed_table(admission.TABLE).path).glob(
            "*/shelf=2025-01/*.parquet"
        )
    )
    for file in admitted_files:
        file.write_text("spoilt")
    append_raw_records(
        warehouse, USERS, {"user_id": "newcomer", "loaded": "2025-02-01"}
    )
    job.drain()
    assert (
        admitted_files and warehouse.keyed_table(admission.TABLE).latest_version() == 2
    )
