"""Tests for merges into the fact table and rider dimension, and for the full and incremental refresh jobs."""

from datetime import date, datetime

import pytest

from spokehouse.curated import audit, dimensions, fact, tasks
from spokehouse.curated.changes import ChangeFeed
from spokehouse.feeds import FEEDS, RENTALS, STATIONS, read_raw_tables
from spokehouse.plans.full import run_full_refresh
from spokehouse.plans.incremental import run_incremental_refresh
from spokehouse.plans.retention import find_superseded_folders
from spokehouse.plans.retraction import retract
from spokehouse.settings import APRIL_RUN, JULY_RUN, OCTOBER_RUN
from spokehouse.sources.landing import LandingFolder
from spokehouse.validation.layer import VALIDATED_TABLES, validated_layer
from tests.comparison import to_dict_by_key, rows
from tests.samples import (
    NEW_YEAR,
    write_landing_files,
    write_default_landing_files,
    make_csv_line,
    raw,
    raw_layer,
)

DAYS = [date(2025, 1, day) for day in (1, 2, 3)]


def riders(spark, *profiles):
    return spark.createDataFrame(profiles, "user_id string, email string, city string")


def make_validated_rentals(spark, *records):
    return validated_layer(raw_layer(spark, rentals=records), NEW_YEAR).rentals


def test_bulk_load_updates_measures_and_preserves_attributes_and_flags(
    spark, warehouse
):
    table = warehouse.keyed_table(fact.TABLE)
    fact.load_fact(
        table,
        make_validated_rentals(spark, {"duration_sec": "5"}, {"rental_id": "gone"}),
        JULY_RUN.at,
    )
    fact.flag_stored_anomalies(table)
    fact.load_fact(
        table,
        make_validated_rentals(
            spark, {"price": None, "channel": "kiosk"}, {"rental_id": None}
        ),
        NEW_YEAR,
    )
    assert rows(
        table.read(),
        "rental_id",
        "price",
        "duration_sec",
        "channel",
        "ingestion_ts",
        "is_flagged",
    ) == [
        (None, 10, 600, "app", NEW_YEAR, False),
        ("R1", None, 600, "app", NEW_YEAR, True),
        ("gone", 10, 600, "app", JULY_RUN.at, False),
    ]


def test_anomaly_rule_boundaries(spark):
    cases = [
        (59, 1.0, 10.0, True),
        (60, 1.0, 80.0, False),
        (60, 1.0, 80.1, True),
        (300, 0.0, 0.0, False),
        (301, 0.0, 0.0, True),
        (None, None, None, False),
    ]
    df = spark.createDataFrame(
        cases,
        "duration_sec long, distance_km double, speed_kmh double, expected boolean",
    )
    flagged = fact.flag_anomalies(df.selectExpr("*", "false AS is_flagged"))
    assert flagged.where("NOT is_flagged <=> expected").collect() == []


def test_scd2_merge_creates_new_version_and_applies_same_day_change_in_place(
    spark, warehouse
):
    table = warehouse.keyed_table(dimensions.USER_TABLE)
    for day, email in (
        (DAYS[0], "a"),
        (DAYS[1], "b"),
        (DAYS[1], None),
        (DAYS[2], None),
    ):
        dimensions.merge_user_versions(
            table, riders(spark, ("U1", email, None), (None, email, "X")), day
        )
    assert rows(table.read(), "start_date", "end_date", "email", "is_current") == [
        (DAYS[0], DAYS[1], "a", False),
        (DAYS[1], None, None, True),
    ]


def test_deferred_scd2_merge_inserts_new_version_on_next_run(spark, warehouse):
    table = warehouse.keyed_table(dimensions.USER_TABLE)
    for day, u1_email, u2_email in zip(DAYS, "abc", ("a", None, None)):
        profiles = riders(
            spark, ("U1", u1_email, "X"), ("U2", u2_email, "X"), (None, "a", "X")
        )
        dimensions.merge_user_versions(table, profiles, day, deferred=True)
    assert rows(table.read(), "user_id", "start_date", "end_date", "email") == [
        *((None, day, None, "a") for day in DAYS),
        ("U1", DAYS[0], DAYS[1], "a"),
        ("U1", DAYS[2], None, "c"),
        ("U2", DAYS[0], None, "a"),
    ]


@pytest.fixture
def history(spark):
    """Return a raw layer with three changes in May: R1 is corrected, R2's bike arrives, R3's rider becomes invalid."""
    return raw_layer(
        spark,
        bikes=[{}, {"bike_id": "late", "loaded": "2025-05-01"}],
        users=[
            {},
            {"user_id": "U2"},
            {"user_id": "U2", "email": None, "loaded": "2025-05-01"},
        ],
        rentals=[
            {"duration_sec": "5"},
            {"price": "99", "distance_km": "7", "loaded": "2025-05-01"},
            {"rental_id": "R2", "bike_id": "late"},
            {"rental_id": "R3", "user_id": "U2"},
        ],
    )


@pytest.mark.parametrize(
    "stopped_at",
    ["validated/rentals", "changes/rentals", fact.TABLE.path, tasks.TABLE.path],
)
def test_incremental_refresh_recovers_from_failure_and_is_idempotent(
    warehouse, history, stop_before_publishing, stopped_at
):
    run_incremental_refresh(warehouse, history, APRIL_RUN)
    stop_before_publishing(stopped_at)
    with pytest.raises(RuntimeError, match="stopped"):
        run_incremental_refresh(warehouse, history, JULY_RUN)
    for run in (JULY_RUN, JULY_RUN, APRIL_RUN):
        run_incremental_refresh(warehouse, history, run)

    fact_df = warehouse.keyed_table(fact.TABLE).read()
    assert rows(
        fact_df,
        "rental_id",
        "price",
        "duration_sec",
        "distance_km",
        "ingestion_ts",
        "is_flagged",
    ) == [
        ("R1", 99, 600, 2, APRIL_RUN.at, True),
        ("R2", 10, 600, 2, JULY_RUN.at, False),
        ("R3", 10, 600, 2, APRIL_RUN.at, False),
    ]
    assert rows(
        ChangeFeed(warehouse, RENTALS).table.read(),
        "captured_at",
        "rental_id",
        "change_type",
    ) == [
        (APRIL_RUN.at, "R1", "INSERT"),
        (APRIL_RUN.at, "R3", "INSERT"),
        (JULY_RUN.at, "R1", "UPDATE"),
        (JULY_RUN.at, "R2", "INSERT"),
        (JULY_RUN.at, "R3", "DELETE"),
    ]
    task_log = warehouse.append_table(tasks.TABLE).read()
    assert rows(
        task_log,
        "batch_id",
        "task",
        "rows_inserted",
        "rows_updated",
        "rows_deleted",
        "row_count",
    ) == [
        (1, "capture", 2, 0, 0, 2),
        (1, "flag", 0, 1, 0, 2),
        (1, "merge", 2, 0, 0, 2),
        (2, "capture", 1, 1, 1, 2),
        (2, "flag", 0, 0, 0, 3),
        (2, "merge", 1, 1, 0, 3),
    ]


def test_incremental_refresh_catches_up_after_failed_run(
    warehouse, history, stop_before_publishing
):
    run_incremental_refresh(warehouse, history, APRIL_RUN)
    stop_before_publishing("changes/rentals")
    with pytest.raises(RuntimeError, match="stopped"):
        run_incremental_refresh(warehouse, history, JULY_RUN)
    run_incremental_refresh(warehouse, history, OCTOBER_RUN)
    assert to_dict_by_key(
        warehouse.keyed_table(fact.TABLE).read(), "rental_id", "price"
    ) == {"R1": 99, "R2": 10, "R3": 10}


def test_incremental_refresh_flags_bulk_loaded_anomalies(spark, warehouse):
    table = warehouse.keyed_table(fact.TABLE)
    fact.load_fact(
        table,
        make_validated_rentals(spark, {"rental_id": "bulk", "duration_sec": "5"}),
        datetime(2025, 2, 1),
    )
    run_incremental_refresh(warehouse, raw_layer(spark), APRIL_RUN)
    assert to_dict_by_key(table.read(), "rental_id", "is_flagged") == {
        "bulk": True,
        "R1": False,
    }


def test_incremental_refresh_reverts_correction_merged_by_full_refresh(
    spark, warehouse, tmp_path
):
    for feed in FEEDS:
        warehouse.append_table(feed.raw_table).append(raw(spark, feed, {}))
    run_incremental_refresh(warehouse, read_raw_tables(warehouse), APRIL_RUN)
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"Rentals/wrong.csv": f"header\n{make_csv_line(RENTALS, price='99')}\n"},
    )
    run_full_refresh(warehouse, LandingFolder(spark, landing_dir), datetime(2025, 5, 1))
    table = warehouse.keyed_table(fact.TABLE)
    assert rows(table.read(), "price") == [(99,)]

    warehouse.append_table(RENTALS.raw_table).append(
        raw(spark, RENTALS, {"loaded": "2025-06-01"})
    )
    run_incremental_refresh(warehouse, read_raw_tables(warehouse), JULY_RUN)
    assert rows(table.read(), "price") == [(10,)]


def test_dimensions_catch_up_with_change_feeds_after_failure(
    spark, warehouse, history, stop_before_publishing
):
    history = history._replace(
        stations=raw(
            spark, STATIONS, {}, {"status": "inactive", "loaded": "2025-05-01"}
        )
    )
    run_incremental_refresh(warehouse, history, APRIL_RUN, with_dimensions=True)
    stop_before_publishing("curated/dim_stations")
    with pytest.raises(RuntimeError, match="stopped"):
        run_incremental_refresh(warehouse, history, JULY_RUN, with_dimensions=True)
    for _ in range(2):
        run_incremental_refresh(warehouse, history, JULY_RUN, with_dimensions=True)

    assert rows(warehouse.keyed_table(dimensions.BIKE_TABLE).read(), "bike_id") == [
        ("B1",),
        ("late",),
    ]
    assert rows(
        warehouse.keyed_table(dimensions.STATION_TABLE).read(), "is_active"
    ) == [(False,)]
    assert rows(
        warehouse.keyed_table(dimensions.USER_TABLE).read(),
        "user_id",
        "start_date",
        "end_date",
    ) == [
        ("U1", APRIL_RUN.day, None),
        ("U2", APRIL_RUN.day, JULY_RUN.day),
        ("U2", JULY_RUN.day, None),
    ]


def test_retention_keeps_version_last_captured_by_change_feed(spark, warehouse):
    table = warehouse.keyed_table(VALIDATED_TABLES[RENTALS])
    rentals = make_validated_rentals(spark, {})
    table.replace(rentals)
    ChangeFeed(warehouse, RENTALS).capture(NEW_YEAR)
    for _ in range(2):
        table.replace(rentals)
    assert find_superseded_folders(warehouse, keep_versions=1) == [
        f"{table.path}/{table.versions()[1].name}"
    ]


def test_full_refresh_is_idempotent_except_for_audit_log(spark, warehouse, tmp_path):
    landing = LandingFolder(spark, write_default_landing_files(tmp_path / "landing"))
    tables = [
        *(warehouse.append_table(feed.raw_table) for feed in FEEDS),
        *map(
            warehouse.keyed_table,
            [*VALIDATED_TABLES.values(), fact.TABLE, dimensions.USER_TABLE],
        ),
        *map(warehouse.keyed_table, [dimensions.BIKE_TABLE, dimensions.STATION_TABLE]),
    ]

    def refresh():
        return rows(run_full_refresh(warehouse, landing, NEW_YEAR)), [
            rows(table.read()) for table in tables
        ]

    kpis, snapshots = refresh()
    assert refresh() == (kpis, snapshots)
    assert all(len(snapshot) == 1 for snapshot in snapshots)
    assert ("kpi_fleet_health", None, "fleet_health_index", 100) in kpis
    assert spark.sql("SELECT * FROM kpi_revenue_by_channel").collect() == [
        ("app", 1, 10, 10)
    ]
    assert (
        rows(warehouse.append_table(audit.TABLE).read())
        == [("RENTALS_FINAL", NEW_YEAR, 1, "SUCCESS")] * 2
    )


def test_retraction_rolls_back_bad_loads_and_is_idempotent(spark, warehouse, history):
    for feed in FEEDS:
        warehouse.append_table(feed.raw_table).append(history.of(feed))
    run_incremental_refresh(warehouse, read_raw_tables(warehouse), JULY_RUN)
    may_range = datetime(2025, 5, 1), datetime(2025, 6, 1)
    assert rows(
        retract(warehouse, *may_range, NEW_YEAR),
        "rental_id",
        "repair",
        "price",
        "ingestion_ts",
        "is_flagged",
    ) == [
        ("R1", "RESTORED", 10, NEW_YEAR, True),
        ("R2", "REMOVED", 10, JULY_RUN.at, False),
        ("R3", "ADMITTED", 10, NEW_YEAR, False),
    ]
    assert retract(warehouse, *may_range, NEW_YEAR).isEmpty()
    assert to_dict_by_key(
        warehouse.keyed_table(fact.TABLE).read(), "rental_id", "distance_km"
    ) == {"R1": 2, "R3": 2}
    assert [table.count() for table in read_raw_tables(warehouse)] == [1, 1, 2, 3]
