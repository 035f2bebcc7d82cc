"""End-to-end CLI tests, from file ingestion to reporting."""

import pytest
from pyspark.errors import AnalysisException

from spokehouse.cli import STREAMS, main
from spokehouse.curated import fact
from spokehouse.feeds import RENTALS, USERS
from spokehouse.governance.exports import get_export_table_spec
from spokehouse.governance.policies import ADMIN_ROLE, GRANT_TABLE, MASK
from spokehouse.kpis.dashboard import CUBE_TABLE
from spokehouse.plans.scoring import SCORE_TABLE
from spokehouse.quality import batches, exceptions
from spokehouse.settings import Thresholds
from spokehouse.streaming.fact import read_live_fact
from tests.comparison import to_dict_by_key, rows
from tests.samples import (
    write_landing_files,
    write_default_landing_files,
    make_csv_line,
)


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["query", "nonsense", "--data", "anywhere"])


def grant(spark, base_dir, warehouse_args, role):
    spark.createDataFrame([(role, "region", "North")], GRANT_TABLE.ddl).write.parquet(
        str(base_dir / "grants")
    )
    main(["grant", *warehouse_args, "--grants", str(base_dir / "grants")])


def test_warehouse_pipeline_end_to_end(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse_args = ["--warehouse", warehouse.root]
    landing_args = ["--landing", write_default_landing_files(landing_dir)]
    main(
        [
            "full-refresh",
            *warehouse_args,
            *landing_args,
            "--as-of",
            "2025-03-02T05:30+05:30",
        ]
    )

    write_landing_files(
        landing_dir,
        {"Rentals/correction.csv": f"header\n{make_csv_line(RENTALS, price='12')}\n"},
    )
    main(["load", *warehouse_args, *landing_args])
    new_rental = '{"rental_id": "R2", "user_id": "U1", "bike_id": "B1", "start_station_id": "S1"}'
    write_landing_files(landing_dir, {"Rentals/new.ndjson": new_rental})
    main(["watch", *warehouse_args, *landing_args, "--once"])
    main(["incremental-refresh", *warehouse_args, "--audit"])
    main(["stream", *STREAMS, *warehouse_args, "--once"])
    for fact_df in (
        warehouse.keyed_table(fact.TABLE).read(),
        read_live_fact(warehouse),
    ):
        assert to_dict_by_key(fact_df, "rental_id", "price") == {"R1": 12, "R2": None}

    logged_counts = to_dict_by_key(
        warehouse.append_table(batches.TABLE).read(), "entity", "raw_rows"
    )
    assert logged_counts == {"stations": 1, "bikes": 1, "users": 1, "rentals": 3}

    grant(spark, tmp_path, warehouse_args, "ANALYST")
    for _ in range(2):
        main(["reports", *warehouse_args, "--roles", "ANALYST", "TRAINEE"])
    assert warehouse.keyed_table(get_export_table_spec("TRAINEE")).read().isEmpty()
    assert rows(warehouse.append_table(exceptions.TABLE).read()) == [
        ("rentals", "R2", "UNKNOWN_END_STATION")
    ]
    assert rows(
        warehouse.keyed_table(get_export_table_spec("ANALYST")).read(), "rental_id"
    ) == [("R1",), ("R2",)]
    assert rows(
        warehouse.keyed_table(CUBE_TABLE).read().where("rolled_up = 15"),
        "total_revenue",
    ) == [(12,)]

    main(
        [
            "query",
            "kpi_avg_revenue",
            "--data",
            f"{warehouse.root}/raw",
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert rows(spark.read.parquet(str(tmp_path / "report"))) == [
        (None, 1, None),
        ("app", 1, 12),
    ]


@pytest.fixture
def output_of(spark, tmp_path_factory):
    def run_command(*args):
        output_dir = str(tmp_path_factory.mktemp("output") / "result")
        main([*args, "--output", output_dir])
        return spark.read.parquet(output_dir)

    return run_command


@pytest.fixture
def refreshed(warehouse, tmp_path):
    """Run a full refresh with one rental and return the warehouse CLI arguments."""
    warehouse_args = ["--warehouse", warehouse.root]
    main(
        [
            "full-refresh",
            *warehouse_args,
            "--landing",
            write_default_landing_files(tmp_path / "landing"),
            "--as-of",
            "2025-03-02",
        ]
    )
    return warehouse_args


def test_sql_enforces_role_based_access(refreshed, output_of):
    def query_emails(table, role):
        return rows(
            output_of("sql", f"SELECT email FROM {table}", *refreshed, "--role", role)
        )

    assert query_emails("raw_users", ADMIN_ROLE) == [("ada@example.test",)]
    assert query_emails("dim_users", "Velmora") == [(MASK,)]
    assert query_emails("dim_users", "ANALYST") == []
    with pytest.raises(AnalysisException):
        query_emails("raw_users", "Velmora")


def test_rental_and_kpi_views_respect_grants(spark, refreshed, output_of, tmp_path):
    def run_sql(statement, role):
        return rows(output_of("sql", statement, *refreshed, "--role", role))

    grant(spark, tmp_path, refreshed, "NORTH")
    assert run_sql("SELECT rental_id FROM rentals_fact", "NORTH") == [("R1",)]
    assert run_sql("SELECT total FROM kpi_anomaly_score", "SOUTH") == [(0,)]
    assert run_sql("SELECT rental_id FROM raw_rentals", ADMIN_ROLE) == []
    assert ("kpi_anomaly_score", None, "total", 1) in rows(
        output_of("serve", *refreshed, "--role", "NORTH")
    )
    assert rows(spark.table("rentals"), "rental_id", "email", "start_gps") == [
        ("R1", MASK, MASK)
    ]
    assert not spark.catalog.tableExists("raw_users")


def test_config_file_overrides_thresholds(refreshed, output_of, tmp_path):
    (tmp_path / "strict.toml").write_text("healthy_battery_pct = 80.5\n")
    query_args = [
        "sql",
        "FROM kpi_fleet_health",
        *refreshed,
        "--role",
        "ANALYST",
        "--as-of",
        "2026-01-01",
    ]
    assert rows(output_of(*query_args), "healthy_bikes") == [(1,)]
    assert rows(
        output_of(*query_args, "--thresholds", str(tmp_path / "strict.toml")),
        "healthy_bikes",
    ) == [(0,)]


@pytest.mark.parametrize(
    "line",
    [
        "no_such_limit = 1",
        "active_days = 1.5",
        "geofence_m = '200'",
        "active_days = true",
    ],
)
def test_rejects_invalid_threshold(tmp_path, line):
    (tmp_path / "limits.toml").write_text(line)
    with pytest.raises(ValueError, match=line.split()[0]):
        Thresholds.from_file(str(tmp_path / "limits.toml"))


def test_rejected_file_stays_pending_and_its_records_are_reported(
    refreshed, output_of, tmp_path
):
    # The truncated records are synthetic test data.
    malformed_files = {
        "Users/broken.csv": f"header\n\n{make_csv_line(USERS)}\ncut,off\n",
        "Rentals/cut.json": "[{},\n",
    }
    landing_args = [
        "--landing",
        write_landing_files(tmp_path / "landing", malformed_files),
    ]
    main(["load", *refreshed, *landing_args])
    status_df = output_of("status", *refreshed, *landing_args).where("entity = 'users'")
    assert rows(status_df, "file_path", "status", "rows_loaded", "pending_lines") == [
        ("Users/broken.csv", "PENDING", 0, 4),
        ("Users/plain.csv", "LOADED", 1, 0),
    ]
    assert rows(
        output_of("refused", *landing_args), "file_path", "line_no", "reason"
    ) == [
        ("Rentals/cut.json", 1, "FILE_REJECTED"),
        ("Users/broken.csv", 3, "FILE_REJECTED"),
        ("Users/broken.csv", 4, "MALFORMED"),
    ]


def test_saved_model_scores_only_rentals_loaded_since_cutoff(
    refreshed, warehouse, tmp_path
):
    model_args = ["--model", str(tmp_path / "model")]
    main(["train", *refreshed, *model_args])
    landing_dir = write_landing_files(
        tmp_path / "landing",
        {"Rentals/later.csv": f"header\n{make_csv_line(RENTALS, rental_id='R2')}\n"},
    )
    main(["load", *refreshed, "--landing", landing_dir])
    main(["score", *refreshed, *model_args, "--loaded-since", "2025-03-03"])
    ((rental_id, probability),) = rows(
        warehouse.keyed_table(SCORE_TABLE).read(), "rental_id", "probability"
    )
    assert rental_id == "R2" and 0 < probability < 1
