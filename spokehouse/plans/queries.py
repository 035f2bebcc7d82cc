"""Named queries that run the refresh jobs on a data directory, each in its own temporary warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.curated import fact, tasks
from spokehouse.feeds import FEEDS, Layer, read_raw_tables
from spokehouse.functions.times import clock
from spokehouse.governance.policies import ADMIN_ROLE, GRANT_TABLE
from spokehouse.ingest.loaders import import_history
from spokehouse.kpis.headline import unpivot_kpis
from spokehouse.operators.joins import union_all
from spokehouse.plans.full import run_full_refresh
from spokehouse.plans.incremental import run_incremental_refresh
from spokehouse.plans.retraction import retract
from spokehouse.plans.views import serve_roles
from spokehouse.session import run_concurrently
from spokehouse.settings import QUARTERLY_RUNS, YEAR_END
from spokehouse.sources.archive import temporarily_restored
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import Warehouse
from spokehouse.validation.layer import rebuild_validated_layer


def full_refresh(
    spark: SparkSession, data_dir: str, as_of: datetime = YEAR_END
) -> DataFrame:
    """Ingest the landed files into the raw tables, rebuild all layers and return the five KPIs in long format."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark, lambda feed: import_history(warehouse, feed, dataset.raw(feed)), FEEDS
    )
    with temporarily_restored(dataset.landing_lines()) as landing:
        return run_full_refresh(warehouse, landing, as_of)


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rentals fact table after an incremental refresh at the end of each quarter."""
    return _build_quarterly_warehouse(spark, data_dir).keyed_table(fact.TABLE).read()


def refresh_task_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rows changed, quality failures and runtime for each quarterly refresh's capture, merge and flag tasks."""
    return _build_quarterly_warehouse(spark, data_dir).append_table(tasks.TABLE).read()


def retract_loads(
    spark: SparkSession,
    data_dir: str,
    since: datetime = datetime(2025, 10, 1),
    until: datetime = datetime(2025, 10, 8),
) -> DataFrame:
    """Retract a range of loads (by default, the first week of October) and return the fact table repairs."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_concurrently(
        spark, lambda feed: import_history(warehouse, feed, dataset.raw(feed)), FEEDS
    )
    _run_initial_load(warehouse, read_raw_tables(warehouse))
    return retract(warehouse, since, until, YEAR_END)


def serve_reports_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five KPIs per role in long format, computed over the rentals that each role can access."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _run_initial_load(warehouse, dataset.raw_layer())
    grantees = (
        warehouse.store(GRANT_TABLE, dataset.role_grants())
        .select("role_name")
        .dropna()
        .distinct()
        .collect()
    )
    roles = sorted({ADMIN_ROLE, *(row.role_name for row in grantees)})
    kpis_by_role = serve_roles(warehouse, dataset.raw_layer(), roles, YEAR_END)

    def build_report(role: str) -> DataFrame:
        return materialize(
            unpivot_kpis(kpis_by_role[role]).select(lit(role).alias("role_name"), "*")
        )

    return union_all(run_concurrently(spark, build_report, roles))


def _build_quarterly_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    raw = Dataset(spark, data_dir).raw_layer()
    warehouse = Warehouse.temporary(spark)
    for run in QUARTERLY_RUNS:
        run_incremental_refresh(warehouse, raw, run)
    return warehouse


def _run_initial_load(warehouse: Warehouse, raw: Layer) -> None:
    rentals = rebuild_validated_layer(warehouse, raw, YEAR_END).rentals
    warehouse.keyed_table(fact.TABLE).replace(
        fact.flag_anomalies(fact.to_fact_rows(rentals, clock(YEAR_END)))
    )
