"""The full refresh: from landed files to published KPIs."""

from datetime import datetime

from pyspark.sql import DataFrame

from spokehouse.curated import audit, dimensions, fact
from spokehouse.feeds import Layer
from spokehouse.functions.times import as_utc
from spokehouse.ingest.loaders import CSV_LOADERS, load_incremental
from spokehouse.kpis.headline import unpivot_kpis, register_kpi_views
from spokehouse.session import run_concurrently
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.landing import LandingFolder
from spokehouse.sources.tables import TableSpec, Warehouse
from spokehouse.validation.layer import rebuild_validated_layer

KPI_TABLE = TableSpec(
    "curated/kpis",
    "kpi string, channel string, metric string, value double",
    keys=("kpi", "channel", "metric"),
)


def run_full_refresh(
    warehouse: Warehouse,
    landing: LandingFolder,
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Load new CSV files, rebuild the validated layer, merge it into the star schema and publish the KPIs.

    The KPIs are registered as temp views, then stored and returned as one long-format table. Rerunning the job
    on the same input appends a row to the audit log and changes no other rows.
    """
    spark = warehouse.spark
    raw = Layer(
        *run_concurrently(
            spark,
            lambda loader: load_incremental(warehouse, landing, loader, as_of),
            CSV_LOADERS,
        )
    )
    validated = rebuild_validated_layer(warehouse, raw, as_of, limits)
    run_concurrently(
        spark,
        lambda step: step(warehouse, validated, as_of),
        (_load_fact, _load_dimensions),
    )
    kpis = register_kpi_views(
        validated, warehouse.keyed_table(fact.TABLE).scan(), as_of, limits
    )
    return warehouse.store(KPI_TABLE, unpivot_kpis(kpis))


def _load_fact(warehouse: Warehouse, validated: Layer, at: datetime) -> None:
    table = warehouse.keyed_table(fact.TABLE)
    fact.load_fact(table, validated.rentals, at)
    audit.log_fact_load(warehouse.append_table(audit.TABLE), table, at)


def _load_dimensions(warehouse: Warehouse, validated: Layer, at: datetime) -> None:
    dimensions.merge_user_versions(
        warehouse.keyed_table(dimensions.USER_TABLE), validated.users, as_utc(at).date()
    )
    warehouse.keyed_table(dimensions.BIKE_TABLE).replace(
        dimensions.bike_dimension(validated.bikes)
    )
    warehouse.keyed_table(dimensions.STATION_TABLE).replace(
        dimensions.station_dimension(validated.stations)
    )
