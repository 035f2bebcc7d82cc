"""Role-based access to the warehouse: temp views for SQL clients and dashboards, and per-role exports."""

from collections.abc import Collection, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from spokehouse.curated import audit, dimensions, fact, tasks
from spokehouse.feeds import FEEDS, Layer, read_raw_tables
from spokehouse.governance.exports import export_granted_trips, prepare_trips_for_export
from spokehouse.governance.policies import (
    ADMIN_ROLE,
    GRANT_TABLE,
    filter_by_role_grants,
    apply_rider_policies,
    with_grant_columns,
)
from spokehouse.kpis.headline import (
    fact_subtotals,
    register_kpi_views,
    rental_subtotals,
)
from spokehouse.session import run_concurrently
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import Warehouse
from spokehouse.validation.layer import read_validated_layer
from spokehouse.validation.rentals import latest_trips


def register_views(
    warehouse: Warehouse,
    role: str,
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    exempt_roles: Collection[str] = (),
) -> list[str]:
    """Register the star schema, audit logs and KPIs as temp views for ``role``, and return the view names.

    Every rentals table, and every KPI derived from one, is filtered by the role's grants. The raw and validated
    layers contain unmasked PII, so their views are registered only for the admin role.
    """
    raw = read_raw_tables(warehouse)
    validated = read_validated_layer(warehouse)
    enriched_trips = with_grant_columns(
        latest_trips(raw.rentals), validated.users, validated.stations
    )
    visible_trips = filter_by_role_grants(
        enriched_trips, warehouse.keyed_table(GRANT_TABLE).read(), role
    )
    role_fact = _register_fact(warehouse.keyed_table(fact.TABLE).scan(), visible_trips)
    kpis = register_kpi_views(
        validated._replace(rentals=_filter_visible(validated.rentals, visible_trips)),
        role_fact,
        as_of,
        limits,
    )
    views = {
        "dim_users": apply_rider_policies(
            warehouse.keyed_table(dimensions.USER_TABLE).read(), role, exempt_roles
        ),
        "dim_bikes": warehouse.keyed_table(dimensions.BIKE_TABLE).read(),
        "dim_stations": warehouse.keyed_table(dimensions.STATION_TABLE).read(),
        "audit_log": warehouse.append_table(audit.TABLE).read(),
        "refresh_tasks": warehouse.append_table(tasks.TABLE).read(),
    }
    if role == ADMIN_ROLE:
        for prefix, layer in (("raw", raw), ("validated", validated)):
            filtered_layer = layer._replace(
                rentals=_filter_visible(layer.rentals, visible_trips)
            )
            views |= {
                f"{prefix}_{feed.name}": filtered_layer.of(feed) for feed in FEEDS
            }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return ["rentals_fact", *views, *kpis]


def serve_roles(
    warehouse: Warehouse,
    raw: Layer,
    roles: Sequence[str],
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> dict[str, dict[str, DataFrame]]:
    """Export the rentals that each role can access, and return the five KPIs over those rentals by role.

    A session serves one role at a time, so the ``rentals``, ``rentals_fact`` and KPI views reflect the last role.
    The stored tables are neither filtered nor masked. They are pre-aggregated by region and zone once for all roles,
    in scratch space, and each role's KPIs roll up the subtotals covered by its grants.
    """
    validated = read_validated_layer(warehouse)
    stored_fact = warehouse.keyed_table(fact.TABLE).scan()
    with prepare_trips_for_export(
        latest_trips(raw.rentals), validated
    ) as enriched_trips:
        exports = export_granted_trips(warehouse, enriched_trips, roles)
        locations = enriched_trips.select("rental_id", "region", "city_zone").hint(
            "merge"
        )
        location_aggregates = (
            rental_subtotals(
                validated.rentals.join(locations, "rental_id"), "region", "city_zone"
            ),
            fact_subtotals(
                stored_fact.join(locations, "rental_id"),
                as_of,
                limits,
                "region",
                "city_zone",
            ),
        )
        subtotals = run_concurrently(warehouse.spark, materialize, location_aggregates)

    kpis_by_role = {}
    grants = warehouse.keyed_table(GRANT_TABLE).read()
    for role, export in exports.items():
        _register_fact(stored_fact, export)
        role_rentals, role_fact = (
            filter_by_role_grants(df, grants, role) for df in subtotals
        )
        kpis_by_role[role] = register_kpi_views(
            validated._replace(rentals=role_rentals), role_fact, as_of, limits
        )
        export.createOrReplaceTempView("rentals")
    return kpis_by_role


def _register_fact(stored_fact: DataFrame, visible_trips: DataFrame) -> DataFrame:
    """Drop views left over from another role, then register and return the fact rows for ``visible_trips``."""
    layer_views = (
        f"{prefix}_{feed.name}" for prefix in ("raw", "validated") for feed in FEEDS
    )
    for name in ("rentals", "dim_users", *layer_views):
        visible_trips.sparkSession.catalog.dropTempView(name)
    role_fact = _filter_visible(stored_fact, visible_trips)
    role_fact.createOrReplaceTempView("rentals_fact")
    return role_fact


def _filter_visible(rentals: DataFrame, visible_trips: DataFrame) -> DataFrame:
    return rentals.join(visible_trips.select("rental_id"), "rental_id", "left_semi")
