"""Reporting tables for analysts, the fraud team and the dashboard, published after a refresh."""

from collections.abc import Sequence

from spokehouse.feeds import RENTALS
from spokehouse.governance.exports import export_granted_trips, prepare_trips_for_export
from spokehouse.kpis import dashboard
from spokehouse.quality import exceptions
from spokehouse.riders import sketches
from spokehouse.risk import catalog
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import materialize, scratch_scope
from spokehouse.sources.tables import Warehouse
from spokehouse.validation import rentals
from spokehouse.validation.layer import read_validated_layer, read_validated_parents


def publish_reports(
    warehouse: Warehouse,
    roles: Sequence[str] = (),
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Overwrite the risk findings, revenue cube, daily rider summaries and exports, and log data quality exceptions.

    The raw rentals are cast and deduplicated once for all outputs. Exceptions are logged once per refresh.
    """
    validated = read_validated_layer(warehouse)
    parents = read_validated_parents(warehouse)
    batch_id = f"refresh-{warehouse.keyed_table(rentals.TABLE).latest_version():010d}"
    with scratch_scope(warehouse.spark):
        latest_rentals = materialize(
            rentals.latest_rentals(warehouse.append_table(RENTALS.raw_table).read())
        )
        trips = latest_rentals.dropna(subset="rental_id")
        evidence = catalog.build_evidence(trips, validated.stations)
        warehouse.keyed_table(catalog.TABLE).replace(
            catalog.list_findings(evidence, validated.bikes, limits)
        )
        warehouse.keyed_table(dashboard.CUBE_TABLE).replace(
            dashboard.build_revenue_cube(validated)
        )
        warehouse.keyed_table(sketches.TABLE).replace(sketches.daily_summaries(trips))
        warehouse.append_table(exceptions.TABLE).append(
            exceptions.list_exceptions(latest_rentals, parents), batch_id
        )
        if roles:
            with prepare_trips_for_export(trips, validated) as enriched_trips:
                export_granted_trips(warehouse, enriched_trips, roles)
