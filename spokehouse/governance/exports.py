"""Per-role exports of trips with rider contact data."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import quote

from pyspark.sql import DataFrame

from spokehouse.feeds import Layer
from spokehouse.governance.policies import (
    ADMIN_ROLE,
    GRANT_TABLE,
    filter_by_role_grants,
    mask_columns,
    with_grant_columns,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import cached
from spokehouse.sources.tables import TableSpec, Warehouse

PII_COLUMNS = ("email", "phone", "start_gps", "end_gps")


def get_export_table_spec(role: str) -> TableSpec:
    """Return a role's export table spec. Each role has its own folder so storage permissions can be set per role."""
    return TableSpec(
        f"exports/role-{quote(role, safe='')}/trips",
        """rental_id string, user_id string, start_station_id string, start_time timestamp_ntz,
        email string, phone string, start_gps string, end_gps string""",
        keys=("rental_id",),
    )


def export_trips(
    warehouse: Warehouse, trips: DataFrame, users: DataFrame, roles: Sequence[str]
) -> dict[str, DataFrame]:
    """Write one export of all ``trips`` per role and return the exports keyed by role.

    The admin export is written first, and each later export masks the previous one. The join therefore runs only
    once, and unmasked PII is written only to the admin folder.
    """
    df = lookup_join(trips, users.select("user_id", "email", "phone"), "user_id")
    exports = {}
    for role in sorted(roles, key=lambda name: name != ADMIN_ROLE):
        df = exports[role] = warehouse.store(
            get_export_table_spec(role), mask_columns(df, role, PII_COLUMNS)
        )
    return exports


def prepare_trips_for_export(
    trips: DataFrame, validated: Layer
) -> AbstractContextManager[DataFrame]:
    """Cache the unmasked export columns, plus the ``region`` and ``city_zone`` used to filter by grant."""
    enriched_trips = with_grant_columns(
        trips, validated.users, validated.stations, "email", "phone"
    )
    # Cache instead of writing to scratch storage, where others could read the unmasked PII.
    return cached(
        enriched_trips.select(
            *get_export_table_spec(ADMIN_ROLE).columns, "region", "city_zone"
        )
    )


def export_granted_trips(
    warehouse: Warehouse, prepared_trips: DataFrame, roles: Sequence[str]
) -> dict[str, DataFrame]:
    """Write and return per-role exports of the ``prepare_trips_for_export`` output, filtered by grant and masked."""
    grants = warehouse.keyed_table(GRANT_TABLE).read()

    def export_for_role(role: str) -> DataFrame:
        visible_trips = filter_by_role_grants(prepared_trips, grants, role)
        return warehouse.store(
            get_export_table_spec(role), mask_columns(visible_trips, role, PII_COLUMNS)
        )

    return dict(zip(roles, run_concurrently(warehouse.spark, export_for_role, roles)))
