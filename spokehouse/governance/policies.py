"""Column masks and row filters. Role names must match exactly and are case-sensitive."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from spokehouse.operators.joins import lookup_join
from spokehouse.sources.dataset import ROLE_GRANTS_SCHEMA
from spokehouse.sources.tables import TableSpec

# The only role allowed to read PII, and the placeholder shown to all other roles.
ADMIN_ROLE = "ACCOUNTADMIN"
MASK = "***MASKED***"

# Maps each role to the regions and city zones whose rentals it can see. A role without grants sees no rentals.
GRANT_TABLE = TableSpec("curated/role_grants", ROLE_GRANTS_SCHEMA)


def mask_columns(df: DataFrame, role: str, columns: Sequence[str]) -> DataFrame:
    """Mask ``columns`` for non-admin roles. Nulls are masked too, since a missing value also leaks information."""
    return (
        df if role == ADMIN_ROLE else df.withColumns(dict.fromkeys(columns, lit(MASK)))
    )


def filter_rows_by_role(
    df: DataFrame, role: str, column: str, exempt_roles: Collection[str] = ()
) -> DataFrame:
    """Keep only rows where ``column`` equals the role name. By default no role is exempt, including the admin."""
    return df if role in exempt_roles else df.where(col(column) == role)


def apply_rider_policies(
    riders: DataFrame, role: str, exempt_roles: Collection[str] = ()
) -> DataFrame:
    """Apply the city row filter and the email mask to the rider dimension."""
    return mask_columns(
        filter_rows_by_role(riders, role, "city", exempt_roles), role, ["email"]
    )


def with_grant_columns(
    trips: DataFrame, users: DataFrame, stations: DataFrame, *rider_columns: str
) -> DataFrame:
    """Add the columns that grants match on: the rider's ``region`` and the start station's ``city_zone``."""
    zones = stations.selectExpr("station_id AS start_station_id", "city_zone")
    riders = users.select("user_id", "region", *rider_columns)
    return lookup_join(lookup_join(trips, zones, "start_station_id"), riders, "user_id")


def filter_by_role_grants(df: DataFrame, grants: DataFrame, role: str) -> DataFrame:
    """Filter ``with_grant_columns`` output to the rows granted to a role, without duplicating any. No role is exempt."""
    for kind in ("region", "city_zone"):
        role_grants = grants.where(
            (col("role_name") == role) & (col("grant_kind") == kind)
        )
        df = lookup_join(
            df,
            role_grants.selectExpr(
                f"grant_value AS {kind}", f"true AS has_{kind}"
            ).distinct(),
            kind,
        )
    return df.where("has_region OR has_city_zone").drop("has_region", "has_city_zone")


def join_trips_to_grants(
    trips: DataFrame, users: DataFrame, stations: DataFrame, grants: DataFrame
) -> DataFrame:
    """Return one row per role and visible trip, matching grants on rider region or start station city zone.

    A zone match is dropped when the role also has a grant for the region. This avoids a shuffle to deduplicate
    the result, which is several times larger than ``trips``.
    """
    grants = grants.dropna().distinct()
    enriched = with_grant_columns(trips, users, stations)
    unpivoted = enriched.selectExpr(
        "*",
        "stack(2, 'region', region, 'city_zone', city_zone) AS (grant_kind, grant_value)",
    )
    matched = lookup_join(unpivoted, grants, ["grant_value", "grant_kind"], "inner")
    region_grants = grants.where("grant_kind = 'region'").selectExpr(
        "role_name", "grant_value AS region"
    )
    deduplicated = lookup_join(
        matched,
        region_grants,
        ["role_name", "region"],
        "left_anti",
        "grant_kind = 'city_zone'",
    )
    return deduplicated.select("role_name", "rental_id", "region", "city_zone")
