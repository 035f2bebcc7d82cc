"""Named queries that apply governance policies to a data folder and return the rows visible to each role."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spokehouse.curated import dimensions
from spokehouse.feeds import USERS
from spokehouse.governance import policies
from spokehouse.governance.exports import export_trips
from spokehouse.governance.policies import ADMIN_ROLE
from spokehouse.operators.joins import union_all
from spokehouse.settings import YEAR_END_RUN
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.tables import Warehouse
from spokehouse.validation.layer import ValidatedDataset


def mask_email_by_role(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = (ADMIN_ROLE, "accountadmin", "ANALYST"),
) -> DataFrame:
    """Return the rider dimension for each role, with emails masked for non-admin roles."""
    riders = _build_rider_dimension(spark, data_dir)
    return _union_role_views(
        {role: policies.mask_columns(riders, role, ["email"]) for role in roles}
    )


def users_visible_to_role(
    spark: SparkSession,
    data_dir: str,
    roles: Sequence[str] = (ADMIN_ROLE, "Velmora", "VELMORA", "Brühlmere"),
) -> DataFrame:
    """Return the riders whose city matches each role name, with emails masked."""
    riders = _build_rider_dimension(spark, data_dir)
    return _union_role_views(
        {role: policies.apply_rider_policies(riders, role) for role in roles}
    )


def mask_pii_export(
    spark: SparkSession, data_dir: str, roles: Sequence[str] = (ADMIN_ROLE, "ANALYST")
) -> DataFrame:
    """Return each role's trip export, with email, phone and GPS masked for non-admin roles."""
    dataset = ValidatedDataset(spark, data_dir)
    return _union_role_views(
        export_trips(
            Warehouse.temporary(spark), dataset.trips(), dataset.users(), roles
        )
    )


def rentals_visible_by_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trips visible to each role under its region and city zone grants."""
    dataset = ValidatedDataset(spark, data_dir)
    return policies.join_trips_to_grants(
        dataset.trips(), dataset.users(), dataset.stations(), dataset.role_grants()
    )


def _build_rider_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    table = Warehouse.temporary(spark).keyed_table(dimensions.USER_TABLE)
    dimensions.replay_user_versions(
        table, Dataset(spark, data_dir).raw(USERS), [YEAR_END_RUN]
    )
    return table.read()


def _union_role_views(views: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        view.select(lit(role).alias("role_name"), "*") for role, view in views.items()
    )
