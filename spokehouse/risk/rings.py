"""Detect rings of accounts that are likely controlled by the same people."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import lookup_join
from spokehouse.risk.rules import IS_HANDSET
from spokehouse.sources.scratch import materialize


def find_account_rings(trips: DataFrame, users: DataFrame) -> DataFrame:
    """Return accounts linked by shared emails, phones or handsets, with their ring (connected component) ID and size.

    Each account is linked only to the smallest user ID sharing the identifier. This keeps the edge count linear
    rather than quadratic, even when a million accounts share a placeholder email.
    """
    accounts = materialize(
        users.where("user_id IS NOT NULL").select("user_id", "email", "phone")
    )
    contacts = accounts.unpivot(
        "user_id", ["email", "phone"], "kind", "identifier"
    ).dropna()
    handsets = trips.where(IS_HANDSET).selectExpr(
        "user_id", "'handset' AS kind", "device_info AS identifier"
    )
    handsets = lookup_join(
        handsets.distinct(), accounts.select("user_id"), "user_id", "left_semi"
    )
    identifiers = materialize(contacts.unionByName(handsets))

    shared_identifiers = (
        identifiers.groupBy("identifier", "kind")
        .agg(F.min("user_id").alias("first_holder"), count("*").alias("holders"))
        .where("holders > 1")
    )
    edges = lookup_join(
        identifiers, shared_identifiers, ["identifier", "kind"], "inner"
    ).selectExpr("user_id AS a", "first_holder AS b")
    members = connected_components(edges).selectExpr(
        "node AS user_id", "component AS ring_id"
    )
    return lookup_join(
        members,
        members.groupBy("ring_id").agg(count("*").alias("ring_size")),
        "ring_id",
    )
