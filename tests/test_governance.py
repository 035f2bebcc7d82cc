"""Tests for column masking, row-level filters and exports. All contact details are synthetic."""

import pyarrow.parquet as pq

from spokehouse.governance.exports import PII_COLUMNS, export_trips
from spokehouse.governance.policies import (
    ADMIN_ROLE,
    MASK,
    apply_rider_policies,
    join_trips_to_grants,
)
from spokehouse.sources.dataset import ROLE_GRANTS_SCHEMA
from spokehouse.validation.layer import validated_layer
from tests.comparison import rows
from tests.samples import NEW_YEAR, raw_layer


def test_rider_policies_filter_by_city_and_mask_emails_unless_role_is_exempt(spark):
    riders = spark.createDataFrame(
        [(None, "Velmora"), ("ada@example.test", None)], "email string, city string"
    )
    assert rows(apply_rider_policies(riders, "Velmora")) == [(MASK, "Velmora")]
    assert (
        rows(apply_rider_policies(riders, "VELMORA"))
        == rows(apply_rider_policies(riders, ADMIN_ROLE))
        == []
    )
    assert rows(
        apply_rider_policies(riders, ADMIN_ROLE, exempt_roles=[ADMIN_ROLE])
    ) == rows(riders)


def test_overlapping_and_repeated_grants_do_not_duplicate_trips(spark):
    layer = validated_layer(raw_layer(spark), NEW_YEAR)
    grants = [
        *[("both", "region", "North"), ("both", "city_zone", "A-1")] * 2,
        ("zone", "city_zone", "A-1"),
        ("wrong case", "region", "north"),
        ("wrong kind", "state", "North"),
        (None, "region", "North"),
    ]
    visible_trips = join_trips_to_grants(
        layer.rentals,
        layer.users,
        layer.stations,
        spark.createDataFrame(grants, ROLE_GRANTS_SCHEMA),
    )
    assert rows(visible_trips, "role_name", "rental_id") == [
        ("both", "R1"),
        ("zone", "R1"),
    ]


def test_masked_export_files_contain_no_plaintext_pii(spark, warehouse, tmp_path):
    layer = validated_layer(raw_layer(spark), NEW_YEAR)
    exports = export_trips(
        warehouse, layer.rentals, layer.users, [ADMIN_ROLE, "../ANALYST"]
    )
    assert rows(exports[ADMIN_ROLE], "email") == [("ada@example.test",)]
    exported_tables = [
        pq.read_table(file)
        for file in tmp_path.glob("warehouse/exports/*ANALYST/**/*.parquet")
    ]
    assert {
        value
        for table in exported_tables
        for column in PII_COLUMNS
        for value in table[column].to_pylist()
    } == {MASK}
