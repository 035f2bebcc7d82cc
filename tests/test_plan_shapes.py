"""Test the physical plan properties that performance at scale depends on."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from spokehouse.curated import fact
from spokehouse.feeds import RENTALS
from spokehouse.governance.policies import GRANT_TABLE
from spokehouse.kpis.headline import rider_engagement
from spokehouse.kpis.queries import kpi_avg_revenue, kpi_rider_engagement
from spokehouse.operators.dedup import latest_per_key
from spokehouse.operators.joins import KeySet, lookup_join
from spokehouse.operators.merge import find_changed_keys
from spokehouse.plans.views import serve_roles
from spokehouse.settings import JULY_RUN
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.scratch import materialize
from spokehouse.sources.versions import WriteId
from spokehouse.validation.layer import rebuild_validated_layer, validated_layer
from tests.comparison import rows
from tests.samples import NEW_YEAR, raw, raw_layer


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_deduplication_applies_window_group_limit_before_shuffle(spark, plan_of):
    plan = plan_of(
        latest_per_key(
            spark.range(100).selectExpr("id % 2 AS key", "id"), ["key"], ["id"]
        )
    )
    assert re.search(r"Exchange \(\d+\)\s+\+- WindowGroupLimit", plan)


def test_lookup_join_splits_skewed_partition_unlike_plain_join(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set("spark.sql.shuffle.partitions", "64")
    fact_df = session.range(200_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "rand(1) AS price"
    )
    dim_df = latest_per_key(
        session.range(1000).selectExpr("id % 500 AS key", "id"), ["key"], ["id"]
    )

    for df, is_split in (
        (lookup_join(fact_df, dim_df, "key"), True),
        (fact_df.join(dim_df, "key", "left"), False),
    ):
        totals_df = df.groupBy("key").sum("price", "id")
        assert len(totals_df.collect()) == 500
        assert ("skew=true" in plan_of(totals_df)) == is_split


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(10**6, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_key_set_pushes_down_key_range_and_broadcasts_only_if_small(
    strained, usual_data, plan_of, max_bytes, join
):
    keys_df = strained.createDataFrame([("TR-7",), ("TR-9",)], "rental_id string")
    plan = plan_of(
        KeySet(keys_df, max_bytes).among(Dataset(strained, usual_data).raw(RENTALS))
    )
    assert "GreaterThanOrEqual(rental_id,TR-7), LessThanOrEqual(rental_id,TR-9)" in plan
    assert join in plan


@pytest.fixture
def stored_year(spark, warehouse):
    """Return a fact table with one rental in each month of 2025."""
    rides = [
        {"rental_id": f"R{month:02d}", "start_time": f"2025-{month:02d}-15 08:00:00"}
        for month in range(1, 13)
    ]
    table = warehouse.keyed_table(fact.TABLE)
    layer = validated_layer(raw_layer(spark, rentals=rides), NEW_YEAR)
    fact.load_fact(table, layer.rentals, NEW_YEAR, WriteId("job", 1))
    return table


def test_rider_engagement_prunes_older_partitions(spark, stored_year, plan_of):
    engagement_df = rider_engagement(
        stored_year.scan(), validated_layer(raw_layer(spark), NEW_YEAR).users, NEW_YEAR
    )
    assert re.search(
        r"PartitionFilters: .*start_month#\d+ >= 2025-12", plan_of(engagement_df)
    )
    assert rows(engagement_df, "active_count") == [(1,)]


def test_late_correction_skips_rewrites_and_wide_column_reads_in_other_partitions(
    spark, stored_year
):
    current_df = (
        stored_year.scan()
        .where("start_month IN ('2025-02', '2025-12')")
        .drop("start_month")
    )
    batch_df = materialize(current_df.withColumn("price", lit(99.0)))
    # Deliberately corrupt the price column in the other partitions so that any attempt to read it fails.
    for file in Path(stored_year.path).glob("*/start_month=2025-?[!2]/*.parquet"):
        keys = pq.read_table(file, columns=["rental_id"])
        pq.write_table(
            keys.append_column("price", [["spoilt"]]), file.with_name("spoilt.parquet")
        )
    fact.upsert_and_flag_anomalies(stored_year, batch_df, WriteId("job", 2))
    rewritten = [
        name for name, path in stored_year.partitions().items() if ".job.2/" in path
    ]
    assert rewritten == ["start_month=2025-02", "start_month=2025-12"]
    assert rows(stored_year.written_by(WriteId("job", 2)), "rental_id", "price") == [
        ("R02", 99),
        ("R12", 99),
    ]


def test_snapshot_diff_shuffles_only_keys_and_digests(strained, plan_of):
    schema = "id int, a string, b string"
    before_df = strained.createDataFrame(
        [(1, "x", None), (2, "x", "y"), (None, "x", "y"), (3, "", "")], schema
    )
    after_df = strained.createDataFrame(
        [(1, None, "x"), (2, "x", "y"), (None, "x", "z"), (4, "", "")], schema
    )
    changed_keys_df = find_changed_keys(before_df, after_df, ["id"])
    assert (
        re.findall(
            r"Exchange\nInput \[\d+\]: \[id#\d+, (\w+)#\w+\]", plan_of(changed_keys_df)
        )
        == ["digest"] * 2
    )
    assert rows(changed_keys_df) == [(None,), (1,), (3,), (4,)]


def test_role_scoped_kpis_do_not_join_rentals(spark, warehouse, plan_of):
    layer = raw_layer(spark, rentals=[{}, {"rental_id": None}])
    validated = rebuild_validated_layer(warehouse, layer, NEW_YEAR)
    fact.load_fact(warehouse.keyed_table(fact.TABLE), validated.rentals, NEW_YEAR)
    grants = [
        ("both", "region", "North"),
        ("both", "city_zone", "A-1"),
        ("south", "region", "South"),
    ]
    warehouse.store(GRANT_TABLE, spark.createDataFrame(grants, GRANT_TABLE.ddl))
    kpis_by_role = serve_roles(warehouse, layer, ["both", "south"], NEW_YEAR)
    assert not any(
        "rental_id" in plan_of(kpi_df) for kpi_df in kpis_by_role["both"].values()
    )
    for name in ("kpi_avg_revenue", "kpi_revenue_by_channel"):
        assert rows(kpis_by_role["both"][name], "channel", "total_rentals") == [
            ("app", 1)
        ]
        assert kpis_by_role["south"][name].isEmpty()


def test_kpi_prunes_unused_columns(spark, usual_data, plan_of):
    read_schemas = " ".join(
        re.findall("ReadSchema: .*", plan_of(kpi_avg_revenue(spark, usual_data)))
    )
    assert "price" in read_schemas
    assert not re.search("device_info|_gps|start_time|address|firmware", read_schemas)


def test_historical_run_pushes_load_time_filter_into_every_scan(
    spark, usual_data, plan_of
):
    raw_snapshot = Dataset(spark, usual_data).raw_layer().loaded_before(JULY_RUN.at)
    filters = re.findall(
        "PushedFilters: .*", plan_of(validated_layer(raw_snapshot, JULY_RUN.at).rentals)
    )
    assert len(filters) == 4 and all(
        "LessThan(_load_timestamp" in pushed for pushed in filters
    )


def test_validation_and_kpis_avoid_python_udfs_and_cartesian_joins(
    spark, usual_data, plan_of
):
    assert not re.search(
        "Python|Cartesian|NestedLoop", plan_of(kpi_rider_engagement(spark, usual_data))
    )
