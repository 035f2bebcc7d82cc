"""Named queries that build the curated tables from a data directory by replaying the year's runs."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.curated import audit, dimensions, fact
from spokehouse.curated.changes import ChangeFeed
from spokehouse.feeds import PARENT_FEEDS, RENTALS, USERS, Feed, loaded_before
from spokehouse.operators.joins import union_all
from spokehouse.session import run_concurrently
from spokehouse.settings import HALF_YEARLY_RUNS, OCTOBER_RUN, QUARTERLY_RUNS, YEAR_END
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.tables import Warehouse
from spokehouse.validation.layer import (
    ValidatedDataset,
    validated_layer,
    validated_parent,
)


def merge_rentals_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rentals fact table after the mid-year and year-end loads."""
    return (
        _load_fact_half_yearly(Dataset(spark, data_dir)).keyed_table(fact.TABLE).read()
    )


def audit_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit log of the two half-yearly fact loads, with the row count after each."""
    return (
        _load_fact_half_yearly(Dataset(spark, data_dir))
        .append_table(audit.TABLE)
        .read()
    )


def apply_anomaly_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fact table once and flag ultra-short, excess-speed and zero-movement rentals."""
    fact_table = Warehouse.temporary(spark).keyed_table(fact.TABLE)
    fact.load_fact(
        fact_table, ValidatedDataset(spark, data_dir).layer().rentals, YEAR_END
    )
    fact.flag_stored_anomalies(fact_table)
    return fact_table.read()


def rental_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validated rentals that were inserted, updated or deleted in the last quarter."""
    raw = Dataset(spark, data_dir).raw_layer()
    before_df, after_df = (
        validated_layer(snapshot, YEAR_END).rentals
        for snapshot in (raw.loaded_before(OCTOBER_RUN.at), raw)
    )
    change_feed = ChangeFeed(Warehouse.temporary(spark), RENTALS)
    change_feed.record(before_df, after_df, version=1, at=YEAR_END)
    changes = change_feed.table.read().drop("changed_columns", "captured_at")
    return changes.select(
        *dict.fromkeys(["rental_id", "change_type", *changes.columns])
    )


def dimension_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the riders, bikes and stations inserted or updated in the last quarter, with their changed columns."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)

    def capture_changes(feed: Feed) -> DataFrame:
        raw = dataset.raw(feed)
        before_df, after_df = (
            validated_parent(feed, snapshot, YEAR_END)
            for snapshot in (loaded_before(raw, OCTOBER_RUN.at), raw)
        )
        change_feed = ChangeFeed(warehouse, feed)
        change_feed.record(before_df, after_df, version=1, at=YEAR_END)
        return change_feed.table.read().selectExpr(
            f"'{feed.name}' AS entity",
            f"{feed.key} AS record_key",
            "change_type",
            "array_join(changed_columns, ',') AS changed_columns",
        )

    return union_all(run_concurrently(spark, capture_changes, PARENT_FEEDS))


def dim_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bike dimension."""
    dim_df = dimensions.bike_dimension(ValidatedDataset(spark, data_dir).bikes())
    return Warehouse.temporary(spark).store(dimensions.BIKE_TABLE, dim_df)


def dim_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station dimension."""
    dim_df = dimensions.station_dimension(ValidatedDataset(spark, data_dir).stations())
    return Warehouse.temporary(spark).store(dimensions.STATION_TABLE, dim_df)


def dim_users_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 rider dimension from the four quarterly runs."""
    return _build_quarterly_user_dimension(Dataset(spark, data_dir), deferred=False)


def dim_users_scd2_deferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 rider dimension from the quarterly runs, inserting each new version one run after the change."""
    return _build_quarterly_user_dimension(Dataset(spark, data_dir), deferred=True)


def rentals_with_rider_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each trip with the email and city from the rider dimension as of the trip date."""
    trips = (
        ValidatedDataset(spark, data_dir)
        .trips()
        .select("rental_id", "user_id", "start_time")
    )
    enriched_df = dimensions.with_rider_version(trips, dim_users_scd2(spark, data_dir))
    return enriched_df.select(
        *trips.columns, "version_start", "email", "city", "is_current"
    )


def _load_fact_half_yearly(dataset: Dataset) -> Warehouse:
    warehouse = Warehouse.temporary(dataset.spark)
    raw = dataset.raw_layer()
    fact_table = warehouse.keyed_table(fact.TABLE)
    audit_table = warehouse.append_table(audit.TABLE)
    for run in HALF_YEARLY_RUNS:
        rentals = validated_layer(
            raw.loaded_before(run.loaded_before), run.as_of
        ).rentals
        fact.load_fact(fact_table, rentals, run.at, run.write_id)
        audit.log_fact_load(audit_table, fact_table, run.at)
    return warehouse


def _build_quarterly_user_dimension(dataset: Dataset, deferred: bool) -> DataFrame:
    dim_table = Warehouse.temporary(dataset.spark).keyed_table(dimensions.USER_TABLE)
    dimensions.replay_user_versions(
        dim_table, dataset.raw(USERS), QUARTERLY_RUNS, deferred
    )
    return dim_table.read()
