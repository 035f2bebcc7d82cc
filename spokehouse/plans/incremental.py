"""The incremental refresh: revalidate, capture changes, and merge only those changes into the star schema."""

from pyspark.sql.functions import col

from spokehouse.curated import dimensions, fact
from spokehouse.curated.changes import ChangeFeed
from spokehouse.curated.tasks import TaskLog
from spokehouse.feeds import BIKES, PARENT_FEEDS, RENTALS, STATIONS, USERS, Layer
from spokehouse.quality.batches import validate_and_log
from spokehouse.session import run_concurrently
from spokehouse.settings import DEFAULT_THRESHOLDS, Run, Thresholds
from spokehouse.sources.tables import Warehouse
from spokehouse.validation.layer import rebuild_validated_layer


def run_incremental_refresh(
    warehouse: Warehouse,
    raw: Layer,
    run: Run,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    with_dimensions: bool = False,
    with_audit: bool = False,
) -> None:
    """Run one incremental refresh. Each step derives its pending work from its own table, so reruns are safe.

    The rentals fact table is always updated; ``with_dimensions`` also updates the three dimensions.
    The rental tasks are always logged; ``with_audit`` also logs the validation of each table.
    """
    change_feeds = [
        ChangeFeed(warehouse, feed)
        for feed in (RENTALS, *(PARENT_FEEDS if with_dimensions else ()))
    ]
    task_log = TaskLog(warehouse)

    def capture_changes() -> None:
        run_concurrently(
            warehouse.spark, lambda feed: feed.capture(run.at), change_feeds
        )

    # A full refresh does not capture changes. Capture first, or a revert of one of its changes would be missed.
    capture_changes()
    if with_audit:
        validate_and_log(warehouse, raw, run, limits)
    else:
        rebuild_validated_layer(
            warehouse,
            raw.loaded_before(run.loaded_before),
            run.as_of,
            limits,
            run.write_id,
        )
    with task_log.timing("capture"):
        capture_changes()
    with task_log.timing("merge", "flag"):
        merge_rental_changes(warehouse, limits)
    task_log.log_run(run)
    if with_dimensions:
        merge_dimension_changes(warehouse, run)


def merge_rental_changes(
    warehouse: Warehouse, limits: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Merge pending rental changes into the fact table, flagging anomalies in the same write."""
    table = warehouse.keyed_table(fact.TABLE)
    for write_id, changes in ChangeFeed(warehouse, RENTALS).pending_for(table):
        fact.upsert_and_flag_anomalies(
            table,
            fact.to_fact_rows(changes, col("captured_at")),
            write_id,
            limits=limits,
        )


def merge_dimension_changes(warehouse: Warehouse, run: Run) -> None:
    """Upsert changed bikes and stations, and apply rider changes as SCD Type 2 versions effective on the run date."""
    for feed, spec, build_dimension in (
        (BIKES, dimensions.BIKE_TABLE, dimensions.bike_dimension),
        (STATIONS, dimensions.STATION_TABLE, dimensions.station_dimension),
    ):
        table = warehouse.keyed_table(spec)
        for write_id, changes in ChangeFeed(warehouse, feed).pending_for(table):
            table.upsert(build_dimension(changes), write_id)

    user_table = warehouse.keyed_table(dimensions.USER_TABLE)
    for write_id, changes in ChangeFeed(warehouse, USERS).pending_for(user_table):
        dimensions.merge_user_versions(user_table, changes, run.day, write_id)
