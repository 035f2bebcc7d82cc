"""Streaming incremental refresh of the fact table, for histories too large to revalidate every few minutes.

Each batch has the same effect on the fact table as one incremental run, but validates only what may have changed: the
rentals in the batch, and pending rentals whose parents became valid. Like an incremental run, it applies only the
latest version of a rental that changed several times in between. A batch holds everything loaded since the last one.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from spokehouse.curated import fact
from spokehouse.curated.tasks import TaskLog
from spokehouse.feeds import ARRIVAL_ORDER, ARRIVAL_TYPE, LOADED_AT, Layer
from spokehouse.functions.times import clock, utc_now
from spokehouse.operators.dedup import drop_superseded, latest_per_key
from spokehouse.operators.joins import KeySet, null_safe_join_condition
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import cached, materialize
from spokehouse.sources.tables import TableSpec, Warehouse, partition_by_load_month
from spokehouse.sources.versions import WriteId
from spokehouse.streaming.job import StreamJob
from spokehouse.streaming.parents import ParentStateStore
from spokehouse.streaming.state import fold_into
from spokehouse.validation.rentals import (
    HAS_VALID_PARENTS,
    with_parent_flags,
    label_rentals,
    parse_rentals,
)

PENDING_TABLE = TableSpec(
    "live/waiting_rentals",
    f"""rental_id string, user_id string, bike_id string, start_station_id string, end_station_id string,
    start_time timestamp_ntz, end_time timestamp_ntz, duration_sec bigint, distance_km double, price double,
    channel string, arrival {ARRIVAL_TYPE}""",
    keys=("rental_id",),
)
_LAST_ARRIVALS_TABLE = TableSpec(
    "state/last_arrivals",
    f"rental_id string, arrival {ARRIVAL_TYPE}",
    keys=("rental_id",),
    partitioning=partition_by_load_month(f"arrival.{LOADED_AT}"),
)


def refresh_job(
    warehouse: Warehouse,
    raw: Layer,
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamJob:
    """Build the job that updates the curated fact from the four raw streams. Do not run it alongside batch refreshes."""
    parent_store = ParentStateStore(warehouse, "refresh_parents", raw, as_of, limits)
    pending_table, last_arrivals_table, fact_table = map(
        warehouse.keyed_table, (PENDING_TABLE, _LAST_ARRIVALS_TABLE, fact.TABLE)
    )
    versions_df = (
        parse_rentals(raw.rentals)
        .withColumn("arrival", struct(*ARRIVAL_ORDER))
        .select(PENDING_TABLE.columns)
    )

    def capture_changes(batch_df: DataFrame, write_id: WriteId) -> DataFrame:
        incoming_df = parent_store.post(batch_df, write_id)
        fold_into(
            last_arrivals_table,
            incoming_df.select(_LAST_ARRIVALS_TABLE.columns),
            _get_latest_versions,
            write_id,
        )
        last_arrivals_df = KeySet(incoming_df.select("rental_id")).among(
            last_arrivals_table.written_by(write_id)
        )
        current_df = KeySet(
            materialize(_find_superseded_ids(incoming_df, last_arrivals_df))
        ).not_among(incoming_df)
        unblocked_df = parent_store.children_of_turned(
            pending_table.read(), "VALID", write_id
        )
        return drop_superseded(
            current_df.unionByName(unblocked_df), ["rental_id"], ["arrival"]
        )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        now, task_log = utc_now(), TaskLog(warehouse)
        with cached(batch_df), task_log.timing("capture"):
            affected_df = capture_changes(batch_df, write_id)
            checked_df = materialize(
                with_parent_flags(affected_df, parent_store.standing(), keys_first=True)
            )
        admitted_df = checked_df.where(HAS_VALID_PARENTS)
        pending_df = checked_df.where(f"NOT ({HAS_VALID_PARENTS})")

        # Update the pending table last, so that a retried batch finds the same affected rentals.
        fact_df = fact.to_fact_rows(label_rentals(admitted_df, limits), clock(now))
        with task_log.timing("merge", "flag"):
            fact.upsert_and_flag_anomalies(fact_table, fact_df, write_id, limits=limits)
        task_log.log_batch(fact_df, write_id, now)
        pending_table.update(
            checked_df.select("rental_id"), lambda _: pending_df, write_id
        )

    return StreamJob(
        warehouse, "refresh", parent_store.alongside(versions_df), process_batch
    )


def _find_superseded_ids(
    incoming_df: DataFrame, last_arrivals_df: DataFrame
) -> DataFrame:
    """Return the ids of incoming rentals that are superseded by a newer version from an earlier batch."""
    batch_arrivals_df = incoming_df.select(_LAST_ARRIVALS_TABLE.columns).alias("read")
    return (
        last_arrivals_df.alias("last")
        .join(
            batch_arrivals_df,
            null_safe_join_condition("last", "read", batch_arrivals_df.columns),
            "left_anti",
        )
        .select("rental_id")
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    return latest_per_key(versions, ["rental_id"], ["arrival"])
