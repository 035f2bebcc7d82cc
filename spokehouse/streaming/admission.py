"""Hold rentals until their rider, bike and start station have arrived and are valid.

A stream-static join would drop a rental that arrives before its parents. Instead, each rental's foreign keys are stored
and rechecked whenever a parent becomes valid or invalid. Waiting rentals have their own partition, which is the only
one read when a parent becomes valid. Admitted rentals are scanned only when a parent becomes invalid.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, when

from spokehouse.feeds import ARRIVAL_ORDER, ARRIVAL_TYPE, LOADED_AT, Layer
from spokehouse.operators.dedup import latest_per_key
from spokehouse.operators.joins import union_all
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import cached, materialize
from spokehouse.sources.tables import (
    Partitioning,
    TableSpec,
    Warehouse,
    partition_by_load_month,
)
from spokehouse.sources.versions import WriteId
from spokehouse.streaming.job import StreamJob
from spokehouse.streaming.parents import ParentStateStore
from spokehouse.validation.rentals import HAS_VALID_PARENTS, with_parent_flags

TABLE = TableSpec(
    "live/rental_admissions",
    f"""rental_id string, user_id string, bike_id string, start_station_id string, arrival {ARRIVAL_TYPE},
    user_ok boolean, bike_ok boolean, station_ok boolean, admission string""",
    keys=("rental_id",),
    partitioning=Partitioning(
        "shelf",
        f"if(admission = 'WAITING', 'waiting', {partition_by_load_month(f'arrival.{LOADED_AT}').expression})",
    ),
)

# The rental columns that the job reads.
INPUT_COLUMNS = ("rental_id", "user_id", "bike_id", "start_station_id")


def admission_job(
    warehouse: Warehouse,
    raw: Layer,
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamJob:
    """Build the job that updates each rental's admission status from the four raw streams."""
    parent_store = ParentStateStore(warehouse, "admission_parents", raw, as_of, limits)
    table = warehouse.keyed_table(TABLE)
    rental_keys_df = raw.rentals.dropna(subset="rental_id").select(
        *INPUT_COLUMNS, struct(*ARRIVAL_ORDER).alias("arrival")
    )

    def compute_admission_status(*version_dfs: DataFrame) -> DataFrame:
        latest_df = latest_per_key(
            union_all(version_dfs).select(rental_keys_df.columns),
            TABLE.keys,
            ["arrival"],
        )
        admission_status = when(expr(HAS_VALID_PARENTS), "ADMITTED").otherwise(
            "WAITING"
        )
        return with_parent_flags(latest_df, parent_store.standing()).withColumn(
            "admission", admission_status
        )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        with cached(batch_df):
            incoming_df = parent_store.post(batch_df, write_id)
            stored_df = table.scan()
            unblocked_df = parent_store.children_of_turned(
                stored_df.where("shelf = 'waiting'"), "VALID", write_id
            )
            invalidated_df = parent_store.children_of_turned(
                stored_df, "INVALID", write_id
            )
            affected_df = materialize(
                union_all([incoming_df, unblocked_df, invalidated_df]).select(
                    rental_keys_df.columns
                )
            )
        table.update(
            affected_df.select("rental_id"),
            lambda existing_df: compute_admission_status(affected_df, existing_df),
            write_id,
        )

    return StreamJob(
        warehouse,
        "rental_admissions",
        parent_store.alongside(rental_keys_df),
        process_batch,
    )


def admissions(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.keyed_table(TABLE)
        .read()
        .select("rental_id", "user_ok", "bike_ok", "station_ok", "admission")
    )
