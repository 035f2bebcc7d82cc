"""A streaming rentals fact table that merges every rental version as it arrives."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from spokehouse.curated import fact
from spokehouse.feeds import ARRIVAL_ORDER, ARRIVAL_TYPE, LOADED_AT
from spokehouse.functions.rules import any_rule_matches
from spokehouse.functions.times import to_utc_ntz
from spokehouse.operations.flows import TRIP_ENDS
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.tables import TableSpec, Warehouse
from spokehouse.sources.versions import WriteId
from spokehouse.streaming.job import StreamJob
from spokehouse.streaming.state import fold_into
from spokehouse.validation.rentals import (
    Parents,
    label_rentals,
    filter_valid_parents,
    parse_rentals,
)

TABLE = TableSpec(
    "live/rentals_fact",
    f"""{fact.TABLE.ddl}, first_arrival {ARRIVAL_TYPE}, last_arrival {ARRIVAL_TYPE},
    shortest_sec bigint, longest_sec bigint""",
    keys=fact.TABLE.keys,
    partitioning=fact.TABLE.partitioning,
)

# The feed columns that the job reads.
INPUT_COLUMNS = (
    "rental_id",
    "user_id",
    "bike_id",
    *TRIP_ENDS,
    "duration_sec",
    "distance_km",
    "price",
    "channel",
)


def fact_job(
    warehouse: Warehouse,
    raw_rentals: DataFrame,
    get_parents: Callable[[], Parents],
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamJob:
    """Build the job that merges each rental version with valid parents and flags anomalies after every change.

    A rental's first version inserts its row, and later versions update only price and duration. The anomaly rules only
    apply lower or upper bounds to the duration, so its minimum and maximum show whether any version triggered a rule.
    ``get_parents`` is called for each batch and returns the current validated stations, bikes and riders.
    """
    immutable_columns = [
        name
        for name in fact.TABLE.columns
        if name not in ("rental_id", "is_flagged", *fact.CORRECTED_COLUMNS)
    ]
    arrival = struct(*ARRIVAL_ORDER)
    duration = col("duration_sec")
    state_columns = {
        "first_arrival": arrival,
        "last_arrival": arrival,
        "shortest_sec": duration,
        "longest_sec": duration,
    }
    versions_df = (
        label_rentals(parse_rentals(raw_rentals.where("rental_id IS NOT NULL")), limits)
        .withColumns({"ingestion_ts": to_utc_ntz(LOADED_AT), **state_columns})
        .select(
            "rental_id", *immutable_columns, *fact.CORRECTED_COLUMNS, *state_columns
        )
    )

    def merge_versions(df: DataFrame) -> DataFrame:
        merged_df = df.groupBy("rental_id").agg(
            F.min(struct("first_arrival", *immutable_columns)).alias("inserted"),
            F.max(struct("last_arrival", *fact.CORRECTED_COLUMNS)).alias("corrected"),
            F.min("shortest_sec").alias("shortest_sec"),
            F.max("longest_sec").alias("longest_sec"),
        )
        is_flagged = any_rule_matches(
            fact.anomaly_rules(limits, "shortest_sec", "longest_sec")
        )
        flattened_df = merged_df.select(
            "rental_id", "inserted.*", "corrected.*", "shortest_sec", "longest_sec"
        )
        return flattened_df.withColumn("is_flagged", is_flagged)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        admitted_df = filter_valid_parents(batch_df, get_parents(), keys_first=True)
        fold_into(warehouse.keyed_table(TABLE), admitted_df, merge_versions, write_id)

    return StreamJob(warehouse, "rentals_fact", versions_df, process_batch)


def read_live_fact(warehouse: Warehouse) -> DataFrame:
    return warehouse.keyed_table(TABLE).read().select(fact.TABLE.columns)
