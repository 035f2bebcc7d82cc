"""Rentals fact table. Rows are upserted regardless of data quality and never deleted; flags are never cleared."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from spokehouse.functions.rules import Rules, any_rule_matches
from spokehouse.functions.times import clock
from spokehouse.operators.joins import KeySet
from spokehouse.operators.merge import merge
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.tables import KeyedTable, TableSpec, partition_by_month
from spokehouse.sources.versions import WriteId

# Merges never update start_time, so rows never move between partitions.
START_MONTH = "start_month"

TABLE = TableSpec(
    "curated/rentals_fact",
    """rental_id string, user_id string, bike_id string, start_station_id string, end_station_id string,
    start_time timestamp_ntz, end_time timestamp_ntz, duration_sec bigint, distance_km double, price double,
    channel string, speed_kmh double, ultra_short_trip_flag int, unrealistic_speed_flag int, dq_status string,
    ingestion_ts timestamp_ntz, is_flagged boolean""",
    keys=("rental_id",),
    partitioning=partition_by_month(START_MONTH, "start_time"),
)

# Columns updated on an existing rental by a correction and by a bulk load. Ids, trip times and channel are immutable.
CORRECTED_COLUMNS = ("price", "duration_sec")
RELOADED_COLUMNS = (
    *CORRECTED_COLUMNS,
    "distance_km",
    "speed_kmh",
    "ultra_short_trip_flag",
    "unrealistic_speed_flag",
    "dq_status",
    "ingestion_ts",
)


def anomaly_rules(
    limits: Thresholds,
    min_duration_col: str = "duration_sec",
    max_duration_col: str = "duration_sec",
) -> Rules:
    """Return the rules that set ``is_flagged``. If a row's duration has changed, pass its min and max duration columns."""
    return {
        "ultra_short": f"{min_duration_col} < {limits.ultra_short_sec}",
        "excess_speed": f"speed_kmh > {limits.flagged_speed_kmh}",
        "zero_movement": f"distance_km = 0 AND {max_duration_col} > {limits.motionless_sec}",
    }


def to_fact_rows(rentals: DataFrame, ingested_at: Column) -> DataFrame:
    """Convert validated rentals to the fact table schema."""
    return rentals.withColumns(
        {"ingestion_ts": ingested_at, "is_flagged": lit(False)}
    ).to(TABLE.schema)


def flag_anomalies(df: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return df.withColumn(
        "is_flagged", col("is_flagged") | any_rule_matches(anomaly_rules(limits))
    )


def load_fact(
    fact_table: KeyedTable,
    rentals: DataFrame,
    load_time: datetime,
    write_id: WriteId | None = None,
) -> None:
    """Upsert all validated rentals. Nearly every row gets a new ``ingestion_ts``, so the whole table is rewritten."""
    fact_table.replace(
        merge(
            fact_table.read(),
            to_fact_rows(rentals, clock(load_time)),
            TABLE.keys,
            RELOADED_COLUMNS,
        ),
        write_id,
    )


def upsert_and_flag_anomalies(
    fact_table: KeyedTable,
    changes: DataFrame,
    write_id: WriteId,
    update_columns: Collection[str] = CORRECTED_COLUMNS,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> None:
    """Upsert new and corrected fact rows and bring all anomaly flags up to date in a single write.

    Normally only the affected monthly partitions are rewritten. If another job, such as a bulk load, has modified the
    table since this writer's last write, it may contain unchecked rows, so the rules are applied to the whole table.
    """

    def merge_changes(existing_df: DataFrame) -> DataFrame:
        # New rentals have no matching row, so only the corrections go through the join.
        existing_keys = KeySet(existing_df.select(*TABLE.keys))
        updated_df = merge(
            existing_df, existing_keys.among(changes), TABLE.keys, update_columns
        )
        return flag_anomalies(
            updated_df.unionByName(
                existing_keys.not_among(changes).select(existing_df.columns)
            ),
            limits,
        )

    if fact_table.changed_since_last_write_of(write_id.writer):
        fact_table.replace(
            flag_anomalies(
                merge(fact_table.read(), changes, TABLE.keys, update_columns), limits
            ),
            write_id,
        )
    else:
        fact_table.update(changes.select(*TABLE.keys), merge_changes, write_id)


def flag_stored_anomalies(
    fact_table: KeyedTable, limits: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Apply the anomaly rules to the whole fact table."""
    fact_table.replace(flag_anomalies(fact_table.read(), limits))
