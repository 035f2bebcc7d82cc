"""An SCD Type 2 rider dimension at daily grain, based on the load date of each profile update."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import lag, lead, max_by

from spokehouse.curated.dimensions import USER_TABLE, VERSIONED_COLUMNS
from spokehouse.feeds import LOADED_AT
from spokehouse.functions.times import to_utc_date
from spokehouse.sources.tables import Warehouse, partition_by_month
from spokehouse.sources.versions import WriteId
from spokehouse.streaming.job import StreamJob
from spokehouse.streaming.state import Ledger, ledger_entries, rederive
from spokehouse.validation import users

TABLE = replace(USER_TABLE, path="live/dim_users")


def user_history_job(warehouse: Warehouse, raw_users: DataFrame) -> StreamJob:
    """Build the job that stores the highest-precedence profile per rider and load date.

    Versions are recomputed for the riders in each batch, so a late-arriving update can add, move or remove a version
    in the middle of the history.
    """
    profiles_df = users.clean_users(raw_users.dropna(subset="user_id")).withColumn(
        "load_date", to_utc_date(LOADED_AT)
    )
    entries_df = ledger_entries(
        profiles_df, ["user_id", "load_date"], users.PRECEDENCE, VERSIONED_COLUMNS
    )
    ledger = Ledger(
        warehouse,
        "daily_profiles",
        entries_df,
        partition_by_month("load_month", "load_date"),
    )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        user_ids_df = ledger.post(batch_df, write_id).select("user_id")
        rederive(
            warehouse.keyed_table(TABLE), ledger.table, user_ids_df, _versions, write_id
        )

    return StreamJob(warehouse, "user_history", entries_df, process_batch)


def _versions(days: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions from daily profiles. Windows hold one row per day, regardless of update volume."""
    user_window = Window.partitionBy("user_id").orderBy("load_date")
    return (
        days.withColumn("state", max_by("latest", "precedence").over(user_window))
        .withColumn("state_before", lag("state").over(user_window))
        .where("NOT state <=> state_before")
        .withColumn("end_date", lead("load_date").over(user_window))
        .selectExpr(
            "user_id",
            "state.*",
            "load_date AS start_date",
            "end_date",
            "end_date IS NULL AS is_current",
        )
    )
