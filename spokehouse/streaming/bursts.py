"""Alerts for riders who take several short trips in quick succession."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, floor, lag, when

from spokehouse.functions.times import ntz_to_epoch_seconds, seconds_between
from spokehouse.operators.joins import lookup_join
from spokehouse.risk.rules import short_trips
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import cached
from spokehouse.sources.tables import TableSpec, Warehouse, partition_by_month
from spokehouse.sources.versions import WriteId
from spokehouse.streaming.job import StreamJob
from spokehouse.streaming.state import fold_into, rederive
from spokehouse.validation.rentals import parse_rentals

TABLE = TableSpec(
    "live/short_trip_bursts",
    "user_id string, first_start timestamp_ntz, last_start timestamp_ntz, trip_count bigint",
    keys=("user_id", "first_start"),
    partitioning=partition_by_month("start_month", "first_start"),
)
_EVENTS_TABLE = TableSpec(
    "state/short_trips",
    "user_id string, rental_id string, start_time timestamp_ntz",
    keys=("user_id", "rental_id", "start_time"),
    partitioning=partition_by_month("start_month", "start_time"),
)

# The feed columns that the job reads.
INPUT_COLUMNS = ("rental_id", "user_id", "start_time", "duration_sec")


def bursts_job(
    warehouse: Warehouse,
    raw_rentals: DataFrame,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> StreamJob:
    """Build the job that stores every reported short trip and recomputes alerts for the riders in each batch.

    A late-arriving trip can therefore merge two bursts. Corrections never retract a previously reported short trip.
    """
    events_table = warehouse.keyed_table(_EVENTS_TABLE)
    alerts_table = warehouse.keyed_table(TABLE)

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        with cached(batch_df):
            fold_into(
                events_table,
                batch_df,
                lambda df: df.select(*_EVENTS_TABLE.keys).distinct(),
                write_id,
            )
            compute_alerts = partial(find_bursts, gap_sec=limits.repeat_window_sec)
            rederive(
                alerts_table,
                events_table,
                batch_df.select("user_id"),
                compute_alerts,
                write_id,
            )

    short_trips_df = short_trips(
        parse_rentals(raw_rentals.dropna(subset="rental_id")), limits
    ).select(*_EVENTS_TABLE.keys)
    return StreamJob(warehouse, "short_trip_bursts", short_trips_df, process_batch)


def find_bursts(events: DataFrame, gap_sec: int) -> DataFrame:
    """Return each rider's sessions of two or more rentals, with consecutive starts at most ``gap_sec`` apart.

    A session window would sort all of a rider's events in one task. Instead, events are grouped into ``gap_sec`` time
    buckets. No session break fits inside a bucket, so only each bucket's first and last start times are needed.
    """
    events = events.withColumn(
        "period", floor(ntz_to_epoch_seconds("start_time") / gap_sec)
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    is_same_session = seconds_between("start_before", "earliest") <= gap_sec
    periods_df = (
        events.groupBy("user_id", "period")
        .agg(F.min("start_time").alias("earliest"), F.max("start_time").alias("latest"))
        .withColumn("start_before", lag("latest").over(user_window))
        .withColumn(
            "first_start",
            F.max(when(is_same_session, None).otherwise(col("earliest"))).over(
                user_window
            ),
        )
    )
    return (
        lookup_join(events, periods_df, ["user_id", "period"])
        .groupBy("user_id", "first_start")
        .agg(
            F.max("start_time").alias("last_start"),
            count_distinct("rental_id").alias("trip_count"),
        )
        .where("trip_count >= 2")
    )
