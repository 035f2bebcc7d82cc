"""The current state of every bike, from the stream of status reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, max_by, struct, when

from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import TableSpec, Warehouse
from spokehouse.sources.versions import WriteId
from spokehouse.streaming.job import StreamJob
from spokehouse.validation import bikes
from spokehouse.validation.verdicts import IS_VALID

TABLE = TableSpec(
    "live/bike_states",
    """bike_id string, bike_type string, status string, last_service_date date, odometer_km double,
    battery_level double, dq_status string, report_count bigint""",
    keys=("bike_id",),
)

_REPORTED_COLUMNS = (
    "bike_type",
    "status",
    "last_service_date",
    "odometer_km",
    "battery_level",
    "dq_status",
)


def fleet_job(warehouse: Warehouse, raw_bikes: DataFrame) -> StreamJob:
    """Build the job that upserts the bikes reported in each batch. One row per bike fits in Spark's state store."""
    latest_report = max_by(struct(*_REPORTED_COLUMNS), struct(*bikes.DEDUP_ORDER))
    bike_states_df = (
        bikes.label_bikes(raw_bikes.dropna(subset="bike_id"))
        .groupBy("bike_id")
        .agg(latest_report.alias("report"), count("*").alias("report_count"))
        .select("bike_id", "report.*", "report_count")
    )

    def process_batch(batch_df: DataFrame, write_id: WriteId) -> None:
        # The state store commits when the batch is read, which must happen exactly once, even on a retry.
        warehouse.keyed_table(TABLE).upsert(materialize(batch_df), write_id)

    return StreamJob(
        warehouse, "bike_states", bike_states_df, process_batch, output_mode="update"
    )


def read_fleet_state(
    warehouse: Warehouse, as_of: datetime, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return bike states with ``is_healthy``, computed on read since service can become overdue between reports."""
    is_healthy = when(
        expr(IS_VALID), bikes.is_healthy(as_of, limits).cast("int")
    ).alias("is_healthy")
    return (
        warehouse.keyed_table(TABLE)
        .read()
        .select("bike_id", *_REPORTED_COLUMNS, is_healthy, "report_count")
    )
