"""Roll back bad loads in every layer. Regular merges cannot do this because they never delete rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spokehouse.curated import fact
from spokehouse.feeds import FEEDS, LOADED_AT, Feed, read_raw_tables
from spokehouse.functions.times import clock, instant
from spokehouse.ingest.loaders import get_loaded_files
from spokehouse.operators.merge import stored_changes
from spokehouse.session import run_concurrently
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.tables import TableSpec, Warehouse
from spokehouse.validation import rentals
from spokehouse.validation.layer import rebuild_validated_layer

REPAIR_TABLE = TableSpec(
    "audit/fact_repairs", fact.TABLE.ddl.replace(",", ", repair string,", 1)
)


def retract(
    warehouse: Warehouse,
    since: datetime,
    until: datetime,
    as_of: datetime,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Remove loads from ``since`` (inclusive) to ``until`` (exclusive) and return the logged fact table repairs.

    The resulting fact table matches a fresh load of the remaining rows with the anomaly rules applied, so superseded
    versions may become current again and flags may be cleared. REMOVED repairs hold the old row; ADMITTED and RESTORED
    repairs hold the new one. Other rows keep their ``ingestion_ts``. The bad files stay marked as loaded, so they are
    not re-ingested. The job is safe to interrupt and rerun; a second retraction finds nothing to repair.
    """

    def retract_raw_rows(feed: Feed) -> None:
        get_loaded_files(warehouse, feed)
        loaded_at = col(LOADED_AT)
        warehouse.append_table(feed.raw_table).retract(
            (loaded_at >= instant(since)) & (loaded_at < instant(until))
        )

    run_concurrently(warehouse.spark, retract_raw_rows, FEEDS)
    validated = rebuild_validated_layer(
        warehouse, read_raw_tables(warehouse), as_of, limits
    )
    fact_table = warehouse.keyed_table(fact.TABLE)
    repair_log = warehouse.append_table(REPAIR_TABLE)
    expected_fact = fact.flag_anomalies(
        fact.to_fact_rows(validated.rentals, clock(as_of)), limits
    )
    repair_type = expr(
        "decode(change_type, 'DELETE', 'REMOVED', 'INSERT', 'ADMITTED', 'RESTORED')"
    )

    versions = (
        fact_table.latest_version(),
        warehouse.keyed_table(rentals.TABLE).latest_version(),
    )
    batch_id = "fact-{:010d}-validated-{:010d}".format(*versions)
    with scratch_scope(warehouse.spark):
        changes = stored_changes(
            fact_table.read(), expected_fact, fact.TABLE.keys, ignore=["ingestion_ts"]
        )
        repair_log.append(changes.withColumn("repair", repair_type), batch_id)
    repairs = repair_log.read_batches(batch_id)
    fact_table.update(
        repairs.select(*fact.TABLE.keys), lambda _: repairs.where("repair != 'REMOVED'")
    )
    return repairs
