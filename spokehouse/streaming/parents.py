"""Track the data quality status of stations, bikes and riders from their streams."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.feeds import BIKES, PARENT_FEEDS, STATIONS, USERS, Layer
from spokehouse.operators.joins import KeySet, union_all
from spokehouse.settings import Thresholds
from spokehouse.sources.tables import Partitioning, Warehouse
from spokehouse.sources.versions import WriteId
from spokehouse.streaming.state import Ledger, ledger_entries
from spokehouse.validation import bikes, stations, users
from spokehouse.validation.rentals import Parents, explode_parent_links


class ParentStateStore:
    """Store each parent's current data quality status, based on all records that a job has read.

    The job reads parents and rentals as one stream, to avoid a race between a rental and an update to its parent.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        raw: Layer,
        as_of: datetime,
        limits: Thresholds,
    ):
        self._verdicts = _verdicts(raw, as_of, limits)
        self._ledger = Ledger(
            warehouse, name, self._verdicts, Partitioning("feed", "entity")
        )

    def alongside(self, rentals_df: DataFrame) -> DataFrame:
        """Union the parent records and ``rentals_df`` into a single stream."""
        return union_all([self._verdicts, rentals_df])

    def post(self, batch_df: DataFrame, write_id: WriteId) -> DataFrame:
        """Upsert the parent records from a batch of the combined stream, and return the batch's rentals."""
        self._ledger.post(
            batch_df.where("entity IS NOT NULL").select(self._verdicts.columns),
            write_id,
        )
        return batch_df.where("entity IS NULL").drop(*self._verdicts.columns)

    def standing(self) -> Parents:
        """Return the id and current ``dq_status`` of every parent."""
        entries_df = self._ledger.table.scan()
        return {
            feed: entries_df.where(col("feed") == feed.name).selectExpr(
                f"id AS {feed.key}", "latest.dq_status"
            )
            for feed in PARENT_FEEDS
        }

    def children_of_turned(
        self, rentals_df: DataFrame, dq_status: str, write_id: WriteId
    ) -> DataFrame:
        """Return the rentals with a parent that changed to ``dq_status`` in a batch, once per changed parent.

        A parent that has not arrived counts as invalid. If no parent changed, ``rentals_df`` is not scanned.
        """
        upserted_df = self._ledger.posted(write_id).where(
            col("latest.dq_status") == dq_status
        )
        changed_keys_df = upserted_df.where(
            "latest.dq_status != coalesce(replaced.dq_status, 'INVALID')"
        ).select("entity", "id")
        return (
            KeySet(changed_keys_df)
            .among(explode_parent_links(rentals_df))
            .select(rentals_df.columns)
        )


def _verdicts(raw: Layer, as_of: datetime, limits: Thresholds) -> DataFrame:
    # Only stations rank undated records first. A constant placeholder gives all three sort keys the same schema.
    validated_by_feed = {
        STATIONS: (
            stations.validate_station_records(raw.stations),
            stations.PRECEDENCE,
        ),
        BIKES: (bikes.label_bikes(raw.bikes), ("false", *bikes.DEDUP_ORDER)),
        USERS: (
            users.validate_user_records(raw.users, as_of, limits),
            ("false", *users.PRECEDENCE),
        ),
    }
    entries_df = union_all(
        ledger_entries(
            df,
            [f"'{feed.name}' AS entity", f"{feed.key} AS id"],
            precedence,
            ["dq_status"],
        )
        for feed, (df, precedence) in validated_by_feed.items()
    )
    return entries_df.dropna(subset="id")
