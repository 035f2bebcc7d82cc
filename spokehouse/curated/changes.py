"""Change data capture (CDC) feeds, computed by diffing two versions of a validated table.

Each batch id is the table version at the end of its diff. The feed therefore needs no separate checkpoint,
and the next capture catches up after an interrupted or skipped one.
"""

from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame

from spokehouse.feeds import LOADED_AT, Feed
from spokehouse.functions.times import clock
from spokehouse.operators.merge import stored_changes, table_changes
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.tables import KeyedTable, TableSpec, Warehouse
from spokehouse.sources.versions import WriteId
from spokehouse.validation.layer import VALIDATED_TABLES

# Excluded from change detection: these change on every rebuild or redelivery, even if the record does not.
VOLATILE_COLUMNS = ("validated_at", LOADED_AT)

# Writer id that a target table uses to track its progress through the change feed.
WRITER = "changes"


class ChangeFeed:
    """Append-only change log for one validated table."""

    def __init__(self, warehouse: Warehouse, feed: Feed):
        self._source = warehouse.keyed_table(VALIDATED_TABLES[feed])
        fields = [
            field
            for field in self._source.spec.schema
            if field.name not in VOLATILE_COLUMNS
        ]
        record_ddl = ", ".join(
            f"{field.name} {field.dataType.simpleString()}" for field in fields
        )
        ddl = f"{record_ddl}, change_type string, changed_columns array<string>, captured_at timestamp_ntz"
        self.table = warehouse.append_table(TableSpec(f"changes/{feed.name}", ddl))

    def versions(self) -> list[int]:
        return [int(batch_id) for batch_id in self.table.batch_ids()]

    def base_folders(self) -> list[str]:
        """Return the partition folders of the baseline table version for the next capture."""
        return list(self._source.partitions(max(self.versions(), default=0)).values())

    def pending_for(self, target: KeyedTable) -> Iterator[tuple[WriteId, DataFrame]]:
        """Yield the inserts and updates of each batch not yet applied to ``target``, oldest first.

        Write each batch with its write id to mark it as applied. Deletes are skipped: curated tables never delete rows.
        """
        last_applied_version = target.progress(WRITER)
        for version in self.versions():
            if version > last_applied_version:
                yield WriteId(WRITER, version), self.leading_to(version).where(
                    "change_type != 'DELETE'"
                )

    def leading_to(self, version: int) -> DataFrame:
        """Read the changes between the previous capture and the given table ``version``."""
        return self.table.read_batches(_format_batch_id(version))

    def record(
        self, before_df: DataFrame, after_df: DataFrame, version: int, at: datetime
    ) -> None:
        """Append the diff between two table snapshots. Idempotent per ``version``."""
        changes = table_changes(
            before_df.drop(*VOLATILE_COLUMNS),
            after_df.drop(*VOLATILE_COLUMNS),
            self._source.spec.keys,
        )
        self._append(changes, version, at)

    def capture(self, at: datetime) -> None:
        """Append the source table's changes since the last capture.

        Only the keys and row hashes of the two versions are shuffled. Full rows are fetched for the changed keys.
        """
        captured_version = max(self.versions(), default=0)
        latest_version = self._source.latest_version()
        if latest_version > captured_version:
            snapshots = self._source.read(captured_version), self._source.read(
                latest_version
            )
            before_df, after_df = (
                snapshot.drop(*VOLATILE_COLUMNS) for snapshot in snapshots
            )
            diff_fn = stored_changes if captured_version else table_changes
            with scratch_scope(self.table.spark):
                self._append(
                    diff_fn(before_df, after_df, self._source.spec.keys),
                    latest_version,
                    at,
                )

    def _append(self, changes: DataFrame, version: int, at: datetime) -> None:
        self.table.append(
            changes.withColumn("captured_at", clock(at)), _format_batch_id(version)
        )


def _format_batch_id(version: int) -> str:
    return f"{version:010d}"
