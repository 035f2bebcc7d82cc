"""Audit log for the tasks in each rentals refresh: change capture, merge and anomaly flagging."""

import time
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit

from spokehouse.curated import fact
from spokehouse.curated.changes import WRITER, ChangeFeed
from spokehouse.feeds import RENTALS
from spokehouse.functions.times import clock
from spokehouse.operators.joins import KeySet, null_safe_join_condition, union_all
from spokehouse.settings import Run
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.tables import TableSpec, Warehouse
from spokehouse.sources.versions import WriteId
from spokehouse.validation import rentals
from spokehouse.validation.verdicts import IS_VALID

TABLE = TableSpec(
    "audit/refresh_tasks",
    """batch_id int, task string, load_time timestamp_ntz, rows_inserted bigint, rows_updated bigint,
    rows_deleted bigint, row_count bigint, dq_failures bigint, status string, runtime_ms bigint""",
)

_COUNT_COLUMNS = (
    "rows_inserted",
    "rows_updated",
    "rows_deleted",
    "row_count",
    "dq_failures",
)

# Count expressions per task, in _COUNT_COLUMNS order. Merges never delete rows and flags are never cleared,
# so inserted and newly flagged rows can be counted as before/after differences.
_TASK_COUNT_EXPRS = {
    "capture": (
        "inserts",
        "updates",
        "deletes",
        "validated_rows",
        "validated_failures",
    ),
    "merge": (
        "fact_rows - rows_before",
        "corrected",
        "0L",
        "fact_rows",
        "fact_failures",
    ),
    "flag": ("0L", "flags - flags_before", "0L", "fact_rows", "fact_failures"),
}


class TaskLog:
    """Times the tasks of one refresh and logs them idempotently.

    Counts are computed from the stored tables, so they remain accurate across restarts and stage retries. The merge
    and flag tasks share a single write and report the same runtime.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._runtimes_ms = dict.fromkeys(_TASK_COUNT_EXPRS, 0)

    @contextmanager
    def timing(self, *tasks: str) -> Iterator[None]:
        start_time = time.monotonic()
        yield
        self._runtimes_ms |= dict.fromkeys(
            tasks, int(1000 * (time.monotonic() - start_time))
        )

    def log_run(self, run: Run) -> None:
        """Log a scheduled run, skipping stale runs that wrote nothing."""
        validated_table = self._warehouse.keyed_table(rentals.TABLE)
        if version := validated_table.version_of(run.write_id):
            changes = ChangeFeed(self._warehouse, RENTALS).leading_to(version)
            with scratch_scope(self._warehouse.spark):
                self._append(
                    changes,
                    validated_table.read(version),
                    WriteId(WRITER, version),
                    run.at,
                )

    def log_batch(
        self, accepted_df: DataFrame, write_id: WriteId, load_time: datetime
    ) -> None:
        """Log a micro-batch. The stream has no validated table, so the capture counts come from ``accepted_df``."""
        self._append(
            accepted_df.withColumn("change_type", lit("INSERT")),
            accepted_df,
            write_id,
            load_time,
        )

    def _append(
        self,
        changes: DataFrame,
        validated_df: DataFrame,
        write_id: WriteId,
        load_time: datetime,
    ) -> None:
        audit_table = self._warehouse.append_table(TABLE)
        fact_table = self._warehouse.keyed_table(fact.TABLE)
        logged_ids = audit_table.batch_ids()
        batch_id = f"{write_id.writer}-{write_id.number:010d}"
        version = fact_table.version_of(write_id)
        if batch_id in logged_ids or version is None:
            return
        before_df = fact_table.read(version - 1)
        after_df = fact_table.read(version)
        upserts = changes.where("change_type != 'DELETE'")
        matched_keys = KeySet(upserts.select("rental_id")).narrowed_to(before_df)
        old_df = matched_keys.among(before_df)
        new_df = matched_keys.among(upserts)
        matched_df = old_df.alias("old").join(
            new_df.alias("new"), null_safe_join_condition("old", "new", fact.TABLE.keys)
        )
        change_conditions = {
            f"{change_type.lower()}s": f"change_type = '{change_type}'"
            for change_type in ("INSERT", "UPDATE", "DELETE")
        }
        count_specs = [
            (changes, change_conditions),
            (
                validated_df,
                {"validated_rows": "true", "validated_failures": f"NOT {IS_VALID}"},
            ),
            (before_df, {"rows_before": "true", "flags_before": "is_flagged"}),
            (
                after_df,
                {
                    "fact_rows": "true",
                    "fact_failures": f"NOT {IS_VALID}",
                    "flags": "is_flagged",
                },
            ),
            (
                matched_df,
                {
                    "corrected": " OR ".join(
                        f"NOT old.{name} <=> new.{name}"
                        for name in fact.CORRECTED_COLUMNS
                    )
                },
            ),
        ]
        indicators = union_all(
            df.selectExpr(*(f"{conditions[name]} AS {name}" for name in conditions))
            for df, conditions in count_specs
        )
        totals = indicators.agg(
            *(count_if(name).alias(name) for name in indicators.columns)
        )
        stack_args = (
            f"'{task}', {', '.join(exprs)}, {self._runtimes_ms[task]}L"
            for task, exprs in _TASK_COUNT_EXPRS.items()
        )
        metrics_df = totals.selectExpr(
            f"stack(3, {', '.join(stack_args)}) AS (task, {', '.join(_COUNT_COLUMNS)}, runtime_ms)"
        )
        audit_columns = {
            "batch_id": lit(len(logged_ids) + 1),
            "load_time": clock(load_time),
            "status": lit("SUCCESS"),
        }
        audit_table.append(metrics_df.withColumns(audit_columns), batch_id)
