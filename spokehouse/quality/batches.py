"""Rebuild the validated layer and log row counts and runtime for each table."""

import time
from collections.abc import Callable
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, create_map, expr, lit

from spokehouse.feeds import LOADED_AT, PARENT_FEEDS, RENTALS, Feed, Layer
from spokehouse.functions.times import as_utc, clock, epoch_seconds, instant
from spokehouse.operators.joins import union_all
from spokehouse.session import run_concurrently
from spokehouse.settings import DEFAULT_THRESHOLDS, Run, Thresholds
from spokehouse.sources.tables import TableSpec, Warehouse
from spokehouse.validation.layer import (
    VALIDATED_TABLES,
    rebuild_rentals,
    validated_parent,
)
from spokehouse.validation.verdicts import IS_VALID

TABLE = TableSpec(
    "audit/validation_runs",
    """batch_id int, entity string, load_time timestamp_ntz, raw_rows bigint, new_raw_rows bigint,
    validated_rows bigint, dq_failures bigint, orphan_rows bigint, status string, runtime_ms bigint""",
)

_RUN_NAME = "%Y%m%dT%H%M%S"


def validate_and_log(
    warehouse: Warehouse, raw: Layer, run: Run, limits: Thresholds = DEFAULT_THRESHOLDS
) -> None:
    """Rebuild the four validated tables and append one audit row for each. Runs already logged are skipped.

    Raw rows loaded since the previous logged run count as new. Counts are computed from the written tables, because
    metrics observed during a write are double-counted when a stage is retried.
    """
    audit_log = warehouse.append_table(TABLE)
    logged_times = [
        datetime.strptime(batch_id, _RUN_NAME) for batch_id in audit_log.batch_ids()
    ]
    last_run_at = max(logged_times, default=None)
    if last_run_at and epoch_seconds(last_run_at) >= epoch_seconds(run.at):
        return

    raw_snapshot = raw.loaded_before(run.loaded_before)
    runtimes_ms = {}

    def run_timed(feed: Feed, rebuild: Callable[[], DataFrame]) -> DataFrame:
        start_time = time.monotonic()
        validated_df = rebuild()
        runtimes_ms[feed.name] = int(1000 * (time.monotonic() - start_time))
        return validated_df

    def validate_parent(feed: Feed) -> DataFrame:
        df = validated_parent(feed, raw_snapshot.of(feed), run.as_of, limits)
        return run_timed(
            feed, partial(warehouse.store, VALIDATED_TABLES[feed], df, run.write_id)
        )

    tables = dict(
        zip(
            PARENT_FEEDS,
            run_concurrently(warehouse.spark, validate_parent, PARENT_FEEDS),
        )
    )
    rebuild = partial(
        rebuild_rentals,
        warehouse,
        raw_snapshot.rentals,
        tables,
        run.as_of,
        limits,
        run.write_id,
    )
    tables[RENTALS] = run_timed(RENTALS, rebuild)
    audit_columns = {
        "batch_id": lit(len(logged_times) + 1),
        "load_time": clock(run.at),
        "status": lit("SUCCESS"),
        "runtime_ms": create_map(*map(lit, chain(*runtimes_ms.items())))[col("entity")],
    }
    audit_log.append(
        _compute_validation_counts(raw_snapshot, tables, last_run_at).withColumns(
            audit_columns
        ),
        as_utc(run.at).strftime(_RUN_NAME),
    )


def _compute_validation_counts(
    raw: Layer, validated: dict[Feed, DataFrame], new_since: datetime | None
) -> DataFrame:
    """Count the raw, new, validated, failed and orphan rows for each entity.

    Validation keeps one row per distinct raw key except for orphans, so their count is raw keys minus validated rows.
    """
    raw_records = union_all(
        raw.of(feed).selectExpr(
            f"'{feed.name}' AS entity", f"{feed.key} AS key", LOADED_AT
        )
        for feed in validated
    )
    is_new = lit(True) if new_since is None else col(LOADED_AT) >= instant(new_since)
    key_counts = raw_records.groupBy("entity", "key").agg(
        count("*").alias("raw_rows"),
        count_if(is_new).alias("new_raw_rows"),
        lit(1).alias("raw_keys"),
    )
    count_exprs = (
        "count(*) AS validated_rows",
        f"count_if(NOT {IS_VALID}) AS dq_failures",
    )
    validated_counts = (
        table.selectExpr(f"'{feed.name}' AS entity", *count_exprs)
        for feed, table in validated.items()
    )
    metrics = ("raw_rows", "new_raw_rows", "raw_keys", "validated_rows", "dq_failures")
    totals = (
        union_all([key_counts, *validated_counts])
        .groupBy("entity")
        .agg(*(F.sum(name).alias(name) for name in metrics))
        .fillna(0)
    )
    return totals.withColumn("orphan_rows", expr("raw_keys - validated_rows"))
