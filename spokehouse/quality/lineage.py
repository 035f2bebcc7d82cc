"""Row-level lineage from validated rentals back to their raw source rows."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, inline, lit, max_by, struct

from spokehouse.feeds import (
    ARRIVAL_ORDER,
    BIKES,
    FILE_NAME,
    LOADED_AT,
    RENTALS,
    ROW_NUMBER,
    STATIONS,
    USERS,
    Feed,
    Layer,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.validation import bikes, stations, users
from spokehouse.validation.rentals import PARENT_LINKS
from spokehouse.validation.verdicts import filter_valid


def trace_rental_lineage(
    raw: Layer, as_of: datetime, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return four lineage rows per validated rental: one each for the rental, rider, bike and start station.

    Each identifies the raw row kept by deduplication, and ``superseded_rows`` counts the key's other raw rows.
    The inner joins to valid parents also filter out the rentals that validation drops.
    """
    foreign_keys = [column for column, _ in PARENT_LINKS.values()]
    lineage = _deduplicate_with_lineage(
        RENTALS, raw.rentals, ARRIVAL_ORDER, *foreign_keys
    )
    for feed, records, precedence in (
        (
            STATIONS,
            stations.validate_station_records(raw.stations),
            stations.PRECEDENCE,
        ),
        (BIKES, bikes.label_bikes(raw.bikes), bikes.DEDUP_ORDER),
        (
            USERS,
            users.validate_user_records(raw.users, as_of, thresholds),
            users.PRECEDENCE,
        ),
    ):
        foreign_key, _ = PARENT_LINKS[feed]
        valid = filter_valid(
            _deduplicate_with_lineage(feed, records, precedence, "dq_status")
        )
        lineage = lookup_join(
            lineage,
            valid.select(col(feed.key).alias(foreign_key), feed.name),
            foreign_key,
            "inner",
        )
    return lineage.select(
        "rental_id",
        inline(array(*(feed.name for feed in (RENTALS, USERS, BIKES, STATIONS)))),
    )


def _deduplicate_with_lineage(
    feed: Feed, records: DataFrame, precedence: tuple[str, ...], *columns: str
) -> DataFrame:
    """Return each key with its highest-precedence row's ``columns`` and a lineage struct named after the feed."""
    top_record = max_by(
        struct(*ARRIVAL_ORDER, *columns), expr(f"struct({', '.join(precedence)})")
    )
    deduped = records.groupBy(feed.key).agg(
        top_record.alias("winner"), expr("count(*) - 1 AS superseded_rows")
    )
    id_columns = lit(feed.name).alias("entity"), col(feed.key).alias("record_key")
    lineage = struct(*id_columns, FILE_NAME, ROW_NUMBER, LOADED_AT, "superseded_rows")
    return deduped.select("*", "winner.*").select(
        feed.key, *columns, lineage.alias(feed.name)
    )
