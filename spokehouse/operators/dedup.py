"""Deduplication and top-N selection by key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from spokehouse.operators.bloom import BloomFilter
from spokehouse.sources.scratch import materialize


def top_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per key by the SQL sort expressions in ``order``, ranked from 1 in ``rank_col``.

    Spark plans a filter on ``row_number`` as a group limit on both sides of the shuffle. Each map task
    therefore emits at most ``limit`` rows per key, and a hot key costs no more than any other.
    Unlike ``max_by`` over a struct, this also lets unused columns be pruned at the scan.
    Null keys form one group.
    """
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)})"
    return rows.selectExpr("*", f"{row_number_sql} AS {rank_col}").where(
        f"{rank_col} <= {limit}"
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row for each key that sorts highest by the ``order`` expressions. Nulls sort lowest."""
    return earliest_per_key(rows, keys, [f"{sort_expr} DESC" for sort_expr in order])


def drop_superseded(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate like ``latest_per_key``, shuffling only candidate duplicates. Suits wide rows with mostly unique keys.

    Duplicate keys are found eagerly by shuffling only the key columns, and the result scans ``rows`` twice.
    """
    counts = rows.groupBy(*keys).agg(count("*").alias("_versions"))
    duplicate_filter = BloomFilter(
        materialize(counts.where("_versions > 1").select(*keys))
    )
    return duplicate_filter.cleared(rows).unionByName(
        latest_per_key(duplicate_filter.candidates(rows), keys, order)
    )


def earliest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the row for each key that sorts first by the ``order`` expressions."""
    return top_per_key(rows, keys, order, 1, "_place").drop("_place")
