"""Skew-resistant running totals and lag lookups that split a large key across many tasks.

A plain window sorts all rows for a key in one task. Here the ordered rows are split into slices. Each
slice is aggregated to one row per key, a window over these aggregates computes the state carried over
from preceding slices, and that state is prepended to the slice as a seed row. No window partition then
holds more than one slice of rows, or one aggregate row per slice.

``SLICE_COLUMN`` must be non-decreasing in sort order. A calendar week works when there is at most
one row per second, and ``with_range_slices`` works for any data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc_nulls_last,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from spokehouse.operators.joins import union_all
from spokehouse.sources.scratch import materialize

SLICE_COLUMN = "_slice"


def with_range_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``SLICE_COLUMN`` by range-partitioning the rows into slices of similar size, regardless of key skew.

    Range boundaries are sampled, so the result is materialized to give every reader the same slices.
    """
    return materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            SLICE_COLUMN, spark_partition_id()
        )
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
) -> DataFrame:
    """For each ``name: column`` in ``totals``, add the column's cumulative sum per key, including the current row."""
    preceding_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seeds = (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(column).alias(column) for column in totals.values()))
        .withColumns(
            {column: F.sum(column).over(preceding_slices) for column in totals.values()}
        )
        .dropna(how="all", subset=list(totals.values()))
    )
    cumulative_window = _slice_window(keys, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = {
        name: F.sum(column).over(cumulative_window) for name, column in totals.items()
    }
    return _drop_seed_rows(_add_seed_rows(df, seeds).withColumns(sums))


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add a ``previous`` struct with the ``order_by`` and ``columns`` values of the preceding row for the same key."""
    lag_struct = struct(*order_by, *columns)
    seeds = (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.max(lag_struct).alias("last"))
        .select(
            *keys,
            lead(SLICE_COLUMN)
            .over(Window.partitionBy(*keys).orderBy(SLICE_COLUMN))
            .alias(SLICE_COLUMN),
            "last.*"
        )
        .dropna(subset=SLICE_COLUMN)
    )
    return _drop_seed_rows(
        _add_seed_rows(df, seeds).withColumn(
            "previous", lag(lag_struct).over(_slice_window(keys, order_by))
        )
    )


def _slice_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(
        desc_nulls_last("_is_seed"), *order_by
    )


def _add_seed_rows(df: DataFrame, seeds: DataFrame) -> DataFrame:
    return union_all([df, seeds.withColumn("_is_seed", lit(True))])


def _drop_seed_rows(df: DataFrame) -> DataFrame:
    return df.where("_is_seed IS NULL").drop("_is_seed")
