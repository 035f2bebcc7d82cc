"""Exact medians for groups of any size.

Spark's ``median`` holds a group's distinct values in one task's memory. This module instead counts each value
and locates the median from a running total of the counts, which is distributed over many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import with_range_slices, running_totals


def median(
    df: DataFrame, keys: Sequence[str], column: str, min_rows: int = 1
) -> DataFrame:
    """Compute ``size`` and ``median`` for each group with at least ``min_rows`` values.

    Neither the keys nor the column may be null. For an even count, the median is the mean of the two middle values.
    """
    return _middle(_count_values(df, keys, column, min_rows), [*keys, "size"], "median")


def median_and_deviation(
    df: DataFrame, keys: Sequence[str], column: str, min_rows: int = 1
) -> DataFrame:
    """Compute each group's median as in ``median``, along with its median absolute deviation, ``mad``."""
    value_counts = _count_values(df, keys, column, min_rows)
    deviations = lookup_join(
        value_counts, _middle(value_counts, keys, "median"), keys
    ).withColumn("value", expr("abs(value - median)"))
    return _middle(
        with_range_slices(deviations, keys, ["value"]), [*keys, "median"], "mad"
    )


def _count_values(
    df: DataFrame, keys: Sequence[str], column: str, min_rows: int
) -> DataFrame:
    group_sizes = (
        df.groupBy(*keys).agg(count("*").alias("size")).where(f"size >= {min_rows}")
    )
    value_counts = df.groupBy(*keys, col(column).cast("double").alias("value")).agg(
        count("*").alias("weight")
    )
    return with_range_slices(
        lookup_join(value_counts, group_sizes, keys, "inner"), keys, ["value"]
    )


def _middle(value_counts: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    cumulative_counts = running_totals(
        value_counts, keys, ["value"], {"so_far": "weight"}
    )
    middle_values = cumulative_counts.where(
        "size BETWEEN 2 * (so_far - weight) AND 2 * so_far"
    )
    return middle_values.groupBy(*keys).agg(
        expr(f"(min(value) + max(value)) / 2 AS {output_col}")
    )
