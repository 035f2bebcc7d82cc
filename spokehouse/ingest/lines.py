"""Assign line numbers to files that are split across multiple tasks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import SLICE_COLUMN
from spokehouse.sources.scratch import materialize


def with_read_position(df: DataFrame) -> DataFrame:
    """Add a ``position`` column that increments by one per row within a slice.

    The result is materialized because another scan of the same files may split them differently.
    """
    return materialize(df.withColumn("position", monotonically_increasing_id()))


def with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a 1-based ``line_number`` within each file, without sorting the lines.

    Only the per-slice counts are sorted. Each line number is the row's position plus its slice's offset.
    """
    indexed = with_read_position(lines)
    slices = indexed.groupBy("file_path", SLICE_COLUMN).agg(
        count("*").alias("lines"), F.max("position").alias("last")
    )
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("file_path").orderBy(SLICE_COLUMN)
    )
    offsets = slices.select(
        "file_path", SLICE_COLUMN, (cumulative_lines - col("last")).alias("offset")
    )
    with_offsets = lookup_join(
        indexed, materialize(offsets), ["file_path", SLICE_COLUMN]
    )
    return with_offsets.selectExpr(
        "file_path", "position + offset AS line_number", "line_text"
    )
