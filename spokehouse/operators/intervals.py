"""An interval self-join whose cost is proportional to its input size plus its output size."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from spokehouse.operators.joins import lookup_join
from spokehouse.operators.ordered import with_range_slices, running_totals
from spokehouse.sources.scratch import materialize


def overlapping_pairs(
    intervals: DataFrame,
    key: str,
    id_col: str,
    start_col: str,
    end_col: str,
    partners_per_block: int = 10_000,
) -> DataFrame:
    """Return all overlapping pairs of half-open intervals with the same ``key``, as structs ``earlier`` and ``later``.

    Each key's intervals are numbered in start order. Those that start while interval 7 is open are then
    8, 9, ... up to the number of starts before its end. A running count of starts therefore identifies each
    interval's matches exactly, and non-overlapping pairs are never compared.
    """
    endpoints = intervals.where(
        f"{key} IS NOT NULL AND {start_col} < {end_col}"
    ).selectExpr(
        key, id_col, f"stack(2, {start_col}, 1, {end_col}, 0) AS (moment, opens)"
    )
    order = ["moment", "opens", id_col]
    start_counts = running_totals(
        with_range_slices(endpoints, [key], order), [key], order, {"opened": "opens"}
    )
    numbered = materialize(
        start_counts.groupBy(key, id_col).agg(
            struct(
                id_col, F.min("moment").alias(start_col), F.max("moment").alias(end_col)
            ).alias("span"),
            F.min("opened").alias("number"),
            F.max("opened").alias("last_partner"),
        )
    )
    # An interval that was never closed can overlap all the others, so repartition its matches in blocks to avoid skew.
    matches = (
        numbered.where("last_partner > number")
        .withColumn(
            "block",
            expr(f"explode(sequence(number + 1, last_partner, {partners_per_block}))"),
        )
        .repartition(id_col, "block")
        .selectExpr(
            key,
            "span AS earlier",
            f"explode(sequence(block, least(block + {partners_per_block - 1}, last_partner))) AS number",
        )
    )
    return lookup_join(
        matches, numbered.selectExpr(key, "number", "span AS later"), [key, "number"]
    ).drop("number")
