"""Report rows that validation flags or drops, and rows that merges leave out of sync."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode, expr, lit

from spokehouse.feeds import FILE_NAME, STATIONS
from spokehouse.functions.numbers import round_money, price_aggregates
from spokehouse.functions.rules import all_matching_rules, any_rule_matches
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.operators.merge import table_changes
from spokehouse.sources.tables import TableSpec
from spokehouse.validation.rentals import (
    DQ_RULES,
    HAS_VALID_PARENTS,
    Parents,
    with_parent_flags,
    latest_rentals,
    explode_parent_links,
)
from spokehouse.validation.verdicts import IS_VALID

TABLE = TableSpec(
    "audit/dq_exceptions", "entity string, record_key string, reason string"
)

# Referential integrity checks for rentals. The end station must exist but does not have to be valid.
FOREIGN_KEY_RULES = {
    "NO_VALID_USER": "NOT user_ok",
    "NO_VALID_BIKE": "NOT bike_ok",
    "NO_VALID_START_STATION": "NOT station_ok",
    "UNKNOWN_END_STATION": "end_station_known IS NULL",
}


def list_exceptions(deduped_rentals: DataFrame, parents: Parents) -> DataFrame:
    """Return one row per invalid station, bike or rider, and one per rule violation in ``deduped_rentals``."""
    invalid_parents = (
        table.where(f"NOT {IS_VALID}")
        .select(lit(feed.name), feed.key, "dq_reason")
        .toDF(*TABLE.columns)
        for feed, table in parents.items()
    )
    end_stations = parents[STATIONS].selectExpr(
        "station_id AS end_station_id", "true AS end_station_known"
    )
    checked = lookup_join(
        with_parent_flags(deduped_rentals, parents), end_stations, "end_station_id"
    )
    violations = checked.select(
        lit("rentals"),
        "rental_id",
        explode(all_matching_rules({**FOREIGN_KEY_RULES, **DQ_RULES})),
    )
    return union_all([*invalid_parents, violations.toDF(*TABLE.columns)])


def reconcile_files(raw_rentals: DataFrame, parents: Parents) -> DataFrame:
    """Count the superseded, orphaned, invalid and valid rows in each source file."""
    has_valid_parents = expr(HAS_VALID_PARENTS)
    fails_dq = any_rule_matches(DQ_RULES)
    outcomes = {
        "orphan_rows": ~has_valid_parents,
        "invalid_rows": has_valid_parents & fails_dq,
        "valid_rows": has_valid_parents & ~fails_dq,
    }
    deduped = with_parent_flags(latest_rentals(raw_rentals), parents)
    outcome_counts = deduped.groupBy(FILE_NAME).agg(
        *(count_if(cond).alias(name) for name, cond in outcomes.items())
    )
    raw_counts = raw_rentals.groupBy(FILE_NAME).agg(count("*").alias("raw_rows"))
    counts = raw_counts.join(outcome_counts, FILE_NAME, "left").fillna(
        0, list(outcomes)
    )
    return counts.selectExpr(
        FILE_NAME,
        "raw_rows",
        f"raw_rows - ({' + '.join(outcomes)}) AS superseded_rows",
        *outcomes,
    )


def find_blocking_parents(raw_rentals: DataFrame, parents: Parents) -> DataFrame:
    """Return each missing or invalid parent key with the rental count and revenue it blocks, to prioritize fixes.

    ``reason`` is the parent's ``dq_reason``, NOT_DELIVERED if no record has that key, or NOT_NAMED if the key is null.
    """
    parent_reasons = union_all(
        table.selectExpr(
            f"'{feed.name}' AS entity", f"{feed.key} AS id", "dq_reason AS reason"
        )
        for feed, table in parents.items()
    )
    foreign_keys = explode_parent_links(latest_rentals(raw_rentals))
    return (
        lookup_join(foreign_keys, parent_reasons, ["id", "entity"])
        .withColumn(
            "reason",
            expr("coalesce(reason, if(id IS NULL, 'NOT_NAMED', 'NOT_DELIVERED'))"),
        )
        .where("reason != 'OK'")
        .groupBy("entity", col("id").alias("record_key"), "reason")
        .agg(count("*").alias("blocked_rentals"), *price_aggregates())
        .select(
            "entity",
            "record_key",
            "reason",
            "blocked_rentals",
            round_money("price_sum").alias("blocked_revenue"),
        )
    )


def find_drift(fact: DataFrame, rentals: DataFrame) -> DataFrame:
    """Diff the fact table against the validated rentals. Merges update only some columns and never delete rows.

    ``drift`` is STALE for a row with ``stale_columns``, WITHDRAWN for one that is no longer in the validated rentals,
    and UNMERGED for a rental missing from the fact table.
    """
    common_columns = [column for column in fact.columns if column in rentals.columns]
    return table_changes(
        fact.select(common_columns), rentals.select(common_columns), ["rental_id"]
    ).selectExpr(
        "rental_id",
        "CASE change_type WHEN 'UPDATE' THEN 'STALE' WHEN 'DELETE' THEN 'WITHDRAWN' ELSE 'UNMERGED' END AS drift",
        "array_join(changed_columns, ',') AS stale_columns",
    )
