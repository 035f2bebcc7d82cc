"""Combine the findings of all six risk rules, rank riders by risk, and evaluate each rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_distinct,
    count_if,
    explode,
    lit,
)

from spokehouse.functions.numbers import percentage
from spokehouse.functions.times import month_start
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.operators.ordered import with_range_slices, running_totals
from spokehouse.risk import rules
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import TableSpec
from spokehouse.validation.rentals import speed_kmh

TABLE = TableSpec(
    "curated/anomaly_findings",
    "rental_id string, rule_name string, severity string, user_id string, start_time timestamp_ntz",
    keys=("rental_id", "rule_name"),
)

# Severity levels from highest to lowest, and the severity of each rule.
SEVERITY_LEVELS = ["HIGH", "MED", "LOW"]
SEVERITIES = {
    "repeated_short_trips": "HIGH",
    "gps_mismatch": "HIGH",
    "unrealistic_speed": "MED",
    "zero_battery_starts": "MED",
    "device_reuse": "MED",
    "outside_geofence": "LOW",
}
ANY_RULE = "any_rule"


def build_evidence(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Build and materialize the per-trip rule inputs, so trips are deduplicated only once for all six rules."""
    enriched = rules.with_station_offsets(trips, stations, "start", "end").withColumn(
        "speed_kmh", speed_kmh()
    )
    base_columns = [
        "rental_id",
        "user_id",
        "bike_id",
        "device_info",
        "start_time",
        "source_mark",
    ]
    return materialize(
        enriched.select(
            *base_columns,
            "duration_sec",
            "speed_kmh",
            "start_offset_km",
            "end_offset_km",
        )
    )


def list_findings(
    evidence: DataFrame, bikes: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per trip and matching rule, with the rule's severity and the source system's suspect flag.

    Each rule's filter is pushed down to the scan, so joins process only that rule's candidate trips.
    """
    short_rentals = rules.short_trips(evidence, thresholds)
    handset_trips = evidence.where(rules.IS_HANDSET)
    matches_by_rule = {
        "repeated_short_trips": rules.filter_repeated_short_trips(
            short_rentals, thresholds
        ),
        "gps_mismatch": evidence.where(rules.is_gps_mismatch(thresholds)),
        "unrealistic_speed": evidence.where(
            col("speed_kmh") > thresholds.unrealistic_speed_kmh
        ),
        "zero_battery_starts": rules.filter_zero_battery_trips(evidence, bikes),
        "device_reuse": rules.filter_shared_handset_trips(handset_trips, thresholds),
        "outside_geofence": evidence.where(rules.is_outside_geofence(thresholds)),
    }
    labelled = (
        matches_by_rule[rule].withColumns(
            {"rule_name": lit(rule), "severity": lit(severity)}
        )
        for rule, severity in SEVERITIES.items()
    )
    return union_all(trips.select(*TABLE.columns, "source_mark") for trips in labelled)


def rank_riders(findings: DataFrame) -> DataFrame:
    """Rank riders by finding counts, comparing higher severities first. Tied riders share a rank.

    To avoid a global sort of riders, each rank is derived from the running total of riders with higher counts.
    """
    severity_counts = {
        f"{level.lower()}_findings": count_if(col("severity") == level)
        for level in SEVERITY_LEVELS
    }
    flagged_trips = count_distinct("rental_id").alias("flagged_trips")
    riders = materialize(
        findings.dropna(subset="user_id")
        .groupBy("user_id")
        .agg(
            *(count.alias(name) for name, count in severity_counts.items()),
            flagged_trips,
        )
    )
    descending_keys = {f"minus_{name}": -col(name) for name in severity_counts}
    tie_groups = (
        riders.groupBy(*severity_counts)
        .agg(F.count("*").alias("riders"))
        .withColumns(descending_keys)
    )
    order_by = list(descending_keys)
    cumulative = running_totals(
        with_range_slices(tie_groups, [], order_by),
        [],
        order_by,
        {"riders_so_far": "riders"},
    )
    return lookup_join(
        riders,
        cumulative.selectExpr(
            *severity_counts, "riders_so_far - riders + 1 AS risk_rank"
        ),
        list(severity_counts),
    )


def monthly_risk(findings: DataFrame, evidence: DataFrame) -> DataFrame:
    """Count trips per month by their most severe finding, with the percentage of all trips rated HIGH."""
    top_severity = F.min(array_position(lit(SEVERITY_LEVELS), col("severity"))).alias(
        "gravest"
    )
    flagged = findings.groupBy("rental_id", "start_time").agg(top_severity)
    severity_counts = (
        count_if(col("gravest") == rank).alias(f"{level.lower()}_risk_trips")
        for rank, level in enumerate(SEVERITY_LEVELS, start=1)
    )
    counts = (
        union_all([evidence.select("start_time", lit(1).alias("trip_count")), flagged])
        .groupBy(month_start("start_time").alias("month_start"))
        .agg(F.sum("trip_count").alias("trip_count"), *severity_counts)
    )
    return counts.withColumn(
        "high_risk_pct", percentage("high_risk_trips", "trip_count")
    )


def evaluate_rules(findings: DataFrame, evidence: DataFrame) -> DataFrame:
    """Compute precision and recall, per rule and overall, using the source system's suspect flag as ground truth."""
    exploded_rule_name = explode(array("rule_name", lit(ANY_RULE))).alias("rule_name")
    matches = findings.select(exploded_rule_name, "rental_id", "source_mark").distinct()
    all_rules = findings.sparkSession.range(1).select(
        explode(lit([*SEVERITIES, ANY_RULE])).alias("rule_name")
    )
    counts = (
        union_all([matches, all_rules])
        .groupBy("rule_name")
        .agg(
            F.count("rental_id").alias("fired_trips"),
            count_if("source_mark").alias("confirmed_trips"),
            count_if(~col("source_mark")).alias("cleared_trips"),
        )
        .withColumn("marked_trips", evidence.agg(count_if("source_mark")).scalar())
    )
    metrics = {
        "precision_pct": percentage(
            "confirmed_trips", "confirmed_trips + cleared_trips"
        ),
        "recall_pct": percentage("confirmed_trips", "marked_trips"),
    }
    return counts.withColumns(metrics).drop("marked_trips")
