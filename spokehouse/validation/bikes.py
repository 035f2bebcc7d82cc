"""Validation of bike status reports, and bike health checks."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when

from spokehouse.feeds import ARRIVAL_ORDER
from spokehouse.functions import parsing
from spokehouse.functions.rules import Rules, any_rule_matches, flags, standardize
from spokehouse.functions.times import date_literal, instant
from spokehouse.operators.dedup import latest_per_key
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.tables import TableSpec
from spokehouse.validation.verdicts import with_dq_status

TABLE = TableSpec(
    "validated/bikes",
    """bike_id string, bike_type string, status string, purchase_date date, last_service_date date,
    odometer_km double, battery_level double, firmware_version string, dq_status string, dq_reason string,
    low_battery_flag int, high_usage_flag int, service_overdue_flag int, firmware_issue_flag int,
    validated_at timestamp""",
    keys=("bike_id",),
)

# Source values for each canonical bike type and status. Unmapped values, including in_use, become UNKNOWN.
TYPE_ALIASES = {"CLASSIC": ("classic", "regular"), "EBIKE": ("ebike", "electric")}
STATUS_ALIASES = {
    "ACTIVE": ("available", "active", "in_service"),
    "INACTIVE": ("inactive", "out_of_service", "repair"),
}

# Conditions that make a bike invalid, in priority order.
DQ_RULES = {
    "MISSING_ID": "bike_id IS NULL",
    "INVALID_TYPE": "bike_type = 'UNKNOWN'",
    "INVALID_ODOMETER": "odometer_km IS NULL",
    "INVALID_BATTERY": "bike_type = 'EBIKE' AND battery_level IS NULL",
    "INVALID_SERVICE_DATE": "last_service_date < purchase_date",
}

# Keep the report with the latest service date, so that a late-arriving stale report cannot overwrite it.
DEDUP_ORDER = ("last_service_date", *ARRIVAL_ORDER)


def label_bikes(raw: DataFrame) -> DataFrame:
    """Clean and validate every report, preserving lineage columns. Supports streaming DataFrames."""
    odometer = parsing.number("odometer_km")
    battery = parsing.number("battery_level")
    cleaned_df = raw.withColumns(
        {
            "bike_type": standardize("trim(bike_type)", TYPE_ALIASES, "UNKNOWN"),
            "status": standardize("status", STATUS_ALIASES, "UNKNOWN"),
            "purchase_date": parsing.date("purchase_date"),
            "last_service_date": parsing.date("last_service_date"),
            "odometer_km": when(odometer >= 0, odometer),
            "battery_level": when(battery.between(0, 100), battery),
        }
    )
    return with_dq_status(cleaned_df, DQ_RULES)


def validated_bikes(
    raw: DataFrame, as_of: datetime, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one cleaned row per bike, with data quality status and maintenance flags."""
    maintenance_rules = {
        "low_battery_flag": f"bike_type = 'EBIKE' AND battery_level < {limits.low_battery_pct}",
        "high_usage_flag": f"odometer_km > {limits.high_usage_km}",
        "service_overdue_flag": health_fault_rules(date_literal(as_of), limits)[
            "SERVICE"
        ],
        "firmware_issue_flag": "coalesce(trim(firmware_version), '') = ''",
    }
    deduplicated_df = latest_per_key(label_bikes(raw), TABLE.keys, DEDUP_ORDER)
    return deduplicated_df.withColumns(
        {**flags(maintenance_rules), "validated_at": instant(as_of)}
    ).to(TABLE.schema)


def health_fault_rules(date_sql: str, limits: Thresholds = DEFAULT_THRESHOLDS) -> Rules:
    """Return the rules that mark a bike unhealthy as of ``date_sql``, a SQL date expression.

    A null battery level or service date does not count as a fault.
    """
    return {
        "STATUS": "status != 'ACTIVE'",
        "BATTERY": f"battery_level < {limits.healthy_battery_pct}",
        "SERVICE": f"last_service_date < {date_sql} - {limits.service_interval_days}",
        "ODOMETER": f"odometer_km > {limits.healthy_odometer_km}",
    }


def is_healthy(as_of: datetime, limits: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    return ~any_rule_matches(health_fault_rules(date_literal(as_of), limits))
