"""Audit log for fact table loads."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from spokehouse.functions.times import clock
from spokehouse.sources.tables import AppendTable, KeyedTable, TableSpec

TABLE = TableSpec(
    "audit/loads",
    "table_name string, load_time timestamp_ntz, row_count bigint, status string",
)

# The table name that audit log consumers expect for the rentals fact table.
FACT_NAME = "RENTALS_FINAL"


def build_audit_entry(df: DataFrame, table_name: str, load_time: datetime) -> DataFrame:
    """Build the audit log entry for a completed load."""
    audit_columns = {
        "table_name": lit(table_name),
        "load_time": clock(load_time),
        "status": lit("SUCCESS"),
    }
    return (
        df.agg(count("*").alias("row_count"))
        .withColumns(audit_columns)
        .to(TABLE.schema)
    )


def log_fact_load(
    audit_table: AppendTable, fact_table: KeyedTable, load_time: datetime
) -> None:
    """Append the fact table's row count to the audit log. Idempotent per fact table version."""
    audit_table.append(
        build_audit_entry(fact_table.read(), FACT_NAME, load_time),
        f"fact-{fact_table.latest_version():010d}",
    )
