"""Data quality status helpers shared by the validated tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from spokehouse.functions.rules import Rules, first_matching_rule

IS_VALID = "dq_status = 'VALID'"


def with_dq_status(df: DataFrame, dq_rules: Rules) -> DataFrame:
    """Add ``dq_reason`` (the first matching rule in ``dq_rules``, or OK) and the corresponding ``dq_status``."""
    with_reason_df = df.withColumn("dq_reason", first_matching_rule(dq_rules, "OK"))
    return with_reason_df.withColumn(
        "dq_status", expr("if(dq_reason = 'OK', 'VALID', 'INVALID')")
    )


def filter_valid(df: DataFrame) -> DataFrame:
    return df.where(IS_VALID)
