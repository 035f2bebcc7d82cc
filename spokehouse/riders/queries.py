"""Named queries over the riders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.riders import activity, sketches
from spokehouse.settings import FIRST_DAY, LAST_DAY, YEAR_END
from spokehouse.sources.tables import Warehouse
from spokehouse.validation.layer import ValidatedDataset


def rider_dormancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each valid rider as active, dormant or never having ridden."""
    data = ValidatedDataset(spark, data_dir)
    return activity.classify_riders(data.trips(), data.users(), YEAR_END)


def rider_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly rider retention for each registration-month cohort."""
    data = ValidatedDataset(spark, data_dir)
    return activity.cohort_retention(data.trips(), data.users())


def rider_lifecycle_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returned and lapsed riders per month."""
    return activity.monthly_lifecycle(
        ValidatedDataset(spark, data_dir).trips(), FIRST_DAY, LAST_DAY
    )


def approx_active_riders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct riders over the trailing 30 days for each day and channel, from stored daily summaries."""
    summaries = sketches.daily_summaries(ValidatedDataset(spark, data_dir).trips())
    return sketches.trailing_riders(
        Warehouse.temporary(spark).store(sketches.TABLE, summaries), FIRST_DAY, LAST_DAY
    )
