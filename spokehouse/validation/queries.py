"""Named queries that build the validated tables from a data folder."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.settings import YEAR_END
from spokehouse.sources.tables import Warehouse
from spokehouse.validation import bikes, stations, users
from spokehouse.validation.layer import ValidatedDataset, rebuild_validated_layer


def validate_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per station, with data quality status."""
    return Warehouse.temporary(spark).store(
        stations.TABLE, ValidatedDataset(spark, data_dir).stations()
    )


def validate_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per bike, with data quality status and maintenance flags."""
    return Warehouse.temporary(spark).store(
        bikes.TABLE, ValidatedDataset(spark, data_dir).bikes()
    )


def validate_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per rider, with age, data quality status and segment flags."""
    return Warehouse.temporary(spark).store(
        users.TABLE, ValidatedDataset(spark, data_dir).users()
    )


def validate_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each rental with valid parents, plus speed, anomaly flags and data quality status."""
    raw = ValidatedDataset(spark, data_dir).raw_layer()
    return rebuild_validated_layer(Warehouse.temporary(spark), raw, YEAR_END).rentals
