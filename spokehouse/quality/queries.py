"""Named data quality queries over the raw tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.curated.queries import merge_rentals_fact
from spokehouse.feeds import RENTALS
from spokehouse.quality import batches, exceptions, lineage, positions, raw_feeds
from spokehouse.settings import FIRST_DAY, LAST_DAY, QUARTERLY_RUNS, YEAR_END
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.tables import Warehouse
from spokehouse.validation.layer import ValidatedDataset
from spokehouse.validation.rentals import latest_rentals


def dq_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all data quality and foreign key violations, including rentals that validation silently drops."""
    data = ValidatedDataset(spark, data_dir)
    audit_table = Warehouse.temporary(spark).append_table(exceptions.TABLE)
    audit_table.append(
        exceptions.list_exceptions(latest_rentals(data.raw(RENTALS)), data.parents())
    )
    return audit_table.read()


def rental_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rental rows by source file and validation outcome."""
    data = ValidatedDataset(spark, data_dir)
    return exceptions.reconcile_files(data.raw(RENTALS), data.parents())


def rental_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source file, row and load time of each validated rental and its rider, bike and start station."""
    return lineage.trace_rental_lineage(Dataset(spark, data_dir).raw_layer(), YEAR_END)


def blocking_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The missing or invalid riders, bikes and stations that keep rentals out, with the revenue at stake."""
    data = ValidatedDataset(spark, data_dir)
    return exceptions.find_blocking_parents(data.raw(RENTALS), data.parents())


def fact_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows and columns that differ between the half-yearly fact table and the validated rentals."""
    return exceptions.find_drift(
        merge_rentals_fact(spark, data_dir),
        ValidatedDataset(spark, data_dir).layer().rentals,
    )


def batch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts, failures and run time per table for each quarterly validation run."""
    raw = Dataset(spark, data_dir).raw_layer()
    warehouse = Warehouse.temporary(spark)
    for run in QUARTERLY_RUNS:
        batches.validate_and_log(warehouse, raw, run)
    return warehouse.append_table(batches.TABLE).read()


def raw_feed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, distinct and unparseable values in every column of the four feeds."""
    return raw_feeds.profile_columns(Dataset(spark, data_dir).raw_layer())


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys that arrived more than once, as either exact duplicates or new versions."""
    return raw_feeds.find_duplicate_keys(Dataset(spark, data_dir).raw_layer())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, duplicate and late-arriving rentals per load date."""
    return raw_feeds.arrival_delays(Dataset(spark, data_dir).raw(RENTALS))


def feed_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per feed, with alerts for missing loads and unusually low or high volume."""
    return raw_feeds.daily_volumes(
        Dataset(spark, data_dir).raw_layer(), FIRST_DAY, LAST_DAY
    )


def misplaced_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stations whose listed coordinates are wrong, with the position estimated from trip GPS data."""
    data = ValidatedDataset(spark, data_dir)
    return positions.find_misplaced_stations(data.trips(), data.stations())


def normalize_times_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw rental row's start and end times to UTC, regardless of source format."""
    return raw_feeds.convert_times_to_utc(Dataset(spark, data_dir).raw(RENTALS))
