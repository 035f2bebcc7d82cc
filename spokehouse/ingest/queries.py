"""Named queries that restore a data folder's archived landing files and load them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spokehouse.feeds import USERS
from spokehouse.ingest import loaders, monitoring
from spokehouse.settings import YEAR_END
from spokehouse.sources.archive import restore_landing_folder, temporarily_restored
from spokehouse.sources.dataset import Dataset
from spokehouse.sources.scratch import scratch_path
from spokehouse.sources.tables import Warehouse


def ingest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed station CSV files as raw rows with lineage. Malformed records are skipped."""
    return _load(Warehouse.temporary(spark), data_dir, loaders.STATION_CSV)


def ingest_bikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed bike CSV files as raw rows with lineage. Malformed records are skipped."""
    return _load(Warehouse.temporary(spark), data_dir, loaders.BIKE_CSV)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed rider files as raw rows with lineage. Files with any malformed record are rejected."""
    return _load(Warehouse.temporary(spark), data_dir, loaders.USER_CSV)


def ingest_rentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed rental CSV files as raw rows with lineage. Malformed records are skipped."""
    return _load(Warehouse.temporary(spark), data_dir, loaders.RENTAL_CSV)


def ingest_rentals_json_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed rental JSON array files as raw rows with lineage. Malformed files produce no rows."""
    return _load(Warehouse.temporary(spark), data_dir, loaders.RENTAL_JSON_ARRAY)


def ingest_rentals_ndjson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load landed rental NDJSON files as raw rows with lineage. Malformed lines are skipped."""
    return _load(Warehouse.temporary(spark), data_dir, loaders.RENTAL_NDJSON)


def catch_up_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally load new rider files on top of the existing history and return the raw table."""
    warehouse = Warehouse.temporary(spark)
    loaders.import_history(warehouse, USERS, Dataset(spark, data_dir).raw(USERS))
    return _load(warehouse, data_dir, loaders.USER_CSV)


def list_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed file with its size and matching loader."""
    return monitoring.summarize_landed_files(Dataset(spark, data_dir).landing_lines())


def ingest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source file's status (loaded or pending) and load count."""
    dataset = Dataset(spark, data_dir)
    return monitoring.get_load_status(dataset.landing_lines(), dataset.raw_layer())


def ingest_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return rejected CSV records so they can be fixed and resubmitted."""
    quarantine = Warehouse.temporary(spark).append_table(monitoring.QUARANTINE_TABLE)
    quarantine.append(
        monitoring.refused_records(Dataset(spark, data_dir).landing_lines())
    )
    return quarantine.read()


def json_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load status of every landed JSON file, along with the rejected NDJSON lines."""
    archive = Dataset(spark, data_dir).landing_lines()
    array_lines = archive.where(loaders.RENTAL_JSON_ARRAY.takes("file_path"))
    landing = restore_landing_folder(array_lines, scratch_path(spark, "landing"))
    files, rejected_lines = monitoring.validate_json_files(archive, landing)
    quarantine = Warehouse.temporary(spark).append_table(monitoring.QUARANTINE_TABLE)
    quarantine.append(rejected_lines)
    return monitoring.build_json_report(files, quarantine.read())


def _load(warehouse: Warehouse, data_dir: str, loader: loaders.Loader) -> DataFrame:
    archive = Dataset(warehouse.spark, data_dir).landing_lines()
    lines = archive.where(col("file_path").startswith(f"{loader.feed.folder}/"))
    with temporarily_restored(lines) as landing:
        return loaders.load_incremental(warehouse, landing, loader, YEAR_END)
