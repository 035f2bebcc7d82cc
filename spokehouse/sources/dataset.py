"""Readers for the Parquet input tables used by the named queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.feeds import FEEDS, Feed, Layer

LANDING_LINES_SCHEMA = (
    "file_path string, line_no bigint, line_text string, landed_at timestamp"
)
ROLE_GRANTS_SCHEMA = "role_name string, grant_kind string, grant_value string"
CREWS_SCHEMA = (
    "crew_id bigint, city string, depot_latitude double, depot_longitude double"
)


@dataclass(frozen=True)
class Dataset:
    """A folder with one ``<table>.parquet`` per table, such as a warehouse's ``raw`` folder."""

    spark: SparkSession
    folder: str

    def raw(self, feed: Feed) -> DataFrame:
        return self._read(f"raw_{feed.name}", feed.raw_table.ddl)

    def raw_layer(self) -> Layer:
        return Layer(*map(self.raw, FEEDS))

    def landing_lines(self) -> DataFrame:
        """Read the landing folder archive, which has one row per line of each landed file."""
        return self._read("landing_lines", LANDING_LINES_SCHEMA)

    def role_grants(self) -> DataFrame:
        """Read the regions and city zones that each role may access."""
        return self._read("role_grants", ROLE_GRANTS_SCHEMA)

    def rebalancing_crews(self) -> DataFrame:
        """Read the crews that move bikes between stations, with each crew's city and depot."""
        return self._read("rebalancing_crews", CREWS_SCHEMA)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table}.parquet", recursiveFileLookup=True
        )
