"""Named queries on the stations, routes and bikes in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.operations import fleet, flows, stock
from spokehouse.operations.crews import assign_stations
from spokehouse.operations.rebalancing import plan_nightly_moves
from spokehouse.operations.service_areas import assign_service_areas
from spokehouse.operations.utilization import daily_utilization
from spokehouse.settings import YEAR_END, YEAR_START
from spokehouse.validation.layer import ValidatedDataset


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of the year in which each valid station had both a bike and a free dock."""
    dataset = ValidatedDataset(spark, data_dir)
    return stock.availability(dataset.trips(), dataset.stations(), YEAR_START, YEAR_END)


def station_stock_bounded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability with stock clamped to [0, capacity], counting departures when empty and arrivals when full."""
    dataset = ValidatedDataset(spark, data_dir)
    return stock.bounded_availability(
        dataset.trips(), dataset.stations(), YEAR_START, YEAR_END
    )


def zone_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability of each city zone and of the whole network."""
    stations = ValidatedDataset(spark, data_dir).stations()
    return stock.availability_by_zone(
        station_stock_bounded(spark, data_dir), stations, YEAR_START, YEAR_END
    )


def station_rebalancing_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's daily net flow, and the bikes and free docks needed at the start of the day."""
    return flows.daily_stock_requirements(ValidatedDataset(spark, data_dir).trips())


def rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum-distance rebalancing plan for each night and city zone."""
    dataset = ValidatedDataset(spark, data_dir)
    return plan_nightly_moves(dataset.trips(), dataset.stations())


def station_service_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into compact service areas with few cross-area trips and balanced crew loads."""
    dataset = ValidatedDataset(spark, data_dir)
    return assign_service_areas(dataset.trips(), dataset.stations())


def crew_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute station rebalancing work evenly among each city's crews, minimizing distance from depots."""
    dataset = ValidatedDataset(spark, data_dir)
    return assign_stations(
        dataset.trips(), dataset.stations(), dataset.rebalancing_crews()
    )


def bike_service_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes that fail the health check, with their faults, usage since service and last station."""
    dataset = ValidatedDataset(spark, data_dir)
    return fleet.service_worklist(dataset.bikes(), dataset.trips(), YEAR_END)


def fleet_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bikes used, total usage time and peak concurrent usage per day and city zone."""
    dataset = ValidatedDataset(spark, data_dir)
    return daily_utilization(dataset.trips(), dataset.stations())


def bike_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bike relocations between trips, which indicate rebalancing or missing rental records."""
    return fleet.find_relocations(ValidatedDataset(spark, data_dir).trips())
