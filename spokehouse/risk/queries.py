"""Named queries that detect risky trips and riders in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.feeds import BIKES
from spokehouse.risk import catalog, rings, rules, telemetry
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.tables import Warehouse
from spokehouse.validation.layer import ValidatedDataset


def repeated_short_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips under two minutes that follow another short trip by the same rider within 24 hours."""
    return rules.find_repeated_short_trips(ValidatedDataset(spark, data_dir).trips())


def gps_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose start or end GPS position is over a kilometre from the recorded station."""
    data = ValidatedDataset(spark, data_dir)
    return rules.find_gps_mismatches(data.trips(), data.stations())


def outside_geofence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start more than 200 metres from their station."""
    data = ValidatedDataset(spark, data_dir)
    return rules.find_starts_outside_geofence(data.trips(), data.stations())


def zero_battery_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips on e-bikes with a reported battery level of zero."""
    data = ValidatedDataset(spark, data_dir)
    return rules.find_zero_battery_starts(data.trips(), data.bikes())


def low_battery_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips on e-bikes whose latest battery reading in the preceding week was low."""
    data = ValidatedDataset(spark, data_dir)
    return telemetry.find_low_battery_starts(data.trips(), data.raw(BIKES))


def device_reuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips booked from a handset shared by three or more accounts."""
    return rules.find_device_reuse(ValidatedDataset(spark, data_dir).trips())


def anomaly_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every finding from the six risk rules, with its severity."""
    warehouse = Warehouse.temporary(spark)
    with scratch_scope(spark):
        findings, _ = _findings_and_evidence(spark, data_dir)
        return warehouse.store(catalog.TABLE, findings)


def rider_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank riders by the number and severity of their findings."""
    findings, _ = _findings_and_evidence(spark, data_dir)
    return catalog.rank_riders(findings)


def anomaly_rule_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each risk rule's precision and recall against the source system's suspect flag."""
    return catalog.evaluate_rules(*_findings_and_evidence(spark, data_dir))


def risk_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly percentage of high-risk trips across all six rules."""
    return catalog.monthly_risk(*_findings_and_evidence(spark, data_dir))


def nearest_start_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station nearest to each trip's start point, to detect incorrectly recorded start stations."""
    data = ValidatedDataset(spark, data_dir)
    return telemetry.match_start_stations(data.trips(), data.stations())


def overlapping_bike_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of trips on the same bike that overlap in time."""
    return telemetry.find_double_bookings(ValidatedDataset(spark, data_dir).trips())


def impossible_rider_travel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips that start too far from the rider's previous start to reach in time, a sign of account sharing."""
    data = ValidatedDataset(spark, data_dir)
    return telemetry.find_impossible_travel(data.trips(), data.stations())


def route_duration_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips whose duration is far from the median for their route."""
    return telemetry.find_duration_outliers(ValidatedDataset(spark, data_dir).trips())


def approx_trip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate duration, distance and price percentiles per start station, for setting thresholds."""
    return telemetry.station_quantiles(ValidatedDataset(spark, data_dir).trips())


def account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked directly or transitively by a shared handset, email or phone."""
    data = ValidatedDataset(spark, data_dir)
    return rings.find_account_rings(data.trips(), data.users())


def _findings_and_evidence(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    data = ValidatedDataset(spark, data_dir)
    evidence = catalog.build_evidence(data.trips(), data.stations())
    return catalog.list_findings(evidence, data.bikes()), evidence
