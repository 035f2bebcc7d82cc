"""Plan nightly bike transfers that offset each station's daily net flow."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spokehouse.functions.geo import distance_km
from spokehouse.operations.flows import flow_per_day
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.transport import plan_transport
from spokehouse.validation.stations import filter_valid_coordinates
from spokehouse.validation.verdicts import filter_valid


def plan_nightly_moves(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Plan moves from surplus to deficit stations for each city zone and day, minimizing total bike-km."""
    eligible_stations = (
        filter_valid_coordinates(filter_valid(stations))
        .select("station_id", "city_zone", "position")
        .dropna(subset="city_zone")
    )
    balances = lookup_join(
        flow_per_day(trips), eligible_stations, "station_id", "inner"
    ).selectExpr(
        "flow_date",
        "city_zone",
        "station_id AS place",
        "position",
        "net_flow AS balance",
    )
    return plan_transport(balances, ["flow_date", "city_zone"]).select(
        "flow_date",
        col("giver.place").alias("from_station_id"),
        col("taker.place").alias("to_station_id"),
        "city_zone",
        col("amount").alias("bike_count"),
        distance_km("giver.position", "taker.position").alias("distance_km"),
    )
