"""Assign rebalancing work to the operator's crews based on depot location.

Depots are not located according to demand, so nearest-depot assignment would overload the central crews.
Instead, each city's crews get equal quotas, which are filled so as to minimize total distance.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, rank, struct

from spokehouse.functions import geo
from spokehouse.operations.flows import rebalancing_loads
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.operators.nearest import with_nearest_site
from spokehouse.operators.transport import plan_transport
from spokehouse.sources.scratch import materialize
from spokehouse.validation.stations import filter_valid_coordinates


def assign_stations(
    trips: DataFrame, stations: DataFrame, crews: DataFrame, max_distance_km: float = 30
) -> DataFrame:
    """Assign station loads to crews, returning each assignment's ``bike_count`` and depot distance, ``depot_km``.

    A station belongs to the ``city`` of its nearest depot. Within a city, crew totals differ by at most one bike and
    the sum of ``bike_count * depot_km`` is minimized, which may split a few stations between crews.

    Crews without valid depot coordinates start from their city's busiest station; crews without a city are excluded.
    Stations that are unknown, lack coordinates or are over ``max_distance_km`` from every depot get a null crew, so the
    counts always sum to the total load.
    """
    depot_position = geo.position("depot_latitude", "depot_longitude")
    crews = crews.dropna(subset="city").select(
        "crew_id", "city", depot_position.alias("position")
    )
    depots = crews.dropna(subset="position").selectExpr("city AS site_id", "position")
    loads = lookup_join(
        rebalancing_loads(trips).where("load > 0"),
        filter_valid_coordinates(stations),
        "station_id",
    )
    loads = loads.selectExpr(
        "station_id", "load", "position AS location", "position AS point"
    )
    loads = materialize(
        with_nearest_site(loads, "station_id", "point", depots, max_distance_km)
    )
    loads = loads.selectExpr(
        "site_id AS city", "station_id", "location AS position", "load"
    )

    matched_loads = loads.dropna(subset="city")
    balances = union_all(
        [
            matched_loads.withColumnRenamed("load", "balance"),
            _compute_crew_quotas(crews, matched_loads),
        ]
    )
    assignments = plan_transport(
        balances.withColumn("place", struct("station_id", "crew_id")), ["city"]
    ).select(
        "city",
        "taker.place.crew_id",
        "giver.place.station_id",
        col("amount").alias("bike_count"),
        geo.distance_km("giver.position", "taker.position").alias("depot_km"),
    )
    return union_all(
        [
            assignments,
            loads.where("city IS NULL").selectExpr("station_id", "load AS bike_count"),
        ]
    )


def _compute_crew_quotas(crews: DataFrame, stations: DataFrame) -> DataFrame:
    """Return each crew's starting ``position`` and its share of the city's load as a negative ``balance``."""
    busiest_position = max_by("position", struct("load", "station_id")).alias("busiest")
    city_loads = stations.groupBy("city").agg(
        F.sum("load").alias("load"), busiest_position
    )
    window = Window.partitionBy("city")
    ranked = crews.withColumns(
        {
            "crews": count("*").over(window),
            "turn": rank().over(window.orderBy("crew_id")),
        }
    )
    return lookup_join(ranked, city_loads, "city", "inner").selectExpr(
        "city",
        "crew_id",
        "coalesce(position, busiest) AS position",
        "-((load + crews - turn) DIV crews) AS balance",
    )
