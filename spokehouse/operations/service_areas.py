"""Partition stations into service areas for rebalancing crews.

A station's load is the number of bikes that crews must deliver or collect: the sum of its absolute daily net flows.
Stations are first clustered into towns, so that no crew drives between cities, and crews are allocated in proportion
to each town's load. A town with several crews is then recursively bisected by straight cuts. Each cut is positioned
to balance the load and oriented to minimize the trips that cross it. Straight cuts keep every area convex.

Trips are aggregated to station and route totals up front. All later steps use only those aggregates.
"""

from collections.abc import Sequence
from math import tau

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, min_by, nullifzero, struct, try_divide

from spokehouse.operations.flows import TRIP_ENDS, rebalancing_loads
from spokehouse.operations.routes import ROUTE, route_counts
from spokehouse.operators.components import connected_components
from spokehouse.operators.dedup import earliest_per_key
from spokehouse.operators.joins import lookup_join, null_safe_join_condition, union_all
from spokehouse.operators.nearest import CUBE_COLUMNS, explode_to_neighbours, with_cube
from spokehouse.sources.scratch import materialize
from spokehouse.validation.stations import filter_valid_coordinates

_AREA_KEYS = ["town", "first_crew"]

# Allowed deviation of a cut from a balanced split, as a fraction of one crew's load.
_IMBALANCE_TOLERANCE = 0.1


def assign_service_areas(
    trips: DataFrame,
    stations: DataFrame,
    load_ratio: float = 1.5,
    town_gap_km: float = 10,
    num_directions: int = 12,
) -> DataFrame:
    """Return every listed station with its ``area_id``, load, total departures and within-area departures.

    Fewer areas mean fewer cross-area trips, so this uses the fewest crews that bring the towns' loads per crew
    within ``load_ratio`` of each other. A station without plausible coordinates has its position inferred from
    the stations it shares trips with. If it has no such trips either, its area is null.
    """
    trips = materialize(trips.select(*TRIP_ENDS))
    routes = materialize(route_counts(trips))
    all_stations = stations.select("station_id", "latitude", "longitude").dropna(
        subset="station_id"
    )
    all_stations = materialize(
        all_stations.join(rebalancing_loads(trips), "station_id", "left").fillna(
            {"load": 0}
        )
    )

    stations_with_crews = materialize(
        _allocate_crews(_assign_towns(all_stations, routes, town_gap_km), load_ratio)
    )
    areas = _split_into_crew_areas(stations_with_crews, routes, num_directions)
    departures = (
        _join_route_endpoints(routes, areas, "left")
        .groupBy(col("start_station_id").alias("station_id"))
        .agg(
            F.sum("trip_count").alias("departures"),
            expr(
                "sum(if(origin.area_id = destination.area_id, trip_count, 0)) AS departures_within_area"
            ),
        )
    )
    return (
        all_stations.join(areas, "station_id", "left")
        .join(departures, "station_id", "left")
        .selectExpr(
            "station_id",
            "area_id",
            "load AS rebalancing_load",
            "departures",
            "departures_within_area",
        )
        .fillna(0)
    )


def _join_route_endpoints(
    routes: DataFrame,
    stations: DataFrame,
    how: str = "inner",
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join each route to its start and end stations, added as the structs ``origin`` and ``destination``."""
    for join_key, struct_name in zip(ROUTE, ("origin", "destination")):
        station_lookup = stations.selectExpr(
            f"station_id AS {join_key}", *also_on, f"struct(*) AS {struct_name}"
        )
        routes = lookup_join(routes, station_lookup, [join_key, *also_on], how)
    return routes


def _assign_towns(stations: DataFrame, routes: DataFrame, gap_km: float) -> DataFrame:
    """Assign stations to towns by coordinates, falling back to trips. Unassigned stations are dropped."""
    geolocated = materialize(
        _assign_towns_by_coordinates(filter_valid_coordinates(stations), routes, gap_km)
    )
    assigned = geolocated.unionByName(_assign_towns_by_trips(geolocated, routes))
    return materialize(
        stations.select("station_id", "load").join(assigned, "station_id")
    )


def _assign_towns_by_coordinates(
    stations: DataFrame, routes: DataFrame, gap_km: float
) -> DataFrame:
    """Return each station's ``town`` and its ``east`` and ``north`` coordinates in a local planar projection.

    A town is a connected component of adjacent grid cubes, identified by its smallest station id. A town whose
    trips mostly end elsewhere is treated as a group of stations with incorrect coordinates and is dropped.
    """
    gridded = with_cube(stations, "position", gap_km)
    cubes = gridded.groupBy(*CUBE_COLUMNS).agg(F.min("station_id").alias("node"))
    neighbours = explode_to_neighbours(cubes.withColumnRenamed("node", "a"), 1)
    components = connected_components(
        neighbours.join(cubes.withColumnRenamed("node", "b"), CUBE_COLUMNS)
    )
    towns = cubes.join(components, "node", "left").selectExpr(
        *CUBE_COLUMNS, "coalesce(component, node) AS town"
    )
    towns = lookup_join(
        towns, stations.selectExpr("station_id AS town", "position AS anchor"), "town"
    )
    east_sql = "(pmod(position.lon - anchor.lon + 180, 360) - 180) * cos(radians(anchor.lat)) AS east"
    projected = materialize(
        lookup_join(gridded, towns, CUBE_COLUMNS).selectExpr(
            "station_id", "town", east_sql, "position.lat AS north"
        )
    )

    margin = expr(
        "sum(if(origin.town = destination.town, trip_count, -trip_count)) AS margin"
    )
    one_way_routes = _join_route_endpoints(
        routes.where("start_station_id != end_station_id"), projected
    )
    valid_towns = (
        one_way_routes.groupBy(col("origin.town").alias("town"))
        .agg(margin)
        .where("margin > 0")
    )
    return lookup_join(projected, valid_towns, "town", "left_semi")


def _assign_towns_by_trips(assigned: DataFrame, routes: DataFrame) -> DataFrame:
    """Assign each remaining station to the town it shares the most trips with, at its partners' trip-weighted centroid."""
    both_directions_sql = "stack(2, start_station_id, end_station_id, end_station_id, start_station_id) AS (station_id, partner)"
    unassigned = lookup_join(
        routes.selectExpr(both_directions_sql, "trip_count"),
        assigned,
        "station_id",
        "left_anti",
    )
    partners = lookup_join(
        unassigned,
        assigned.withColumnRenamed("station_id", "partner"),
        "partner",
        "inner",
    )
    centroid = (
        expr(f"sum({axis} * trip_count) / sum(trip_count) AS {axis}")
        for axis in ("east", "north")
    )
    towns = partners.groupBy("station_id", "town").agg(
        *centroid, F.sum("trip_count").alias("trips")
    )
    return earliest_per_key(towns, ["station_id"], ["trips DESC", "town"]).drop("trips")


def _allocate_crews(stations: DataFrame, load_ratio: float) -> DataFrame:
    """Allocate ``crews`` to each town as a single initial area, trying budgets of up to one crew per station."""
    budgets = (
        stations.groupBy("town")
        .agg(F.sum("load").alias("town_load"))
        .withColumn(
            "share",
            nullifzero(try_divide("town_load", stations.agg(F.sum("load")).scalar())),
        )
        .withColumn("budget", expr(f"explode(sequence(1, {max(stations.count(), 1)}))"))
        .withColumn("crews", expr("greatest(int(round(budget * share)), 1)"))
    )
    imbalance = expr(
        f"greatest(try_divide(max(share / crews), min(share / crews)), {load_ratio}D) AS unfairness"
    )
    best_budget = (
        budgets.groupBy("budget")
        .agg(imbalance)
        .agg(min_by("budget", struct("unfairness", "budget")))
    )
    allocations = budgets.where(col("budget") == best_budget.scalar()).selectExpr(
        "town", "1 AS first_crew", "crews"
    )
    return lookup_join(stations, allocations, "town")


def _split_into_crew_areas(
    stations: DataFrame, routes: DataFrame, num_directions: int
) -> DataFrame:
    max_crews = stations.agg(F.max("crews")).first()[0] or 1
    for _ in range((max_crews - 1).bit_length()):
        stations = _bisect_areas(stations, routes, num_directions)
    return materialize(
        stations.selectExpr(
            "station_id", "format_string('%s/%d', town, first_crew) AS area_id"
        )
    )


def _bisect_areas(
    stations: DataFrame, routes: DataFrame, num_directions: int
) -> DataFrame:
    """Bisect every area with more than one crew along its best-scoring straight cut."""
    explode_directions = expr(f"explode(sequence(0, {num_directions - 1}))")
    area_window = Window.partitionBy(*_AREA_KEYS, "direction")
    angle_sql = f"direction * {tau / num_directions}D"
    sweep_window = area_window.orderBy(
        expr(f"east * cos({angle_sql}) + north * sin({angle_sql})"), "station_id"
    )
    cuts = materialize(
        stations.withColumn("direction", explode_directions)
        .withColumns(
            {
                "swept": F.sum("load").over(sweep_window),
                "crew_load": F.sum("load").over(area_window) / col("crews"),
            }
        )
        .withColumn("is_near", expr("swept - load / 2 < crew_load * (crews div 2)"))
    )
    crossings = (
        _join_route_endpoints(
            routes.withColumn("direction", explode_directions),
            cuts,
            also_on=["direction"],
        )
        .where(null_safe_join_condition("origin", "destination", _AREA_KEYS))
        .where("origin.is_near != destination.is_near")
        .select("origin.town", "origin.first_crew", "direction", "trip_count")
    )
    # A high-load station on the boundary can unbalance a cut, in which case another direction is preferred.
    scores = (
        union_all([cuts, crossings])
        .groupBy(*_AREA_KEYS, "direction")
        .agg(
            expr(
                "abs(try_divide(sum(if(is_near, load, 0)), max(crew_load)) - max(crews div 2)) AS unfairness"
            ),
            F.sum("trip_count").alias("crossings"),
        )
    )
    best_cuts = earliest_per_key(
        scores,
        _AREA_KEYS,
        [f"greatest(unfairness, {_IMBALANCE_TOLERANCE})", "crossings", "direction"],
    )
    subarea_cols = {
        "first_crew": expr("int(if(is_near, first_crew, first_crew + crews div 2))"),
        "crews": expr("int(if(is_near, crews div 2, crews - crews div 2))"),
    }
    return (
        cuts.join(best_cuts, [*_AREA_KEYS, "direction"], "left_semi")
        .withColumns(subarea_cols)
        .select(stations.columns)
    )
