"""An exact geospatial nearest-neighbour join, implemented as an equi-join on the cubes of a 3D grid."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, sqrt, struct

from spokehouse.functions.geo import EARTH_RADIUS_KM, to_cartesian_km, distance_km
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

AXES = "xyz"
CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]

# Smaller cubes mean fewer candidate sites per point, but replicate each site to more cubes.
_CUBES_PER_RADIUS = 3


def with_cube(df: DataFrame, point_column: str, edge_km: float) -> DataFrame:
    """Add the point's Cartesian ``x``, ``y`` and ``z``, and the ``CUBE_COLUMNS`` of the grid cube containing it."""
    cube_indices = {
        f"cube_{axis}": expr(f"floor({axis} / {edge_km}D)") for axis in AXES
    }
    return df.withColumns(to_cartesian_km(point_column)).withColumns(cube_indices)


def explode_to_neighbours(df: DataFrame, max_offset: int) -> DataFrame:
    """Replicate each row to every cube within ``max_offset`` cubes of its own along each axis."""
    for column in CUBE_COLUMNS:
        df = df.withColumn(
            column,
            expr(
                f"explode(sequence({column} - {max_offset}, {column} + {max_offset}))"
            ),
        )
    return df


def with_nearest_site(
    df: DataFrame, key: str, point_column: str, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Replace ``point_column`` with the nearest site's ``site_id`` and ``site_km``, or nulls if outside the radius.

    ``sites`` has ``site_id`` and ``position`` columns, and ``key`` must be unique. Ties go to the smallest id.
    """
    edge_km = radius_km / _CUBES_PER_RADIUS
    other_columns = [
        column for column in df.columns if column not in (key, point_column)
    ]
    candidates = lookup_join(
        with_cube(df, point_column, edge_km),
        materialize(_find_candidate_sites(sites, edge_km, radius_km)),
        CUBE_COLUMNS,
    )
    candidate_struct = struct(
        distance_km(point_column, "position").alias("km"), "site_id", *other_columns
    )
    nearest = candidates.groupBy(key).agg(F.min(candidate_struct).alias("best"))
    return nearest.selectExpr(
        key,
        *(f"best.{column}" for column in other_columns),
        f"if(best.km <= {radius_km}, best.site_id, NULL) AS site_id",
        f"if(best.km <= {radius_km}, best.km, NULL) AS site_km",
    )


def _find_candidate_sites(
    sites: DataFrame, edge_km: float, radius_km: float
) -> DataFrame:
    """For each cube on the Earth's surface, return the sites that could be nearest to some point in it.

    A site is pruned if its minimum distance to the cube exceeds another site's maximum distance. Chord distance
    preserves the ordering of great-circle distance and never exceeds it, so pruning by chord loses no matches.
    """
    distinct_sites = sites.groupBy("position").agg(F.min("site_id").alias("site_id"))
    centre = [f"(cube_{axis} + 0.5D) * {edge_km}D" for axis in AXES]
    offsets = [f"abs({axis} - {midpoint})" for axis, midpoint in zip(AXES, centre)]
    distance_bounds = (
        explode_to_neighbours(
            with_cube(distinct_sites, "position", edge_km), _CUBES_PER_RADIUS
        )
        .where(F.abs(_vector_norm(centre) - EARTH_RADIUS_KM) <= edge_km)
        .withColumn(
            "nearest",
            _vector_norm(
                f"greatest({offset} - {edge_km / 2}D, 0)" for offset in offsets
            ),
        )
        .withColumn(
            "farthest", _vector_norm(f"{offset} + {edge_km / 2}D" for offset in offsets)
        )
        .where(f"nearest <= {radius_km}")
    )
    candidates = distance_bounds.withColumn(
        "assured", F.min("farthest").over(Window.partitionBy(*CUBE_COLUMNS))
    )
    return candidates.where("nearest <= assured").select(
        *CUBE_COLUMNS, "site_id", "position"
    )


def _vector_norm(vector: Iterable[str]) -> Column:
    return sqrt(expr(" + ".join(f"pow({component}, 2)" for component in vector)))
