"""Geospatial helpers for a spherical Earth. A point is a struct of ``lat`` and ``lon`` in degrees, or null if unknown."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

EARTH_RADIUS_KM = 6371


def position(latitude: str, longitude: str) -> Column:
    """Return a point struct, or null if either coordinate is null or out of range."""
    in_range = f"abs({latitude}) <= 90 AND abs({longitude}) <= 180"
    return expr(
        f"CASE WHEN {in_range} THEN struct({latitude} AS lat, {longitude} AS lon) END"
    )


def distance_km(a: str, b: str) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    distance_expr = f"{2 * EARTH_RADIUS_KM} * asin(least(1, sqrt({haversine})))"
    return expr(
        f"CASE WHEN {a} IS NOT NULL AND {b} IS NOT NULL THEN {distance_expr} END"
    )


def to_cartesian_km(point: str) -> dict[str, Column]:
    """Convert a point to Earth-centred ``x``, ``y`` and ``z``, avoiding edge cases at the poles and the antimeridian."""
    lat = f"radians({point}.lat)"
    lon = f"radians({point}.lon)"
    return {
        "x": expr(f"{EARTH_RADIUS_KM} * cos({lat}) * cos({lon})"),
        "y": expr(f"{EARTH_RADIUS_KM} * cos({lat}) * sin({lon})"),
        "z": expr(f"{EARTH_RADIUS_KM} * sin({lat})"),
    }
