"""Check listed station coordinates against the GPS positions reported by bikes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, floor

from spokehouse.functions.geo import distance_km, position
from spokehouse.operators.medians import median
from spokehouse.settings import DEFAULT_THRESHOLDS, Thresholds
from spokehouse.sources.scratch import materialize

# Quantize GPS fixes to steps of about 11 metres to keep cardinality low, even for busy stations.
_STEPS_PER_DEGREE = 10_000


def find_misplaced_stations(
    trips: DataFrame,
    stations: DataFrame,
    min_fixes: int = 10,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return stations whose listed coordinates are invalid or outside their geofence, with their observed position.

    The observed position is the median GPS fix of the trips that start or end there, so it is robust to outliers.
    """
    endpoints = trips.selectExpr(
        "stack(2, start_station_id, start_point, end_station_id, end_point) AS (station_id, fix)"
    )
    quantized_coords = (
        floor(col("fix")[axis] * _STEPS_PER_DEGREE + 0.5).alias(axis)
        for axis in ("lat", "lon")
    )
    fixes = materialize(endpoints.dropna().select("station_id", *quantized_coords))
    medians = median(
        fixes.unpivot("station_id", None, "axis", "step"),
        ["station_id", "axis"],
        "step",
        min_fixes,
    )
    observed = (
        medians.groupBy("station_id", col("size").alias("fix_count"))
        .agg(
            (expr("max(if(axis = 'lat', median, NULL))") / _STEPS_PER_DEGREE).alias(
                "observed_latitude"
            ),
            (expr("max(if(axis = 'lon', median, NULL))") / _STEPS_PER_DEGREE).alias(
                "observed_longitude"
            ),
        )
        .withColumn("observed", position("observed_latitude", "observed_longitude"))
    )
    return (
        stations.select(
            "station_id",
            "latitude",
            "longitude",
            position("latitude", "longitude").alias("listed"),
        )
        .join(observed, "station_id")
        .withColumn("offset_m", 1000 * distance_km("listed", "observed"))
        .where(col("offset_m").isNull() | (col("offset_m") > thresholds.geofence_m))
        .drop("listed", "observed")
    )
