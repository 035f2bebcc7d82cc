"""Cluster stations by time-of-day arrival distribution, so that similar stations can share a schedule."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, expr, lit

from spokehouse.sources.scratch import materialize

HOURS_PER_BAND = 4
_SEEDS = range(10)


def arrival_profiles(trips: DataFrame) -> DataFrame:
    """Return each end station's arrival count and the share of arrivals in each time-of-day band."""
    bands = range(24 // HOURS_PER_BAND)
    shares = (
        expr(f"count_if(hour(end_time) div {HOURS_PER_BAND} = {band}) / count(*)")
        for band in bands
    )
    return (
        trips.dropna(subset=["end_station_id", "end_time"])
        .groupBy(col("end_station_id").alias("station_id"))
        .agg(count("*").alias("arrivals"), array(*shares).alias("profile"))
    )


def cluster_stations(trips: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Return the arrival profiles with a ``cluster_id`` assigned by running k-means to convergence."""
    profiles = materialize(arrival_profiles(trips))
    unique_profiles = materialize(
        profiles.groupBy("profile").agg(count("*").alias("stations")).orderBy("profile")
    )
    num_clusters = min(num_clusters, unique_profiles.count())
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", lit(0))

    features = array_to_vector(col("profile"))
    kmeans = KMeans(
        k=num_clusters,
        weightCol="stations",
        predictionCol="cluster_id",
        tol=1e-12,
        maxIter=300,
    )
    # Retry with another seed if a poor initialization leaves a cluster empty or fails to converge.
    for seed in _SEEDS:
        model = kmeans.setSeed(seed).fit(
            unique_profiles.withColumn("features", features)
        )
        if (
            all(model.summary.clusterSizes)
            and model.summary.numIter < kmeans.getMaxIter()
        ):
            return model.transform(profiles.withColumn("features", features)).drop(
                "features"
            )
    raise RuntimeError(
        f"k-means did not settle on {num_clusters} clusters from any of {len(_SEEDS)} starts"
    )
