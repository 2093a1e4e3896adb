"""Cluster sensors by temperature mean and standard deviation."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.folders import materialize

Centre = tuple[float, float]


def cluster_sensors(
    readings: DataFrame, k: int = 4, tolerance: float = 0.02
) -> DataFrame:
    """Cluster the sensors by the mean and standard deviation of their temperatures (k-means).

    Returns ``k`` non-empty clusters unless there are fewer distinct points. Every sensor is
    assigned to its nearest centre, every centre lies within ``tolerance`` of its members' mean,
    and clusters are numbered by ascending mean temperature.
    """
    points = materialize(
        readings.groupBy("id").agg(
            F.avg("temperature").alias("temp_avg"),
            F.stddev_pop("temperature").alias("temp_sd"),
        ),
        "sensor-points",
    )
    if points.isEmpty():
        return _assign_clusters(points, [(0.0, 0.0)]).drop("distance")
    k_means = KMeans(k=k, tol=tolerance / 2, maxIter=100, seed=0)
    features = array_to_vector(F.array("temp_avg", "temp_sd")).alias("features")
    model = k_means.fit(points.select(features))
    centres = [(float(mean), float(stddev)) for mean, stddev in model.clusterCenters()]
    return _assign_clusters(
        points, _refine_centres(points, centres, k, tolerance)
    ).drop("distance")


def _refine_centres(
    points: DataFrame, centres: list[Centre], k: int, tolerance: float
) -> list[Centre]:
    """Iterate on the fitted centres until they converge and no cluster is missing.

    This is usually a no-op, but ``KMeans`` may stop early or leave a cluster empty. A missing
    centre is reseeded at the point farthest from its assigned centre.
    """
    while True:
        assigned = _assign_clusters(points, centres)
        clusters = (
            assigned.groupBy("centre_avg", "centre_sd")
            .agg(F.avg("temp_avg"), F.avg("temp_sd"), F.max("distance").alias("radius"))
            .collect()
        )
        used_centres = [tuple(cluster[:2]) for cluster in clusters]
        means = [tuple(cluster[2:4]) for cluster in clusters]
        if len(used_centres) < k and any(cluster.radius > 0 for cluster in clusters):
            farthest_point = assigned.orderBy(F.desc("distance")).first()
            centres = [*used_centres, (farthest_point.temp_avg, farthest_point.temp_sd)]
        elif any(
            math.dist(centre, mean) > tolerance
            for centre, mean in zip(used_centres, means)
        ):
            centres = means
        else:
            return used_centres


def _assign_clusters(points: DataFrame, centres: list[Centre]) -> DataFrame:
    """Add each point's nearest centre, cluster number and distance to that centre."""
    candidates = (
        F.struct(
            F.hypot(F.col("temp_avg") - mean, F.col("temp_sd") - stddev).alias(
                "distance"
            ),
            F.lit(cluster_no).alias("cluster_no"),
            F.lit(mean).alias("centre_avg"),
            F.lit(stddev).alias("centre_sd"),
        )
        for cluster_no, (mean, stddev) in enumerate(sorted(centres), start=1)
    )
    nearest = F.array_min(F.array(*candidates))
    return points.withColumn("nearest", nearest).select(*points.columns, "nearest.*")
