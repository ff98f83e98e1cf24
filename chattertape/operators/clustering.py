"""K-means clustering that converges to a true local optimum with no empty clusters."""

import json
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Centroid shifts and point-to-centroid distances below this tolerance are treated as zero.
_DISTANCE_TOLERANCE = 1e-9
_MAX_STEPS = 1000


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    def euclidean_distance(centroid):
        squared_diffs = F.zip_with("features", centroid, lambda x, y: (x - y) * (x - y))
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    distances = F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        euclidean_distance,
    )
    min_distance = F.array_min("_distances")
    return points.withColumn("_distances", distances).select(
        *points.columns,
        (F.array_position("_distances", min_distance) - 1).cast("int").alias("cluster"),
        min_distance.alias("distance"),
    )


def _compute_centroids(assignments: DataFrame, n_features: int) -> list[list[float]]:
    mean = F.array(*(F.avg(F.col("features")[dim]) for dim in range(n_features)))
    return [
        centroid
        for _, centroid in sorted(assignments.groupBy("cluster").agg(mean).collect())
    ]


def run_lloyd_iterations(
    points: DataFrame, centroids: list[list[float]], k: int
) -> DataFrame:
    """Run Lloyd's algorithm from ``centroids`` until every centroid is the mean of its points.

    While there are fewer than ``k`` clusters, the point farthest from its centroid seeds a new one.
    """
    for _ in range(_MAX_STEPS):
        assignments = _assign_clusters(points, centroids)
        means = _compute_centroids(assignments, len(centroids[0]))
        if (
            len(means) < len(centroids)
            or max(map(math.dist, means, centroids)) > _DISTANCE_TOLERANCE
        ):
            centroids = means
            continue
        if len(centroids) >= k:
            return assignments
        farthest = assignments.orderBy(F.desc("distance"), "features").first()
        if farthest["distance"] <= 2 * _DISTANCE_TOLERANCE:
            return assignments
        centroids = [*centroids, farthest["features"]]
    raise RuntimeError(f"the clusters did not settle within {_MAX_STEPS} steps")


def k_means(points: DataFrame, k: int, seed: int = 0) -> DataFrame:
    """Cluster points by their ``features`` array, adding ``cluster`` and centroid ``distance``.

    There are ``k`` clusters unless there are fewer distinct points. MLlib does the bulk of the
    work, but may leave a cluster empty, which :func:`run_lloyd_iterations` repairs. Persist
    ``points`` first, since it is read several times.
    """
    if points.isEmpty():
        return _assign_clusters(points, [])
    vectors = points.select(array_to_vector("features").alias("features"))
    model = KMeans(k=k, maxIter=100, tol=_DISTANCE_TOLERANCE, seed=seed).fit(vectors)
    return run_lloyd_iterations(
        points, [centroid.tolist() for centroid in model.clusterCenters()], k
    )
