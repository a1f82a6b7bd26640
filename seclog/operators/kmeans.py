"""Weighted k-means from an initial cluster assignment, which ``pyspark.ml`` does not support."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, struct, transform

from seclog.functions.evaluation import array_literal

Center = tuple[float, ...]


def nearest_center(features: Sequence[Column], centers: Sequence[Center]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest center and its ``cluster`` index."""

    def score_center(center: Column, cluster: Column) -> Column:
        deltas = (value - center[axis] for axis, value in enumerate(features))
        squared_distance = sum(delta * delta for delta in deltas)
        return struct(squared_distance.alias("distance"), cluster.alias("cluster"))

    return array_min(
        transform(array_literal(list(centers), "array<array<double>>"), score_center)
    )


def fit_centers(
    points: DataFrame,
    features: Sequence[Column],
    initial_cluster: Column,
    num_clusters: int,
    tolerance: float = 0.005,
) -> list[Center]:
    """Run Lloyd's algorithm over distinct points with a ``weight``, and return sorted centers.

    ``initial_cluster`` assigns the points to at most ``num_clusters`` clusters. Each iteration is
    one aggregation that returns a row per cluster. A missing or empty cluster is reinitialized at
    the point farthest from all centers. The algorithm converges when the next iteration would
    reassign at most ``tolerance`` of the total weight; every cluster is then non-empty.
    """
    num_clusters = min(num_clusters, points.count())
    if not num_clusters:
        return []
    centers, _ = _run_lloyd_iteration(
        points, features, initial_cluster, initial_cluster
    )
    prev_centers = None
    while True:
        while len(centers) < num_clusters:
            farthest = F.max(
                struct(nearest_center(features, centers)["distance"], *features)
            )
            centers = [*centers, tuple(points.agg(farthest).first()[0][1:])]
            prev_centers = None
        cluster = nearest_center(features, centers)["cluster"]
        prev_cluster = (
            nearest_center(features, prev_centers)["cluster"]
            if prev_centers
            else cluster
        )
        new_centers, reassigned_fraction = _run_lloyd_iteration(
            points, features, cluster, prev_cluster
        )
        if prev_centers and reassigned_fraction <= tolerance:
            return sorted(prev_centers)
        centers, prev_centers = new_centers, centers


def _run_lloyd_iteration(
    points: DataFrame, features: Sequence[Column], cluster: Column, prev_cluster: Column
) -> tuple[list[Center], float]:
    """Return each cluster's weighted mean and the fraction of total weight that changed cluster."""
    weight = col("weight")
    cluster_stats = (
        points.withColumns({"cluster": cluster, "before": prev_cluster})
        .groupBy("cluster")
        .agg(
            array(*(F.sum(value * weight) / F.sum(weight) for value in features)).alias(
                "mean"
            ),
            F.sum(weight).alias("weight"),
            F.sum(weight * (col("cluster") != col("before")).cast("int")).alias(
                "moved"
            ),
        )
        .collect()
    )
    reassigned_fraction = sum(row.moved for row in cluster_stats) / sum(
        row.weight for row in cluster_stats
    )
    return [tuple(row.mean) for row in sorted(cluster_stats)], reassigned_fraction
