"""Weighted k-means initialised from existing cluster assignments.

MLlib's k-means only supports random initialisation, so its result depends on input partitioning
and may be worse than an existing clustering. This implementation avoids both problems.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.scratch import truncate_lineage

# Round means so that floating-point summation order does not affect the result.
DECIMAL_PLACES = 10

Centroid = tuple[float, ...]


@dataclass(frozen=True)
class _ClusterStats:
    centre: Centroid
    weight: int
    points: int


def nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    """Return the index of each row's nearest centroid. Ties go to the lowest index."""
    distances = _squared_distances(features, centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def fit_centroids(
    df: DataFrame, features: Sequence[Column], starts: Sequence[Column], k: int
) -> list[Centroid]:
    """Fit centroids for `k` non-empty clusters, or one per distinct point if there are fewer.

    Each of `starts` is a candidate initial assignment: an integer expression with at most `k`
    values that maps equal points to the same cluster. The candidate with the lowest within-cluster
    sum of squares is refined until assignments converge. Centroids are sorted by the sum of their
    coordinates. Each iteration is one aggregation over the distinct points.
    """
    feature_cols = [F.col(f"x{i}") for i in range(len(features))]
    points = truncate_lineage(
        df.groupBy(
            *[feature.alias(f"x{i}") for i, feature in enumerate(features)],
            *[assignment.alias(f"start{i}") for i, assignment in enumerate(starts)],
        ).agg(F.count("*").alias("weight"))
    )
    candidates = _aggregate_clusters(
        points, feature_cols, [F.col(f"start{i}") for i in range(len(starts))]
    )
    clusters = max(candidates, key=_clustering_score)
    k = min(k, sum(cluster.points for cluster in clusters))

    seen_centroids = []
    while clusters:
        centroids = [cluster.centre for cluster in clusters]
        while len(centroids) < k:
            centroids.append(_farthest_point(points, feature_cols, centroids))
        centroids.sort(key=lambda centroid: (sum(centroid), centroid))
        if centroids in seen_centroids:
            return centroids
        seen_centroids.append(centroids)
        [clusters] = _aggregate_clusters(
            points, feature_cols, [nearest_centroid(feature_cols, centroids)]
        )
    return []


def _squared_distances(
    features: Sequence[Column], centroids: Sequence[Centroid]
) -> Column:
    distances = [
        sum((x - c) ** 2 for x, c in zip(features, centroid)) for centroid in centroids
    ]
    return F.array(*distances).cast("array<double>")


def _aggregate_clusters(
    points: DataFrame, features: Sequence[Column], assignments: Sequence[Column]
) -> list[list[_ClusterStats]]:
    """Return statistics for the non-empty clusters of each assignment."""
    stats = (
        points.select(
            "*", F.posexplode(F.array(*assignments)).alias("grouping", "cluster")
        )
        .groupBy("grouping", "cluster")
        .agg(
            F.array(
                *[F.sum(x * F.col("weight")) / F.sum("weight") for x in features]
            ).alias("mean"),
            F.sum("weight").alias("weight"),
            F.count("*").alias("points"),
        )
    )
    clusters = [[] for _ in assignments]
    for row in stats.collect():
        centroid = tuple(round(value, DECIMAL_PLACES) for value in row.mean)
        clusters[row.grouping].append(_ClusterStats(centroid, row.weight, row.points))
    return clusters


def _clustering_score(clusters: Sequence[_ClusterStats]) -> float:
    """Score a clustering. Maximising this minimises the within-cluster sum of squares."""
    return sum(
        sorted(cluster.weight * x * x for cluster in clusters for x in cluster.centre)
    )


def _farthest_point(
    points: DataFrame, features: Sequence[Column], centroids: Sequence[Centroid]
) -> Centroid:
    distance = F.array_min(_squared_distances(features, centroids))
    return tuple(points.orderBy(distance.desc(), *features).select(*features).first())
