"""Cluster post locations with k-means on unprojected latitude and longitude."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.functions.values import is_valid_coordinate
from feedloom.operators.joins import distinct_by_key

_COORDINATE_COLUMNS = ("latitude", "longitude")

Centroid = tuple[float, float]


def get_post_coordinates(raw_geo_df: DataFrame) -> DataFrame:
    """Return the distinct valid coordinates of each post."""
    return distinct_by_key(
        raw_geo_df.filter(is_valid_coordinate(*map(F.col, _COORDINATE_COLUMNS))),
        *_COORDINATE_COLUMNS,
    )


def fit_centroids(
    points_df: DataFrame, k: int = 20, max_iter: int = 20, seed: int = 7
) -> list[Centroid]:
    """Return `k` cluster centroids, or fewer only if there are fewer than `k` distinct coordinates.

    K-means runs on the full dataset regardless of its size, using k-means|| initialisation.
    """
    if points_df.isEmpty():
        return []
    features_df = points_df.select(
        array_to_vector(F.array(*_COORDINATE_COLUMNS)).alias("features")
    )
    model = KMeans(k=k, maxIter=max_iter, initSteps=4, tol=0.01, seed=seed).fit(
        features_df
    )
    centroids = sorted(tuple(centroid.tolist()) for centroid in model.clusterCenters())

    # With few distinct coordinates, initialisation can miss some. Add the farthest points as extra centroids.
    distance = F.hypot(
        *(F.col(name) - F.col(f"centre_{name}") for name in _COORDINATE_COLUMNS)
    )
    while len(centroids) < k and (
        farthest := assign_clusters(points_df, centroids)
        .filter(distance > 1e-12)
        .sort(-distance)
        .first()
    ):
        centroids.append((farthest.latitude, farthest.longitude))
    return centroids


def assign_clusters(points_df: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the cluster ID and coordinates of the nearest centroid to each point."""
    squared_distances = [
        f"(latitude - {lat!r}D) * (latitude - {lat!r}D) + (longitude - {lon!r}D) * (longitude - {lon!r}D)"
        for lat, lon in centroids
    ]
    cluster_id = F.array_position("distances", F.array_min("distances")).cast("int") - 1
    centroid_columns = {
        f"centre_{name}": F.get(
            F.lit([centroid[axis] for centroid in centroids]).cast("array<double>"),
            "cluster_id",
        )
        for axis, name in enumerate(_COORDINATE_COLUMNS)
    }
    return (
        points_df.withColumn(
            "distances",
            F.expr(f"CAST(array({', '.join(squared_distances)}) AS array<double>)"),
        )
        .withColumn("cluster_id", cluster_id)
        .withColumns(centroid_columns)
        .drop("distances")
    )
