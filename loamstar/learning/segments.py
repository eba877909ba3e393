"""User segmentation by activity level using k-means."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_position, avg, count, expr, lit, log1p

from loamstar.analytics.common import count_children
from loamstar.sources.scratch import materialize

NUM_SEGMENTS = 5
MAX_STARTS = 20

COUNT_COLUMNS = ("owned_plants", "plantings", "waterings")


class Segment(NamedTuple):
    number: int
    users: int
    centre: list[float]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the index of the centroid closest to each row's feature vector."""
    distances = ", ".join(
        " + ".join(
            f"pow(log1p({column}) - {coord!r}D, 2)"
            for column, coord in zip(COUNT_COLUMNS, centroid)
        )
        for centroid in centroids
    )
    return expr(
        f"int(array_position(array({distances}), array_min(array({distances})))) - 1"
    )


def _fit_centroids(activity: DataFrame, num_segments: int) -> list[list[float]]:
    """Fit centroids with no empty clusters. Users with identical counts form a single weighted point."""
    points = materialize(
        activity.groupBy(*COUNT_COLUMNS).agg(count("*").alias("users"))
    )
    features = array(*[log1p(column) for column in COUNT_COLUMNS])
    sample = points.select(features).take(num_segments + 1)
    if len(sample) <= num_segments:
        return sorted(centroid for (centroid,) in sample)
    training_data = points.select(array_to_vector(features).alias("features"), "users")
    for seed in range(MAX_STARTS):
        kmeans = KMeans(
            k=num_segments,
            weightCol="users",
            seed=seed,
            initSteps=num_segments,
            maxIter=100,
            tol=0.005,
        )
        centroids = [
            centroid.tolist() for centroid in kmeans.fit(training_data).clusterCenters()
        ]
        if (
            points.select(_nearest_centroid(centroids)).distinct().count()
            == num_segments
        ):
            return centroids
    raise RuntimeError(f"k-means left a segment empty from each of {MAX_STARTS} starts")


def segment_gardeners(
    users: DataFrame,
    owned_plants: DataFrame,
    plantings: DataFrame,
    waterings: DataFrame,
    num_segments: int = NUM_SEGMENTS,
) -> tuple[DataFrame, list[Segment]]:
    """Return each user's ``COUNT_COLUMNS`` and segment, plus the segments numbered by ascending watering activity.

    Counts are log-transformed so that outliers, such as a nursery with automated watering, don't skew the centroids.
    """
    activity = materialize(
        count_children(
            users,
            "user_id",
            **dict(zip(COUNT_COLUMNS, (owned_plants, plantings, waterings))),
        )
    )
    centroids = _fit_centroids(activity, num_segments)
    if not centroids:
        return activity.withColumn("segment", lit(None).cast("long")), []
    cluster = _nearest_centroid(centroids)
    cluster_stats = activity.groupBy(cluster.alias("cluster")).agg(
        count("*").alias("users"),
        array(*[avg(log1p(column)) for column in COUNT_COLUMNS]).alias("centre"),
    )
    sorted_clusters = sorted(cluster_stats.collect(), key=lambda row: row.centre[::-1])
    segment = array_position(lit([row.cluster for row in sorted_clusters]), cluster) - 1
    segments = [
        Segment(index, row.users, row.centre)
        for index, row in enumerate(sorted_clusters)
    ]
    return activity.withColumn("segment", segment), segments
