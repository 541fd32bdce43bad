"""Segment senders by their package weight distribution using k-means."""

from math import dist

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, desc, expr, least

from freightflow.sources.scratch import save
from freightflow.sources.storage import Storage
from freightflow.sources.stored import StoredTable

# The upper bounds of the classes are the standard package weights.
WEIGHT_CLASSES = {
    "tiny": "weight <= 1",
    "small": "weight BETWEEN 2 AND 5",
    "medium": "weight BETWEEN 6 AND 10",
    "large": "weight > 10",
}
CONVERGENCE_TOLERANCE = 0.002

Profile = tuple[float, ...]


def segments_table(storage: Storage) -> StoredTable:
    """Return the table holding the size and mean profile of each segment."""
    profile_schema = ", ".join(f"{name} double" for name in WEIGHT_CLASSES)
    return storage.table(
        "origin_segments", f"segment bigint, n_origins bigint, {profile_schema}"
    )


def weight_profiles(shipments: DataFrame) -> DataFrame:
    """Compute each origin's share of packages in each weight class."""
    packages = shipments.selectExpr(
        "origin", "explode(packages.weight) AS weight"
    ).where("origin IS NOT NULL AND weight >= 0")
    return packages.groupBy("origin").agg(
        *(
            expr(f"count_if({predicate}) / count(*) AS {name}")
            for name, predicate in WEIGHT_CLASSES.items()
        )
    )


def fit_centroids(profiles: DataFrame) -> list[Profile]:
    """Run Lloyd's algorithm, initialized with a one-hot profile per class so that results are deterministic.

    An empty cluster's centroid is reset to the profile farthest from its nearest centroid. All segments
    are therefore used whenever there are enough distinct profiles.
    """
    centroids = [
        tuple(float(name == seed_class) for name in WEIGHT_CLASSES)
        for seed_class in WEIGHT_CLASSES
    ]
    while True:
        assigned = profiles.withColumn("nearest", _nearest_centroid(centroids))
        means = {
            row[0]: tuple(row[1:])
            for row in assigned.groupBy("nearest.segment")
            .avg(*WEIGHT_CLASSES)
            .collect()
        }
        empty_segments = [
            segment for segment in range(1, len(centroids) + 1) if segment not in means
        ]
        if empty_segments:
            farthest = (
                assigned.where("nearest.distance > 0")
                .orderBy(desc("nearest.distance"), *WEIGHT_CLASSES)
                .first()
            )
            if farthest is None:
                return centroids
            centroids[empty_segments[0] - 1] = tuple(
                farthest[name] for name in WEIGHT_CLASSES
            )
        elif all(
            dist(mean, centroids[segment - 1]) <= CONVERGENCE_TOLERANCE
            for segment, mean in means.items()
        ):
            return centroids
        else:
            centroids = [means[segment] for segment in sorted(means)]


def _nearest_centroid(centroids: list[Profile]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its 1-based ``segment``."""
    candidates = []
    for segment, centroid in enumerate(centroids, start=1):
        distance_sql = " + ".join(
            f"pow({name} - {share!r}D, 2)"
            for name, share in zip(WEIGHT_CLASSES, centroid)
        )
        candidates.append(
            expr(f"struct({distance_sql} AS distance, {segment}L AS segment)")
        )
    return least(*candidates)


def segment_origins(storage: Storage) -> DataFrame:
    """Return each origin's profile and ``segment``, and store each segment's mean profile."""
    profiles = save(weight_profiles(storage.read("shipments"))).frame
    segmented = profiles.withColumn(
        "segment", _nearest_centroid(fit_centroids(profiles))["segment"]
    )
    means = [avg(name).alias(name) for name in WEIGHT_CLASSES]
    segments_table(storage).replace(
        segmented.groupBy("segment").agg(expr("count(*) AS n_origins"), *means)
    )
    return segmented


def cluster_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster senders into four segments, from mostly tiny to mostly large packages."""
    return segment_origins(Storage.scratch(spark, data_dir))
