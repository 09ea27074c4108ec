"""Behavioural user segmentation with k-means."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    lit,
    sqrt,
    stddev_pop,
    struct,
)

from shoptrail.concurrency import run_concurrently
from shoptrail.storage.scratch import cached
from shoptrail.storage.table import Table

SEGMENTS = 6

# Clustering features. Counts are log-transformed because they are long-tailed.
AXES = {
    "total_events": "log1p(total_events)",
    "total_sessions": "log1p(total_sessions)",
    "total_purchases": "log1p(total_purchases)",
    "distinct_categories": "log1p(distinct_categories)",
    "recency_days": "recency_days",
    "weekend_ratio": "weekend_ratio",
    "morning_ratio": "morning_ratio",
}


def centroids_table(model_dir: str) -> Table:
    """Return the table of segment sizes and centroids, with each feature mean as a z-score."""
    fields = ", ".join(f"{name} double" for name in AXES)
    return Table(
        f"{model_dir}/centres", f"segment int, users bigint, {fields}", max_files=1
    )


def segment_users(
    features: DataFrame, model_dir: str, num_segments: int = SEGMENTS, num_runs: int = 3
) -> Table:
    """Cluster users and write the centroids and each user's ``segment`` and centroid ``distance``.

    K-means only finds a local optimum, so the best of ``num_runs`` runs is kept.
    """
    spark = features.sparkSession
    with cached(
        _standardize_features(features.filter(col("user_id").isNotNull()))
    ) as points:
        # Spark's k-means fails unless there are at least two distinct points.
        if points.filter(" OR ".join(f"{name} != 0" for name in AXES)).count() == 0:
            assignments = points.withColumn("segment", lit(0))
        else:
            kmeans = partial(
                KMeans, k=num_segments, predictionCol="segment", maxIter=100, tol=0.01
            )
            fits = [partial(kmeans(seed=seed).fit, points) for seed in range(num_runs)]
            best = min(
                run_concurrently(spark, fits),
                key=lambda model: model.summary.trainingCost,
            )
            assignments = best.transform(points)

        means = [avg(name).alias(name) for name in AXES]
        segment_stats = assignments.groupBy("segment").agg(
            count("*").alias("users"), *means
        )
        centroids = centroids_table(model_dir).overwrite(segment_stats).read(spark)

        squared_diffs = [(assignments[name] - centroids[name]) ** 2 for name in AXES]
        # Safe to broadcast: the centroids table has one row per segment.
        with_centroids = assignments.join(broadcast(centroids), "segment")
        table = Table(
            f"{model_dir}/users", "user_id bigint, segment int, distance double"
        )
        return table.overwrite(
            with_centroids.withColumn("distance", sqrt(sum(squared_diffs)))
        )


def _standardize_features(features: DataFrame) -> DataFrame:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    raw = features.selectExpr(
        "user_id", *[f"{sql} AS {name}" for name, sql in AXES.items()]
    )
    stats = raw.agg(*[struct(avg(name), stddev_pop(name)) for name in AXES]).first()
    scaled = {
        name: (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(AXES, stats)
    }
    assembler = VectorAssembler(inputCols=list(AXES), outputCol="features")
    return assembler.transform(raw.withColumns(scaled))
