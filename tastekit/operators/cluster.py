"""Euclidean k-means and nearest-centre assignment over array<double> points.

Centres are model-sized (k vectors), so they travel to the executors inside
the expression as a literal array; the distance to every centre and the
choice of the nearest one are JVM array functions evaluated per row, with
no join and no Python.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fit_kmeans(points: DataFrame, k: int = 2, max_iter: int = 10, seed: int = 42,
               features: str = "features") -> tuple[KMeansModel, list[list[float]]]:
    """Fit k-means from random starting centres; returns the model and its centres."""
    vectors = points.select(array_to_vector(features).alias("features"))
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="random", featuresCol="features").fit(vectors)
    return model, [[float(x) for x in c] for c in model.clusterCenters()]


def _centres_literal(centres: list[list[float]]) -> Column:
    return F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres]).cast("array<array<double>>")


def nearest_centre(features: Column | str, centres: list[list[float]]) -> Column:
    """A struct ``(sq_dist, cluster_id)`` of the nearest centre; ties go to the lower id."""
    f = F.col(features) if isinstance(features, str) else features
    lit_centres = _centres_literal(centres)
    dists = F.transform(
        lit_centres,
        lambda c, i: F.struct(
            F.aggregate(F.zip_with(f, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x)
            .alias("sq_dist"),
            i.alias("cluster_id"),
        ),
    )
    return F.array_min(dists)


def assign_clusters(points: DataFrame, centres: list[list[float]], features: str = "features") -> DataFrame:
    """Add ``cluster_id`` (int) and ``sq_dist`` (squared Euclidean distance) to each point."""
    near = nearest_centre(features, centres)
    return points.withColumn("_near", near).select(
        "*", F.col("_near.cluster_id").cast("int").alias("cluster_id"), F.col("_near.sq_dist").alias("sq_dist")
    ).drop("_near")


def cluster_quality(assigned: DataFrame) -> DataFrame:
    """One row: ``n_points``, ``inertia`` (sum of squared distances), ``variance`` (inertia / n)."""
    return assigned.agg(
        F.count(F.lit(1)).alias("n_points"),
        F.sum("sq_dist").alias("inertia"),
        F.try_divide(F.sum("sq_dist"), F.count(F.lit(1))).alias("variance"),
    ).select(
        F.col("n_points").cast("bigint"),
        F.coalesce(F.col("inertia"), F.lit(0.0)).alias("inertia"),
        F.col("variance").cast("double"),
    )


def cluster_members(assigned: DataFrame, centres: list[list[float]]) -> DataFrame:
    """One row per centre: ``cluster_id``, ``center``, ``n_members`` and their ``sse``."""
    spark = assigned.sparkSession
    centre_rows = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster_id int, center array<double>"
    )
    stats = assigned.groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n_members"), F.sum("sq_dist").alias("sse")
    )
    return centre_rows.join(stats, "cluster_id", "left").select(
        "cluster_id", "center",
        F.coalesce("n_members", F.lit(0)).cast("bigint").alias("n_members"),
        F.coalesce("sse", F.lit(0.0)).cast("double").alias("sse"),
    )


def first_points_as_centres(points: DataFrame, k: int = 2, order: str = "line_id") -> list[list[float]]:
    """The features of the ``k`` points with the smallest ``order`` values (a global top-k)."""
    rows = points.orderBy(order).select("features").limit(k).collect()
    return [[float(x) for x in r["features"]] for r in rows]


def point_vectors(points: DataFrame, features: str = "features") -> DataFrame:
    """Dense and sparse forms of each point: ``dense``, ``size``, ``indices``, ``values``.

    ``indices`` are the ascending 0-based positions of the non-zero values.
    """
    f = F.col(features)
    positions = F.filter(F.sequence(F.lit(0), F.size(f) - 1), lambda i: F.element_at(f, i + 1) != 0)
    return points.select(
        "line_id",
        f.alias("dense"),
        F.size(f).cast("int").alias("size"),
        positions.cast("array<int>").alias("indices"),
        F.filter(f, lambda x: x != 0).alias("values"),
    )
