"""Point jobs: load the space-separated points, vector forms, k-means and cluster quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastekit.operators import cluster
from tastekit.runtime import output_dir, read_table, write_table
from tastekit.sources.points import parse_point_lines


# Reference SQL (DuckDB dialect) over the raw tables, each a view named as its table.
# Tests run it beside the Spark jobs; it states what the jobs return, not how they run.

POINTS_SQL = r"""
WITH p AS (SELECT line_id, string_split(line, ' ') AS f FROM point_lines)
SELECT line_id, [TRY_CAST(f[1] AS DOUBLE), TRY_CAST(f[2] AS DOUBLE), TRY_CAST(f[3] AS DOUBLE)] AS features
FROM p
WHERE len(f) = 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f[2], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND regexp_full_match(f[3], '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
  AND isfinite(TRY_CAST(f[1] AS DOUBLE)) AND isfinite(TRY_CAST(f[2] AS DOUBLE))
  AND isfinite(TRY_CAST(f[3] AS DOUBLE))
"""

POINT_VECTORS_SQL = f"""
WITH p AS ({POINTS_SQL}),
nz AS (SELECT line_id, features,
              CAST(list_filter([0, 1, 2], lambda i: features[i + 1] <> 0) AS INTEGER[]) AS indices
       FROM p)
SELECT line_id, features AS dense, 3 AS size, indices,
       list_transform(indices, lambda i: features[i + 1]) AS "values"
FROM nz
"""

ASSIGNED_POINTS_SQL = f"""
WITH p AS ({POINTS_SQL}),
c AS (SELECT list(features ORDER BY line_id) AS centres FROM (SELECT * FROM p ORDER BY line_id LIMIT 2)),
d AS (
  SELECT line_id,
         ((0.0 + (features[1] - centres[1][1]) * (features[1] - centres[1][1]))
               + (features[2] - centres[1][2]) * (features[2] - centres[1][2]))
               + (features[3] - centres[1][3]) * (features[3] - centres[1][3]) AS d0,
         ((0.0 + (features[1] - centres[2][1]) * (features[1] - centres[2][1]))
               + (features[2] - centres[2][2]) * (features[2] - centres[2][2]))
               + (features[3] - centres[2][3]) * (features[3] - centres[2][3]) AS d1
  FROM p, c
)
SELECT line_id, CASE WHEN d1 < d0 THEN 1 ELSE 0 END AS cluster_id,
       CASE WHEN d1 < d0 THEN d1 ELSE d0 END AS sq_dist
FROM d
"""

CLUSTER_QUALITY_SQL = f"""
SELECT count(*) AS n_points, sum(sq_dist) AS inertia, sum(sq_dist) / nullif(count(*), 0) AS variance
FROM ({ASSIGNED_POINTS_SQL})
"""

K = 2
MAX_ITER = 10
SEED = 42


def point_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid points, as a lazy plan."""
    return parse_point_lines(read_table(spark, data_dir, "point_lines")).valid


def load_points(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write valid points and the quarantined lines; return the points table."""
    parsed = parse_point_lines(read_table(spark, data_dir, "point_lines"))
    out = output_dir(spark, out_dir, "points")
    return parsed.write(f"{out}/points").valid


def point_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense and sparse forms of every point."""
    return cluster.point_vectors(point_rows(spark, data_dir))


def _given_centres(points: DataFrame) -> list[list[float]]:
    return cluster.first_points_as_centres(points, K, "line_id")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest of the two first points for every point, with the squared distance."""
    points = point_rows(spark, data_dir)
    return cluster.assign_clusters(points, _given_centres(points)).select("line_id", "cluster_id", "sq_dist")


def cluster_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inertia and within-cluster variance for the two first points as centres."""
    points = point_rows(spark, data_dir)
    return cluster.cluster_quality(cluster.assign_clusters(points, _given_centres(points)))


def _fitted(spark: SparkSession, data_dir: str):
    points = point_rows(spark, data_dir).persist()
    try:
        _, centres = cluster.fit_kmeans(points, K, MAX_ITER, SEED)
    finally:
        points.unpersist()
    return point_rows(spark, data_dir), centres


def kmeans_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit two-cluster k-means; each centre with its member count and summed squared distance."""
    points, centres = _fitted(spark, data_dir)
    return cluster.cluster_members(cluster.assign_clusters(points, centres), centres)


def kmeans_fit_quality(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit k-means, write the point assignments, and report inertia and variance.

    Inertia is recomputed from the final centres over the written assignments.
    """
    points, centres = _fitted(spark, data_dir)
    assigned = cluster.assign_clusters(points, centres).select("line_id", "cluster_id", "sq_dist")
    written = write_table(assigned, output_dir(spark, out_dir, "kmeans"), "assignments")
    centres_lit = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centres])
    return cluster.cluster_quality(written).select("n_points", centres_lit.alias("centers"), "inertia", "variance")
