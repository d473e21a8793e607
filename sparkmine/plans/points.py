"""Clustering and principal-direction jobs over the ``points`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkmine.operators import clustering as cl
from sparkmine.sources.tables import read_table

# Transform P of the Mahalanobis-type metric d(p, c) = (p - c)' inv(P'P) (p - c).
METRIC_TRANSFORM = [[10.0, 0.5], [-10.0, 0.25]]
METRIC = cl.metric_from_transform(METRIC_TRANSFORM)
# Fixed centroids 0..4 of the assignment job.
FIXED_CENTROIDS = [(10.0, 10.0), (-10.0, -10.0), (2.0, 2.0), (3.0, 3.0), (-3.0, -3.0)]
N_CLUSTERS = 5


def _dist_sql(cx: float, cy: float) -> str:
    (m00, m01), (m10, m11) = METRIC
    dx, dy = f"(x - ({cx!r}))", f"(y - ({cy!r}))"
    return f"({dx} * ({m00!r} * {dx} + {m01!r} * {dy}) + {dy} * ({m10!r} * {dx} + {m11!r} * {dy}))"


ASSIGN_CLUSTERS_SQL = f"""
WITH p AS (SELECT point_id, x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL),
d AS (SELECT point_id, unnest([{", ".join(f"{{'distance': {_dist_sql(cx, cy)}, 'cluster': {i}}}"
                                          for i, (cx, cy) in enumerate(FIXED_CENTROIDS))}]) AS s FROM p)
SELECT point_id, CAST(arg_min(s.cluster, (s.distance, s.cluster)) AS INTEGER) AS cluster,
       min(s.distance) AS distance
FROM d GROUP BY point_id
"""

POINTS_COVARIANCE_SQL = """
SELECT CAST(count(*) AS BIGINT) AS n,
       CASE WHEN count(*) >= 2 THEN var_samp(x) END AS var_x,
       CASE WHEN count(*) >= 2 THEN covar_samp(x, y) END AS cov_xy,
       CASE WHEN count(*) >= 2 THEN var_samp(y) END AS var_y
FROM points WHERE x IS NOT NULL AND y IS NOT NULL
"""

STANDARDIZED_POINTS_SQL = """
WITH p AS (SELECT point_id, x, y FROM points WHERE x IS NOT NULL AND y IS NOT NULL),
s AS (SELECT avg(x) AS mx, avg(y) AS my, stddev_pop(x) AS sx, stddev_pop(y) AS sy FROM p)
SELECT point_id, CASE WHEN sx <> 0 THEN (x - mx) / sx END AS zx, CASE WHEN sy <> 0 THEN (y - my) / sy END AS zy
FROM p, s
"""

PRINCIPAL_COMPONENTS_SQL = f"""
WITH c AS ({POINTS_COVARIANCE_SQL}),
e AS (SELECT var_x AS a, cov_xy AS c, var_y AS b,
             (var_x + var_y) / 2 AS mid,
             sqrt(((var_x - var_y) / 2) * ((var_x - var_y) / 2) + cov_xy * cov_xy) AS rad FROM c),
l AS (SELECT 1 AS component, mid + rad AS lam, a, b, c FROM e UNION ALL SELECT 2, mid - rad, a, b, c FROM e),
v AS (SELECT component, lam,
        CASE WHEN c <> 0 THEN c WHEN abs(lam - a) <= abs(lam - b) THEN 1.0 ELSE 0.0 END AS vx,
        CASE WHEN c <> 0 THEN lam - a WHEN abs(lam - a) <= abs(lam - b) THEN 0.0 ELSE 1.0 END AS vy FROM l),
u AS (SELECT component, lam, vx / sqrt(vx * vx + vy * vy) AS ux, vy / sqrt(vx * vx + vy * vy) AS uy FROM v)
SELECT CAST(component AS INTEGER) AS component, lam AS eigenvalue,
       CASE WHEN ux < 0 OR (ux = 0 AND uy < 0) THEN -ux ELSE ux END AS vx,
       CASE WHEN ux < 0 OR (ux = 0 AND uy < 0) THEN -uy ELSE uy END AS vy
FROM u
"""


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "points").select("point_id", "x", "y")


def assign_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest fixed centroid and its squared metric distance, per point."""
    return cl.assign_clusters(cl.complete_points(_points(spark, data_dir)), FIXED_CENTROIDS, METRIC)


def points_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance matrix of the complete points."""
    return cl.covariance(_points(spark, data_dir))


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal directions of the raw points, largest eigenvalue first."""
    return cl.principal_axes(points_covariance(spark, data_dir))


def standardized_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population z-scores of both coordinates."""
    return cl.standardize(cl.complete_points(_points(spark, data_dir)))


def fit_kmeans(spark: SparkSession, data_dir: str):
    """Run the five-cluster metric k-means; returns (centroids, counts, centroids of the last assignment)."""
    return cl.kmeans(_points(spark, data_dir), METRIC, k=N_CLUSTERS)


def kmeans_mahalanobis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final centroids of the metric k-means with member counts of the last assignment."""
    cents, counts, _ = fit_kmeans(spark, data_dir)
    rows = [(i, float(cx), float(cy), int(n)) for i, ((cx, cy), n) in enumerate(zip(cents, counts))]
    return spark.createDataFrame(rows, "cluster int, cx double, cy double, n_points bigint")


def kmeans_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """``point_id, cluster`` of the last k-means assignment."""
    _, _, used = fit_kmeans(spark, data_dir)
    return cl.assign_clusters(cl.complete_points(_points(spark, data_dir)), used, METRIC).select("point_id", "cluster")


def write_kmeans_assignments(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Job: write each point's final k-means cluster as Parquet."""
    kmeans_assignments(spark, data_dir).write.mode("errorifexists").parquet(out_path)


def cluster_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """First principal direction of each k-means cluster after standardizing it."""
    assigned = kmeans_assignments(spark, data_dir)
    pts = cl.complete_points(_points(spark, data_dir)).join(assigned, "point_id")
    sizes = pts.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    z = cl.standardize(pts, by="cluster").select("cluster", F.col("zx").alias("x"), F.col("zy").alias("y"))
    cov = cl.covariance(z, by="cluster").join(sizes.where(F.col("size") >= 2), "cluster", "left_semi")
    axes = cl.principal_axes(cov, keep=["cluster"])
    return axes.where(F.col("component") == 1).select("cluster", "vx", "vy")
