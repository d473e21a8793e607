"""Metric k-means, covariance and principal directions of 2-D point tables.

Points are rows ``point_id, x, y``.  Centroids and the metric matrix are small
driver-side parameters that enter the plan as literals, so every step is a
single scan-and-aggregate over the (persisted) points and the plan does not
grow from one iteration to the next.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def metric_from_transform(p: list[list[float]]) -> list[list[float]]:
    """M = inv(P'P) for a 2 x 2 matrix P, by the closed-form inverse."""
    (a, b), (c, d) = p
    g00, g01, g11 = a * a + c * c, a * b + c * d, b * b + d * d
    det = g00 * g11 - g01 * g01
    return [[g11 / det, -g01 / det], [-g01 / det, g00 / det]]


def squared_distance(x: Column, y: Column, cx: float, cy: float, m: list[list[float]]) -> Column:
    """(p - c)' M (p - c) for p = (x, y) and a literal centroid c."""
    dx = x - F.lit(float(cx))
    dy = y - F.lit(float(cy))
    return (dx * (F.lit(m[0][0]) * dx + F.lit(m[0][1]) * dy)
            + dy * (F.lit(m[1][0]) * dx + F.lit(m[1][1]) * dy))


def nearest(x: Column, y: Column, centroids: list[tuple[float, float]], m: list[list[float]]) -> Column:
    """Struct ``(distance, cluster)`` of the nearest centroid; ties go to the lower index."""
    cands = [F.struct(squared_distance(x, y, cx, cy, m).alias("distance"), F.lit(i).alias("cluster"))
             for i, (cx, cy) in enumerate(centroids)]
    return F.least(*cands) if len(cands) > 1 else cands[0]


def assign_clusters(points: DataFrame, centroids: list[tuple[float, float]], m: list[list[float]]) -> DataFrame:
    """``point_id, cluster, distance`` for the nearest literal centroid."""
    near = nearest(F.col("x"), F.col("y"), centroids, m)
    return points.select("point_id", near["cluster"].alias("cluster"), near["distance"].alias("distance"))


def complete_points(points: DataFrame) -> DataFrame:
    """Points with both coordinates present."""
    return points.where(F.col("x").isNotNull() & F.col("y").isNotNull()).select("point_id", "x", "y")


def kmeans(points: DataFrame, m: list[list[float]], k: int = 5, init: list[tuple[float, float]] | None = None,
           max_iter: int = 100, tol: float = 1e-4) -> tuple[list[tuple[float, float]], list[int], list[tuple[float, float]]]:
    """Lloyd's algorithm under the metric ``m``.

    Seeds are ``init`` or the first ``k`` points by ``point_id``.  Each
    iteration is one aggregate over the persisted points.  When the centroids
    move by less than ``tol`` (Frobenius norm) the centroids from before that
    update are kept; an empty cluster keeps its centroid.

    Returns ``(centroids, counts, assigned_with)``: the final centroids, the
    member counts of the last assignment, and the centroids that assignment
    used.
    """
    pts = complete_points(points).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if init is None:
            seeds = pts.orderBy("point_id").limit(k).select("x", "y").collect()
            cents = [(float(r["x"]), float(r["y"])) for r in seeds]
        else:
            cents = [(float(a), float(b)) for a, b in init]
        k = len(cents)
        counts = [0] * k
        used = cents
        for _ in range(max_iter):
            near = nearest(F.col("x"), F.col("y"), cents, m)
            stats = (pts.select(near["cluster"].alias("c"), "x", "y")
                     .groupBy("c").agg(F.avg("x").alias("mx"), F.avg("y").alias("my"), F.count(F.lit(1)).alias("n"))
                     .collect())
            by = {r["c"]: r for r in stats}
            used = cents
            counts = [int(by[i]["n"]) if i in by else 0 for i in range(k)]
            new = [(float(by[i]["mx"]), float(by[i]["my"])) if i in by else cents[i] for i in range(k)]
            shift = math.sqrt(sum((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 for a, b in zip(new, cents)))
            if shift < tol:
                break
            cents = new
        return cents, counts, used
    finally:
        pts.unpersist()


def covariance(points: DataFrame, by: str | None = None) -> DataFrame:
    """``[by,] n, var_x, cov_xy, var_y``: sample (n - 1) moments; null when n < 2."""
    aggs = [F.count(F.lit(1)).alias("n"), F.var_samp("x").alias("var_x"),
            F.covar_samp("x", "y").alias("cov_xy"), F.var_samp("y").alias("var_y")]
    pts = complete_points(points) if by is None else points
    out = pts.groupBy(by).agg(*aggs) if by else pts.agg(*aggs)
    n_ok = F.col("n") >= 2
    return out.select(*([by] if by else []), "n", *[F.when(n_ok, F.col(c)).alias(c) for c in ("var_x", "cov_xy", "var_y")])


def principal_axes(cov: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Eigenvalues and unit eigenvectors of 2 x 2 covariance rows, largest first.

    Closed form per row, so a grouped covariance table yields one set per
    group.  Each step is its own projection over named columns, so the
    generated code stays small instead of repeating the eigenvalue subtree.
    The eigenvector of [[a, c], [c, b]] for eigenvalue lam is (c, lam - a)
    when c != 0, else the axis of the nearer diagonal entry; it is scaled to
    unit length with its first non-zero entry positive.
    """
    keep = keep or []
    a, c, b = F.col("var_x"), F.col("cov_xy"), F.col("var_y")
    half_diff = (a - b) / 2
    base = cov.select(*keep, "var_x", "cov_xy", "var_y", ((a + b) / 2).alias("_mid"),
                      F.sqrt(half_diff * half_diff + c * c).alias("_rad"))
    lams = base.select(*keep, "var_x", "cov_xy", "var_y", F.inline(F.array(
        F.struct(F.lit(1).alias("component"), (F.col("_mid") + F.col("_rad")).alias("eigenvalue")),
        F.struct(F.lit(2).alias("component"), (F.col("_mid") - F.col("_rad")).alias("eigenvalue")))))
    lam = F.col("eigenvalue")
    a_axis = F.abs(lam - a) <= F.abs(lam - b)
    raw = lams.select(*keep, "component", "eigenvalue",
                      F.when(c != 0, c).when(a_axis, F.lit(1.0)).otherwise(F.lit(0.0)).alias("_vx"),
                      F.when(c != 0, lam - a).when(a_axis, F.lit(0.0)).otherwise(F.lit(1.0)).alias("_vy"))
    vx, vy = F.col("_vx"), F.col("_vy")
    unit = raw.select(*keep, "component", "eigenvalue", (vx / F.sqrt(vx * vx + vy * vy)).alias("_ux"),
                      (vy / F.sqrt(vx * vx + vy * vy)).alias("_uy"))
    ux, uy = F.col("_ux"), F.col("_uy")
    flip = F.when((ux < 0) | ((ux == 0) & (uy < 0)), F.lit(-1.0)).otherwise(F.lit(1.0))
    return unit.select(*keep, "component", "eigenvalue", (ux * flip).alias("vx"), (uy * flip).alias("vy"))


def standardize(points: DataFrame, by: str | None = None) -> DataFrame:
    """z-scores with population std, overall or per ``by`` group; zero std gives null."""
    keys = [by] if by else []
    stats = points.groupBy(*keys).agg(F.avg("x").alias("mx"), F.avg("y").alias("my"),
                                      F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"))
    if by:
        joined = points.join(stats, by)
    else:
        s = stats.first()
        joined = points.select("*", *[F.lit(s[c]).cast("double").alias(c) for c in ("mx", "my", "sx", "sy")])
    z = [F.when(F.col(sd) != 0, (F.col(v) - F.col(mn)) / F.col(sd)).alias(out)
         for v, mn, sd, out in (("x", "mx", "sx", "zx"), ("y", "my", "sy", "zy"))]
    return joined.select(*[c for c in points.columns if c not in ("x", "y")], *z)
