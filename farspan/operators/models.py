"""Centroids, k-means and principal planes fitted to a vector DataFrame."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from farspan.kernels.distance import TargetBlock
from farspan.kernels.tables import to_vector_matrix
from farspan.operators.distances import nearest_center
from farspan.operators.hull import planar_diameter
from farspan.plans.arrow import create_local_df, map_tables, build_schema
from farspan.plans.broadcast import collect_if_small
from farspan.plans.cluster import cached, checkpoint_df
from farspan.plans.summaries import sum_over_points
from farspan.points import dimension, vector_column


def centroids(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute each group's coordinate-wise mean ``v`` and its ``n_points``."""
    dim = dimension(points)
    mean = expr(f"array({', '.join(f'avg(get(v, {axis}))' for axis in range(dim))})")
    return points.groupBy(*by).agg(
        vector_column(mean, dim), count("*").alias("n_points")
    )


def nearest_centroid_labels(points: DataFrame, class_means: DataFrame) -> DataFrame:
    """Assign each point the ``predicted_label`` of its nearest class mean (smallest on ties)."""
    predictions = nearest_center(
        points, class_means.select("label", "v"), tie_break="label"
    )
    return predictions.withColumnRenamed("center_label", "predicted_label")


def k_means(points: DataFrame, initial_centers: DataFrame, n_steps: int) -> DataFrame:
    """Run up to ``n_steps`` iterations of Lloyd's algorithm, starting from a traversal's centers.

    Ties go to the lowest ``cluster_no``, and an empty cluster keeps its center. Returns each final
    ``center`` with its ``n_points`` and ``cost``, the sum of squared distances. Each iteration
    scans the cached points once, and tasks emit only partial sums. If there are too many centers
    to broadcast, they remain a DataFrame and are compared with the points block by block.
    """
    spark = points.sparkSession
    schema = "cluster_no bigint, center array<double>, n_points bigint, cost double"
    local_centers = collect_if_small(initial_centers.select("rnk", "v"))
    if local_centers is None:
        return _k_means_in_blocks(points, initial_centers.select("rnk", "v"), n_steps)
    if len(local_centers) == 0:
        return create_local_df(spark, [], schema)
    local_centers = local_centers.sort_by("rnk")
    centers = to_vector_matrix(local_centers)
    with cached(points.select("id", "v")) as cached_points:
        for step in range(n_steps + 1):
            sums, sizes, costs = _compute_cluster_sums(cached_points, centers)
            new_centers = np.where(
                sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centers
            )
            if step == n_steps or np.array_equal(new_centers, centers):
                break
            centers = new_centers
    rows = zip(
        local_centers["rnk"].to_pylist(),
        centers.tolist(),
        map(int, sizes),
        costs.tolist(),
    )
    return create_local_df(spark, list(rows), schema)


def _k_means_in_blocks(
    points: DataFrame, centers: DataFrame, n_steps: int
) -> DataFrame:
    def assign_clusters(centers: DataFrame) -> DataFrame:
        assignments = nearest_center(points, centers, keep=["v"], tie_break="rnk")
        return assignments.withColumnRenamed("center_rnk", "rnk")

    for _ in range(n_steps):
        means = centroids(assign_clusters(centers), ["rnk"]).select(
            "rnk", col("v").alias("mean")
        )
        with_means = checkpoint_df(centers.join(means, "rnk", "left"))
        if with_means.filter("mean != v").isEmpty():
            break
        centers = with_means.select(
            "rnk", vector_column(coalesce("mean", "v"), dimension(points))
        )
    cluster_stats = (
        assign_clusters(centers).groupBy("rnk").agg(count("*"), F.sum(F.pow("dist", 2)))
    )
    clusters = centers.join(cluster_stats, "rnk", "left").toDF(
        "cluster_no", "center", "n_points", "cost"
    )
    return clusters.fillna({"n_points": 0, "cost": 0.0})


def _compute_cluster_sums(
    points: DataFrame, centers: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return each cluster's coordinate sums, point count and sum of squared distances."""
    k, dim = centers.shape

    def compute_partial_sums(matrix: np.ndarray) -> np.ndarray:
        cluster, dist = TargetBlock(centers).closest(matrix)
        return np.concatenate(
            [np.bincount(cluster, weights, k) for weights in (*matrix.T, None, dist**2)]
        )

    totals = sum_over_points(points, compute_partial_sums)
    totals = np.zeros((dim + 2, k)) if totals is None else totals.reshape(dim + 2, k)
    return totals[:dim].T, totals[dim], totals[dim + 1]


def principal_plane_diameter(points: DataFrame) -> DataFrame:
    """Compare projections onto the top two principal components and the first two coordinates.

    Returns one row with ``n_points``, the explained variance ratio ``variance_share``, and the
    exact diameter of each projection, ``plane_diameter`` and ``xy_diameter``. Both are lower
    bounds on the full diameter. One scan fits the plane and another computes both hulls.
    """
    first_row = points.select("v").first()
    if first_row is None:
        schema = "n_points bigint, variance_share double, plane_diameter double, xy_diameter double"
        return create_local_df(points.sparkSession, [(0, None, None, None)], schema)
    # Compute moments relative to one of the points to avoid precision loss on data far from zero.
    origin = np.array(first_row.v)
    if len(origin) < 2:
        raise ValueError("a plane needs vectors of at least two dimensions")

    def compute_moments(matrix: np.ndarray) -> np.ndarray:
        augmented = np.column_stack([np.ones(len(matrix)), matrix - origin])
        return (augmented.T @ augmented).ravel()

    totals = sum_over_points(points, compute_moments).reshape(len(origin) + 1, -1)
    n_points, sums = totals[0, 0], totals[0, 1:]
    variances, axes = np.linalg.eigh(totals[1:, 1:] - np.outer(sums, sums) / n_points)
    variance_share = (
        min(1.0, variances[-2:].sum() / variances.sum())
        if variances.sum() > 0
        else None
    )

    def project(table: pa.Table) -> pa.Table:
        matrix = to_vector_matrix(table)
        x, y = np.vstack([(matrix - origin) @ axes[:, -2:], matrix[:, :2]]).T
        return pa.table({"learned": np.arange(len(x)) < len(matrix), "x": x, "y": y})

    projection_schema = build_schema(points, [], "learned boolean, x double, y double")
    projections = map_tables(points.select("v"), project, projection_schema)
    is_principal = col("learned")
    diameter = col("diameter")
    return planar_diameter(projections, ["learned"]).agg(
        F.max("n_points").alias("n_points"),
        lit(variance_share).cast("double").alias("variance_share"),
        F.max(when(is_principal, diameter)).alias("plane_diameter"),
        F.max(when(~is_principal, diameter)).alias("xy_diameter"),
    )
