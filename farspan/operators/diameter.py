"""Exact and approximate diameter (largest pairwise distance) of a vector frame."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, explode, least, lit, when

from farspan.limits import require_positive
from farspan.operators.distances import find_farthest_per_probe
from farspan.operators.hull import planar_diameter
from farspan.operators.pairs import farthest_pair, pair_statistics
from farspan.operators.sampling import sample_points
from farspan.operators.traversal import k_center, k_center_from_starts
from farspan.plans.cluster import run_concurrently
from farspan.plans.hulls import hull_vertices
from farspan.points import dimension, planar_to_vectors, project_xy


def diameter_exact(points: DataFrame, n_points: int | None = None) -> DataFrame:
    """Return one row with ``n_points`` and ``diameter`` (0 for one point, null for empty input).

    Planar points need a single scan to build their convex hull. In higher dimensions, pairs are
    compared in tiles. Pass ``n_points``, if known, to avoid a count.
    """
    if dimension(points) == 2:
        return planar_diameter(project_xy(points)).select("n_points", "diameter")
    n_points = points.count() if n_points is None else n_points
    return farthest_pair(points, n_points).agg(
        lit(n_points).cast("bigint").alias("n_points"),
        coalesce(F.max("dist"), lit(0.0 if n_points else None)).alias("diameter"),
    )


def diameter_two_approx(points: DataFrame, k: int, seed: int) -> DataFrame:
    """Sample ``k`` points and find the point farthest from each.

    Returns ``rnk``, ``sample_id``, ``far_id`` and ``dist``. The largest such distance,
    ``diameter``, is at least half the true diameter.
    """
    farthest = find_farthest_per_probe(
        sample_points(points.select("id", "v"), k, seed), points
    )
    diameter = F.max("dist").over(Window.partitionBy()).alias("diameter")
    return farthest.select(
        "rnk", col("id").alias("sample_id"), "far_id", "dist", diameter
    )


def diameter_k_center(points: DataFrame, k_values: Sequence[int]) -> DataFrame:
    """Bound the diameter using farthest-first centers, for each ``k`` in ``k_values``.

    The true diameter lies between the centers' ``diameter`` and ``upper_bound``. The centers for a
    smaller k are a prefix of those for a larger k, so a single traversal is enough.
    """
    require_positive(k=min(k_values))
    k_col = explode(lit(sorted(set(k_values))).cast("array<bigint>")).alias("k")
    centers = (
        k_center(points, max(k_values)).select("*", k_col).filter(col("rnk") < col("k"))
    )
    with_radius = centers.withColumn(
        "radius", F.min("radius").over(Window.partitionBy("k"))
    )
    diameter = col("diameter")
    radius = col("radius")
    return pair_statistics(with_radius, ["k", "radius"], at_most=max(k_values)).select(
        "k",
        col("n_points").alias("n_centers"),
        diameter,
        radius,
        least(when(col("k") > 1, 2 * diameter), diameter + 2 * radius).alias(
            "upper_bound"
        ),
    )


def diameter_report(
    points: DataFrame, k: int, seed: int, n_points: int | None = None
) -> DataFrame:
    """Return one row comparing the exact diameter with the sampled and k-center estimates.

    The traversal begins at a random point, whose coordinates are given as ``start``. Every method
    uses all points. The estimates only make sense for ``k`` up to the square root of the number of
    points, and a larger ``k`` raises ``ValueError``. Pass ``n_points``, if known, to avoid a count.
    """
    require_positive(k=k)
    points = points.select("id", "v")
    n_points = points.count() if n_points is None else n_points
    if k * k > n_points:
        raise ValueError(
            f"k must not exceed the square root of the {n_points} points, got {k}"
        )
    sample = sample_points(points, k, seed, n_points)
    start = sample.filter(col("rnk") == 0).withColumnRenamed("rnk", "trial")

    def compute_k_center_diameter() -> float:
        centers = k_center_from_starts(points, k, start, n_points)
        return pair_statistics(centers, at_most=k).first().diameter

    def compute_exact_and_sampled() -> tuple[float, float]:
        if dimension(points) == 2:
            # The farthest point is always a hull vertex, so one hull scan gives both results.
            exact_df = hull_vertices(project_xy(points))
            candidates = planar_to_vectors(exact_df)
        else:
            exact_df = diameter_exact(points, n_points)
            candidates = points
        farthest = (
            find_farthest_per_probe(sample, candidates).orderBy(desc("dist")).first()
        )
        return exact_df.first().diameter, farthest.dist

    k_center_diameter, (exact, sampled) = run_concurrently(
        points.sparkSession, compute_k_center_diameter, compute_exact_and_sampled
    )
    return start.select(
        lit(n_points).cast("bigint").alias("n_points"),
        lit(k).cast("bigint").alias("k"),
        lit(exact).alias("exact_diameter"),
        lit(sampled).alias("sampled_diameter"),
        col("v").alias("start"),
        lit(k_center_diameter).alias("k_center_diameter"),
    )
