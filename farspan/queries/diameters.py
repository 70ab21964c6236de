"""Queries for the exact and approximate diameter (maximum pairwise distance) of a point set."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get

from farspan.jobs.diameter import run_diameter_report
from farspan.operators import diameter, estimates, hull, models, pairs
from farspan.plans.cluster import fresh_folder
from farspan.queries import inputs, sql
from farspan.sources.tables import read_table
from farspan.sources.text import write_lines


def diameter_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the diameter job (exact, sampled and 10-center) on ``point_lines`` exported as text."""
    work_dir = fresh_folder(spark, "diameter")
    write_lines(
        read_table(spark, folder, "point_lines"), f"{work_dir}/text", order="line_id"
    )
    return run_diameter_report(
        spark, f"{work_dir}/text", work_dir, k=10, seed=inputs.SEED, dim=2
    ).select(
        "n_points",
        "k",
        "exact_diameter",
        "sampled_diameter",
        get("start", 0).alias("start_x"),
        get("start", 1).alias("start_y"),
        "k_center_diameter",
    )


def diameter_report_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Run the diameter job on ``vector_lines``, with an inferred dimension and no hull pruning."""
    work_dir = fresh_folder(spark, "diameter")
    write_lines(
        read_table(spark, folder, "vector_lines"), f"{work_dir}/text", order="line_id"
    )
    return run_diameter_report(
        spark, f"{work_dir}/text", work_dir, k=10, seed=inputs.SEED
    )


def diameter_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact maximum distance between any two embeddings."""
    return diameter.diameter_exact(inputs.embeddings(spark, folder))


DIAMETER_EXACT_SQL = f"""
WITH {sql.EMBEDDINGS_CTE}
SELECT count(DISTINCT a.id) AS n_points, max({sql.distance("a.v", "b.v")}) AS diameter
FROM points a JOIN points b ON a.id <= b.id"""


def farthest_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Find the two feature vectors that are farthest apart."""
    return pairs.farthest_pair(inputs.read_features(spark, folder))


FARTHEST_PAIR_SQL = f"""
WITH {sql.FEATURES_CTE},
longest AS (
  SELECT a.id AS id_a, b.id AS id_b FROM points a JOIN points b ON a.id < b.id
  ORDER BY list_distance(a.v, b.v) DESC, id_a, id_b LIMIT 1)
SELECT id_a, id_b, {sql.distance("a.v", "b.v")} AS dist
FROM longest JOIN points a ON a.id = id_a JOIN points b ON b.id = id_b"""


def diameter_two_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a 2-approximation of the feature vectors' diameter from 10 random points."""
    return diameter.diameter_two_approx(
        inputs.read_features(spark, folder), 10, inputs.SEED
    )


def diameter_k_center(spark: SparkSession, folder: str) -> DataFrame:
    """Bound the feature vectors' diameter using 2, 4, 10 and 32 farthest-first centers."""
    return diameter.diameter_k_center(
        inputs.read_features(spark, folder), [2, 4, 10, 32]
    )


DIAMETER_K_CENTER_SQL = f"""
WITH RECURSIVE {sql.FEATURES_CTE}, {sql.traversal_cte("centers", "SELECT 0 AS g, * FROM points", 32)},
firsts AS (
  SELECT k AS g, id, v, radius
  FROM centers JOIN (SELECT unnest([2, 4, 10, 32])::BIGINT AS k) ON rnk < k),
{sql.spread("spreads", "FROM firsts")}
SELECT g AS k, n_points AS n_centers, diameter, radius,
       least(2 * diameter, diameter + 2 * radius) AS upper_bound
FROM spreads JOIN (SELECT g, min(radius) AS radius FROM firsts GROUP BY g) USING (g)"""


def diameter_per_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and exact diameter of each vehicle's pickups."""
    points = inputs.pickups(spark, folder, "vehicle_id").filter(
        col("vehicle_id").isNotNull()
    )
    return hull.small_group_diameters(points, ["vehicle_id"]).drop("n_vertices")


DIAMETER_PER_VEHICLE_SQL = f"""
WITH {sql.PICKUPS_CTE}
SELECT vehicle_id, count(DISTINCT a.id) AS n_points, max({sql.distance("a.v", "b.v")}) AS diameter
FROM points a JOIN points b USING (vehicle_id) WHERE a.id <= b.id GROUP BY vehicle_id"""


def enclosing_ball(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the feature vectors' minimum enclosing ball to within 1% of its radius."""
    return estimates.approx_enclosing_ball(
        inputs.read_features(spark, folder), tolerance=0.01
    )


def principal_plane_diameter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the feature vectors' diameter in the principal plane and in their first two axes."""
    return models.principal_plane_diameter(inputs.read_features(spark, folder))


def approx_pair_distance_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of pairwise pickup distances, a measure of spread robust to outliers."""
    points = inputs.read_distinct_pickup_vectors(spark, folder)
    return estimates.approx_pair_distance_quantiles(
        points, [10, 25, 50, 75, 90, 99], inputs.SEED
    )
