"""Queries for farthest-first centers and the clusters and models initialized from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farspan.jobs import clustering
from farspan.operators import (
    centers,
    distances,
    estimates,
    frequency,
    outliers,
    silhouette,
    traversal,
)
from farspan.plans.broadcast import materialize
from farspan.plans.cluster import fresh_folder
from farspan.queries import inputs, sql

_ALL_POINTS = "SELECT 0 AS g, id, v FROM points"


def _bucketed_points_sql(n_buckets: int) -> str:
    return (
        f"SELECT (id % {n_buckets} + {n_buckets}) % {n_buckets} AS g, id, v FROM points"
    )


def k_center(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 feature vectors as farthest-first centers, with the covering radius after each."""
    centers_df = traversal.k_center(inputs.read_features(spark, folder), 10)
    return centers_df.select("rnk", col("id").alias("vector_id"), "radius")


K_CENTER_SQL = f"""
WITH RECURSIVE {sql.FEATURES_CTE}, {sql.traversal_cte("centers", _ALL_POINTS, 10)}
SELECT rnk, id AS vector_id, radius FROM centers"""


def k_center_until_radius(spark: SparkSession, folder: str) -> DataFrame:
    """Select farthest-first centers until every pickup is within 0.25 of a center."""
    centers_df = traversal.k_center(
        inputs.read_pickup_vectors(spark, folder), k=None, radius=0.25
    )
    return centers_df.select("rnk", col("id").alias("pickup_id"), "radius")


K_CENTER_UNTIL_RADIUS_SQL = f"""
WITH RECURSIVE {sql.PICKUPS_CTE}, {sql.traversal_cte("centers", _ALL_POINTS, None, radius=0.25)}
SELECT rnk, id AS pickup_id, radius FROM centers"""


def extend_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 new depot locations, each at the pickup farthest from its nearest depot so far."""
    depots = inputs.read_depot_vectors(spark, folder)
    new_centers = traversal.k_center(
        inputs.read_pickup_vectors(spark, folder), 10, given=depots
    )
    return new_centers.select("rnk", *inputs.pickup_columns(), "radius")


EXTEND_CENTERS_SQL = f"""
WITH RECURSIVE {sql.PICKUPS_CTE}, {sql.DEPOTS_CTE}, {sql.served()},
gaps AS (SELECT 0 AS g, id, v, coalesce(dist, 'inf') AS dist FROM points JOIN served USING (id)),
{sql.traversal_cte("added", "FROM gaps", 10, gap="dist")}
SELECT rnk, id AS pickup_id, v[1] AS x, v[2] AS y, radius FROM added"""


def k_center_random_start(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 pickup centers from each of 4 random starts and flag the best trial."""
    points = inputs.read_pickup_vectors(spark, folder)
    trials = centers.run_k_center_trials(points, k=10, n_trials=4, seed=inputs.SEED)
    return trials.select("trial", "rnk", col("id").alias("pickup_id"), "radius", "best")


def k_center_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Select 40 pickup centers by saving a run of 15 and resuming from it."""
    points = inputs.read_pickup_vectors(spark, folder)
    path = fresh_folder(spark, "centers")
    clustering.resume_k_center(points, path, k=15)
    centers_df = clustering.resume_k_center(points, path, k=40)
    return centers_df.select("rnk", col("id").alias("pickup_id"), "gap")


K_CENTER_RESUME_SQL = f"""
WITH RECURSIVE {sql.PICKUPS_CTE}, {sql.traversal_cte("centers", _ALL_POINTS, 40)}
SELECT rnk, id AS pickup_id, CASE WHEN rnk > 0 THEN gap END AS gap FROM centers"""


def k_center_two_round(spark: SparkSession, folder: str) -> DataFrame:
    """Select 100 centers from a 16-bucket coreset, with each center's pickup count and radius."""
    centers_df = centers.k_center_by_coreset(
        inputs.read_pickup_vectors(spark, folder), k=100, n_buckets=16
    )
    points = inputs.read_distinct_pickup_vectors(spark, folder)
    coverage = distances.compute_center_coverage(
        points, materialize(centers_df), tie_break="rnk"
    )
    return coverage.select(
        "rnk", col("id").alias("pickup_id"), "n_points", col("max_dist").alias("radius")
    )


K_CENTER_TWO_ROUND_SQL = f"""
WITH RECURSIVE {sql.PICKUPS_CTE}, {sql.traversal_cte("coreset", _bucketed_points_sql(16), 100)},
{sql.traversal_cte("centers", "SELECT 0 AS g, id, v FROM coreset", 100)}, {sql.served(key="rnk")}
SELECT rnk, c.id AS pickup_id, count(*) AS n_points, max(dist) AS radius
FROM centers c JOIN served ON center = rnk GROUP BY rnk, c.id"""


def k_center_per_depot(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 farthest-first centers from each depot's pickups."""
    points = inputs.read_pickup_vectors(spark, folder, "depot_id").filter(
        col("depot_id").isNotNull()
    )
    centers_df = traversal.k_center_per_group(points, ["depot_id"], 10)
    return centers_df.select("depot_id", "rnk", col("id").alias("pickup_id"), "radius")


K_CENTER_PER_DEPOT_SQL = f"""
WITH RECURSIVE {sql.PICKUPS_CTE},
{sql.traversal_cte("centers", "SELECT depot_id AS g, id, v FROM points WHERE g IS NOT NULL", 10)}
SELECT g AS depot_id, rnk, id AS pickup_id, radius FROM centers"""


def k_center_coreset(spark: SparkSession, folder: str) -> DataFrame:
    """Build and save a coreset of the feature vectors, with 10 centers from each of 16 buckets."""
    points = inputs.read_features(spark, folder)
    output_path = fresh_folder(spark, "coreset")
    coreset = clustering.store_coreset(points, output_path, k=10, n_buckets=16)
    return coreset.select("bucket", "rnk", col("id").alias("vector_id"))


K_CENTER_CORESET_SQL = f"""
WITH RECURSIVE {sql.FEATURES_CTE}, {sql.traversal_cte("coreset", _bucketed_points_sql(16), 10)}
SELECT g AS bucket, rnk, id AS vector_id FROM coreset"""


def k_center_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the feature vectors to 20 centers and save them by cluster."""
    points = inputs.read_features(spark, folder)
    output_path = fresh_folder(spark, "clusters")
    assignments = clustering.store_clusters(points, output_path, k=20)
    return assignments.select(
        col("id").alias("vector_id"), "cluster_no", "center_id", "dist"
    )


K_CENTER_ASSIGN_SQL = f"""
WITH RECURSIVE {sql.FEATURES_CTE}, {sql.traversal_cte("centers", _ALL_POINTS, 20)}, {sql.served(key="rnk")}
SELECT s.id AS vector_id, rnk AS cluster_no, c.id AS center_id, dist
FROM served s JOIN centers c ON center = rnk"""


def cluster_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the labels in each of 10 embedding clusters to assess cluster purity."""
    points = inputs.embeddings(spark, folder, "label")
    labelled = points.filter(col("label").isNotNull())
    assignments = centers.assign_clusters(labelled, traversal.k_center(points, 10))
    counts = frequency.class_counts(assignments, ["center_id"])
    return frequency.mark_most_frequent(counts, ["center_id"])


CLUSTER_CLASS_COUNTS_SQL = f"""
WITH RECURSIVE {sql.EMBEDDINGS_CTE}, {sql.traversal_cte("centers", _ALL_POINTS, 10)},
{sql.served(key="rnk")}
SELECT *, row_number() OVER (PARTITION BY center_id ORDER BY n DESC, label) = 1 AS most_frequent
FROM (SELECT c.id AS center_id, label::BIGINT AS label, count(*) AS n
      FROM points JOIN served USING (id) JOIN centers c ON center = rnk
      WHERE label IS NOT NULL GROUP BY ALL)"""


def approx_cluster_silhouette(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the silhouette score of each of 20 feature vector clusters."""
    points = inputs.read_features(spark, folder)
    centers_df = traversal.k_center(points, 20)
    scores = silhouette.approx_silhouettes(
        centers.assign_clusters(points, centers_df), inputs.SEED
    )
    return centers_df.selectExpr("rnk AS cluster_no", "id AS center_id").join(
        scores, "cluster_no"
    )


def k_center_with_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Select 10 centers that tightly cover 99% of the pickups, treating the rest as outliers."""
    points = inputs.read_pickup_vectors(spark, folder)
    centers_df = outliers.k_center_with_outliers(points, k=10, outlier_share=0.01)
    return centers_df.select(
        "rnk", *inputs.pickup_columns(), "n_points", "n_outliers", "radius"
    )


def doubling_dimension_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the feature vectors' doubling dimension from covering radii of up to 128 centers."""
    return estimates.estimate_doubling_dimension(inputs.read_features(spark, folder))


def kmeans_from_k_center(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save a k-means model on the feature vectors, with 10 clusters and 10 iterations."""
    points = inputs.read_features(spark, folder)
    model_path = fresh_folder(spark, "k-means")
    return clustering.train_k_means(points, model_path, k=10, n_steps=10)


def nearest_centroid_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a label for each unlabelled feature vector from the nearest saved class centroid."""
    points = inputs.read_features(spark, folder, "label")
    model_path = fresh_folder(spark, "centroids")
    return clustering.impute_labels(points, model_path).withColumnRenamed(
        "id", "vector_id"
    )


NEAREST_CENTROID_LABELS_SQL = f"""
WITH {sql.FEATURES_CTE},
centers AS (
  SELECT label, list(mean ORDER BY axis) AS v
  FROM (SELECT label, axis, avg(v[axis]) AS mean
        FROM points, range(1, 33) axes(axis) WHERE label IS NOT NULL GROUP BY ALL)
  GROUP BY label),
{sql.served(key="label", points="(FROM points WHERE label IS NULL)")}
SELECT id AS vector_id, center AS predicted_label, dist FROM served"""
