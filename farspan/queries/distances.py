"""Queries for distances along sequences, within candidate sets, and to given centers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, signum, struct, to_date

from farspan.functions import geometry
from farspan.operators import distances, estimates, neighbours, pairs
from farspan.plans.sequences import with_adjacent_rows
from farspan.points import project_xy
from farspan.queries import inputs, sql
from farspan.sources.tables import read_table


def _read_vehicle_tracks(spark: SparkSession, folder: str) -> DataFrame:
    """Read pickups with a vehicle and timestamp, adding the vehicle's previous and next pickup."""
    points = inputs.pickups(spark, folder, "vehicle_id", "picked_at")
    valid_df = points.filter(
        col("vehicle_id").isNotNull() & col("picked_at").isNotNull()
    )
    return with_adjacent_rows(valid_df, ["vehicle_id"], ["picked_at", "id"])


_TRACKS_CTE = f"""{sql.PICKUPS_CTE},
tracks AS (
  SELECT id, x, y, lag(id) OVER track AS prev_id, lag(v) OVER track AS o, lead(v) OVER track AS b
  FROM points WHERE vehicle_id IS NOT NULL AND picked_at IS NOT NULL
  WINDOW track AS (PARTITION BY vehicle_id ORDER BY picked_at, id))"""


def euclidean_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the Euclidean and squared distance between each vehicle's consecutive pickups."""
    current = struct("x", "y")
    before = col("before")
    segments = _read_vehicle_tracks(spark, folder).filter(before.isNotNull())
    return segments.select(
        col("id").alias("pickup_id"),
        before["id"].alias("prev_id"),
        geometry.planar_distance(current, before, squared=True).alias("sq_dist"),
        geometry.planar_distance(current, before).alias("dist"),
    )


EUCLIDEAN_DISTANCE_SQL = f"""
WITH {_TRACKS_CTE}
SELECT id AS pickup_id, prev_id, (x - o[1]) * (x - o[1]) + (y - o[2]) * (y - o[2]) AS sq_dist,
       sqrt(sq_dist) AS dist
FROM tracks WHERE prev_id IS NOT NULL"""


def orientation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a vehicle's turn direction at each pickup: left (1), right (-1) or collinear (0)."""
    before, after = col("before"), col("after")
    cross_product = geometry.orientation(before, struct("x", "y"), after)
    turns = _read_vehicle_tracks(spark, folder).filter(
        before.isNotNull() & after.isNotNull()
    )
    return turns.select(
        col("id").alias("pickup_id"),
        cross_product.alias("cross_product"),
        signum(cross_product).try_cast("bigint").alias("turn"),
    )


ORIENTATION_SQL = f"""
WITH {_TRACKS_CTE}
SELECT id AS pickup_id, (x - o[1]) * (b[2] - o[2]) - (y - o[2]) * (b[1] - o[1]) AS cross_product,
       sign(cross_product)::BIGINT AS turn
FROM tracks WHERE o IS NOT NULL AND b IS NOT NULL"""


def pairwise_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance between every pair of vectors within each candidate set."""
    pairs_df = pairs.pairwise_distances(
        inputs.read_collections(spark, folder), ["collection_id"]
    )
    return pairs_df.select("id_a", "id_b", "collection_id", "dist")


PAIRWISE_DISTANCES_SQL = f"""
WITH {sql.FEATURES_CTE}
SELECT a.id AS id_a, b.id AS id_b, a.collection_id, {sql.distance("a.v", "b.v")} AS dist
FROM points a JOIN points b ON a.collection_id = b.collection_id AND a.id < b.id"""


def probe_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from every feature vector to every probe."""
    distances_df = distances.compute_probe_distances(
        inputs.read_features(spark, folder), inputs.read_probes(spark, folder)
    )
    return distances_df.withColumnRenamed("id", "vector_id")


PROBE_DISTANCES_SQL = f"""
WITH {sql.FEATURES_CTE}, {sql.PROBES_CTE}
SELECT p.id AS vector_id, c.id AS probe_id, {sql.distance("p.v", "c.v")} AS dist
FROM points p, centers c"""


def nearest_center_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Find each pickup's nearest depot and the distance to it."""
    points = inputs.read_distinct_pickup_vectors(spark, folder)
    assignments = distances.nearest_center(
        points, inputs.read_depot_vectors(spark, folder)
    )
    return assignments.withColumnRenamed("id", "pickup_id")


NEAREST_CENTER_DISTANCE_SQL = f"""
WITH {sql.PICKUPS_CTE}, {sql.DEPOTS_CTE}, {sql.served()}
SELECT id AS pickup_id, center AS center_id, dist FROM served"""


def farthest_point(spark: SparkSession, folder: str) -> DataFrame:
    """Find the feature vector farthest from its nearest probe, which gives the covering radius."""
    farthest = distances.farthest_point(
        inputs.read_features(spark, folder), inputs.read_probes(spark, folder)
    )
    return farthest.withColumnsRenamed({"id": "vector_id", "center_id": "probe_id"})


FARTHEST_POINT_SQL = f"""
WITH {sql.FEATURES_CTE}, {sql.PROBES_CTE}, {sql.served()}
SELECT id AS vector_id, center AS probe_id, dist
FROM served WHERE dist IS NOT NULL ORDER BY dist DESC, id LIMIT 1"""


def center_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate pickups by nearest depot: count, mean and max distance, and farthest pickup."""
    points = inputs.read_distinct_pickup_vectors(spark, folder)
    coverage = distances.compute_center_coverage(
        points, inputs.read_depot_vectors(spark, folder)
    )
    return coverage.withColumnRenamed("id", "depot_id")


CENTER_COVERAGE_SQL = f"""
WITH {sql.PICKUPS_CTE}, {sql.DEPOTS_CTE}, {sql.served()}
SELECT c.id AS depot_id, count(s.id) AS n_points, avg(dist) AS avg_dist, max(dist) AS max_dist,
       first(s.id ORDER BY dist DESC, s.id) AS farthest_id
FROM centers c LEFT JOIN served s ON s.center = c.id GROUP BY c.id"""


def approx_coverage_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the daily p50, p90 and p99 distance from a pickup to its nearest depot."""
    points = inputs.read_distinct_pickup_vectors(spark, folder, "picked_at")
    valid_df = points.filter(col("picked_at").isNotNull())
    dated_df = valid_df.withColumn("pickup_date", to_date("picked_at"))
    assignments = distances.nearest_center(
        dated_df, inputs.read_depot_vectors(spark, folder), ["pickup_date"]
    )
    return estimates.distance_quantiles(assignments, ["pickup_date"], [50, 90, 99])


def nearest_distance_between_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the distance from each pickup to the nearest point in ``point_lines``."""
    line_points = project_xy(
        inputs.parse_line_points(read_table(spark, folder, "point_lines"), dim=2)
    )
    distances_df = neighbours.nearest_distance(
        inputs.pickups(spark, folder), line_points
    )
    return distances_df.withColumnRenamed("id", "pickup_id")


NEAREST_DISTANCE_BETWEEN_SETS_SQL = f"""
WITH {sql.PICKUPS_CTE}, {sql.parsed_lines_cte("point_lines", 2)},
cover AS (SELECT v[1] AS x, v[2] AS y FROM parsed WHERE reason IS NULL UNION SELECT NULL, NULL)
SELECT id AS pickup_id, sqrt(min((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y))) AS dist
FROM points p, cover c GROUP BY id"""
