"""Queries that replay a full table through a streaming job and return the stored output."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get
from pyspark.sql.streaming import StreamingQuery

from farspan.plans.cluster import fresh_folder
from farspan.points import as_planar, as_vectors, planar_to_vectors
from farspan.queries import inputs, sql
from farspan.sources.snapshots import get_latest_snapshot
from farspan.sources.tables import read_table
from farspan.streaming import diameters, ingest, labels, selection
from farspan.streaming.replay import replay
from farspan.streaming.sinks import read_appended_table


def stream_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute running label counts for ``class_lines`` and flag the most frequent label."""
    lines = read_table(spark, folder, "class_lines")
    path = fresh_folder(spark, "counts")
    replay(lines, lambda stream: labels.start_class_counts(stream, path))
    snapshot = get_latest_snapshot(spark, path)
    is_most_frequent = col("label") == snapshot.table("top").select("label").scalar()
    return labels.read_running_counts(snapshot).withColumn(
        "most_frequent", is_most_frequent
    )


STREAM_CLASS_COUNTS_SQL = f"""
WITH {sql.LINE_LABELS_CTE}
SELECT label, count(*) AS n, row_number() OVER (ORDER BY n DESC, label) = 1 AS most_frequent
FROM label_rows GROUP BY label"""


def stream_daily_top_class(spark: SparkSession, folder: str) -> DataFrame:
    """Find the most frequent label per day from lines that arrive out of order."""
    lines = read_table(spark, folder, "class_lines")
    path = fresh_folder(spark, "daily-top")
    replay(lines, lambda stream: labels.start_daily_top_class(stream, path))
    return (
        get_latest_snapshot(spark, path)
        .table("days")
        .withColumnRenamed("day", "landed_date")
    )


STREAM_DAILY_TOP_CLASS_SQL = f"""
WITH {sql.LINE_LABELS_CTE}
SELECT *, (sum(n) OVER (PARTITION BY landed_date))::BIGINT AS n_total
FROM (SELECT landed_at::DATE AS landed_date, label, count(*) AS n FROM label_rows GROUP BY ALL)
QUALIFY row_number() OVER (PARTITION BY landed_date ORDER BY n DESC, label) = 1"""


def stream_point_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest ``point_lines`` and return both the accepted and the quarantined rows."""
    lines = read_table(spark, folder, "point_lines")
    path = fresh_folder(spark, "ingest")
    replay(lines, lambda stream: ingest.start_point_ingest(stream, path, dim=2))
    points, rejected = (
        read_appended_table(spark, path, name) for name in ("points", "quarantine")
    )
    return points.unionByName(rejected, allowMissingColumns=True).select(
        "line_id",
        "file_name",
        col("v").isNotNull().alias("accepted"),
        get("v", 0).alias("x"),
        get("v", 1).alias("y"),
    )


STREAM_POINT_INGEST_SQL = f"""
WITH {sql.parsed_lines_cte("point_lines", 2)}
SELECT line_id, file_name, reason IS NULL AS accepted,
       CASE WHEN accepted THEN v[1] END AS x, CASE WHEN accepted THEN v[2] END AS y
FROM parsed"""


def stream_coverage_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return one alert for each pickup whose distance to the nearest depot exceeds 0.05."""
    depots = inputs.read_depot_vectors(spark, folder)
    path = fresh_folder(spark, "alerts")

    def start_query(stream: DataFrame) -> StreamingQuery:
        points = planar_to_vectors(as_planar(stream, "pickup_id"))
        return ingest.start_coverage_alerts(points, depots, path, max_dist=0.05)

    replay(
        read_table(spark, folder, "pickups").select("pickup_id", "x", "y"), start_query
    )
    return read_appended_table(spark, path, "alerts").withColumnRenamed(
        "id", "pickup_id"
    )


STREAM_COVERAGE_ALERTS_SQL = f"""
WITH {sql.PICKUPS_CTE}, {sql.DEPOTS_CTE}, {sql.served()}
SELECT id AS pickup_id, center AS center_id, dist FROM served WHERE dist > 0.05"""


def stream_depot_diameter(spark: SparkSession, folder: str) -> DataFrame:
    """Track each depot's hull size and exact diameter without retaining interior points."""
    path = fresh_folder(spark, "depot-diameters")

    def start_query(stream: DataFrame) -> StreamingQuery:
        points = as_planar(stream, "pickup_id", keep=["depot_id"]).dropna(
            subset="depot_id"
        )
        return diameters.start_group_diameters(points, ["depot_id"], path)

    replay(
        read_table(spark, folder, "pickups").select("pickup_id", "depot_id", "x", "y"),
        start_query,
    )
    return get_latest_snapshot(spark, path).table("outlines").drop("n_points")


STREAM_DEPOT_DIAMETER_SQL = f"""
WITH RECURSIVE {sql.PICKUPS_CTE},
{sql.hull("SELECT depot_id AS g, x, y FROM points WHERE depot_id IS NOT NULL")},
{sql.spread("outlines", "FROM hull")}
SELECT g AS depot_id, n_points AS n_vertices, diameter FROM outlines"""


def stream_hourly_diameter(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the diameter of each hour's pickups, excluding those received over two hours late."""
    path = fresh_folder(spark, "hourly-diameters")

    def start_query(stream: DataFrame) -> StreamingQuery:
        points = as_planar(stream, "pickup_id", keep=["picked_at", "received_at"])
        return diameters.start_hourly_diameter(
            points, path, allowed_delay=timedelta(hours=2)
        )

    replay(
        read_table(spark, folder, "pickups").drop("depot_id", "vehicle_id"), start_query
    )
    return get_latest_snapshot(spark, path).table("hours")


STREAM_HOURLY_DIAMETER_SQL = f"""
WITH {sql.PICKUPS_CTE},
timed AS (
  SELECT date_trunc('hour', picked_at) AS g, id, v,
         received_at > picked_at + INTERVAL 2 HOUR AS late
  FROM points WHERE picked_at IS NOT NULL),
{sql.spread("on_time", "FROM timed WHERE NOT late")}
SELECT g AS hour_start, count(*) FILTER (NOT late) AS n_points, count(*) FILTER (late) AS n_late,
       any_value(diameter) AS diameter
FROM timed LEFT JOIN on_time USING (g) GROUP BY g"""


def stream_k_center(spark: SparkSession, folder: str) -> DataFrame:
    """Select up to 100 centers covering all streamed pickups, with a bound on their radius."""
    path = fresh_folder(spark, "centers")

    def start_query(stream: DataFrame) -> StreamingQuery:
        return selection.start_k_center(as_planar(stream, "pickup_id"), path, k=100)

    replay(
        read_table(spark, folder, "pickups").select("pickup_id", "x", "y"), start_query
    )
    return (
        get_latest_snapshot(spark, path)
        .table("centers")
        .withColumnRenamed("id", "pickup_id")
    )


def stream_diversity(spark: SparkSession, folder: str) -> DataFrame:
    """Select ten diverse feature vectors from the stream, with their average pairwise distance."""
    path = fresh_folder(spark, "selection")

    def start_query(stream: DataFrame) -> StreamingQuery:
        points = as_vectors(stream, inputs.FEATURE_DIM, "vector_id")
        return selection.start_diversity(points, path, k=10)

    replay(
        read_table(spark, folder, "feature_vectors").select("vector_id", "v"),
        start_query,
    )
    selected = get_latest_snapshot(spark, path).table("selection")
    return selected.select("rnk", col("id").alias("vector_id"), "n_points", "avg_dist")
