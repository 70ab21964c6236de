"""Queries for convex hulls of planar point sets and the metrics derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from farspan.jobs.areas import run_dense_areas
from farspan.jobs.diameter import run_hull_diameter, run_isolated_points
from farspan.operators import hull
from farspan.plans.cluster import fresh_folder
from farspan.queries import inputs, sql
from farspan.sources.tables import read_table
from farspan.sources.text import write_lines


def diameter_hull(spark: SparkSession, folder: str) -> DataFrame:
    """Run the hull job on ``point_lines`` as text to get point and vertex counts and diameter."""
    work_dir = fresh_folder(spark, "hull")
    write_lines(read_table(spark, folder, "point_lines"), f"{work_dir}/text")
    return run_hull_diameter(spark, f"{work_dir}/text", work_dir)


DIAMETER_HULL_SQL = f"""
WITH RECURSIVE {sql.parsed_lines_cte("point_lines", 2)},
{sql.hull("SELECT 0 AS g, v[1] AS x, v[2] AS y FROM parsed WHERE reason IS NULL")}
SELECT (SELECT count(*) FROM parsed WHERE reason IS NULL) AS n_points,
       count(DISTINCT p.pos) AS n_vertices, max({sql.distance("p.v", "q.v")}) AS diameter
FROM hull p JOIN hull q ON p.pos <= q.pos"""


def isolated_points_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report points in ``point_lines`` with under 10 neighbours, and the diameter without them."""
    work_dir = fresh_folder(spark, "isolated")
    write_lines(
        read_table(spark, folder, "point_lines"), f"{work_dir}/text", order="line_id"
    )
    return run_isolated_points(
        spark, f"{work_dir}/text", work_dir, max_dist=0.02005, min_neighbours=10
    )


ISOLATED_POINTS_REPORT_SQL = f"""
WITH RECURSIVE {sql.parsed_lines_cte("point_lines", 2)},
points AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY line_id) - 1 AS line_no, v[1] AS x, v[2] AS y
  FROM parsed WHERE line_text IS NOT NULL QUALIFY reason IS NULL),
counted AS MATERIALIZED (
  SELECT p.line_no, p.x, p.y, count(*) - 1 AS n_neighbours
  FROM points p JOIN points q
    ON sqrt((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) <= 0.02005
  GROUP BY ALL),
both_sets AS (
  SELECT 0 AS g, x, y FROM counted UNION ALL SELECT 1, x, y FROM counted WHERE n_neighbours >= 10),
{sql.hull("FROM both_sets")}, {sql.spread("outlines", "FROM hull")}
SELECT *, (SELECT diameter FROM outlines WHERE g = 0) AS diameter,
       (SELECT diameter FROM outlines WHERE g = 1) AS kept_diameter
FROM counted WHERE n_neighbours < 10"""


def dense_areas_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report the size and exact diameter of each density-based cluster in ``point_lines``."""
    work_dir = fresh_folder(spark, "areas")
    write_lines(
        read_table(spark, folder, "point_lines"), f"{work_dir}/text", order="line_id"
    )
    return run_dense_areas(
        spark, f"{work_dir}/text", work_dir, max_dist=0.00205, min_neighbours=10
    )


DENSE_AREAS_REPORT_SQL = f"""
WITH RECURSIVE {sql.parsed_lines_cte("point_lines", 2)},
points AS MATERIALIZED (
  SELECT row_number() OVER (ORDER BY line_id) - 1 AS id, v[1] AS x, v[2] AS y
  FROM parsed WHERE line_text IS NOT NULL QUALIFY reason IS NULL),
spots AS MATERIALIZED (SELECT min(id) AS id, x, y, count(*) AS n FROM points GROUP BY x, y),
near AS MATERIALIZED (
  SELECT p.id, q.id AS other, q.n FROM spots p JOIN spots q
    ON q.x BETWEEN p.x - 0.003 AND p.x + 0.003
   AND sqrt((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y)) <= 0.00205),
core AS MATERIALIZED (SELECT id FROM near GROUP BY id HAVING sum(n) - 1 >= 10),
linked(id, area_id) USING KEY (id) AS (
  SELECT id, id FROM core
  UNION ALL
  SELECT near.id, min(news.area_id)
  FROM linked news JOIN near ON near.other = news.id JOIN recurring.linked held ON held.id = near.id
  WHERE news.area_id < held.area_id GROUP BY near.id),
members AS MATERIALIZED (
  SELECT s.*, min(area_id) AS area_id, bool_or(other = s.id) AS is_core
  FROM spots s JOIN near USING (id) JOIN linked ON linked.id = other GROUP BY ALL),
diameters AS (
  SELECT area_id, sqrt(max((p.x - q.x) * (p.x - q.x) + (p.y - q.y) * (p.y - q.y))) AS diameter
  FROM members p JOIN members q USING (area_id) GROUP BY area_id)
SELECT area_id, (sum(n) FILTER (is_core))::BIGINT AS n_core, sum(n)::BIGINT AS n_points, diameter
FROM members JOIN diameters USING (area_id) GROUP BY ALL"""


def convex_hull(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the convex hull of all pickups, with vertices numbered counter-clockwise."""
    vertices = hull.convex_hull(inputs.pickups(spark, folder))
    return vertices.select("pos", "x", "y", col("id").alias("pickup_id"))


CONVEX_HULL_SQL = f"""
WITH RECURSIVE {sql.PICKUPS_CTE}, {sql.hull("SELECT 0 AS g, x, y FROM points")}
SELECT pos, x, y, min(pickup_id) AS pickup_id FROM hull JOIN points USING (x, y) GROUP BY ALL"""


def hull_per_depot(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the convex hull of each depot's pickups."""
    points = inputs.pickups(spark, folder, "depot_id").filter(
        col("depot_id").isNotNull()
    )
    return hull.convex_hull(points.drop("id"), ["depot_id"]).select(
        "depot_id", "pos", "x", "y"
    )


HULL_PER_DEPOT_SQL = f"""
WITH RECURSIVE {sql.PICKUPS_CTE},
{sql.hull("SELECT depot_id AS g, x, y FROM points WHERE depot_id IS NOT NULL")}
SELECT g AS depot_id, pos, x, y FROM hull"""


def hull_peeling(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pickups' 10 outermost convex layers to show how outliers affect the diameter."""
    return hull.hull_layers(inputs.pickups(spark, folder), 10)


def points_outside_hull(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickups outside the convex hull of the depots."""
    outside = hull.filter_outside_hull(
        inputs.pickups(spark, folder), inputs.depots(spark, folder)
    )
    return outside.withColumnRenamed("id", "pickup_id")


POINTS_OUTSIDE_HULL_SQL = f"""
WITH RECURSIVE {sql.PICKUPS_CTE}, {sql.DEPOTS_CTE}, {sql.hull("SELECT 0 AS g, x, y FROM centers")}
SELECT pickup_id, x, y
FROM (SELECT *, {sql.whole("x")} AS i, {sql.whole("y")} AS j FROM points) p
WHERE EXISTS (FROM hull WHERE {sql.turn("a", "b", "p")} < 0)
   OR (SELECT p.x BETWEEN min(c.x) AND max(c.x) AND p.y BETWEEN min(c.y) AND max(c.y)
       FROM centers c) IS NOT TRUE"""


def point_eccentricity(spark: SparkSession, folder: str) -> DataFrame:
    """Find each pickup's farthest pickup and the distance to it."""
    return hull.eccentricity(inputs.pickups(spark, folder)).withColumnRenamed(
        "id", "pickup_id"
    )


POINT_ECCENTRICITY_SQL = f"""
WITH {sql.PICKUPS_CTE}
SELECT p.id AS pickup_id, h.pickup_id AS far_id,
       sqrt((p.x - h.x) * (p.x - h.x) + (p.y - h.y) * (p.y - h.y)) AS dist
FROM points p, ({CONVEX_HULL_SQL}) h
QUALIFY row_number() OVER (PARTITION BY p.id ORDER BY dist DESC, far_id) = 1"""
