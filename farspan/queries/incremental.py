"""Queries that update stored results over several runs to simulate incremental file arrival."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from farspan.jobs import incremental
from farspan.operators.partitioning import hashed_bucket
from farspan.plans.cluster import fresh_folder
from farspan.points import project_xy
from farspan.queries import inputs, sql
from farspan.sources.tables import read_table

N_RUNS = 3


def _split_into_periods(lines: DataFrame) -> list[DataFrame]:
    """Split lines into ``N_RUNS`` date ranges. Consecutive ranges overlap by one day."""
    day = to_date("landed_at")
    min_day, max_day = lines.agg(F.min(day), F.max(day)).first()
    if min_day is None:
        return [lines] * N_RUNS
    boundaries = [
        min_day + (max_day - min_day) * run // N_RUNS for run in range(N_RUNS + 1)
    ]
    return [
        lines.filter(day.between(start, end)) for start, end in pairwise(boundaries)
    ]


def merge_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Merge label counts over three runs, adding another third of the files to each run's input."""
    lines = read_table(spark, folder, "class_lines")
    path = fresh_folder(spark, "counts")
    bucketed = hashed_bucket(lines, N_RUNS, "file_name")
    for run in range(N_RUNS):
        snapshot = incremental.merge_class_counts(
            bucketed.filter(col("bucket") <= run), path
        )
    return snapshot.table("counts")


MERGE_CLASS_COUNTS_SQL = f"""
WITH {sql.LINE_LABELS_CTE}
SELECT label, count(*) AS n, count(DISTINCT file_name) AS n_files,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM label_rows GROUP BY label"""


def merge_daily_hulls(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the cumulative hull and diameter of ``point_lines`` by day, over three runs."""
    path = fresh_folder(spark, "hulls")
    for lines in _split_into_periods(read_table(spark, folder, "point_lines")):
        points = project_xy(inputs.parse_line_points(lines, dim=2), keep=["day"])
        snapshot = incremental.merge_daily_hulls(points, path)
    return snapshot.table("history").withColumnRenamed("day", "landed_date")


MERGE_DAILY_HULLS_SQL = f"""
WITH RECURSIVE {sql.parsed_lines_cte("point_lines", 2)},
points AS (SELECT landed_at::DATE AS day, v[1] AS x, v[2] AS y FROM parsed WHERE reason IS NULL),
so_far AS (SELECT g, x, y FROM points JOIN (SELECT DISTINCT day AS g FROM points) ON day <= g),
{sql.hull("FROM so_far")}, {sql.spread("outlines", "FROM hull")}
SELECT g AS landed_date, n AS n_points, outlines.n_points AS n_vertices, diameter
FROM outlines JOIN (SELECT g, count(*) AS n FROM so_far GROUP BY g) USING (g)"""


def merge_daily_coresets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily history of the ``vector_lines`` coreset and its ten most diverse points."""
    path = fresh_folder(spark, "coresets")
    for lines in _split_into_periods(read_table(spark, folder, "vector_lines")):
        points = inputs.parse_line_points(lines, inputs.VECTOR_LINE_DIM)
        days = incremental.collect_distinct_days(
            lines.select(to_date("landed_at").alias("day"))
        )
        snapshot = incremental.merge_daily_coresets(points, path, k=10, days=days)
    return snapshot.table("history").withColumnRenamed("day", "landed_date")


MERGE_DAILY_CORESETS_SQL = f"""
WITH RECURSIVE {sql.parsed_lines_cte("vector_lines", 24)},
points AS (SELECT landed_at::DATE AS g, line_id AS id, v FROM parsed WHERE reason IS NULL),
{sql.traversal_cte("coreset", "FROM points", 10)},
so_far AS (SELECT d.g, id, v FROM coreset c JOIN (SELECT DISTINCT g FROM coreset) d ON c.g <= d.g),
{sql.matching("chosen", "FROM so_far", 10)}, {sql.spread("scores", "FROM chosen")}
SELECT g AS landed_date, count(*) AS n_coreset, any_value(avg_dist) AS avg_dist
FROM so_far JOIN scores USING (g) GROUP BY g"""
