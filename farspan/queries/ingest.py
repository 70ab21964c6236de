"""Queries that load, validate and profile input data before a job runs."""

from pyspark.sql import DataFrame, SparkSession

from farspan import points
from farspan.jobs.loading import load_points, load_records
from farspan.operators import parsing, sampling
from farspan.plans.cluster import fresh_folder
from farspan.queries import inputs, sql
from farspan.sources.tables import read_table
from farspan.sources.text import write_lines


def read_labeled_text(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``class_lines`` to text files and load them into a table of record ids and labels."""
    work_dir = fresh_folder(spark, "records")
    write_lines(read_table(spark, folder, "class_lines"), f"{work_dir}/text")
    return load_records(spark, f"{work_dir}/text", work_dir)


READ_LABELED_TEXT_SQL = (
    f"WITH {sql.LINE_LABELS_CTE} SELECT record_id, label FROM label_rows"
)


def read_points(spark: SparkSession, folder: str) -> DataFrame:
    """Export ``vector_lines`` to text and load it into a vector table keyed by line number."""
    work_dir = fresh_folder(spark, "points")
    write_lines(
        read_table(spark, folder, "vector_lines"), f"{work_dir}/text", order="line_id"
    )
    vectors = load_points(spark, f"{work_dir}/text", work_dir, inputs.VECTOR_LINE_DIM)
    return vectors.withColumnRenamed("id", "line_no")


READ_POINTS_SQL = f"""
WITH {sql.parsed_lines_cte("vector_lines", 24)}
SELECT row_number() OVER (ORDER BY line_id) - 1 AS line_no, v
FROM parsed WHERE line_text IS NOT NULL QUALIFY reason IS NULL"""


def validate_point_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rows of ``point_lines`` that are not valid 2D points, with the failure reason."""
    invalid_df = parsing.find_invalid_point_lines(
        read_table(spark, folder, "point_lines"), dim=2
    )
    return invalid_df.select("line_id", "file_name", "reason")


VALIDATE_POINT_LINES_SQL = f"""
WITH {sql.parsed_lines_cte("point_lines", 2)}
SELECT line_id, file_name, reason FROM parsed WHERE reason IS NOT NULL"""


def validate_class_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Count the ``class_lines`` rows per file that violate the one-id, one-label format."""
    return parsing.validate_class_lines(
        read_table(spark, folder, "class_lines"), ["file_name"]
    )


VALIDATE_CLASS_LINES_SQL = f"""
WITH {sql.LINE_LABELS_CTE},
shapes AS (
  SELECT line_id, count(*) AS n_tokens, count(*) FILTER (NOT is_id) AS n_labels,
         bool_or(place = 1 AND is_id) AS id_first,
         bool_or(is_id AND try_cast(token AS INTEGER) IS NULL) AS wide
  FROM tokens GROUP BY line_id)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (n_tokens = 2 AND n_labels = 1 AND id_first) AS n_regular,
       count(*) FILTER (coalesce(n_labels, 0) = 0) AS n_no_label,
       count(*) FILTER (n_labels > 1) AS n_many_labels,
       count(*) FILTER (NOT id_first) AS n_no_id, count(*) FILTER (wide) AS n_wide_id
FROM class_lines LEFT JOIN shapes USING (line_id) GROUP BY file_name"""


def point_count(spark: SparkSession, folder: str) -> DataFrame:
    """Profile pickups: row, point and location counts, bounds, and max k for a diameter report."""
    return sampling.point_count(read_table(spark, folder, "pickups"), "pickup_id")


POINT_COUNT_SQL = f"""
WITH {sql.PICKUPS_CTE}
SELECT (SELECT count(*) FROM pickups) AS n_rows, count(*) AS n_points,
       count(DISTINCT v) AS n_locations, min(x) AS min_x, max(x) AS max_x,
       min(y) AS min_y, max(y) AS max_y, floor(sqrt(count(*)))::BIGINT AS max_k
FROM points"""


def project_xy(spark: SparkSession, folder: str) -> DataFrame:
    """Project feature vectors onto their first two coordinates for the planar operators."""
    projected = points.project_xy(
        read_table(spark, folder, "feature_vectors"), "vector_id"
    )
    return projected.withColumnRenamed("id", "vector_id")


PROJECT_XY_SQL = """
SELECT vector_id, v[1] AS x, v[2] AS y FROM feature_vectors WHERE isfinite(x) AND isfinite(y)"""


def sample_points(spark: SparkSession, folder: str) -> DataFrame:
    """Return a reproducible random sample of exactly 1,000 distinct pickups."""
    sampled = sampling.sample_points(inputs.pickups(spark, folder), 1000, inputs.SEED)
    return sampled.withColumnRenamed("id", "pickup_id")
