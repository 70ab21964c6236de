"""Append-only streaming jobs for point ingestion and alerts on points far from every center."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from farspan.operators.distances import nearest_center
from farspan.operators.parsing import find_invalid_point_lines, parse_point_lines
from farspan.plans.broadcast import collect_if_small
from farspan.plans.groups import deduplicate_locally
from farspan.streaming.sinks import start_append_sink


def start_point_ingest(
    lines: DataFrame, path: str, dim: int, every: str | None = None
) -> StreamingQuery:
    """Parse ``line_text``, appending valid rows to ``points`` and invalid rows to ``quarantine``.

    Valid rows have ``v`` in place of their text. Rejected rows keep their text and add ``reason``.
    """

    def split_by_validity(batch: DataFrame) -> dict[str, DataFrame]:
        valid_df = parse_point_lines(batch, dim).filter(col("reason").isNull())
        return {
            "points": valid_df.drop("line_text", "reason"),
            "quarantine": find_invalid_point_lines(batch, dim),
        }

    return start_append_sink(lines, path, split_by_validity, every)


def start_coverage_alerts(
    points: DataFrame,
    centers: DataFrame,
    path: str,
    max_dist: float,
    every: str | None = None,
) -> StreamingQuery:
    """Append points farther than ``max_dist`` from every center to ``alerts``, deduplicated by id.

    Both inputs are vector DataFrames. If the centers can be broadcast, the distance filter runs
    before deduplication, so the state store holds only ids that have raised an alert.
    """

    def filter_uncovered_points(df: DataFrame) -> DataFrame:
        return nearest_center(df, centers).filter(col("dist") > max_dist)

    centers = centers.select("id", "v")
    if collect_if_small(centers) is None:
        deduplicated_df = deduplicate_locally(points).dropDuplicates(["id"])
        return start_append_sink(
            deduplicated_df,
            path,
            lambda batch: {"alerts": filter_uncovered_points(batch)},
            every,
        )
    alerts = deduplicate_locally(filter_uncovered_points(points)).dropDuplicates(["id"])
    return start_append_sink(alerts, path, lambda batch: {"alerts": batch}, every)
