"""Diameter jobs that read point files and produce a report.

Each job writes invalid lines to ``<target>/quarantine``, then fails on them if ``strict`` is set.
"""

from pyspark.sql import DataFrame, SparkSession

from farspan.jobs.loading import load_job_points
from farspan.limits import require_positive
from farspan.operators.density import split_isolated
from farspan.operators.diameter import diameter_report
from farspan.operators.hull import planar_diameter
from farspan.points import project_xy
from farspan.sources.sinks import replace_table
from farspan.sources.text import read_locations


def run_diameter_report(
    spark: SparkSession,
    source: str,
    target: str,
    k: int,
    seed: int = 0,
    dim: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Write the exact, sampled and k-center diameters to ``<target>/report``.

    ``k`` must be between 1 and the square root of the number of points.
    """
    require_positive(k=k)
    points, n_points = load_job_points(spark, source, target, dim, strict)
    return replace_table(diameter_report(points, k, seed, n_points), f"{target}/report")


def run_hull_diameter(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Return the point count, convex hull vertices and exact diameter of a planar point set."""
    return planar_diameter(
        read_locations(spark, source, f"{target}/quarantine", strict)
    )


def run_isolated_points(
    spark: SparkSession,
    source: str,
    target: str,
    max_dist: float,
    min_neighbours: int,
    strict: bool = False,
) -> DataFrame:
    """Filter out planar points with fewer than ``min_neighbours`` others within ``max_dist``.

    Writes the ``kept``, ``isolated`` and ``report`` tables under ``target``. The report contains
    ``diameter`` (all points) and ``kept_diameter`` (after filtering). Returns the isolated points
    with both values added to every row.
    """
    points = project_xy(load_job_points(spark, source, target, 2, strict).points)
    points = points.withColumnRenamed("id", "line_no")
    inliers, isolated = split_isolated(points, max_dist, min_neighbours)
    inliers = replace_table(inliers, f"{target}/kept")
    isolated = replace_table(isolated, f"{target}/isolated")

    inlier_diameter = (
        planar_diameter(inliers).select("diameter").scalar().alias("kept_diameter")
    )
    report = planar_diameter(points).select("diameter", inlier_diameter)
    report = replace_table(report, f"{target}/report")
    return isolated.withColumns(
        {name: report.select(name).scalar() for name in report.columns}
    )
