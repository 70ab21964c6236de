"""Dense areas job: find arbitrarily shaped dense clusters in point files and report their sizes."""

from pyspark.sql import DataFrame, SparkSession

from farspan.limits import require_positive
from farspan.operators.areas import area_report, label_areas
from farspan.plans.grid import Grid
from farspan.points import project_xy
from farspan.sources.sinks import replace_table
from farspan.sources.text import read_points


def run_dense_areas(
    spark: SparkSession,
    source: str,
    target: str,
    max_dist: float,
    min_neighbours: int,
    strict: bool = False,
) -> DataFrame:
    """Find areas where planar points have at least ``min_neighbours`` others within ``max_dist``.

    Writes every point with its line number and ``area_id`` to ``<target>/points``. Returns each
    area's size and exact diameter, also written to ``<target>/report``. Invalid lines are written
    to ``<target>/quarantine`` and then fail the job if ``strict`` is set.
    """
    require_positive(min_neighbours=min_neighbours)
    grid = Grid(max_dist)
    points = project_xy(read_points(spark, source, 2, f"{target}/quarantine", strict))
    labelled = replace_table(
        label_areas(points, grid.max_dist, min_neighbours), f"{target}/points"
    )
    return replace_table(area_report(labelled), f"{target}/report")
