"""Grid-based detection of isolated planar points, in time linear in the number of points.

Cells are small enough that all points in a cell are neighbours, so dense cells are pruned by their
count alone. Only the points in the remaining sparse cells are compared with the surrounding cells.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from farspan.limits import require_positive
from farspan.plans.cluster import materialize_parquet
from farspan.plans.grid import CELL_COLS, Grid
from farspan.plans.joins import lookup_join


def find_isolated_locations(
    points: DataFrame, max_dist: float, min_neighbours: int
) -> DataFrame:
    """Return ``x, y, n_neighbours`` for locations whose points have fewer than ``min_neighbours``.

    A point's neighbours are all other rows at most ``max_dist`` away, including co-located ones.
    """
    require_positive(min_neighbours=min_neighbours)
    grid = Grid(max_dist)
    return filter_isolated_locations(
        aggregate_by_location(points, grid), grid, min_neighbours
    )


def split_isolated(
    points: DataFrame, max_dist: float, min_neighbours: int
) -> tuple[DataFrame, DataFrame]:
    """Return the non-isolated points, and the isolated points with their exact ``n_neighbours``."""
    joined = lookup_join(
        points,
        find_isolated_locations(points, max_dist, min_neighbours),
        ["x", "y"],
        "left",
    )
    non_isolated = joined.filter("n_neighbours IS NULL").select(*points.columns)
    return non_isolated, joined.filter("n_neighbours IS NOT NULL").select(
        *points.columns, "n_neighbours"
    )


def aggregate_by_location(
    points: DataFrame, grid: Grid, *aggregates: Column
) -> DataFrame:
    """Materialize one row per location with its cell, point count ``n`` and ``aggregates``."""
    locations = points.groupBy("x", "y").agg(count("*").alias("n"), *aggregates)
    return materialize_parquet(grid.with_cells(locations))


def filter_isolated_locations(
    locations: DataFrame, grid: Grid, min_neighbours: int
) -> DataFrame:
    """Like ``find_isolated_locations``, but takes the output of ``aggregate_by_location``."""
    sparse_cells = (
        locations.groupBy(*CELL_COLS)
        .agg(F.sum("n").alias("n"))
        .filter(col("n") <= min_neighbours)
    )
    candidates = lookup_join(locations, sparse_cells.drop("n"), CELL_COLS).select(
        "x", "y"
    )
    pairs = find_neighbour_pairs(locations.select("x", "y", "n"), candidates, grid)
    neighbour_counts = pairs.groupBy("visitor.x", "visitor.y").agg(
        (F.sum("n") - 1).alias("n_neighbours")
    )
    return neighbour_counts.filter(col("n_neighbours") < min_neighbours)


def find_neighbour_pairs(
    locations: DataFrame, probes: DataFrame, grid: Grid
) -> DataFrame:
    """Join each location to every probe within ``max_dist``, returned in the ``visitor`` column.

    Assumes that each cell contains only a few ``probes``.
    """
    return grid.meet(locations, probes).filter(
        grid.within(*(expr(f"{axis} - visitor.{axis}") for axis in "xy"))
    )
