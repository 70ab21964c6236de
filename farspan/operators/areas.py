"""Exact DBSCAN clustering of planar points, without materializing neighbour lists.

All core points in a grid cell are neighbours, so clusters (areas) are connected components of cells
(Gan and Tao, 2015). Most edges between cells are confirmed by their extreme points, and most other
candidates are pruned by their bounding boxes. A full search of two cells runs only when these
checks cannot tell whether two areas are connected. Even a skewed cell holding a third of all points
therefore costs no more than its scan.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import product
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from farspan.kernels.boxes import any_pair_within_distance
from farspan.kernels.tables import to_xy_matrix
from farspan.limits import Limits, require_positive
from farspan.operators.density import (
    aggregate_by_location,
    find_neighbour_pairs,
    filter_isolated_locations,
)
from farspan.operators.hull import planar_diameter
from farspan.plans.arrow import map_groups, build_schema
from farspan.plans.cluster import materialize_parquet, get_task_count
from farspan.plans.components import connected_components, replace_with_roots
from farspan.plans.grid import CELL_COLS, Grid
from farspan.plans.joins import Lookup

_SPOT = ["x", "y"]
_LOW, _HIGH = ("left", "bottom"), ("right", "top")
# Coordinate columns of the extreme point on each side of a cell's bounding box.
_OUTERMOST = [
    ("left", "left_y"),
    ("right", "right_y"),
    ("bottom_x", "bottom"),
    ("top_x", "top"),
]
# Values per location in a search task, including overhead for the tree index it builds.
_SEARCH_WIDTH = 16


def label_areas(points: DataFrame, max_dist: float, min_neighbours: int) -> DataFrame:
    """Add ``area_id`` (null for noise points) and ``is_core`` to every row of a planar frame.

    A point's neighbours are all other rows at most ``max_dist`` away, and a core point has at least
    ``min_neighbours``. Core points share an area if a chain of neighbouring core points links them,
    and ``area_id`` is the smallest id among them. A border point takes the smallest ``area_id``
    among its core neighbours. Identical points get the same label, and duplicate rows all count.
    """
    require_positive(min_neighbours=min_neighbours)
    grid = Grid(max_dist)
    locations = aggregate_by_location(points, grid, F.min("id").alias("id"))
    non_core = Lookup.store(
        filter_isolated_locations(locations, grid, min_neighbours).select(*_SPOT)
    )
    core = materialize_parquet(
        non_core.attach_to(locations.drop("n"), _SPOT, "left_anti")
    )
    cell_areas = _assign_cell_areas(core, grid)

    border_pairs = find_neighbour_pairs(
        cell_areas.attach_to(core, CELL_COLS), non_core.table, grid
    )
    candidate_areas = border_pairs.select("visitor.*", "area_id").unionByName(
        non_core.table, True
    )
    aggregates = F.min("area_id").alias("joins"), lit(True).alias("is_fringe")
    non_core_areas = Lookup.store(candidate_areas.groupBy(*_SPOT).agg(*aggregates))

    rows = grid.with_cells(points.select(struct("*").alias("row"), *_SPOT))
    rows = non_core_areas.attach_to(
        cell_areas.attach_to(rows, CELL_COLS, "left"), _SPOT, "left"
    )
    area_id = when(col("is_fringe"), col("joins")).otherwise(col("area_id"))
    row = (
        col("row")
        .withField("area_id", area_id)
        .withField("is_core", isnull("is_fringe"))
    )
    return rows.select(row.alias("row")).select("row.*")


def area_report(labelled: DataFrame) -> DataFrame:
    """Return ``area_id, n_core, n_points`` and exact ``diameter`` per area of ``label_areas``."""
    members = labelled.filter("area_id IS NOT NULL")
    core_counts = members.groupBy("area_id").agg(count_if("is_core").alias("n_core"))
    diameters = planar_diameter(members.select("area_id", *_SPOT), ["area_id"])
    return core_counts.join(diameters, "area_id").select(
        "area_id", "n_core", "n_points", "diameter"
    )


def _assign_cell_areas(core: DataFrame, grid: Grid) -> Lookup:
    """Map each cell with core points to its ``area_id``. A cell's ``node`` is its smallest id."""
    cells = materialize_parquet(
        core.groupBy(*CELL_COLS).agg(
            F.min("id").alias("node"),
            count("*").alias("n_spots"),
            *(F.min(axis).alias(name) for axis, name in zip("xy", _LOW)),
            *(F.max(axis).alias(name) for axis, name in zip("xy", _HIGH)),
            min_by("y", "x").alias("left_y"),
            max_by("y", "x").alias("right_y"),
            min_by("x", "y").alias("bottom_x"),
            max_by("x", "y").alias("top_x"),
        )
    )
    pairs = materialize_parquet(_find_neighbour_cell_pairs(cells, grid))
    roots = connected_components(pairs.filter("is_proved").select("a", "b"))

    unconfirmed = pairs.filter("NOT is_proved").selectExpr(
        "a AS node_a", "b AS node_b", "a", "b"
    )
    candidate_pairs = replace_with_roots(
        replace_with_roots(unconfirmed, "a", roots), "b", roots
    ).filter("a != b")
    tiles = Lookup.store(_plan_search_tiles(candidate_pairs, cells))
    if tiles.n_bytes:
        roots = connected_components(_searched_links(core, tiles, grid), roots)
    areas = cells.select(*CELL_COLS, col("node").alias("area_id"))
    return Lookup.store(replace_with_roots(areas, "area_id", roots))


def _find_neighbour_cell_pairs(cells: DataFrame, grid: Grid) -> DataFrame:
    """Return ``a, b, is_proved`` for cell pairs whose bounding boxes are within ``max_dist``."""
    other, bounds = col("visitor"), zip(_LOW, _HIGH)
    gaps = [
        _interval_distance(col(low), col(high), other[low], other[high])
        for low, high in bounds
    ]
    distance_checks = [
        grid.within(col(x) - other[u], col(y) - other[v])
        for (x, y), (u, v) in product(_OUTERMOST, repeat=2)
    ]
    cell_pairs = grid.meet(cells, cells, _LOW, _HIGH).filter("node > visitor.node")
    return cell_pairs.filter(grid.within(*gaps)).select(
        col("node").alias("a"),
        other["node"].alias("b"),
        reduce(or_, distance_checks).alias("is_proved"),
    )


def _plan_search_tiles(candidate_pairs: DataFrame, cells: DataFrame) -> DataFrame:
    """Return one row per cell of each candidate pair, with ``n_parts`` and the ``other`` cell."""
    n_parts = ceil(col("n_spots") / Limits.of(cells).task_rows(2 * _SEARCH_WIDTH))
    cell = struct(*CELL_COLS, *_LOW, *_HIGH, n_parts.alias("n_parts"))
    for side in "ab":
        cell_info = cells.select(
            col("node").alias(f"node_{side}"), cell.alias(f"cell_{side}")
        )
        candidate_pairs = candidate_pairs.join(cell_info, f"node_{side}")
    sides = expr(
        "stack(2, true, cell_a, cell_b, false, cell_b, cell_a) AS (is_a, own, other)"
    )
    pair_cols = ["node_a", "node_b", "a", "b"]
    cell_fields = [f"own.{name}" for name in (*CELL_COLS, "n_parts")]
    return candidate_pairs.select(*pair_cols, sides).select(
        *pair_cols, "is_a", *cell_fields, "other"
    )


def _searched_links(core: DataFrame, tiles: Lookup, grid: Grid) -> DataFrame:
    """Return edges ``a, b`` for the candidate cell pairs connected by neighbouring core points."""
    other, max_dist = col("other"), grid.max_dist
    bounds = zip(map(col, _SPOT), _LOW, _HIGH)
    gaps = [
        _interval_distance(coord, coord, other[low], other[high])
        for coord, low, high in bounds
    ]
    candidates = tiles.attach_to(core.drop("id"), CELL_COLS).filter(grid.within(*gaps))

    own_part = pmod(xxhash64(*_SPOT), "n_parts")
    other_part = col("other_part")
    replicated = candidates.withColumn(
        "other_part", explode(sequence(lit(0), other["n_parts"] - 1))
    )
    part_cols = {
        "part_a": when(col("is_a"), own_part).otherwise(other_part),
        "part_b": when(col("is_a"), other_part).otherwise(own_part),
    }
    tile_keys = ["node_a", "node_b", *part_cols]
    tiled = replicated.withColumns(part_cols).select(
        *tile_keys, "a", "b", "is_a", *_SPOT
    )

    def search_tile(tile: pa.Table) -> Iterator[pa.Table]:
        xy = to_xy_matrix(tile)
        is_a = tile["is_a"].to_numpy()
        if any_pair_within_distance(xy[is_a], xy[~is_a], max_dist):
            yield tile[:1]

    partitioned = tiled.repartition(get_task_count(core.sparkSession), *tile_keys)
    return map_groups(
        partitioned, tile_keys, search_tile, build_schema(tiled, ["a", "b"]), dealt=True
    )


def _interval_distance(
    low: Column, high: Column, other_low: Column, other_high: Column
) -> Column:
    """Return the distance between two intervals, or 0 if they overlap."""
    return greatest(low - other_high, other_low - high, lit(0.0))
