"""Exact nearest-neighbour distances between two large planar point sets."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from farspan.kernels.boxes import BoxTree
from farspan.kernels.tables import first_row_per_code, to_xy_matrix, with_columns
from farspan.limits import Limits
from farspan.plans.arrow import map_groups, map_partitions, map_tables, build_schema
from farspan.plans.broadcast import collect_if_small
from farspan.plans.cluster import checkpoint_df
from farspan.plans.groups import point_hash

# Sample size per cell. Larger samples give better-balanced cells and tighter search radii.
_SAMPLE_PER_CELL = 1024
_MIN_SAMPLE = 64


def nearest_distance(points: DataFrame, reference_points: DataFrame) -> DataFrame:
    """Return one row per planar point ``id`` with the ``dist`` to its nearest reference point.

    The distance is null if ``reference_points`` is empty. A reference set with few enough distinct
    locations is broadcast as a search tree. A larger one is partitioned into balanced cells.
    """
    points = points.select("id", "x", "y")
    targets = checkpoint_df(reference_points.select("x", "y").distinct())
    local_targets = collect_if_small(targets)
    if local_targets is None:
        return _find_nearest_by_cell(points, targets)
    if len(local_targets) == 0:
        return points.select("id", lit(None).cast("double").alias("dist")).distinct()
    tree = BoxTree(to_xy_matrix(local_targets))

    def find_nearest(table: pa.Table) -> pa.Table:
        return with_columns(table, dist=tree.nearest(to_xy_matrix(table)))

    return map_tables(
        points.distinct(), find_nearest, build_schema(points, ["id"], "dist double")
    )


def _find_nearest_by_cell(points: DataFrame, targets: DataFrame) -> DataFrame:
    """Route each query point to its candidate cells and keep the minimum distance.

    Cell boundaries come from a sample of the targets, so cells are smaller in dense regions. The
    nearest sampled target bounds each point's search radius. To handle skew, a cell that receives
    too many query points is replicated, and those points are hashed across the replicas. Sampling
    only affects partitioning; every query point and target takes part in the search.
    """
    rows_per_cell = Limits.of(points).task_rows(16)
    target_sample, fraction = _sample_locations(targets, rows_per_cell)
    sample_tree = BoxTree(target_sample)
    cells = BoxTree(target_sample, math.ceil(rows_per_cell * fraction))
    _fit_bounding_boxes(cells, targets)

    query_sample, fraction = _sample_locations(points, rows_per_cell)
    estimated_load = np.zeros(cells.n_leaves)
    for _, cell_ids in cells.leaves_within(
        query_sample, sample_tree.nearest(query_sample)
    ):
        np.add.at(estimated_load, cell_ids, 1 / fraction)
    n_copies = np.maximum(1, np.ceil(estimated_load / rows_per_cell)).astype(np.int64)

    def assign_cells(table: pa.Table) -> pa.Table:
        cell = cells.leaf_of(to_xy_matrix(table))
        return with_columns(table, cell=cell, n_copies=n_copies[cell])

    def route_queries(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for table in tables:
            deduplicated = table.take(first_row_per_code(table["id"].to_numpy()))
            xy = to_xy_matrix(deduplicated)
            for rows, cell in cells.leaves_within(xy, sample_tree.nearest(xy)):
                yield with_columns(
                    deduplicated.take(rows), cell=cell, n_copies=n_copies[cell]
                )

    cell_fields = "cell bigint, n_copies bigint"
    assigned_targets = map_tables(
        targets, assign_cells, build_schema(targets, targets.columns, cell_fields)
    )
    routed_queries = map_partitions(
        points, route_queries, build_schema(points, points.columns, cell_fields)
    )
    replicated_targets = assigned_targets.withColumn(
        "copy", explode(sequence(lit(0), col("n_copies") - 1))
    )
    salted_queries = routed_queries.withColumn("copy", pmod(point_hash(), "n_copies"))
    combined = salted_queries.unionByName(
        replicated_targets, allowMissingColumns=True
    ).drop("n_copies")
    distances = map_groups(
        combined,
        ["cell", "copy"],
        _find_nearest_in_cell,
        build_schema(points, ["id"], "dist double"),
    )
    return distances.groupBy("id").agg(F.min("dist").alias("dist"))


def _sample_locations(df: DataFrame, rows_per_cell: int) -> tuple[np.ndarray, float]:
    """Return sampled locations, roughly capped at the broadcast limit, and the sample fraction."""
    n_rows = max(1, df.count())
    sample_size = min(
        Limits.of(df).broadcast_rows(2),
        _SAMPLE_PER_CELL * math.ceil(n_rows / rows_per_cell),
    )
    fraction = min(1.0, max(sample_size, _MIN_SAMPLE) / n_rows)
    return (
        to_xy_matrix(df.select("x", "y").sample(fraction, seed=0).toArrow()),
        fraction,
    )


def _fit_bounding_boxes(cells: BoxTree, targets: DataFrame) -> None:
    """Update each cell's bounding box to cover all of its targets, not just the sampled ones."""

    def assign_cells(table: pa.Table) -> pa.Table:
        return with_columns(table, cell=cells.leaf_of(to_xy_matrix(table)))

    assigned_targets = map_tables(
        targets, assign_cells, build_schema(targets, targets.columns, "cell bigint")
    )
    extents = (
        assigned_targets.groupBy("cell")
        .agg(F.min("x"), F.min("y"), F.max("x"), F.max("y"))
        .toArrow()
    )
    boxes = np.tile([np.inf, np.inf, -np.inf, -np.inf], (cells.n_leaves, 1))
    boxes[extents["cell"].to_numpy()] = np.column_stack(extents.columns[1:])
    cells.set_boxes(boxes[:, :2], boxes[:, 2:])


def _find_nearest_in_cell(cell: pa.Table) -> Iterator[pa.Table]:
    """Compute each query point's distance to the cell's nearest target. Targets have a null id."""
    points = cell.filter(cell["id"].is_valid())
    targets = cell.filter(cell["id"].is_null())
    if len(points) and len(targets):
        yield with_columns(
            points, dist=BoxTree(to_xy_matrix(targets)).nearest(to_xy_matrix(points))
        )
