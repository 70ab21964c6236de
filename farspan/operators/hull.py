"""Convex hulls of planar DataFrames and the metrics derived from them.

Vertices are strict corners, determined exactly from the double values: duplicate locations count
once and points in the interior of an edge are excluded. A single location yields one vertex, and
collinear points yield two.

The hull of a union is the hull of the partial hulls, so each task reduces its own points and only
vertices are shuffled. A hull that exceeds the per-task row limit is merged in slabs.
Duplicate rows do not affect a hull; only point counts require deduplicated input.
"""

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count_distinct, lit

from farspan.kernels.hull import (
    find_points_outside_edges,
    compute_core_box,
    compute_hull_edges,
    compute_hull_metrics,
    compute_hull_vertices,
    index_hull_vertices,
    compute_convex_layers,
)
from farspan.limits import Limits, require_positive
from farspan.operators.distances import nearest_center
from farspan.plans.arrow import create_local_df, build_schema
from farspan.plans.broadcast import collect_if_small, collect_or_store
from farspan.plans.cluster import materialize_parquet
from farspan.plans.groups import null_safe_join, find_large_groups, union_all
from farspan.plans.hulls import hull_vertices
from farspan.plans.joins import lookup_join
from farspan.plans.summaries import combine, finalize_summaries
from farspan.plans.tiles import map_cross_join
from farspan.points import planar_to_vectors, vector_column

# Number of rows used to compute a box inside the hull before the full scan.
_SAMPLE_ROWS = 2000


def convex_hull(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the rows at the vertices of each group's hull, with a ``pos`` column added.

    ``pos`` is 0 at the smallest (x, y) and increases counter-clockwise. If there is an ``id``
    column, each vertex takes the smallest id at its location.
    """
    candidates = points if by else _prune_interior_points(points, n_layers=1)
    return hull_vertices(candidates, by).drop("n_vertices", "diameter")


def planar_diameter(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each group's ``n_points``, hull size ``n_vertices`` and exact ``diameter``.

    If there is a ``weight`` column, each row counts as that many points. Ungrouped input always
    yields one row, with a null diameter if the input is empty.
    """
    metrics = summarize_hulls(outlines(points, by), by)
    if by:
        return metrics
    counts = (
        coalesce(F.max(name), lit(0)).alias(name) for name in ("n_points", "n_vertices")
    )
    return metrics.agg(*counts, F.max("diameter").alias("diameter"))


def outlines(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Reduce each group to a mergeable summary with one row per hull vertex.

    Rows have ``x, y, pos, n_vertices, diameter``. The first vertex's ``weight`` is the group's
    total point count, so the summary can replace the original points in a later aggregation.
    """
    return hull_vertices(select_weighted_points(points, by), by)


def summarize_hulls(vertices: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return ``n_points``, ``n_vertices`` and ``diameter`` for each hull from ``outlines``."""
    first_vertices = vertices.filter(col("pos") == 0).withColumnRenamed(
        "weight", "n_points"
    )
    return first_vertices.select(*by, "n_points", "n_vertices", "diameter")


def select_weighted_points(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Select the grouping columns, ``x``, ``y`` and ``weight`` (1 if the column is missing)."""
    weight = col("weight") if "weight" in points.columns else lit(1)
    return points.select(*by, "x", "y", weight.cast("bigint").alias("weight"))


def small_group_diameters(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``planar_diameter`` on deduplicated rows, optimized for many mostly small groups.

    Partial hulls do not shrink a group that has few rows per partition. Small groups therefore use
    a single shuffle, which also deduplicates them, and only large groups are pre-aggregated.
    """
    points = points.select(*by, "id", "x", "y")
    large_groups = find_large_groups(
        points, by, Limits.of(points).task_rows(len(points.columns))
    )
    small_group_points = (
        points
        if large_groups is None
        else null_safe_join(points, large_groups, by, "anti")
    )
    metrics = _compute_hull_metrics(
        select_weighted_points(small_group_points.repartition(*by).distinct(), by), by
    )
    if large_groups is None:
        return metrics
    return metrics.unionByName(
        planar_diameter(null_safe_join(points, large_groups, by, "semi").distinct(), by)
    )


def hull_layers(points: DataFrame, n_layers: int) -> DataFrame:
    """Compute up to ``n_layers`` convex layers as ``layer, n_vertices, n_removed, diameter``.

    Each layer removes all points at its vertices, counted once per id. A point's layer within a
    subset is never deeper than within the full set, so one scan finds all layers. A second scan
    counts the removed points.
    """
    require_positive(n_layers=n_layers)
    points = _prune_interior_points(points, n_layers)
    vertices = _compute_layer_vertices(points.select("x", "y"), n_layers)
    removed = lookup_join(points.select("id", "x", "y"), vertices, ["x", "y"])
    layers = removed.groupBy("layer", "n_vertices", "diameter")
    layer_counts = layers.agg(count_distinct("id").alias("n_removed"))
    return layer_counts.select("layer", "n_vertices", "n_removed", "diameter")


def filter_outside_hull(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return distinct points strictly outside the hull of ``centers``, or all if it is empty."""
    vertices = hull_vertices(centers.select("x", "y"))
    local_vertices = collect_if_small(vertices)
    if local_vertices is not None:
        if len(local_vertices) == 0:
            return points.distinct()
        points = points.filter(_outside_inner_box_predicate(local_vertices, n_layers=1))
    return map_cross_join(
        points,
        (
            _build_distributed_edges(vertices)
            if local_vertices is None
            else compute_hull_edges(local_vertices.sort_by("pos").select(["x", "y"]))
        ),
        lambda table, edge_block: [find_points_outside_edges(table, edge_block)],
        build_schema(points, points.columns),
    ).distinct()


def eccentricity(points: DataFrame) -> DataFrame:
    """Return one row per ``id`` with its farthest point ``far_id`` and the distance ``dist``.

    Ties go to the smallest id. The farthest point is always a hull vertex, so only vertices are
    compared.
    """
    points = points.select("id", "x", "y")
    vertices = planar_to_vectors(convex_hull(points).drop("pos"))
    farthest_vertices = nearest_center(
        planar_to_vectors(points.distinct()), vertices, farthest=True
    )
    return farthest_vertices.withColumnRenamed("center_id", "far_id")


def _prune_interior_points(points: DataFrame, n_layers: int) -> DataFrame:
    """Filter out, in the JVM, points that a sample proves to be deeper than ``n_layers`` layers.

    A box inside the layers of any subset is safe to prune, so results do not depend on the sample.
    """
    sample = points.select("x", "y").head(_SAMPLE_ROWS)
    if len(sample) < _SAMPLE_ROWS:
        return points
    return points.filter(
        _outside_inner_box_predicate(pa.table(list(zip(*sample)), ["x", "y"]), n_layers)
    )


def _outside_inner_box_predicate(locations: pa.Table, n_layers: int) -> Column:
    [(left, bottom)], [(right, top)] = (
        corner.tolist() for corner in compute_core_box(locations, n_layers)
    )
    x, y = col("x"), col("y")
    return (x <= left) | (x >= right) | (y <= bottom) | (y >= top)


def _compute_layer_vertices(locations: DataFrame, n_layers: int) -> DataFrame:
    """Return ``x, y, layer, n_vertices, diameter`` for the vertices of each convex layer.

    Layers too large for a single task are computed one at a time.
    """
    schema = build_schema(
        locations, locations.columns, "layer bigint, n_vertices bigint, diameter double"
    )
    max_rows = Limits.of(locations).task_rows(len(locations.columns))
    candidates = collect_or_store(
        combine(locations, partial(compute_convex_layers, n_layers=n_layers)), max_rows
    )
    if isinstance(candidates, pa.Table):
        vertices = (
            index_hull_vertices(compute_convex_layers(candidates, n_layers), ["layer"])
            if candidates
            else []
        )
        return create_local_df(locations.sparkSession, vertices, schema)
    layers = []
    for layer in range(n_layers):
        candidates = (
            materialize_parquet(candidates.join(layers[-1], ["x", "y"], "anti"))
            if layers
            else candidates
        )
        layers.append(
            materialize_parquet(hull_vertices(candidates)).withColumn(
                "layer", lit(layer).cast("bigint")
            )
        )
    return union_all(layers).select(*schema.names)


def _build_distributed_edges(vertices: DataFrame) -> DataFrame:
    """Build the same edges as ``compute_hull_edges`` for a hull that is too large to collect."""
    bounding_box = vertices.agg(F.min("x"), F.min("y"), F.max("x"), F.max("y")).first()
    next_vertices = vertices.selectExpr(
        "pmod(pos - 1, n_vertices) AS pos", "x AS head_x", "y AS head_y"
    )
    edge_coords = array("x", "y", "head_x", "head_y", *map(lit, bounding_box))
    return vertices.join(next_vertices, "pos").select(
        "x", "y", vector_column(edge_coords, 8)
    )


def _compute_hull_metrics(points: DataFrame, by: Sequence[str]) -> DataFrame:
    schema = build_schema(points, [*by, "weight"], "n_vertices bigint, diameter double")
    metrics = finalize_summaries(
        points,
        partial(compute_hull_vertices, by=by),
        by,
        partial(compute_hull_metrics, by=by),
        schema,
    )
    return metrics.withColumnRenamed("weight", "n_points")
