"""Merge partial convex hulls, including hulls with too many vertices for a single task.

A large hull is built as two monotone *chains*: its lower hull, and the lower hull of its points
rotated by 180 degrees. Each chain is range-partitioned by x into *slabs*, and each slab is reduced
to its own lower hull. Slabs then exchange a few sample vertices (``is_mark``), spaced more densely
near their ends, and drop the vertices that those rule out. Once no more vertices are dropped, the
chain turns left everywhere, including across slab boundaries, so the result is exact.
"""

import math
from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    atan2,
    coalesce,
    col,
    explode,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from farspan.kernels.hull import (
    compute_hull_metrics,
    compute_hull_vertices,
    compute_lower_hull,
    index_hull_vertices,
)
from farspan.limits import Limits
from farspan.plans.arrow import create_local_df, map_groups, build_schema
from farspan.plans.broadcast import collect_or_store
from farspan.plans.cluster import checkpoint_df, materialize_parquet
from farspan.plans.groups import null_safe_join, find_large_groups
from farspan.plans.summaries import combine, finalize_summaries

_MEASURES = "pos bigint, n_vertices bigint, diameter double"
# Tolerance, in radians, for rounding error in edge angles.
_ROUNDING = 1e-9


def hull_vertices(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Run ``compute_hull_vertices`` on a DataFrame, adding ``pos``, ``n_vertices`` and ``diameter``."""
    reduce_fn = partial(compute_hull_vertices, by=by)
    finalize_fn = partial(index_hull_vertices, by=by)
    schema = build_schema(points, points.columns, _MEASURES)
    max_rows = Limits.of(points).task_rows(len(points.columns))
    partials = combine(points, reduce_fn, by)
    if not by:
        candidates = collect_or_store(partials, max_rows)
        if isinstance(candidates, pa.Table):
            return create_local_df(
                points.sparkSession,
                finalize_fn(reduce_fn(candidates)) if candidates else [],
                schema,
            )
        single_group_df = candidates.withColumn("whole", lit(True))
        return _compute_distributed_hulls(single_group_df, ["whole"], max_rows).select(
            *schema.names
        )

    partials = checkpoint_df(partials)
    large_groups = find_large_groups(partials, by, max_rows)
    if large_groups is None:
        return finalize_summaries(partials, reduce_fn, by, finalize_fn, schema)
    small_hulls = finalize_summaries(
        null_safe_join(partials, large_groups, by, "anti"),
        reduce_fn,
        by,
        finalize_fn,
        schema,
    )
    large_hulls = _compute_distributed_hulls(
        null_safe_join(partials, large_groups, by, "semi"), by, max_rows
    )
    return small_hulls.unionByName(large_hulls.select(*schema.names))


def _compute_distributed_hulls(
    partials: DataFrame, by: Sequence[str], max_rows: int
) -> DataFrame:
    chains = _build_monotone_chains(partials.drop("weight"), by, max_rows)
    slabs = materialize_parquet(_summarize_slabs(chains, by))
    slab_metrics = null_safe_join(
        slabs.drop("upper"), _compute_diameters(chains, slabs, by), by
    )

    # The endpoints of the upper chain duplicate those of the lower chain.
    is_upper = col("upper")
    position = col("offset") + col("place")
    is_duplicate = is_upper & position.isin(col("n_lower"), col("n_both") - 1)
    vertices = null_safe_join(chains, slab_metrics, [*by, "slab"]).filter(~is_duplicate)
    vertices = vertices.withColumns(
        {
            "pos": position - is_upper.cast("int"),
            "n_vertices": greatest(col("n_both") - 2, lit(1)),
        }
    )
    if "weight" not in partials.columns:
        return vertices
    total_weights = partials.groupBy(*by).agg(
        F.sum("weight").alias("weight"), lit(0).alias("pos")
    )
    return null_safe_join(vertices, total_weights, [*by, "pos"], "left").fillna(
        {"weight": 0}
    )


def _build_monotone_chains(
    partials: DataFrame, by: Sequence[str], max_rows: int
) -> DataFrame:
    """Return both chains' vertices, with ``upper, slab, place`` and rotated coordinates ``u, w``."""
    chain_keys = [*by, "upper"]
    location_keys = [*by, "x", "y"]
    dedup_window = Window.partitionBy(*location_keys).orderBy(
        "id" if "id" in partials.columns else "x"
    )
    deduped_df = (
        partials.withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .drop("copy")
    )
    sign = when(col("upper"), -1.0).otherwise(1.0)
    rotated_df = deduped_df.withColumn(
        "upper", explode(lit([False, True]))
    ).withColumns({"u": sign * col("x"), "w": sign * col("y"), "is_own": lit(True)})
    partitioned_df = rotated_df.repartitionByRange(
        math.ceil(6 * partials.count() / max_rows), *chain_keys, "u", "w"
    )
    slab_id = 2 * spark_partition_id() + col("upper").cast("int")
    vertices = materialize_parquet(partitioned_df.withColumn("slab", slab_id))
    schema = build_schema(vertices, vertices.columns, "place bigint, is_mark boolean")

    def compute_lower_hulls(df: DataFrame, keys: Sequence[str]) -> DataFrame:
        return map_groups(df, keys, lambda table: [compute_lower_hull(table)], schema)

    vertices = materialize_parquet(compute_lower_hulls(vertices, [*chain_keys, "slab"]))
    prev_count = None
    while (count := vertices.count()) != prev_count:
        samples = compute_lower_hulls(
            vertices.filter("is_mark"), chain_keys
        ).withColumnRenamed("slab", "home")
        replicas = null_safe_join(
            samples,
            vertices.filter("place = 0").select(*chain_keys, "slab"),
            chain_keys,
        )
        replicas = (
            replicas.filter("home != slab")
            .drop("home")
            .withColumn("is_own", lit(False))
        )
        vertices = materialize_parquet(
            compute_lower_hulls(vertices.unionByName(replicas), [*chain_keys, "slab"])
        )
        prev_count = count
    return vertices


def _summarize_slabs(chains: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each slab's ``offset`` in its hull and the angles of its incoming and outgoing edges."""
    hull_window = Window.partitionBy(*by)
    chain_window = Window.partitionBy(*by, "upper").orderBy("slab")
    half_coords = struct((col("u") / 2).alias("u"), (col("w") / 2).alias("w"))
    n = col("n")
    first = col("first")
    last = col("last")

    def compute_angle(start: Column, end: Column, default: float) -> Column:
        return coalesce(
            atan2(end["w"] - start["w"], end["u"] - start["u"]), lit(default)
        )

    agg_exprs = (
        F.count("*").alias("n"),
        F.min(half_coords).alias("first"),
        F.max(half_coords).alias("last"),
    )
    return (
        chains.groupBy(*by, "upper", "slab")
        .agg(*agg_exprs)
        .select(
            *by,
            "upper",
            "slab",
            (F.sum(n).over(hull_window.orderBy("upper", "slab")) - n).alias("offset"),
            F.sum(when(~col("upper"), n)).over(hull_window).alias("n_lower"),
            F.sum(n).over(hull_window).alias("n_both"),
            (
                compute_angle(lag(last).over(chain_window), first, -math.pi) - _ROUNDING
            ).alias("enters"),
            (
                compute_angle(last, lead(first).over(chain_window), math.pi) + _ROUNDING
            ).alias("leaves"),
        )
    )


def _compute_diameters(
    chains: DataFrame, slabs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the diameter of each hull.

    The endpoints of a diameter lie on parallel supporting lines, so only slabs with overlapping
    angle ranges are compared.
    """

    def compute_tile_metrics(tile: pa.Table) -> list[pa.Table]:
        return [compute_hull_metrics(compute_hull_vertices(tile))]

    slab_cols = ["slab", "enters", "leaves"]
    lower_slabs = slabs.filter("NOT upper").select(
        *by, struct(*slab_cols).alias("below")
    )
    upper_slabs = slabs.filter("upper").select(*by, struct(*slab_cols).alias("above"))
    antipodal_pairs = null_safe_join(lower_slabs, upper_slabs, by).filter(
        "below.enters <= above.leaves AND above.enters <= below.leaves"
    )
    tile_slabs = antipodal_pairs.selectExpr(
        *by, "below.slab AS tile_a", "above.slab AS tile_b"
    )
    tile_slabs = tile_slabs.withColumn("slab", explode(array("tile_a", "tile_b")))
    tiles = null_safe_join(
        chains.select(*by, "slab", "x", "y"), tile_slabs, [*by, "slab"]
    )
    schema = build_schema(tiles, by, "diameter double")
    tile_diameters = map_groups(
        tiles, [*by, "tile_a", "tile_b"], compute_tile_metrics, schema
    )
    return tile_diameters.groupBy(*by).agg(F.max("diameter").alias("diameter"))
