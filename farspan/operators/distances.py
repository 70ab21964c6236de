"""Distances from the points of a vector frame to a second set, usually a small one.

If the second set is within the broadcast limit, it is broadcast to avoid shuffling the points. A
larger set is cross joined block by block. Either way, each duplicate row gets its own result.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, lit, min_by, struct
from pyspark.sql.types import StructType

from farspan.kernels.boxes import PlanarNearestIndex
from farspan.kernels.distance import (
    TargetBlock,
    to_column_major,
    exact,
    iter_row_chunks,
)
from farspan.kernels.tables import to_vector_matrix, with_columns
from farspan.plans.arrow import build_schema
from farspan.plans.broadcast import collect_if_small
from farspan.plans.tiles import map_cross_join

# Minimum number of planar centers for which a tree index is faster than a matrix product.
_TREE_INDEX_MIN_CENTERS = 1024


def compute_probe_distances(points: DataFrame, probes: DataFrame) -> DataFrame:
    """Return the ``dist`` from every point ``id`` to every ``probe_id``."""

    def compute_distances(batch: pa.Table, probe_block: pa.Table) -> Iterator[pa.Table]:
        ids = batch["id"].to_numpy()
        vectors = to_vector_matrix(batch)
        for chunk in (
            iter_row_chunks(len(batch), len(probe_block)) if len(probe_block) else ()
        ):
            dist = exact(
                to_vector_matrix(probe_block)[:, None], to_column_major(vectors[chunk])
            )
            point_id, probe_id = np.meshgrid(ids[chunk], probe_block["id"].to_numpy())
            yield pa.table(
                {
                    "id": point_id.ravel(),
                    "probe_id": probe_id.ravel(),
                    "dist": dist.ravel(),
                }
            )

    probes = probes.select("id", "v")
    local_probes = collect_if_small(probes)
    schema = build_schema(points, ["id"], "probe_id bigint, dist double")
    return map_cross_join(
        points.select("id", "v"),
        probes if local_probes is None else local_probes,
        compute_distances,
        schema,
    )


def nearest_center(
    points: DataFrame,
    centers: DataFrame,
    keep: Sequence[str] = (),
    tie_break: str = "id",
    farthest: bool = False,
) -> DataFrame:
    """Return each point's ``id`` and ``keep`` columns, its nearest center and the ``dist`` to it.

    The center's columns other than ``v`` are returned with the prefix ``center_``. Ties go to the
    smallest ``tie_break``. If there are no centers, these columns are null. Set ``farthest`` to
    find the farthest center instead.
    """
    center_aliases = {name: f"center_{name}" for name in centers.columns if name != "v"}
    centers, tie_break_col = (
        centers.withColumnsRenamed(center_aliases),
        center_aliases[tie_break],
    )
    point_cols = ["id", *keep]
    center_schema = build_schema(centers, list(center_aliases.values()), "dist double")
    schema = StructType(build_schema(points, point_cols).fields + center_schema.fields)

    def build_index(center_block: pa.Table) -> tuple[pa.Table, Callable]:
        center_block = center_block.sort_by(tie_break_col)
        vectors = to_vector_matrix(center_block)
        if (
            vectors.shape[1] == 2
            and len(vectors) >= _TREE_INDEX_MIN_CENTERS
            and not farthest
        ):
            return center_block, PlanarNearestIndex(vectors).closest
        return center_block, partial(TargetBlock(vectors).closest, farthest=farthest)

    def assign_centers(
        batch: pa.Table, indexed_centers: tuple[pa.Table, Callable]
    ) -> Iterator[pa.Table]:
        center_block, search = indexed_centers
        indices, dist = search(to_vector_matrix(batch))
        center_cols = {
            name: center_block[name].take(indices) for name in center_aliases.values()
        }
        yield with_columns(batch, **center_cols, dist=dist)

    points = points.select(*dict.fromkeys([*point_cols, "v"]))
    local_centers = collect_if_small(centers)
    if local_centers is None:
        sort_key = struct(-col("dist") if farthest else col("dist"), tie_break_col)
        best = min_by(struct(*schema.names), sort_key).alias("best")
        partial_schema = StructType(list(schema)).add("row_no", "long")
        partials = map_cross_join(
            points, centers, assign_centers, partial_schema, build_index
        )
        return partials.groupBy("row_no").agg(best).select("best.*")
    if len(local_centers) == 0:
        return points.select(
            *point_cols,
            *(lit(None).cast(f.dataType).alias(f.name) for f in center_schema),
        )
    return map_cross_join(points, local_centers, assign_centers, schema, build_index)


def farthest_point(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Return the point farthest from its nearest center. Ties go to the smallest id.

    Its ``dist`` is the covering radius of the centers. Returns no rows if either input is empty.
    """
    assigned = nearest_center(points, centers).filter(col("dist").isNotNull())
    return assigned.orderBy(desc("dist"), "id").limit(1)


def find_farthest_per_probe(probes: DataFrame, points: DataFrame) -> DataFrame:
    """Return each probe's columns except ``v``, with its farthest point's ``far_id`` and ``dist``.

    Ties go to the smallest id. Each task emits one row per probe.
    """

    def find_farthest_in_batch(
        batch: pa.Table, probe_block: pa.Table
    ) -> Iterator[pa.Table]:
        if len(probe_block):
            batch = batch.sort_by("id")
            indices, dist = TargetBlock(to_vector_matrix(batch)).closest(
                to_vector_matrix(probe_block), farthest=True
            )
            yield with_columns(probe_block, far_id=batch["id"].take(indices), dist=dist)

    probe_cols = [name for name in probes.columns if name != "v"]
    local_probes = collect_if_small(probes)
    schema = build_schema(probes, probe_cols, "far_id bigint, dist double")
    partials = map_cross_join(
        points.select("id", "v"),
        probes if local_probes is None else local_probes,
        find_farthest_in_batch,
        schema,
    )
    far_id = min_by("far_id", struct(-col("dist"), "far_id"))
    return partials.groupBy(*probe_cols).agg(
        far_id.alias("far_id"), F.max("dist").alias("dist")
    )


def compute_center_coverage(
    points: DataFrame, centers: DataFrame, tie_break: str = "id"
) -> DataFrame:
    """Compute the count and distance statistics of the points nearest to each center.

    Returns the centers' columns except ``v``, then ``n_points``, ``avg_dist``, ``max_dist`` and
    ``farthest_id``. A center with no assigned points has a count of 0 and null statistics.
    """
    assigned = nearest_center(
        points, centers.select(tie_break, "v"), tie_break=tie_break
    )
    center_stats = assigned.groupBy(col(f"center_{tie_break}").alias("center")).agg(
        count("*").alias("n_points"),
        avg("dist").alias("avg_dist"),
        F.max("dist").alias("max_dist"),
        min_by("id", struct(-col("dist"), "id")).alias("farthest_id"),
    )
    keyed_stats = center_stats.withColumnRenamed("center", tie_break)
    return (
        centers.drop("v").join(keyed_stats, tie_break, "left").fillna({"n_points": 0})
    )
