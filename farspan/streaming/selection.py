"""Single-pass, bounded-memory k-center and diversity selection over an entire stream."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from farspan.kernels.cover import FINEST_LEVEL, downsample_to_grid
from farspan.kernels.matching import select_diverse_rows
from farspan.kernels.swaps import mean_distance
from farspan.kernels.tables import to_xy_matrix, to_vector_array, with_columns
from farspan.kernels.traversal import select_k_centers
from farspan.limits import require_positive
from farspan.plans.arrow import Kernel, map_groups, build_schema
from farspan.plans.summaries import combine, finalize_summaries
from farspan.sources.snapshots import Snapshot
from farspan.streaming.sinks import start_snapshot_sink

_CELLS_PER_CENTER = 64
_CANDIDATES_PER_POINT = 16


def start_k_center(
    points: DataFrame, path: str, k: int, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``centers`` snapshot table: up to ``k`` planar points and a ``radius_bound``.

    Every point seen is within that bound of a center. The ``grid`` state table holds one point per
    cell of the finest grid with at most ``64 * k`` occupied cells. A finer grid would exceed that
    limit, which proves that the cell diagonal is less than the optimal radius. The bound is thus at
    most three times the optimal radius, and the result is independent of arrival order.
    """
    require_positive(k=k)
    downsample = partial(downsample_to_grid, max_cells=_CELLS_PER_CENTER * k)

    def select_centers(grid: pa.Table) -> list[pa.Table]:
        centers = select_k_centers(
            with_columns(grid, v=to_vector_array(to_xy_matrix(grid))), k
        )
        level = grid["level"][0].as_py()
        diagonal = 0.0 if level == FINEST_LEVEL else np.ldexp(math.sqrt(2), level)
        bound = (centers["radius"][-1].as_py() + diagonal) * (1 + 1e-12)
        return [with_columns(centers, radius_bound=np.full(len(centers), bound))]

    def update_snapshot(batch: DataFrame, current: Snapshot, draft: Snapshot) -> None:
        grid = draft.write(
            "grid", _summarize_rows(current.plus("grid", batch), downsample)
        )
        schema = build_schema(grid, ["id", "x", "y"], "radius_bound double")
        draft.write("centers", map_groups(grid, (), select_centers, schema))

    rows = points.select("id", "x", "y", lit(FINEST_LEVEL).alias("level"))
    return start_snapshot_sink(rows, path, update_snapshot, every)


def start_diversity(
    points: DataFrame, path: str, k: int, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``selection`` snapshot table: up to ``k`` distinct, widely separated vectors.

    Rows are ranked by id and include ``n_points`` (total points seen) and ``avg_dist``. The
    ``coreset`` state table holds ``16 * k`` farthest-first centers of the previous state and the
    batch. The selection is the better of greedy matching and farthest-first traversal on that
    coreset. The retained points depend on arrival order.
    """
    require_positive(k=k)

    def build_coreset(table: pa.Table) -> pa.Table:
        centers = select_k_centers(table, _CANDIDATES_PER_POINT * k).select(
            table.column_names
        )
        weight = np.zeros(len(centers), np.int64)
        weight[0] = table["weight"].to_numpy().sum()
        return with_columns(centers, weight=weight)

    def select_diverse_points(coreset: pa.Table) -> list[pa.Table]:
        candidates = select_diverse_rows(coreset, k), select_k_centers(coreset, k)
        best = max(
            candidates, key=lambda candidate: mean_distance(candidate) or 0.0
        ).sort_by("id")
        n_points = pa.repeat(int(coreset["weight"].to_numpy().sum()), len(best))
        avg_dist = pa.repeat(mean_distance(best), len(best))
        return [
            with_columns(
                best, rnk=np.arange(len(best)), n_points=n_points, avg_dist=avg_dist
            )
        ]

    def update_snapshot(batch: DataFrame, current: Snapshot, draft: Snapshot) -> None:
        coreset = draft.write(
            "coreset", _summarize_rows(current.plus("coreset", batch), build_coreset)
        )
        schema = build_schema(
            coreset, ["id", "v"], "rnk bigint, n_points bigint, avg_dist double"
        )
        draft.write("selection", map_groups(coreset, (), select_diverse_points, schema))

    rows = points.select("id", "v", lit(1).cast("bigint").alias("weight"))
    return start_snapshot_sink(rows, path, update_snapshot, every)


def _summarize_rows(df: DataFrame, reducer: Kernel) -> DataFrame:
    return finalize_summaries(combine(df, reducer), reducer)
