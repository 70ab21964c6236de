"""K-center clustering that tolerates outliers, which plain traversal would select as centers.

Points are counted once per cell of a fine grid. The counts are rolled up through nested grids to
the finest one whose densest cells contain all but the allowed outliers. Those cells, weighted by
their counts, are used to generate candidate sets of centers. A single scan evaluates every
candidate, including plain traversal, on all points, and the tightest cover is selected.
"""

import math
from bisect import bisect_left
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    desc,
    greatest,
    lit,
    min_by,
    rint,
    shiftright,
    transform,
    when,
)

from farspan.kernels.cover import (
    FINEST_LEVEL,
    band_bounds,
    distances_to_bands,
    find_densest_disks,
)
from farspan.kernels.distance import distance_to_nearest
from farspan.kernels.tables import concat, to_vector_matrix, with_columns
from farspan.limits import require_positive
from farspan.operators.distances import nearest_center
from farspan.operators.sampling import ticket
from farspan.operators.traversal import k_center
from farspan.plans.arrow import create_local_df, map_tables, build_schema
from farspan.plans.broadcast import materialize
from farspan.plans.cluster import fresh_folder, materialize_parquet
from farspan.plans.ranking import write_ranked

# Number of grid levels from the scale of the largest coordinate down to double precision.
_N_LEVELS = 54
# Index of the cell at zero. Its bits alternate, so zero lies well inside a cell at every level.
_ORIGIN = (1 << 62) // 3
_MIN_CELLS = 1024
_CELLS_PER_CENTER = 16


def k_center_with_outliers(
    points: DataFrame, k: int, outlier_share: float, n_cells: int | None = None
) -> DataFrame:
    """Select up to ``k`` centers that tightly cover all but ``outlier_share`` of the points.

    Each center has ``n_points`` within ``radius`` and ``n_outliers`` beyond it. ``radius`` is the
    exact minimum that keeps the outliers within their allowed share. Input rows are deduplicated.

    In the plane, the grid cell size is at most about 4 / (sqrt(n_cells / k) - 2) times the optimal
    radius. ``n_cells`` defaults to 16 per center, with a minimum of 1,024. Selecting among the
    cells takes time quadratic in ``n_cells`` and independent of the number of points.
    """
    n_cells = max(_MIN_CELLS, _CELLS_PER_CENTER * k) if n_cells is None else n_cells
    require_positive(k=k, n_cells=n_cells)
    if not 0 <= outlier_share < 1:
        raise ValueError(
            f"outlier_share must be at least 0 and below 1, got {outlier_share}"
        )
    points = materialize_parquet(points.select("id", "v").distinct())
    max_abs_coord = F.max(greatest(array_max("v"), -array_min("v")))
    n_points, extent = points.agg(count("*"), max_abs_coord).first()
    if not n_points:
        columns = (
            "rnk bigint, id bigint, v array<double>, n_points bigint, n_outliers bigint"
        )
        return create_local_df(points.sparkSession, [], f"{columns}, radius double")
    n_outliers = int(outlier_share * n_points)

    level = _estimate_grid_level(points, n_points, outlier_share, extent, n_cells)
    cells = _collect_densest_cells(points, level, n_points - n_outliers, n_cells)
    # Any fraction of the points outside the densest cells may be outliers, so try several budgets.
    weights = cells["n"].to_numpy()
    n_excluded = n_points - int(weights.sum())
    outlier_budgets = [
        max(0, n_outliers - n_excluded * quarters // 4) for quarters in range(5)
    ]
    candidates = [k_center(points, k).toArrow().sort_by("rnk")]
    candidates += map(
        cells.take,
        find_densest_disks(to_vector_matrix(cells), weights, k, outlier_budgets),
    )

    cutoffs = _find_cutoff_bands(points, candidates, n_outliers)
    return _compute_center_metrics(
        points, candidates[cutoffs.index(min(cutoffs))], *min(cutoffs)
    )


def _estimate_grid_level(
    points: DataFrame, n_points: int, outlier_share: float, extent: float, n_cells: int
) -> int:
    """Use a sample to estimate a grid level (cell size 2 ** level) slightly finer than needed."""
    sampled_points = points.filter(
        ticket(0) <= 16 * max(n_cells, _MIN_CELLS) / n_points
    )
    sample = to_vector_matrix(sampled_points.toArrow())
    expected_outliers = outlier_share * len(sample)

    def is_coarse_enough(level: int) -> bool:
        counts = np.unique(np.rint(sample / 2.0**level), axis=0, return_counts=True)[1]
        return (
            np.sort(counts)[:-n_cells].sum()
            <= expected_outliers + 4 * math.sqrt(expected_outliers) + 4
        )

    coarsest_level = min(math.frexp(extent)[1] + 1, 1023)
    finer_levels = range(max(FINEST_LEVEL, coarsest_level - _N_LEVELS), coarsest_level)
    return finer_levels.start + bisect_left(finer_levels, True, key=is_coarse_enough)


def _collect_densest_cells(
    points: DataFrame, level: int, min_points: int, n_cells: int
) -> pa.Table:
    """Collect the count ``n`` and lowest-id point of cells that together cover ``min_points``."""

    def aggregate_cells(df: DataFrame) -> DataFrame:
        representative = F.min("id").alias("id"), min_by("v", "id").alias("v")
        return df.groupBy("cell").agg(F.sum("n").alias("n"), *representative)

    cell = transform("v", lambda x: rint(x / 2.0**level).cast("bigint") + _ORIGIN)
    finest_cells = materialize_parquet(
        aggregate_cells(points.withColumns({"cell": cell, "n": lit(1)}))
    )

    @cache
    def collect_top_cells(n_steps: int) -> pa.Table:
        coarsened = finest_cells.withColumn(
            "cell", transform("cell", lambda i: shiftright(i, n_steps))
        )
        cells = (aggregate_cells(coarsened) if n_steps else finest_cells).drop("cell")
        return cells.orderBy(desc("n"), "id").limit(n_cells).toArrow()

    def covers_enough_points(n_steps: int) -> bool:
        return collect_top_cells(n_steps)["n"].to_numpy().sum() >= min_points

    low, high = 0, 0
    while not covers_enough_points(high):
        low, high = high + 1, 2 * high + 1
    return collect_top_cells(
        low + bisect_left(range(low, high), True, key=covers_enough_points)
    )


def _find_cutoff_bands(
    points: DataFrame, candidates: list[pa.Table], n_outliers: int
) -> list[tuple[int, int]]:
    """Return the distance band of each candidate's farthest inlier and its rank in that band."""
    center_matrices = list(map(to_vector_matrix, candidates))

    def compute_histograms(table: pa.Table) -> pa.Table:
        histograms = []
        for candidate_idx, centers in enumerate(center_matrices):
            distances = distance_to_nearest(to_vector_matrix(table), centers)
            band, n = np.unique(distances_to_bands(distances), return_counts=True)
            histograms.append(
                pa.table(
                    {"proposal": np.full(len(n), candidate_idx), "band": band, "n": n}
                )
            )
        return concat(histograms)

    schema = build_schema(points, [], "proposal bigint, band bigint, n bigint")
    partials = map_tables(points.select("v"), compute_histograms, schema)
    totals = partials.groupBy("proposal", "band").agg(F.sum("n").alias("n")).toArrow()
    totals = totals.sort_by([("band", "descending")])
    cutoffs = []
    for candidate_idx in range(len(candidates)):
        histogram = totals.filter(totals["proposal"].to_numpy() == candidate_idx)
        cumulative_counts = histogram["n"].to_numpy().cumsum()
        cutoff_idx = np.searchsorted(cumulative_counts, n_outliers, side="right")
        cutoffs.append(
            (
                histogram["band"][cutoff_idx].as_py(),
                int(cumulative_counts[cutoff_idx] - n_outliers - 1),
            )
        )
    return cutoffs


def _compute_center_metrics(
    points: DataFrame, chosen: pa.Table, band: int, rank_in_band: int
) -> DataFrame:
    """Return centers with inlier and outlier counts and the radius. Only ``band`` is ranked."""
    spark, dist, (low, high) = (
        points.sparkSession,
        col("dist"),
        map(float, band_bounds(band)),
    )
    schema = build_schema(points, ["id", "v"], "rnk bigint")
    centers = create_local_df(
        spark, with_columns(chosen, rnk=np.arange(len(chosen))), schema
    )
    assignments = nearest_center(
        points, centers.select("rnk", "v"), tie_break="rnk"
    ).select(
        col("center_rnk").alias("rnk"),
        when(dist < low, -math.inf)
        .when(dist > high, math.inf)
        .otherwise(dist)
        .alias("dist"),
        when(dist.between(low, high), col("id")).alias("id"),
    )
    distance_counts = materialize_parquet(
        assignments.groupBy(*assignments.columns).count()
    )

    path = fresh_folder(spark, "ranked")
    ranked = write_ranked(
        distance_counts.filter("id IS NOT NULL"), ["dist", "id"], path, "place"
    )
    radius = lit(ranked.filter(col("place") == rank_in_band).first().dist)
    cluster_counts = distance_counts.groupBy("rnk").agg(
        F.sum(when(dist <= radius, col("count")).otherwise(0)).alias("n_points"),
        F.sum(when(dist > radius, col("count")).otherwise(0)).alias("n_outliers"),
    )
    return materialize(centers.join(cluster_counts, "rnk").withColumn("radius", radius))
