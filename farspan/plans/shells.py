"""Shell-based tiling that prunes pairs of points that cannot be far apart.

The distance between two points is at most the sum of their *radii*, their distances from the mean.
A distance threshold is first derived from the *seeds*, the outermost points. All points are then
bucketed into concentric shells, and only shells whose combined radii reach the threshold are paired.
On clustered data this prunes nearly all pairs. On a sphere it prunes none, so ``plans.pivots`` is
used instead.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, from_json, lit, pmod, when, xxhash64

from farspan.kernels.distance import TargetBlock, distance_to_nearest
from farspan.kernels.matching import match_pairs_greedily, find_tile_candidates
from farspan.kernels.tables import (
    first_row_per_code,
    factorize_groups,
    rows_by_code,
    run_positions,
    mark_run_starts,
    to_vector_matrix,
    with_columns,
)
from farspan.limits import Limits
from farspan.plans.arrow import map_tables, build_schema
from farspan.plans.cluster import checkpoint_df
from farspan.plans.pivots import build_pivot_tiles
from farspan.plans.summaries import combine, finalize_summaries, count_and_mean
from farspan.plans.tiles import (
    Tiles,
    get_block_bounds,
    build_block_tiles,
    build_group_tiles,
)

_N_SHELLS = 256
# Sample size for estimating whether shells would prune enough pairs to be worthwhile.
_SAMPLE_ROWS = 500
# Relative tolerance for rounding error in the triangle inequality.
_ROUNDING_TOLERANCE = 1e-9


def build_shell_tiles(
    points: DataFrame, n_pairs: int, owner_col: str
) -> tuple[Tiles, float] | None:
    """Return tiles covering every matchable pair at or above a distance threshold, and that threshold.

    At least one pair reaches the threshold, and usually all ``n_pairs`` do. Returns None if there
    are no pairs.
    """
    n_points, mean = count_and_mean(points)
    if n_points < 2:
        return None
    tile_rows = Limits.of(points).tile_rows

    def with_radius(table: pa.Table) -> pa.Table:
        radius = distance_to_nearest(to_vector_matrix(table), mean[None])
        return with_columns(table, radius=radius, inner=np.zeros(len(table)))

    def select_outermost(table: pa.Table) -> pa.Table:
        return _select_seeds(
            _limit_owners_in_table(table, 2 * n_pairs, owner_col), tile_rows, owner_col
        )

    schema = build_schema(points, points.columns, "radius double, inner double")
    seeds = finalize_summaries(
        combine(points, select_outermost, (), with_radius, schema), select_outermost
    ).toArrow()
    matches = match_pairs_greedily(
        find_tile_candidates(seeds, None, n_pairs, owner_col), n_pairs
    )
    if not matches:
        return None
    max_radius = seeds["radius"][0].as_py()
    inner_radius = seeds["inner"][0].as_py()
    # A threshold that most points reach by pairing with one distant outlier would prune nothing.
    threshold = min(
        [matches[0].dist]
        + [
            pair.dist
            for pair in matches
            if pair.dist >= math.hypot(max_radius, inner_radius)
        ]
    )
    if not math.isfinite(threshold + max_radius):
        return build_group_tiles(points, at_most=n_points), threshold
    sample_radii = distance_to_nearest(
        to_vector_matrix(points.limit(_SAMPLE_ROWS).toArrow()), mean[None]
    )
    if np.mean(sample_radii[:, None] + sample_radii >= threshold) > 0.5:
        pivot_result = build_pivot_tiles(
            points, n_points, n_pairs, owner_col, threshold
        )
        return pivot_result or (build_group_tiles(points, at_most=n_points), threshold)

    min_distance = threshold - max_radius * _ROUNDING_TOLERANCE
    min_radius = max(0.0, min_distance - max_radius)
    shell_radii = np.append(
        max_radius, np.linspace(max(inner_radius, min_radius), min_radius, _N_SHELLS)
    )

    def select_candidates(table: pa.Table) -> pa.Table:
        table = with_radius(table)
        table = table.filter(
            _compute_candidate_mask(table, seeds, inner_radius, min_distance)
        )
        shell = (
            np.searchsorted(-shell_radii, -table["radius"].to_numpy(), side="right") - 1
        )
        return _limit_owners_in_table(
            with_columns(table, shell=shell), 2 * n_pairs, owner_col
        )

    candidates = map_tables(
        points, select_candidates, build_schema(points, points.columns, "shell int")
    )
    candidates = checkpoint_df(
        _limit_owners_per_location(candidates, 2 * n_pairs, owner_col)
    )
    return (
        _build_shell_pair_tiles(candidates, shell_radii, min_distance, n_points),
        threshold,
    )


def _select_seeds(sorted_points: pa.Table, size: int, owner_col: str) -> pa.Table:
    """Select up to ``size`` outermost points, capping the number per owner.

    The input must be sorted by descending radius. ``inner`` bounds the radii of all excluded points.
    """
    owner_codes = factorize_groups(sorted_points, [owner_col])
    owner_order = np.argsort(owner_codes, kind="stable")
    indices = np.sort(
        owner_order[run_positions(owner_codes[owner_order]) <= size // 8]
    )[:size]
    excluded_radii = np.delete(sorted_points["radius"].to_numpy(), indices)
    inner_radius = excluded_radii.max(initial=sorted_points["inner"].to_numpy().max())
    return with_columns(
        sorted_points.take(indices), inner=np.full(len(indices), inner_radius)
    )


def _compute_candidate_mask(
    table: pa.Table, seeds: pa.Table, inner_radius: float, min_distance: float
) -> np.ndarray:
    """Flag points that are at least ``min_distance`` from a seed, or may be from a non-seed point."""
    points = to_vector_matrix(table)
    radii = table["radius"].to_numpy()
    targets = TargetBlock(to_vector_matrix(seeds))
    seed_radii = seeds["radius"].to_numpy()
    is_candidate = radii + inner_radius >= min_distance
    n_seeds = np.searchsorted(-seed_radii, radii - min_distance, side="right")
    undecided = np.flatnonzero(~is_candidate & (n_seeds > 0))
    for bucket in rows_by_code(np.log2(n_seeds[undecided]).astype(int)):
        indices = undecided[bucket]
        is_candidate[indices] = (
            targets.reach(points[indices], slice(n_seeds[indices].max()))
            >= min_distance
        )
    return is_candidate


def _limit_owners_per_location(
    points: DataFrame, max_owners: int, owner_col: str
) -> DataFrame:
    """Keep the first ``max_owners`` owners per location. One is always unmatched and wins ties."""
    if owner_col != "id":
        points = points.groupBy("shell", "v", owner_col).agg(F.min("id").alias("id"))
    row_number = F.row_number().over(Window.partitionBy("spot", "v").orderBy("id"))
    ranked_df = points.withColumn("spot", xxhash64("v")).withColumn("place", row_number)
    return ranked_df.filter(col("place") <= max_owners).drop("spot", "place")


def _limit_owners_in_table(
    table: pa.Table, max_owners: int, owner_col: str
) -> pa.Table:
    """Apply the ``_limit_owners_per_location`` rule within one table, sorted by descending radius."""
    if len(table) == 0:
        return table
    table = table.sort_by([("radius", "descending"), ("id", "ascending")])
    location_ids = np.cumsum(mark_run_starts(to_vector_matrix(table)))
    indices = first_row_per_code(
        factorize_groups(with_columns(table, spot=location_ids), ["spot", owner_col])
    )
    return table.take(indices[run_positions(location_ids[indices]) < max_owners])


def _build_shell_pair_tiles(
    points: DataFrame, shell_radii: np.ndarray, min_distance: float, n_total: int
) -> Tiles:
    """Split the concatenated shells into blocks and pair those that can be ``min_distance`` apart.

    Smaller blocks prune more pairs. The block size grows while the tiles would hold more rows than
    unpruned tiles of all ``n_total`` points.
    """
    counts = np.zeros(len(shell_radii), np.int64)
    for shell, count in points.groupBy("shell").count().collect():
        counts[shell] = count
    ends = np.cumsum(counts)
    starts = ends - counts
    n_partner_shells = np.searchsorted(
        -shell_radii, shell_radii - min_distance, side="right"
    )
    n_partners = np.maximum(1, np.append(0, ends)[n_partner_shells])

    def get_last_partners(block_rows: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the last partner block for each shell's first block and for its remaining blocks."""
        tail_bounds = (n_partners - 1) // block_rows
        return (
            tail_bounds[
                np.searchsorted(starts, starts // block_rows * block_rows, side="right")
                - 1
            ],
            tail_bounds,
        )

    def estimate_copies(block_rows: int) -> float:
        head_counts = np.minimum(counts, block_rows - starts % block_rows)
        head_bounds, tail_bounds = get_last_partners(block_rows)
        return head_counts @ (head_bounds + 1.0) + (counts - head_counts) @ (
            tail_bounds + 1.0
        )

    block_rows, (max_block_rows, target_blocks) = Limits.of(
        points
    ).tile_rows, get_block_bounds(points)
    n_baseline_blocks = math.ceil(
        max(n_total / max_block_rows, min(n_total / block_rows, target_blocks))
    )
    while (
        estimate_copies(block_rows) > n_total * n_baseline_blocks
        and block_rows < max_block_rows
    ):
        block_rows = min(2 * block_rows, max_block_rows)

    def lookup_by_shell(values: np.ndarray) -> Column:
        return from_json(lit(str(values.tolist())), "array<bigint>")[col("shell")]

    block = floor(
        (lookup_by_shell(starts) + pmod(xxhash64("id"), lookup_by_shell(counts)))
        / block_rows
    )
    head_bound, tail_bound = map(lookup_by_shell, get_last_partners(block_rows))
    last_partner = when(
        block == lookup_by_shell(starts // block_rows), head_bound
    ).otherwise(tail_bound)
    return build_block_tiles(
        points, (), block, last_partner, estimate_copies(block_rows) * block_rows / 2
    )
