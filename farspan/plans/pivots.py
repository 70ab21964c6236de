"""Pivot-based tiling to find distant pairs among points of similar radius, such as unit vectors.

Shells cannot prune such points by radius, but they can be pruned by direction. Each point is
assigned to the cell of its nearest pivot, one scan computes how far each cell extends from each
pivot, and each point is then replicated only to cells that may hold a distant partner. Pivots are
chosen from a sample, which affects only cost. The bounds use all points, so no pair is missed.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, from_json, lit, pmod, xxhash64

from farspan.kernels.matching import match_pairs_greedily, find_tile_candidates
from farspan.kernels.pivots import (
    CellBounds,
    compute_cell_profiles,
    choose_pivots,
    merge_profiles,
)
from farspan.kernels.tables import to_vector_matrix, with_columns
from farspan.limits import Limits
from farspan.plans.arrow import map_partitions, build_schema
from farspan.plans.broadcast import row_width
from farspan.plans.summaries import combine, finalize_summaries
from farspan.plans.tiles import Tiles, get_block_bounds, build_block_tiles

# Maximum cells per ``tile_rows`` points. Smaller cells make matrix multiplication inefficient.
_CELLS_PER_SIDE = 4
# Number of point strips whose candidate cell lists are batched into one output table.
_STRIPS_PER_TABLE = 64


@dataclass(frozen=True)
class _Layout:
    """The number of hash blocks per cell, with estimated pair and replicated row counts."""

    n_blocks: np.ndarray
    n_pairs: float
    n_copies: float

    @classmethod
    def of(
        cls, points: DataFrame, counts: np.ndarray, traffic: np.ndarray
    ) -> "_Layout":
        """Use the largest blocks that give every core some tiles, up to the per-task limit."""
        tile_rows, (max_block_rows, target_blocks) = Limits.of(
            points
        ).tile_rows, get_block_bounds(points)
        n_pairs = (traffic * traffic.T).sum() / 2
        block_rows = np.clip(
            math.sqrt(2 * n_pairs) / target_blocks, tile_rows, max_block_rows
        )
        n_blocks = np.ceil(counts / block_rows).astype(np.int64)
        return cls(n_blocks, n_pairs, (traffic @ n_blocks).sum())

    def beats(self, other: "_Layout") -> bool:
        """Return whether this layout compares fewer pairs without shuffling more points."""
        return self.n_pairs < other.n_pairs and self.n_copies <= other.n_copies


def build_pivot_tiles(
    points: DataFrame, n_points: int, n_pairs: int, owner_col: str, threshold: float
) -> tuple[Tiles, float] | None:
    """Return tiles covering every pair at or above a distance threshold, and that threshold.

    At least one pair with distinct owners must reach ``threshold``, which is increased if the sample
    has more distant pairs. Oversized cells are split into blocks like any large group. Returns None
    if unpruned tiles would be cheaper.
    """
    limits = Limits.of(points)
    tile_rows = limits.tile_rows
    sample = (
        points.sample(min(1.0, 2 * tile_rows / n_points), 0)
        .limit(2 * tile_rows)
        .toArrow()
    )
    if len(sample) < 2:
        return None
    # Points used to choose pivots are biased towards them, so estimate traffic on the holdout half.
    train, holdout = (sample.take(np.arange(start, len(sample), 2)) for start in (0, 1))
    matches = match_pairs_greedily(
        find_tile_candidates(train, holdout, n_pairs, owner_col), n_pairs
    )
    threshold = max(threshold, matches[-1].dist) if matches else threshold

    # The profiles, and the bounds sent to every task, each hold one value per pair of pivots.
    max_values = min(limits.task_values, limits.broadcast_values) // 2
    max_pivots = min(math.isqrt(max_values), max_values // row_width(points))
    pivots = choose_pivots(
        to_vector_matrix(train),
        max(1, min(max_pivots, _CELLS_PER_SIDE * n_points // tile_rows)),
    )
    compute_profiles = partial(compute_cell_profiles, pivots=pivots)
    baseline = _Layout.of(
        points, np.array([n_points]), np.full((1, 1), float(n_points))
    )

    def estimate_layout(bounds: CellBounds) -> _Layout:
        counts = bounds.counts * (n_points / bounds.counts.sum())
        traffic = bounds.traffic(to_vector_matrix(holdout)) * (n_points / len(holdout))
        return _Layout.of(points, counts, traffic)

    # Sample bounds are optimistic. Skip the full scan if even they don't beat the baseline.
    if not estimate_layout(
        CellBounds(compute_profiles(sample), pivots, threshold)
    ).beats(baseline):
        return None
    schema = build_schema(points, [], "cell bigint, n_points bigint, v array<double>")
    partials = combine(points, merge_profiles, ["cell"], compute_profiles, schema)
    bounds = CellBounds(
        finalize_summaries(partials, merge_profiles, ["cell"]).toArrow(),
        pivots,
        threshold,
    )
    layout = estimate_layout(bounds)
    return (
        (_build_cell_pair_tiles(points, bounds, layout), threshold)
        if layout.beats(baseline)
        else None
    )


def _build_cell_pair_tiles(
    points: DataFrame, bounds: CellBounds, layout: _Layout
) -> Tiles:
    """Replicate each point to the blocks of its candidate cells, dropping points that have none."""

    def with_cells(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for table in tables:
            for batch in batched(
                bounds.facing(to_vector_matrix(table)), _STRIPS_PER_TABLE
            ):
                cells, indices, masks = zip(*batch)
                cell_ids = np.repeat(cells, list(map(len, indices)))
                mask = np.vstack(masks)
                offsets = np.append(0, mask.sum(axis=1).cumsum())
                candidate_cells = pa.ListArray.from_arrays(
                    offsets, np.nonzero(mask)[1].astype(np.int32)
                )
                yield with_columns(
                    table.take(np.concatenate(indices)),
                    cell=cell_ids,
                    facing=candidate_cells,
                )

    def lookup_by_cell(values: np.ndarray, cell_col: str) -> Column:
        return from_json(lit(str(values.tolist())), "array<bigint>")[col(cell_col)]

    schema = build_schema(points, points.columns, "cell int, facing array<int>")
    replicated_df = map_partitions(points, with_cells, schema).withColumn(
        "facing", explode("facing")
    )
    ends = np.cumsum(layout.n_blocks)
    starts = ends - layout.n_blocks
    block = lookup_by_cell(starts, "cell") + pmod(
        xxhash64("id"), lookup_by_cell(layout.n_blocks, "cell")
    )
    first_partner = lookup_by_cell(starts, "facing")
    last_partner = lookup_by_cell(ends - 1, "facing")
    tiles = build_block_tiles(
        replicated_df, (), block, last_partner, layout.n_pairs, first_partner
    )
    return tiles._replace(rows=tiles.rows.drop("cell", "facing"))
