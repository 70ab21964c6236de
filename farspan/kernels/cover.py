"""Solvers for small covering problems on a bounded-size summary of the points."""

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa

from farspan.kernels.distance import (
    to_column_major,
    distance_to_nearest,
    exact,
    iter_row_chunks,
)
from farspan.kernels.tables import (
    first_row_per_code,
    factorize_groups,
    to_xy_matrix,
    with_columns,
)

#: Grid level at which each cell (side length 2 ** level) contains a single representable point.
FINEST_LEVEL = -1074
_COARSEST_LEVEL = 1024
# Low-order bits of a double that are dropped when binning distances: 256 bands per power of two.
_BAND_BITS = 44


def distances_to_bands(distances: np.ndarray) -> np.ndarray:
    """Map each distance to the index of its band, a log-scale bin about 0.3% wide."""
    return distances.view(np.int64) >> _BAND_BITS


def band_bounds(bands: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum distance of each band."""
    low_bits = np.int64(bands) << _BAND_BITS
    low = low_bits.view(float)
    high = (low_bits + ((1 << _BAND_BITS) - 1)).view(float)
    return low, np.where(np.isinf(low), low, high)


def downsample_to_grid(table: pa.Table, max_cells: int) -> pa.Table:
    """Keep the smallest id per cell on the finest grid with at most ``max_cells`` occupied cells.

    The ``level`` column records the grid level. Grids are nested, so the result is independent of
    batching and order, and every dropped point shares a cell with a retained point.
    """
    table = table.sort_by("id")

    def first_per_cell(rows: pa.Table, level: int) -> np.ndarray:
        xy = to_xy_matrix(rows)
        with np.errstate(over="ignore"):
            cell_coords = np.floor(np.ldexp(xy, -level))
            corners = np.where(
                np.isfinite(cell_coords), np.ldexp(cell_coords, level), xy
            )
        # Adding zero normalizes -0.0 to 0.0, which Arrow would otherwise treat as distinct.
        x, y = corners.T + 0.0
        return first_row_per_code(
            factorize_groups(pa.table({"x": x, "y": y}), ["x", "y"])
        )

    level = int(table["level"].to_numpy().max())
    table = table.take(first_per_cell(table, level))
    if len(table) > max_cells:
        levels = range(level, _COARSEST_LEVEL)
        level += bisect_left(
            levels, True, key=lambda n: len(first_per_cell(table, n)) <= max_cells
        )
        table = table.take(first_per_cell(table, level))
    return with_columns(table, level=np.full(len(table), level, np.int32))


def find_densest_disks(
    points: np.ndarray, weights: np.ndarray, k: int, outlier_budgets: Sequence[int]
) -> list[list[int]]:
    """Return candidate sets of up to ``k`` center indices for weighted k-center with outliers.

    Each value in ``outlier_budgets`` is a total weight that may remain uncovered. For each trial
    radius, greedily select the disk with the most uncovered weight ``k`` times. Marking everything
    within three times the radius as covered gives a 3-approximation (Charikar, Khuller, Mount and
    Narasimhan, 2001), while marking only the disk itself is usually tighter. Both are tried, and
    the best result for each budget is returned.
    """
    points, candidates = to_column_major(points), set()

    def iter_distances(rows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_row_chunks(len(rows), len(points)):
            yield weights[rows[chunk]], exact(points[rows[chunk], None], points)

    def sum_weight_within(rows: np.ndarray, radius: float) -> np.ndarray:
        return sum(
            row_weights @ (dist <= radius) for row_weights, dist in iter_distances(rows)
        )

    all_rows = np.arange(len(points))
    bands = (
        np.unique(distances_to_bands(dist)) for _, dist in iter_distances(all_rows)
    )
    _, radii = band_bounds(reduce(np.union1d, bands))
    total_weight_within = cache(partial(sum_weight_within, all_rows))

    @cache
    def compute_uncovered_weight(radius: float, expansion: int) -> int:
        gain = total_weight_within(radius)
        uncovered = np.ones(len(points), bool)
        centers = []
        while len(centers) < k and uncovered.any():
            centers.append(int(gain.argmax()))
            covered = uncovered & (
                exact(points[centers[-1]], points) <= expansion * radius
            )
            gain = gain - sum_weight_within(np.flatnonzero(covered), radius)
            uncovered &= ~covered
        candidates.add(tuple(centers))
        return weights[uncovered].sum()

    def get_cover_radius(centers: tuple[int, ...], budget: int) -> float:
        distances = distance_to_nearest(points, points[list(centers)])
        desc_order = np.argsort(-distances)
        n_outliers = weights[desc_order].cumsum().searchsorted(budget, side="right")
        return distances[desc_order[min(n_outliers, len(points) - 1)]]

    for expansion in (1, 3):
        for budget in outlier_budgets:
            bisect_left(
                radii,
                True,
                key=lambda r: compute_uncovered_weight(r, expansion) <= budget,
            )
    best = {
        min(sorted(candidates), key=lambda c: get_cover_radius(c, b))
        for b in outlier_budgets
    }
    return sorted(map(list, best))


def approx_min_enclosing_ball(
    points: np.ndarray, tolerance: float
) -> tuple[np.ndarray, float]:
    """Return an approximate center and a lower bound on the minimum enclosing ball's radius.

    All points lie within ``1 + tolerance`` times that radius of the center. Uses Frank-Wolfe
    iteration on the dual problem (Yildirim, 2008).
    """
    offsets = points - points[0]
    scale = np.abs(offsets).max()
    if scale == 0:
        return points[0], 0.0
    offsets /= scale
    sq_norms = np.einsum("ij,ij->i", offsets, offsets)
    center, variance = offsets[0], 0.0
    while True:
        sq_dists = sq_norms - 2 * (offsets @ center) + center @ center
        farthest = sq_dists.argmax()
        if not sq_dists[farthest] > (1 + tolerance) ** 2 * variance:
            return points[0] + scale * center, float(scale * np.sqrt(variance))
        step = (1 - variance / sq_dists[farthest]) / 2
        center = center + step * (offsets[farthest] - center)
        variance = (1 - step) * (variance + step * sq_dists[farthest])
