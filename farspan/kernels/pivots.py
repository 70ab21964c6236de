"""Bound the distances between two Voronoi *cells*, the sets of points that share a nearest pivot.

For a point a with pivot p and a point b with pivot q,

    |a - b|^2 = |a - q|^2 + |b - p|^2 - |p - q|^2 - 2 (a - p).(b - q).

The bound therefore needs only each cell's *profile*: its maximum squared distance to every pivot.
Only the last term is estimated, using the product of the cells' radii. The triangle inequality
would be loose by their sum, which prunes almost nothing for points on a sphere.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from farspan.kernels.distance import TargetBlock, iter_row_chunks
from farspan.kernels.tables import rows_by_code, to_vector_array, to_vector_matrix

# Number of k-means iterations. Moving each pivot to its cell's centroid shrinks the radii.
_CENTERING_STEPS = 3
# Relative tolerance for rounding error in a sum of squares.
_ROUNDING_TOLERANCE = 1e-9


def choose_pivots(sample: np.ndarray, max_pivots: int) -> np.ndarray:
    """Choose distinct pivots that follow the sample's density, to roughly balance cell sizes."""
    pivots = sample[np.linspace(0, len(sample) - 1, max_pivots).astype(int)]
    for _ in range(_CENTERING_STEPS):
        cells, _ = TargetBlock(np.unique(pivots, axis=0)).closest(sample)
        pivots = np.array(
            [(sample[rows] / len(rows)).sum(axis=0) for rows in rows_by_code(cells)]
        )
    return pivots


def compute_cell_profiles(table: pa.Table, pivots: np.ndarray) -> pa.Table:
    """Return each ``cell``, its ``n_points`` and bounds ``v`` on squared distances to pivots."""
    points = to_vector_matrix(table)
    pivot_block = TargetBlock(pivots)
    cells, _ = pivot_block.closest(points)
    rows_by_cell = rows_by_code(cells)
    sq_bounds = np.zeros((len(rows_by_cell), len(pivots)))
    for cell_bounds, rows in zip(sq_bounds, rows_by_cell):
        for chunk in iter_row_chunks(len(rows), max(pivots.shape)):
            sq_dist, error_bound = pivot_block.squares(points[rows[chunk]])
            with np.errstate(all="ignore"):
                np.maximum(
                    cell_bounds,
                    sq_dist.max(axis=1) + error_bound.max(),
                    out=cell_bounds,
                )
    return _build_profile_table(
        np.unique(cells), list(map(len, rows_by_cell)), sq_bounds
    )


def merge_profiles(profiles: pa.Table) -> pa.Table:
    """Merge partial profiles into one row per cell."""
    cells = profiles["cell"].to_numpy()
    counts = profiles["n_points"].to_numpy()
    rows_by_cell = rows_by_code(cells)
    sq_bounds = to_vector_matrix(profiles)
    merged = np.array([sq_bounds[rows].max(axis=0) for rows in rows_by_cell])
    return _build_profile_table(
        np.unique(cells), [counts[rows].sum() for rows in rows_by_cell], merged
    )


class CellBounds:
    """Identifies the cells that may contain a point at least ``min_dist`` from a query point."""

    def __init__(self, profiles: pa.Table, pivots: np.ndarray, min_dist: float):
        cells = profiles["cell"].to_numpy()
        n_cells = len(pivots)
        #: Number of points in each pivot's cell.
        self.counts = np.zeros(n_cells, np.int64)
        self.counts[cells] = profiles["n_points"].to_numpy()
        sq_bounds = np.zeros((n_cells, n_cells))
        sq_bounds[cells] = to_vector_matrix(profiles)

        self._pivots = TargetBlock(pivots)
        self._length = min_dist
        pivot_sq_dist, error_bound = self._pivots.squares(pivots)
        with np.errstate(all="ignore"):
            self._radii = np.sqrt(sq_bounds.diagonal())
            self._beyond = sq_bounds * (1 + _ROUNDING_TOLERANCE) - (
                pivot_sq_dist - error_bound
            )

    def facing(
        self, points: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield a cell, a chunk of its rows, and a rows-by-cells mask of their candidate cells.

        A bound that overflows never prunes a cell.
        """
        cells, radii = self._pivots.closest(points)
        for cell_rows in rows_by_code(cells):
            cell = cells[cell_rows[0]]
            for chunk in iter_row_chunks(
                len(cell_rows), max(self._pivots.points.shape)
            ):
                rows = cell_rows[chunk]
                sq_dist, error_bound = self._pivots.squares(points[rows])
                with np.errstate(all="ignore"):
                    point_terms = (
                        sq_dist + error_bound + 2 * np.outer(self._radii, radii[rows])
                    )
                    bound = (
                        point_terms.T * (1 + _ROUNDING_TOLERANCE)
                        + self._beyond[:, cell]
                    )
                    pruned = np.isfinite(bound) & (np.sqrt(bound) < self._length)
                yield cell, rows, ~pruned & (self.counts > 0)

    def traffic(self, points: np.ndarray) -> np.ndarray:
        """Count points by source cell (matrix row) and candidate cell (matrix column)."""
        candidate_counts = np.zeros(self._beyond.shape)
        for cell, _, mask in self.facing(points):
            candidate_counts[cell] += mask.sum(axis=0)
        return candidate_counts


def _build_profile_table(
    cells: np.ndarray, counts: list[int], sq_bounds: np.ndarray
) -> pa.Table:
    return pa.table(
        {"cell": cells, "n_points": counts, "v": to_vector_array(sq_bounds)}
    )
