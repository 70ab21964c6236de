"""Farthest-first traversal kernels.

Column ``gap`` holds each point's distance to the nearest center selected so far. The distance is
infinite before the first center is selected, or if the column is missing.
"""

import numpy as np
import pyarrow as pa

from farspan.kernels.distance import to_column_major, distance_to_nearest
from farspan.kernels.tables import mark_run_starts, to_vector_matrix, with_columns


def update_min_distances(table: pa.Table, centers: np.ndarray) -> pa.Table:
    """Update each row's ``gap`` to its distance from the nearest of ``centers``, if smaller."""
    min_dists = _get_min_distances(table)
    if len(centers):
        np.minimum(
            min_dists,
            distance_to_nearest(to_vector_matrix(table), centers),
            out=min_dists,
        )
    return with_columns(table, gap=min_dists)


def select_farthest_rows(table: pa.Table, size: int) -> pa.Table:
    """Return the top ``size`` rows, ordered by descending ``gap`` and then by id.

    Consecutive duplicate points are dropped because they can never be selected.
    """
    points = to_vector_matrix(table)
    min_dists = table["gap"].to_numpy()
    ids = table["id"].to_numpy()
    n_candidates = 2 * size
    while True:
        cutoff_index = max(0, len(table) - n_candidates)
        rows = np.flatnonzero(
            min_dists >= np.partition(min_dists, cutoff_index)[cutoff_index]
        )
        rows = rows[np.lexsort([ids[rows], -min_dists[rows]])]
        top_rows = rows[mark_run_starts(points[rows])][:size]
        if len(top_rows) == size or len(rows) == len(table):
            return table.take(top_rows)
        n_candidates = 2 * len(rows)


def farthest_first(
    table: pa.Table, n_picks: int, radius: float = 0.0, partial: bool = False
) -> pa.Table:
    """Greedily select up to ``n_picks`` rows by largest ``gap``, breaking ties by smallest id.

    Returns the rows in order with their ``gap`` at selection time. Stops after selecting a row with
    ``gap <= radius``. If the table is ``partial`` (a shortlist from ``select_farthest_rows``), also
    stops as soon as a point outside the shortlist could be next.
    """
    points = to_column_major(to_vector_matrix(table))
    ids = table["id"].to_numpy()
    min_dists = _get_min_distances(table)
    cutoff_dist = min_dists.min() if partial else -1.0
    cutoff_id = ids[min_dists == cutoff_dist].max() if partial else None

    selected_rows, selected_dists = [], []
    while True:
        farthest_rows = np.flatnonzero(min_dists == min_dists.max())
        best = farthest_rows[ids[farthest_rows].argmin()]
        if min_dists[best] < cutoff_dist or (
            min_dists[best] == cutoff_dist and ids[best] > cutoff_id
        ):
            break
        selected_rows.append(best)
        selected_dists.append(min_dists[best])
        if len(selected_rows) == n_picks or min_dists[best] <= radius:
            break
        np.minimum(
            min_dists, distance_to_nearest(points, points[best, None]), out=min_dists
        )
    return with_columns(table.take(selected_rows), gap=np.array(selected_dists))


def picks_to_centers(picks: pa.Table) -> pa.Table:
    """Convert the rows selected by a completed traversal to centers with ``rnk`` and ``radius``.

    The last row is not a center; its ``gap`` is the covering radius of the preceding rows.
    """
    n_centers = len(picks) - 1
    return with_columns(
        picks[:n_centers], rnk=np.arange(n_centers), radius=picks["gap"][1:]
    )


def select_k_centers(table: pa.Table, k: int) -> pa.Table:
    """Select up to ``k`` centers from a whole table by farthest-first traversal."""
    return picks_to_centers(farthest_first(table, k + 1))


def _get_min_distances(table: pa.Table) -> np.ndarray:
    has_gap_column = "gap" in table.column_names
    return (
        table["gap"].to_numpy().copy()
        if has_gap_column
        else np.full(len(table), np.inf)
    )
