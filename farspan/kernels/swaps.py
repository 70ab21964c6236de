"""Local search swaps that increase the mean pairwise distance of a small selection."""

import math

import numpy as np
import pyarrow as pa

from farspan.kernels.distance import to_column_major, exact, iter_row_chunks
from farspan.kernels.tables import to_vector_matrix, with_columns


def mean_distance(chosen: pa.Table) -> float | None:
    """Return the mean pairwise distance, or None if there are fewer than two points."""
    if len(chosen) < 2:
        return None
    points = to_vector_matrix(chosen.sort_by("id"))
    return float(exact(points[:, None], points).sum() / math.perm(len(chosen), 2))


def score_swap_candidates(table: pa.Table, chosen: pa.Table) -> pa.Table:
    """Return each unselected row with its best ``outgoing`` id and the post-swap ``score``."""
    chosen = chosen.sort_by("id")
    chosen_points = to_vector_matrix(chosen)
    chosen_ids = chosen["id"].to_numpy()
    contributions = exact(chosen_points[:, None], chosen_points).sum(
        axis=1, keepdims=True
    )
    leave_one_out_totals = contributions.sum() / 2 - contributions
    points = to_vector_matrix(table)
    best_total = np.empty(len(table))
    outgoing = np.empty(len(table), np.int64)
    for chunk in iter_row_chunks(len(table), len(chosen)):
        dist = exact(chosen_points[:, None], to_column_major(points[chunk]))
        totals = leave_one_out_totals + (dist.cumsum(axis=0)[-1] - dist)
        best_total[chunk], outgoing[chunk] = (
            totals.max(axis=0),
            chosen_ids[totals.argmax(axis=0)],
        )
    candidates = with_columns(
        table, score=best_total / math.comb(len(chosen), 2), outgoing=outgoing
    )
    return candidates.filter(~np.isin(table["id"].to_numpy(), chosen_ids))


def select_best_swap(offers: pa.Table) -> pa.Table:
    """Return the row with the highest ``score``, if any, breaking ties by smallest id."""
    scores = offers["score"].to_numpy()
    return offers.filter(~(scores < scores.max(initial=0.0))).sort_by("id")[:1]
