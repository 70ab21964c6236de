"""Greedy matching kernels: repeatedly select the longest pair whose owners are both unmatched.

A point's *owner* is its id, or its label when selected labels must be distinct. When selecting
``m`` pairs, at most ``2m - 2`` owners are already matched at any step. Only an owner's longest
pairs with ``2m - 1`` distinct partners can be selected, which keeps the summaries small and exact.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa

from farspan.kernels.distance import RadialBounds, to_column_major, exact
from farspan.kernels.tables import factorize_groups, to_vector_matrix, with_columns

# Points per batch of exact distance computations.
_ROWS_PER_BATCH = 32
# Up to this many points per requested pair, computing the full distance matrix is faster.
_POINTS_PER_PAIR = 32


class Pair(NamedTuple):
    """A pair of points, where ``id_a`` is the smaller id."""

    dist: float
    id_a: int
    id_b: int
    owner_a: Any
    owner_b: Any


def _sort_longest_first(pairs: Iterable[Pair]) -> list[Pair]:
    return sorted(pairs, key=lambda pair: (-pair.dist, pair.id_a, pair.id_b))


def match_pairs_greedily(pairs: Iterable[Pair], n_pairs: int) -> list[Pair]:
    """Select up to ``n_pairs`` pairs, longest first, skipping any with an already matched owner."""
    selected, matched_owners = [], set()
    for pair in _sort_longest_first(pairs):
        if (
            len(selected) < n_pairs
            and pair.owner_a not in matched_owners
            and pair.owner_b not in matched_owners
        ):
            selected.append(pair)
            matched_owners.update((pair.owner_a, pair.owner_b))
    return selected


def select_candidate_pairs(pairs: Iterable[Pair], n_pairs: int) -> list[Pair]:
    """Return the pairs that greedy matching might select, regardless of which other pairs exist.

    The result has at most ``4 * n_pairs ** 2`` pairs.
    """
    max_degree = 2 * n_pairs - 1
    candidates, degree = {}, Counter()
    for pair in _sort_longest_first(pairs):
        owners = frozenset((pair.owner_a, pair.owner_b))
        if (
            owners not in candidates
            and degree[pair.owner_a] < max_degree
            and degree[pair.owner_b] < max_degree
        ):
            candidates[owners] = pair
            degree.update(owners)
            if len(candidates) > max_degree * (max_degree - 1):
                break
    return list(candidates.values())


def find_tile_candidates(
    left: pa.Table,
    right: pa.Table | None,
    n_pairs: int,
    owner_col: str = "id",
    min_dist: float = 0.0,
) -> list[Pair]:
    """Return ``select_candidate_pairs`` for a tile, limited to pairs at least ``min_dist`` apart.

    If ``right`` is None, use pairs within ``left``. The outermost points of ``left`` tighten
    ``min_dist``, which in clustered data prunes most pairs by their radii. The other points are
    evaluated exactly in descending order of their upper bound, until it falls below ``min_dist``.
    """
    targets = _Side.of((left if right is None else right).sort_by("id"), owner_col)
    sources = targets if right is None else _Side.of(left, owner_col)
    max_degree = 2 * n_pairs - 1
    radii = RadialBounds(sources.points, targets.points)
    outermost = np.argsort(-radii.of_sources)[: min(2 * max_degree, _ROWS_PER_BATCH)]
    min_dist = _tighten_lower_bound(
        min_dist,
        _iter_longest_pairs(sources, outermost, targets, max_degree, min_dist),
        max_degree,
    )
    upper_bounds = radii.reach(min_dist)
    order = np.argsort(-upper_bounds)
    candidates = []
    for start in range(0, len(order), _ROWS_PER_BATCH):
        rows = order[start : start + _ROWS_PER_BATCH]
        if upper_bounds[rows[0]] < min_dist:
            break
        candidates += _iter_longest_pairs(sources, rows, targets, max_degree, min_dist)
        min_dist = _tighten_lower_bound(min_dist, candidates, max_degree)
        candidates = select_candidate_pairs(candidates, n_pairs)
    return candidates


def _tighten_lower_bound(
    min_dist: float, pairs: Iterable[Pair], n_disjoint: int
) -> float:
    """Raise ``min_dist`` to the shortest of ``n_disjoint`` owner-disjoint pairs, if possible.

    One of those pairs is always available, so no shorter pair can be selected.
    """
    disjoint = match_pairs_greedily(pairs, n_disjoint)
    return max(min_dist, disjoint[-1].dist) if len(disjoint) == n_disjoint else min_dist


class _Side(NamedTuple):
    """One block of a tile. ``code_of`` maps owners to integer codes; ``codes`` has one per row."""

    points: np.ndarray
    ids: list[int]
    owners: list
    code_of: dict[Any, int]
    codes: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, owner_col: str) -> "_Side":
        ids, owners = (table[name].to_numpy().tolist() for name in ("id", owner_col))
        codes = factorize_groups(table, [owner_col])
        return cls(
            to_column_major(to_vector_matrix(table)),
            ids,
            owners,
            dict(zip(owners, codes.tolist())),
            codes,
        )


def _iter_longest_pairs(
    sources: _Side, rows: np.ndarray, targets: _Side, max_degree: int, min_dist: float
) -> Iterator[Pair]:
    """Yield each row's longest pair with each of its ``max_degree`` farthest other owners."""
    dist = exact(sources.points[rows, None], targets.points)
    excluded_codes = np.array(
        [targets.code_of.get(sources.owners[row], -1) for row in rows]
    )
    for _ in range(max_degree):
        dist[excluded_codes[:, None] == targets.codes] = -1.0
        cols = dist.argmax(axis=1)
        max_dists = dist.max(axis=1)
        excluded_codes = targets.codes[cols]
        for pair_dist, row, col in zip(
            max_dists.tolist(), rows.tolist(), cols.tolist()
        ):
            if pair_dist >= min_dist:
                endpoints = (sources.ids[row], sources.owners[row]), (
                    targets.ids[col],
                    targets.owners[col],
                )
                (id_a, owner_a), (id_b, owner_b) = sorted(endpoints)
                yield Pair(pair_dist, id_a, id_b, owner_a, owner_b)


def select_diverse_rows(table: pa.Table, k: int) -> pa.Table:
    """Select ``k`` rows from a whole table by greedy matching, with selection order as ``rnk``."""
    ids = table["id"].to_numpy()
    id_order = np.argsort(ids)
    n_pairs = k // 2 if k < len(table) else 0
    selected = []
    if len(table) <= _POINTS_PER_PAIR * n_pairs:
        points = to_column_major(to_vector_matrix(table)[id_order])
        dist = exact(points[:, None], points)
        np.fill_diagonal(dist, -1.0)
        for _ in range(n_pairs):
            selected += divmod(int(dist.argmax()), len(dist))
            dist[selected[-2:]] = dist[:, selected[-2:]] = -1.0
    elif n_pairs:
        for pair in match_pairs_greedily(
            find_tile_candidates(table, None, n_pairs), n_pairs
        ):
            selected += np.searchsorted(
                ids, [pair.id_a, pair.id_b], sorter=id_order
            ).tolist()
    unmatched = sorted(set(range(min(k, len(table)))) - set(selected))
    rows = id_order[(selected + unmatched)[:k]]
    return with_columns(table.take(rows), rnk=np.arange(len(rows)))
