"""Euclidean distances between blocks of points.

Every distance that is reported or breaks a tie comes from ``exact``, so it does not depend on how
the points were partitioned. Matrix products are much faster but less accurate; they are only used
to prune pairs or compute means.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np

from farspan.kernels.tables import rows_by_code

#: Matrix elements processed per chunk, sized to fit in the CPU cache.
CHUNK_ELEMENTS = 1 << 16
# Up to this many differences, one vectorized call is faster than looping over dimensions.
_SMALL_ARRAY_THRESHOLD = 1 << 13
# Up to this many target coordinates, brute force is faster than pruning targets first.
_LOW_DIM_THRESHOLD = 64
# Up to this many points, computing all pairs directly is faster than a matrix product.
_SMALL_SET_THRESHOLD = 48
# Triangle inequality tolerances: relative for rounding, absolute for squares that underflow.
_ROUNDING, _UNDERFLOW = 1e-9, 1e-150


def exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Compute distances between broadcastable arrays with coordinates along the last axis.

    Squares are summed in coordinate order, matching ``euclidean_distance`` on columns.
    """
    return np.sqrt(_exact_squared_distances(a, b))


def exact_pair_distances(
    a: np.ndarray, b: np.ndarray, rows: np.ndarray, cols: np.ndarray
) -> np.ndarray:
    """Compute the distance from each ``a[rows[i]]`` to ``b[cols[i]]`` in bounded memory."""
    distances = np.empty(len(rows))
    for chunk in iter_row_chunks(len(rows), a.shape[1]):
        distances[chunk] = exact(
            a.take(rows[chunk], axis=0), b.take(cols[chunk], axis=0)
        )
    return distances


def distance_to_nearest(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the exact distance from each source to the nearest target."""
    if len(targets) > 1 and targets.size > _LOW_DIM_THRESHOLD:
        return TargetBlock(targets).closest(sources)[1]
    sq_dist = np.empty(len(sources))
    for chunk in iter_row_chunks(
        len(sources), max(2 * len(targets), sources.strides[0] // 8)
    ):
        sq_dist[chunk] = _exact_squared_distances(
            targets[:, None], to_column_major(sources[chunk])
        ).min(axis=0)
    return np.sqrt(sq_dist, out=sq_dist)


def to_column_major(points: np.ndarray) -> np.ndarray:
    """Return the matrix with contiguous columns, the most efficient layout for ``exact``."""
    return points if points.strides[0] == points.itemsize else np.asfortranarray(points)


def iter_row_chunks(n_rows: int, width: int) -> Iterator[slice]:
    """Split rows of ``width`` elements into slices of about ``CHUNK_ELEMENTS`` elements."""
    chunk_rows = max(1, CHUNK_ELEMENTS // max(1, width))
    return (slice(start, start + chunk_rows) for start in range(0, n_rows, chunk_rows))


def _exact_squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        if a.shape[-1] > 4 and np.broadcast(a, b).size <= _SMALL_ARRAY_THRESHOLD:
            return np.square(a - b).cumsum(axis=-1)[..., -1]
        diff = a[..., 0] - b[..., 0]
        total = np.square(diff)
        for axis in range(1, a.shape[-1]):
            total += np.square(
                np.subtract(a[..., axis], b[..., axis], out=diff), out=diff
            )
    return total


class TargetBlock:
    """A block of target points, preprocessed so one matrix product estimates squared distances."""

    def __init__(self, points: np.ndarray):
        self.points = np.ascontiguousarray(points)
        with np.errstate(all="ignore"):
            self._origin = points[0] + (points - points[0]).mean(axis=0)
            centered = points - self._origin
            sq_norms = np.einsum("ij,ij->i", centered, centered)
            self._factors = np.column_stack(
                [-2 * centered, np.ones(len(points)), sq_norms]
            )
        self._widest = sq_norms.max()

    def squares(
        self, sources: np.ndarray, target_slice: slice = slice(None)
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return estimated squared distances, one column per source, and per-column error bounds.

        Estimates that overflow are NaN or have an infinite bound, so they never prune a pair.
        """
        dim = sources.shape[1]
        float_info = np.finfo(np.float64)
        terms = np.ones((dim + 2, len(sources)))
        with np.errstate(all="ignore"):
            centered = np.subtract(sources.T, self._origin[:, None], out=terms[:dim])
            sq_norms = np.einsum("ij,ij->j", centered, centered, out=terms[dim])
            error_bound = (
                4 * (dim + 4) * (sq_norms + self._widest) * float_info.eps
                + float_info.tiny
            )
            factors = self._factors[target_slice]
            # The product and later reductions are fastest when the longer axis is contiguous.
            estimate = (
                factors @ terms
                if len(factors) < len(sources)
                else (terms.T @ factors.T).T
            )
        return estimate, error_bound

    def closest(
        self, sources: np.ndarray, farthest: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index and exact distance of each source's nearest or farthest target.

        Ties are broken by lowest index.
        """
        index = np.full(len(sources), len(self.points))
        dist = np.full(len(sources), 0.0 if farthest else np.inf)
        for chunk in iter_row_chunks(len(sources), max(self.points.shape)):
            sq_dist, error_bound = self.squares(sources[chunk])
            with np.errstate(invalid="ignore"):
                if farthest:
                    pruned = sq_dist < sq_dist.max(axis=0) - 2 * error_bound
                else:
                    pruned = sq_dist > sq_dist.min(axis=0) + 2 * error_bound
            rows, cols = _sparse_nonzero(~pruned)
            candidate_dist = exact_pair_distances(
                self.points, sources[chunk], rows, cols
            )
            (np.maximum if farthest else np.minimum).at(
                dist[chunk], cols, candidate_dist
            )
            is_best = candidate_dist == dist[chunk][cols]
            np.minimum.at(index[chunk], cols[is_best], rows[is_best])
        return index, dist

    def reach(
        self, sources: np.ndarray, target_slice: slice = slice(None)
    ) -> np.ndarray:
        """Return a tight upper bound on each source's distance to the farthest target."""
        bound = np.empty(len(sources))
        for chunk in iter_row_chunks(
            len(sources), max(self.points[target_slice].shape) // 2
        ):
            sq_dist, error_bound = self.squares(sources[chunk], target_slice)
            with np.errstate(invalid="ignore"):
                bound[chunk] = np.fmin(
                    np.sqrt(sq_dist.max(axis=0) + error_bound), np.inf
                )
        return bound

    def distances(self, sources: np.ndarray) -> np.ndarray:
        """Return the distance matrix, one column per source, accurate to ten digits.

        The minimum, the maximum and any distances too small to estimate reliably are exact.
        """
        sq_dist, error_bound = self.squares(sources)
        with np.errstate(all="ignore"):
            margin = 2 * error_bound.max()
            lower_cutoff = np.maximum(margin * 1e9, sq_dist.min() + margin)
            is_reliable = (sq_dist > lower_cutoff) & (sq_dist < sq_dist.max() - margin)
            dist = np.sqrt(sq_dist, out=sq_dist)
        rows, cols = _sparse_nonzero(~is_reliable)
        dist[rows, cols] = exact_pair_distances(self.points, sources, rows, cols)
        return dist


class RadialBounds:
    """Distance bounds based on each source's and target's radius from the target centroid.

    Two points are at most the sum of their radii apart, so only the few outermost targets can be
    far from a source near the centroid.
    """

    def __init__(self, sources: np.ndarray, targets: np.ndarray):
        with np.errstate(all="ignore"):
            centroid = np.nan_to_num(targets.mean(axis=0, keepdims=True))
        self._sources, self._targets = sources, targets
        self.of_sources = distance_to_nearest(sources, centroid)
        self.of_targets = distance_to_nearest(targets, centroid)

    def reach(self, min_dist: float) -> np.ndarray:
        """Return an upper bound on each source's farthest distance, like ``TargetBlock.reach``.

        A source with no target at least ``min_dist`` away may get any value below ``min_dist``.
        """
        if not np.isfinite(
            [min_dist, self.of_sources.max(), self.of_targets.max()]
        ).all():
            return TargetBlock(self._targets).reach(self._sources)
        threshold = min_dist * (1 - _ROUNDING) - _UNDERFLOW
        order = np.argsort(-self.of_targets)
        n_far = np.searchsorted(
            -self.of_targets[order], self.of_sources - threshold, side="right"
        )
        if n_far.mean() > len(order) / 2:
            return TargetBlock(self._targets).reach(self._sources)
        outermost = TargetBlock(self._targets[order[: max(1, n_far.max())]])
        bound = np.full(len(n_far), -np.inf)
        candidate_rows = np.flatnonzero(n_far)
        for bucket in rows_by_code(np.log2(n_far[candidate_rows]).astype(int)):
            rows = candidate_rows[bucket]
            bound[rows] = outermost.reach(self._sources[rows], slice(n_far[rows].max()))
        return bound


def approx_distance_sum(sources: np.ndarray, targets: np.ndarray) -> float:
    """Sum the distances from all sources to all targets, accurate to about seven digits."""
    target_block, total = TargetBlock(targets), 0.0
    for chunk in iter_row_chunks(len(sources), len(targets)):
        sq_dist, _ = target_block.squares(sources[chunk])
        total += np.sqrt(np.abs(sq_dist, out=sq_dist), out=sq_dist).sum()
    return total


def _sparse_nonzero(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return nonzero matrix indices, several times faster than ``np.nonzero`` on sparse masks."""
    if not mask.flags.c_contiguous:
        return _sparse_nonzero(np.ascontiguousarray(mask.T))[::-1]
    flat_indices = np.flatnonzero(mask)
    rows = flat_indices // mask.shape[1]
    return rows, flat_indices - rows * mask.shape[1]


def compute_tile_stats(
    left: np.ndarray, right: np.ndarray | None
) -> tuple[float, float, float]:
    """Return the sum, minimum and maximum of a tile's distances.

    If ``right`` is None, use pairs within ``left``. Points are deduplicated and weighted by count.
    """
    points, weights = _unique_with_counts(left)
    if right is not None:
        partial_stats = _cross_distance_stats(
            points, weights, *_unique_with_counts(right)
        )
    else:
        duplicate_stats = [(0.0, 0.0, 0.0)] if len(points) < len(left) else []
        partial_stats = chain(
            duplicate_stats, _pairwise_distance_stats(points, weights)
        )
    totals, minima, maxima = zip(*partial_stats)
    return float(sum(totals)), float(min(minima)), float(max(maxima))


def _cross_distance_stats(
    left: np.ndarray,
    left_weights: np.ndarray,
    right: np.ndarray,
    right_weights: np.ndarray,
) -> Iterator[tuple[float, float, float]]:
    target_block = TargetBlock(right)
    for chunk in iter_row_chunks(len(left), len(right)):
        dist = target_block.distances(left[chunk])
        yield right_weights @ dist @ left_weights[chunk], dist.min(), dist.max()


def _pairwise_distance_stats(
    points: np.ndarray, weights: np.ndarray
) -> Iterator[tuple[float, float, float]]:
    """Yield partial (sum, min, max) stats, halving the set until small enough for brute force."""
    if len(points) <= _SMALL_SET_THRESHOLD:
        dist = exact(points[:, None], points)
        min_dist = dist.min(initial=np.inf, where=~np.eye(len(points), dtype=bool))
        yield weights @ dist @ weights / 2, min_dist, dist.max()
        return
    halves = [(points[start::2], weights[start::2]) for start in (0, 1)]
    yield from _cross_distance_stats(*halves[0], *halves[1])
    for half in halves:
        yield from _pairwise_distance_stats(*half)


def _unique_with_counts(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    row_bytes = np.ascontiguousarray(points).view(f"V{points[0].nbytes}").ravel()
    _, first_rows, counts = np.unique(row_bytes, return_index=True, return_counts=True)
    return points[first_rows], counts.astype(float)
