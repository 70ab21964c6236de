"""A balanced 2D k-d tree, with construction and search vectorized per level."""

import math
from collections.abc import Iterator

import numpy as np

from farspan.kernels.distance import (
    CHUNK_ELEMENTS,
    to_column_major,
    exact,
    iter_row_chunks,
)
from farspan.kernels.tables import as_complex


class BoxTree:
    """A k-d tree that splits on the widest axis until each leaf has at most ``leaf_size`` points.

    When built on a sample, its leaves define the cells that Spark uses to partition a large
    dataset. When built on the points of one cell, it is a nearest-neighbour index for that cell.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = 16):
        depth = max(0, math.ceil(math.log2(len(points) / leaf_size)))
        # Pad with duplicate points so all nodes in a level are equal-sized. Distances don't change.
        padded = np.resize(points, (math.ceil(len(points) / 2**depth) << depth, 2))
        self._cuts = []
        for level in range(depth):
            nodes = padded.reshape(2**level, -1, 2)
            split_on_y = np.ptp(nodes[..., 1] / 2, axis=1) > np.ptp(
                nodes[..., 0] / 2, axis=1
            )
            mid = nodes.shape[1] // 2
            # Complex numbers sort lexicographically, so even collinear points split evenly.
            _swap_axes(nodes, split_on_y).view(complex).partition(mid, axis=1)
            self._cuts.append((split_on_y, *nodes[:, mid].T.copy()))
            _swap_axes(nodes, split_on_y)
        self.n_leaves = 2**depth
        self._leaves = padded.reshape(self.n_leaves, -1, 2).T.copy()
        self.set_boxes(self._leaves.min(axis=1).T, self._leaves.max(axis=1).T)

    def set_boxes(self, low: np.ndarray, high: np.ndarray) -> None:
        """Set the bounding box of each leaf and propagate the bounds up to the root."""
        low = np.ascontiguousarray(low)
        high = np.ascontiguousarray(high)
        self._boxes = [(low, high)]
        while len(low) > 1:
            low = np.minimum(low[::2], low[1::2])
            high = np.maximum(high[::2], high[1::2])
            self._boxes.insert(0, (low, high))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf that each point falls into."""
        node = np.zeros(len(points), np.int64)
        x, y = points.T
        for split_on_y, split, tiebreak in self._cuts:
            use_y, threshold = split_on_y[node], split[node]
            coord = np.where(use_y, y, x)
            go_right = coord > threshold
            tied = np.flatnonzero(coord == threshold)
            go_right[tied] = (
                np.where(use_y[tied], x[tied], y[tied]) >= tiebreak[node[tied]]
            )
            node = 2 * node + go_right
        return node

    def leaves_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (row, leaf) batches for all leaf boxes within ``radii[row]`` of ``points[row]``.

        Visits each point's own leaf first, then backtracks through sibling subtrees up to the
        root. The caller may shrink ``radii`` between batches to prune the remaining search.
        """
        depth = len(self._cuts)
        for chunk in iter_row_chunks(len(points), 4):
            rows, (x, y) = np.arange(*chunk.indices(len(points))), points[chunk].T
            node = self.leaf_of(points[chunk])
            yield from self._descend(points, radii, depth, rows, node)
            for level, (split_on_y, split, _) in reversed(
                list(enumerate(self._cuts, 1))
            ):
                sibling, node = node ^ 1, node >> 1
                split_dist = exact(
                    np.where(split_on_y[node], y, x)[:, None], split[node][:, None]
                )
                crossing = np.flatnonzero(split_dist <= radii[chunk])
                yield from self._descend(
                    points, radii, level, rows[crossing], sibling[crossing]
                )

    def nearest(self, points: np.ndarray) -> np.ndarray:
        """Return the exact distance from each point to its nearest neighbour in the tree."""
        min_dist = np.full(len(points), np.inf)
        for rows, _, distances in self.members_within(points, min_dist):
            np.minimum.at(min_dist, rows, distances.min(axis=0))
        return min_dist

    def members_within(
        self, points: np.ndarray, radii: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (rows, leaf points, distances) for ``leaves_within``, one column per query row."""
        for rows, leaves in self.leaves_within(points, radii):
            for chunk in iter_row_chunks(len(rows), self._leaves[..., 0].size):
                members = np.moveaxis(self._leaves.take(leaves[chunk], axis=2), 0, 2)
                yield rows[chunk], members, exact(
                    to_column_major(points[rows[chunk]]), members
                )

    def _descend(
        self,
        points: np.ndarray,
        radii: np.ndarray,
        level: int,
        rows: np.ndarray,
        nodes: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if len(rows) == 0:
            return
        low, high = (corner.take(nodes, axis=0) for corner in self._boxes[level])
        queries = points[rows]
        in_range = (
            exact(queries, np.minimum(np.maximum(queries, low), high)) <= radii[rows]
        )
        rows, nodes = rows[in_range], nodes[in_range]
        if level == len(self._cuts):
            yield rows, nodes
            return
        for chunk in iter_row_chunks(len(rows), 8):
            children = np.concatenate([2 * nodes[chunk], 2 * nodes[chunk] + 1])
            yield from self._descend(
                points, radii, level + 1, np.tile(rows[chunk], 2), children
            )


class PlanarNearestIndex:
    """Tree-based nearest-neighbour index for planar points. Ties resolve to the lowest index."""

    def __init__(self, points: np.ndarray):
        self._spots, self._firsts = np.unique(as_complex(points), return_index=True)
        self._tree = BoxTree(points[self._firsts])

    def closest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each query point's nearest neighbour and the exact distance to it."""
        min_dist = self._tree.nearest(queries)
        nearest_idx = np.full(len(queries), self._firsts.max())
        for rows, members, distances in self._tree.members_within(queries, min_dist):
            tied = distances == min_dist[rows]
            candidate_idx = self._firsts[
                self._spots.searchsorted(as_complex(members[tied]))
            ]
            np.minimum.at(nearest_idx, rows[tied.nonzero()[1]], candidate_idx)
        return nearest_idx, min_dist


def any_pair_within_distance(
    left: np.ndarray, right: np.ndarray, max_dist: float
) -> bool:
    """Return whether any planar point in ``left`` is at most ``max_dist`` from one in ``right``."""
    if len(left) * len(right) <= CHUNK_ELEMENTS:
        return bool((exact(left[:, None], right) <= max_dist).any())
    candidates = BoxTree(right).members_within(left, np.full(len(left), max_dist))
    return any((distances <= max_dist).any() for _, _, distances in candidates)


def _swap_axes(nodes: np.ndarray, split_on_y: np.ndarray) -> np.ndarray:
    """Swap x and y in place for the nodes that split on the y axis."""
    nodes[split_on_y] = nodes[split_on_y, :, ::-1]
    return nodes
