"""Planar convex hulls, vectorized across all groups in a table, with exact orientation tests."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from farspan.kernels.distance import to_column_major, exact
from farspan.kernels.tables import (
    as_complex,
    concat,
    first_row_per_code,
    factorize_groups,
    to_xy_matrix,
    run_positions,
    mark_run_starts,
    to_vector_array,
    to_vector_matrix,
    with_columns,
)


def orientation_signs(origin: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Test whether each ``b`` is left of (1), on (0) or right of (-1) the line ``origin -> a``.

    Uses doubles where rounding error cannot flip the sign, and exact integer arithmetic otherwise.
    """
    with np.errstate(all="ignore"):
        (ax, ay), (bx, by) = (a - origin).T, (b - origin).T
        det_left, det_right = ax * by, ay * bx
        sign = np.sign(det_left - det_right)
        is_reliable = (
            np.abs(det_left - det_right)
            > 1e-15 * (np.abs(det_left) + np.abs(det_right)) + 1e-300
        )
    is_reliable |= (sign == 0) & ((ax == 0) | (by == 0)) & ((ay == 0) | (bx == 0))
    if not is_reliable.all():
        mantissa, exponent = np.frexp(
            np.hstack([origin[~is_reliable], a[~is_reliable], b[~is_reliable]]).T
        )
        int_mantissa = np.ldexp(mantissa, 53).astype(np.int64).astype(object)
        ox, oy, ax, ay, bx, by = int_mantissa << (
            exponent - exponent.min(axis=0)
        ).astype(object)
        sign[~is_reliable] = np.sign((ax - ox) * (by - oy) - (ay - oy) * (bx - ox))
    return sign


def compute_inner_boxes(
    xy: np.ndarray, group: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's min and max corners of a box whose interior lies inside its hull.

    Any point in the box has one of the four diagonal extremes in each quadrant around it.
    """
    group = np.zeros(len(xy), np.int64) if group is None else group

    def find_extremes(dx: float, dy: float) -> np.ndarray:
        projection = dx * xy[:, 0] + dy * xy[:, 1]
        group_max = np.full(group.max() + 1, -np.inf)
        np.maximum.at(group_max, group, projection)
        extreme_rows = np.flatnonzero(projection == group_max[group])
        return xy[extreme_rows[first_row_per_code(group[extreme_rows])]]

    top_left = find_extremes(-0.5, 0.5)
    bottom_right = find_extremes(0.5, -0.5)
    box_min = np.maximum(
        find_extremes(-0.5, -0.5), np.column_stack([top_left[:, 0], bottom_right[:, 1]])
    )
    box_max = np.minimum(
        find_extremes(0.5, 0.5), np.column_stack([bottom_right[:, 0], top_left[:, 1]])
    )
    return box_min, box_max


def compute_hull_vertices(table: pa.Table, by: Sequence[str] = ()) -> pa.Table:
    """Return each group's hull vertex rows, counter-clockwise from the smallest (x, y).

    Rows with the same coordinates are deduplicated, keeping the smallest ``id``. If there is a
    ``weight`` column, each group's total weight is assigned to its first vertex.
    """
    xy, group = to_xy_matrix(table), factorize_groups(table, by)
    boxes = [
        corner.take(group, axis=0) if by else corner
        for corner in compute_inner_boxes(xy, group)
    ]
    path = _sort_and_deduplicate(
        table, np.flatnonzero(~_is_inside_box(xy, *boxes)), xy, group
    )

    xy = np.ascontiguousarray(xy)
    lower = _prune_to_convex_chain(path, xy, group)
    upper = _prune_to_convex_chain(path[::-1], xy, group)
    upper_without_ends = upper[1:-1][group[upper[:-2]] == group[upper[2:]]]
    vertices = np.concatenate([lower, upper_without_ends])
    vertices = vertices[np.argsort(group[vertices], kind="stable")]

    hull = table.take(vertices)
    if "weight" not in table.column_names:
        return hull
    weight = np.zeros(len(vertices), np.int64)
    np.add.at(
        weight,
        np.flatnonzero(mark_run_starts(group[vertices]))[group],
        table["weight"].to_numpy(),
    )
    return with_columns(hull, weight=weight)


def compute_convex_layers(table: pa.Table, n_layers: int) -> pa.Table:
    """Return ``layer``, ``x`` and ``y`` for the vertices of the outermost convex layers."""
    remaining = table.select(["x", "y"])
    if len(remaining) > 256 * n_layers:
        box = compute_core_box(
            remaining.take(np.arange(0, len(remaining), 16)), n_layers
        )
        remaining = remaining.filter(~_is_inside_box(to_xy_matrix(remaining), *box))
    layers = []
    while len(remaining) and len(layers) < n_layers:
        hull = compute_hull_vertices(remaining)
        layers.append(with_columns(hull, layer=np.full(len(hull), len(layers))))
        remaining = remaining.filter(
            ~np.isin(
                as_complex(to_xy_matrix(remaining)), as_complex(to_xy_matrix(hull))
            )
        )
    return concat(layers)


def compute_core_box(table: pa.Table, n_layers: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a box inside the ``n_layers`` outer hulls of any superset of the points.

    The box may be empty.
    """
    layers = compute_convex_layers(table, n_layers)
    last_layer = layers.filter(layers["layer"].to_numpy() == n_layers - 1)
    return compute_inner_boxes(
        to_xy_matrix(last_layer if len(last_layer) else layers[:1])
    )


def compute_hull_metrics(hulls: pa.Table, by: Sequence[str] = ()) -> pa.Table:
    """Return the first row of each hull, with its ``n_vertices`` and ``diameter``.

    The diameter joins two antipodal vertices (rotating calipers), so each edge is compared only
    with its antipodal vertex and, for robustness, that vertex's neighbours.
    """
    xy = to_xy_matrix(hulls)
    group = factorize_groups(hulls, by)
    first_rows = np.flatnonzero(mark_run_starts(group))
    sizes = np.bincount(group)

    def get_vertices(rows: np.ndarray) -> np.ndarray:
        return xy[first_rows[group] + (rows - first_rows[group]) % sizes[group]]

    next_xy = get_vertices(np.arange(len(xy)) + 1)
    antipodal = _find_antipodal_rows(next_xy / 2 - xy / 2, group)
    distances = [
        exact(end, get_vertices(antipodal + shift))
        for end in (xy, next_xy)
        for shift in (-1, 0, 1)
    ]
    return with_columns(
        hulls.take(first_rows),
        n_vertices=sizes,
        diameter=np.maximum.reduceat(np.max(distances, axis=0), first_rows),
    )


def index_hull_vertices(hulls: pa.Table, by: Sequence[str] = ()) -> pa.Table:
    """Add ``pos`` and the ``compute_hull_metrics`` columns to ``compute_hull_vertices`` output."""
    group = factorize_groups(hulls, by)
    metrics = compute_hull_metrics(hulls, by).take(group)
    return with_columns(
        hulls,
        pos=run_positions(group),
        n_vertices=metrics["n_vertices"],
        diameter=metrics["diameter"],
    )


def compute_lower_hull(table: pa.Table) -> pa.Table:
    """Return the rows flagged ``is_own`` on the lower hull of the distinct points ``u, w``.

    ``place`` numbers them from the left. ``is_mark`` flags offsets 0, 1, 2, 4, ... from either end.
    """
    uw = np.column_stack([table["u"].to_numpy(), table["w"].to_numpy()])
    path = _prune_to_convex_chain(
        np.argsort(as_complex(uw)), uw, np.zeros(len(uw), np.int64)
    )
    owned_rows = path[table["is_own"].to_numpy()[path]]
    position = np.arange(len(owned_rows))
    end_offset = np.minimum(position, position[::-1])
    return with_columns(
        table.take(owned_rows),
        place=position,
        is_mark=np.bitwise_count(end_offset) <= 1,
    )


def compute_hull_edges(hull: pa.Table) -> pa.Table:
    """Add the outgoing edge to each vertex row of a single hull from ``compute_hull_vertices``.

    Column ``v`` holds four points: the edge's endpoints and the corners of the hull's bounding box.
    """
    xy = to_xy_matrix(hull)
    parts = np.broadcast_arrays(
        xy, np.roll(xy, -1, axis=0), xy.min(axis=0), xy.max(axis=0)
    )
    return with_columns(hull, v=to_vector_array(np.hstack(parts)))


def find_points_outside_edges(points: pa.Table, edges: pa.Table) -> pa.Table:
    """Return the points that a subset of ``compute_hull_edges`` rows proves are outside the hull.

    Each point is tested against the bounding box and the edges directly below and above it.
    """
    xy = to_xy_matrix(points)
    start, end, box_min, box_max = np.hsplit(to_vector_matrix(edges), 4)
    outside = ((xy < box_min[0]) | (xy > box_max[0])).any(axis=1)
    min_x = np.minimum(start[:, 0], end[:, 0])
    for chain in (
        np.flatnonzero(start[:, 0] < end[:, 0]),
        np.flatnonzero(start[:, 0] > end[:, 0]),
    ):
        if len(chain):
            chain = chain[np.argsort(min_x[chain])]
            edge = chain[np.searchsorted(min_x[chain[1:]], xy[:, 0], side="right")]
            outside |= orientation_signs(start[edge], end[edge], xy) < 0
    return points.filter(outside)


def _is_inside_box(
    xy: np.ndarray, box_min: np.ndarray, box_max: np.ndarray
) -> np.ndarray:
    x, y = xy.T
    return (
        (x > box_min[:, 0])
        & (x < box_max[:, 0])
        & (y > box_min[:, 1])
        & (y < box_max[:, 1])
    )


def _sort_and_deduplicate(
    table: pa.Table, rows: np.ndarray, xy: np.ndarray, group: np.ndarray
) -> np.ndarray:
    """Sort and deduplicate ``rows`` by group and location, keeping the smallest id."""
    rows = rows[np.argsort(as_complex(xy[rows]))]
    rows = rows[
        np.argsort(group[rows].astype(np.min_scalar_type(group.max())), kind="stable")
    ]
    is_run_start = mark_run_starts(group[rows], *xy[rows].T)
    if "id" not in table.column_names:
        return rows[is_run_start]
    ids = table["id"].to_numpy()[rows]
    run_index = np.cumsum(is_run_start) - 1
    is_min_id = ids == np.minimum.reduceat(ids, np.flatnonzero(is_run_start))[run_index]
    return rows[is_min_id][mark_run_starts(run_index[is_min_id])]


def _prune_to_convex_chain(
    path: np.ndarray, xy: np.ndarray, group: np.ndarray
) -> np.ndarray:
    """Prune a sorted path until it turns left at every point within a group.

    A point on or inside the chord between an earlier and a later point cannot be a hull vertex, so
    each pass drops all such non-convex points at once.
    """
    while True:
        points, path_group = to_column_major(xy.take(path, axis=0)), group[path]
        orientations = orientation_signs(points[:-2], points[1:-1], points[2:])
        non_convex = (
            np.flatnonzero((orientations <= 0) & (path_group[:-2] == path_group[2:]))
            + 1
        )
        if not len(non_convex):
            return path
        occluded = [
            _find_occluded_points(non_convex, side, points, path_group)
            for side in (-1, 1)
        ]
        path = np.delete(path, np.concatenate([non_convex, *occluded]))


def _find_occluded_points(
    non_convex: np.ndarray, side: int, points: np.ndarray, group: np.ndarray
) -> np.ndarray:
    """Find points on one ``side`` of each non-convex point that its opposite neighbour occludes.

    Without this, a long arc behind one distant point would lose only one point per pass. The search
    window scales inversely with ``len(non_convex)``, so the cost stays a small fraction of a pass.
    """
    offsets = side * np.arange(1, len(points) // (32 * len(non_convex)))
    candidates = (non_convex[:, None] + offsets).ravel()
    anchors = np.repeat(non_convex - side, len(offsets))
    before, after = np.sort([anchors, candidates + side], axis=0)
    valid = (before >= 0) & (after < len(points))
    valid[valid] = group[before[valid]] == group[after[valid]]
    before = before[valid]
    candidates = candidates[valid]
    after = after[valid]
    return candidates[
        orientation_signs(points[before], points[candidates], points[after]) <= 0
    ]


def _find_antipodal_rows(edges: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Return the row of the antipodal vertex for each hull edge vector."""
    dx, dy = edges.T
    # Starting from a hull's smallest vertex, edge angles increase through two half turns.
    second_half = (dx < 0) | ((dx == 0) & (dy < 0))
    angle = np.arctan2(np.abs(dx), np.where(second_half, dy, -dy))
    order = np.lexsort(
        [np.tile(angle, 2), np.append(second_half, ~second_half), np.tile(group, 2)]
    )
    n_preceding_edges = np.empty(len(order), np.int64)
    n_preceding_edges[order] = np.cumsum(order < len(edges))
    return n_preceding_edges[len(edges) :]
