"""Test task-local kernels against brute force on generated points with ties and extreme values."""

import math
from itertools import chain
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farspan.kernels import cover, hull
from farspan.kernels.boxes import BoxTree
from farspan.kernels.distance import (
    RadialBounds,
    TargetBlock,
    exact,
    compute_tile_stats,
)
from farspan.kernels.matching import (
    select_candidate_pairs,
    select_diverse_rows,
    match_pairs_greedily,
    find_tile_candidates,
)
from farspan.kernels.tables import factorize_groups, to_xy_matrix
from farspan.kernels.traversal import select_k_centers
from tests import brute_force
from tests.helpers import cloud, ring

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")

COORDINATES = [
    st.integers(-3, 3).map(float),
    st.integers(0, 12).map(lambda step: 33.4 + step / 10_000),
    st.floats(-1e6, 1e6),
    st.sampled_from([0.0, -0.0, 5e-324, 1e-200, 1.0, -1e150, 1e200, -1.7e308, 1.7e308]),
]


def point_lists(dim=2, max_size=50, kinds=COORDINATES):
    return st.one_of(
        st.lists(st.tuples(*[strategy] * dim), min_size=size, max_size=max_size)
        for strategy in kinds
        for size in (1, max_size - 10)
    )


def make_planar_table(coords, **columns):
    return pa.table(
        {"x": [x for x, _ in coords], "y": [y for _, y in coords], **columns}
    )


def make_vector_table(points, **columns):
    return pa.table(
        {"id": list(points), "v": list(map(list, points.values())), **columns}
    )


def extract_coordinates(table):
    return list(map(tuple, to_xy_matrix(table)))


@pytest.mark.parametrize("n", [1, 2, 40])
def test_exact_distance_is_independent_of_block_size(n):
    points = np.array(list(cloud(n, dim=40).values()))
    expected = [[brute_force.distance(a, b) for b in points + 1] for a in points]
    assert exact(points[:, None], points + 1).tolist() == expected


@given(point_lists(3), point_lists(3), st.booleans())
def test_closest_target_is_exact(sources, targets, farthest):
    indices, distances = TargetBlock(np.array(targets)).closest(
        np.array(sources), farthest
    )
    for source, index, dist in zip(sources, indices, distances):
        target_distances = [brute_force.distance(source, target) for target in targets]
        expected_dist = max(target_distances) if farthest else min(target_distances)
        assert (index, dist) == (target_distances.index(expected_dist), expected_dist)


@given(point_lists(3, max_size=80))
def test_merged_tile_stats_match_all_pairs_stats(points):
    left = np.array(points[:1] + points[::3])
    right = np.array(points)
    totals, minima, maxima = zip(
        *map(compute_tile_stats, [left, right, left], [None, None, right])
    )
    expected = brute_force.all_distances([*left.tolist(), *points])
    assert sum(totals) == pytest.approx(sum(expected), rel=1e-10, abs=0)
    assert (min(minima), max(maxima)) == (min(expected), max(expected))


def test_factorize_groups_distinguishes_nulls_and_composite_keys():
    table = pa.table({"a": [None, 1, None, 1, 2], "b": ["x", "x", "x", None, "x"]})
    assert factorize_groups(table, ["a", "b"]).tolist() == [0, 1, 0, 2, 3]


@given(point_lists(), st.integers(1, 4))
def test_grouped_hulls_and_diameters_match_brute_force(coords, n_groups):
    group_keys = [i % n_groups for i in range(len(coords))]
    hulls = hull.compute_hull_vertices(
        make_planar_table(coords, g=group_keys, weight=[2] * len(coords)), ["g"]
    )
    groups = [coords[g::n_groups] for g in sorted(set(group_keys))]
    assert extract_coordinates(hulls) == list(chain(*map(brute_force.hull, groups)))
    metrics = hull.compute_hull_metrics(hulls, ["g"])
    assert metrics["weight"].to_pylist() == [2 * len(group) for group in groups]
    assert metrics["diameter"].to_pylist() == pytest.approx(
        list(map(brute_force.diameter, groups)), rel=1e-15, abs=0
    )


def test_hull_of_arc_and_outlier_excludes_interior_arc_points():
    arc = [(float(i), float(i * i)) for i in range(50_000)]
    result = hull.compute_hull_vertices(make_planar_table([*arc, (50_000.0, -1e12)]))
    assert extract_coordinates(result) == [arc[0], (50_000.0, -1e12), arc[-1]]


def test_convex_layers_of_large_input_match_iterative_hull_peeling():
    coords = list(cloud(20_000, 2).values())
    result = hull.compute_convex_layers(make_planar_table(coords), 4)
    expected = []
    for _ in range(4):
        expected += extract_coordinates(
            hull.compute_hull_vertices(
                make_planar_table(list(set(coords) - set(expected)))
            )
        )
    assert extract_coordinates(result) == expected


def test_diameter_of_hull_with_many_vertices():
    coords = [(3 * x + y, y) for x, y in ring(301).values()]
    metrics = hull.compute_hull_metrics(
        hull.compute_hull_vertices(make_planar_table(coords))
    )
    assert metrics["n_vertices"].to_pylist() == [301]
    assert metrics["diameter"].to_pylist() == [brute_force.diameter(coords)]


@given(point_lists(max_size=30), st.integers(1, 6))
def test_points_outside_edges_are_exactly_those_that_extend_hull(coords, n_centers):
    vertices = brute_force.hull(coords[:n_centers])
    edges = hull.compute_hull_edges(make_planar_table(vertices))
    expected = [
        point for point in coords if brute_force.hull([*vertices, point]) != vertices
    ]
    assert (
        extract_coordinates(
            hull.find_points_outside_edges(make_planar_table(coords), edges)
        )
        == expected
    )


@given(point_lists(3), st.integers(1, 12))
def test_select_k_centers_matches_brute_force(vectors, k):
    points = {-i: v for i, v in enumerate(vectors)}
    result = select_k_centers(make_vector_table(points), k).to_pydict()
    assert list(
        zip(result["id"], result["radius"])
    ) == brute_force.farthest_first_traversal(points, k)


@given(point_lists() | point_lists(max_size=140), st.integers(1, 9))
def test_select_diverse_rows_matches_brute_force(vectors, k):
    points = {-i: v for i, v in enumerate(vectors)}
    result = select_diverse_rows(make_vector_table(points), k)
    assert result["id"].to_pylist() == brute_force.matching(points, k)


@given(point_lists(max_size=80), st.integers(1, 4), st.sampled_from([2, 5, 1000]))
def test_tile_candidates_reproduce_global_matching(vectors, n_pairs, n_labels):
    points = dict(enumerate(vectors))
    table = make_vector_table(points, label=[f"class-{i % n_labels}" for i in points])
    left, right = table[::2], table[1::2]
    tiles = (
        [(left, None), (right, None), (right, left)] if len(right) else [(left, None)]
    )
    pairs = chain(*(find_tile_candidates(*tile, n_pairs, "label") for tile in tiles))
    matched_pairs = match_pairs_greedily(
        select_candidate_pairs(pairs, n_pairs), n_pairs
    )
    expected = brute_force.greedy_matching_ids(
        points, n_pairs, owner=lambda i: i % n_labels
    )
    assert [
        point_id for pair in matched_pairs for point_id in (pair.id_a, pair.id_b)
    ] == expected


@given(point_lists(max_size=80), st.integers(0, 79))
def test_radial_bounds_never_prune_points_that_meet_threshold(vectors, threshold_index):
    sources = np.array(vectors)
    targets = np.array(vectors[::2])
    max_distances = exact(sources[:, None], targets).max(axis=1)
    threshold = max_distances[threshold_index % len(vectors)]
    upper_bounds = RadialBounds(sources, targets).reach(threshold)
    assert (upper_bounds >= max_distances)[max_distances >= threshold].all()


@pytest.mark.parametrize("n_pairs", [1, 5])
def test_most_pairs_in_clustered_tile_are_pruned(n_pairs):
    table = make_vector_table(cloud(2000))
    with mock.patch.object(
        TargetBlock, "squares", autospec=True, side_effect=TargetBlock.squares
    ) as spy:
        find_tile_candidates(table[:1000], table[1000:], n_pairs)
    call_args = (call.args for call in spy.call_args_list)
    n_estimated = sum(
        len(sources) * len(block.points[target_indices])
        for block, sources, target_indices in call_args
    )
    assert 0 < n_estimated < 1000 * 1000 / 20


@given(point_lists(), point_lists(), st.integers(1, 5))
def test_box_tree_nearest_distance_matches_brute_force(coords, queries, leaf_size):
    result = BoxTree(np.array(coords), leaf_size).nearest(np.array(queries))
    assert result.tolist() == [
        min(brute_force.distance(a, b) for b in coords) for a in queries
    ]


def test_box_tree_leaves_are_balanced_when_most_points_are_collinear():
    line = [(0.0, i / 1000) for i in range(1000)]
    coords = np.array(line + [(50.0 * i, 0.0) for i in range(1, 25)])
    assert set(np.bincount(BoxTree(coords, 64).leaf_of(coords))) == {64}


@given(point_lists(), st.integers(1, 49))
def test_incremental_grid_downsampling_matches_single_pass(coords, split_index):
    table = make_planar_table(coords, id=range(len(coords)))
    table = table.append_column(
        "level", pa.array([cover.FINEST_LEVEL] * len(coords), pa.int32())
    )
    single_pass_grid = cover.downsample_to_grid(table, 6)
    partial_grid = cover.downsample_to_grid(table[:split_index], 6)
    incremental_grid = cover.downsample_to_grid(
        pa.concat_tables([table[split_index:], partial_grid]), 6
    )
    assert len(single_pass_grid) <= 6
    assert incremental_grid.equals(single_pass_grid)


@given(point_lists(3, kinds=COORDINATES[:2]))
def test_enclosing_ball_radius_is_within_tolerance_of_lower_bound(points):
    center, lower_bound = cover.approx_min_enclosing_ball(np.array(points), 0.01)
    radius = max(brute_force.distance(center, point) for point in points)
    assert lower_bound * (1 - 1e-9) <= radius <= 1.01 * lower_bound * (1 + 1e-9)
    assert lower_bound <= brute_force.diameter(points) / math.sqrt(2)
