import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farspan.kernels.distance import TargetBlock, exact
from farspan.kernels.pivots import (
    CellBounds,
    compute_cell_profiles,
    choose_pivots,
    merge_profiles,
)
from farspan.kernels.tables import concat, to_vector_array
from farspan.operators.diameter import diameter_exact
from farspan.operators.pairs import farthest_pairs
from farspan.plans.pivots import build_pivot_tiles
from farspan.plans.shells import build_shell_tiles
from tests.helpers import collect_sorted_rows, make_vector_df


def unit_vectors(n, dim, n_topics=0):
    rng = np.random.default_rng(dim)
    points = rng.normal(size=(n, dim))
    if n_topics:
        points = (
            0.15 * points
            + rng.normal(size=(n_topics, dim))[rng.integers(n_topics, size=n)]
        )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def add_antipodal_duplicates(points):
    """Set every third point to the first and a few to its antipode, so the farthest pairs tie."""
    points[::3], points[1::200] = points[0], -points[0]
    return points


SHAPES = {
    "globe": unit_vectors(1500, 3),
    "topics": unit_vectors(1500, 32, n_topics=12),
    "crowded pole": add_antipodal_duplicates(unit_vectors(1500, 3)),
    "far from the origin": unit_vectors(1500, 3) + 1e6,
}


def array_to_vector_df(spark, points):
    return make_vector_df(
        spark, dict(enumerate(map(tuple, points.tolist()))), lambda i: str(i % 9)
    )


def brute_force_greedy_matching(points, owners, n_pairs):
    distances = np.where(owners[:, None] == owners, -1, exact(points[:, None], points))
    for step in range(n_pairs):
        a, b = divmod(distances.argmax(), len(points))
        yield step, a, b, distances[a, b]
        is_matched = np.isin(owners, owners[[a, b]])
        distances[is_matched], distances[:, is_matched] = -1, -1


def tile_sizes(tiles):
    side_counts_df = (
        tiles.rows.groupBy("tile_a", "tile_b").pivot("second", [False, True]).count()
    )
    rows = side_counts_df.fillna(0).collect()
    return np.array(
        [(n_left, n_left if a == b else n_right) for a, b, n_left, n_right in rows]
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-4, 4)] * 3), min_size=2, max_size=40),
    st.sampled_from([1e-170, 1e-9, 0.1, 1.0, 1e153, 1e200]),
    st.sampled_from([0.0, 1e6]),
    st.integers(1, 12),
)
def test_pair_distance_never_exceeds_cell_bound(coords, scale, offset, n_pivots):
    points = np.array(coords) * scale + offset
    pivots = choose_pivots(points[::2], n_pivots)
    partitions = [
        pa.table({"v": to_vector_array(points[start::2])}) for start in (0, 1)
    ]
    profiles = merge_profiles(
        concat([compute_cell_profiles(partition, pivots) for partition in partitions])
    )
    cells = TargetBlock(pivots).closest(points)[0]
    distances = exact(points[:, None], points)
    for threshold in np.unique(distances):
        bounds = CellBounds(profiles, pivots, threshold)
        is_candidate = np.zeros(distances.shape, bool)
        for _, rows, mask in bounds.facing(points):
            is_candidate[rows] = mask[:, cells]
        assert is_candidate[
            distances >= threshold
        ].all() and bounds.counts.sum() == len(points)


@pytest.mark.parametrize(
    "shape, owner", [*((shape, "id") for shape in SHAPES), ("globe", "g")]
)
def test_farthest_pairs_of_unit_vectors_match_brute_force(
    spark, set_limits, shape, owner
):
    set_limits(tile_rows=100)
    points = SHAPES[shape]
    ids = np.arange(len(SHAPES[shape]))
    result_df = farthest_pairs(array_to_vector_df(spark, points), 3, owner)
    expected = brute_force_greedy_matching(points, ids if owner == "id" else ids % 9, 3)
    assert collect_sorted_rows(result_df, "step", "id_a", "id_b", "dist") == list(
        expected
    )


def test_prunes_most_pairs_on_unit_sphere(spark, set_limits):
    set_limits(tile_rows=100)
    points = SHAPES["globe"]
    points_df = array_to_vector_df(spark, points).drop("g")
    tiles, _ = build_shell_tiles(points_df, 1, "id")
    assert tile_sizes(tiles).prod(axis=1).sum() < 0.1 * len(points) ** 2 / 2
    assert (
        diameter_exact(points_df).first().diameter
        == exact(points[:, None], points).max()
    )


def test_skewed_cell_is_split_into_blocks(spark, set_limits):
    set_limits(tile_rows=100, task_values=800)
    points = SHAPES["crowded pole"]
    tiles, _ = build_pivot_tiles(
        array_to_vector_df(spark, points).drop("g"), len(points), 1, "id", 0.0
    )
    assert tile_sizes(tiles).max() < 150


def test_skips_pivot_tiling_for_uniform_high_dimensional_vectors(spark, set_limits):
    set_limits(tile_rows=100)
    points_df = array_to_vector_df(spark, unit_vectors(900, 32)).drop("g")
    assert build_pivot_tiles(points_df, 900, 1, "id", 0.0) is None
