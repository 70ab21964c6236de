from itertools import combinations

import pytest

from farspan.operators import pairs
from tests import brute_force
from tests.helpers import (
    RECTANGLE,
    cloud,
    lattice,
    approx_if_float,
    nulls_last_key,
    ring,
    collect_sorted_rows,
    skewed_group_key,
    make_vector_df,
)

pytestmark = pytest.mark.usefixtures("either_plan")

POINTS = cloud(90)
GROUPS = brute_force.grouped(POINTS, skewed_group_key)
SHAPES = {
    "clusters": cloud(150),
    "lattice": lattice(100),
    "ring": ring(70),
    "far outlier": cloud(150) | {7: (1e9, 0.0, 0.0)},
    "overflowing": lattice(70) | {1: (1e200, 0.0, 0.0), 2: (-1.7e308, 0.0, 0.0)},
    "one spot": dict.fromkeys(range(80), (1.5, 2.5)),
}


def test_pairwise_distances_lists_each_pair_once_per_group(spark):
    expected = [
        (key, a, b, brute_force.distance(POINTS[a], POINTS[b]))
        for key, group in GROUPS.items()
        for a, b in combinations(sorted(group), 2)
    ]
    result_df = pairs.pairwise_distances(
        make_vector_df(spark, POINTS, skewed_group_key), ["g"]
    )
    assert collect_sorted_rows(result_df) == sorted(expected, key=nulls_last_key)


def test_pair_statistics_per_group(spark):
    expected = []
    for key, group in GROUPS.items():
        distances = brute_force.all_distances(group.values())
        mean = approx_if_float(brute_force.mean_distance(group.values()))
        min_max = min(distances, default=None), max(distances, default=0.0)
        expected.append((key, len(group), len(distances), mean, *min_max))
    result_df = pairs.pair_statistics(
        make_vector_df(spark, POINTS, skewed_group_key), ["g"]
    )
    assert collect_sorted_rows(result_df) == sorted(
        expected, key=lambda row: nulls_last_key(row[:1])
    )


@pytest.mark.parametrize("n", [0, 1, 2, 90])
def test_avg_pairwise_distance_without_grouping(spark, n):
    mean = approx_if_float(brute_force.mean_distance(cloud(n).values()))
    result_df = pairs.avg_pairwise_distance(make_vector_df(spark, cloud(n)))
    assert collect_sorted_rows(result_df) == [(n, n * (n - 1) // 2, mean)]


def test_farthest_pair_breaks_ties_by_smallest_ids(spark):
    assert collect_sorted_rows(
        pairs.farthest_pair(make_vector_df(spark, RECTANGLE))
    ) == [(0, 2, 5.0)]
    assert (
        collect_sorted_rows(pairs.farthest_pair(make_vector_df(spark, cloud(1)))) == []
    )


@pytest.mark.parametrize("shape", SHAPES)
def test_farthest_pairs_equal_greedy_matching(spark, shape):
    pairs_df = pairs.farthest_pairs(make_vector_df(spark, SHAPES[shape]), 5)
    rows = collect_sorted_rows(pairs_df, "step", "id_a", "id_b")
    assert [
        point_id for _, *pair_ids in rows for point_id in pair_ids
    ] == brute_force.greedy_matching_ids(SHAPES[shape], 5)
