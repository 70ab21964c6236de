import math
from itertools import combinations
from unittest import mock

import pytest

from farspan.operators import diversity
from tests import brute_force
from tests.helpers import (
    RECTANGLE,
    cloud,
    lattice,
    nulls_last_key,
    collect_ranked_ids,
    collect_sorted_rows,
    skewed_group_key,
    make_vector_df,
)


@pytest.mark.parametrize(
    ("k", "expected"),
    [(1, [0]), (3, [0, 2, 1]), (4, [0, 2, 1, 3]), (7, list(range(7)))],
)
def test_greedy_matching_on_rectangle(spark, k, expected):
    result_df = diversity.greedy_diverse_subset(make_vector_df(spark, RECTANGLE), k)
    assert collect_ranked_ids(result_df) == expected


def test_identical_points_are_selected_in_id_order(spark):
    points_df = make_vector_df(spark, dict.fromkeys(range(5), (1.0, 1.0)))
    assert collect_ranked_ids(diversity.greedy_diverse_subset(points_df, 4)) == [
        0,
        1,
        2,
        3,
    ]


@pytest.mark.parametrize(("n", "k"), [(0, 3), (30, 1), (30, 6), (100, 7)])
def test_greedy_subset_matches_brute_force(spark, either_plan, n, k):
    points = lattice(n)
    assert collect_sorted_rows(
        diversity.greedy_diverse_subset(make_vector_df(spark, points), k)
    ) == [
        (rnk, i, list(points[i]))
        for rnk, i in enumerate(brute_force.matching(points, k))
    ]


def test_greedy_subset_scores_at_least_half_of_optimum(spark):
    points = cloud(14)
    selected_ids = collect_ranked_ids(
        diversity.greedy_diverse_subset(make_vector_df(spark, points), 4)
    )
    optimal_score = max(
        map(brute_force.mean_distance, combinations(points.values(), 4))
    )
    assert (
        brute_force.mean_distance([points[i] for i in selected_ids])
        >= optimal_score / 2
    )


@pytest.mark.parametrize(("n", "k"), [(55, 1), (55, 4), (380, 5)])
def test_greedy_matching_within_skewed_groups(spark, either_plan, n, k):
    points = lattice(n)
    expected = [
        (key, rnk, i)
        for key, group in brute_force.grouped(points, skewed_group_key).items()
        for rnk, i in enumerate(brute_force.matching(group, k))
    ]
    result_df = diversity.diverse_subset_per_group(
        make_vector_df(spark, points, skewed_group_key), ["g"], k
    )
    assert collect_sorted_rows(result_df, "g", "rnk", "id") == sorted(
        expected, key=nulls_last_key
    )


def test_oversized_groups_are_read_with_partition_pruning(spark, set_limits):
    def get_group_key(i):
        return [None, "", "a/b"][i % 3]

    set_limits(tile_rows=8)
    points = cloud(3 * 8 * math.isqrt(40 * spark.sparkContext.defaultParallelism))
    expected = [
        (key, rnk, i)
        for key, group in brute_force.grouped(points, get_group_key).items()
        for rnk, i in enumerate(brute_force.matching(group, 3))
    ]
    original_fn = diversity.greedy_diverse_subset
    with mock.patch.object(
        diversity, "greedy_diverse_subset", wraps=original_fn
    ) as spy:
        result_df = diversity.diverse_subset_per_group(
            make_vector_df(spark, points, get_group_key), ["g"], 3
        )
    assert collect_sorted_rows(result_df, "g", "rnk", "id") == sorted(
        expected, key=nulls_last_key
    )
    plans = [
        call.args[0]._jdf.queryExecution().toString() for call in spy.call_args_list
    ]
    assert ["PartitionFilters: [isnotnull(giant_no" in plan for plan in plans] == [
        True
    ] * 3


@pytest.mark.parametrize(
    "labels", [["a"], ["a", "A", "", None, "a"], list("abcdefghijk")], ids=len
)
def test_selects_at_most_one_point_per_label(spark, either_plan, labels):
    def get_label(i):
        return labels[i % len(labels)]

    labelled_points = {i: v for i, v in cloud(110).items() if get_label(i) is not None}
    result_df = diversity.diverse_subset_one_per_label(
        make_vector_df(spark, cloud(110), get_label), 6, "g"
    )
    assert collect_sorted_rows(result_df) == [
        (rnk, i, get_label(i))
        for rnk, i in enumerate(
            brute_force.greedy_matching_ids(labelled_points, 3, get_label)
        )
    ]


def test_greedy_matching_within_coreset(spark, either_plan):
    result_df = diversity.diversity_maximize(
        make_vector_df(spark, lattice(90)), k=5, n_buckets=4
    )
    assert collect_ranked_ids(result_df) == brute_force.matching(
        brute_force.coreset(lattice(90), 5, 4), 5
    )


@pytest.mark.parametrize(("side", "n_chosen"), [(2, 4), (5, 6)])
def test_hash_partitioned_selection_has_no_duplicate_coordinates(spark, side, n_chosen):
    points = lattice(120, dim=2, side=side)
    points_df = make_vector_df(spark, points)
    selected_ids = collect_ranked_ids(
        diversity.diversity_maximize_hash_partitioned(
            points_df.union(points_df), k=6, n_parts=3
        )
    )
    assert len(selected_ids) == len({points[i] for i in selected_ids}) == n_chosen


@pytest.mark.parametrize(
    "points", [cloud(40), lattice(40), cloud(4)], ids=["cloud", "ties", "all"]
)
@pytest.mark.parametrize("broadcast_values", [8, 100], ids=["in blocks", "broadcast"])
def test_swap_refinement_matches_brute_force(
    spark, set_limits, broadcast_values, points
):
    set_limits(broadcast_values=broadcast_values)
    initial_selection = dict(list(points.items())[:4])
    refined_ids, n_swaps = brute_force.swap_search(points, initial_selection, 1e-4)
    score_before, score_after = (
        brute_force.mean_distance([points[i] for i in ids])
        for ids in (initial_selection, refined_ids)
    )
    result_df = diversity.refine_by_swaps(
        make_vector_df(spark, points), make_vector_df(spark, initial_selection)
    )
    assert collect_sorted_rows(result_df.drop("v")) == [
        (i, pytest.approx(score_before), pytest.approx(score_after), n_swaps)
        for i in sorted(refined_ids)
    ]


def test_selection_size_check_rejects_wrong_distinct_count(spark):
    points_df = make_vector_df(spark, RECTANGLE)
    for selection_df, expected_size in [
        (points_df, 6),
        (points_df, 8),
        (points_df.union(points_df), 14),
    ]:
        with pytest.raises(RuntimeError, match="different points"):
            diversity.check_selection_size(selection_df, expected_size)
