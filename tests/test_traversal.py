import pytest

from farspan.operators import centers, outliers, traversal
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

pytestmark = pytest.mark.usefixtures("either_plan")


def add_ranks(steps):
    return [(rank, *step) for rank, step in enumerate(steps)]


def test_k_center_never_selects_duplicate_centers(spark):
    assert collect_ranked_ids(
        traversal.k_center(make_vector_df(spark, RECTANGLE), 10)
    ) == [0, 2, 1, 3, 4, 5]


@pytest.mark.parametrize("points", [{}, cloud(1), cloud(200), lattice(200)], ids=len)
def test_centers_gaps_and_radii_match_brute_force(spark, points):
    points_df = make_vector_df(spark, points)
    actual = collect_sorted_rows(
        traversal.k_center(points_df.union(points_df), 6), "rnk", "id", "radius", "gap"
    )
    expected = add_ranks(brute_force.farthest_first_traversal(points, 6))
    assert [row[:3] for row in actual] == expected
    assert [row[3] for row in actual] == [None, *(row[2] for row in expected)][:-1]


def test_traversal_stops_at_target_radius(spark):
    result_df = traversal.k_center(make_vector_df(spark, lattice(60)), None, radius=2.0)
    expected = brute_force.farthest_first_traversal(lattice(60), None, radius=2.0)
    assert collect_sorted_rows(result_df, "rnk", "id", "radius") == add_ranks(expected)


@pytest.mark.parametrize("given", [{}, lattice(12, seed=1), lattice(60)], ids=len)
def test_traversal_starts_from_given_centers(spark, given):
    points_df = make_vector_df(spark, lattice(60))
    result_df = traversal.k_center(points_df, 3, given=make_vector_df(spark, given))
    expected = brute_force.farthest_first_traversal(
        lattice(60), 3, given=given.values()
    )
    assert collect_sorted_rows(result_df, "rnk", "id", "radius") == add_ranks(expected)


@pytest.mark.parametrize(
    "points", [cloud(140), lattice(140)], ids=["clusters", "lattice"]
)
def test_k_center_per_group_handles_skewed_groups(spark, points):
    expected = [
        (key, *step)
        for key, group in brute_force.grouped(points, skewed_group_key).items()
        for step in add_ranks(brute_force.farthest_first_traversal(group, 2))
    ]
    result_df = traversal.k_center_per_group(
        make_vector_df(spark, points, skewed_group_key), ["g"], 2
    )
    assert collect_sorted_rows(result_df, "g", "rnk", "id", "radius") == sorted(
        expected, key=nulls_last_key
    )


def test_k_center_per_group_handles_large_groups_with_candidate_pools(spark):
    points = cloud(900, dim=1)
    expected = [
        (key, *step)
        for key, group in brute_force.grouped(points, lambda i: str(i % 8)).items()
        for step in add_ranks(brute_force.farthest_first_traversal(group, 4))
    ]
    points_df = make_vector_df(spark, points, lambda i: str(i % 8))
    result_df = traversal.k_center_per_group(points_df.union(points_df), ["g"], 4)
    assert collect_sorted_rows(result_df, "g", "rnk", "id", "radius") == sorted(
        expected
    )


def test_coreset_selects_k_centers_per_bucket(spark):
    result_df = centers.k_center_coreset(
        make_vector_df(spark, RECTANGLE), k=2, n_buckets=2
    )
    assert collect_sorted_rows(result_df, "bucket", "rnk", "id") == [
        (0, 0, 0),
        (0, 1, 2),
        (1, 0, 1),
        (1, 1, 3),
    ]


def test_k_center_by_coreset_matches_brute_force(spark):
    result_df = centers.k_center_by_coreset(
        make_vector_df(spark, lattice(90)), k=4, n_buckets=11
    )
    coreset = brute_force.coreset(lattice(90), 4, 11)
    assert collect_ranked_ids(result_df) == list(brute_force.centers(coreset, 4))


def test_trials_match_brute_force_from_same_start_points(spark):
    points = cloud(40)
    result_df = centers.run_k_center_trials(
        make_vector_df(spark, points), k=3, n_trials=3, seed=1
    )
    rows = collect_sorted_rows(result_df, "trial", "rnk", "id", "radius", "best")
    start_ids = [i for _, rank, i, *_ in rows if rank == 0]
    trials = [
        brute_force.farthest_first_traversal(points, 3, start=start_id)
        for start_id in start_ids
    ]
    radii = [steps[-1][1] for steps in trials]
    assert len(set(start_ids)) == 3
    assert rows == [
        (trial, rank, i, radii[trial], trial == radii.index(min(radii)))
        for trial, steps in enumerate(trials)
        for rank, (i, _) in enumerate(steps)
    ]


def test_assign_clusters_breaks_ties_by_lowest_center_rank(spark):
    points_df = make_vector_df(spark, lattice(40))
    expected_centers = brute_force.centers(lattice(40), 5)
    centers_by_rank = dict(enumerate(expected_centers.values()))
    result_df = centers.assign_clusters(points_df, traversal.k_center(points_df, 5))
    assert collect_sorted_rows(result_df, "id", "dist", "cluster_no", "center_id") == [
        (i, dist, rank, list(expected_centers)[rank])
        for i, v in lattice(40).items()
        for dist, rank in [brute_force.nearest(v, centers_by_rank)]
    ]


def test_outliers_are_not_selected_as_centers(spark):
    inlier_points = {i: (100.0 * (i % 2) + i % 3, float(i % 5 % 3)) for i in range(200)}
    outlier_points = {-i: (1e4 * i, -1e4) for i in range(1, 5)}
    result_df = outliers.k_center_with_outliers(
        make_vector_df(spark, inlier_points | outlier_points), 2, 0.02
    )
    rows = result_df.collect()
    assert sorted(row.v for row in rows) == [[1.0, 1.0], [101.0, 1.0]]
    assert {row.radius for row in rows} == {2**0.5}
    assert (sum(row.n_points for row in rows), sum(row.n_outliers for row in rows)) == (
        200,
        4,
    )


def test_invalid_arguments_are_rejected(spark):
    points_df = make_vector_df(spark, RECTANGLE)
    for k, radius in [(0, 0.0), (None, -1.0), (None, float("nan"))]:
        with pytest.raises(ValueError):
            traversal.k_center(points_df, k, radius)
    with pytest.raises(ValueError, match="no point with id 9"):
        traversal.k_center(points_df, 2, start_id=9)
    for k, n_buckets in [(0, 1), (1, 0)]:
        with pytest.raises(ValueError, match="at least 1"):
            centers.k_center_coreset(points_df, k, n_buckets)
