import pytest

from farspan.operators import diameter
from tests import brute_force
from tests.helpers import RECTANGLE, cloud, collect_sorted_rows, make_vector_df

POINTS = cloud(80)
DIAMETER = brute_force.diameter(POINTS.values())


@pytest.mark.parametrize(("n", "dim"), [(0, 3), (1, 3), (80, 2), (80, 5)])
def test_exact_diameter(spark, either_plan, n, dim):
    points = cloud(n, dim)
    expected = brute_force.diameter(points.values()) if points else None
    assert collect_sorted_rows(
        diameter.diameter_exact(make_vector_df(spark, points))
    ) == [(n, expected)]


def test_sampled_diameter_is_within_a_factor_of_two(spark, either_plan):
    rows = collect_sorted_rows(
        diameter.diameter_two_approx(make_vector_df(spark, POINTS), 6, seed=3)
    )
    assert [row[0] for row in rows] == list(range(6))
    for _, sample_id, farthest_id, dist, estimate in rows:
        assert (dist, farthest_id) == brute_force.find_farthest(
            POINTS[sample_id], POINTS
        )
        assert DIAMETER / 2 <= estimate == max(row[3] for row in rows) <= DIAMETER


def test_sampled_diameter_includes_distances_between_samples(spark):
    points_df = make_vector_df(spark, {0: (0.0,), 1: (1.0,)})
    assert collect_sorted_rows(
        diameter.diameter_two_approx(points_df, 5, seed=0), "diameter"
    ) == [(1.0,), (1.0,)]


def test_k_center_bounds_contain_exact_diameter(spark):
    rows = collect_sorted_rows(
        diameter.diameter_k_center(make_vector_df(spark, POINTS), [2, 5, 100])
    )
    assert [row[0] for row in rows] == [2, 5, 100]
    for k, n_centers, lower, radius, upper in rows:
        steps = brute_force.farthest_first_traversal(POINTS, k)
        assert (n_centers, radius) == (len(steps), steps[-1][1])
        assert (
            brute_force.diameter(POINTS[i] for i, _ in steps)
            == lower
            <= DIAMETER
            <= upper
        )


def test_single_center_gives_valid_bounds(spark):
    [row] = diameter.diameter_k_center(make_vector_df(spark, POINTS), [1]).collect()
    assert row.diameter == 0 and DIAMETER <= row.upper_bound == 2 * row.radius


def test_report_compares_all_methods_on_all_points(spark):
    [report] = diameter.diameter_report(
        make_vector_df(spark, POINTS), k=4, seed=5
    ).collect()
    start_id = next(i for i, v in POINTS.items() if list(v) == report.start)
    centers = brute_force.centers(POINTS, 4, start=start_id)
    assert (report.n_points, report.k, report.exact_diameter) == (80, 4, DIAMETER)
    assert DIAMETER / 2 <= report.sampled_diameter <= DIAMETER
    assert report.k_center_diameter == brute_force.diameter(centers.values())


@pytest.mark.parametrize("k", [0, 3])
def test_report_rejects_k_below_one_or_above_sqrt_n(spark, k):
    with pytest.raises(ValueError, match="k must"):
        diameter.diameter_report(make_vector_df(spark, RECTANGLE), k, seed=0)
