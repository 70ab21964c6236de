import pytest

from farspan.operators import distances
from farspan.operators.neighbours import nearest_distance
from farspan.plans.sequences import with_adjacent_rows
from tests import brute_force
from tests.helpers import (
    cloud,
    make_df,
    lattice,
    make_planar_df,
    ring,
    collect_sorted_rows,
    skewed_group_key,
    make_vector_df,
)

pytestmark = pytest.mark.usefixtures("either_plan")

POINTS, CENTERS = lattice(70), lattice(40, seed=1)
NEAREST_CENTERS = {i: brute_force.nearest(v, CENTERS) for i, v in POINTS.items()}


@pytest.fixture
def points(spark):
    return make_vector_df(spark, POINTS).drop("g")


@pytest.fixture
def centers(spark):
    return make_vector_df(spark, CENTERS).drop("g")


def test_probe_distances_cover_every_point_probe_pair(points, centers):
    assert collect_sorted_rows(distances.compute_probe_distances(points, centers)) == [
        (i, j, brute_force.distance(v, probe))
        for i, v in POINTS.items()
        for j, probe in CENTERS.items()
    ]


def test_nearest_center_breaks_ties_by_smallest_id(points, centers):
    result_df = distances.nearest_center(points, centers)
    assert collect_sorted_rows(result_df) == [
        (i, center, dist) for i, (dist, center) in NEAREST_CENTERS.items()
    ]


def test_farthest_point(points, centers):
    farthest_id = min(NEAREST_CENTERS, key=lambda i: (-NEAREST_CENTERS[i][0], i))
    assert collect_sorted_rows(distances.farthest_point(points, centers)) == [
        (farthest_id, *NEAREST_CENTERS[farthest_id][::-1])
    ]


def test_farthest_from_each_probe(points, centers):
    farthest_by_probe = {
        j: brute_force.find_farthest(c, POINTS) for j, c in CENTERS.items()
    }
    result_df = distances.find_farthest_per_probe(centers, points)
    assert collect_sorted_rows(result_df) == [
        (j, i, dist) for j, (dist, i) in farthest_by_probe.items()
    ]


def test_coverage_includes_centers_with_no_assigned_points(points, centers):
    expected = []
    for center in CENTERS:
        assigned = sorted(
            (-dist, i)
            for i, (dist, nearest) in NEAREST_CENTERS.items()
            if nearest == center
        )
        mean = assigned and pytest.approx(
            -sum(dist for dist, _ in assigned) / len(assigned)
        )
        metrics = (
            (mean, -assigned[0][0], assigned[0][1]) if assigned else (None, None, None)
        )
        expected.append((center, len(assigned), *metrics))
    assert (
        collect_sorted_rows(distances.compute_center_coverage(points, centers))
        == expected
    )


def test_distance_operators_handle_empty_centers(spark, points):
    empty_df = make_vector_df(spark, {}).drop("g")
    assert collect_sorted_rows(distances.nearest_center(points, empty_df)) == [
        (i, None, None) for i in POINTS
    ]
    assert collect_sorted_rows(distances.farthest_point(points, empty_df)) == []
    assert (
        collect_sorted_rows(distances.compute_probe_distances(points, empty_df)) == []
    )


@pytest.mark.parametrize(
    "cover",
    [
        cloud(400, 2, seed=1),
        ring(150),
        {i: (1e4, float(i)) for i in range(9950, 10050)},
        {},
    ],
    ids=["overlapping", "far away", "in line", "empty"],
)
def test_nearest_distance_between_two_sets(spark, cover):
    queries = cloud(200, 2) | {-i: v for i, v in list(cover.items())[:5]}
    duplicated_df = make_planar_df(spark, queries).union(make_planar_df(spark, queries))
    assert collect_sorted_rows(
        nearest_distance(duplicated_df, make_planar_df(spark, cover))
    ) == sorted(
        (i, brute_force.nearest(v, cover)[0] if cover else None)
        for i, v in queries.items()
    )


def test_adjacent_rows_span_range_partitions_of_skewed_group(spark):
    rows = [(skewed_group_key(i), i % 3, i) for i in range(300)]
    df = make_df(spark, rows + rows[:1] * 100, "g string, second bigint, id bigint")
    expected = []
    for group in {row[0] for row in rows}:
        ids = [i for _, i in sorted(row[1:] for row in rows if row[0] == group)]
        expected += zip(ids, [None, *ids], [*ids[1:], None])
    result_df = with_adjacent_rows(df, ["g"], ["second", "id"])
    assert collect_sorted_rows(result_df, "id", "before.id", "after.id") == sorted(
        expected
    )


@pytest.mark.parametrize("broadcast_values", [8, 1000])
def test_both_plans_preserve_duplicate_rows(spark, set_limits, broadcast_values):
    set_limits(broadcast_values=broadcast_values)
    points, centers = cloud(2), lattice(20)
    points_df = make_vector_df(spark, points)
    centers_df = make_vector_df(spark, centers).drop("g")
    ids = [2, 2, 6]
    duplicated_df = points_df.union(points_df.filter("id = 2"))
    expected = [(i, *reversed(brute_force.nearest(points[i], centers))) for i in ids]
    assert (
        collect_sorted_rows(distances.nearest_center(duplicated_df, centers_df))
        == expected
    )
    assert distances.compute_probe_distances(duplicated_df, centers_df).count() == 60


def test_nearest_center_is_exact_with_many_planar_centers(spark, set_limits):
    set_limits(broadcast_values=10_000, task_values=10_000)
    centers = lattice(1500, 2, side=40)
    points = {
        i: (x / 2 - 3, y / 2) for i, (x, y) in lattice(200, 2, side=90, seed=1).items()
    }
    result_df = distances.nearest_center(
        make_vector_df(spark, points), make_vector_df(spark, centers)
    )
    expected = [(i, *brute_force.nearest(v, centers)) for i, v in points.items()]
    assert collect_sorted_rows(result_df, "id", "dist", "center_id") == expected
