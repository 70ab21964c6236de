import pytest

from farspan.operators import hull
from tests import brute_force
from tests.helpers import (
    RECTANGLE,
    cloud,
    lattice,
    nulls_last_key,
    make_planar_df,
    ring,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("either_plan")

SHAPES = {
    "clusters": list(cloud(150, 2).values()),
    "ring": list(ring(40).values()),
    "upright": [(0.0, 0.0), (0.0, 2.0), (-0.0, 1.0)],
    "decimal line": [(33.4 + i / 10_000, -41.6 + 3 * i / 10_000) for i in range(40)],
    "one spot": [(1.0, 1.0)] * 50,
    None: list(lattice(50, 2).values()),
}
KEYS = [key for key, coords in SHAPES.items() for _ in coords]
ALL_SHAPE_POINTS = dict(
    enumerate(point for coords in SHAPES.values() for point in coords)
)
EXPECTED_HULL_METRICS = sorted(
    (
        (key, len(coords), len(brute_force.hull(coords)), brute_force.diameter(coords))
        for key, coords in SHAPES.items()
    ),
    key=nulls_last_key,
)


@pytest.fixture
def shapes(spark):
    return make_planar_df(spark, ALL_SHAPE_POINTS, KEYS.__getitem__)


def test_convex_hull_of_rectangle(spark):
    result_df = hull.convex_hull(make_planar_df(spark, RECTANGLE))
    assert collect_sorted_rows(result_df, "pos", "id", "x", "y") == [
        (i, i, *RECTANGLE[i]) for i in range(4)
    ]


def test_convex_hulls_of_edge_case_shapes(shapes):
    expected = [
        (key, pos, *vertex)
        for key, coords in SHAPES.items()
        for pos, vertex in enumerate(brute_force.hull(coords))
    ]
    result_df = hull.convex_hull(shapes, ["g"])
    assert collect_sorted_rows(result_df, "g", "pos", "x", "y") == sorted(
        expected, key=nulls_last_key
    )


def test_diameters_of_edge_case_shapes(shapes):
    assert (
        collect_sorted_rows(hull.planar_diameter(shapes, ["g"]))
        == EXPECTED_HULL_METRICS
    )
    assert (
        collect_sorted_rows(hull.small_group_diameters(shapes.union(shapes), ["g"]))
        == EXPECTED_HULL_METRICS
    )


def test_hull_vertices_yield_same_metrics_as_full_input(shapes):
    vertices_df = hull.outlines(shapes, ["g"])
    assert (
        collect_sorted_rows(hull.planar_diameter(vertices_df, ["g"]))
        == EXPECTED_HULL_METRICS
    )


def test_empty_input_has_null_diameter_and_no_layers(spark):
    assert collect_sorted_rows(hull.planar_diameter(make_planar_df(spark, {}))) == [
        (0, 0, None)
    ]
    assert collect_sorted_rows(hull.hull_layers(make_planar_df(spark, {}), 3)) == []


@pytest.mark.parametrize(
    "points", [cloud(1200, 2), lattice(1200, 2, 12), RECTANGLE], ids=len
)
def test_hull_layers_match_brute_force(spark, points):
    points_df = make_planar_df(spark, points)
    result_df = hull.hull_layers(points_df.union(points_df), 5)
    assert collect_sorted_rows(result_df) == brute_force.hull_layers(points.values(), 5)


@pytest.mark.parametrize(
    "centers",
    [
        [],
        [(2, 2)],
        [(1, 1), (2, 2), (3, 3)],
        [(2, 1), (2, 3)],
        [(0, 2), (2, 0), (4, 1), (4, 3), (1, 4)],
    ],
    ids=["none", "spot", "slanted", "upright", "area"],
)
def test_boundary_points_count_as_inside_hull(spark, centers):
    grid = dict(enumerate((float(x), float(y)) for x in range(6) for y in range(6)))
    grid_df = make_planar_df(spark, grid)
    result_df = hull.filter_outside_hull(
        grid_df.union(grid_df), make_planar_df(spark, dict(enumerate(centers)))
    )
    vertices = brute_force.hull(centers)
    expected = [
        (i,) for i, v in grid.items() if brute_force.hull([*vertices, v]) != vertices
    ]
    assert collect_sorted_rows(result_df, "id") == expected


@pytest.mark.parametrize(
    "points", [cloud(80, 2), lattice(50, 2, side=3), cloud(1, 2)], ids=len
)
def test_eccentricity_matches_brute_force(spark, points):
    farthest_by_id = {
        i: brute_force.find_farthest(v, points) for i, v in points.items()
    }
    result_df = hull.eccentricity(make_planar_df(spark, points))
    assert collect_sorted_rows(result_df) == [
        (i, j, dist) for i, (dist, j) in farthest_by_id.items()
    ]
