import math
import random
from unittest import mock

import numpy as np
import pyarrow.parquet as pq
import pytest

from farspan.__main__ import main
from farspan.jobs.areas import run_dense_areas
from farspan.kernels.boxes import any_pair_within_distance
from farspan.operators import areas
from farspan.operators.areas import area_report, label_areas
from farspan.plans.cluster import materialize_parquet
from farspan.sources.text import MalformedInputError
from tests import brute_force
from tests.helpers import (
    cloud,
    check_in_parallel,
    lattice,
    make_planar_df,
    collect_sorted_rows,
)


def brute_force_labels(points, max_dist, min_neighbours):
    neighbours = {
        i: [j for j, w in points.items() if brute_force.distance(v, w) <= max_dist]
        for i, v in points.items()
    }
    core_ids = {i for i in points if len(neighbours[i]) > min_neighbours}
    core_labels = {}
    for start in sorted(core_ids):
        stack = [start]
        while stack:
            if (i := stack.pop()) in core_ids and i not in core_labels:
                core_labels[i] = start
                stack += neighbours[i]
    labels = {
        i: min((core_labels[j] for j in neighbours[i] if j in core_ids), default=None)
        for i in points
    }
    return [(i, labels[i], i in core_ids) for i in sorted(points)]


def make_spirals():
    """Return shuffled points on two long, interleaved spirals that do not touch."""
    angles = [math.sqrt(0.8 * step) for step in range(5, 255)]
    points = [
        (sign * t * math.cos(t), sign * t * math.sin(t))
        for t in angles
        for sign in (1, -1)
    ]
    random.Random(2).shuffle(points)
    return dict(enumerate(points))


def make_facing_cells(inner_coord):
    """Return two cells' points, with extremes too far apart to link; ``inner_coord`` sets the closest pair."""
    rng = random.Random(3)
    cell_points = [(0.01, 0.48), (0.48, 0.01), (0.01, 0.01), (inner_coord, inner_coord)]
    cell_points += [
        (rng.uniform(0.33, 0.38), rng.uniform(0.33, 0.38)) for _ in range(20)
    ]
    return dict(enumerate(cell_points + [(1.5 - x, 1.5 - y) for x, y in cell_points]))


EXTREME_POINTS = dict(
    enumerate([(1e308, 0.0), (1.5e308, 0.0), (-0.0, 0.0), (0.0, -0.0), (1e308, 0.01)])
)
CASES = [
    (cloud(400, 2), 0.36, 4),
    (lattice(150, 2, side=50), 5.0, 5),
    (make_spirals(), 1.0, 2),
    (EXTREME_POINTS, 0.02, 1),
    (lattice(9, 2, side=1000), 0.5, 3),
    ({}, 1.0, 1),
]


def check_labels(spark, points, max_dist, min_neighbours):
    labelled_df = materialize_parquet(
        label_areas(make_planar_df(spark, points), max_dist, min_neighbours)
    )
    expected = brute_force_labels(points, max_dist, min_neighbours)
    assert collect_sorted_rows(labelled_df, "id", "area_id", "is_core") == expected
    return labelled_df, expected


def test_area_labels_and_report_match_brute_force(spark):
    def check(case):
        labelled_df, expected = check_labels(spark, *case)
        expected_report = []
        for area_id in sorted({label for _, label, _ in expected} - {None}):
            ids, core_flags = zip(
                *((i, is_core) for i, label, is_core in expected if label == area_id)
            )
            diameter = brute_force.diameter(map(case[0].get, ids))
            expected_report.append((area_id, sum(core_flags), len(ids), diameter))
        assert collect_sorted_rows(area_report(labelled_df)) == expected_report

    check_in_parallel(check, CASES)


def test_large_input_plans_match_brute_force(spark, set_limits):
    set_limits(task_values=200, broadcast_values=24)
    check_in_parallel(
        lambda case: check_labels(spark, *case),
        [CASES[0], (make_facing_cells(0.4), 1.0, 3)],
    )


def test_ambiguous_cell_pairs_fall_back_to_point_search(spark):
    def check(case):
        inner_coord, n_areas = case
        _, expected = check_labels(spark, make_facing_cells(inner_coord), 1.0, 3)
        assert len({area_id for _, area_id, _ in expected}) == n_areas

    with mock.patch.object(
        areas, "_searched_links", wraps=areas._searched_links
    ) as search_spy:
        check_in_parallel(check, [(0.4, 1), (0.39, 2)])
    assert search_spy.call_count == 2


def test_tree_search_finds_closest_pair_at_exact_threshold():
    rng = np.random.default_rng(0)
    left = rng.random((700, 2))
    right = rng.random((600, 2)) + [1.5, 0.2]
    min_dist = min(
        brute_force.distance(a, b) for a in left.tolist() for b in right.tolist()
    )
    assert any_pair_within_distance(left, right, min_dist)
    assert not any_pair_within_distance(left, right, math.nextafter(min_dist, 0))
    assert not any_pair_within_distance(left, right[:0], math.inf)


def test_shared_border_point_gets_lowest_area_id_without_merging_areas(spark, tmp_path):
    source = tmp_path / "points.csv"
    target = str(tmp_path / "out")
    source.write_text(
        "x,y\n" + "".join(f"{x},0\n" for x in [2, 2, 1, 0, -1, -2, -2, 9])
    )
    main(["dense-areas", str(source), target, "--distance", "1", "--neighbours", "3"])
    points = pq.read_table(f"{target}/points").sort_by("id")
    assert points["area_id"].to_pylist() == [3, 3, 3, 3, 5, 5, 5, None]
    assert pq.read_table(f"{target}/report").sort_by("area_id").to_pydict() == {
        "area_id": [3, 5],
        "n_core": [1, 1],
        "n_points": [4, 3],
        "diameter": [2, 1],
    }
    assert pq.read_table(f"{target}/quarantine")["line_no"].to_pylist() == [0]
    with pytest.raises(MalformedInputError):
        run_dense_areas(spark, str(source), target, 1.0, 3, strict=True)


@pytest.mark.parametrize(("max_dist", "least"), [(0.0, 1), (math.nan, 1), (1.0, 0)])
def test_validates_arguments_before_reading_input(spark, max_dist, least):
    with pytest.raises(ValueError, match="must be"):
        run_dense_areas(spark, "no-such-file", "unused", max_dist, least)
