import pyarrow.parquet as pq
import pytest

from farspan.__main__ import main
from farspan.jobs.diameter import run_isolated_points
from farspan.operators.density import split_isolated
from farspan.sources.text import MalformedInputError
from tests import brute_force
from tests.helpers import cloud, lattice, make_planar_df, collect_sorted_rows

EXTREME_POINTS = dict(
    enumerate([(1e308, 0.0), (1.5e308, 0.0), (-0.0, 0.0), (0.0, -0.0), (1e308, 0.01)])
)


@pytest.mark.parametrize(
    ("points", "max_dist", "least"),
    [
        (cloud(400, 2), 0.36, 4),
        (lattice(150, 2, side=30), 5.0, 10),
        (EXTREME_POINTS, 0.02, 1),
    ],
    ids=["hot spot", "on the boundary", "extremes"],
)
def test_isolated_points_and_neighbour_counts_match_brute_force(
    spark, either_plan, points, max_dist, least
):
    neighbour_counts = {
        i: sum(brute_force.distance(v, other) <= max_dist for other in points.values())
        - 1
        for i, v in points.items()
    }
    inliers_df, isolated_df = split_isolated(
        make_planar_df(spark, points), max_dist, least
    )
    assert collect_sorted_rows(inliers_df, "id") == [
        (i,) for i, n in neighbour_counts.items() if n >= least
    ]
    expected = [(i, n) for i, n in neighbour_counts.items() if n < least]
    assert collect_sorted_rows(isolated_df, "id", "n_neighbours") == expected


def test_job_writes_inliers_isolated_points_and_diameters(spark, tmp_path):
    source = tmp_path / "points.csv"
    target = str(tmp_path / "out")
    source.write_text("x,y\n0,0\n0,1\n0,1\n0,9\n")
    result_df = run_isolated_points(
        spark, str(source), target, max_dist=1.0, min_neighbours=2
    )
    assert collect_sorted_rows(result_df) == [(4, 0.0, 9.0, 0, 9.0, 1.0)]
    assert sorted(pq.read_table(f"{target}/kept")["line_no"].to_pylist()) == [1, 2, 3]

    main(
        ["isolated-points", str(source), target, "--distance", "9", "--neighbours", "1"]
    )
    assert pq.read_table(f"{target}/isolated").num_rows == 0
    assert pq.read_table(f"{target}/report").to_pylist() == [
        {"diameter": 9, "kept_diameter": 9}
    ]
    with pytest.raises(MalformedInputError):
        run_isolated_points(spark, str(source), target, 1.0, 2, strict=True)
