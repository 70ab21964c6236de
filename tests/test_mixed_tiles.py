from unittest import mock

import pytest

from farspan.operators import pairs
from farspan.plans.tiles import Tiles, build_group_tiles
from farspan.points import as_vectors
from tests import brute_force
from tests.helpers import (
    cloud,
    make_df,
    approx_if_float,
    collect_sorted_rows,
    make_vector_df,
)


def max_tile_size(tiles):
    return max(
        row["count"] for row in tiles.rows.groupBy("tile_a", "tile_b").count().collect()
    )


def test_avg_distance_halves_row_replication_at_similar_tile_size(spark, set_limits):
    set_limits(tile_rows=100, task_values=1000)
    points_df = make_vector_df(spark, cloud(3400)).drop("g")
    with mock.patch.object(
        Tiles, "reduce", autospec=True, side_effect=Tiles.reduce
    ) as spy:
        pairs.avg_pairwise_distance(points_df)
    mixed_tiles = spy.call_args.args[0]
    baseline_tiles = build_group_tiles(points_df)
    assert mixed_tiles.rows.count() < 0.55 * baseline_tiles.rows.count()
    assert max_tile_size(mixed_tiles) < 1.1 * max_tile_size(baseline_tiles)


@pytest.mark.parametrize("n", [25, 70, 150])
def test_each_pair_is_counted_once_with_duplicate_and_null_ids(spark, set_limits, n):
    set_limits(tile_rows=8, task_values=120)
    valid_rows = [(i, list(v)) for i, v in cloud(n).items()]
    valid_rows += [
        valid_rows[0],
        (valid_rows[1][0], [1.0, 2.0, 3.0]),
        (None, valid_rows[2][1]),
        (None, [0.0, 0.0, 0.0]),
    ]
    invalid_rows = [(-1, None), (-2, [1.0]), (-3, [1.0, None, 3.0])]
    points_df = as_vectors(
        make_df(spark, valid_rows + invalid_rows, "id bigint, v array<double>"), 3
    )
    assert build_group_tiles(points_df, mix=True).n_mixed
    distances = brute_force.all_distances([v for _, v in valid_rows])
    expected = (
        len(valid_rows),
        len(distances),
        approx_if_float(sum(distances) / len(distances)),
        min(distances),
        max(distances),
    )
    assert collect_sorted_rows(pairs.pair_statistics(points_df)) == [expected]
