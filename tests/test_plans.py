"""Tests for the execution plan properties needed to scale on a cluster."""

import os
import subprocess
import sys
from types import SimpleNamespace
from unittest import mock

import numpy as np
import pytest
from pyspark import cloudpickle

from farspan.kernels.hull import compute_hull_vertices
from farspan.operators.traversal import k_center
from farspan.plans import passes
from farspan.plans.broadcast import collect_if_small, prepare_join_side
from farspan.plans.cluster import cached, fresh_folder, get_checkpoint_dir
from farspan.plans.groups import point_hash, deduplicate_locally
from farspan.plans.shells import build_shell_tiles
from farspan.plans.summaries import combine
from farspan.plans.tiles import build_group_tiles
from farspan.queries import distances, diversity, hulls, ingest, inputs, labels
from tests import brute_force
from tests.helpers import (
    cloud,
    lattice,
    collect_ranked_ids,
    skewed_group_key,
    make_vector_df,
)


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (inputs.read_line_records, 0),
        (labels.balanced_partition, 0),
        (labels.class_counts, 1),
        (ingest.validate_point_lines, 0),
        (distances.probe_distances, 0),
        (distances.farthest_point, 0),
        (distances.euclidean_distance, 1),
        (distances.pairwise_distances, 1),
        (distances.nearest_center_distance, 1),
        (hulls.convex_hull, 0),
        (hulls.hull_per_depot, 1),
        (diversity.diversity_maximize, 2),
    ],
)
def test_plan_has_no_extra_shuffle_cross_join_or_row_udf(
    spark, folders, plan_of, query, n_shuffles
):
    plan = plan_of(query(spark, folders[0]))
    assert plan.count(") Exchange") == n_shuffles
    assert not any(
        node in plan for node in ("Cartesian", "NestedLoop", "BatchEvalPython")
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, folders, plan_of):
    with mock.patch("farspan.plans.hulls.combine", wraps=combine) as combine_spy:
        hulls.convex_hull(spark, folders[0])
    plan = plan_of(combine(*combine_spy.call_args.args))
    assert ") Exchange" not in plan
    assert "LessThan(x,Infinity)" in plan
    assert "ReadSchema: struct<pickup_id:bigint,x:double,y:double>" in plan


def test_filters_do_not_duplicate_split_expression(spark, folders, plan_of):
    assert plan_of(ingest.validate_point_lines(spark, folders[0])).count("split(") == 1


def test_rank_limits_apply_before_the_shuffle(spark, folders, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        labels.top_classes_per_file(spark, folders[0])
    )


def test_broadcast_limit_counts_coordinates(spark, set_limits, plan_of):
    set_limits(broadcast_values=120)
    narrow_df, wide_df = (make_vector_df(spark, lattice(10, dim)) for dim in (10, 11))
    assert len(collect_if_small(narrow_df)) == 10 and collect_if_small(wide_df) is None
    assert "LocalTableScan" in plan_of(prepare_join_side(narrow_df))
    assert "LocalTableScan" not in plan_of(prepare_join_side(wide_df))


def test_skewed_group_is_split_into_small_tiles(spark, set_limits):
    set_limits(tile_rows=100, task_values=1000)
    tiles = build_group_tiles(
        make_vector_df(spark, cloud(2000), skewed_group_key), ["g"]
    )
    sizes = [
        row["count"]
        for row in tiles.rows.groupBy("g", "tile_a", "tile_b").count().collect()
    ]
    assert max(sizes) < 250


def test_duplicate_ids_are_deduplicated_and_salted_per_partition(spark):
    duplicates_df = spark.range(10_000, numPartitions=5).selectExpr("7L AS id")
    assert deduplicate_locally(duplicates_df).count() == 5
    assert duplicates_df.select(point_hash()).distinct().count() == 5


def test_partial_summary_count_does_not_exceed_fan_in(spark, set_limits):
    set_limits(fan_in=2)
    partials_df = combine(
        spark.range(1000, numPartitions=50), lambda table: table.sort_by("id")[:1]
    )
    ids = [row.id for row in partials_df.collect()]
    assert len(ids) <= 2 and min(ids) == 0


@pytest.mark.parametrize(
    ("owner", "stray"), [("id", {}), ("g", {}), ("id", {1: (1e6, 0.0, 0.0)})]
)
def test_shell_tiles_prune_most_points_and_limit_replication(
    spark, set_limits, owner, stray
):
    set_limits(tile_rows=64)
    points_df = make_vector_df(spark, cloud(6000) | stray, lambda i: str(i % 41))
    tiles, lower_bound = build_shell_tiles(
        points_df.select(*{"id", owner, "v"}), 5, owner
    )
    assert lower_bound > 0 and tiles.rows.count() < 600


def test_skips_shell_tiling_for_single_label(spark):
    assert (
        build_shell_tiles(make_vector_df(spark, cloud(50), lambda i: "only"), 5, "g")
        is None
    )


def test_k_center_needs_far_fewer_passes_than_centers(spark, set_limits):
    set_limits(shortlist_rows=200)
    points = dict(enumerate(np.random.default_rng(0).standard_t(3, (4000, 2)).tolist()))
    with mock.patch.object(passes, "combine", wraps=passes.combine) as combine_spy:
        result_df = k_center(make_vector_df(spark, points), 30)
    assert collect_ranked_ids(result_df) == list(brute_force.centers(points, 30))
    assert combine_spy.call_count <= 5


def test_cached_unpersists_only_what_it_persisted(spark):
    df = spark.range(7)
    with cached(df):
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_work_dirs_are_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert fresh_folder(spark, "work").startswith(checkpoint_dir)


def test_missing_checkpoint_dir_raises_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_pickled_kernel_runs_without_package_installed(tmp_path):
    script = (
        "import pickle, sys, pyarrow;"
        "line = pyarrow.table({'x': [0., 1, 2], 'y': [0., 1, 2]});"
        "print(len(pickle.load(sys.stdin.buffer)(line)));"
        "print('farspan' in sys.modules)"
    )
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(compute_hull_vertices),
        cwd=tmp_path,
        env={key: value for key, value in os.environ.items() if key != "PYTHONPATH"},
        capture_output=True,
        check=True,
    )
    assert result.stdout.split() == [b"2", b"False"]
