"""Test per-task data size and shuffle behaviour of the execution plans for large inputs."""

from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, spark_partition_id, struct

from farspan.operators import hull, traversal
from farspan.operators.pairs import farthest_pair, pairwise_distances
from farspan.plans import hulls, passes
from farspan.plans.broadcast import collect_if_small, fits_broadcast
from farspan.plans.cluster import estimate_scan_tasks, spread
from farspan.plans.components import connected_components
from farspan.plans.joins import lookup_join
from farspan.plans.sequences import Stretches
from farspan.plans.shells import build_shell_tiles
from farspan.plans.summaries import combine
from farspan.plans.tiles import build_group_tiles
from tests import brute_force
from tests.helpers import (
    cloud,
    make_df,
    make_planar_df,
    ring,
    collect_sorted_rows,
    skewed_group_key,
    make_vector_df,
)


@pytest.mark.parametrize("inner_share", [0.0, 0.35])
def test_pruning_never_shuffles_more_than_unpruned_tiles(
    spark, set_limits, inner_share
):
    set_limits(tile_rows=16)
    coords = np.random.default_rng(0).normal(size=(1000, 24))
    coords /= np.linalg.norm(coords, axis=1, keepdims=True)
    coords[: int(inner_share * len(coords))] /= 100
    points_df = make_vector_df(spark, dict(enumerate(coords.tolist()))).drop("g")
    tiles, _ = build_shell_tiles(points_df, 1, "id")
    assert tiles.rows.count() <= build_group_tiles(points_df).rows.count()
    max_distance = np.linalg.norm(coords[:, None] - coords, axis=2).max()
    assert farthest_pair(points_df).first().dist == pytest.approx(max_distance)


def test_pairwise_distance_partitions_are_balanced_under_aqe(spark, configure):
    configure({"spark.sql.adaptive.enabled": True})
    points_df = make_vector_df(
        spark, cloud(2000), lambda i: "large" if i < 6000 else str(i % 97)
    )
    partition_counts_df = (
        pairwise_distances(points_df, ["g"]).groupBy(spark_partition_id()).count()
    )
    sizes = [row["count"] for row in partition_counts_df.collect()]
    assert len(sizes) >= 8 and max(sizes) < 2 * np.mean(sizes)


def test_combine_preserves_input_splits(spark, configure, set_limits, tmp_path):
    (tmp_path / "lines").write_text("123456789\n" * 5000)
    configure(
        {"spark.sql.files.maxPartitionBytes": 10, "spark.sql.files.openCostInBytes": 1}
    )
    assert estimate_scan_tasks(spark.read.text(str(tmp_path))) == 5000

    def sum_counts(table):
        return pa.table({"n": [table["n"].to_numpy().sum()]})

    configure({"spark.sql.files.maxPartitionBytes": 500})
    set_limits(fan_in=40)
    lines_df = spark.read.text(str(tmp_path)).selectExpr("1L AS n")
    partial_counts = combine(
        lines_df, sum_counts, prepare=lambda table: table[:1]
    ).collect()
    assert sum(row.n for row in partial_counts) == 100 and len(partial_counts) <= 40


def test_single_file_is_repartitioned_only_if_it_has_few_splits(
    spark, configure, tmp_path
):
    (tmp_path / "lines").write_text("123456789\n" * 5000)
    lines_df = spark.read.text(str(tmp_path))
    assert (
        spread(lines_df) is not lines_df or spark.sparkContext.defaultParallelism == 1
    )
    configure({"spark.sql.files.maxPartitionBytes": 10})
    assert spread(lines_df) is lines_df


def test_k_center_with_multiple_bucket_counts_avoids_input_shuffle_and_explode(
    spark, set_limits, capsys
):
    set_limits(task_values=800, shortlist_rows=4)
    points = cloud(900)
    with mock.patch.object(passes, "combine", wraps=passes.combine) as spy:
        result_df = traversal.k_center_per_bucket(
            make_vector_df(spark, points), 4, [1, 3]
        )
    for call in spy.call_args_list:
        call.args[0].explain()
    plans = capsys.readouterr().out
    assert plans and "Exchange" not in plans and "Generate" not in plans
    expected = [
        (n, i) for n in (1, 3) for i in sorted(brute_force.coreset(points, 4, n))
    ]
    assert collect_sorted_rows(result_df, "n_buckets", "id") == expected


@pytest.mark.parametrize(
    "strays", [[], [(3.0, 1.0), (-1.001, 0.0)]], ids=["ring", "with strays"]
)
def test_no_task_holds_all_vertices_of_large_hull(spark, set_limits, strays):
    set_limits(task_values=3000)
    coords = [*((x, 0.7 * y) for x, y in ring(2500).values()), *strays]
    points_df = make_planar_df(spark, dict(enumerate(coords))).drop("g")
    original_map_groups = hulls.map_groups

    def map_groups_with_size_check(df, by, func, schema):
        def apply_with_size_check(group):
            if len(group) > 1000:
                raise MemoryError(f"one task holds {len(group)} vertices")
            return func(group)

        return original_map_groups(df, by, apply_with_size_check, schema)

    with mock.patch.object(
        hulls, "map_groups", side_effect=map_groups_with_size_check
    ) as spy:
        rows = collect_sorted_rows(
            hull.outlines(points_df, []), "pos", "x", "y", "weight", "diameter"
        )
    vertices = np.array(brute_force.hull(coords))
    assert spy.called and np.array_equal([row[1:3] for row in rows], vertices)
    diameter = np.linalg.norm(vertices[:, None] - vertices, axis=2).max()
    assert rows[0][3:] == (len(coords), pytest.approx(diameter, rel=1e-14))


def test_broadcast_limit_accounts_for_string_byte_size(spark, set_limits):
    set_limits(broadcast_values=10_000)
    short_df, long_df, oversized_df = (
        make_df(spark, [("é" * n,)] * 10, "s string") for n in (5, 900, 9000)
    )
    assert collect_if_small(short_df)["s"].to_pylist() == ["é" * 5] * 10
    assert collect_if_small(long_df)["s"].to_pylist() == ["é" * 900] * 10
    assert collect_if_small(oversized_df) is None
    assert not fits_broadcast(oversized_df.select(array(struct("s")).alias("nested")))


@pytest.mark.parametrize("broadcast_values", [2, 1000])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_lookup_join_matches_native_join(spark, set_limits, broadcast_values, how):
    set_limits(broadcast_values=broadcast_values, task_values=2000)
    keys = [0, 0, 0, None, 1, 2]
    df = make_df(spark, [(keys[i % 6], i) for i in range(300)], "k int, i int")
    lookup_df = make_df(
        spark, [(0, "a"), (0, "b"), (1, "c"), (None, "d"), (9, "e")], "k int, v string"
    )
    assert collect_sorted_rows(
        lookup_join(df, lookup_df, ["k"], how)
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


def test_lookup_join_distributes_hot_key_across_partitions(
    spark, set_limits, configure
):
    set_limits(broadcast_values=2, task_values=5000)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(6000).select("id", expr("if(id % 2 = 0, 0, id)").alias("k"))
    joined_df = lookup_join(df, spark.range(6000).toDF("k"), ["k"])
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined_df.select(spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 6000 and max(partition_sizes.values()) < 1500


def test_all_hot_keys_are_salted_when_they_exceed_broadcast_limit(
    spark, set_limits, configure
):
    set_limits(broadcast_values=20, task_values=500)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    df = spark.range(9000).selectExpr("id", "int(id % 150) AS k")
    joined_df = lookup_join(df, spark.range(200).toDF("k"), ["k"])
    key_partitions = joined_df.select("k", spark_partition_id()).collect()
    assert (
        len(key_partitions) == 9000
        and min(Counter(k for k, _ in set(key_partitions)).values()) > 1
    )


@pytest.mark.parametrize(
    "outline", [hull.planar_diameter, lambda df: hull._compute_layer_vertices(df, 1)]
)
def test_large_hull_scans_input_once(spark, set_limits, outline):
    set_limits(task_values=600)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    points_df = make_planar_df(spark, ring(500)).select("x", "y")
    assert (
        outline(points_df.mapInArrow(count_rows, points_df.schema)).first().n_vertices
        == 500
    )
    assert rows_read.value == 500


@pytest.mark.parametrize("max_rows", [10, 1000])
def test_running_totals_within_groups_of_any_size(spark, max_rows):
    rows = [(skewed_group_key(i), -i, i % 5) for i in range(200)]
    ordered = Stretches.of(
        make_df(spark, rows, "g string, at int, n int"), ["g"], ["at"], max_rows
    )
    aggregated = ordered.running(F.sum, total=col("n")).running(
        F.max, peak=expr("total % 7")
    )
    totals = Counter()
    maxima = Counter()
    expected = []
    for group, sort_key, n in reversed(rows):
        totals[group] += n
        maxima[group] = max(maxima[group], totals[group] % 7)
        expected.append((sort_key, totals[group], maxima[group]))
    assert collect_sorted_rows(aggregated.rows, "at", "total", "peak") == expected


@pytest.mark.parametrize("links_meet", [True, False], ids=["in one task", "in many"])
def test_connected_components_of_chain_star_and_self_loop(spark, configure, links_meet):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": links_meet})
    chain = np.random.default_rng(1).permutation(40).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((199, i) for i in range(100, 199)),
        (300, 300),
        (199, 100),
    ]
    roots_df = connected_components(make_df(spark, edges, "a bigint, b bigint")).table
    assert collect_sorted_rows(roots_df) == [(i, 0) for i in range(1, 40)] + [
        (i, 100) for i in range(101, 200)
    ]
