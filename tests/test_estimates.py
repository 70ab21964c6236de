import math
from collections import Counter

import numpy as np
import pytest

from farspan.operators import estimates
from farspan.operators.sampling import sample_points
from tests import brute_force
from tests.helpers import (
    cloud,
    collect_ranked_ids,
    ring,
    collect_sorted_rows,
    make_vector_df,
)


def sorted_distances(points):
    matrix = np.array(list(points.values()))
    row_distances = [
        np.linalg.norm(matrix[:i] - point, axis=1) for i, point in enumerate(matrix)
    ]
    return np.sort(np.concatenate(row_distances))


def test_sample_depends_only_on_seed_and_ids(spark, either_plan):
    ids_df = spark.range(2000)
    skewed_df = ids_df.union(spark.range(50_000).selectExpr("id % 3")).repartition(5)
    sampled_ids = collect_ranked_ids(sample_points(ids_df, 400, seed=1))
    assert len(set(sampled_ids)) == 400
    assert all(70 <= n <= 130 for n in Counter(i // 500 for i in sampled_ids).values())
    assert collect_ranked_ids(sample_points(skewed_df, 400, seed=1)) == sampled_ids
    assert collect_ranked_ids(sample_points(ids_df, 400, seed=2)) != sampled_ids


def test_sample_returns_all_points_when_size_exceeds_input(spark, either_plan):
    assert sorted(
        collect_ranked_ids(sample_points(spark.range(5), 50, seed=1))
    ) == list(range(5))


@pytest.mark.parametrize("n_far", [0, 1, 30])
def test_average_distance_is_within_one_percent_despite_outliers(spark, n_far):
    points = cloud(4000) | {-i: (1e9, 1e9 * i, 0.0) for i in range(n_far)}
    result_df = estimates.approx_avg_pairwise_distance(
        make_vector_df(spark, points), 1, n_anchors=1000
    )
    distances = sorted_distances(points)
    assert collect_sorted_rows(result_df) == [
        (len(points), len(distances), pytest.approx(distances.mean(), rel=0.01))
    ]


@pytest.mark.parametrize("n", [2, 5, 3000])
def test_pair_quantile_rank_error_is_within_half_percent(spark, n):
    points_df = make_vector_df(spark, cloud(n))
    distances = sorted_distances(cloud(n))
    rows = collect_sorted_rows(
        estimates.approx_pair_distance_quantiles(points_df, [10, 50, 99], seed=1)
    )
    for pct, value, n_points in rows:
        assert n_points == n
        assert np.mean(distances < value * (1 - 1e-12)) <= (pct + 0.5) / 100
        assert np.mean(distances <= value * (1 + 1e-12)) >= (pct - 0.5) / 100
    rerun_df = estimates.approx_pair_distance_quantiles(
        points_df.repartition(5), [10, 50, 99], seed=1
    )
    assert collect_sorted_rows(rerun_df) == rows


def test_enclosing_ball_is_not_biased_by_dense_cluster(spark, either_plan):
    vertices = {i: tuple(float(i == axis) for axis in range(12)) for i in range(12)}
    points = vertices | {100 + i: (0.9 - i / 1e4,) + (0.0,) * 11 for i in range(300)}
    [(n_points, center, radius)] = estimates.approx_enclosing_ball(
        make_vector_df(spark, points)
    ).collect()
    assert n_points == 312
    assert radius == max(brute_force.distance(center, v) for v in points.values())
    assert radius <= 1.01 * math.sqrt(11 / 12)


@pytest.mark.parametrize("true_dimension", [1, 2, 4])
def test_doubling_dimension_recovers_intrinsic_dimension(spark, true_dimension):
    rng = np.random.default_rng(0)
    basis = np.linalg.qr(rng.normal(size=(10, true_dimension)))[0]
    points = dict(enumerate(rng.random((3000, true_dimension)) @ basis.T))
    rows = estimates.estimate_doubling_dimension(
        make_vector_df(spark, points)
    ).collect()
    assert sorted(row.n_centers for row in rows) == [1, 2, 4, 8, 16, 32, 64, 128]
    assert rows[0].dimension == pytest.approx(true_dimension, rel=0.2)


def test_doubling_dimension_is_null_when_radius_reaches_zero(spark):
    rows = collect_sorted_rows(
        estimates.estimate_doubling_dimension(make_vector_df(spark, ring(2)))
    )
    assert rows == [(1, 2.0, None, None), (2, 0.0, None, None)]


def test_pair_quantiles_are_independent_of_shuffle_partition_count(spark, configure):
    coords = np.random.default_rng(0).standard_t(3, (40_000, 2))
    points_df = make_vector_df(spark, dict(enumerate(coords.tolist())))
    results = []
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    for n_partitions in (3, 8, 32):
        configure({"spark.sql.shuffle.partitions": n_partitions})
        results.append(
            collect_sorted_rows(
                estimates.approx_pair_distance_quantiles(points_df, [10, 50, 99], 7)
            )
        )
    assert results[0] == results[1] == results[2]
