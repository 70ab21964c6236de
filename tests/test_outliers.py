import numpy as np
import pytest

from farspan.operators.outliers import k_center_with_outliers
from tests.helpers import check_in_parallel, make_vector_df


def test_recovers_clusters_with_outlier_fraction_just_below_limit(spark):
    def check_seed(seed):
        rng = np.random.default_rng(seed)
        points = rng.uniform(-0.05, 0.05, (30_000, 2))
        points[:, 0] += 10 * (np.arange(len(points)) % 10)
        points[:299] = rng.uniform(-1000, 1000, (299, 2))
        points_df = make_vector_df(spark, dict(enumerate(points.tolist())))
        rows = k_center_with_outliers(points_df, 10, 0.01).collect()
        nearest_distances = np.linalg.norm(
            points[:, None] - [row.v for row in rows], axis=2
        ).min(axis=1)
        assert rows[0].radius == pytest.approx(
            np.sort(nearest_distances)[-301], rel=1e-12
        )
        assert rows[0].radius < 1.3 * np.hypot(0.05, 0.05)

    check_in_parallel(check_seed, range(10))


def test_small_distant_cluster_above_outlier_limit_gets_center(spark):
    main_cluster = {i: (float(i % 70), float(i // 70)) for i in range(4900)}
    distant_cluster = {-1 - i: (1e6, float(i)) for i in range(3)}
    outlier = {-9: (-1e7, 0.0)}
    rows = k_center_with_outliers(
        make_vector_df(spark, main_cluster | distant_cluster | outlier), 2, 0.0005
    ).collect()
    assert rows[0].radius < 100


def test_recovers_hundreds_of_clusters(spark):
    rng = np.random.default_rng(3)
    cluster_ids = np.arange(6000) % 300
    points = rng.uniform(-0.05, 0.05, (6000, 2)) + np.column_stack(
        [cluster_ids // 20, cluster_ids % 20]
    )
    points[:59] = rng.uniform(-1000, 1000, (59, 2))
    result_df = k_center_with_outliers(
        make_vector_df(spark, dict(enumerate(points.tolist()))), 300, 0.01
    )
    assert result_df.first().radius < 2 * np.hypot(0.05, 0.05)


def test_counts_are_rolled_up_when_the_sample_misses_scattered_points(spark):
    points = np.random.default_rng(4).normal(size=(400, 3))
    points[:3] *= 1e6
    points_df = make_vector_df(spark, dict(enumerate(points.tolist())))
    rows = k_center_with_outliers(points_df, 4, 0.0, n_cells=4).collect()
    assert sum(row.n_points for row in rows) == 400 and rows[0].radius < 10
