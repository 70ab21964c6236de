import numpy as np
import pytest

from farspan.operators import models
from farspan.operators.traversal import k_center
from tests import brute_force
from tests.helpers import RECTANGLE, cloud, make_df, collect_sorted_rows, make_vector_df


@pytest.mark.parametrize("n_steps", [0, 2, 30])
def test_k_means_matches_brute_force(spark, either_plan, n_steps):
    points = cloud(120)
    points_df = make_vector_df(spark, points)
    expected = brute_force.k_means(
        points, brute_force.centers(points, 7).values(), n_steps
    )
    assert collect_sorted_rows(
        models.k_means(points_df, k_center(points_df, 7), n_steps)
    ) == [
        (
            cluster_no,
            pytest.approx(list(mean), rel=1e-12),
            size,
            pytest.approx(cost, abs=1e-9),
        )
        for cluster_no, (mean, size, cost) in enumerate(expected)
    ]


@pytest.mark.parametrize("broadcast_values", [2, 100])
def test_k_means_leaves_empty_cluster_center_unchanged(
    spark, set_limits, broadcast_values
):
    set_limits(broadcast_values=broadcast_values)
    initial_centers_df = make_df(
        spark, [(0, [1.0]), (1, [1.0]), (2, [50.0])], "rnk bigint, v array<double>"
    )
    result_df = models.k_means(
        make_vector_df(spark, {0: (0.0,), 1: (2.0,)}), initial_centers_df, 3
    )
    assert collect_sorted_rows(result_df) == [
        (0, [1.0], 2, 2.0),
        (1, [1.0], 0, 0.0),
        (2, [50.0], 0, 0.0),
    ]


def test_nearest_centroid_classifies_held_out_points(spark, either_plan):
    rng = np.random.default_rng(0)
    means = 10 * np.eye(6)
    points = {i: means[i % 6] + rng.normal(size=6) for i in range(120)}
    labeled_df = make_vector_df(
        spark, points, lambda i: f"class-{i % 6}"
    ).withColumnRenamed("g", "label")
    centroids_df = models.centroids(labeled_df.filter("id < 90"), ["label"])
    result_df = models.nearest_centroid_labels(
        labeled_df.filter("id >= 90"), centroids_df
    )
    expected = [(i, f"class-{i % 6}") for i in range(90, 120)]
    assert collect_sorted_rows(result_df, "id", "predicted_label") == expected


def test_pca_recovers_tilted_plane_far_from_origin(spark, either_plan):
    points = {i: (1e6, 1e6 + 0.6 * x, 0.8 * x, y) for i, (x, y) in RECTANGLE.items()}
    result_df = models.principal_plane_diameter(make_vector_df(spark, points))
    assert collect_sorted_rows(result_df) == [pytest.approx((7, 1.0, 5.0, 2.4))]


def test_explained_variance_is_null_for_identical_points(spark):
    points_df = make_vector_df(spark, dict.fromkeys(range(7), (0.1, 0.7, 1e9)))
    assert collect_sorted_rows(models.principal_plane_diameter(points_df)) == [
        (7, None, 0.0, 0.0)
    ]
