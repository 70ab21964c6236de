import numpy as np
import pytest
from pyspark.sql.functions import col

from farspan.operators.silhouette import approx_silhouettes
from tests import brute_force
from tests.helpers import cloud, collect_sorted_rows, make_vector_df


def check_silhouettes(spark, points, assign_cluster, tolerance, **options):
    points_df = make_vector_df(spark, points, lambda i: str(assign_cluster(i)))
    clustered_df = points_df.withColumn("cluster_no", col("g").cast("bigint"))
    assert collect_sorted_rows(approx_silhouettes(clustered_df, seed=3, **options)) == [
        (cluster_no, size, pytest.approx(score, abs=tolerance))
        for cluster_no, size, score in brute_force.silhouette_scores(
            points, assign_cluster
        )
    ]


def test_small_clusters_are_scored_exactly(spark, either_plan):
    check_silhouettes(spark, cloud(60), lambda i: 9 if i == 2 else i % 3, 1e-9)


def test_single_cluster_scores_zero(spark):
    check_silhouettes(spark, cloud(9), lambda i: 0, 0)


@pytest.mark.parametrize("dim", [1, 16])
def test_sampled_scores_stay_within_tolerance_with_rare_outliers(spark, dim):
    rng = np.random.default_rng(dim)
    duplicates_with_outliers = np.where(
        rng.random((3000, 1)) < 0.004, rng.normal(0, 300, (3000, dim)), 0.0
    )
    vectors = [
        *duplicates_with_outliers,
        *(2 + rng.standard_t(2, (3000, dim))),
        *rng.normal(1, 0.3, (3, dim)),
    ]
    points = {i: vector.tolist() for i, vector in enumerate(vectors)}
    check_silhouettes(
        spark, points, lambda i: i // 3000, 0.01, n_anchors=1000, n_scored=2800
    )
