"""Estimate each cluster's silhouette score without computing all pairwise distances.

A point's score is (b - a) / max(a, b), where a is its mean distance to the others in its cluster
and b is its smallest mean distance to another cluster. These means approximate a large cluster by
a weighted sample of *anchors*. Importance sampling gives points far from the centroid a higher
probability and a lower weight, so rare outliers are neither missed nor overweighted (based on
Altieri, Pietracaprina, Pucci and Vandin, 2021).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    least,
    lit,
    try_divide,
    when,
)

from farspan.functions.geometry import euclidean_distance
from farspan.kernels.distance import TargetBlock, iter_row_chunks
from farspan.kernels.tables import rows_by_code, to_vector_matrix, with_columns
from farspan.limits import require_positive
from farspan.operators.models import centroids
from farspan.operators.sampling import ticket
from farspan.plans.arrow import map_groups, build_schema
from farspan.plans.broadcast import collect_if_small
from farspan.plans.cluster import materialize_parquet, get_task_count
from farspan.plans.joins import lookup_join
from farspan.plans.tiles import map_cross_join

_CLUSTER_KEY = ["cluster_no"]


def approx_silhouettes(
    clustered: DataFrame, seed: int, n_anchors: int = 8192, n_scored: int = 160_000
) -> DataFrame:
    """Return ``cluster_no, n_points, silhouette`` for a vector DataFrame with ``cluster_no``.

    ``silhouette`` is the mean score. A point scores 0 if it is in a singleton cluster or if there
    is only one cluster. Scores are exact if no cluster exceeds ``n_anchors`` points. In clusters
    above ``n_scored`` points, about that many are scored, for a standard error of at most
    ``1 / sqrt(n_scored)``. The points are scanned a few times and only samples are shuffled.
    """
    require_positive(n_anchors=n_anchors, n_scored=n_scored)
    points = clustered.select("cluster_no", "id", "v")
    with_stats = lookup_join(
        points,
        centroids(points, _CLUSTER_KEY).withColumnRenamed("v", "mean"),
        _CLUSTER_KEY,
    )
    anchors = materialize_parquet(_sample_anchors(with_stats, seed, n_anchors))

    sampled = with_stats.filter(ticket(seed + 1) * col("n_points") <= n_scored).drop(
        "mean"
    )
    sampled = sampled.repartition(get_task_count(points.sparkSession), "id")
    local_anchors = collect_if_small(anchors)
    schema = build_schema(
        sampled, ["cluster_no", "id", "n_points"], "other bigint, dist double"
    )
    partials = map_cross_join(
        sampled,
        anchors if local_anchors is None else local_anchors,
        _compute_partial_mean_distances,
        schema,
    )

    point_cols = ["cluster_no", "n_points", "id"]
    n = col("n_points")
    dist = col("dist")
    is_same_cluster = col("other") == col("cluster_no")
    a = F.max(when(is_same_cluster & (n > 1), dist * n / (n - 1)))
    b = F.min(when(~is_same_cluster, dist))
    score = coalesce(try_divide(b - a, greatest(a, b)), lit(0.0)).alias("score")
    mean_distances = partials.groupBy(*point_cols, "other").agg(
        F.sum(dist).alias("dist")
    )
    scores = mean_distances.groupBy(*point_cols).agg(score)
    return scores.groupBy("cluster_no", "n_points").agg(
        avg("score").alias("silhouette")
    )


def _sample_anchors(with_stats: DataFrame, seed: int, n_anchors: int) -> DataFrame:
    """Sample anchors as ``cluster_no, id, v, share``; ``share`` weights sum to 1 per cluster."""
    n, radius = col("n_points"), col("radius")
    with_radius = with_stats.withColumn(
        "radius", euclidean_distance(col("v"), col("mean"))
    )
    mean_radii = with_radius.groupBy(*_CLUSTER_KEY).agg(avg(radius).alias("spread"))
    importance = 1 + coalesce(try_divide(radius, "spread"), lit(1.0))
    probability = when(
        n > n_anchors, least(n_anchors * importance / (2 * n), lit(1.0))
    ).otherwise(1.0)
    sampled = lookup_join(with_radius, mean_radii, _CLUSTER_KEY).withColumn(
        "chance", probability
    )
    sampled = sampled.filter(ticket(seed) <= col("chance"))
    schema = build_schema(sampled, ["cluster_no", "id", "v"], "share double")
    return map_groups(
        sampled,
        _CLUSTER_KEY,
        lambda group: [_calibrate_weights(group.sort_by("id"))],
        schema,
    )


def _calibrate_weights(sampled: pa.Table) -> pa.Table:
    """Calibrate the weights to match the cluster's known size, centroid and mean radius."""
    [stats] = sampled.select(["n_points", "mean", "spread"])[:1].to_pylist()
    probability = sampled["chance"].to_numpy()
    radius = sampled["radius"].to_numpy()
    offsets = np.column_stack(
        [to_vector_matrix(sampled) - stats["mean"], radius - stats["spread"]]
    )
    features = np.column_stack(
        [np.ones(len(sampled)), offsets / (stats["spread"] or 1.0)]
    )
    weights = 1 / (probability * stats["n_points"])
    # Points sampled with probability 1 represent only themselves, so their weights stay fixed.
    max_adjustment = weights * (1 - probability)
    residual = np.eye(features.shape[1])[0] - weights @ features
    coeffs = np.linalg.lstsq(
        (features.T * max_adjustment) @ features, residual, rcond=1e-6
    )[0]
    return with_columns(
        sampled, share=weights + max_adjustment * np.clip(features @ coeffs, -1, 1)
    )


def _compute_partial_mean_distances(
    points: pa.Table, anchors: pa.Table
) -> Iterator[pa.Table]:
    """Yield the anchors' contribution to each point's mean ``dist`` to their cluster, ``other``."""
    sources = to_vector_matrix(points)
    cluster_ids = anchors["cluster_no"].to_numpy()
    for indices in rows_by_code(cluster_ids):
        cluster_anchors = anchors.take(indices)
        locations, inverse = np.unique(
            to_vector_matrix(cluster_anchors), axis=0, return_inverse=True
        )
        targets, weights = TargetBlock(locations), np.bincount(
            inverse, cluster_anchors["share"].to_numpy()
        )
        chunks = iter_row_chunks(len(points), len(locations) // 4)
        dist = np.hstack(
            [weights @ targets.distances(sources[chunk]) for chunk in chunks]
        )
        yield with_columns(
            points, other=np.full(len(points), cluster_ids[indices[0]]), dist=dist
        )
