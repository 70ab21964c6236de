"""Clustering jobs that write centers and derive cluster assignments or labels from them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from farspan.limits import require_positive
from farspan.operators.centers import assign_clusters, k_center_coreset
from farspan.operators.models import centroids, k_means, nearest_centroid_labels
from farspan.operators.traversal import k_center
from farspan.plans.cluster import cached
from farspan.sources.sinks import replace_table
from farspan.sources.snapshots import get_latest_snapshot, write_next_snapshot


def resume_k_center(
    points: DataFrame, path: str, k: int, save_every: int = 16
) -> DataFrame:
    """Resume the traversal saved at ``path`` up to ``k`` centers and return all saved centers.

    The ``centers`` table is snapshotted every ``save_every`` centers, so an interrupted run loses
    at most that many. The result is identical to that of an uninterrupted traversal.
    """
    require_positive(k=k, save_every=save_every)
    snapshot = get_latest_snapshot(points.sparkSession, path)
    while True:
        saved_centers = snapshot.table("centers") if snapshot.exists else None
        last_row = (
            None
            if saved_centers is None
            else saved_centers.orderBy(desc("rnk")).first()
        )
        n_saved = last_row.rnk + 1 if last_row else 0
        if saved_centers is not None and (
            not last_row or n_saved >= k or last_row.radius == 0
        ):
            return saved_centers
        new_centers = k_center(
            points, min(save_every, k - n_saved), given=saved_centers
        )
        combined = snapshot.plus(
            "centers", new_centers.withColumn("rnk", col("rnk") + n_saved)
        )
        with write_next_snapshot(snapshot) as snapshot:
            snapshot.write("centers", combined.coalesce(1))


def store_coreset(points: DataFrame, target: str, k: int, n_buckets: int) -> DataFrame:
    """Write ``k`` centers per bucket, with their vectors, to ``<target>/coreset``."""
    return replace_table(k_center_coreset(points, k, n_buckets), f"{target}/coreset")


def store_clusters(points: DataFrame, target: str, k: int) -> DataFrame:
    """Write ``k`` farthest-first ``centers``, and the ``points`` partitioned by cluster."""
    centers = k_center(points, k)
    replace_table(centers.coalesce(1), f"{target}/centers")
    return replace_table(
        assign_clusters(points, centers), f"{target}/points", "cluster_no"
    )


def train_k_means(points: DataFrame, target: str, k: int, n_steps: int) -> DataFrame:
    """Train k-means with farthest-first initialization and write it to ``<target>/centers``."""
    with cached(points.select("id", "v")) as vectors:
        model = k_means(vectors, k_center(vectors, k), n_steps)
    return replace_table(model.coalesce(1), f"{target}/centers")


def impute_labels(points: DataFrame, target: str) -> DataFrame:
    """Impute missing labels by nearest centroid, writing the centroids to ``<target>/centers``."""
    has_label = col("label").isNotNull()
    class_means = replace_table(
        centroids(points.filter(has_label), ["label"]), f"{target}/centers"
    )
    return nearest_centroid_labels(points.filter(~has_label), class_means)
