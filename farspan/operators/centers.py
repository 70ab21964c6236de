"""K-center selection and cluster assignment, built on farthest-first traversal."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct

from farspan.operators.distances import nearest_center
from farspan.operators.partitioning import modulo_bucket
from farspan.operators.sampling import sample_points
from farspan.operators.traversal import k_center_from_starts, k_center_per_group


def k_center_coreset(
    points: DataFrame, k: int, n_buckets: int, at_most: int | None = None
) -> DataFrame:
    """Build a coreset of up to ``k`` centers per ``bucket`` (id mod ``n_buckets``).

    ``at_most`` is a known upper bound on the number of points, which can avoid a per-bucket count.
    """
    return k_center_per_group(
        modulo_bucket(points, n_buckets), ["bucket"], k, at_most, n_buckets
    )


def k_center_by_coreset(points: DataFrame, k: int, n_buckets: int) -> DataFrame:
    """Run farthest-first traversal on the coreset instead of all points.

    The covering radius is a 4-approximation rather than a 2-approximation. In return, if each
    bucket fits in a task, a single shuffle is enough for any ``k``.
    """
    coreset = k_center_coreset(points, k, n_buckets)
    return k_center_per_group(coreset, (), k, at_most=k * n_buckets)


def run_k_center_trials(
    points: DataFrame, k: int, n_trials: int, seed: int
) -> DataFrame:
    """Run farthest-first traversal from ``n_trials`` random starting points.

    Returns the centers of each ``trial`` with that trial's final ``radius``. ``best`` flags the
    trial with the smallest radius. Ties go to the earliest trial.
    """
    n_rows = points.count()
    starts = sample_points(points.select("id", "v"), n_trials, seed, n_rows)
    centers = k_center_from_starts(
        points, k, starts.withColumnRenamed("rnk", "trial"), n_rows
    )
    best_trial = min_by("trial", struct("radius", "trial")).over(Window.partitionBy())
    flagged = centers.withColumn("best", col("trial") == best_trial)
    final_radius = F.min("radius").over(Window.partitionBy("trial")).alias("radius")
    return flagged.select("trial", "rnk", "id", "v", final_radius, "best")


def assign_clusters(points: DataFrame, centers: DataFrame) -> DataFrame:
    """Assign each point to its nearest center, adding ``cluster_no``, ``center_id`` and ``dist``.

    ``centers`` is the output of a traversal. Ties go to the center selected first.
    """
    passthrough_cols = [name for name in points.columns if name != "id"]
    assigned = nearest_center(
        points, centers.select("rnk", "id", "v"), passthrough_cols, tie_break="rnk"
    )
    return assigned.withColumnRenamed("center_rnk", "cluster_no")
