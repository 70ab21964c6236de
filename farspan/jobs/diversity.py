"""Diversity maximization job: select k diverse points from vector files and score the selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from farspan.jobs.loading import load_job_points
from farspan.limits import require_positive
from farspan.operators.centers import k_center_coreset
from farspan.operators.diversity import greedy_diverse_subset
from farspan.operators.pairs import avg_pairwise_distance
from farspan.sources.sinks import replace_and_count, replace_table


def run_diversity(
    spark: SparkSession,
    source: str,
    target: str,
    k: int,
    n_buckets: int,
    dim: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Select ``k`` diverse points from a coreset and report their average pairwise distance.

    Writes the ``coreset``, ``selection`` and ``report`` tables under ``target``. Invalid lines are
    written to ``<target>/quarantine`` and then fail the job if ``strict`` is set.
    """
    require_positive(k=k, n_buckets=n_buckets)
    points, n_points = load_job_points(spark, source, target, dim, strict)

    centers = k_center_coreset(points, k, n_buckets, n_points)
    coreset, n_coreset = replace_and_count(centers, f"{target}/coreset")
    if n_coreset > k * n_buckets:
        raise RuntimeError(
            f"{n_buckets} buckets of {k} centers gave {n_coreset} points"
        )

    subset = greedy_diverse_subset(coreset, k, at_most=n_coreset)
    selection, n_selected = replace_and_count(subset, f"{target}/selection")
    if n_selected != min(k, n_coreset):
        raise RuntimeError(
            f"matching took {n_selected} points instead of {min(k, n_coreset)}"
        )

    report = avg_pairwise_distance(selection, at_most=k).select(
        lit(n_points).cast("bigint").alias("n_points"),
        lit(k).cast("bigint").alias("k"),
        lit(n_buckets).cast("bigint").alias("n_buckets"),
        "avg_dist",
    )
    return replace_table(report, f"{target}/report")
