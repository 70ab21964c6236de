"""Approximate dispersion statistics for point sets too large for an all-pairs comparison."""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    lag,
    lit,
    log2,
    percentile_approx,
    pmod,
    regr_slope,
    try_divide,
)

from farspan.kernels.cover import approx_min_enclosing_ball
from farspan.kernels.distance import exact_pair_distances, approx_distance_sum
from farspan.kernels.tables import to_vector_matrix
from farspan.kernels.traversal import update_min_distances, select_farthest_rows
from farspan.limits import require_positive
from farspan.operators.sampling import sample_points, ticket
from farspan.operators.traversal import k_center
from farspan.plans.arrow import create_local_df, map_groups, build_schema
from farspan.plans.summaries import combine, count_and_mean, sum_over_points

# Points per block within which random pairs are formed.
_PAIRING_BLOCK_SIZE = 16_384
# Number of farthest points that each scan adds to the enclosing ball's support set.
_SUPPORT_PER_SCAN = 256


def approx_avg_pairwise_distance(
    points: DataFrame, seed: int, n_anchors: int = 1024
) -> DataFrame:
    """Estimate ``avg_dist`` over all pairs from the distances of all points to random anchors.

    Outlying anchors inflate the point-to-anchor mean, and the anchor-to-anchor mean twice as much,
    so a weighted difference of the two cancels that sampling error. Outliers get their full weight
    whether or not they are sampled. The relative error is on the order of ``1 / n_anchors``, and
    zero if all points are anchors. ``n_points`` and ``n_pairs`` are exact; the latter is null if
    it overflows bigint. The points are not shuffled.
    """
    require_positive(n_anchor_pairs=math.comb(n_anchors, 2))
    n = points.count()
    estimate = None
    if n > 1:
        anchors = to_vector_matrix(
            sample_points(points.select("id", "v"), n_anchors, seed, n).toArrow()
        )
        [total] = sum_over_points(
            points, lambda matrix: np.array([approx_distance_sum(matrix, anchors)])
        )
        point_anchor_mean = total / (len(anchors) * (n - 1))
        anchor_pair_mean = approx_distance_sum(anchors, anchors) / math.perm(
            len(anchors), 2
        )
        # Round off the last digits, which depend on the order in which task results are summed.
        estimate = float(
            f"{(2 * (n - 1) * point_anchor_mean - (n - 2) * anchor_pair_mean) / n:.6g}"
        )
    n_pairs = math.comb(n, 2)
    row = (n, n_pairs if n_pairs < 2**63 else None, estimate)
    schema = "n_points bigint, n_pairs bigint, avg_dist double"
    return create_local_df(points.sparkSession, [row], schema)


def approx_pair_distance_quantiles(
    points: DataFrame, percentiles: Sequence[int], seed: int, n_pairs: int = 500_000
) -> DataFrame:
    """Estimate the pairwise ``dist`` at each percentile ``pct`` from a random sample of pairs.

    Points are hashed into blocks and paired with the next few points in hash order, so all sampled
    points have equal weight. The standard error in rank is about ``0.5 / sqrt(n_pairs)``. A set
    with no more than ``n_pairs`` pairs uses all of them. The quantiles of the sampled pairs are
    exact, so they depend only on the points and the seed.
    """
    require_positive(n_pairs=n_pairs)
    n = points.count()
    sample_size = max(1, min(n, n_pairs))
    pairs_per_point = math.ceil(n_pairs / sample_size)

    def sample_pair_distances(block: pa.Table) -> Iterator[pa.Table]:
        vectors = to_vector_matrix(
            block.sort_by([("ticket", "ascending"), ("id", "ascending")])
        )
        if 2 * pairs_per_point >= len(vectors):
            rows, cols = np.triu_indices(len(vectors), 1)
        else:
            rows, offsets = np.divmod(
                np.arange(len(vectors) * pairs_per_point), pairs_per_point
            )
            cols = (rows + offsets + 1) % len(vectors)
        yield pa.table({"dist": exact_pair_distances(vectors, vectors, rows, cols)})

    block = pmod(
        F.hash(lit(seed), "id"), lit(math.ceil(sample_size / _PAIRING_BLOCK_SIZE))
    )
    hashed = points.select(
        "id", "v", ticket(seed).alias("ticket"), block.alias("block")
    )
    sample = hashed.filter(col("ticket") <= sample_size / max(1, n))
    pairs = map_groups(
        sample,
        ["block"],
        sample_pair_distances,
        build_schema(points, [], "dist double"),
    )
    distances = np.sort(pairs.toArrow()["dist"].to_numpy()).tolist() or [None]
    rows = [
        (pct, distances[max(0, math.ceil(pct * len(distances) / 100) - 1)], n)
        for pct in percentiles
    ]
    return create_local_df(
        points.sparkSession, rows, "pct bigint, dist double, n_points bigint"
    )


def distance_quantiles(
    distances: DataFrame,
    by: Sequence[str],
    percentiles: Sequence[int],
    accuracy: int = 2000,
) -> DataFrame:
    """Summarise ``dist`` per group as ``n_points``, percentiles such as ``p90``, and ``max_dist``.

    The relative rank error is at most ``1 / accuracy``, and only sketches are shuffled.
    """
    probabilities = [pct / 100 for pct in percentiles]
    groups = distances.filter(col("dist").isNotNull()).groupBy(*by)
    stats = groups.agg(
        count("*").alias("n_points"),
        percentile_approx("dist", probabilities, accuracy).alias("quantiles"),
        F.max("dist").alias("max_dist"),
    )
    percentile_cols = (
        col("quantiles")[i].alias(f"p{pct}") for i, pct in enumerate(percentiles)
    )
    return stats.select(*by, "n_points", *percentile_cols, "max_dist")


def approx_enclosing_ball(points: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Approximate the minimum enclosing ball to within a factor of ``1 + tolerance`` in radius.

    Returns ``n_points``, ``center`` and the exact ``radius`` around it. Each scan finds the points
    farthest from the center and adds them to a small support set. The ball of that set gives the
    next center and a lower bound for the convergence check. Two or three scans are usually enough.
    """
    if not tolerance > 0:
        raise ValueError(f"tolerance must be positive, got {tolerance}")
    spark = points.sparkSession
    schema = "n_points bigint, center array<double>, radius double"
    n_points, center = count_and_mean(points)
    if n_points == 0:
        return create_local_df(spark, [(0, None, None)], schema)

    points, distance_schema = points.select("id", "v"), build_schema(
        points, ["id", "v"], "gap double"
    )
    select_farthest = partial(select_farthest_rows, size=_SUPPORT_PER_SCAN)
    lower_bound, support = 0.0, {}
    while True:
        compute_distances = partial(update_min_distances, centers=center[None])
        farthest = select_farthest(
            combine(
                points, select_farthest, (), compute_distances, distance_schema
            ).toArrow()
        )
        radius = farthest["gap"][0].as_py()
        candidates = dict(zip(farthest["id"].to_pylist(), to_vector_matrix(farthest)))
        if (
            radius <= (1 + tolerance) * lower_bound
            or candidates.keys() <= support.keys()
        ):
            return create_local_df(spark, [(n_points, center.tolist(), radius)], schema)
        support |= candidates
        center, lower_bound = approx_min_enclosing_ball(
            np.array(list(support.values())), tolerance / 4
        )


def estimate_doubling_dimension(points: DataFrame, max_centers: int = 128) -> DataFrame:
    """Estimate how many doublings of the number of centers it takes to halve the covering radius.

    Farthest-first centers form a net at every scale, and in dimension D a net of radius r has on
    the order of ``r ** -D`` points. Returns one row per power-of-two ``n_centers``, with its
    ``radius`` and the ``local_dimension`` relative to the previous row. ``dimension`` is fitted
    over all rows: a coreset must grow by a factor of ``2 ** dimension`` to halve its error.
    Dimensions are null where the radius does not decrease or reaches 0.
    """
    n_centers = col("rnk") + 1
    nets = k_center(points, max_centers).filter(bit_count(n_centers) == 1)
    nets = nets.select(n_centers.alias("n_centers"), "radius")
    neg_log_radius = -log2("radius")
    log_n_centers = log2("n_centers")
    local_slope = neg_log_radius - lag(neg_log_radius).over(Window.orderBy("n_centers"))
    slope = regr_slope(neg_log_radius, log_n_centers).over(Window.partitionBy())
    return nets.select(
        "*",
        try_divide(lit(1), local_slope).alias("local_dimension"),
        try_divide(lit(1), slope).alias("dimension"),
    )
