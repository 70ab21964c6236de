"""Select k points of a vector frame with a large average pairwise distance.

A selection has the columns ``rnk`` (zero-based selection order), ``id`` and ``v``.
"""

import math
from collections.abc import Sequence
from functools import partial
from itertools import batched, product

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from farspan.kernels.matching import select_diverse_rows
from farspan.kernels.swaps import select_best_swap, mean_distance, score_swap_candidates
from farspan.kernels.tables import concat
from farspan.limits import Limits, require_positive
from farspan.operators.centers import k_center_coreset
from farspan.operators.distances import compute_probe_distances
from farspan.operators.pairs import farthest_pairs, match_tiles, pair_statistics
from farspan.operators.partitioning import hashed_bucket
from farspan.operators.traversal import (
    k_center,
    k_center_per_bucket,
    k_center_per_group,
)
from farspan.plans.arrow import create_local_df, map_groups, build_schema
from farspan.plans.broadcast import collect_if_small, materialize
from farspan.plans.cluster import cached, checkpoint_df, fresh_folder, run_concurrently
from farspan.plans.groups import null_safe_join, find_large_groups, union_all
from farspan.plans.summaries import combine
from farspan.plans.tiles import build_hashed_tiles, estimate_pair_count
from farspan.sources.sinks import replace_table

# Tiles per core above which a group is matched faster in dedicated jobs that prune most pairs.
_TILES_WORTH_OWN_JOBS = 16
# Oversized groups matched concurrently, so that one group's short stages do not leave cores idle.
_GIANTS_AT_ONCE = 8


def greedy_diverse_subset(
    points: DataFrame, k: int, at_most: int | None = None
) -> DataFrame:
    """Greedily select the farthest pair of unused points, ``k // 2`` times.

    The average distance is at least half the optimum (Hassin, Rubinstein and Tamir, 1997).
    Ties go to the smallest ids, and the smaller id of a pair ranks first. An odd ``k`` ends with
    the smallest unused id. With at most ``k`` points, all are returned in id order. ``at_most``
    is a known upper bound on the number of points.
    """
    require_positive(k=k)
    points = points.select("id", "v")
    max_task_rows = max(k, Limits.of(points).tile_rows)
    if at_most is not None:
        if at_most <= max_task_rows:
            return _match_in_one_task(points, (), k)
        points = checkpoint_df(points)
    n_points = points.count()
    if n_points <= max_task_rows:
        return materialize(_match_in_one_task(points, (), k))
    pairs = farthest_pairs(points, k // 2, n_points=n_points) if k > 1 else None
    chosen = _build_selection(points, pairs, (), k)
    check_selection_size(chosen, min(k, n_points))
    return chosen


def diverse_subset_per_group(
    points: DataFrame, by: Sequence[str], k: int, at_most: int | None = None
) -> DataFrame:
    """Apply ``greedy_diverse_subset`` to each group, handling skewed group sizes.

    Small groups are matched in one task each and large ones in tiles. An oversized group, whose
    tiles alone would saturate the cluster, is matched separately so that most of its pairs are
    pruned. ``at_most`` is a known upper bound on group size, which avoids a per-group count.
    """
    require_positive(k=k)
    spark = points.sparkSession
    tile_rows = Limits.of(points).tile_rows
    points = points.select(*by, "id", "v")
    large_groups = find_large_groups(points, by, max(k, tile_rows), at_most)
    if large_groups is None:
        return _match_in_one_task(points, by, k)
    selections = [
        _match_in_one_task(null_safe_join(points, large_groups, by, "anti"), by, k)
    ]

    n_blocks = math.sqrt(
        2 * _TILES_WORTH_OWN_JOBS * spark.sparkContext.defaultParallelism
    )
    is_oversized = col("group_rows") > n_blocks * tile_rows
    members = null_safe_join(points, large_groups.filter(~is_oversized), by)
    tiles = build_hashed_tiles(
        members, by, estimate_pair_count(large_groups.filter(~is_oversized)), tile_rows
    )
    pairs = match_tiles(tiles, k // 2) if k > 1 else None
    selections.append(_build_selection(members.drop("group_rows"), pairs, by, k))

    if not large_groups.filter(is_oversized).isEmpty():
        selections.append(
            _match_oversized_groups(points, large_groups.filter(is_oversized), by, k)
        )
    return union_all(selections)


def diverse_subset_one_per_label(
    points: DataFrame, k: int, label_col: str = "label"
) -> DataFrame:
    """Select the farthest pair of points with two distinct unused labels, up to ``k // 2`` times.

    Returns ``rnk``, ``id`` and the label. Points with a null label are excluded.
    """
    require_positive(n_pairs=k // 2)
    pairs = farthest_pairs(points.filter(col(label_col).isNotNull()), k // 2, label_col)
    return _ends(pairs, ()).withColumnRenamed("owner", label_col)


def diversity_maximize(points: DataFrame, k: int, n_buckets: int) -> DataFrame:
    """Run greedy matching on a coreset (Ceccarello, Pietracaprina, Pucci and Upfal, 2017).

    The coreset holds ``k`` farthest-first centers from each bucket (id mod ``n_buckets``), so the
    cost is linear in the number of points and quadratic only in ``k * n_buckets``.
    """
    return greedy_diverse_subset(
        k_center_coreset(points, k, n_buckets), k, at_most=k * n_buckets
    )


def diversity_maximize_hash_partitioned(
    points: DataFrame, k: int, n_parts: int
) -> DataFrame:
    """Like ``diversity_maximize``, but uses hash partitioning to avoid skew from patterned ids.

    Duplicate rows do not affect the result, and no location is selected twice.
    """
    coreset = k_center_per_group(hashed_bucket(points, n_parts), ["bucket"], k)
    locations = coreset.groupBy("v").agg(F.min("id").alias("id"))
    return greedy_diverse_subset(locations, k, at_most=k * n_parts)


def diversity_sweep(
    points: DataFrame, k_values: Sequence[int], bucket_counts: Sequence[int]
) -> DataFrame:
    """Return ``n_coreset`` and ``avg_dist`` of ``diversity_maximize`` per ``k`` and ``n_buckets``.

    The coreset for a smaller k is a prefix of the one for the largest k, so each bucket is
    traversed only once.
    """
    require_positive(k=min(k_values), n_buckets=min(bucket_counts))
    k_values, bucket_counts = sorted(set(k_values)), sorted(set(bucket_counts))
    centers = checkpoint_df(k_center_per_bucket(points, k_values[-1], bucket_counts))

    param_cols = ["k", "n_buckets"]
    coresets = [
        centers.filter(col("rnk") < k).withColumn("k", lit(k)) for k in k_values
    ]
    selections = [
        diverse_subset_per_group(coreset, param_cols, k, at_most=k * bucket_counts[-1])
        for k, coreset in zip(k_values, coresets)
    ]
    coreset_sizes = (
        union_all(coresets).groupBy(*param_cols).agg(count("*").alias("n_coreset"))
    )
    scores = pair_statistics(union_all(selections), param_cols, at_most=k_values[-1])
    param_grid = list(product(k_values, bucket_counts))
    return (
        create_local_df(points.sparkSession, param_grid, "k bigint, n_buckets bigint")
        .join(coreset_sizes, param_cols, "left")
        .join(scores.select(*param_cols, "avg_dist"), param_cols, "left")
        .fillna({"n_coreset": 0})
    )


def compare_diversity_methods(points: DataFrame, k: int, n_buckets: int) -> DataFrame:
    """Score the selections made by the ``k_center``, ``matching`` and ``coreset`` methods."""
    selections = {
        "k_center": k_center(points, k),
        "matching": greedy_diverse_subset(points, k),
        "coreset": diversity_maximize(points, k, n_buckets),
    }
    tagged = [
        df.select(lit(name).alias("method"), "id", "v")
        for name, df in selections.items()
    ]
    scores = pair_statistics(union_all(tagged), ["method"], at_most=k)
    methods = create_local_df(
        points.sparkSession, [[name] for name in selections], "method string"
    )
    return methods.join(scores, "method", "left").select(
        "method", coalesce("n_points", lit(0)).alias("n_chosen"), "avg_dist", "min_dist"
    )


def refine_by_swaps(
    points: DataFrame, selection: DataFrame, min_gain: float = 1e-4
) -> DataFrame:
    """Refine a selection by local search, applying the swap that most raises the average distance.

    Ties go to the smallest incoming id, then the smallest outgoing id. Stops when no swap has a
    relative gain above ``min_gain``. Each swap takes one scan of the cached points.
    Returns ``id`` and ``v``, with ``start_avg``, ``final_avg`` and ``n_swaps`` on every row.
    """
    if not min_gain > 0:
        raise ValueError(f"min_gain must be positive, got {min_gain}")
    local_selection = collect_if_small(selection := selection.select("id", "v"))
    with cached(points.select("id", "v")) as candidates:
        if (
            local_selection is None
            or len(local_selection) > Limits.of(points).tile_rows
        ):
            chosen, scores = _swap_distributed(candidates, selection, min_gain)
        else:
            chosen, scores = _swap_with_broadcast(candidates, local_selection, min_gain)
    return chosen.select(
        "*",
        lit(scores[0]).cast("double").alias("start_avg"),
        lit(scores[-1]).cast("double").alias("final_avg"),
        lit(len(scores) - 1).cast("bigint").alias("n_swaps"),
    )


def check_selection_size(selection: DataFrame, expected: int) -> None:
    """Raise ``RuntimeError`` unless the selection contains exactly ``expected`` distinct points."""
    _check_ids([row.id for row in selection.select("id").take(expected + 1)], expected)


def _check_ids(ids: list[int], expected: int) -> None:
    if not len(ids) == len(set(ids)) == expected:
        raise RuntimeError(
            f"expected {expected} different points, but the selection is {ids}"
        )


def _swap_with_broadcast(
    points: DataFrame, chosen: pa.Table, min_gain: float
) -> tuple[DataFrame, list]:
    """Run the swap search, broadcasting the selection on each scan.

    Returns the final selection and its score history: the initial score, then one per swap.
    """
    scores = [mean_distance(chosen)]
    schema = build_schema(points, ["id", "v"], "score double, outgoing bigint")
    while scores[-1] is not None:
        score_swaps = partial(score_swap_candidates, chosen=chosen)
        best_swap = select_best_swap(
            combine(points, select_best_swap, (), score_swaps, schema).toArrow()
        )
        if not (
            len(best_swap)
            and best_swap["score"][0].as_py() > (1 + min_gain) * scores[-1]
        ):
            break
        retained = chosen.filter(
            chosen["id"].to_numpy() != best_swap["outgoing"][0].as_py()
        )
        chosen = concat([retained, best_swap.select(["id", "v"])])
        scores.append(mean_distance(chosen))
    return (
        create_local_df(points.sparkSession, chosen, build_schema(points, ["id", "v"])),
        scores,
    )


def _swap_distributed(
    points: DataFrame, chosen: DataFrame, min_gain: float
) -> tuple[DataFrame, list]:
    """Like ``_swap_with_broadcast``, but keeps the selection in a distributed DataFrame."""

    def sum_distances() -> Column:
        # Sum in sorted order so that identical points tie exactly despite floating-point rounding.
        return aggregate(
            sort_array(collect_list("dist")), lit(0.0), lambda acc, x: acc + x
        )

    chosen = checkpoint_df(chosen)
    initial_stats = pair_statistics(chosen).first()
    scores = [initial_stats.avg_dist]
    while scores[-1] is not None:
        contributions = (
            compute_probe_distances(chosen, chosen)
            .groupBy("probe_id")
            .agg(sum_distances().alias("share"))
        )
        candidate_dists = compute_probe_distances(
            points.join(chosen, "id", "anti"), chosen
        )
        loss = col("share") + col("dist")
        swaps = (
            candidate_dists.join(contributions, "probe_id")
            .groupBy("id")
            .agg(
                ((sum_distances() - F.min(loss)) / initial_stats.n_pairs).alias("gain"),
                min_by("probe_id", struct(loss, "probe_id")).alias("outgoing"),
            )
        )
        best_swap = swaps.orderBy(desc("gain"), "id").first()
        if not (best_swap and best_swap.gain > min_gain * scores[-1]):
            break
        incoming = points.filter(col("id") == best_swap.id).limit(1)
        chosen = checkpoint_df(
            chosen.filter(col("id") != best_swap.outgoing).union(incoming)
        )
        scores.append(scores[-1] + best_swap.gain)
    return chosen, scores


def _match_in_one_task(points: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    def match_group(group: pa.Table) -> list[pa.Table]:
        chosen = select_diverse_rows(group, k)
        _check_ids(chosen["id"].to_pylist(), min(k, len(group)))
        return [chosen]

    schema = build_schema(points, [*by, "id", "v"], "rnk bigint")
    return map_groups(points, by, match_group, schema).select(*by, "rnk", "id", "v")


def _match_oversized_groups(
    points: DataFrame, groups: DataFrame, by: Sequence[str], k: int
) -> DataFrame:
    """Match each group in dedicated jobs.

    One scan writes the points partitioned by group, so each job reads only its own partition.
    """
    spark = points.sparkSession
    group_ids = checkpoint_df(
        groups.select(*by, monotonically_increasing_id().alias("giant_no"))
    )
    members = null_safe_join(points, group_ids, by).select("giant_no", "id", "v")
    partitioned = replace_table(
        members, fresh_folder(spark, "groups"), folder_by="giant_no"
    )

    def match_group(group: Row) -> DataFrame:
        group_id = lit(group.giant_no).cast("bigint")
        group_points = partitioned.filter(col("giant_no") == group_id)
        return greedy_diverse_subset(group_points, k).withColumn("giant_no", group_id)

    selections = []
    for batch in batched(
        group_ids.select("giant_no").toLocalIterator(), _GIANTS_AT_ONCE
    ):
        selections += run_concurrently(
            spark, *(partial(match_group, group) for group in batch)
        )
    return (
        union_all(selections).join(group_ids, "giant_no").select(*by, "rnk", "id", "v")
    )


def _ends(pairs: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode each matched pair into two rows of ``rnk``, ``id`` and ``owner``."""
    endpoints = [
        struct(
            (2 * col("step") + offset).alias("rnk"),
            col(f"id_{side}").alias("id"),
            col(f"owner_{side}").alias("owner"),
        )
        for offset, side in enumerate("ab")
    ]
    return pairs.select(*by, inline(array(*endpoints)))


def _build_selection(
    points: DataFrame, pairs: DataFrame | None, by: Sequence[str], k: int
) -> DataFrame:
    """Look up the matched points and, for an odd ``k``, each group's smallest unused id."""
    last_rank = lit(k - 1 if k % 2 else None).cast("bigint")
    if pairs is None:
        ranked = points.withColumn("rnk", last_rank)
    else:
        endpoints = materialize(_ends(pairs, by).drop("owner"))
        ranked = null_safe_join(points, endpoints, [*by, "id"], "left")
        ranked = ranked.withColumn("rnk", coalesce("rnk", last_rank))
    by_rank = ranked.filter(col("rnk").isNotNull()).groupBy(*by, "rnk")
    v = min_by("v", "id").alias("v", metadata=points.schema["v"].metadata)
    return materialize(by_rank.agg(F.min("id").alias("id"), v))
