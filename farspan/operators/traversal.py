"""Farthest-first traversal (Gonzalez, 1985), a 2-approximation for the k-center problem.

It starts at the smallest id and repeatedly adds the point farthest from its nearest center,
breaking ties by smallest id, until there are ``k`` centers or every point coincides with one.
Duplicate rows do not affect the result, so inputs need no deduplication.

Each center has ``rnk``, its zero-based selection order; ``id`` and ``v``; ``gap``, its distance to
the nearest earlier center, null if there is none; and ``radius``, the largest distance from any
point to its nearest center once this center has been added.
"""

import math
from collections.abc import Sequence
from itertools import accumulate, batched

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    min_by,
    pmod,
    when,
)

from farspan.kernels.tables import to_vector_matrix
from farspan.kernels.traversal import select_k_centers
from farspan.limits import Limits, require_positive
from farspan.operators.distances import nearest_center
from farspan.plans.arrow import create_local_df, map_groups, build_schema
from farspan.plans.broadcast import collect_if_small, row_width
from farspan.plans.cluster import cached, checkpoint_df, get_task_count
from farspan.plans.groups import (
    null_safe_join,
    find_large_groups,
    point_hash,
    union_all,
)
from farspan.plans.passes import Traversals, can_share_tasks

# Checkpoint nearest-center distances after this many centers, so later passes can skip them.
_CENTERS_PER_CHECKPOINT = 1024
# Maximum number of large groups traversed in shared scans, if all their centers can be broadcast.
_GROUPS_PER_BATCH = 4096


def k_center(
    points: DataFrame,
    k: int | None,
    radius: float = 0.0,
    given: DataFrame | None = None,
    start_id: int | None = None,
) -> DataFrame:
    """Traverse a vector DataFrame until it has ``k`` centers or all points are within ``radius``.

    ``k=None`` sets no limit on the centers. The traversal may start at the point ``start_id``, or
    continue from ``given`` centers, which are neither counted nor returned. The points are scanned
    a few times and never shuffled, so cache them first if they are expensive to compute.
    """
    if k is not None:
        require_positive(k=k)
    if not 0 <= radius < math.inf:
        raise ValueError(f"radius must be finite and not negative, got {radius}")
    if given is not None and start_id is not None:
        raise ValueError("pass either given centers or a start_id, not both")
    points = points.select("id", "v")
    n_points, first_center = _get_count_and_first_center(points, start_id)
    given_vectors = None
    if given is not None:
        given_table = collect_if_small(given.select("v"))
        if given_table is None:
            points = _checkpoint_nearest_distances(points, given)
            first_center = None
        elif len(given_table):
            given_vectors = to_vector_matrix(given_table)
            first_center = None

    batch_size = min(
        _CENTERS_PER_CHECKPOINT, Limits.of(points).broadcast_rows(row_width(points))
    )
    batches, n_selected = [], 0
    while True:
        n_requested = batch_size if k is None else min(batch_size, k - n_selected)
        selected = Traversals(
            points, [0], n_requested, radius, given_vectors, first_center
        ).run(n_points)
        batches.append(
            _create_centers_df(points, selected).withColumn(
                "rnk", col("rnk") + n_selected
            )
        )
        n_selected += n_requested
        if not selected or n_selected == k or selected["radius"][-1].as_py() <= radius:
            return _select_output_columns(union_all(batches))
        batches[-1] = checkpoint_df(batches[-1])
        points = _checkpoint_nearest_distances(points, batches[-1])
        given_vectors = None
        first_center = None


def k_center_from_starts(
    points: DataFrame, k: int, starts: DataFrame, n_rows: int | None = None
) -> DataFrame:
    """Run one traversal of all points from each of a few ``starts``, using shared scans.

    ``starts`` is a vector DataFrame with a ``trial`` column of distinct small integers. Pass
    ``n_rows``, the row count of ``points``, if known, to skip a count.
    """
    require_positive(k=k)
    points = points.select("id", "v")
    first_centers = collect_if_small(
        starts.select(col("trial").cast("int").alias("slot"), "id", "v")
    )
    if first_centers is None or len(first_centers) * k > Limits.of(
        points
    ).broadcast_rows(row_width(points)):
        trial_results = [
            k_center(points, k, start_id=id_).withColumn(
                "trial", lit(trial).cast("bigint")
            )
            for trial, id_ in starts.select("trial", "id").toLocalIterator()
        ]
        return _select_output_columns(union_all(trial_results), ["trial"])
    traversals = Traversals(
        points, first_centers["slot"].to_pylist(), k, first=first_centers
    )
    centers = _create_centers_df(
        points, traversals.run(points.count() if n_rows is None else n_rows)
    )
    return _select_output_columns(
        centers.withColumn("trial", col("slot").cast("bigint")), ["trial"]
    )


def k_center_per_group(
    points: DataFrame,
    by: Sequence[str],
    k: int,
    at_most: int | None = None,
    n_groups: int | None = None,
) -> DataFrame:
    """Traverse each group of a vector DataFrame independently, handling skewed group sizes.

    A group that fits in a task is traversed there. Larger ones are traversed in shared distributed
    passes, with the same result. ``at_most`` is a known upper bound on group size, which can skip
    a count. ``n_groups`` bounds the number of groups, which can skip the scan for small ones.
    """
    require_positive(k=k)
    points = points.select(*by, "id", "v")
    limits = Limits.of(points)
    width = row_width(points)
    if not by and (at_most is None or at_most > limits.task_rows(width)):
        with cached(points):
            return k_center(points, k)
    large_groups = find_large_groups(points, by, limits.task_rows(width), at_most)
    small_group_points = (
        points
        if large_groups is None
        else null_safe_join(points, large_groups, by, "anti")
    )
    schema = build_schema(
        points, points.columns, "gap double, rnk bigint, radius double"
    )
    results = [
        map_groups(
            small_group_points, by, lambda group: [select_k_centers(group, k)], schema
        )
    ]
    if large_groups is not None:
        batch_size = min(_GROUPS_PER_BATCH, max(1, limits.broadcast_rows(width) // k))
        groups = list(large_groups.select(*by, "group_rows").toLocalIterator())
        if len(groups) == n_groups:
            results = []
        results += [
            _traverse_large_groups(points, by, batch, k)
            for batch in batched(groups, batch_size)
        ]
    return _select_output_columns(union_all(results), by)


def k_center_per_bucket(
    points: DataFrame, k: int, bucket_counts: Sequence[int]
) -> DataFrame:
    """Traverse each ``bucket`` of id mod ``n_buckets``, for each of the distinct ``bucket_counts``.

    Bucket counts that produce a few large buckets share passes over a single copy of the points.
    """
    require_positive(k=k, n_buckets=min(bucket_counts))
    points = points.select("id", "v")
    limits = Limits.of(points)
    width = row_width(points)
    n_rows = points.count()
    shared_counts, results = [], []
    for n_buckets in sorted(set(bucket_counts)):
        n_slots = sum(shared_counts) + n_buckets
        within_limits = can_share_tasks(
            points, n_slots
        ) and n_slots * k <= limits.broadcast_rows(width)
        if within_limits and n_rows > n_buckets * limits.task_rows(width):
            shared_counts.append(n_buckets)
        else:
            bucketed = points.withColumn("bucket", pmod("id", lit(n_buckets)))
            centers = k_center_per_group(bucketed, ["bucket"], k, n_rows, n_buckets)
            results.append(centers.select(lit(n_buckets).alias("n_buckets"), "*"))
    if shared_counts:
        bucket_keys = [
            (n_buckets, bucket)
            for n_buckets in shared_counts
            for bucket in range(n_buckets)
        ]
        slots = array(
            *(bucket_keys.index((n, 0)) + pmod("id", lit(n)) for n in shared_counts)
        )
        members = points.withColumn("slots", slots.cast("array<int>"))
        selected = Traversals(members, range(len(bucket_keys)), k).run(
            n_rows / shared_counts[-1]
        )
        rows = [(slot, *key) for slot, key in enumerate(bucket_keys)]
        slot_lookup = create_local_df(
            points.sparkSession, rows, "slot int, n_buckets int, bucket bigint"
        )
        centers = _create_centers_df(points, selected).join(slot_lookup, "slot")
        results.append(_select_output_columns(centers, ["n_buckets", "bucket"]))
    return union_all(results)


def _traverse_large_groups(
    points: DataFrame, by: Sequence[str], groups: Sequence[Row], k: int
) -> DataFrame:
    """Traverse a batch of large groups, given as keys and ``group_rows``, in shared passes."""
    *offsets, n_rows = accumulate((group.group_rows for group in groups), initial=0)
    rows = [(*group, offsets[slot], slot) for slot, group in enumerate(groups)]
    schema = build_schema(points, by, "group_rows bigint, offset bigint, slot int")
    slot_lookup = broadcast(create_local_df(points.sparkSession, rows, schema))

    members = null_safe_join(points, slot_lookup, by)
    if can_share_tasks(points, len(groups)):
        members = members.select(array("slot").alias("slots"), "id", "v")
        selected = Traversals(members, range(len(groups)), k).run(n_rows / len(groups))
    else:
        # Contiguous group ranges balance the tasks and leave each few candidate lists to build.
        n_tasks = get_task_count(points.sparkSession)
        position = col("offset") + pmod(point_hash(), "group_rows")
        task_id = floor(position / n_rows * n_tasks).cast("int")
        members = members.withColumn("task", task_id).repartitionById(n_tasks, "task")
        with cached(members.select("slot", "id", "v")) as members:
            selected = Traversals(members, range(len(groups)), k).run(
                n_rows / len(groups)
            )
    centers = _create_centers_df(members, selected).join(slot_lookup, "slot")
    return checkpoint_df(centers.drop("slot", "group_rows", "offset"))


def _get_count_and_first_center(
    points: DataFrame, start_id: int | None
) -> tuple[int, pa.Table | None]:
    """Return the row count and the first center (None for empty input) in one scan."""
    eligible_id = (
        col("id") if start_id is None else when(col("id") == start_id, col("id"))
    )
    summary = points.agg(
        count("*").alias("n_rows"),
        F.min(eligible_id).alias("id"),
        min_by("v", eligible_id).alias("v"),
        lit(0).alias("slot"),
    ).toArrow()
    if start_id is not None and summary["id"].null_count:
        raise ValueError(f"there is no point with id {start_id}")
    n_rows = summary["n_rows"][0].as_py()
    return n_rows, summary if n_rows else None


def _checkpoint_nearest_distances(points: DataFrame, centers: DataFrame) -> DataFrame:
    if "gap" not in points.columns:
        points = points.withColumn("gap", lit(math.inf))
    distances = nearest_center(points, centers.select("id", "v"), keep=["v", "gap"])
    return checkpoint_df(distances.select("id", "v", least("gap", "dist").alias("gap")))


def _create_centers_df(points: DataFrame, centers: pa.Table | None) -> DataFrame:
    schema = build_schema(
        points, ["id", "v"], "slot int, gap double, rnk bigint, radius double"
    )
    return create_local_df(points.sparkSession, centers or [], schema)


def _select_output_columns(centers: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    is_start = (col("rnk") == 0) & (col("gap") == math.inf)
    gap = when(~is_start, col("gap")).alias("gap")
    return centers.select(*by, "rnk", "id", "v", gap, "radius")
