"""Incremental jobs that merge new files or days into results without reprocessing earlier input.

Each job reads the latest snapshot under ``path``, merges in its input, then commits and returns
the next snapshot. A failed run leaves the previous snapshot unchanged, so it is safe to retry
with the same input.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, array_min, col, count, explode, lit

from farspan.operators.diversity import diverse_subset_per_group
from farspan.operators.hull import summarize_hulls, outlines
from farspan.operators.pairs import pair_statistics
from farspan.operators.parsing import class_tokens
from farspan.operators.traversal import k_center_per_group
from farspan.plans.broadcast import prepare_join_side
from farspan.plans.cluster import cached, checkpoint_df
from farspan.sources.snapshots import Snapshot, get_latest_snapshot, write_next_snapshot


def merge_class_counts(lines: DataFrame, path: str) -> Snapshot:
    """Merge label counts from unprocessed files into the ``counts`` table.

    ``lines`` must contain complete files, with columns ``file_name``, ``landed_at`` and
    ``line_text``. Each label has an occurrence count ``n``, a file count ``n_files``,
    ``first_landed`` and ``last_landed``. The ``files`` table tracks processed files.
    """
    snapshot = get_latest_snapshot(lines.sparkSession, path)
    new_files = lines.select("file_name").distinct()
    if snapshot.exists:
        new_files = prepare_join_side(
            new_files.join(snapshot.table("files"), "file_name", "anti")
        )
        if new_files is None:
            return snapshot
        lines = lines.join(new_files, "file_name", "semi")

    per_file = class_tokens(lines).groupBy("file_name", "label")
    new_counts = per_file.agg(
        count("*").alias("n"),
        lit(1).alias("n_files"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )
    per_label = snapshot.plus("counts", new_counts.drop("file_name")).groupBy("label")
    merged = per_label.agg(
        F.sum("n").alias("n"),
        F.sum("n_files").alias("n_files"),
        F.min("first_landed").alias("first_landed"),
        F.max("last_landed").alias("last_landed"),
    )
    with write_next_snapshot(snapshot) as staged:
        staged.write("counts", merged)
        staged.write("files", snapshot.plus("files", new_files).hint("rebalance"))
    return staged


def merge_daily_hulls(points: DataFrame, path: str) -> Snapshot:
    """Merge unprocessed days, which may arrive out of order, into the cumulative convex hulls.

    ``points`` must contain complete days, with columns ``day``, ``x`` and ``y``. For each day,
    ``history`` holds the cumulative ``n_points``, ``n_vertices`` and ``diameter``, and ``vertices``
    holds the cumulative hull outline. A late-arriving day is also merged into all later days. The
    ``hull`` table contains the vertices for the latest day.
    """
    snapshot = get_latest_snapshot(points.sparkSession, path)
    day = col("day")
    stored_days = (
        collect_distinct_days(snapshot.table("history")) if snapshot.exists else []
    )
    new_hulls = checkpoint_df(outlines(points.filter(~day.isin(stored_days)), ["day"]))
    days = stored_days + collect_distinct_days(new_hulls)
    if snapshot.exists and days == stored_days:
        return snapshot

    # A new hull applies to all later days. A stored hull applies only until the next stored day.
    hulls = new_hulls.withColumn("day", explode(_days_on_or_after(day, days)))
    if snapshot.exists:
        next_stored = array_min(_days_on_or_after(day + 1, stored_days))
        span = array_except(
            _days_on_or_after(day, days), _days_on_or_after(next_stored, days)
        )
        hulls = hulls.unionByName(
            snapshot.table("vertices").withColumn("day", explode(span))
        )
    with write_next_snapshot(snapshot) as staged:
        vertices = staged.write("vertices", outlines(hulls, ["day"]))
        staged.write("history", summarize_hulls(vertices, ["day"]))
        latest_hull = vertices.filter(day == lit(max(days, default=None)))
        staged.write("hull", latest_hull.select("pos", "x", "y"))
    return staged


def merge_daily_coresets(
    points: DataFrame, path: str, k: int, days: Sequence[date] = ()
) -> Snapshot:
    """Overwrite the ``k`` centers of each input day and recompute the diverse selection.

    ``points`` is a vector DataFrame of complete days with a ``day`` column. Dates in ``days`` are
    overwritten even if they have no points, which deletes their existing centers. The ``coreset``
    table holds each day's centers. For each day, ``selection`` holds the ``k`` points selected by
    matching from all centers up to that day, and ``history`` holds their ``avg_dist`` and the
    cumulative center count ``n_coreset``. Days before the earliest input day are not recomputed.
    """
    snapshot = get_latest_snapshot(points.sparkSession, path)
    day = col("day")

    def union_with_stored(name: str, df: DataFrame, condition: Column) -> DataFrame:
        return (
            snapshot.table(name).filter(condition).unionByName(df)
            if snapshot.exists
            else df
        )

    with cached(points.select("day", "id", "v")) as input_points:
        centers = checkpoint_df(k_center_per_group(input_points, ["day"], k))
    days = [*days, *collect_distinct_days(centers)]
    is_earlier = day < lit(min(days, default=date.max))
    with write_next_snapshot(snapshot) as staged:
        coreset = staged.write(
            "coreset", union_with_stored("coreset", centers, ~day.isin(days))
        )
        all_days = collect_distinct_days(coreset)
        keys = ["day", "n_coreset"]
        affected_days = [d for d in all_days if days and d >= min(days)]
        cumulative = coreset.withColumn(
            "day", explode(_days_on_or_after(day, affected_days))
        )
        counted = cumulative.withColumn(
            "n_coreset", count("*").over(Window.partitionBy("day"))
        )
        subsets = diverse_subset_per_group(counted, keys, k, at_most=k * len(all_days))
        selection = staged.write(
            "selection", union_with_stored("selection", subsets, is_earlier)
        )
        scores = pair_statistics(selection.filter(~is_earlier), keys, at_most=k)
        history = union_with_stored(
            "history", scores.select(*keys, "avg_dist"), is_earlier
        )
        staged.write("history", history)
    return staged


def collect_distinct_days(df: DataFrame) -> list[date]:
    """Collect the distinct values of the ``day`` column to the driver."""
    return [row.day for row in df.select("day").distinct().collect()]


def _days_on_or_after(first: Column, days: list[date]) -> Column:
    """Return the dates in ``days`` on or after ``first``, or an empty array if it is null."""
    return F.filter(lit(days).cast("array<date>"), lambda day: day >= first)
