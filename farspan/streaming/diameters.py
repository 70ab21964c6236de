"""Exact diameters over a stream of planar points, keeping only hull vertices between batches."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lit,
    timestamp_add,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from farspan.operators.hull import summarize_hulls, outlines, select_weighted_points
from farspan.plans.cluster import cached
from farspan.plans.groups import deduplicate_locally
from farspan.sources.files import list_visible_names
from farspan.sources.snapshots import Snapshot
from farspan.streaming.sinks import start_snapshot_sink


def start_group_diameters(
    points: DataFrame, by: Sequence[str], path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``outlines`` snapshot table with each group's ``n_vertices`` and ``diameter``.

    The ``vertices`` table stores the convex hulls. Duplicate and late rows need no special
    handling, as neither duplicates nor order affect a hull. ``n_points`` counts all rows received.
    """

    def update_snapshot(batch: DataFrame, current: Snapshot, draft: Snapshot) -> None:
        draft.write("outlines", _merge_hulls(batch, by, current, draft))

    return start_snapshot_sink(
        points.select(*by, "x", "y"), path, update_snapshot, every
    )


def start_hourly_diameter(
    points: DataFrame,
    path: str,
    allowed_delay: timedelta,
    every: str | None = None,
    forget_after: str | None = None,
) -> StreamingQuery:
    """Maintain the ``hours`` snapshot table with hourly ``n_points``, ``n_late`` and ``diameter``.

    Points are grouped by the clock hour of ``picked_at``. A point is late if ``received_at`` is
    more than ``allowed_delay`` after ``picked_at``; late points are counted but excluded from the
    diameter. Rows are deduplicated by id, however late a duplicate arrives. Duplicates fall in the
    same hour, so seen ids are stored by hour and a batch reads only the hours it contains.

    If ``forget_after`` is set, e.g. ``"7 days"``, ids are instead retained in the state store for
    that long, and rows behind the resulting watermark on ``received_at`` are dropped.
    """

    def update_snapshot(batch: DataFrame, current: Snapshot, draft: Snapshot) -> None:
        late, n_points = col("late"), col("n_points")
        with cached(batch):
            deduplicated_df = (
                batch
                if forget_after
                else _deduplicate_across_batches(batch, f"{path}/seen", draft.version)
            )
            hull_metrics = _merge_hulls(
                deduplicated_df, ["hour_start", "late"], current, draft
            )
        hourly_metrics = hull_metrics.groupBy("hour_start").agg(
            F.sum(when(late, 0).otherwise(n_points)).alias("n_points"),
            F.sum(when(late, n_points).otherwise(0)).alias("n_late"),
            F.max(when(~late, col("diameter"))).alias("diameter"),
        )
        draft.write("hours", hourly_metrics)

    picked_at = col("picked_at")
    received_at = col("received_at")
    events = points.filter(picked_at.isNotNull())
    if forget_after:
        timestamped_df = deduplicate_locally(events).withColumn(
            "clock", received_at.cast("timestamp")
        )
        events = timestamped_df.withWatermark("clock", forget_after).dropDuplicates(
            ["id", "clock"]
        )
    # Avoid `date_trunc`, which is affected by the session time zone and its daylight saving gaps.
    midnight = to_date(picked_at).cast("timestamp_ntz")
    is_late = received_at - picked_at > lit(allowed_delay)
    rows = events.select(
        "id",
        timestamp_add("hour", F.hour(picked_at), midnight).alias("hour_start"),
        is_late.alias("late"),
        # Late points are only counted, so their coordinates can be set to the origin.
        *(when(is_late, 0.0).otherwise(col(name)).alias(name) for name in "xy"),
    )
    return start_snapshot_sink(rows, path, update_snapshot, every)


def _merge_hulls(
    points: DataFrame, by: Sequence[str], current: Snapshot, draft: Snapshot
) -> DataFrame:
    """Merge ``points`` into the ``vertices`` table and return metrics for the updated hulls."""
    combined_df = current.plus("vertices", select_weighted_points(points, by))
    return summarize_hulls(draft.write("vertices", outlines(combined_df, by)), by)


def _deduplicate_across_batches(
    batch: DataFrame, path: str, batch_id: int
) -> DataFrame:
    """Record the batch's ids under ``path`` and return distinct rows not seen in earlier batches.

    Ids are partitioned by day and sorted by hour within each file. A retried batch ignores the
    ids recorded by its previous attempt.
    """
    spark = batch.sparkSession
    epoch_hour = unix_date(to_date("hour_start")) * 24 + F.hour("hour_start")
    rows = batch.withColumn("hour_no", epoch_hour)
    hours = [row.hour_no for row in rows.select("hour_no").distinct().collect()]
    partitions = {f"day_no={hour // 24}" for hour in hours} & set(
        list_visible_names(spark, path)
    )
    reader = spark.read.schema("hour_no int, id bigint, batch_no bigint")
    seen_ids = reader.parquet(*(f"{path}/{partition}" for partition in partitions))
    previous_ids = seen_ids.filter(
        col("hour_no").isin(hours) & (col("batch_no") < batch_id)
    )

    current_ids = (
        rows.select("hour_no", "id")
        .distinct()
        .withColumns(
            {
                "batch_no": lit(batch_id).cast("bigint"),
                "day_no": floor(col("hour_no") / 24),
            }
        )
    )
    ids_by_day = current_ids.hint("rebalance", "day_no").sortWithinPartitions(
        "day_no", "hour_no"
    )
    ids_by_day.write.parquet(path, mode="append", partitionBy="day_no")
    return (
        rows.distinct()
        .join(previous_ids, ["hour_no", "id"], "left")
        .filter("batch_no IS NULL")
    )
