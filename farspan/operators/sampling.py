"""Deterministic sampling and summary statistics for point sets."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    lag,
    lit,
    row_number,
    sqrt,
    when,
    xxhash64,
)

from farspan.functions.geometry import is_finite
from farspan.limits import require_positive
from farspan.plans.broadcast import prepare_join_side
from farspan.plans.cluster import get_task_count
from farspan.plans.groups import null_safe_join
from farspan.plans.ranking import get_top_k_rows

_LOCATION_COLS = ("x", "y")
# A location is a hot key at about 20,000 rows or more, which is 20 rows in the sample.
_SAMPLED_SHARE, _BUSY_SAMPLED_ROWS = 0.001, 20
# Beyond this many hot locations per task, each holds only a small fraction of a task's rows.
_HOT_LOCATIONS_PER_TASK = 8


def ticket(seed: int) -> Column:
    """Return a pseudorandom sort key from 0 to 1 that depends only on the seed and point id."""
    return xxhash64(lit(seed).cast("bigint"), "id") / 2.0**64 + 0.5


def sample_points(
    points: DataFrame, k: int, seed: int, n_rows: int | None = None
) -> DataFrame:
    """Sample exactly ``k`` distinct points, or all if there are fewer, with draw order ``rnk``.

    The points with the lowest random keys are selected, so each id is equally likely regardless of
    duplicates or row order. Only candidates below a key threshold are shuffled. Pass ``n_rows``,
    if known, to skip a count.
    """
    require_positive(k=k)
    n_rows = points.count() if n_rows is None else n_rows
    fraction = (1.5 * k + 64) / max(1, n_rows)
    while True:
        candidates = points.withColumn("ticket", ticket(seed)).filter(
            col("ticket") <= fraction
        )
        sampled, n_sampled = get_top_k_rows(
            candidates.dropDuplicates(["ticket", "id"]), ["ticket", "id"], k
        )
        if n_sampled == k or fraction >= 1:
            return sampled.select("rnk", *points.columns)
        fraction *= 8


def point_count(df: DataFrame, id_col: str = "id") -> DataFrame:
    """Profile a raw table of ``x`` and ``y``, treating rows with the same id as duplicates.

    Returns one row with the counts of rows, valid points and distinct locations, the bounding box,
    and ``max_k``, the largest k that a diameter report accepts.
    """
    is_valid = is_finite(col("x")) & is_finite(col("y"))
    points = df.select(
        *(when(is_valid, col(name)).alias(name) for name in (id_col, "x", "y"))
    )
    summary = _count_by_location(points, id_col).agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("n_rows"),
        coalesce(F.sum("n_points"), lit(0)).alias("n_points"),
        count("x").alias("n_locations"),
        F.min("x").alias("min_x"),
        F.max("x").alias("max_x"),
        F.min("y").alias("min_y"),
        F.max("y").alias("max_y"),
    )
    return summary.withColumn("max_k", floor(sqrt("n_points")))


def _count_by_location(df: DataFrame, id_col: str) -> DataFrame:
    """Return partial counts ``x, y, n_rows, n_points``, with coordinates set once per location.

    Most rows are shuffled once, by location. A hot location would overload one task, so its rows
    are first distributed by id. The sample that detects hot locations affects only partitioning.
    """
    sample_counts = (
        df.select(*_LOCATION_COLS)
        .sample(_SAMPLED_SHARE, 0)
        .groupBy(*_LOCATION_COLS)
        .count()
    )
    hot_counts = sample_counts.filter(col("count") >= _BUSY_SAMPLED_ROWS).orderBy(
        desc("count")
    )
    max_hot_keys = _HOT_LOCATIONS_PER_TASK * get_task_count(df.sparkSession)
    hot_keys = prepare_join_side(hot_counts.limit(max_hot_keys).drop("count"))
    if hot_keys is None:
        return _count_by_location_sorted(df, id_col)
    hot_groups = null_safe_join(df, hot_keys, _LOCATION_COLS, "left_semi").groupBy(
        *_LOCATION_COLS
    )
    other_counts = _count_by_location_sorted(
        null_safe_join(df, hot_keys, _LOCATION_COLS, "left_anti"), id_col
    )
    return other_counts.unionByName(
        hot_groups.agg(
            count("*").alias("n_rows"), count_distinct(id_col).alias("n_points")
        )
    )


def _count_by_location_sorted(df: DataFrame, id_col: str) -> DataFrame:
    """Compute ``_count_by_location`` in one sort by flagging each location's and id's first row."""
    window = Window.partitionBy(*_LOCATION_COLS).orderBy(asc_nulls_first(id_col))
    is_new_location = row_number().over(window) == 1
    is_new_point = ~col(id_col).eqNullSafe(lag(id_col).over(window))
    # Normalize -0.0 to 0.0 to match groupBy.
    coords = {
        name: when(col(name) == 0, F.abs(name)).otherwise(col(name))
        for name in _LOCATION_COLS
    }
    return df.select(
        *(when(is_new_location, value).alias(name) for name, value in coords.items()),
        lit(1).alias("n_rows"),
        is_new_point.cast("bigint").alias("n_points"),
    )
