"""Label counts. *Records* have a ``label`` column; a *count table* has ``label`` and ``n``.

Labels are compared exactly and ordered by code point. All counts are partially aggregated within
each task before the shuffle, so a dominant label or group does not cause skew.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    row_number,
    spark_partition_id,
    struct,
    xxhash64,
)

from farspan.limits import Limits, require_positive
from farspan.operators.partitioning import modulo_bucket
from farspan.plans.groups import null_safe_join


def class_counts(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences ``n`` of each label, optionally grouped by the ``by`` columns."""
    return records.groupBy(*by, "label").agg(count("*").alias("n"))


def sum_counts(counts: DataFrame) -> DataFrame:
    """Sum partial counts by label."""
    return counts.groupBy("label").agg(F.sum("n").alias("n"))


def bucket_class_counts(records: DataFrame, n_buckets: int) -> DataFrame:
    """Count each label per ``bucket``, defined as ``record_id`` mod ``n_buckets``."""
    return class_counts(modulo_bucket(records, n_buckets, "record_id"), ["bucket"])


def class_counts_bucketed(records: DataFrame, n_buckets: int) -> DataFrame:
    """Compute the same result as ``class_counts`` by summing per-bucket counts."""
    return sum_counts(bucket_class_counts(records, n_buckets))


def filter_labels(counts: DataFrame, substring: str) -> DataFrame:
    """Return the rows whose label contains the literal ``substring``."""
    return counts.filter(col("label").contains(substring))


def exclude_labels(counts: DataFrame, excluded_labels: DataFrame) -> DataFrame:
    """Drop the rows whose label is in ``excluded_labels``. Null exclusions are ignored."""
    return counts.join(excluded_labels.select("label"), "label", "anti")


def most_frequent_class(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each group's most frequent ``label`` (smallest on ties) with ``n`` and ``n_total``."""
    top_label = F.min(struct((-col("n")).alias("minus_n"), "label"))
    groups = counts.groupBy(*by).agg(
        top_label.alias("best"), F.sum("n").alias("n_total")
    )
    non_empty = groups.filter(col("n_total").isNotNull())
    return non_empty.select(
        *by, "best.label", (-col("best.minus_n")).alias("n"), "n_total"
    )


def mark_most_frequent(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a ``most_frequent`` flag for the row that ``most_frequent_class`` selects per group."""
    modes = most_frequent_class(counts, by).select(*by, col("label").alias("winner"))
    with_mode = (
        null_safe_join(counts, modes, by)
        if by
        else counts.withColumn("winner", modes.scalar())
    )
    is_mode = col("label").eqNullSafe(col("winner"))
    return with_mode.select(*counts.columns, is_mode.alias("most_frequent"))


def top_classes(counts: DataFrame, by: Sequence[str], k: int) -> DataFrame:
    """Return each group's ``k`` most frequent labels with a zero-based ``rnk`` and their ``share``.

    Spark applies the rank limit before the shuffle, so no task receives a group's whole vocabulary.
    """
    require_positive(k=k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(desc("n"), "label"))
    top_k = counts.withColumn("place", rank).filter(col("place") <= k)
    totals = counts.groupBy(*by).agg(F.sum("n").alias("n_total"))
    return null_safe_join(top_k, totals, by).select(
        *by,
        (col("place") - 1).cast("bigint").alias("rnk"),
        "label",
        "n",
        (col("n") / col("n_total")).alias("share"),
    )


def approx_frequent_classes(records: DataFrame, min_share: float) -> DataFrame:
    """Find labels with at least ``min_share`` of ``n_total`` occurrences using a fixed-size sketch.

    There are no false negatives, no label below half that share is reported, and the error in
    ``n_estimate`` is less than ``min_share * n_total / 8``. Only sketches are shuffled.
    """
    if not 1e-4 <= min_share <= 1:
        raise ValueError(f"min_share must be between 0.0001 and 1, got {min_share}")
    # A frequent-items sketch that tracks m labels has an error of at most 3.5 / m of the total.
    max_tracked = math.ceil(28 / min_share)
    max_reported = math.ceil(2 / min_share)
    salted = records.withColumn(
        "salt", spark_partition_id() % Limits.of(records).fan_in
    )
    sketches = salted.groupBy("salt").agg(
        expr(f"approx_top_k_accumulate(label, {max_tracked})").alias("sketch"),
        count("*").alias("n"),
    )
    # The merge function fails on empty input. Grouping by a constant yields no rows in that case.
    merged = sketches.groupBy(lit(True)).agg(
        expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("n").alias("n_total"),
    )
    items = inline(expr(f"approx_top_k_estimate(sketch, {max_reported})"))
    estimates = merged.select(items.alias("label", "n_estimate"), "n_total")
    return estimates.filter(col("n_estimate") >= 0.75 * min_share * col("n_total"))


def approx_distinct_classes(records: DataFrame, period_col: str) -> DataFrame:
    """Return the row count and the per-period and cumulative distinct label counts for each period.

    ``period_col`` identifies the period, such as a day. Distinct counts are HyperLogLog estimates
    with a standard error of 0.8%. The cumulative union processes one sketch per period.
    """
    # Hash the label because the sketch ignores empty strings.
    periods = records.groupBy(period_col).agg(
        count("*").alias("n_total"),
        hll_sketch_agg(xxhash64("label"), 14).alias("sketch"),
    )
    running_window = Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return periods.select(
        period_col,
        "n_total",
        hll_sketch_estimate("sketch").alias("distinct_in_period"),
        hll_sketch_estimate(hll_union_agg("sketch").over(running_window)).alias(
            "distinct_so_far"
        ),
    )
