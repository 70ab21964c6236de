"""Class count job: compute sorted label counts and a summary from labelled text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from farspan.limits import require_positive
from farspan.operators.frequency import (
    bucket_class_counts,
    class_counts,
    most_frequent_class,
    sum_counts,
)
from farspan.operators.parsing import class_tokens, labeled_records
from farspan.operators.partitioning import balanced_partition
from farspan.plans.cluster import cached
from farspan.plans.ranking import write_ranked
from farspan.sources.sinks import replace_table
from farspan.sources.text import read_lines


def run_class_count(
    spark: SparkSession, source: str, target: str, n_parts: int
) -> DataFrame:
    """Count labels both by balanced partition and by record id, then reconcile and write them.

    ``<target>/counts`` contains the counts sorted by label. ``<target>/summary`` contains the most
    frequent label and the maximum number of labels in a partition. Nothing is written unless both
    counts match.
    Returns each ``label`` with ``pos``, ``n``, ``most_frequent`` and ``max_partition_size``.
    """
    require_positive(n_parts=n_parts)
    lines = read_lines(spark, source)
    labels = class_tokens(balanced_partition(lines, n_parts))
    with cached(class_counts(labels, ["partition_id"])) as partition_counts:
        check_counts_match(
            partition_counts, bucket_class_counts(labeled_records(lines), n_parts)
        )
        counts = write_ranked(
            sum_counts(partition_counts), ["label"], f"{target}/counts", "pos"
        )
        partition_sizes = partition_counts.groupBy("partition_id").agg(
            F.sum("n").alias("n")
        )
        summary = most_frequent_class(counts)
        summary = summary.withColumn(
            "max_partition_size", partition_sizes.agg(F.max("n")).scalar()
        )
        top = replace_table(summary, f"{target}/summary").first()
    return counts.select(
        "label",
        "pos",
        "n",
        (col("label") == lit(top and top.label)).alias("most_frequent"),
        lit(top and top.max_partition_size).cast("bigint").alias("max_partition_size"),
    )


def check_counts_match(left: DataFrame, right: DataFrame) -> None:
    """Raise ``RuntimeError`` if two DataFrames of partial counts differ in any label's total."""
    signed_counts = left.select("label", "n").union(right.select("label", -col("n")))
    if (
        mismatch := sum_counts(signed_counts)
        .filter(col("n") != 0)
        .orderBy("label")
        .first()
    ):
        raise RuntimeError(f"the counts of {mismatch.label!r} differ by {mismatch.n}")
