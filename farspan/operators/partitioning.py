"""Assign rows to K logical partitions and measure their skew.

Logical partitions are a column, not Spark partitions, so a small K never limits parallelism and
assigning them requires no shuffle. Use ``write.partitionBy`` to store them separately.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from farspan.functions.tokens import extract_id_tokens, tokens
from farspan.limits import require_positive
from farspan.plans.ranking import row_index_in_partition


def modulo_bucket(df: DataFrame, n_buckets: int, id_col: str = "id") -> DataFrame:
    """Add ``bucket``, the id modulo ``n_buckets`` (non-negative, or null for a null id)."""
    require_positive(n_buckets=n_buckets)
    return df.withColumn("bucket", pmod(col(id_col).cast("bigint"), lit(n_buckets)))


def hashed_bucket(df: DataFrame, n_buckets: int, id_col: str = "id") -> DataFrame:
    """Add a hash ``bucket`` that is uniform for any id pattern. Equal ids share a bucket."""
    require_positive(n_buckets=n_buckets)
    return df.withColumn("bucket", pmod(xxhash64(id_col), lit(n_buckets)))


def balanced_partition(df: DataFrame, n_parts: int) -> DataFrame:
    """Assign ``partition_id`` round-robin within each task, regardless of row contents.

    Each task starts at a different offset, which also balances the remainders. The assignment is
    deterministic if row order is, as in a file scan. After a shuffle, sort within partitions first.
    """
    require_positive(n_parts=n_parts)
    shifted_index = row_index_in_partition() + spark_partition_id()
    return df.withColumn("partition_id", shifted_index % n_parts)


def partition_sizes(
    lines: DataFrame, n_parts: int, text_col: str = "line_text"
) -> DataFrame:
    """Count the lines and labels per partition after applying ``balanced_partition``.

    Every row also includes the total label count, ``total_n``, and the maximum per partition.
    """
    text = col(text_col)
    n_labels = coalesce(
        array_size(tokens(text)) - array_size(extract_id_tokens(text)), lit(0)
    )
    grouped = balanced_partition(lines.select(text_col), n_parts).groupBy(
        "partition_id"
    )
    sizes = grouped.agg(count("*").alias("n_lines"), F.sum(n_labels).alias("n"))
    global_window = Window.partitionBy()
    return sizes.withColumns(
        {
            "total_n": F.sum("n").over(global_window),
            "max_partition_size": F.max("n").over(global_window),
        }
    )


def max_partition_size(
    lines: DataFrame, n_parts: int, text_col: str = "line_text"
) -> DataFrame:
    """Return one row with the largest label count in ``partition_sizes``; null for empty input."""
    return partition_sizes(lines, n_parts, text_col).agg(
        F.max("n").alias("max_partition_size")
    )


def bucket_skew(
    df: DataFrame, bucket_counts: Sequence[int], id_col: str = "id"
) -> DataFrame:
    """Measure the skew of ``modulo_bucket`` for several bucket counts in one scan.

    ``skew`` is the largest bucket size divided by the mean. Rows with a null id are not counted.
    """
    require_positive(n_buckets=min(bucket_counts))
    n_buckets_expr = explode(
        lit(sorted(set(bucket_counts))).cast("array<bigint>")
    ).alias("n_buckets")
    exploded = df.filter(col(id_col).isNotNull()).select(id_col, n_buckets_expr)
    sizes = exploded.groupBy("n_buckets", pmod(id_col, "n_buckets")).agg(
        count("*").alias("n")
    )
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        n_buckets_expr, lit(None).alias("n")
    )

    n_buckets = col("n_buckets")
    n_used = count("n")
    by_bucket_count = (
        sizes.select("n_buckets", "n").unionByName(placeholders).groupBy("n_buckets")
    )
    return by_bucket_count.agg(
        n_used.alias("n_used"),
        when(n_used == n_buckets, F.min("n")).otherwise(0).alias("min_size"),
        coalesce(F.max("n"), lit(0)).alias("max_size"),
        (F.max("n") / (F.sum("n") / n_buckets)).alias("skew"),
    )
