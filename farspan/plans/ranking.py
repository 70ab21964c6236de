"""Assign zero-based global row numbers without shuffling all rows to a single partition."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, monotonically_increasing_id

from farspan.kernels.tables import with_columns
from farspan.limits import Limits
from farspan.plans.arrow import create_local_df
from farspan.plans.broadcast import row_width, prepare_join_side
from farspan.plans.cluster import fresh_folder, get_task_count
from farspan.sources.sinks import replace_table

# Spark pads part file numbers to five digits, so only this many files sort correctly by name.
_MAX_ORDERED_FILES = 100_000


def row_index_in_partition() -> Column:
    """Return the zero-based index within a partition: the low 33 bits of Spark's monotonic id."""
    return monotonically_increasing_id().bitwiseAND((1 << 33) - 1)


def with_row_number(
    df: DataFrame, chunk_cols: Sequence[str], index_col: str, output_col: str
) -> DataFrame:
    """Add a global row number ``output_col`` to rows in ordered chunks, such as file splits.

    ``chunk_cols`` identify and order the chunks, and ``index_col`` must be consecutive within each.
    Only one row per chunk is sorted, as many as Spark already lists to plan the scan.
    """
    chunk_stats = df.groupBy(*chunk_cols).agg(
        count("*").alias("n"), F.min(index_col).alias("first")
    )
    offset = F.sum("n").over(Window.orderBy(*chunk_cols)) - col("n") - col("first")
    offsets_df = prepare_join_side(
        chunk_stats.select(*chunk_cols, offset.alias("shift"))
    )
    if offsets_df is None:
        return df.withColumn(output_col, col(index_col))
    row_number = col(index_col) + col("shift")
    return df.join(offsets_df, list(chunk_cols)).select(
        *df.columns, row_number.alias(output_col)
    )


def sort_for_write(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort ``df`` so that its output files, read in file name order, follow ``order_by``."""
    n_files = min(get_task_count(df.sparkSession), _MAX_ORDERED_FILES)
    return df.repartitionByRange(n_files, *order_by).sortWithinPartitions(*order_by)


def write_ranked(
    df: DataFrame, order_by: Sequence[str], path: str, output_col: str
) -> DataFrame:
    """Write ``df`` to sorted Parquet files and read it back with row numbers in ``output_col``."""
    indexed_df = replace_table(sort_for_write(df, order_by), path).select(
        "*",
        col("_metadata.file_name").alias("file"),
        col("_metadata.row_index").alias("row"),
    )
    return with_row_number(indexed_df, ["file"], "row", output_col).select(
        *df.columns, output_col
    )


def get_top_k_rows(
    df: DataFrame, order_by: Sequence[str], k: int
) -> tuple[DataFrame, int]:
    """Return the first ``k`` rows by ``order_by``, materialized and ranked as ``rnk``, and their count."""
    spark = df.sparkSession
    if k > Limits.of(df).broadcast_rows(row_width(df)):
        ranked_df = write_ranked(df, order_by, fresh_folder(spark, "ranked"), "rnk")
        return ranked_df.filter(col("rnk") < k), min(k, ranked_df.count())
    top_rows = df.orderBy(*order_by).limit(k).toArrow()
    schema = df.withColumn("rnk", lit(0).cast("bigint")).schema
    return create_local_df(
        spark, with_columns(top_rows, rnk=np.arange(len(top_rows))), schema
    ), len(top_rows)
