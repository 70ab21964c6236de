"""Assign global line numbers while scanning text files, without sorting or persisting the lines.

A task only knows a line's index within its own partition. An earlier scan counts the lines in the
same input splits, which gives the offset to add to the indexes in each split.
"""

from contextlib import AbstractContextManager
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    spark_partition_id,
    xxhash64,
)

from farspan.limits import Limits
from farspan.plans.arrow import create_local_df
from farspan.plans.cluster import with_default_conf
from farspan.plans.ranking import row_index_in_partition

#: The columns of ``read_lines_with_position`` that are constant within an input split.
SPLIT_COLS = ("file", "start", "split")


def read_lines_with_position(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line_text`` with its index in the partition (``place``) and ``SPLIT_COLS``."""
    file_path = col("_metadata.file_path")
    block_start = col("_metadata.file_block_start")
    split = xxhash64(
        file_path, block_start, "_metadata.file_block_length", spark_partition_id()
    )
    return spark.read.text(path).select(
        col("value").alias("line_text"),
        row_index_in_partition().alias("place"),
        file_path.alias("file"),
        block_start.alias("start"),
        split.alias("split"),
    )


def with_stable_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Keep input splits identical for all scans in the context, even if the cluster is resized."""
    n_cores = spark.sparkContext.defaultParallelism
    return with_default_conf(spark, {"spark.sql.files.minPartitionNum": n_cores})


def split_count_exprs() -> tuple[Column, Column]:
    """Return the per-split aggregate expressions required by ``LineNumbering``."""
    return count("*").alias("n_lines"), F.min("place").alias("first_place")


@dataclass(frozen=True)
class LineNumbering:
    """Per-split offsets (``shift``) that convert partition-local indexes to global line numbers."""

    shifts: pa.Table

    @classmethod
    def of(cls, split_stats: pa.Table) -> "LineNumbering":
        """Compute offsets from a table of ``SPLIT_COLS`` and the ``split_count_exprs`` aggregates.

        It has one row per split, so it is no longer than the listing Spark uses to plan the scan.
        """
        split_stats = split_stats.sort_by(
            [("file", "ascending"), ("start", "ascending")]
        )
        n_lines = split_stats["n_lines"].to_numpy()
        offsets = n_lines.cumsum() - n_lines - split_stats["first_place"].to_numpy()
        return cls(pa.table({"split": split_stats["split"], "shift": offsets}))

    def apply(self, lines: DataFrame) -> DataFrame:
        """Add a ``line_no`` column. The job fails if a line's split was not counted earlier."""
        error_expr = (
            "raise_error('the input files were split differently in two scans')"
        )
        line_no = expr(f"place + coalesce(shift, {error_expr})")
        return self._with_shifts(lines).withColumn("line_no", line_no).drop("shift")

    def _with_shifts(self, lines: DataFrame) -> DataFrame:
        """Add the ``shift`` column, inlining small lookups in the plan to avoid a broadcast job."""
        limits = Limits.of(lines)
        n_splits = len(self.shifts)
        if n_splits <= limits.fan_in:
            splits, offsets = (
                f"from_json('{c.to_pylist()}', 'array<bigint>')" for c in self.shifts
            )
            offset_expr = f"get({offsets}, int(array_position({splits}, split)) - 1)"
            return lines.withColumn("shift", expr(offset_expr))
        offsets = create_local_df(
            lines.sparkSession, self.shifts, "split bigint, shift bigint"
        )
        can_broadcast = n_splits <= limits.broadcast_rows(2)
        return lines.join(
            broadcast(offsets) if can_broadcast else offsets, "split", "left"
        )
