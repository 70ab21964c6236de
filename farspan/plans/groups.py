"""Detect groups that are too large for one task and mitigate skew from hot keys."""

from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, spark_partition_id, xxhash64

from farspan.kernels.tables import first_row_per_code
from farspan.plans.arrow import map_tables, build_schema
from farspan.plans.broadcast import prepare_join_side


def find_large_groups(
    df: DataFrame, by: Sequence[str], max_rows: int, group_size_bound: int | None = None
) -> DataFrame | None:
    """Return the keys and ``group_rows`` of groups above ``max_rows``, or None if there are none.

    The count is skipped if ``group_size_bound``, a known upper bound, is within ``max_rows``.
    """
    if group_size_bound is not None and group_size_bound <= max_rows:
        return None
    sizes = df.groupBy(*by).agg(count("*").alias("group_rows"))
    return prepare_join_side(sizes.filter(col("group_rows") > max_rows))


def point_hash() -> Column:
    """Return a salted hash that distributes points evenly, even if most rows share one id.

    It does not depend on row order, so a retried task sends each row to the same partition.
    """
    return xxhash64("id", spark_partition_id())


def deduplicate_locally(points: DataFrame) -> DataFrame:
    """Deduplicate by id within each batch, before a shuffle that has no map-side deduplication."""

    def keep_first_per_id(table: pa.Table) -> pa.Table:
        return table.take(first_row_per_code(table["id"].to_numpy()))

    return map_tables(points, keep_first_per_id, build_schema(points, points.columns))


def null_safe_join(
    left: DataFrame, right: DataFrame, by: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on group keys, treating null keys as equal, as ``groupBy`` does."""
    right_names = {name: f"{name}_right" for name in by}
    conditions = [
        col(name).eqNullSafe(col(right_name))
        for name, right_name in right_names.items()
    ]
    return left.join(right.withColumnsRenamed(right_names), conditions, how).drop(
        *right_names.values()
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union all DataFrames, matching columns by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
