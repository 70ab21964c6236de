"""Aggregation with mergeable summaries, such as convex hulls or shortlists.

A ``shrink`` function reduces all groups in a table to smaller, equivalent sets of rows, and can be
reapplied to a union of its outputs. It runs before every shuffle as a map-side partial aggregate,
so a heavily skewed group costs no more than any other.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from farspan.kernels.tables import concat, to_vector_array, to_vector_matrix
from farspan.limits import Limits
from farspan.plans.arrow import Kernel, map_partitions, map_whole_groups, build_schema
from farspan.plans.cluster import estimate_scan_tasks, get_task_count


def combine(
    df: DataFrame,
    shrink: Kernel,
    by: Sequence[str] = (),
    prepare: Kernel | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Reduce ``df`` until each group has few enough partial summaries to merge in one task.

    Each task applies ``prepare``, if given, and then ``shrink`` to its rows. If the scan has many
    tasks, the results are merged by tree aggregation. ``schema`` describes the summaries.
    """
    limits = Limits.of(df)
    schema = schema or build_schema(df, df.columns)
    max_summary_bytes = 8 * limits.task_values

    def merge_partition(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        buffer = []
        for table in filter(len, tables):
            buffer = [shrink(concat([*buffer, table]))]
            if buffer[0].nbytes > max_summary_bytes:
                yield buffer.pop()
        yield from buffer

    n_partials = max(
        get_task_count(df.sparkSession, per_core=4), estimate_scan_tasks(df)
    )
    map_side_combine = (
        (lambda tables: merge_partition(map(prepare, tables)))
        if prepare
        else merge_partition
    )
    partials = map_partitions(df, map_side_combine, schema)
    while n_partials > limits.fan_in:
        n_partials = math.ceil(n_partials / limits.fan_in)
        salted_df = partials.withColumn("salt", spark_partition_id() % n_partials)
        partials = map_partitions(
            salted_df.repartition(*by, "salt").drop("salt"), merge_partition, schema
        )
    return partials


def finalize_summaries(
    partials: DataFrame,
    shrink: Kernel,
    by: Sequence[str] = (),
    finalize_fn: Kernel = lambda summary: summary,
    schema: StructType | None = None,
) -> DataFrame:
    """Merge each group's partial summaries and convert them to ``schema`` rows with ``finalize_fn``.

    ``shrink`` must keep groups in order of first appearance. ``finalize_fn`` receives batches of
    complete groups, which amortizes call overhead when there are many small groups.
    """
    schema = schema or partials.schema
    return map_whole_groups(
        partials, by, lambda summaries: [finalize_fn(summaries)], schema, shrink
    )


def sum_over_points(
    points: DataFrame, partial_sum_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray | None:
    """Sum ``partial_sum_fn`` over all batches of points, or return None if there are no points.

    ``partial_sum_fn`` must return a fixed-length array for any matrix of points.
    """

    def to_single_row_table(values: np.ndarray) -> pa.Table:
        return pa.table({"v": to_vector_array(values[None])})

    partials = combine(
        points.select("v"),
        lambda table: to_single_row_table(to_vector_matrix(table).sum(axis=0)),
        prepare=lambda table: to_single_row_table(
            partial_sum_fn(to_vector_matrix(table))
        ),
        schema=build_schema(points, [], "v array<double>"),
    ).toArrow()
    return to_vector_matrix(partials).sum(axis=0) if len(partials) else None


def count_and_mean(points: DataFrame) -> tuple[int, np.ndarray | None]:
    """Return the point count and mean of a vector DataFrame, clipping the mean on overflow."""
    sums = sum_over_points(
        points, lambda matrix: np.append(matrix.sum(axis=0), len(matrix))
    )
    return (
        (0, None)
        if sums is None
        else (int(sums[-1]), np.nan_to_num(sums[:-1] / sums[-1]))
    )
