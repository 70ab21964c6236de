"""Prefix sums over a distributed linked list (list ranking).

Each task contracts the sublists in its partition into single items. The contracted list is ranked
recursively, and the sums are then propagated back. To co-locate neighbours, each item is
partitioned by the smaller of its own hash and its successor's. This contracts a third of all links
per level, so the recursion depth is logarithmic and the total work is linear. Once the list fits in
one task, it is moved to a single partition for the final level.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, least, lit, xxhash64

from farspan.kernels.tables import with_columns
from farspan.limits import Limits
from farspan.plans.arrow import map_tables, build_schema
from farspan.plans.cluster import (
    MAX_TASKS,
    to_single_partition,
    materialize_with_metric,
)
from farspan.plans.joins import lookup_join


def prefix_sums(items: DataFrame, weights: Sequence[str], level: int = 0) -> DataFrame:
    """Return exclusive prefix sums of the integer ``weights`` for each ``item`` of a linked list.

    ``next`` holds an item's successor and is null for the last item. The first level uses the input
    partitioning, so the more neighbours are co-located, the fewer levels are needed. Raises an
    error if the links do not form a single list.
    """
    items = items.select("item", "next", *weights)
    prefix_cols = [f"before_{name}" for name in weights]
    added_ddl = ", ".join(f"{name} bigint" for name in ("head", *prefix_cols))
    schema = build_schema(items, items.columns, f"{added_ddl}, is_tail boolean")
    annotated = map_tables(
        items, lambda table: _contract_sublists(table, weights), schema
    )
    annotated, n_remaining_links = materialize_with_metric(
        annotated, count_if(col("is_tail") & isnotnull("next"))
    )

    local_sums = annotated.select("item", "head", *prefix_cols)
    totals = [
        (col(prefix_col) + col(name)).alias(name)
        for prefix_col, name in zip(prefix_cols, weights)
    ]
    sublists = annotated.filter("is_tail").select(
        col("head").alias("item"), "next", *totals
    )
    if not level:
        _validate_single_list(sublists)
    if not n_remaining_links:
        return local_sums.drop("head").toDF("item", *weights)

    rows_per_task = max(2, Limits.of(items).task_rows(2 * len(items.columns)))
    n_tasks = min(MAX_TASKS, math.ceil((n_remaining_links + 1) / rows_per_task))
    partition_key = least(*(xxhash64(lit(level), name) for name in ("item", "next")))
    partitioned = (
        sublists.repartition(n_tasks, partition_key)
        if n_tasks > 1
        else to_single_partition(sublists)
    )
    sublist_sums = prefix_sums(
        partitioned.sortWithinPartitions(partition_key), weights, level + 1
    )
    return lookup_join(
        local_sums, sublist_sums.toDF("head", *weights), ["head"]
    ).select("item", *totals)


def _validate_single_list(items: DataFrame) -> None:
    """Check that each link points to a distinct existing item and only one item has no ``next``."""
    endpoints = items.selectExpr("stack(2, item, 1, next, -1) AS (id, side)").filter(
        "id IS NOT NULL"
    )
    unmatched = (
        endpoints.groupBy("id").agg(F.sum("side").alias("side")).filter("side != 0")
    )
    if len(unmatched.head(2)) > 1:
        raise ValueError("the links do not form a single list")


def _contract_sublists(items: pa.Table, weights: Sequence[str]) -> pa.Table:
    """Add each item's sublist ``head``, its prefix sums within that sublist, and ``is_tail``."""
    successor = (
        pc.index_in(items["next"], items["item"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    linked = np.flatnonzero(successor >= 0)
    item_weights = np.column_stack([items[name].to_numpy() for name in weights])
    ancestor, local_sums = np.arange(len(items)), np.zeros(item_weights.shape, np.int64)
    ancestor[successor[linked]], local_sums[successor[linked]] = (
        linked,
        item_weights[linked],
    )
    is_head = np.bincount(successor[linked], minlength=len(items)) == 0

    for _ in range(len(items).bit_length() + 1):
        if is_head[ancestor].all():
            prefix_cols = {
                f"before_{name}": column for name, column in zip(weights, local_sums.T)
            }
            return with_columns(
                items,
                head=items["item"].take(ancestor),
                is_tail=successor < 0,
                **prefix_cols,
            )
        local_sums += local_sums[ancestor]
        ancestor = ancestor[ancestor]
    raise ValueError("the links form a cycle")
