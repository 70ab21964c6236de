"""Lag, lead and cumulative aggregates over groups of any size."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asc,
    desc,
    inline,
    lag,
    lead,
    lit,
    spark_partition_id,
    struct,
)

from farspan.limits import Limits
from farspan.plans.cluster import checkpoint_df, materialize_parquet, get_task_count
from farspan.plans.groups import null_safe_join, find_large_groups


@dataclass(frozen=True)
class Stretches:
    """Ordered groups, with those too large for one task split into ranges numbered by ``stretch``."""

    table: DataFrame
    by: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order_by: Sequence[str],
        max_rows: int,
        size_bound: int | None = None,
    ) -> "Stretches":
        """Range-partition groups larger than ``max_rows``. Ties in ``order_by`` stay in one range.

        ``size_bound`` is a known upper bound on group size, which may avoid counting rows.
        """
        large_groups = find_large_groups(df, by, max_rows, size_bound)
        if large_groups is None:
            return cls(df, by, order_by)
        n_rows = large_groups.agg(F.sum("group_rows")).first()[0]
        n_ranges = max(
            get_task_count(df.sparkSession), n_rows // Limits.of(df).task_values
        )
        partitioned_df = null_safe_join(
            df, large_groups, by, "semi"
        ).repartitionByRange(n_ranges, *by, *order_by)
        # Range bounds are sampled, so materialize the rows to give all readers the same ranges.
        large_df = materialize_parquet(
            partitioned_df.withColumn("stretch", spark_partition_id())
        )
        small_df = null_safe_join(df, large_groups, by, "anti")
        return cls(
            large_df.unionByName(small_df, allowMissingColumns=True), by, order_by
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows and any added columns, without the internal ``stretch`` column."""
        return self.table.drop("stretch")

    def running(
        self, agg_fn: Callable[[str], Column], **columns: Column
    ) -> "Stretches":
        """Add each of ``columns``, aggregated over its group up to and including the current row.

        ``agg_fn`` must be able to merge its own partial results, as sum, min and XOR can.
        """
        return self._folded(agg_fn, columns, asc, last=0)

    def remaining(
        self, agg_fn: Callable[[str], Column], **columns: Column
    ) -> "Stretches":
        """Like ``running``, but aggregate the following rows. Each group's last row gets nulls."""
        return self._folded(agg_fn, columns, desc, last=-1)

    def _folded(
        self,
        agg_fn: Callable[[str], Column],
        columns: dict[str, Column],
        sort_direction: Callable[[str], Column],
        last: int,
    ) -> "Stretches":
        input_df = self.table.withColumns(columns)
        by = list(self.by)
        sort_exprs = [sort_direction(name) for name in self.order]

        def aggregate_window(
            df: DataFrame, keys: list[str], order_by: list[Column], last: int
        ) -> DataFrame:
            window = Window.partitionBy(*keys).orderBy(*order_by)
            window = window.rowsBetween(Window.unboundedPreceding, last)
            return df.withColumns({name: agg_fn(name).over(window) for name in columns})

        if "stretch" not in input_df.columns:
            return replace(self, table=aggregate_window(input_df, by, sort_exprs, last))
        # Prepend one row to each range that holds the aggregate of all preceding ranges.
        grouped = input_df.filter("stretch IS NOT NULL").groupBy(*by, "stretch")
        range_totals = grouped.agg(*(agg_fn(name).alias(name) for name in columns))
        prefix_totals = aggregate_window(
            range_totals, by, [sort_direction("stretch")], last=-1
        )
        padded_df = input_df.withColumn("own", lit(True)).unionByName(
            prefix_totals, allowMissingColumns=True
        )
        cumulative_df = aggregate_window(
            padded_df, [*by, "stretch"], [asc("own"), *sort_exprs], last
        )
        return replace(self, table=cumulative_df.filter("own").drop("own"))


def with_adjacent_rows(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``before`` and ``after`` structs holding the previous and next row in the group, or null.

    Rows are deduplicated, after which ``order_by`` must be unique within each group. Small groups
    need one shuffle and a window. Groups too large for one task are range-partitioned.
    """
    fields = [*order_by, *(name for name in df.columns if name not in (*by, *order_by))]
    large_groups = find_large_groups(df, by, Limits.of(df).task_rows(len(df.columns)))
    small_df = (
        df if large_groups is None else null_safe_join(df, large_groups, by, "anti")
    )
    windowed_df = _with_lag_lead(
        small_df.repartition(*by).distinct(), by, order_by, fields
    )
    if large_groups is None:
        return windowed_df
    large_df = null_safe_join(df, large_groups, by, "semi").distinct()
    return windowed_df.unionByName(
        _with_lag_lead_by_range(large_df, by, order_by, fields)
    )


def _with_lag_lead(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], fields: list[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    row_struct = struct(*fields)
    prev_row = lag(row_struct).over(window)
    next_row = lead(row_struct).over(window)
    return df.withColumns({"before": prev_row, "after": next_row})


def _with_lag_lead_by_range(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str], fields: list[str]
) -> DataFrame:
    """Compute lag and lead per range, padding each with the boundary rows of adjacent ranges."""
    # Range bounds are sampled, so checkpoint to give both readers the same ranges.
    partitioned_df = df.repartitionByRange(
        get_task_count(df.sparkSession), *by, *order_by
    )
    ranges_df = checkpoint_df(partitioned_df.withColumn("range", spark_partition_id()))
    keys = [*by, "range"]
    row_struct = struct(*fields)

    range_bounds = ranges_df.groupBy(*keys).agg(
        F.min(row_struct).alias("first"), F.max(row_struct).alias("last")
    )
    range_window = Window.partitionBy(*by).orderBy("range")
    neighbors = array_compact(
        array(lag("last").over(range_window), lead("first").over(range_window))
    )
    boundary_rows = range_bounds.withColumn("beside", neighbors).select(
        *keys, inline("beside")
    )

    padded_df = ranges_df.withColumn("own", lit(True)).unionByName(
        boundary_rows, allowMissingColumns=True
    )
    return (
        _with_lag_lead(padded_df, keys, order_by, fields)
        .filter("own")
        .drop("range", "own")
    )
