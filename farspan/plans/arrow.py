"""Apply Arrow table functions to partitions and groups."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farspan.kernels.tables import (
    concat,
    factorize_groups,
    mark_run_starts,
    with_columns,
)
from farspan.limits import Limits
from farspan.plans.cluster import to_single_partition

Kernel = Callable[[pa.Table], pa.Table]

# Number of output rows to buffer before sending them back to the JVM.
_OUTPUT_ROWS = 10_000


def build_schema(
    df: DataFrame, columns: Sequence[str], extra_ddl: str = ""
) -> StructType:
    """Build a schema from ``columns`` of ``df``, followed by the fields in ``extra_ddl``."""
    source_schema = df.schema
    extra_fields = StructType.fromDDL(extra_ddl).fields if extra_ddl else []
    return StructType(
        [source_schema[name] for name in columns] + extra_fields
    ).toNullable()


def create_local_df(
    spark: SparkSession, rows: pa.Table | Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame that Spark can scan without starting a Python worker."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema.toNullable())
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    return spark.createDataFrame(
        _cast_to_schema(rows, arrow_schema).combine_chunks(), schema.toNullable()
    )


def map_partitions(
    df: DataFrame,
    work: Callable[[Iterator[pa.Table]], Iterable[pa.Table]],
    schema: StructType,
) -> DataFrame:
    """Apply ``work`` to each partition, which it receives as non-empty tables of bounded size."""
    arrow_schema = to_arrow_schema(schema)
    buffer_limit = 8 * Limits.of(df).task_values

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in work(_buffer_batches(batches, buffer_limit)):
            yield from _cast_to_schema(table, arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_tables(df: DataFrame, work: Kernel, schema: StructType) -> DataFrame:
    """Apply ``work`` to all rows, one non-empty table of bounded size at a time."""
    return map_partitions(df, lambda tables: map(work, tables), schema)


def map_whole_groups(
    df: DataFrame,
    by: Sequence[str],
    work: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType,
    combiner: Kernel = lambda table: table,
    dealt: bool = False,
) -> DataFrame:
    """Shuffle by group key and apply ``work`` to tables that each hold many complete groups.

    The caller must either bound the group sizes or pass a ``combiner`` that reduces groups
    incrementally and preserves their order. Set ``dealt`` to skip the shuffle if each group is
    already in a single partition.
    """

    def process_partition(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        pending = []
        for table in tables:
            rows = combiner(concat([*pending, table]))
            codes = factorize_groups(rows, by)
            last_group_start = np.searchsorted(codes, codes[-1])
            if last_group_start:
                yield from work(rows[:last_group_start])
            pending = [rows[last_group_start:]]
        for rows in pending:
            yield from work(rows)

    if not dealt:
        df = df.repartition(*by) if by else to_single_partition(df)
    return map_partitions(
        df.sortWithinPartitions(*by) if by else df, process_partition, schema
    )


def map_groups(
    df: DataFrame,
    by: Sequence[str],
    work: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType,
    dealt: bool = False,
) -> DataFrame:
    """Apply ``work`` to each group and add the group keys. The caller must bound group sizes.

    Unlike ``applyInArrow``, this transfers many small groups to and from Python in one batch.
    """
    keys = [name for name in by if name in schema.names]

    def process_groups(groups: pa.Table) -> Iterator[pa.Table]:
        def concat_with_keys(results: list[tuple[int, pa.Table]]) -> pa.Table:
            starts, tables = zip(*results)
            key_indices = np.repeat(starts, list(map(len, tables)))
            return with_columns(
                concat(tables), **{key: groups[key].take(key_indices) for key in keys}
            )

        group_starts = np.flatnonzero(
            mark_run_starts(factorize_groups(groups, by))
        ).tolist()
        buffer, n_buffered = [], 0
        for start, end in pairwise([*group_starts, len(groups)]):
            for table in work(groups[start:end]):
                buffer.append((start, table))
                n_buffered += len(table)
                if n_buffered >= _OUTPUT_ROWS:
                    yield concat_with_keys(buffer)
                    buffer, n_buffered = [], 0
        if buffer:
            yield concat_with_keys(buffer)

    return map_whole_groups(df, by, process_groups, schema, dealt=dealt)


def _buffer_batches(
    batches: Iterator[pa.RecordBatch], buffer_limit: int
) -> Iterator[pa.Table]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= buffer_limit:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _cast_to_schema(table: pa.Table, arrow_schema: pa.Schema) -> pa.Table:
    table = table.select(arrow_schema.names)
    return table if table.schema.equals(arrow_schema) else table.cast(arrow_schema)
