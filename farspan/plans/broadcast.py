"""Size-checked broadcast and collect helpers."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    substring,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from farspan.limits import Limits
from farspan.plans.arrow import create_local_df
from farspan.plans.cluster import cached, checkpoint_df, materialize_parquet
from farspan.points import dimension

# Strings under this many characters (up to four bytes each) can be collected without a size scan.
_SHORT_STRING_THRESHOLD = 512


def row_width(df: DataFrame) -> int:
    """Return the number of values per row, counting each coordinate of ``v``."""
    return len(df.columns) + (dimension(df) - 1 if "v" in df.columns else 0)


def total_bytes_expr(df: DataFrame) -> Column:
    """Build an aggregate expression for the size in bytes of all values in ``df``."""
    return F.sum(
        sum(_value_bytes_expr(col(field.name), field.dataType) for field in df.schema)
    )


def total_bytes(df: DataFrame) -> int:
    """Return the size in bytes of all values in ``df``, computed on the executors."""
    return df.agg(total_bytes_expr(df)).first()[0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the size of ``df`` in bytes is within the broadcast limit."""
    return total_bytes(df) <= Limits.of(df).broadcast_bytes


def collect_if_small(df: DataFrame) -> pa.Table | None:
    """Collect ``df`` if it is within the broadcast limit; otherwise return None.

    The row count bounds the size of numeric and vector columns. Strings are measured on the
    executors first, unless a truncated preview shows that they are few and short.
    """
    limits, width = Limits.of(df), row_width(df)
    if string_cols := [name for name, dtype in df.dtypes if dtype == "string"]:
        preview_limit = limits.broadcast_values // (
            width + len(string_cols) * _SHORT_STRING_THRESHOLD // 2
        )
        truncated = df.withColumns(
            {name: substring(name, 1, _SHORT_STRING_THRESHOLD) for name in string_cols}
        )
        preview = truncated.limit(preview_limit).toArrow()
        max_length = max(
            pc.max(pc.utf8_length(preview[name])).as_py() or 0 for name in string_cols
        )
        if len(preview) < preview_limit and max_length < _SHORT_STRING_THRESHOLD:
            return preview
        if not fits_broadcast(df):
            return None
    max_rows = limits.broadcast_rows(width)
    rows = df.limit(max_rows + 1).toArrow()
    return rows if len(rows) <= max_rows else None


def collect_or_store(df: DataFrame, max_rows: int) -> pa.Table | DataFrame:
    """Compute ``df`` once: collect it if within ``max_rows`` rows, otherwise write to Parquet."""
    with cached(df) as cached_df:
        rows = cached_df.limit(max_rows + 1).toArrow()
        return rows if len(rows) <= max_rows else materialize_parquet(cached_df)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for reuse, as a local DataFrame if small or a checkpoint otherwise."""
    rows = collect_if_small(df)
    return (
        checkpoint_df(df)
        if rows is None
        else create_local_df(df.sparkSession, rows, df.schema)
    )


def prepare_join_side(df: DataFrame) -> DataFrame | None:
    """Compute the smaller side of a join once: broadcast if small, checkpointed if not.

    Returns None if there are no rows, so that the caller can skip the join.
    """
    rows = collect_if_small(df)
    if rows is None:
        return checkpoint_df(df)
    return (
        broadcast(create_local_df(df.sparkSession, rows, df.schema))
        if len(rows)
        else None
    )


def _value_bytes_expr(value: Column, dtype: DataType) -> Column:
    """Estimate the size of ``value``: eight bytes per scalar, plus string and binary lengths."""
    zero = lit(0).cast("bigint")
    if isinstance(dtype, StructType):
        return sum(
            (_value_bytes_expr(value[field.name], field.dataType) for field in dtype),
            zero,
        )
    if isinstance(dtype, ArrayType):
        array_bytes = aggregate(
            value, zero, lambda acc, x: acc + _value_bytes_expr(x, dtype.elementType)
        )
        return coalesce(array_bytes, zero)
    payload_bytes = (
        octet_length(value) if isinstance(dtype, StringType | BinaryType) else zero
    )
    return 8 + coalesce(payload_bytes, zero)
