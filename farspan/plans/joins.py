"""Skew-resistant lookup joins that keep hot keys from overloading a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from farspan.limits import Limits
from farspan.plans.broadcast import total_bytes_expr, total_bytes
from farspan.plans.cluster import (
    materialize_parquet,
    materialize_with_metric,
    get_task_count,
)

# Assumed width of a joined row, in numeric values, since rows may contain long text.
_JOINED_ROW_WIDTH = 100
# Target number of sampled rows for each task's share of a hot key.
_SAMPLED_PER_SHARE = 20
# Maximum salts per task. More would not distribute a key any more evenly.
_SALTS_PER_TASK = 8


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with few rows per key, sized once for reuse across joins."""

    table: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, lookup_df: DataFrame) -> "Lookup":
        """Wrap an already materialized table, or a subset of one, and compute its size."""
        return cls(lookup_df, total_bytes(lookup_df))

    @classmethod
    def store(cls, lookup_df: DataFrame) -> "Lookup":
        """Materialize a table and compute its size in the same pass."""
        return cls(*materialize_with_metric(lookup_df, total_bytes_expr(lookup_df)))

    def renamed(self, *names: str) -> "Lookup":
        """Return a copy with the columns renamed to ``names``."""
        return Lookup(self.table.toDF(*names), self.n_bytes)

    def attach_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``df``, whose join keys may be arbitrarily skewed, to the lookup table.

        The table is broadcast if it fits the broadcast limit. Otherwise a shuffle join is used and
        hot keys are salted. Hot keys are detected by sampling, which affects only partitioning.
        Join keys must be of bounded size, such as numbers or digests.
        """
        if self.n_bytes <= Limits.of(df).broadcast_bytes:
            return df.join(broadcast(self.table), list(on), how)
        return _salted_join(df, self.table, list(on), how)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize ``lookup_df`` and join ``df`` to it; see ``Lookup.attach_to``."""
    return Lookup.store(lookup_df).attach_to(df, on, how)


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str
) -> DataFrame:
    hot_keys, bucket_cols = _find_hot_keys(df, on)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.withColumns(bucket_cols).join(
            broadcast(hot_keys), list(bucket_cols) or on, "left"
        )
        return joined_df.withColumn("salt", salt).drop("n_salts", *bucket_cols)

    n_salts = coalesce("n_salts", lit(1))
    row_hash = xxhash64(spark_partition_id(), *_get_scalar_columns(df))
    salted_df = with_salt(df, pmod(row_hash, n_salts))
    replicated_df = with_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted_df.join(replicated_df.hint("merge"), [*on, "salt"], how).drop("salt")


def _find_hot_keys(df: DataFrame, on: list[str]) -> tuple[DataFrame, dict[str, Column]]:
    """Return a broadcastable table of ``n_salts`` per hot key, and any columns needed to join it.

    If there are too many hot keys to broadcast, they are hashed into buckets, each taking the
    largest ``n_salts`` of its keys. The returned dict then holds the bucket column expression.
    """
    limits = Limits.of(df)
    rows_per_task = limits.task_rows(_JOINED_ROW_WIDTH)
    fraction = min(1.0, _SAMPLED_PER_SHARE / rows_per_task)
    max_salts = lit(_SALTS_PER_TASK * get_task_count(df.sparkSession))
    n_salts = least(ceil(count("*") / (fraction * rows_per_task)), max_salts).alias(
        "n_salts"
    )
    salt_counts = (
        df.select(*on)
        .sample(fraction, 0)
        .groupBy(*on)
        .agg(n_salts)
        .filter("n_salts > 1")
    )
    hot_keys = Lookup.store(salt_counts)
    if hot_keys.n_bytes <= limits.broadcast_bytes:
        return hot_keys.table, {}
    join_keys = (col(name).try_cast(df.schema[name].dataType) for name in on)
    bucket = pmod(xxhash64(*join_keys), lit(limits.broadcast_rows(2)))
    hot_buckets = hot_keys.table.groupBy(bucket.alias("hot_slot")).agg(
        F.max("n_salts").alias("n_salts")
    )
    return materialize_parquet(hot_buckets), {"hot_slot": bucket}


def _get_scalar_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if "<" not in dtype]
