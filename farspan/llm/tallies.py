"""Aggregate partial counts of 64-bit hashes across senders and return the totals to each sender.

Partial counts are shuffled as compressed arrays, one record per sender and *shard* (a hash range).
Shuffling one row per hash would use several times the disk space. With many senders or shards, this
becomes a tree aggregation: each intermediate task, or *relay*, merges the records of a subset of
senders and splits them into finer shards. This keeps records large enough to compress well and
bounds each task's fan-in, even for hot keys.
"""

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from farspan.kernels.tables import mark_run_starts
from farspan.llm.batches import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    factorize_hashes,
)
from farspan.plans.cluster import MAX_TASKS, materialize_parquet

PARTIAL_COUNTS_SCHEMA = (
    "sender bigint, shard bigint, keys binary, training binary, deleted binary"
)
_TOTALS_SCHEMA = (
    "sender bigint, shard bigint, training binary, deleted binary, n_distinct bigint"
)


class Route(NamedTuple):
    """An aggregation plan: per level, a task merges about ``fan_in`` records into ``fan_out``."""

    n_levels: int
    fan_in: int
    fan_out: int

    @classmethod
    def of(cls, n_senders: int, n_shards: int, max_fan: int) -> "Route":
        """Return the shallowest plan whose fan-in and fan-out are at most ``max_fan``."""
        n_levels = math.ceil(math.log(max(2, n_senders, n_shards), max_fan))
        branching_factors = (
            math.ceil(max(1, n) ** (1 / n_levels)) for n in (n_senders, n_shards)
        )
        return cls(n_levels, *branching_factors)

    def grouped(self, df: DataFrame, *keys: str) -> GroupedData:
        """Group using as many partitions as shards, so task size does not grow with the corpus."""
        return df.repartition(
            min(MAX_TASKS, self.fan_out**self.n_levels), *keys
        ).groupBy(*keys)


class PartialCounts(NamedTuple):
    """Sorted hashes with their counts in all training documents and in deleted documents."""

    keys: np.ndarray
    training: np.ndarray
    deleted: np.ndarray

    def split(self, sender: int, n_shards: int) -> Iterator[dict]:
        """Yield one ``PARTIAL_COUNTS_SCHEMA`` row per non-empty shard."""
        shards = (self.keys >> 32) * n_shards >> 32
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(shards)), len(shards)]
        ):
            yield {
                "sender": sender,
                "shard": int(shards[start]),
                "keys": pack_deltas(self.keys[start:end]),
                "training": pack_ints(self.training[start:end]),
                "deleted": pack_ints(self.deleted[start:end]),
            }


def aggregate_partial_counts(
    partial_counts: DataFrame, route: Route, level: int = 1
) -> DataFrame:
    """Compute and materialize the global totals for each row of ``partial_counts``.

    The input must be split into ``route.fan_out`` shards. Totals are aligned with the keys of their
    input row. ``deleted`` totals are returned only for keys where the sender's own ``deleted``
    count is nonzero. ``n_distinct`` sums to the number of distinct training keys.
    """
    partial_schema = ddl_to_arrow_schema(PARTIAL_COUNTS_SCHEMA)
    total_schema = ddl_to_arrow_schema(_TOTALS_SCHEMA)

    def compute_totals(partials: pa.Table) -> pa.Table:
        merged, key_indices = _merge_partial_counts(partials)
        n_distinct = np.count_nonzero(merged.training)
        return pa.table(
            _build_sender_totals(partials, key_indices, *merged[1:], n_distinct),
            total_schema,
        )

    def merge_and_reshard(partials: pa.Table) -> pa.Table:
        relay = partials["relay"][0].as_py()
        n_shards = route.fan_out ** (level + 1)
        return pa.Table.from_pylist(
            list(_merge_partial_counts(partials)[0].split(relay, n_shards)),
            partial_schema,
        )

    def propagate_totals(partials: pa.Table, relay_totals: pa.Table) -> pa.Table:
        key_indices = _merge_partial_counts(partials)[1]
        n_distinct = relay_totals["n_distinct"].to_numpy().sum()
        return pa.table(
            _build_sender_totals(
                partials, key_indices, *align_totals(relay_totals), n_distinct
            ),
            total_schema,
        )

    if level == route.n_levels:
        return materialize_parquet(
            route.grouped(partial_counts, "shard").applyInArrow(
                compute_totals, _TOTALS_SCHEMA
            )
        )
    n_relays = route.fan_in ** (route.n_levels - level)
    relays = partial_counts.withColumn("relay", pmod(xxhash64("sender"), lit(n_relays)))
    relays = route.grouped(relays, "relay", "shard")
    relay_totals = aggregate_partial_counts(
        relays.applyInArrow(merge_and_reshard, PARTIAL_COUNTS_SCHEMA), route, level + 1
    )
    relay_totals = relay_totals.withColumn("parent", expr(f"shard div {route.fan_out}"))
    cogrouped = relays.cogroup(route.grouped(relay_totals, "sender", "parent"))
    return materialize_parquet(cogrouped.applyInArrow(propagate_totals, _TOTALS_SCHEMA))


def align_totals(totals: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return one sender's training and deleted totals across all shards, in key order."""
    totals = totals.sort_by("shard")
    return _unpack_column(totals["training"]), _unpack_column(totals["deleted"])


def pack_ints(values: np.ndarray) -> bytes:
    """Compress non-negative integers, split into byte planes so small values compress better."""
    downcast = values.astype(np.min_scalar_type(values.max()))
    planes = downcast.view(np.uint8).reshape(len(downcast), -1).T.copy()
    return bytes([downcast.itemsize]) + zstandard.compress(planes.tobytes(), 1)


def pack_deltas(values: np.ndarray) -> bytes:
    """Delta-encode and compress ascending integers. Decode with ``unpack_ints`` and ``cumsum``."""
    return pack_ints(np.diff(values, prepend=np.uint64(0)))


def unpack_ints(packed: pa.Scalar) -> np.ndarray:
    """Decode integers compressed by ``pack_ints``."""
    data = packed.as_py()
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return np.stack(planes, axis=1).view(f"u{data[0]}").ravel()


def _unpack_column(column: pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([unpack_ints(packed) for packed in column]).astype(np.int64)


def _merge_partial_counts(partials: pa.Table) -> tuple[PartialCounts, list[np.ndarray]]:
    """Return the counts summed by key, and the indices of each input row's keys in that result."""
    keys = [unpack_ints(packed).cumsum() for packed in partials["keys"]]
    distinct_keys, key_indices = factorize_hashes(np.concatenate(keys))
    sums = (
        np.bincount(key_indices, _unpack_column(partials[name]))
        for name in ("training", "deleted")
    )
    splits = lengths_to_offsets(list(map(len, keys)))[1:-1]
    return PartialCounts(
        distinct_keys, *(counts.astype(np.int64) for counts in sums)
    ), np.split(key_indices, splits)


def _build_sender_totals(
    partials: pa.Table,
    key_indices: list[np.ndarray],
    training: np.ndarray,
    deleted: np.ndarray,
    n_distinct: int,
) -> dict:
    deleted_masks = [unpack_ints(packed) > 0 for packed in partials["deleted"]]
    return {
        "sender": partials["sender"],
        "shard": partials["shard"],
        "training": [pack_ints(training[indices]) for indices in key_indices],
        "deleted": [
            pack_ints(deleted[indices] * mask)
            for indices, mask in zip(key_indices, deleted_masks)
        ],
        "n_distinct": [n_distinct] + [0] * (len(partials) - 1),
    }
