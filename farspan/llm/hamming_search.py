"""Exact nearest-neighbour search over binary codes using incremental multi-index hashing.

Codes are split into m segments, each with its own hash table. A code within distance m (r + 1) - 1
of a query differs from it by at most r bits in some segment. The tables are therefore probed at
radius 0, 1, 2 and so on, and a query finishes once its k-th verified distance is within that bound.
See Norouzi, Punjani and Fleet, "Fast Exact Search in Hamming Space with Multi-Index Hashing", 2014.

Each table is partitioned into cells by the leading bits of its segment, and oversized cells are
split into blocks. The index is shuffled once and cached. At each radius only the queries are
shuffled, to the cells within that radius. A cell is replicated only if it receives too many queries
for one task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from farspan.kernels.tables import concat, run_positions
from farspan.limits import Limits, require_positive
from farspan.llm.batches import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    derive_columns,
    to_utf8_buffer,
)
from farspan.plans.arrow import map_partitions, build_schema
from farspan.plans.cluster import (
    MAX_TASKS,
    cached,
    materialize_parquet,
    materialize_with_metric,
    get_task_count,
)
from farspan.plans.joins import Lookup, lookup_join

# Number of probes or query-row pairs that a task processes per batch.
_STEP_PAIRS = 1 << 20
# Number of queries whose bits are unpacked per batch.
_STEP_QUERIES = 1 << 16
_BLOCK = ["cell", "block"]
_HITS = "code binary, id bigint, distance int"


@dataclass(frozen=True)
class _Layout:
    """The bit width of each segment, and the number of leading bits that determine its cell."""

    widths: tuple[int, ...]
    cell_bits: int

    @classmethod
    def of(cls, n_bits: int, n_rows: int, rows_per_cell: int) -> "_Layout":
        """Choose segments of about log2(n) bits, so that each probe matches about one row."""
        n_segments = math.ceil(n_bits / max(4, round(math.log2(n_rows))))
        widths = tuple(map(len, np.array_split(range(n_bits), n_segments)))
        return cls(
            widths, min(widths[-1], ((n_rows - 1) // rows_per_cell).bit_length())
        )

    def segments(self, codes: pa.ChunkedArray) -> np.ndarray:
        """Return a matrix of segment values with one row per code."""
        bits = np.unpackbits(to_utf8_buffer(codes.combine_chunks())[0]).reshape(
            -1, sum(self.widths)
        )
        parts = np.split(bits, np.cumsum(self.widths[:-1], dtype=int), axis=1)
        return np.stack(
            [part @ (1 << np.arange(part.shape[1])[::-1]) for part in parts], axis=1
        )

    def cells(self, segments: np.ndarray) -> np.ndarray:
        """Return each segment value's cell id: the segment index followed by its leading bits."""
        prefixes = segments >> (np.array(self.widths) - self.cell_bits)
        return np.arange(len(self.widths)) << self.cell_bits | prefixes


@dataclass(frozen=True)
class _Index:
    """Rows of ``cell, block, id, code`` in ``n_tasks`` partitions, and each cell's ``n_blocks``."""

    layout: _Layout
    rows: DataFrame
    cells: Lookup
    n_tasks: int

    @classmethod
    def of(cls, codes: DataFrame, n_bits: int, n_codes: int) -> "_Index":
        limits = Limits.of(codes)
        layout = _Layout.of(n_bits, n_codes, 4 * limits.tile_rows)
        with_cells = materialize_parquet(_explode_to_cells(codes, layout, 0))
        n_blocks = ceil(count("*") / (8 * limits.tile_rows)).alias("n_blocks")
        cells = Lookup.store(with_cells.groupBy("cell").agg(n_blocks))
        block = pmod(xxhash64("id", "code"), "n_blocks").alias("block")
        rows = cells.attach_to(with_cells, ["cell"]).select("cell", block, "id", "code")
        n_tasks_by_size = min(
            MAX_TASKS, n_codes * len(layout.widths) // limits.task_values
        )
        n_tasks = max(get_task_count(codes.sparkSession), n_tasks_by_size)
        partitioned = rows.repartition(n_tasks, *_BLOCK).sortWithinPartitions(*_BLOCK)
        return cls(layout, partitioned, cells, n_tasks)


def encode_sign_bits(points: DataFrame) -> DataFrame:
    """Encode ``id, v`` rows as ``id, code``, with one bit per coordinate, set if it is positive.

    Null and NaN coordinates encode as 0. Each code is zero-padded to whole bytes, regardless of
    the lengths of other vectors. A null or empty vector yields an empty code.
    """

    def pack_signs(vectors: pa.Array) -> dict:
        is_positive = vectors.flatten().to_numpy(zero_copy_only=False) > 0
        ends = vectors.value_lengths().fill_null(0).to_numpy().cumsum()
        return {
            "code": [
                np.packbits(bits).tobytes() for bits in np.split(is_positive, ends[:-1])
            ]
        }

    return derive_columns(points.select("id", "v"), "v", pack_signs, "code binary")


def find_nearest_codes(queries: DataFrame, codes: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rnk, id, distance`` for the exact ``k`` nearest ``codes`` to each query.

    Both inputs have ``id bigint, code binary``. Ties go to the smaller id, ranks are zero-based,
    and a query that is also in ``codes`` matches itself. Rows with a null id or a null or empty
    code are dropped, and the rest are deduplicated. Other columns are ignored, and the result is
    empty if either input is. Raises ``ValueError`` if codes differ in length.
    """
    require_positive(k=k)
    queries, codes = (
        df.select("id", "code").filter("id IS NOT NULL AND length(code) > 0").distinct()
        for df in (queries, codes)
    )
    # Equal codes tie for every query, so only the k smallest ids per code can appear in a result.
    rows = materialize_parquet(
        _top_k_per_code(codes.withColumn("distance", lit(0)), k).drop("rnk")
    )
    queries = materialize_parquet(queries.withColumnRenamed("id", "query_id"))
    lengths = (
        rows.select("code")
        .union(queries.select("code"))
        .select(length("code").alias("n"))
    )
    min_length, max_length = lengths.agg(F.min("n"), F.max("n")).first()
    if min_length != max_length:
        raise ValueError(
            f"codes must be of one length, got {min_length} to {max_length} bytes"
        )

    hits = _search(queries.select("code").distinct(), rows, k, 8 * (max_length or 0))
    return lookup_join(queries, hits, ["code"]).select(
        "query_id", "rnk", "id", "distance"
    )


def _search(pending: DataFrame, rows: DataFrame, k: int, n_bits: int) -> DataFrame:
    """Return the top ``k`` hits for each distinct query code as ``code, id, distance, rnk``."""
    n_rows = rows.count()
    hits = _top_k_per_code(rows.limit(0), k)
    if not n_rows:
        return hits
    index = _Index.of(rows.drop("distance"), n_bits, n_rows)
    widths = index.layout.widths
    pending, n_pending = materialize_with_metric(
        pending.withColumn("bound", lit(n_bits)), count("*")
    )

    with cached(index.rows):
        # Spark only uses the partitioning of a cached DataFrame once it is materialized.
        index.rows.count()
        for radius in range(min(widths) + 1):
            if not n_pending:
                break
            new_hits = _probed(index, pending, n_pending, radius, k)
            hits = materialize_parquet(
                _top_k_per_code(hits.drop("rnk").unionByName(new_hits), k)
            )
            kth_hits = hits.filter(col("rnk") == min(k, n_rows) - 1).select(
                "code", "distance"
            )
            bound = coalesce("distance", "bound").alias("bound")
            with_bounds = pending.join(kth_hits, "code", "left").select("code", bound)
            still_pending = with_bounds.filter(
                col("bound") >= len(widths) * (radius + 1)
            )
            pending, n_pending = materialize_with_metric(still_pending, count("*"))
    return hits


def _top_k_per_code(hits: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` rows per code. Spark applies the limit map-side, before the shuffle."""
    rank = row_number().over(Window.partitionBy("code").orderBy("distance", "id"))
    top_k = hits.withColumn("rnk", rank).filter(col("rnk") <= k)
    return top_k.withColumn("rnk", col("rnk") - 1)


def _bit_flip_masks(n_bits: int, n_flipped: int) -> np.ndarray:
    """Return all masks of width ``n_bits`` with exactly ``n_flipped`` bits set."""
    return np.fromiter(
        map(sum, combinations([1 << i for i in range(n_bits)], n_flipped)), np.int64
    )


def _explode_to_cells(df: DataFrame, layout: _Layout, radius: int) -> DataFrame:
    """Replicate each row for every ``cell`` within ``radius`` of one of its segments."""

    def explode_partition(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        flip_masks = np.concatenate(
            [_bit_flip_masks(layout.cell_bits, n) for n in range(radius + 1)]
        )
        n_copies = len(layout.widths) * len(flip_masks)
        batch_size = max(1, _STEP_PAIRS // n_copies)
        for table in tables:
            for start in range(0, len(table), batch_size):
                rows = table[start : start + batch_size]
                cells = (
                    layout.cells(layout.segments(rows["code"]))[:, :, None] ^ flip_masks
                )
                copies = rows.take(np.repeat(np.arange(len(rows)), n_copies))
                yield copies.append_column("cell", pa.array(cells.ravel()))

    return map_partitions(
        df, explode_partition, build_schema(df, df.columns, "cell bigint")
    )


def _probed(
    index: _Index, queries: DataFrame, n_queries: int, radius: int, k: int
) -> DataFrame:
    """Return each query's top ``k`` hits per block, among the rows first matched at ``radius``.

    To handle skew, queries to a hot cell are salted with a ``lane`` column. Lane 0 uses the cached
    index, and the cell is replicated for each other lane.
    """
    layout = index.layout
    limits = Limits.of(queries)
    schema = ddl_to_arrow_schema(_HITS)

    def probe_block(query_rows: pa.Table, index_rows: pa.Table) -> pa.Table:
        starts = range(0, len(query_rows) if len(index_rows) else 0, _STEP_QUERIES)
        batches = (query_rows[start : start + _STEP_QUERIES] for start in starts)
        hit_tables = [
            hits
            for batch in batches
            for hits in _find_top_hits(batch, index_rows, layout, radius, k)
        ]
        return concat([schema.empty_table(), *hit_tables]).cast(schema)

    def cogroup_and_probe(
        query_df: DataFrame, index_df: DataFrame, keys: list[str]
    ) -> DataFrame:
        partitioned = query_df.select(*keys, "code", "bound").repartition(
            index.n_tasks, *keys
        )
        return (
            partitioned.groupBy(*keys)
            .cogroup(index_df.groupBy(*keys))
            .applyInArrow(probe_block, _HITS)
        )

    cell_probes = index.cells.attach_to(
        _explode_to_cells(queries, layout, radius), ["cell"]
    )
    block_probes = cell_probes.withColumn(
        "block", expr("explode(sequence(0, n_blocks - 1))")
    )
    if n_queries <= limits.tile_rows:
        return cogroup_and_probe(block_probes, index.rows, _BLOCK)
    # A query may have to scan every row of a multi-block cell, so allow fewer queries per task.
    capacity = when(col("n_blocks") > 1, limits.tile_rows).otherwise(
        limits.task_rows(3)
    )
    lane_counts = cell_probes.groupBy("cell", "n_blocks").agg(
        ceil(count("*") / capacity).alias("n_lanes")
    )
    hot_cells = Lookup.store(lane_counts.filter("n_lanes > 1").drop("n_blocks"))
    if not hot_cells.n_bytes:
        return cogroup_and_probe(block_probes, index.rows, _BLOCK)

    salt = expr("pmod(xxhash64(code), coalesce(n_lanes, 1))")
    salted_keys = [*_BLOCK, "lane"]
    salted = hot_cells.attach_to(block_probes, ["cell"], "left").withColumn(
        "lane", salt
    )
    replicas = hot_cells.attach_to(index.rows, ["cell"])
    replicas = replicas.withColumn(
        "lane", expr("explode(sequence(1, n_lanes - 1))")
    ).drop("n_lanes")
    replica_hits = cogroup_and_probe(
        salted.filter("lane > 0"),
        replicas.repartition(index.n_tasks, *salted_keys),
        salted_keys,
    )
    return cogroup_and_probe(salted.filter("lane = 0"), index.rows, _BLOCK).union(
        replica_hits
    )


def _find_top_hits(
    queries: pa.Table, rows: pa.Table, layout: _Layout, radius: int, k: int
) -> Iterator[pa.Table]:
    segment = rows["cell"][0].as_py() >> layout.cell_bits
    query_segments = layout.segments(queries["code"])
    row_segments = layout.segments(rows["code"])
    ids = rows["id"].to_numpy()
    bounds = queries["bound"].to_numpy()
    suffix_bits = layout.widths[segment] - layout.cell_bits
    for query_idx, row_idx in _find_pairs_at_radius(
        query_segments[:, segment], row_segments[:, segment], suffix_bits, radius
    ):
        segment_distances = np.bitwise_count(
            query_segments[query_idx] ^ row_segments[row_idx]
        )
        distance = segment_distances.sum(axis=1, dtype=np.int32)
        # Emit each pair only from its closest segment to avoid duplicates.
        is_hit = (distance <= bounds[query_idx]) & (
            segment_distances.argmin(axis=1) == segment
        )
        query_idx = query_idx[is_hit]
        hit_ids = ids[row_idx[is_hit]]
        distance = distance[is_hit]
        order = np.lexsort((hit_ids, distance, query_idx))
        top_k = order[run_positions(query_idx[order]) < k]
        code = queries["code"].take(query_idx[top_k])
        yield pa.table(
            {"code": code, "id": hit_ids[top_k], "distance": distance[top_k]}
        )


def _find_pairs_at_radius(
    query_values: np.ndarray, row_values: np.ndarray, suffix_bits: int, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and row indices of all pairs at Hamming distance exactly ``radius``.

    Uses a lookup table, and assumes ``row_values`` differ only in their last ``suffix_bits`` bits.
    """
    suffix_mask = (1 << suffix_bits) - 1
    row_order = np.argsort(row_values & suffix_mask)
    bucket_offsets = lengths_to_offsets(
        np.bincount(row_values & suffix_mask, minlength=suffix_mask + 1)
    )
    prefix_distances = np.bitwise_count((query_values ^ row_values[0]) >> suffix_bits)
    for distance in np.unique(prefix_distances).tolist():
        flip_masks = _bit_flip_masks(suffix_bits, radius - distance)
        query_idx = np.flatnonzero(prefix_distances == distance)
        n_batches = math.ceil(
            len(query_idx) * max(len(flip_masks), len(row_values)) / _STEP_PAIRS
        )
        for batch in np.array_split(query_idx, n_batches):
            buckets = ((query_values[batch, None] & suffix_mask) ^ flip_masks).ravel()
            sizes = bucket_offsets[buckets + 1] - bucket_offsets[buckets]
            shifts = np.repeat(
                bucket_offsets[buckets] - lengths_to_offsets(sizes)[:-1], sizes
            )
            yield batch.repeat(len(flip_masks)).repeat(sizes), row_order[
                shifts + np.arange(len(shifts))
            ]
