"""Generate point pairs with a blocked self-join instead of a cross join.

Points are hash-partitioned into blocks of bounded size, and a *tile* is a pair of blocks. Spark
shuffles the points to their tiles and each tile is reduced within one task, so pairs are only
materialized as rows when they are the output. Hashing by id balances tile sizes regardless of skew.

*Mixed* tiles roughly halve the replication factor for the same tile size. Each of p blocks, where
p is prime, forms its own tile and is also split into p slices. Tile (line, slope) takes slice
(line + slope * b) mod p of every block b, so two slices of different blocks share exactly one tile.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import combinations, product
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from farspan.limits import Limits
from farspan.plans.arrow import map_groups, map_partitions
from farspan.plans.broadcast import row_width
from farspan.plans.cluster import MAX_TASKS, checkpoint_df, get_task_count
from farspan.plans.groups import null_safe_join, find_large_groups

TileKernel = Callable[[pa.Table, pa.Table | None], Iterable[pa.Table]]

_TILES_PER_CORE = 8
_PAIRS_PER_TASK = 1 << 28


class Tiles(NamedTuple):
    """Points assigned to tiles, before the shuffle. If ``split`` is false, each group is one tile.

    Adaptive query execution sizes tasks by bytes, which is a poor proxy for quadratic work. Unless
    that work is known to be small, tiles are therefore distributed evenly across ``n_tasks`` tasks.
    ``n_mixed`` is the number of blocks used for mixed tiles.
    """

    rows: DataFrame
    by: Sequence[str]
    split: bool
    n_tasks: int | None = None
    n_mixed: int = 0

    def reduce(self, kernel: TileKernel, schema: StructType) -> DataFrame:
        """Apply ``kernel`` to every tile, in pairs of tables of at most ``tile_rows`` rows each.

        The second table is None when the kernel should pair the first table with itself.
        """
        if not self.split:
            partitioned = self.n_tasks is not None
            df = (
                self.rows.repartition(self.n_tasks, *self.by)
                if partitioned
                else self.rows
            )
            return map_groups(
                df, self.by, lambda table: kernel(table, None), schema, partitioned
            )
        tile_rows = Limits.of(self.rows).tile_rows
        n_mixed = self.n_mixed

        def split_block(block: pa.Table) -> list[pa.Table]:
            return [
                block[start : start + tile_rows]
                for start in range(0, len(block), tile_rows)
            ]

        def iter_cross_block_pairs(
            sorted_tile: pa.Table,
        ) -> Iterator[tuple[pa.Table, pa.Table]]:
            block_ids = sorted_tile["block"].to_numpy()
            if block_ids[0] < block_ids[-1]:
                mid = block_ids.searchsorted(
                    (block_ids[0] + block_ids[-1]) // 2, side="right"
                )
                yield from product(
                    split_block(sorted_tile[:mid]), split_block(sorted_tile[mid:])
                )
                yield from iter_cross_block_pairs(sorted_tile[:mid])
                yield from iter_cross_block_pairs(sorted_tile[mid:])

        def process_tile(tile: pa.Table) -> Iterator[pa.Table]:
            if tile["tile_a"][0] == tile["tile_b"][0]:
                chunks = split_block(tile)
                pairs = [*product(chunks, [None]), *combinations(chunks, 2)]
            elif n_mixed:
                pairs = iter_cross_block_pairs(tile.sort_by("block"))
            else:
                mask = tile["second"].to_numpy()
                pairs = product(
                    split_block(tile.filter(~mask)), split_block(tile.filter(mask))
                )
            for left, right in pairs:
                yield from kernel(left, right)

        if n_mixed:
            tile_index = expr(
                f"greatest(tile_b - {n_mixed} + 1, 0) * {n_mixed} + tile_a"
            )
        else:
            tile_index = expr("tile_b * (tile_b + 1L) div 2 + tile_a")
        shuffle_key = tile_index + F.hash(lit(0), *self.by)
        df = self.rows.repartitionById(
            self.n_tasks, pmod(shuffle_key, self.n_tasks).cast("int")
        )
        return map_groups(
            df, [*self.by, "tile_a", "tile_b"], process_tile, schema, dealt=True
        )


def build_group_tiles(
    points: DataFrame,
    by: Sequence[str] = (),
    at_most: int | None = None,
    side: int | None = None,
    mix: bool = False,
) -> Tiles:
    """Build tiles that cover each pair of points within a group exactly once.

    ``at_most`` is a known upper bound on group size, which avoids a count. Groups larger than
    ``side`` rows (default ``tile_rows``) are split. With ``mix``, ungrouped input uses mixed tiles
    if they reduce replication.
    """
    side = side or Limits.of(points).tile_rows
    if at_most is None and not by:
        at_most = points.count()
    if at_most is not None:
        if at_most <= side:
            return Tiles(points, by, split=False)
        sized_df = points.withColumn("group_rows", lit(at_most))
        n_mixed = (
            _choose_mixed_block_count(sized_df, at_most, side) if mix and not by else 0
        )
        return build_hashed_tiles(sized_df, by, at_most**2 / 2, side, n_mixed)
    large_groups = find_large_groups(points, by, side)
    if large_groups is None:
        return Tiles(
            points, by, split=False, n_tasks=get_task_count(points.sparkSession)
        )
    sized_df = null_safe_join(points, large_groups, by, "left").fillna(
        {"group_rows": 1}
    )
    return build_hashed_tiles(sized_df, by, estimate_pair_count(large_groups), side)


def estimate_pair_count(groups: DataFrame) -> float:
    """Estimate the total number of within-group pairs from the ``group_rows`` column."""
    return groups.agg(F.sum(F.pow("group_rows", 2) / 2)).first()[0] or 0.0


def get_block_bounds(points: DataFrame) -> tuple[int, int]:
    """Return the maximum rows per block (half a task) and the block count to saturate all cores."""
    limits = Limits.of(points)
    n_cores = points.sparkSession.sparkContext.defaultParallelism
    max_rows = max(limits.tile_rows, limits.task_rows(2 * row_width(points)))
    return max_rows, math.isqrt(2 * _TILES_PER_CORE * n_cores)


def _choose_mixed_block_count(points: DataFrame, n_rows: int, side: int) -> int:
    """Return the smallest mixed block count that cuts replication without adding task load, or 0.

    A tile may exceed a pair of blocks only if it fits in a task and every task still gets a tile.
    """
    (max_rows, target_blocks), n_tasks = get_block_bounds(points), get_task_count(
        points.sparkSession
    )
    n_paired = math.ceil(max(n_rows / max_rows, min(n_rows / side, target_blocks)))
    for n in range(max(2, math.ceil(n_rows / (2 * max_rows))), n_paired - 1):
        is_prime = all(n % divisor for divisor in range(2, math.isqrt(n) + 1))
        if is_prime and (2 * n >= n_paired or n * (n + 1) >= n_tasks):
            return n
    return 0


def build_hashed_tiles(
    points: DataFrame, by: Sequence[str], n_pairs: float, side: int, n_mixed: int = 0
) -> Tiles:
    """Hash points into tiles covering all ``n_pairs``, using the group sizes in ``group_rows``.

    Each point is replicated once per block. Once there are a few tiles per core, blocks therefore
    grow beyond ``side`` rows rather than in number, until a tile fills a task. Pass a prime
    ``n_mixed`` to build mixed tiles from that many blocks.
    """
    if n_mixed:
        block = pmod(xxhash64("id"), lit(n_mixed))
        return build_block_tiles(
            points, by, block, lit(n_mixed), n_pairs, n_mixed=n_mixed
        )
    (max_rows, target_blocks), n_rows = get_block_bounds(points), col("group_rows")
    n_blocks = ceil(
        greatest(n_rows / max_rows, least(n_rows / side, lit(target_blocks)))
    )
    return build_block_tiles(
        points, by, pmod(xxhash64("id"), n_blocks), n_blocks - 1, n_pairs
    )


def build_block_tiles(
    points: DataFrame,
    by: Sequence[str],
    block: Column,
    last_partner: Column,
    n_pairs: float,
    first_partner: Column | int = 0,
    n_mixed: int = 0,
) -> Tiles:
    """Build tiles that pair each point's ``block`` with every block in its inclusive partner range.

    For mixed tiles, partners below ``n_mixed`` are slopes, and ``n_mixed`` is the block's own tile.
    """
    n_tasks_for_pairs = min(MAX_TASKS, math.ceil(n_pairs / _PAIRS_PER_TASK))
    n_tasks = max(n_tasks_for_pairs, get_task_count(points.sparkSession))
    replicated_df = points.withColumn("block", block).withColumn(
        "partner", explode(sequence(lit(first_partner), last_partner))
    )
    if n_mixed:
        diagonal_tile = when(col("partner") == n_mixed, col("block"))
        slice_id = pmod(xxhash64("id", "block"), lit(n_mixed))
        line = pmod(slice_id - col("partner") * col("block"), lit(n_mixed))
        slope = n_mixed + col("partner")
        keys = {
            "tile_a": diagonal_tile.otherwise(line),
            "tile_b": diagonal_tile.otherwise(slope),
        }
        mixed_df = replicated_df.withColumns(keys).drop("partner")
        return Tiles(mixed_df, by, split=True, n_tasks=n_tasks, n_mixed=n_mixed)
    tiled_df = replicated_df.withColumns(
        {
            "tile_a": least("block", "partner"),
            "tile_b": greatest("block", "partner"),
            "second": col("block") > col("partner"),
        }
    )
    return Tiles(tiled_df.drop("block", "partner"), by, split=True, n_tasks=n_tasks)


def map_cross_join[Prepared](
    points: DataFrame,
    others: pa.Table | DataFrame,
    kernel: Callable[[pa.Table, Prepared], Iterable[pa.Table]],
    schema: StructType,
    prepare: Callable[[pa.Table], Prepared] = lambda table: table,
) -> DataFrame:
    """Apply ``kernel`` to the cross product of ``points`` and ``others``, covering each pair once.

    A table from ``collect_if_small`` is broadcast, so the points are not shuffled. A DataFrame is
    split into blocks, each point is processed against one block at a time, and the caller can merge
    partial results on the added ``row_no``. ``prepare`` runs once per table or block in each task.
    """
    if isinstance(others, pa.Table):

        def process_partition(batches: Iterator[pa.Table]) -> Iterator[pa.Table]:
            prepared = prepare(others)
            for batch in batches:
                yield from kernel(batch, prepared)

        return map_partitions(points, process_partition, schema)

    def count_blocks(df: DataFrame) -> int:
        return max(1, math.ceil(df.count() / Limits.of(df).task_rows(row_width(df))))

    def replicate(
        df: DataFrame, side: str, n_own: int, other_side: str, n_other: int
    ) -> DataFrame:
        return df.select(
            struct("*").alias(side),
            pmod(xxhash64(*df.columns), lit(n_own)).alias(f"{side}_block"),
            explode(sequence(lit(0), lit(n_other - 1))).alias(f"{other_side}_block"),
        )

    def process_tile(tile: pa.Table) -> Iterable[pa.Table]:
        left = tile["left"].drop_null()
        right = tile["right"].drop_null()
        if not (len(left) and len(right)):
            return ()
        return kernel(
            pa.Table.from_struct_array(left), prepare(pa.Table.from_struct_array(right))
        )

    points = checkpoint_df(points.withColumn("row_no", monotonically_increasing_id()))
    others = checkpoint_df(others)
    n_left = count_blocks(points)
    n_right = count_blocks(others)
    tiled_df = replicate(points, "left", n_left, "right", n_right).unionByName(
        replicate(others, "right", n_right, "left", n_left), allowMissingColumns=True
    )
    return map_groups(tiled_df, ["left_block", "right_block"], process_tile, schema)
