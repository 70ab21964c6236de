"""Partition cells into tiles for pairwise comparison, keeping tile size bounded under skew."""

import math
from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from farspan.plans.arrow import map_groups
from farspan.plans.cluster import get_task_count
from farspan.plans.joins import lookup_join

TILE_KEY_COLUMNS = ("cell", "guest_block", "other_block")


def tiled(
    seats: DataFrame,
    member: Column,
    load: Column,
    guests_meet: bool = False,
    min_load: float = 1.0,
) -> DataFrame:
    """Replicate rows into tiles so that each (probe, build) row pair in a cell occurs exactly once.

    ``seats`` has the columns ``cell`` and ``is_guest`` (true for the probe side, false for the
    build side). Each side of a cell is hashed on ``member`` into blocks whose ``load`` sums to
    about 1. A tile, keyed by ``TILE_KEY_COLUMNS``, pairs two blocks; ``block`` identifies the one a
    row belongs to. With ``guests_meet``, probe rows are also paired with each other. Cells with no
    pairs are dropped. Blocks shrink down to ``min_load`` if their cell would otherwise have fewer
    tiles than the cluster has tasks.
    """
    is_probe = col("is_guest")
    n_tasks = get_task_count(seats.sparkSession)

    def count_blocks(side_filter: Column, target_blocks: Column) -> Column:
        total_load = F.sum(when(side_filter, load).otherwise(0))
        return ceil(greatest(total_load, least(total_load / min_load, target_blocks)))

    probe_blocks_expr = count_blocks(is_probe, lit(math.isqrt(n_tasks)))
    build_blocks_expr = count_blocks(
        ~is_probe, n_tasks / greatest(probe_blocks_expr, lit(1))
    )
    block_counts = seats.groupBy("cell").agg(
        probe_blocks_expr.alias("n_guest_blocks"),
        build_blocks_expr.alias("n_host_blocks"),
    )
    n_probe_blocks = col("n_guest_blocks")
    n_build_blocks = col("n_host_blocks")
    with_counts = lookup_join(
        seats,
        block_counts.filter(
            (n_probe_blocks > 0) & ((n_build_blocks > 0) | guests_meet)
        ),
        ["cell"],
    )

    # Probe blocks are numbered first, so a tile's lower block ID is always a probe block.
    member_hash = xxhash64(member)
    block_id = when(is_probe, pmod(member_hash, n_probe_blocks)).otherwise(
        n_probe_blocks + pmod(member_hash, n_build_blocks)
    )
    probe_targets = sequence(
        lit(0) if guests_meet else n_probe_blocks, n_probe_blocks + n_build_blocks - 1
    )
    paired_blocks = when(is_probe, probe_targets).otherwise(
        sequence(lit(0), n_probe_blocks - 1)
    )
    return with_counts.select(
        *seats.columns, block_id.alias("block"), explode(paired_blocks).alias("met")
    ).select(
        *seats.columns,
        "block",
        least("block", "met").alias("guest_block"),
        greatest("block", "met").alias("other_block"),
    )


def map_tiles(
    tiles: DataFrame,
    func: Callable[[pa.Table], Iterable[pa.Table]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to each tile. A fixed partition count stops AQE from coalescing by size."""
    partitioned = tiles.repartition(
        get_task_count(tiles.sparkSession), *TILE_KEY_COLUMNS
    )
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return map_groups(partitioned, TILE_KEY_COLUMNS, func, schema, dealt=True)
