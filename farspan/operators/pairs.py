"""Exact all-pairs computations on a vector DataFrame, optionally per group.

The work is quadratic in the group size and is distributed over equal-sized tiles. For datasets
where that is too expensive, see ``operators.estimates``.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, when

from farspan.kernels.distance import (
    to_column_major,
    exact,
    iter_row_chunks,
    compute_tile_stats,
)
from farspan.kernels.matching import (
    Pair,
    select_candidate_pairs,
    match_pairs_greedily,
    find_tile_candidates,
)
from farspan.kernels.tables import (
    factorize_groups,
    rows_by_code,
    run_positions,
    to_vector_matrix,
    with_columns,
)
from farspan.limits import Limits, require_positive
from farspan.plans.arrow import create_local_df, build_schema
from farspan.plans.shells import build_shell_tiles
from farspan.plans.summaries import combine, finalize_summaries
from farspan.plans.tiles import Tiles, build_group_tiles

# Up to this many blocks, comparing all of them is cheaper than the extra scans needed for pruning.
_MIN_BLOCKS_FOR_PRUNING = 8
# A pair costs far more as an output row than as a matrix entry, so listing pairs uses smaller tiles.
_PAIRWISE_TILE_ROWS = 128


def pairwise_distances(points: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per unordered pair in a group: ``id_a``, the larger ``id_b`` and ``dist``.

    The output size is quadratic. Use ``pair_statistics`` or ``farthest_pairs`` to summarise the
    pairs without materializing them.
    """

    def list_pairs(left: pa.Table, right: pa.Table | None) -> Iterator[pa.Table]:
        other = left if right is None else right
        ids = left["id"].to_numpy()[:, None]
        other_ids = other["id"].to_numpy()
        vectors = to_vector_matrix(left)[:, None]
        other_vectors = to_column_major(to_vector_matrix(other))
        for chunk in iter_row_chunks(len(left), len(other)):
            start = chunk.start if right is None else 0
            dist = exact(vectors[chunk], other_vectors[start:])
            pair_mask = (
                ~np.tri(*dist.shape, dtype=bool)
                if right is None
                else np.ones(dist.shape, bool)
            )
            a, b = ids[chunk], other_ids[start:]
            pair_ids = {
                "id_a": np.minimum(a, b)[pair_mask],
                "id_b": np.maximum(a, b)[pair_mask],
            }
            yield pa.table(pair_ids | {"dist": dist[pair_mask]})

    schema = build_schema(points, by, "id_a bigint, id_b bigint, dist double")
    tile_rows = min(_PAIRWISE_TILE_ROWS, Limits.of(points).tile_rows)
    return build_group_tiles(points.select(*by, "id", "v"), by, side=tile_rows).reduce(
        list_pairs, schema
    )


def pair_statistics(
    points: DataFrame, by: Sequence[str] = (), at_most: int | None = None
) -> DataFrame:
    """Compute each group's ``n_points``, ``n_pairs``, ``avg_dist``, ``min_dist`` and ``diameter``.

    The mean and minimum are null for fewer than two points. The diameter is 0 for one point and
    null for none. Pass a known upper bound on group size as ``at_most`` to skip counting rows.
    """

    def summarise_tile(left: pa.Table, right: pa.Table | None) -> Iterator[pa.Table]:
        n = len(left) if right is None else 0
        n_pairs = math.comb(n, 2) if right is None else len(left) * len(right)
        total_dist, min_dist, max_dist = compute_tile_stats(
            to_vector_matrix(left), None if right is None else to_vector_matrix(right)
        )
        row = {
            "n": n,
            "pairs": n_pairs,
            "total": total_dist,
            "low": min_dist,
            "high": max_dist,
        }
        yield pa.table({name: np.array([value]) for name, value in row.items()})

    schema = build_schema(
        points, by, "n bigint, pairs bigint, total double, low double, high double"
    )
    tiles = build_group_tiles(points.select(*by, "id", "v"), by, at_most, mix=True)
    summaries = tiles.reduce(summarise_tile, schema)
    return summaries.groupBy(*by).agg(
        coalesce(F.sum("n"), lit(0)).alias("n_points"),
        coalesce(F.sum("pairs"), lit(0)).alias("n_pairs"),
        try_divide(F.sum("total"), F.sum("pairs")).alias("avg_dist"),
        F.min(when(col("pairs") > 0, col("low"))).alias("min_dist"),
        F.max("high").alias("diameter"),
    )


def avg_pairwise_distance(points: DataFrame, at_most: int | None = None) -> DataFrame:
    """Compute ``n_points``, ``n_pairs`` and the diversity score ``avg_dist`` (mean distance)."""
    return pair_statistics(points, at_most=at_most).select(
        "n_points", "n_pairs", "avg_dist"
    )


def farthest_pair(points: DataFrame, n_points: int | None = None) -> DataFrame:
    """Return the farthest pair as ``id_a, id_b, dist``, or no rows for fewer than two points."""
    return farthest_pairs(points, 1, n_points=n_points).select("id_a", "id_b", "dist")


def farthest_pairs(
    points: DataFrame, n_pairs: int, owner_col: str = "id", n_points: int | None = None
) -> DataFrame:
    """Greedily select up to ``n_pairs`` farthest pairs of unmatched points, numbered by ``step``.

    Ties go to the smallest ``id_a``, then ``id_b``. If ``owner_col`` names another column, it must
    be non-null, and no two selected points share its value, returned as ``owner_a`` and
    ``owner_b``. For large inputs, pairs too close to the centroid to qualify are pruned without
    being compared. Pass ``n_points``, if known, to skip a count.
    """
    require_positive(n_pairs=n_pairs)
    points = points.select(*dict.fromkeys(["id", owner_col, "v"]))
    n_points = points.count() if n_points is None else n_points
    if n_points <= _MIN_BLOCKS_FOR_PRUNING * Limits.of(points).tile_rows:
        return match_tiles(
            build_group_tiles(points, at_most=n_points), n_pairs, owner_col
        )

    # Each pass finds all pairs at least min_dist apart. If more are needed, repeat on the
    # unmatched points with a lower threshold.
    matched = []
    while len(matched) < n_pairs:
        used_owners = [
            owner for pair in matched for owner in (pair.owner_a, pair.owner_b)
        ]
        n_remaining = n_pairs - len(matched)
        shell_plan = build_shell_tiles(
            points.filter(~col(owner_col).isin(used_owners)), n_remaining, owner_col
        )
        if shell_plan is None:
            break
        tiles, min_dist = shell_plan
        matched += sorted(
            match_tiles(tiles, n_remaining, owner_col, min_dist).collect()
        )
    rows = [(step, *pair[1:]) for step, pair in enumerate(matched)]
    return create_local_df(
        points.sparkSession,
        rows,
        f"step bigint, {_build_pair_schema(points, owner_col)}",
    )


def match_tiles(
    tiles: Tiles, n_pairs: int, owner_col: str = "id", min_dist: float = 0.0
) -> DataFrame:
    """Run greedy matching per group on the pairs in ``tiles`` that are at least ``min_dist`` apart.

    Each tile emits only a small candidate set that is sufficient whatever the other tiles contain.
    """
    by = tiles.by

    def generate_candidates(
        left: pa.Table, right: pa.Table | None
    ) -> Iterator[pa.Table]:
        if pairs := find_tile_candidates(left, right, n_pairs, owner_col, min_dist):
            yield pa.table([list(column) for column in zip(*pairs)], Pair._fields)

    def select_per_group(
        table: pa.Table, selector: Callable[[Iterable[Pair], int], list[Pair]]
    ) -> pa.Table:
        pairs = list(map(Pair, *(table[name].to_pylist() for name in Pair._fields)))
        selected_rows = []
        for rows in rows_by_code(factorize_groups(table, by)):
            row_by_pair = {pairs[row]: row for row in rows}
            selected_rows += [
                row_by_pair[pair] for pair in selector(row_by_pair, n_pairs)
            ]
        return table.take(selected_rows)

    def prune_candidates(table: pa.Table) -> pa.Table:
        return select_per_group(table, select_candidate_pairs)

    def finalize_matches(table: pa.Table) -> pa.Table:
        matched = select_per_group(table, match_pairs_greedily)
        return with_columns(matched, step=run_positions(factorize_groups(matched, by)))

    pair_fields = _build_pair_schema(tiles.rows, owner_col)
    candidates = tiles.reduce(
        generate_candidates, build_schema(tiles.rows, by, pair_fields)
    )
    partials = combine(candidates, prune_candidates, by) if tiles.split else candidates
    schema = build_schema(tiles.rows, by, f"step bigint, {pair_fields}")
    return finalize_summaries(partials, prune_candidates, by, finalize_matches, schema)


def _build_pair_schema(points: DataFrame, owner_col: str) -> str:
    owner_type = points.schema[owner_col].dataType.simpleString()
    return f"dist double, id_a bigint, id_b bigint, owner_a {owner_type}, owner_b {owner_type}"
