"""Merkle manifest of a table, stored as a persistent tree and versioned by path copying.

Each shard has a binary tree over its rows, and a top tree combines the shard roots (*subroots*). A
node is the SHA-256 of its one or two children's hex digests. Trees are stored in aligned *blocks*
of a few levels each, and the block roots of one *tier* are the leaves of the next.

Updating a leaf creates a version (Driscoll, Sarnak, Sleator and Tarjan, 1989). It copies the leaf's
ancestors in its block and in the tiers above, and shares every other node with the manifest. Each
leaf block is joined with its proof path once, so every version's root is computed in the tasks of
its own block, and the few upper blocks never become hot keys.
"""

import hashlib
import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    isnull,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from farspan.kernels.tables import with_columns
from farspan.limits import Limits, require_positive
from farspan.llm.batches import derive_columns
from farspan.llm.staging import map_tiles, tiled
from farspan.llm.text import digest, length_prefixed_sha256
from farspan.plans.arrow import build_schema
from farspan.plans.cluster import materialize_parquet, get_task_count
from farspan.plans.groups import union_all
from farspan.plans.joins import lookup_join
from farspan.plans.sequences import Stretches

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The ``tree`` key of the top tree. A shard's ``tree`` key is a digest of the shard's name.
TOP_TREE = b""

# A node's Merkle proof: the left and right sibling digests at each level, empty where absent.
_ProofPath = list[tuple[str, str]]
_PROOF_PATH_TYPE = "array<struct<left: string, right: string>>"
# Estimated size of a leaf row, in numeric values, used to size the sort tasks.
_LEAF_WIDTH = 32


@dataclass(frozen=True)
class Manifest:
    """The materialized Merkle trees of a table."""

    #: ``doc_id, shard, tree, position, leaf`` and the ``keep`` columns, for every row.
    leaves: DataFrame
    #: ``shard, tree, n_leaves, subroot``, and ``place``, the subroot's position in the top tree.
    shards: DataFrame
    #: The blocks of the shard trees and of the top tree, each ordered from the bottom tier up.
    shard_tiers: Sequence[DataFrame]
    top_tiers: Sequence[DataFrame]
    block_levels: int
    #: None for an empty table.
    root: str | None

    def nodes(self) -> DataFrame:
        """Return ``tree, level, position, digest`` for every node. Leaves have level 0."""
        node_dfs, n_levels = [], self.block_levels
        for tiers in (self.shard_tiers, self.top_tiers):
            for tier, blocks in enumerate(tiers):
                level_rows = blocks.selectExpr(
                    "tree", "block", "posexplode(levels) AS (up, run)"
                )
                node_rows = level_rows.filter(col("up") >= min(tier, 1)).selectExpr(
                    "*", "posexplode(run)"
                )
                position = f"shiftleft(block, {n_levels} - up) + pos AS position"
                level = f"{tier * n_levels} + up AS level"
                node_dfs.append(
                    node_rows.selectExpr("tree", level, position, "col AS digest")
                )
        return union_all(node_dfs)

    def versions(self, edits: DataFrame) -> DataFrame:
        """Create one tree version per ``tree, position, digest`` row, with that leaf replaced.

        Adds ``siblings``, the leaf's Merkle proof from the bottom up, and the ``version_root``
        computed from that proof and ``digest``. ``copies`` lists the version's new nodes from leaf
        to root, and is empty if the leaf is unchanged. Also adds the shard's ``subroot, place,
        height``. Edits may be duplicated or target the same leaf. Edits that match no leaf are
        dropped.
        """
        n_levels = self.block_levels
        cell = digest(F.hex("tree"), "block").alias("cell")
        blocks = self._bottom_blocks().select(
            cell, "levels", "path", "subroot", "place", "height"
        )
        block = shiftright("position", n_levels).alias("block")
        keyed_edits = edits.select("tree", block, struct("*").alias("edit")).select(
            cell, "edit"
        )
        cell_rows = keyed_edits.unionByName(
            materialize_parquet(blocks), allowMissingColumns=True
        )
        cell_rows = cell_rows.withColumn("is_guest", isnull("edit"))
        tiles = tiled(cell_rows, col("edit"), lit(1 / Limits.of(edits).tile_rows))

        added_schema = (
            "siblings array<string>, copies array<string>, version_root string,"
            " subroot string, place bigint, height int"
        )
        schema = build_schema(keyed_edits, ["edit"], added_schema)
        versions_df = map_tiles(
            tiles, lambda tile: _build_tile_versions(tile, n_levels), schema
        )
        edit_cols = [
            versions_df.edit[name].alias(name)
            for name in edits.columns
            if name not in schema.names
        ]
        return versions_df.select(*edit_cols, *schema.names[1:])

    def nodes_of(self, version: DataFrame) -> DataFrame:
        """Return all ``nodes``, both copied and shared, for one row of ``versions``."""
        join_keys = ["tree", "level", "position"]
        unshared = find_unshared_nodes(version).select(*join_keys, "digest")
        return self.nodes().join(unshared, join_keys, "left_anti").unionByName(unshared)

    def _bottom_blocks(self) -> DataFrame:
        """Return the leaf blocks, each with the proof ``path`` up to the manifest root."""
        subroot_paths = _leaf_proof_paths(self.top_tiers, self.block_levels)
        subroot_paths = subroot_paths.selectExpr(
            "position AS place", "path AS top_path"
        )
        shards = self.shards.join(subroot_paths, "place").drop("shard", "n_leaves")
        blocks = _with_proof_paths(self.shard_tiers, self.block_levels)
        return lookup_join(blocks, shards, ["tree"]).withColumns(
            {
                "height": size("levels") - 1 + size("path"),
                "path": concat("path", "top_path"),
            }
        )


def build_manifest(
    docs: DataFrame,
    fields: Sequence[str] = FIELDS,
    shard_by: str = "lang",
    keep: Mapping[str, Column] | None = None,
    block_levels: int = 10,
) -> Manifest:
    """Hash each row's ``fields`` into a leaf and build one tree per shard, ordered by ``doc_id``.

    Null and empty values hash differently, and texts are never truncated. The null shard and null
    ids sort first, and ties on id are broken by leaf digest. Duplicate rows each get a leaf. A node
    without a sibling is rehashed at each level until it is the only node left in its tree. An empty
    table has no root. Other columns are dropped, apart from the ``keep`` expressions.
    ``block_levels`` sets how many levels one task builds at a time and does not affect any digest.
    """
    require_positive(block_levels=block_levels)
    leaf_cols = {
        "shard": col(shard_by),
        "tree": digest(shard_by),
        "leaf": length_prefixed_sha256(*fields),
    }
    leaf_cols |= keep or {}
    hashed = materialize_parquet(
        docs.select("doc_id", *(value.alias(name) for name, value in leaf_cols.items()))
    )
    sizes = materialize_parquet(
        hashed.groupBy("shard", "tree").agg(count("*").alias("n_leaves"))
    )
    n_shards, max_leaves, n_rows = sizes.agg(
        count("*"), F.max("n_leaves"), F.sum("n_leaves")
    ).first()
    # Split any shard larger than the average task size to avoid stragglers.
    rows_per_task = max(
        1 << block_levels, (n_rows or 0) // get_task_count(docs.sparkSession)
    )

    def with_row_index(
        df: DataFrame, partition_by: str, order_by: Sequence[str], name: str
    ) -> DataFrame:
        ordered = Stretches.of(
            df,
            [partition_by],
            order_by,
            min(rows_per_task, Limits.of(df).task_rows(_LEAF_WIDTH)),
        )
        return ordered.running(F.sum, **{name: lit(1)}).rows.withColumn(
            name, col(name) - 1
        )

    # Duplicates are interchangeable, so any tiebreaker works for spreading them across ranges.
    with_tiebreaker = hashed.withColumn("copy", col("_metadata.row_index"))
    order_by = ["doc_id", "leaf", *(keep or ()), "copy"]
    leaves = materialize_parquet(
        with_row_index(with_tiebreaker, "tree", order_by, "position").drop("copy")
    )
    widths = sizes.selectExpr("tree", "n_leaves AS width")
    leaf_nodes = lookup_join(
        leaves.selectExpr("tree", "position", "leaf AS digest"), widths, ["tree"]
    )
    shard_tiers = _build_tiers(leaf_nodes, max_leaves or 0, block_levels)

    shards = with_row_index(
        sizes.withColumn("top", lit(TOP_TREE)), "top", ["shard"], "place"
    )
    shards = materialize_parquet(
        shards.drop("top").join(
            _select_roots(shard_tiers).toDF("tree", "subroot"), "tree"
        )
    )
    subroots = shards.select(lit(TOP_TREE), "place", "subroot", lit(n_shards))
    top_tiers = _build_tiers(subroots.toDF(*leaf_nodes.columns), n_shards, block_levels)
    root = _select_roots(top_tiers).first()
    return Manifest(
        leaves, shards, shard_tiers, top_tiers, block_levels, root and root.top
    )


def audit_changes(
    docs: DataFrame,
    changes: str = "changes",
    fields: Sequence[str] = FIELDS,
    shard_by: str = "lang",
    block_levels: int = 10,
) -> DataFrame:
    """Build the manifest of ``docs`` and verify each row against it after applying its ``changes``.

    The ``changes`` struct holds new values for some of the ``fields``, and is null for an unchanged
    row. Returns the columns of ``Manifest.leaves`` and ``Manifest.versions`` for every row, plus
    the manifest's ``root`` and a ``verified`` flag. See ``build_manifest`` for edge cases.
    """
    new_values = col(changes)
    changed_fields = docs.schema[changes].dataType.names
    new_digest = length_prefixed_sha256(
        *(new_values[name] if name in changed_fields else name for name in fields)
    )
    keep = {"digest": when(new_values.isNotNull(), new_digest)}
    manifest = build_manifest(docs, fields, shard_by, keep, block_levels)
    versions = manifest.versions(
        manifest.leaves.withColumn("digest", coalesce("digest", "leaf"))
    )
    root = lit(manifest.root).cast("string")
    return versions.withColumns({"root": root, "verified": col("version_root") == root})


def find_unshared_nodes(versions: DataFrame) -> DataFrame:
    """Return ``version_root, tree, level, position, digest`` for the nodes each version copied.

    As in ``Manifest.nodes``, a subroot is listed in its shard's tree and again in the top tree.
    """
    copies = versions.selectExpr(
        "version_root",
        "tree",
        "position",
        "place",
        "height",
        "posexplode(copies) AS (up, digest)",
    )
    shard_nodes = copies.filter("up <= height").selectExpr(
        "version_root",
        "tree",
        "up AS level",
        "shiftright(position, up) AS position",
        "digest",
    )
    top_nodes = (
        copies.filter("up >= height")
        .withColumn("tree", lit(TOP_TREE))
        .selectExpr(
            "version_root",
            "tree",
            "up - height",
            "shiftright(place, up - height)",
            "digest",
        )
    )
    return shard_nodes.union(top_nodes)


def _build_tiers(nodes: DataFrame, max_width: int, n_levels: int) -> list[DataFrame]:
    """Materialize tiers of ``tree, block, levels, top, is_last`` from ``tree, position, digest``.

    The ``width`` column is each tree's node count at the input level, at most ``max_width``.
    """

    def build_blocks(blocks: pa.Array) -> dict:
        digests, is_last = (column.to_pylist() for column in blocks.flatten())
        levels = [
            _build_levels(
                leaves, (len(leaves) - 1).bit_length() if is_root_block else n_levels
            )
            for leaves, is_root_block in zip(digests, is_last)
        ]
        return {
            "levels": levels,
            "top": [subtree[-1][0] for subtree in levels],
            "is_last": is_last,
        }

    tiers, block_size = [], 1 << n_levels
    for _ in range(max(1, math.ceil((max_width - 1).bit_length() / n_levels))):
        ordered_digests = sort_array(collect_list(struct("position", "digest")))[
            "digest"
        ]
        block_input = struct(
            ordered_digests.alias("digests"),
            (col("width") <= block_size).alias("is_last"),
        )
        by_block = nodes.groupBy(
            "tree", shiftright("position", n_levels).alias("block"), "width"
        )
        added_schema = "levels array<array<string>>, top string, is_last boolean"
        tiers.append(
            materialize_parquet(
                derive_columns(
                    by_block.agg(block_input.alias("run")),
                    "run",
                    build_blocks,
                    added_schema,
                )
            )
        )
        nodes = (
            tiers[-1]
            .filter("NOT is_last")
            .selectExpr(
                "tree",
                "block AS position",
                "top AS digest",
                f"ceil(width / {block_size}) AS width",
            )
        )
    return tiers


def _select_roots(tiers: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        [blocks.filter("is_last").select("tree", "top") for blocks in tiers]
    )


def _with_proof_paths(tiers: Sequence[DataFrame], n_levels: int) -> DataFrame:
    """Return the first tier's blocks, each with the proof ``path`` up to the root of its tree."""
    empty_path = array().cast(_PROOF_PATH_TYPE)
    if len(tiers) == 1:
        return tiers[0].withColumn("path", empty_path)
    upper_paths = _leaf_proof_paths(tiers[1:], n_levels).withColumnRenamed(
        "position", "block"
    )
    blocks = tiers[0].join(upper_paths, ["tree", "block"], "left")
    return blocks.withColumn("path", coalesce("path", empty_path))


def _leaf_proof_paths(tiers: Sequence[DataFrame], n_levels: int) -> DataFrame:
    """Return ``tree, position, path`` for each leaf of the first tier."""

    def build_block_paths(blocks: pa.Array) -> dict:
        return {"paths": list(map(_build_proof_paths, blocks.to_pylist()))}

    blocks = derive_columns(
        _with_proof_paths(tiers, n_levels),
        "levels",
        build_block_paths,
        f"paths array<{_PROOF_PATH_TYPE}>",
    )
    exploded = blocks.selectExpr("tree", "block", "path", "posexplode(paths)")
    position = f"shiftleft(block, {n_levels}) + pos AS position"
    return materialize_parquet(
        exploded.selectExpr("tree", position, "concat(col, path) AS path")
    )


def _build_tile_versions(tile: pa.Table, n_levels: int) -> Iterator[pa.Table]:
    """Build a version for each edit by path copying. The tile also holds the edits' leaf block."""
    is_block = tile["is_guest"].to_numpy()
    if is_block.all():
        return
    [block] = tile.filter(is_block).to_pylist()
    edits = tile["edit"].filter(~is_block).combine_chunks()
    leaves = block["levels"][0]
    paths = _build_proof_paths(block["levels"])
    upper_path = [(step["left"], step["right"]) for step in block["path"]]
    offsets = edits.field("position").to_numpy() % (1 << n_levels)
    edits = edits.filter(offsets < len(leaves))
    offsets = offsets[offsets < len(leaves)]

    columns = {"siblings": [], "copies": [], "version_root": []}
    for offset, new_digest in zip(offsets.tolist(), edits.field("digest").to_pylist()):
        path, copies = paths[offset] + upper_path, [new_digest or leaves[offset]]
        for left, right in path:
            copies.append(_hash(left + copies[-1] + right))
        columns["siblings"].append(
            [left or right for left, right in path if left or right]
        )
        columns["copies"].append(copies if copies[0] != leaves[offset] else [])
        columns["version_root"].append(copies[-1])
    shard = tile.select(["subroot", "place", "height"]).take(
        np.full(len(edits), is_block.argmax())
    )
    list_columns = {
        name: pa.array(columns[name], pa.list_(pa.string()))
        for name in ("siblings", "copies")
    }
    yield with_columns(shard, edit=edits, **columns | list_columns)


def _hash(digests: str) -> str:
    return hashlib.sha256(digests.encode()).hexdigest()


def _build_levels(leaves: list[str], height: int) -> list[list[str]]:
    """Return ``leaves`` followed by ``height`` levels of parent digests."""
    levels = [leaves]
    for _ in range(height):
        children = levels[-1]
        levels.append(
            [_hash("".join(children[i : i + 2])) for i in range(0, len(children), 2)]
        )
    return levels


def _build_proof_paths(levels: list[list[str]]) -> list[_ProofPath]:
    """Return the proof path from each leaf of a block to the block's root."""
    paths = [[]]
    for level in reversed(levels[:-1]):
        padded = [*level, ""]
        steps = [
            (level[i - 1], "") if i % 2 else ("", padded[i + 1])
            for i in range(len(level))
        ]
        paths = [[step, *paths[i // 2]] for i, step in enumerate(steps)]
    return paths
