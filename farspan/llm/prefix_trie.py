"""Build a trie of conversation prefixes and compute prefix-sharing savings with an Euler tour.

The tour enters a node, visits its child subtrees and exits the node. The successor of each entry or
exit *arc* depends only on the node's parent, first child and next sibling. List ranking gives each
arc its position and prefix sums, and a subtree total is the difference between the sums at its
root's two arcs. There is no level-by-level traversal, so the cost is independent of the trie's
depth. Based on Tarjan and Vishkin, 1985.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    concat,
    count,
    lit,
    lpad,
    max_by,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from farspan.limits import Limits
from farspan.llm.list_ranking import prefix_sums
from farspan.llm.text import digest, sanitize_text, word_count
from farspan.plans.arrow import map_partitions, build_schema
from farspan.plans.cluster import (
    materialize_parquet,
    materialize_with_metric,
    get_task_count,
)
from farspan.plans.sequences import Stretches

# Estimated row width of a turn during sorting, in numeric values.
_TURN_WIDTH = 16
# IDs that differ only in this many low-order bits are collected by the same task.
_PIECE_BITS = 16
_OUTPUT_BATCH_ROWS = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie keyed by ``node``, which combines a prefix's depth and a 128-bit hash of its turns."""

    #: One row per ``node``. ``conv_id`` and ``parent_conv_id`` are the minimum conversation IDs of
    #: the node and its parent. ``n_convs``, ``n_children`` and ``n_words`` count its conversations,
    #: children and last-turn words. ``n_leaves`` and ``saved_tokens`` (in words) are subtree totals,
    #: and ``enter`` and ``exit`` are its Euler tour positions.
    nodes: DataFrame
    #: ``conv_id, node``: the terminal node of each conversation.
    ends: DataFrame

    def end_digests(self) -> DataFrame:
        """Return ``node, ends_sha256`` for each terminal node.

        The digest covers the IDs of the conversations ending there, ascending and comma-separated.
        The IDs of a skewed node are sorted and serialized in chunks across tasks. SHA-256 is
        sequential, so the chunks are then streamed through one hasher that holds only its state.
        """
        chunks = self.ends.groupBy(
            "node", shiftright("conv_id", _PIECE_BITS).alias("piece")
        )
        ids = sort_array(collect_list("conv_id")).cast("array<string>")
        chunks = chunks.agg(array_join(ids, ",").cast("binary").alias("ids"))
        sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "piece")
        schema = build_schema(chunks, ["node"], "ends_sha256 string")
        return map_partitions(sorted_chunks, _hash_pieces, schema)


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie with one node per distinct prefix from rows of ``conv_id, turn, role, text``.

    The root has depth 0 and contains every conversation, including those with no turns, whose
    ``conv_id`` can be supplied in ``conversations``. A node shared by n conversations saves n - 1
    times the word count of its last turn.

    A null role or text is treated as empty, and texts are hashed without truncation. A null
    ``turn`` sorts first. Turns with the same number, including duplicate rows, are all kept and
    ordered by hash. Rows with a null ``conv_id`` and extra columns are ignored. Input with no
    conversations produces no nodes.
    """
    hashed_turns = turns.filter("conv_id IS NOT NULL").select(
        col("conv_id").cast("bigint"),
        "turn",
        digest(sanitize_text("role"), sanitize_text()).alias("content"),
        word_count(sanitize_text()).alias("n_words"),
    )
    hashed_turns, n_turns = materialize_with_metric(hashed_turns, count("*"))
    prefixes = materialize_parquet(_hash_prefixes(hashed_turns, n_turns))
    conv_ids = prefixes.filter("depth = 1").select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select("conv_id").dropna())
    root_columns = {
        "depth": lit(0),
        "node": _node_key(lit(0), lit(0), lit(0)),
        "n_words": lit(0),
    }

    def union_root_rows(conv_ids: DataFrame) -> DataFrame:
        return prefixes.unionByName(
            conv_ids.withColumns(root_columns), allowMissingColumns=True
        )

    by_node = union_root_rows(conv_ids.distinct()).groupBy(
        "node", "parent", "depth", "n_words"
    )
    nodes = by_node.agg(F.min("conv_id").alias("conv_id"), count("*").alias("n_convs"))
    arcs = materialize_parquet(
        _build_euler_tour_arcs(
            materialize_parquet(nodes.withColumn("id", monotonically_increasing_id())),
            n_turns,
        )
    )
    node_attributes = arcs.filter("NOT is_exit").selectExpr(
        "id", "family AS node", "depth", "n_words", "conv_id", "n_convs", "n_children"
    )
    terminal_nodes = (
        union_root_rows(conv_ids)
        .groupBy("conv_id")
        .agg(max_by("node", "depth").alias("node"))
    )
    return PrefixTrie(
        node_attributes.join(_aggregate_subtrees(arcs), "id").drop("id"), terminal_nodes
    )


def _node_key(depth: Column, *hash_halves: Column) -> Column:
    return unhex(
        concat(*(lpad(F.hex(half), 16, "0") for half in hash_halves), F.hex(depth))
    )


def _hash_prefixes(hashed_turns: DataFrame, n_turns: int) -> DataFrame:
    """Return ``conv_id, depth, node, parent, n_words`` for every turn.

    A prefix hash is the XOR of its turns, each hashed with its position. Unlike a hash chain, this
    can be computed in chunks, so a conversation does not have to fit in a single task.
    """
    max_rows = Limits.of(hashed_turns).task_rows(_TURN_WIDTH)
    # Duplicate rows are interchangeable, so any tiebreaker works for splitting them across chunks.
    with_tiebreaker = hashed_turns.withColumn("copy", col("_metadata.row_index"))
    ordered = Stretches.of(
        with_tiebreaker, ["conv_id"], ["turn", "content", "copy"], max_rows, n_turns
    )
    turn_hashes = {
        half: xxhash64(lit(half), "depth", "content") for half in ("high", "low")
    }
    prefix_hashes = ordered.running(F.sum, depth=lit(1)).running(bit_xor, **turn_hashes)
    return prefix_hashes.rows.select(
        "conv_id",
        "depth",
        _node_key(col("depth"), *map(col, turn_hashes)).alias("node"),
        _node_key(
            col("depth") - 1, *(col(h).bitwiseXOR(turn_hashes[h]) for h in turn_hashes)
        ).alias("parent"),
        "n_words",
    )


def _build_euler_tour_arcs(nodes: DataFrame, n_turns: int) -> DataFrame:
    """Return an entry arc and an exit arc per node, each linked to its ``next`` arc.

    ``item`` is ``2 * id`` for the entry and ``2 * id + 1`` for the exit. A node's ``family`` is its
    entry arc followed by its children's exit arcs. Each points to the next child's entry or, if
    there is none, to the node's exit, so a single sort links them all. Entry arcs also carry
    ``n_children``, and exit arcs carry ``parent_conv_id``.
    """
    arcs = nodes.selectExpr(
        "id",
        "conv_id",
        "depth",
        """stack(2, false, node, n_words, n_convs, true, parent, NULL, NULL)
           AS (is_exit, family, n_words, n_convs)""",
    )
    is_exit = col("is_exit")
    node_ref = struct("conv_id", "id")
    max_rows = Limits.of(nodes).task_rows(len(arcs.columns))
    families = Stretches.of(
        arcs, ["family"], ["is_exit", "conv_id"], max_rows, n_turns + 1
    )
    agg_funcs = {"child": F.min, "n_later": F.sum}
    linked = families.running(F.max, top=when(~is_exit, node_ref)).remaining(
        lambda name: agg_funcs[name](name),
        child=when(is_exit, node_ref),
        n_later=lit(1),
    )
    return linked.rows.selectExpr(
        *arcs.columns,
        "2 * id + int(is_exit) AS item",
        "coalesce(2 * child.id, 2 * top.id + 1) AS next",
        "if(is_exit, NULL, coalesce(n_later, 0)) AS n_children",
        "if(is_exit, top.conv_id, NULL) AS parent_conv_id",
    )


def _aggregate_subtrees(arcs: DataFrame) -> DataFrame:
    """Compute ``id, parent_conv_id, n_leaves, saved_tokens, enter, exit`` from each node's arcs."""
    weights = {
        "n_leaves": (col("n_children") == 0).cast("bigint"),
        "saved_tokens": (col("n_convs") - 1) * col("n_words"),
    }
    weighted_arcs = (
        arcs.withColumns(weights)
        .fillna(0, list(weights))
        .selectExpr("*", "1L AS position")
    )
    # Range-partition for locality: the tour mostly follows one conversation or moves to the
    # sibling with the next larger ID.
    partitioned = weighted_arcs.repartitionByRange(
        get_task_count(arcs.sparkSession), "conv_id", "depth"
    )
    ranked = prefix_sums(
        partitioned.sortWithinPartitions("conv_id", "depth"), [*weights, "position"]
    )

    exit_arcs = arcs.filter("is_exit").select("item", "parent_conv_id")
    combined = ranked.unionByName(exit_arcs, allowMissingColumns=True)
    sign = col("item") % 2 * 2 - 1
    return combined.groupBy(shiftright("item", 1).alias("id")).agg(
        F.max("parent_conv_id").alias("parent_conv_id"),
        *(F.sum(sign * col(name)).alias(name) for name in weights),
        F.min("position").alias("enter"),
        F.max("position").alias("exit"),
    )


def _hash_pieces(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        rows = (
            row
            for t in tables
            for row in zip(t["node"].to_numpy(), t["ids"].to_numpy())
        )
        for node, chunks in groupby(rows, itemgetter(0)):
            hasher = hashlib.sha256(next(chunks)[1])
            for _, ids in chunks:
                hasher.update(b"," + ids)
            yield node, hasher.hexdigest()

    for batch in batched(iter_digests(), _OUTPUT_BATCH_ROWS):
        yield pa.table(list(zip(*batch)), ["node", "ends_sha256"])
