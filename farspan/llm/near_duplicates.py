"""Find classes of near-duplicate documents with ProbMinHash, LSH banding and exact verification.

Two texts are connected by an edge if their sketches share a band and their probability Jaccard
similarity meets the threshold. Classes are the connected components, found without enumerating all
pairs:

1. Exact duplicates are collapsed into one node.
2. Each node is compared with one leader, the most central node that it shares a bucket with.
   This merges most of even a very large duplicate group, with one comparison per member.
3. Where a bucket still spans several components, all cross-component pairs are verified in tiles
   of bounded size, so no bucket is capped and no edge between classes is lost.
4. Where that would produce too many pairs, as with pages sharing a template, an exact prefix filter
   on rare shingles replaces the buckets, and steps 2 and 3 are repeated on its candidates.

Comparisons are grouped by ``cell``. Within a cell, *probe* rows (``is_guest``) are compared with
the other members. The ``part`` column holds a node's current component.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    coalesce,
    col,
    count,
    expr,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    struct,
    substring,
    xxhash64,
)

from farspan.limits import Limits, require_positive
from farspan.llm.batches import derive_columns, to_utf8_buffer
from farspan.llm.prefix_filter import find_rare_shingle_leaders
from farspan.llm.prob_minhash import (
    probability_jaccard,
    extract_shingles,
    similarity_upper_bounds,
    sketch,
)
from farspan.llm.staging import TILE_KEY_COLUMNS, map_tiles, tiled
from farspan.llm.text import digest, wrap_rows_in_struct, sanitize_text
from farspan.plans.cluster import spread, materialize_parquet
from farspan.plans.components import (
    connected_components,
    replace_with_roots,
    find_tree_roots,
)
from farspan.plans.joins import Lookup, lookup_join

# Floating-point tolerance, so that a pair exactly at the threshold is not dropped.
_ROUNDING = 1e-9
# Sets of bands are bit masks.
_ALL_BANDS = -1
# A cell is considered hot if its probe count exceeds this fraction of a tile's rows.
_CROWD_SHARE = 1 / 16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the false negative rate is below 1 in 10,000 for a pair at the threshold, and
    below 1 in 10,000,000,000 at similarity 0.9. ASCII letters are compared case-insensitively.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_bands: int = 32
    band_registers: int = 6

    def __post_init__(self) -> None:
        require_positive(
            shingle_words=self.shingle_words, band_registers=self.band_registers
        )
        if not (0 < self.threshold <= 1 and 1 <= self.n_bands <= 64):
            raise ValueError(
                "threshold must lie in (0, 1] and n_bands between 1 and 64"
            )

    @property
    def n_registers(self) -> int:
        """The length of a sketch."""
        return self.n_bands * self.band_registers

    @property
    def min_agreeing(self) -> float:
        """The minimum matching registers: five standard deviations below the threshold's mean."""
        expected = self.n_registers * self.threshold
        return expected - 5 * math.sqrt(expected * (1 - self.threshold))


def find_duplicate_classes(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, class_id, class_size`` per row. ``class_id`` is the class's smallest id.

    Duplicate rows all count. Texts shorter than a shingle match only if all their words do. Null
    texts and texts without words form one class. Texts are never truncated. A class with only null
    ids has a null ``class_id``. Other columns are ignored, and an empty table returns no rows.
    """
    return _assign_classes(docs, likeness).select("doc_id", "class_id", "class_size")


def drop_near_duplicates(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per class from ``find_duplicate_classes``.

    All input columns are preserved, regardless of their names.
    """
    is_first = col("doc_id").eqNullSafe(col("class_id")) & col("is_first_text")
    key = digest("doc_id", F.hex("text_key")).alias("key")
    members = _assign_classes(docs, likeness).filter("class_size > 1")
    key_counts = members.groupBy(key, is_first.alias("is_first")).count()
    # Join the texts only with keys that need action: rows to drop, and kept rows with exact copies.
    duplicate_keys = materialize_parquet(
        key_counts.filter("NOT is_first OR count > 1").drop("count")
    )
    rows = wrap_rows_in_struct(docs, key=digest("doc_id", F.hex(_text_key())))
    flagged = Lookup.of(duplicate_keys).attach_to(rows, ["key"], "left")
    deduplicated = flagged.filter("is_first IS NULL")
    if not duplicate_keys.filter("is_first").isEmpty():
        deduplicated = deduplicated.union(
            flagged.filter("is_first").dropDuplicates(["key"])
        )
    return deduplicated.select("row.*")


def _text_key() -> Column:
    return digest(sanitize_text())


def _assign_classes(docs: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return ``doc_id, text_key, class_id, class_size, is_first_text`` for every row."""

    def compute_sketches(texts: pa.Array) -> dict:
        shingle_sets = extract_shingles(texts, likeness.shingle_words)
        return {
            "sketch": [
                sketch(shingles, likeness.n_registers).tobytes()
                for shingles in shingle_sets
            ]
        }

    texts = docs.select(
        "doc_id", _text_key().alias("text_key"), sanitize_text().alias("text")
    )
    rows = materialize_parquet(
        derive_columns(spread(texts), "text", compute_sketches, "sketch binary")
    )
    distinct = rows.groupBy("text_key", "sketch").agg(
        F.min("doc_id").alias("first_id"), count("*").alias("n_rows")
    )
    nodes = materialize_parquet(
        distinct.withColumn("node", monotonically_increasing_id())
    )
    roots = _find_component_roots(_find_candidates(nodes, texts, likeness), likeness)

    with_roots = materialize_parquet(
        replace_with_roots(nodes.drop("sketch"), "node", roots)
    )
    classes = with_roots.groupBy("node").agg(
        F.min(struct(isnull("first_id"), "first_id", "text_key")).alias("first"),
        F.sum("n_rows").alias("class_size"),
    )
    duplicates = lookup_join(
        with_roots, classes.filter("class_size > 1"), ["node"]
    ).select(
        "text_key",
        col("first.first_id").alias("class_id"),
        "class_size",
        (col("text_key") == col("first.text_key")).alias("is_first_text"),
    )
    with_classes = lookup_join(rows.drop("sketch"), duplicates, ["text_key"], "left")
    singleton_defaults = {
        "class_id": col("doc_id"),
        "class_size": lit(1),
        "is_first_text": lit(True),
    }
    return with_classes.withColumns(
        {name: coalesce(name, default) for name, default in singleton_defaults.items()}
    )


def _explode_lsh_buckets(
    nodes: DataFrame, likeness: SimilarityConfig, *keep: str
) -> DataFrame:
    """Return ``node, band, bucket`` and the ``keep`` columns for each band of each sketch."""
    n_bytes = 2 * likeness.band_registers
    buckets = [
        xxhash64(lit(band), substring("sketch", 1 + band * n_bytes, n_bytes))
        for band in range(likeness.n_bands)
    ]
    return nodes.select(
        "node", *keep, posexplode(array(*buckets)).alias("band", "bucket")
    )


def _find_candidates(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> Lookup:
    """Return ``node, centrality, sketch, text, n_bytes`` for nodes that share an LSH bucket.

    Centrality is a node's bucket collision count. In a group of variants the original has the most.
    """
    bucketed = _explode_lsh_buckets(nodes, likeness)
    shared_buckets = (
        bucketed.groupBy("bucket")
        .agg((count("*") - 1).alias("n_mates"))
        .filter("n_mates > 0")
    )
    collisions = lookup_join(bucketed, shared_buckets, ["bucket"]).groupBy("node")
    candidates = materialize_parquet(
        nodes.join(collisions.agg(F.sum("n_mates").alias("centrality")), "node")
    )

    # Read each text only from its first document to avoid shuffling its duplicates together.
    first_docs = Lookup.of(
        candidates.select("node", "text_key", xxhash64("first_id").alias("reader"))
    )
    keyed_texts = texts.withColumn("reader", xxhash64("doc_id"))
    matched = first_docs.attach_to(keyed_texts, ["text_key", "reader"])
    node_texts = matched.select("node", "text").dropDuplicates(["node"])
    enriched = node_texts.join(
        candidates.select("node", "centrality", "sketch"), "node"
    )
    return Lookup.store(enriched.withColumn("n_bytes", octet_length("text")))


def _find_component_roots(candidates: Lookup, likeness: SimilarityConfig) -> Lookup:
    """Return ``node, root`` for every non-root node of each class."""
    node_leaders = _find_bucket_leaders(candidates.table, likeness)
    components = find_tree_roots(
        _verified_links(_assign_best_leader_cells(node_leaders), candidates, likeness)
    )
    cell_rows = materialize_parquet(
        _assign_cross_component_cells(node_leaders, components)
    )
    probe_counts = cell_rows.filter("is_guest").groupBy("cell").count()
    is_hot = col("count") > _CROWD_SHARE * Limits.of(cell_rows).tile_rows
    hot_cells = Lookup.store(probe_counts.filter(is_hot).select("cell"))

    regular_rows = (
        materialize_parquet(hot_cells.attach_to(cell_rows, ["cell"], "left_anti"))
        if hot_cells.n_bytes
        else cell_rows
    )
    edges = _verified_links(regular_rows, candidates, likeness, guests_meet=True)
    components = connected_components(edges, components)
    if not hot_cells.n_bytes:
        return components
    hot_nodes = hot_cells.attach_to(cell_rows, ["cell"]).select(
        "node", col("node").alias("part")
    )
    hot_nodes = replace_with_roots(hot_nodes.distinct(), "part", components)
    # Materialize the hot cells' texts once, so that later joins don't move other nodes' texts.
    hot_candidates = Lookup.store(
        lookup_join(candidates.table.drop("centrality"), hot_nodes, ["node"])
    )
    return _merge_by_rare_shingles(hot_candidates, components, likeness)


def _merge_by_rare_shingles(
    hot_candidates: Lookup, parts: Lookup, likeness: SimilarityConfig
) -> Lookup:
    """Merge the components in ``parts`` along all edges among ``hot_candidates``.

    Each candidate must have its current component in the ``part`` column.
    """
    texts = spread(hot_candidates.table.select("node", "part", "n_bytes", "text"))
    node_leaders = find_rare_shingle_leaders(
        texts, likeness.shingle_words, likeness.threshold - _ROUNDING
    )

    cell_rows = _assign_best_leader_cells(node_leaders.filter("part != leader.part"))
    edges = _verified_links(
        replace_with_roots(cell_rows, "part", parts), hot_candidates, likeness
    )
    parts = connected_components(edges, parts)

    cell_rows = node_leaders.withColumns(
        {"cell": col("leader.node"), "home": col("leader.node")}
    )
    cell_rows = replace_with_roots(
        replace_with_roots(cell_rows.drop("leader"), "home", parts), "part", parts
    )
    cell_rows = cell_rows.withColumns(
        {"bands": lit(_ALL_BANDS), "is_guest": expr("part != home")}
    )
    edges = _verified_links(
        materialize_parquet(cell_rows.drop("home")),
        hot_candidates,
        likeness,
        guests_meet=True,
    )
    return connected_components(edges, parts)


def _find_bucket_leaders(
    candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Pair each node with the most central node of each of its shared buckets.

    Returns ``node, n_bytes, leader, bands``, where ``bands`` masks the bands with that leader.
    """
    bucketed = _explode_lsh_buckets(candidates, likeness, "centrality", "n_bytes")
    leader = F.max(struct("centrality", "node", "n_bytes")).alias("leader")
    buckets = bucketed.groupBy("bucket").agg(leader, count("*").alias("n_nodes"))
    with_leaders = lookup_join(
        bucketed, buckets.filter("n_nodes > 1").drop("n_nodes"), ["bucket"]
    )
    band_mask = bit_or(expr("shiftleft(1L, band)")).alias("bands")
    return materialize_parquet(
        with_leaders.groupBy("node", "n_bytes", "leader").agg(band_mask)
    )


def _assign_best_leader_cells(node_leaders: DataFrame) -> DataFrame:
    """Assign each node to the cell of its most central leader, with that leader as the probe."""
    best_leaders = node_leaders.groupBy("node", "n_bytes").agg(
        F.max("leader").alias("leader")
    )
    node_and_leader = inline(
        array(struct("node", "n_bytes"), struct("leader.node", "leader.n_bytes"))
    )
    cell_rows = best_leaders.filter("leader.node != node").select(
        col("leader.node").alias("cell"), node_and_leader
    )
    return materialize_parquet(cell_rows.distinct()).withColumns(
        {"part": col("node"), "bands": lit(_ALL_BANDS), "is_guest": expr("node = cell")}
    )


def _assign_cross_component_cells(node_leaders: DataFrame, parts: Lookup) -> DataFrame:
    """Group buckets into one cell per leader component. Nodes of other components are probes."""
    cell_rows = node_leaders.withColumns(
        {"cell": col("leader.node"), "part": col("node")}
    )
    cell_rows = replace_with_roots(
        replace_with_roots(cell_rows, "cell", parts), "part", parts
    )
    cell_rows = cell_rows.groupBy("cell", "node", "n_bytes", "part").agg(
        bit_or("bands").alias("bands")
    )
    return cell_rows.withColumn("is_guest", expr("part != cell"))


def _verified_links(
    seats: DataFrame,
    candidates: Lookup,
    likeness: SimilarityConfig,
    guests_meet: bool = False,
) -> DataFrame:
    """Return enough verified edges ``a, b`` to connect all matches in each cell of ``seats``.

    Each edge runs from a component to that of a probe. With ``guests_meet``, probes are also
    compared with each other.
    """
    limits = Limits.of(seats)
    load = 1 / max(8, limits.tile_rows // 8) + col("n_bytes") / max(
        1 << 16, limits.task_values
    )
    tiles = tiled(seats, col("node"), load, guests_meet, min_load=1 / 8)
    payloads = Lookup(
        candidates.table.select("node", "sketch", "text"), candidates.n_bytes
    )
    enriched = payloads.attach_to(tiles, ["node"])
    return map_tiles(
        enriched, lambda tile: _verify_tile_pairs(tile, likeness), "a bigint, b bigint"
    )


def _verify_tile_pairs(
    tile: pa.Table, likeness: SimilarityConfig
) -> Iterator[pa.Table]:
    """Verify a tile's candidate pairs, skipping those already in the same component."""
    component, bands, block = (
        tile[name].to_numpy() for name in ("part", "bands", "block")
    )
    probes, targets = (
        np.flatnonzero(block == tile[name][0].as_py()) for name in TILE_KEY_COLUMNS[1:]
    )
    registers = to_utf8_buffer(tile["sketch"].combine_chunks())[0].view(np.uint16)
    sketches = registers.reshape(len(tile), likeness.n_bands, likeness.band_registers)
    shingle_sets = extract_shingles(
        tile["text"].combine_chunks(), likeness.shingle_words
    )
    min_similarity = likeness.threshold - _ROUNDING

    labels, edges = component.copy(), []
    for i in probes:
        is_new_pair = (block[targets] != block[i]) | (targets > i)
        rows = targets[
            is_new_pair
            & (labels[targets] != labels[i])
            & (bands[targets] & bands[i] != 0)
        ]
        register_matches = sketches[rows] == sketches[i]
        shared_bands = register_matches.all(axis=2)
        # A pair that appears in several cells is verified in the one with its first shared band.
        owns_pair = shared_bands.any(axis=1) & (
            bands[i] >> shared_bands.argmax(axis=1) & 1 == 1
        )
        rows = rows[
            owns_pair & (register_matches.sum(axis=(1, 2)) >= likeness.min_agreeing)
        ]
        if len(rows):
            rows = rows[
                similarity_upper_bounds(
                    shingle_sets[i], [shingle_sets[j] for j in rows]
                )
                >= min_similarity
            ]
        for j in rows:
            if (
                labels[j] != labels[i]
                and probability_jaccard(shingle_sets[i], shingle_sets[j])
                >= min_similarity
            ):
                labels[labels == labels[j]] = labels[i]
                edges.append((component[j], component[i]))
    if edges:
        yield pa.table(dict(zip("ab", np.transpose(edges))))
