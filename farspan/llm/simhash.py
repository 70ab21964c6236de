"""Cluster near-duplicate documents using SimHash (Charikar, 2002) and ball hashing.

Two fingerprints within a Hamming radius can both reach a common value with at most half that many
bit flips, rounded up. Each distinct fingerprint therefore emits all *variants* within half the
radius, and fingerprints that collide on a variant are verified. However many documents are similar,
the fingerprints per variant are bounded by the size of the Hamming ball (65 for radius 2), so the
shuffle has no hot keys.
"""

import math
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    from_json,
    lit,
    lower,
    lpad,
)

from farspan.limits import Limits, require_positive
from farspan.llm.batches import lengths_to_offsets, derive_columns, to_utf8_buffer
from farspan.llm.text import sanitize_text
from farspan.plans.cluster import (
    MAX_TASKS,
    spread,
    materialize_parquet,
    materialize_with_metric,
    get_task_count,
)
from farspan.plans.components import connected_components, replace_with_roots
from farspan.plans.joins import lookup_join

_N_BITS = 64
_SEED = 42
# Radius 4 generates 2,081 variants per fingerprint; radius 5 would generate 43,745.
_MAX_RADIUS = 4
# Maximum number of shingles materialized as Python objects at once.
_SHINGLES_PER_BATCH = 1 << 16


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, fingerprint`` per row, using a bitwise majority vote of its shingle hashes.

    Shingles are ASCII-lowercased word n-grams, joined by spaces and hashed with XXH64. Duplicate
    shingles all count, and a tied bit is 0. A text with fewer than ``shingle_words`` words is one
    shingle, and a null or blank text has fingerprint 0. Texts are never truncated.
    """
    require_positive(shingle_words=shingle_words)

    def fingerprint_batch(texts: pa.Array) -> dict:
        return {"fingerprint": _majority_bits(*_hash_shingles(texts, shingle_words))}

    texts = spread(docs.select("doc_id", sanitize_text().alias("text")))
    return derive_columns(texts, "text", fingerprint_batch, "fingerprint bigint")


def find_simhash_components(
    docs: DataFrame, radius: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id, component_size`` for every row of ``docs``.

    See ``compute_fingerprints`` and ``with_fingerprint_components`` for edge cases.
    """
    return with_fingerprint_components(
        materialize_parquet(compute_fingerprints(docs, shingle_words)), radius
    )


def with_fingerprint_components(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Add ``component_id, component_size`` to a materialized ``doc_id, fingerprint`` DataFrame.

    Fingerprints are linked if their Hamming distance is at most ``radius``. ``component_id`` is the
    minimum ID in the connected component, and is null only if all its IDs are null. Duplicate rows
    all count, other columns are ignored, and empty input returns no rows.
    """
    if not 0 <= radius <= _MAX_RADIUS:
        raise ValueError(f"radius must lie between 0 and {_MAX_RADIUS}, got {radius}")
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    agg_exprs = F.min("doc_id").alias("doc_id"), count("*").alias("n_rows")
    distinct_fingerprints, n_distinct = materialize_with_metric(
        fingerprints.groupBy("fingerprint").agg(*agg_exprs), count("*")
    )
    roots = connected_components(
        _find_hamming_edges(distinct_fingerprints, n_distinct, radius)
    )

    with_roots = materialize_parquet(
        replace_with_roots(
            distinct_fingerprints.withColumn("root", col("fingerprint")), "root", roots
        )
    )
    components = with_roots.groupBy("root").agg(
        F.min("doc_id").alias("component_id"), F.sum("n_rows").alias("component_size")
    )
    non_singletons = components.filter("component_size > 1")
    component_lookup = lookup_join(
        with_roots.select("fingerprint", "root"), non_singletons, ["root"]
    )
    return lookup_join(
        fingerprints, component_lookup.drop("root"), ["fingerprint"], "left"
    ).select(
        *fingerprints.columns,
        coalesce("component_id", "doc_id").alias("component_id"),
        coalesce("component_size", lit(1)).alias("component_size"),
    )


def as_hex(fingerprint: Column) -> Column:
    """Format a fingerprint as an unsigned, 16-digit lowercase hex string."""
    return lpad(lower(F.hex(fingerprint)), _N_BITS // 4, "0")


def _find_hamming_edges(
    distinct_fingerprints: DataFrame, n_distinct: int, radius: int
) -> DataFrame:
    """Return verified edges ``a, b`` that yield the same components as all pairs within ``radius``.

    Fingerprints sharing a variant are paired only with its *hub*, the fingerprint nearest to it.
    At the midpoint of a matching pair, the hub is at least as near as either, so it links to both.
    """
    hamming_ball = [
        sum(1 << bit for bit in bits)
        for n_flips in range(math.ceil(radius / 2) + 1)
        for bits in combinations(range(_N_BITS), n_flips)
    ]
    signed_masks = np.array(hamming_ball, np.uint64).view(np.int64).tolist()
    masks = from_json(lit(str(signed_masks)), "array<bigint>")
    variants = distinct_fingerprints.select(
        "fingerprint", explode(masks).alias("flips")
    )
    variants = variants.selectExpr("fingerprint ^ flips AS variant", "flips")

    n_partitions_by_size = min(
        MAX_TASKS,
        n_distinct * len(hamming_ball) // Limits.of(distinct_fingerprints).task_values,
    )
    partitioned = variants.repartition(
        max(get_task_count(distinct_fingerprints.sparkSession), n_partitions_by_size),
        "variant",
    )
    distance_window = Window.partitionBy("variant").orderBy(bit_count("flips"), "flips")
    hub = first("flips").over(distance_window.rowsBetween(Window.unboundedPreceding, 0))
    collisions = partitioned.withColumn("hub", hub).filter("flips != hub")
    pairs = collisions.selectExpr("variant ^ flips AS a", "variant ^ hub AS b")
    pairs = pairs.selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    return pairs.filter(bit_count(expr("a ^ b")) <= radius)


def _hash_shingles(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the shingle count of each text."""
    split_texts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = split_texts.flatten().cast(pa.large_binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    word_bounds = lengths_to_offsets(is_word)[
        lengths_to_offsets(split_texts.value_lengths().to_numpy())
    ]
    # Append a space to every word so that each shingle is a contiguous slice of one buffer.
    empty, space = (pa.scalar(value, tokens.type) for value in (b"", b" "))
    data, offsets = to_utf8_buffer(
        pc.binary_join_element_wise(tokens.filter(is_word), empty, space)
    )
    buffer = data.tobytes()

    widths = np.minimum(np.diff(word_bounds), shingle_words)
    counts = np.diff(word_bounds) - widths + (widths > 0)
    first_words = np.arange(counts.sum()) + np.repeat(
        word_bounds[:-1] - lengths_to_offsets(counts)[:-1], counts
    )
    starts = offsets[first_words]
    ends = offsets[first_words + np.repeat(widths, counts)] - 1
    hashes = np.empty(len(first_words), np.uint64)
    for batch_start in range(0, len(first_words), _SHINGLES_PER_BATCH):
        batch = slice(batch_start, batch_start + _SHINGLES_PER_BATCH)
        shingles = [
            buffer[start:end]
            for start, end in zip(starts[batch].tolist(), ends[batch].tolist())
        ]
        hashes[batch] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
        )
    return hashes, counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute each text's bitwise majority, using byte histograms to count eight bits at once."""
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = np.repeat(256 * np.arange(len(counts)), counts)
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(counts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte_values in hashes.view(np.uint8).reshape(-1, _N_BITS // 8).T
    ]
    return (
        np.packbits(2 * np.hstack(bit_counts) > counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )
