"""Lossless prefix filtering of text pairs that overlap too little to match, e.g. only in boilerplate.

Shingles are ordered by ascending document frequency. Two texts have no overlap before their first
shared shingle, so the overlap is limited to their *suffix weights* (``rest``): the normalized weight
from that shingle on. Their similarity is therefore at most 1 / (1 / rest_a + 1 / rest_b - 1), and
texts only need to be joined on the few rare shingles where this bound reaches the threshold. Based
on Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection", 2008.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, inline, struct

from farspan.llm.batches import lengths_to_offsets, derive_columns
from farspan.llm.prob_minhash import extract_shingles
from farspan.plans.cluster import materialize_parquet
from farspan.plans.joins import lookup_join


def find_rare_shingle_leaders(
    texts: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Return ``node, part, n_bytes, leader`` for input rows of ``node, part, n_bytes, text``.

    Any two nodes in different parts whose similarity reaches ``threshold`` share a leader. A leader
    is the node with the largest suffix weight (``centrality``) for one of their rare shingles.
    """

    def compute_weighted_shingles(batch: pa.Array) -> dict:
        shingle_sets = extract_shingles(batch, shingle_words)
        hashes = np.concatenate([s.hashes for s in shingle_sets]).view(np.int64)
        normalized_weights = np.concatenate(
            [s.weights / s.weights.sum() for s in shingle_sets]
        )
        pairs = pa.StructArray.from_arrays(
            [hashes, normalized_weights], ["shingle", "share"]
        )
        offsets = lengths_to_offsets([len(s.hashes) for s in shingle_sets])
        return {"shingles": pa.ListArray.from_arrays(offsets, pairs)}

    def join_cross_part_shingles(df: DataFrame, agg_expr: Column) -> DataFrame:
        """Keep rows whose shingle occurs in multiple parts and add the per-shingle ``agg_expr``."""
        shingle_stats = df.groupBy("shingle").agg(
            agg_expr, expr("min(part) < max(part) AS crosses")
        )
        return lookup_join(
            df, shingle_stats.filter("crosses").drop("crosses"), ["shingle"]
        )

    shingled = derive_columns(
        texts,
        "text",
        compute_weighted_shingles,
        "shingles array<struct<shingle: bigint, share: double>>",
    )
    exploded = materialize_parquet(shingled).select(
        "node", "part", "n_bytes", inline("shingles")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("n_texts"), "shingle")
    suffix_weight = F.sum("share").over(
        frequency_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    weighted = join_cross_part_shingles(
        exploded, count("*").alias("n_texts")
    ).withColumn("rest", suffix_weight)
    rare_shingles = materialize_parquet(
        weighted.filter(col("rest") >= threshold).drop("share", "n_texts")
    )

    leader = F.max(struct(col("rest").alias("centrality"), "node", "part", "n_bytes"))
    with_leader = join_cross_part_shingles(rare_shingles, leader.alias("leader"))
    candidates = with_leader.filter(
        expr("1 / (1 / rest + 1 / leader.centrality - 1)") >= threshold
    )
    grouped = candidates.groupBy(
        "node", "part", "n_bytes", col("leader.node").alias("leader_node")
    )
    return materialize_parquet(
        grouped.agg(F.max("leader").alias("leader")).drop("leader_node")
    )
