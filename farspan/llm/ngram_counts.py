"""Corpus-wide counts of the n-gram that ends at each token.

Documents are tokenised once into blocks. For each order, every block counts its n-grams locally,
and Spark aggregates these partial counts and sends the totals back to the block. Each n-gram is
shuffled once per block regardless of its frequency, and no n-gram is pruned.

Words and n-grams are identified by 64-bit hashes. With 10^12 distinct values, one in twenty million
collides with another and shares its count.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
)

from farspan.limits import Limits
from farspan.llm.batches import (
    ddl_to_arrow_schema,
    lengths_to_offsets,
    dictionary_encode_words,
    factorize_hashes,
    split_batch,
    splitmix64,
)
from farspan.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    Route,
    PartialCounts,
    aggregate_partial_counts,
    align_totals,
    pack_ints,
    pack_deltas,
    unpack_ints,
)
from farspan.plans.cluster import spread, materialize_parquet, get_task_count

# Sentinel hashes for the start and end of a document.
_START, _END = 1, 2
_BLOCK_SCHEMA = (
    "docs array<struct<doc_id bigint, is_training boolean, is_deleted boolean, n_tokens bigint>>,"
    " vocabulary binary, tokens binary"
)
# Fan-in multiplier: partial counts are small, so a task can merge more than of other summaries.
_PARTIAL_COUNTS_PER_SUMMARY = 4


@dataclass(frozen=True)
class CountedBlock:
    """A block of documents and its count matrix, with a row per order and a column per token."""

    #: ``doc_id, is_training, is_deleted, n_tokens``.
    docs: pa.Table
    counts: np.ndarray


@dataclass(frozen=True)
class NgramCounts:
    """The materialized blocks of a corpus and their corpus-wide n-gram counts."""

    blocks: DataFrame
    totals: DataFrame
    order: int
    route: Route

    def applied_to(self, docs: DataFrame) -> "NgramCounts":
        """Look up the training counts for the n-grams of new ``doc_id, text`` rows.

        The stored training blocks are aggregated again. The new blocks add nothing to the counts.
        """
        query_docs = docs.withColumns(
            dict.fromkeys(["is_training", "is_deleted"], lit(False))
        )
        query_blocks = _build_blocks(query_docs).withColumn("block", -1 - col("block"))
        training_blocks = self.blocks.filter(array_contains("docs.is_training", True))
        combined = _count_blocks(training_blocks.unionByName(query_blocks), self.order)
        return replace(
            combined, blocks=query_blocks, totals=combined.totals.filter("sender < 0")
        )

    def documents(self) -> DataFrame:
        """Return ``doc_id, is_training, is_deleted, n_tokens`` for every document."""
        return self.blocks.select(inline("docs"))

    def vocabulary_size(self) -> int:
        """Return the number of distinct training tokens."""
        return self.totals.filter("order = 1").agg(F.sum("n_distinct")).first()[0] or 0

    def map_blocks(
        self, func: Callable[[CountedBlock], dict], schema: str, deleted: bool = False
    ) -> DataFrame:
        """Apply ``func`` to each block with its training counts and materialize the result.

        With ``deleted``, ``func`` receives only the deleted documents, and the counts exclude them.
        """
        order = self.order
        arrow_schema = ddl_to_arrow_schema(schema)

        def process_block(block: pa.Table, totals: pa.Table) -> pa.Table:
            return pa.table(
                func(_build_counted_block(block, totals, order, deleted)), arrow_schema
            )

        blocks = self.route.grouped(self.blocks, "block")
        cogrouped = blocks.cogroup(self.route.grouped(self.totals, "sender"))
        return materialize_parquet(cogrouped.applyInArrow(process_block, schema))


def count_ngrams(docs: DataFrame, order: int) -> NgramCounts:
    """Count n-grams up to ``order`` in rows of ``doc_id, text, is_training, is_deleted``."""
    return _count_blocks(_build_blocks(docs), order)


def _target_block_bytes(df: DataFrame) -> int:
    return max(1 << 12, 4 * Limits.of(df).task_values)


def _build_blocks(docs: DataFrame) -> DataFrame:
    block_bytes = _target_block_bytes(docs)
    arrow_schema = ddl_to_arrow_schema(_BLOCK_SCHEMA)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, block_bytes):
                yield pa.RecordBatch.from_pylist([_encode_block(chunk)], arrow_schema)

    blocks = spread(docs).mapInArrow(tokenise, _BLOCK_SCHEMA)
    return materialize_parquet(
        blocks.withColumn("block", monotonically_increasing_id())
    )


def _count_blocks(blocks: DataFrame, order: int) -> NgramCounts:
    block_tokens = aggregate(
        "docs.n_tokens", lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    n_blocks, n_tokens = blocks.agg(count("*"), F.sum(block_tokens)).first()
    min_shards = math.ceil(4 * (n_tokens or 0) / _target_block_bytes(blocks))
    n_shards = max(get_task_count(blocks.sparkSession), min_shards)
    route = Route.of(
        n_blocks, n_shards, _PARTIAL_COUNTS_PER_SUMMARY * Limits.of(blocks).fan_in
    )
    totals = [_aggregate_ngram_totals(blocks, n, route) for n in range(1, order + 1)]
    return NgramCounts(blocks, reduce(DataFrame.unionByName, totals), order, route)


def _aggregate_ngram_totals(blocks: DataFrame, order: int, route: Route) -> DataFrame:
    arrow_schema = ddl_to_arrow_schema(PARTIAL_COUNTS_SCHEMA)

    def emit_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block_id in enumerate(batch["block"].to_pylist()):
                partial_counts = _count_block_ngrams(batch.slice(row, 1), order).split(
                    block_id, route.fan_out
                )
                yield pa.RecordBatch.from_pylist(list(partial_counts), arrow_schema)

    return aggregate_partial_counts(
        blocks.mapInArrow(emit_partial_counts, PARTIAL_COUNTS_SCHEMA), route
    ).withColumn("order", lit(order))


def _encode_block(docs: pa.RecordBatch) -> dict:
    hashes, codes, offsets = dictionary_encode_words(docs["text"])
    vocabulary, vocab_ids = factorize_hashes(np.append(hashes, np.uint64(_END)))
    token_ids = vocab_ids[np.insert(codes, offsets[1:], -1)]
    metadata = docs.drop_columns("text").append_column(
        "n_tokens", pa.array(np.diff(offsets) + 1)
    )
    return {
        "docs": metadata.to_pylist(),
        "vocabulary": pack_deltas(vocabulary),
        "tokens": pack_ints(token_ids),
    }


def _get_block_documents(block: pa.Table | pa.RecordBatch) -> pa.Table:
    return pa.Table.from_struct_array(block["docs"][0].values)


def _hash_ngrams(
    block: pa.Table | pa.RecordBatch, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-gram hashes and the index of the one ending at each token."""
    vocabulary = unpack_ints(block["vocabulary"][0]).cumsum()
    token_ids = unpack_ints(block["tokens"][0])
    if order == 1:
        return vocabulary, token_ids
    doc_starts = lengths_to_offsets(_get_block_documents(block)["n_tokens"].to_numpy())[
        :-1
    ]
    keys = token_hashes = vocabulary[token_ids]
    for _ in range(1, order):
        contexts = np.roll(keys, 1)
        contexts[doc_starts] = _START
        keys = splitmix64(contexts) + token_hashes
    return factorize_hashes(keys)


def _count_block_ngrams(block: pa.RecordBatch, order: int) -> PartialCounts:
    docs, (keys, ngram_ids) = _get_block_documents(block), _hash_ngrams(block, order)
    training_counts, deleted_counts = (
        np.bincount(
            ngram_ids[np.repeat(docs[flag_col], docs["n_tokens"])], minlength=len(keys)
        )
        for flag_col in ("is_training", "is_deleted")
    )
    return PartialCounts(keys, training_counts, deleted_counts)


def _build_counted_block(
    block: pa.Table, totals: pa.Table, order: int, deleted: bool
) -> CountedBlock:
    docs, counts = _get_block_documents(block), []
    token_filter = (
        np.repeat(docs["is_deleted"], docs["n_tokens"]) if deleted else slice(None)
    )
    for n in range(1, order + 1):
        training_counts, deleted_counts = align_totals(
            totals.filter(totals["order"].to_numpy() == n)
        )
        ngram_ids = _hash_ngrams(block, n)[1][token_filter]
        counts.append(
            (training_counts - deleted_counts if deleted else training_counts)[
                ngram_ids
            ]
        )
    return CountedBlock(
        docs.filter(docs["is_deleted"]) if deleted else docs, np.stack(counts)
    )
