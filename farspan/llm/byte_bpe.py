"""Byte-level BPE over overlapping chunks, matching tiktoken's token ids for the whole text.

Chunks are pre-tokenized into pieces independently. A chunk may start in the middle of a piece, but
the pattern has no lookbehind, so adjacent chunks agree from their first shared boundary onwards.
They are stitched at that boundary, called the seam. If one piece spans their entire overlap, they
are concatenated instead. The segments between seams are then encoded independently.

A text that fits in one chunk needs no stitching, so these steps run on it without a shuffle.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    inline,
    lag,
    lead,
    length,
    monotonically_increasing_id,
    sort_array,
    struct,
    substr,
    transform,
)

from farspan.llm.batches import derive_columns
from farspan.llm.byte_vocabulary import UNSTABLE_BOUNDARY_CHARS, ByteVocabulary
from farspan.llm.text import sanitize_text
from farspan.plans.cluster import spread, materialize_parquet, get_task_count

_IDS_SCHEMA = "ids array<int>"


def encode_texts(
    docs: DataFrame,
    vocabulary: ByteVocabulary,
    keep: Sequence[str] = ("doc_id",),
    chunk_chars: int = 32_768,
    overlap_chars: int = 256,
    verify: bool = False,
) -> DataFrame:
    """Tokenize ``text`` and return the ``keep`` columns and token ``ids`` for every row.

    Duplicate rows are preserved. A null or empty text yields no ids, and special-token strings are
    treated as ordinary text. With ``verify``, the job fails unless all ids decode back to their
    text. Texts are never truncated, other columns are ignored, and empty input yields empty output.
    """
    if not 4 * UNSTABLE_BOUNDARY_CHARS <= overlap_chars <= chunk_chars:
        raise ValueError(
            f"overlap_chars must lie between {4 * UNSTABLE_BOUNDARY_CHARS} and chunk_chars"
        )
    n_tasks = get_task_count(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def chunk_texts(texts: pa.Array) -> dict:
        def chunk_text(text: str) -> list[tuple[int, str]]:
            starts = range(0, len(text) - overlap_chars, chunk_chars)
            return [
                (start, text[start : start + chunk_chars + overlap_chars])
                for start in starts
            ]

        return {"chunks": list(map(chunk_text, texts.to_pylist()))}

    def pretokenize(texts: pa.Array) -> dict:
        return {"ends": ByteVocabulary(*broadcast_vocab.value).piece_ends(texts)}

    def encode(texts: pa.Array, ends: pa.Array) -> dict:
        vocab = ByteVocabulary(*broadcast_vocab.value)
        ids = vocab.encode_pieces(texts, ends)
        if verify and not vocab.decode(ids).equals(texts.cast(pa.large_binary())):
            raise RuntimeError(
                "the vocabulary does not decode its own ids to the same bytes"
            )
        return {"ids": ids}

    texts = docs.select(struct(*keep).alias("row"), sanitize_text().alias("text"))
    is_one_chunk = length("text") <= chunk_chars + overlap_chars
    short_encoded = derive_columns(
        spread(texts.filter(is_one_chunk)),
        "text",
        lambda t: encode(t, **pretokenize(t)),
        _IDS_SCHEMA,
    )

    long_docs = materialize_parquet(
        texts.filter(~is_one_chunk).withColumn("doc", monotonically_increasing_id())
    )
    chunks = derive_columns(
        long_docs.drop("row"),
        "text",
        chunk_texts,
        "chunks array<struct<start:int, text:string>>",
    )
    chunks = chunks.select("doc", inline("chunks")).repartition(n_tasks, "doc", "start")
    segments = _stitch_chunks(
        derive_columns(chunks, "text", pretokenize, "ends array<int>", keep=True),
        overlap_chars,
    )
    segments = segments.repartition(n_tasks, "doc", "segment")
    encoded = derive_columns(
        segments, "pieces", lambda pieces: encode(*pieces.flatten()), _IDS_SCHEMA
    )
    sorted_segments = sort_array(collect_list(struct("segment", "ids")))
    ids_by_doc = encoded.groupBy("doc").agg(
        flatten(sorted_segments["ids"]).alias("ids")
    )
    long_encoded = ids_by_doc.join(long_docs.drop("text"), "doc").drop("doc")
    return short_encoded.unionByName(long_encoded).select("row.*", "ids")


def decode_ids(
    encoded: DataFrame, vocabulary: ByteVocabulary, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode ``ids`` and return the ``keep`` columns and the raw ``decoded`` bytes for every row.

    The result stays binary because a list of ids may end in the middle of a character. Null ``ids``
    yield no bytes, and an out-of-vocabulary id fails the job.
    """
    broadcast_vocab = encoded.sparkSession.sparkContext.broadcast(tuple(vocabulary))

    def decode(ids: pa.Array) -> dict:
        return {"decoded": ByteVocabulary(*broadcast_vocab.value).decode(ids)}

    rows = encoded.select(struct(*keep).alias("row"), "ids")
    return derive_columns(rows, "ids", decode, "decoded binary").select(
        "row.*", "decoded"
    )


def _stitch_chunks(chunks: DataFrame, overlap_chars: int) -> DataFrame:
    """Stitch ``doc, start, text, ends`` chunks into ``doc, segment, pieces`` rows.

    ``pieces`` is a struct of the segment's text and the end offsets of its pieces.
    """
    doc_window = Window.partitionBy("doc").orderBy("start")
    start, next_start, part_start, part_end = map(
        col, ("start", "following", "since", "until")
    )

    with_doc_offsets = chunks.withColumn(
        "ends", transform("ends", lambda end: start + end)
    )
    overlap_ends = F.filter(
        "ends", lambda end: end <= start + overlap_chars - UNSTABLE_BOUNDARY_CHARS
    )
    seam = array_min(array_intersect("ends", lead(overlap_ends).over(doc_window)))
    with_seams = with_doc_offsets.withColumns(
        {"seam": seam, "following": lead(start).over(doc_window)}
    )

    split_offset = coalesce(
        "seam", next_start + overlap_chars // 2, start + length("text")
    )
    with_ranges = with_seams.withColumn("until", split_offset).withColumns(
        {
            "since": lag(part_end, default=0).over(doc_window),
            "segment": count("seam").over(
                doc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )
    part = struct(
        part_start,
        substr("text", part_start - start + 1, part_end - part_start).alias("text"),
        F.filter("ends", lambda end: (end > part_start) & (end <= part_end)).alias(
            "ends"
        ),
    )
    segments = with_ranges.groupBy("doc", "segment").agg(
        F.min(part_start).alias("origin"), sort_array(collect_list(part)).alias("parts")
    )
    pieces = struct(
        concat_ws("", "parts.text").alias("text"),
        transform(flatten("parts.ends"), lambda end: end - col("origin")).alias("ends"),
    )
    return segments.select("doc", "segment", pieces.alias("pieces"))
