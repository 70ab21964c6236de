"""Extract two separate feature views of a document for co-training: text and metadata."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, asinh, col, lit, pmod, rint, struct, xxhash64
from pyspark.sql.types import NumericType

from farspan.llm.batches import derive_columns, to_utf8_buffer, hash_windows, hash_words
from farspan.llm.text import sanitize_text
from farspan.plans.cluster import spread

VIEWS = ("text", "metadata")

_N_WORD_BUCKETS = 256
# One bucket per ASCII character, plus one shared by all non-ASCII bytes.
_N_BYTE_BUCKETS = 129
_N_TEXT_FEATURES = _N_WORD_BUCKETS + _N_BYTE_BUCKETS + 4
_N_METADATA_FEATURES = 512


def extract_feature_views(docs: DataFrame, metadata_cols: Sequence[str]) -> DataFrame:
    """Return ``doc_id, text_hash, views`` for every row, with each view compactly encoded.

    The text view contains hashed word frequencies, character frequencies, word and trigram
    repetition rates, word length and compression ratio. The metadata view hashes only
    ``metadata_cols``, with numeric values bucketed by order of magnitude. None of its features are
    computed from the text.
    """

    def hash_feature(col_name: str) -> Column:
        value = col(col_name)
        if isinstance(docs.schema[col_name].dataType, NumericType):
            value = rint(asinh(value) / math.log(2))
        return pmod(xxhash64(lit(col_name), value), _N_METADATA_FEATURES)

    feature_indices = (
        array(*map(hash_feature, metadata_cols)).cast("array<bigint>").alias("metadata")
    )
    df = docs.select("doc_id", feature_indices, sanitize_text().alias("text"))
    df = spread(df.withColumn("text_hash", xxhash64("text")))
    views = struct(col("content").alias("text"), "metadata").alias("views")
    return derive_columns(df, "text", _extract_text_features, "content binary").select(
        "doc_id", "text_hash", views
    )


def feature_matrix(views: pa.StructArray, view: str) -> np.ndarray:
    """Decode a view into a dense matrix with one row per document and values in [0, 1]."""
    encoded = views.field(view)
    if view == "text":
        return to_utf8_buffer(encoded)[0].reshape(
            len(encoded), _N_TEXT_FEATURES
        ) / np.float32(255)
    matrix = np.zeros((len(encoded), _N_METADATA_FEATURES), np.float32)
    row_indices = np.repeat(np.arange(len(encoded)), encoded.value_lengths().to_numpy())
    matrix[row_indices, encoded.flatten().to_numpy()] = 1
    return matrix


def _extract_text_features(texts: pa.Array) -> dict:
    hashes, word_offsets = hash_words(texts)
    data, byte_offsets = to_utf8_buffer(texts)
    doc_words = np.split(hashes, word_offsets[1:-1])
    doc_bytes = np.split(data, byte_offsets[1:-1])
    compressor = zstandard.ZstdCompressor(level=1)
    compressed_sizes = [
        len(compressor.compress(buffer.tobytes())) for buffer in doc_bytes
    ]
    return {
        "content": list(
            map(_quantize_text_features, doc_words, doc_bytes, compressed_sizes)
        )
    }


def _quantize_text_features(
    words: np.ndarray, data: np.ndarray, n_packed: int
) -> bytes:
    """Quantize each feature ratio to one byte, using square-root scaling to boost rare features."""
    n_words = max(1, len(words))
    trigrams = np.sort(hash_windows(words, 3))
    word_counts = np.bincount(
        (words % _N_WORD_BUCKETS).astype(int), minlength=_N_WORD_BUCKETS
    )
    byte_counts = np.bincount(
        np.minimum(data, _N_BYTE_BUCKETS - 1), minlength=_N_BYTE_BUCKETS
    )
    repeat_counts = np.array(
        [np.count_nonzero(hashes[1:] == hashes[:-1]) for hashes in (words, trigrams)]
    )
    byte_ratios = np.append(byte_counts, [len(words), min(n_packed, len(data))]) / max(
        1, len(data)
    )
    ratios = np.concatenate(
        [word_counts / n_words, byte_ratios, repeat_counts / n_words]
    )
    return np.rint(255 * np.sqrt(ratios)).astype(np.uint8).tobytes()
