"""Count SentencePiece BPE tokens, skipping BPE merges for pre-tokens known to be a single token.

A pre-token is a run of spaces plus the characters up to the next space. Before reading any text,
the vocabulary is checked to verify that no token crosses a pre-token boundary and to find the
pre-tokens that encode as one token. Tasks count those directly and encode every other distinct
pre-token once per batch.
"""

import re
import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from sentencepiece import SentencePieceProcessor

from farspan.llm.batches import lengths_to_offsets, cut, derive_columns, to_utf8_buffer
from farspan.llm.text import sanitize_text
from farspan.plans.cluster import spread

# SentencePiece's whitespace marker. A literal occurrence in a text is also treated as a space.
_SPACE_MARK = "▁"
_SPACE = ord(" ")


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece model and the pre-tokens verified to encode as a single token."""

    model: SentencePieceProcessor
    whole_tokens: pa.Array

    @classmethod
    def load(cls, path: str) -> "PieceVocabulary":
        """Load a local ``.model`` file. Raise ``ValueError`` if the fast path could miscount."""
        model = SentencePieceProcessor(model_file=path)
        pieces = [
            model.id_to_piece(i).replace(_SPACE_MARK, " ")
            for i in range(model.vocab_size())
        ]
        if any(re.search("[^ ] ", piece) for piece in pieces):
            raise ValueError(f"{path} has tokens that reach across words")
        probe = "  " + "".join(
            map(chr, [*range(0xD800), *range(0xE000, sys.maxunicode + 1)])
        )
        if model.normalize(probe) != f" {probe}".replace(" ", _SPACE_MARK):
            raise ValueError(
                f"{path} must put a space before a text and change nothing else"
            )
        candidates = pa.array(
            [p.encode() for p in pieces if p.startswith(" ")], pa.large_binary()
        )
        return cls(
            model, candidates.filter(_count_merged_tokens(model, candidates) == 1)
        )

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's total token count and its count of tokens that skipped BPE merges."""
        normalized = pc.binary_join_element_wise(
            "", pc.replace_substring(texts, _SPACE_MARK, " "), " "
        )
        data, text_offsets = to_utf8_buffer(
            pc.if_else(pc.equal(texts, ""), "", normalized)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        pre_tokens = cut(data, boundaries).dictionary_encode()
        distinct = pre_tokens.dictionary
        codes = pre_tokens.indices.to_numpy()
        is_single_token = pc.is_in(distinct, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(distinct), np.int64)
        token_counts[~is_single_token] = _count_merged_tokens(
            self.model, distinct.filter(~is_single_token)
        )
        start_indices = np.searchsorted(boundaries, text_offsets)
        return tuple(
            np.diff(lengths_to_offsets(counts[codes])[start_indices])
            for counts in (token_counts, is_single_token)
        )


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, n_whole_tokens`` for every row, including duplicates.

    Counts are exact and exclude BOS and EOS tokens. A null or empty text has zero tokens. Texts
    are never truncated, other columns are ignored, and empty input returns no rows.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(
        (vocabulary.model, vocabulary.whole_tokens)
    )

    def count_batch(texts: pa.Array) -> dict:
        n_tokens, n_whole_tokens = PieceVocabulary(*broadcast_vocab.value).count(texts)
        return {"n_tokens": n_tokens, "n_whole_tokens": n_whole_tokens}

    texts = spread(docs.select("doc_id", sanitize_text().alias("text")))
    with_byte_counts = texts.withColumn("n_bytes", octet_length("text").cast("bigint"))
    return derive_columns(
        with_byte_counts, "text", count_batch, "n_tokens bigint, n_whole_tokens bigint"
    )


def _count_merged_tokens(
    model: SentencePieceProcessor, pre_tokens: pa.Array
) -> np.ndarray:
    """Count the BPE tokens in each pre-token.

    The first space is stripped because the model adds it back. It does not do so for empty input,
    so a lone space is counted as one token explicitly.
    """
    stripped = pc.utf8_slice_codeunits(pre_tokens.cast(pa.large_string()), 1)
    encoded = model.encode(
        stripped.to_numpy(zero_copy_only=False).tolist(), num_threads=1
    )
    return np.maximum(1, np.fromiter(map(len, encoded), np.int64, len(pre_tokens)))
