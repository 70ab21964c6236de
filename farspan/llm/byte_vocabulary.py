"""Task-local steps of byte-level BPE: pre-tokenization, merging and decoding."""

import base64
import re
import sys
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import tiktoken

from farspan.llm.batches import lengths_to_offsets, cut, to_utf8_buffer

#: Pre-tokenization regex that splits a text into the pieces that the rank files expect.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Splitting a substring can give wrong boundaries only within this many characters of its ends.
UNSTABLE_BOUNDARY_CHARS = 3

# Only the class of a non-ASCII character matters, so texts are split using ASCII placeholders.
_CHAR_CLASS_PLACEHOLDERS = {r"\p{L}": "a", r"\p{N}": "0", r"\s": "\t"}
_ASCII_SPLIT = re.compile(
    SPLIT_PATTERN.replace(r"\p{L}\p{N}", "A-Za-z0-9")
    .replace(r"\p{L}", "[A-Za-z]")
    .replace(r"\p{N}", "[0-9]")
    .encode()
)


class ByteVocabulary(NamedTuple):
    """A byte-level BPE vocabulary, stored as the encoder and lookup tables that tasks need."""

    #: Encoder that applies BPE merges to its entire input as a single piece.
    merger: tiktoken.Encoding
    #: Maps each code point to an ASCII placeholder that the split pattern treats the same way.
    stand_ins: np.ndarray
    #: Token bytes indexed by id; null for unused ids.
    tokens: pa.Array

    @classmethod
    def load(cls, path: str) -> "ByteVocabulary":
        """Load a local file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        token_by_rank = {rank: token for token, rank in ranks.items()}
        tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )
        return cls(
            _build_encoding(r"(?s).+", ranks), _build_placeholder_table(), tokens
        )

    def piece_ends(self, texts: pa.Array) -> pa.Array:
        """Return the end offsets of each text's pieces, in code points."""

        def find_ends(text: str) -> np.ndarray:
            code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
            pieces = _ASCII_SPLIT.findall(self.stand_ins.take(code_points).tobytes())
            return np.fromiter(map(len, pieces), np.int32, len(pieces)).cumsum(
                dtype=np.int32
            )

        return pa.array(
            [find_ends(text) for text in texts.to_pylist()], pa.list_(pa.int32())
        )

    def encode_pieces(self, texts: pa.Array, ends: pa.Array) -> pa.Array:
        """Return token ids for ``texts`` split at ``ends``, encoding each distinct piece once."""
        data, text_offsets = to_utf8_buffer(texts)
        char_offsets = np.flatnonzero(np.append(data & 0xC0 != 0x80, True))
        n_pieces = ends.value_lengths().to_numpy()
        first_chars = np.repeat(char_offsets.searchsorted(text_offsets[:-1]), n_pieces)
        piece_offsets = char_offsets[
            np.append(0, first_chars + ends.flatten().to_numpy())
        ]

        pieces = cut(data, piece_offsets).dictionary_encode()
        distinct = pieces.dictionary.cast(pa.large_string()).to_numpy(
            zero_copy_only=False
        )
        encoded = pa.array(
            map(self.merger.encode_ordinary, distinct), pa.list_(pa.int32())
        )
        ids = encoded.take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(lengths_to_offsets(n_pieces)), ids.values
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to bytes. Raises ``ValueError`` for an out-of-vocabulary id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        in_range = (flat_ids >= 0) & (flat_ids < len(self.tokens))
        tokens = self.tokens.take(pa.array(flat_ids, mask=~in_range))
        if tokens.null_count:
            raise ValueError(f"{tokens.null_count} ids are not in the vocabulary")
        data, token_offsets = to_utf8_buffer(tokens)
        return cut(
            data,
            token_offsets[
                lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
            ],
        )


def _build_encoding(pattern: str, ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "farspan", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def _build_placeholder_table() -> np.ndarray:
    """Map each code point to the ASCII placeholder for its character class.

    Class membership comes from tiktoken because regex engines differ in Unicode version.
    """
    table = np.full(sys.maxunicode + 1, ord("!"), np.uint8)
    all_chars = (
        np.arange(len(table), dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    byte_ranks = {bytes([value]): value for value in range(256)}
    for pattern, placeholder in _CHAR_CLASS_PLACEHOLDERS.items():
        class_chars = bytes(
            _build_encoding(pattern, byte_ranks).encode_ordinary(all_chars)
        ).decode()
        table[np.frombuffer(class_chars.encode("utf-32-le"), "<u4")] = ord(placeholder)
    table[:128] = np.arange(128)
    return table
