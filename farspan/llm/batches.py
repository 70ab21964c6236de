"""Arrow and NumPy helpers for processing text within a task, in size-bounded batches."""

from collections.abc import Callable, Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farspan.kernels.tables import mark_run_starts
from farspan.plans.arrow import build_schema

_MAX_BATCH_BYTES = 4 << 20


def derive_columns(
    df: DataFrame,
    column: str,
    func: Callable[[pa.Array], Mapping],
    added_ddl: str,
    keep: bool = False,
) -> DataFrame:
    """Add the columns declared in ``added_ddl`` by applying ``func`` to ``column``.

    ``func`` receives a few megabytes of values per call and returns a mapping from each new column
    name to an array with one entry per input value. ``column`` is dropped unless ``keep`` is set.
    """
    passthrough_cols = [name for name in df.columns if keep or name != column]
    schema = build_schema(df, passthrough_cols, added_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in split_batch(batch, _MAX_BATCH_BYTES):
                columns = {name: chunk[name] for name in passthrough_cols} | dict(
                    func(chunk[column])
                )
                yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def split_batch(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Yield non-empty slices of ``batch``, each at most ``max_bytes`` unless it is a single row."""
    if len(batch) > 1 and batch.nbytes > max_bytes:
        n_slices = min(len(batch), 1 + int(1.1 * batch.nbytes / max_bytes))
        for start, end in pairwise(
            np.linspace(0, len(batch), n_slices + 1).round().astype(int)
        ):
            yield from split_batch(batch.slice(start, end - start), max_bytes)
    elif len(batch):
        yield batch


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and the ``n + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def cut(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a zero-copy binary array of the slices of ``data`` between consecutive ``offsets``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert slice lengths to start offsets, followed by the end offset of the last slice."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word offsets of each text."""
    hashes, indices, offsets = dictionary_encode_words(texts)
    return hashes[indices], offsets


def dictionary_encode_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like ``hash_words``, but return a hash dictionary, each word's index in it, and offsets."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    token_offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    return (
        hashes,
        encoded.indices.to_numpy()[is_word],
        lengths_to_offsets(is_word)[token_offsets],
    )


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of the 64-bit ``hashes``, and the inverse indices.

    Sorting values is much faster than argsort, so each hash's index is packed into its lowest bits.
    A stable sort, which is linear on nearly sorted input, then fixes the few left out of order.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = np.arange(len(hashes), dtype=np.uint64)
    packed |= hashes & ~index_mask
    packed.sort()
    packed &= index_mask
    order = packed.view(np.int64)
    sorted_hashes = hashes[order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        correction = sorted_hashes.argsort(kind="stable")
        order = order[correction]
        sorted_hashes = sorted_hashes[correction]
    is_run_start = mark_run_starts(sorted_hashes)
    inverse = np.empty(len(hashes), np.int32)
    inverse[order] = is_run_start.cumsum(dtype=np.int32) - 1
    return sorted_hashes[is_run_start], inverse


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes. A shorter input is hashed as one window."""
    windows = hashes
    for shift in range(1, min(width, len(hashes))):
        windows = splitmix64(windows[:-1]) + hashes[shift:]
    return windows
