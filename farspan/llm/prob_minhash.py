"""Weighted shingling, probability Jaccard similarity and ProbMinHash sketches.

Based on Ertl, "ProbMinHash - A Class of Locality-Sensitive Hash Algorithms for the (Probability)
Jaccard Similarity", 2020.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from farspan.llm.batches import lengths_to_offsets, splitmix64, hash_windows, hash_words

# The increment of the SplitMix64 generator, which is seeded with each shingle's hash.
_STRIDE = np.uint64(0x9E3779B97F4A7C15)


class Shingles(NamedTuple):
    """The distinct shingle hashes of a text in ascending order, and their weights."""

    hashes: np.ndarray
    weights: np.ndarray


def extract_shingles(texts: pa.Array, shingle_words: int) -> list[Shingles]:
    """Extract each text's shingles of ``shingle_words`` words, weighted by 1 + ln(count).

    Log scaling prevents a frequently repeated line from dominating the weights. A shorter or empty
    text produces a single shingle.
    """
    hashes, offsets = hash_words(texts)
    shingle_sets = []
    for start, end in zip(offsets, offsets[1:]):
        shingle_hashes = (
            hash_windows(hashes[start:end], shingle_words)
            if end > start
            else np.zeros(1, np.uint64)
        )
        unique_hashes, counts = np.unique(shingle_hashes, return_counts=True)
        shingle_sets.append(Shingles(unique_hashes, 1 + np.log(counts)))
    return shingle_sets


def sketch(shingles: Shingles, n_registers: int) -> np.ndarray:
    """Compute a ProbMinHash signature of 16-bit registers.

    Two texts match on each register with probability equal to their similarity. Each shingle is a
    Poisson process whose rate is its weight. Each arrival is assigned to a random register, which
    keeps the earliest shingle. Sampling stops for a shingle once its arrival time exceeds that of
    every register, so the cost is roughly O(n + m log m) instead of O(n * m).
    """
    hashes, weights = shingles
    min_times = np.full(n_registers, np.inf)
    selected_hashes = np.zeros(n_registers, np.uint64)
    last_times = np.zeros(len(hashes))
    n_drawn = 0
    n_draws = math.ceil(n_registers * math.log(n_registers + 1) / len(hashes))
    while len(hashes):
        increments = (
            np.arange(n_drawn + 1, n_drawn + n_draws + 1, dtype=np.uint64) * _STRIDE
        )
        random_bits = splitmix64(increments[:, None] + hashes)
        intervals = -np.log(((random_bits >> 24) + 0.5) * 2.0**-40)
        arrival_times = last_times + intervals.cumsum(axis=0) / weights
        registers = ((random_bits & 0xFFFFFF) * n_registers >> 24).view(np.int64)
        np.minimum.at(min_times, registers.ravel(), arrival_times.ravel())
        draw_idx, shingle_idx = np.nonzero(arrival_times == min_times[registers])
        selected_hashes[registers[draw_idx, shingle_idx]] = hashes[shingle_idx]

        is_active = arrival_times[-1] < min_times.max()
        hashes = hashes[is_active]
        weights = weights[is_active]
        last_times = arrival_times[-1, is_active]
        n_drawn, n_draws = n_drawn + n_draws, max(2, (n_drawn + n_draws) * 2 // 3)
    return splitmix64(selected_hashes).astype(np.uint16)


def probability_jaccard(a: Shingles, b: Shingles) -> float:
    """Compute the sum over shared shingles i of 1 / sum_j(max(a_j / a_i, b_j / b_i)).

    With equal weights this is the Jaccard similarity of the sets. When sorted by a_j / b_j, the
    maximum switches arguments only once, so all terms can be computed from cumulative sums.
    """
    indices = np.minimum(b.hashes.searchsorted(a.hashes), len(b.hashes) - 1)
    is_shared = b.hashes[indices] == a.hashes
    x = a.weights[is_shared]
    y = b.weights[indices[is_shared]]
    order = (x / y).argsort(kind="stable")
    x, y = x[order], y[order]
    suffix_sums_a = a.weights.sum() - x.cumsum()
    prefix_sums_b = b.weights.sum() - y.sum() + y.cumsum()
    return float((1 / (suffix_sums_a / x + prefix_sums_b / y)).sum())


def similarity_upper_bounds(a: Shingles, others: Sequence[Shingles]) -> np.ndarray:
    """Compute upper bounds on ``probability_jaccard`` between ``a`` and each of ``others``.

    All shared shingles are treated as one, which can only increase the similarity. The bounds are
    exact for equal weights.
    """
    hashes, weights = map(np.concatenate, zip(*others))
    offsets = lengths_to_offsets([len(other.hashes) for other in others])[:-1]
    indices = np.minimum(a.hashes.searchsorted(hashes), len(a.hashes) - 1)
    is_shared = a.hashes[indices] == hashes
    overlap_a = (
        np.add.reduceat(a.weights[indices] * is_shared, offsets) / a.weights.sum()
    )
    overlap_other = np.add.reduceat(weights * is_shared, offsets) / np.add.reduceat(
        weights, offsets
    )
    product = overlap_a * overlap_other
    return np.divide(
        product,
        overlap_a + overlap_other - product,
        out=np.zeros_like(product),
        where=product > 0,
    )
