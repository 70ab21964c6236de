"""Score documents with an n-gram model smoothed by deleted interpolation.

A token's probability is a mixture of the uniform distribution and the maximum-likelihood estimates
of every order. The weights are bucketed by the length of the longest context seen in training and
the log2 of its count. They are fitted by holding out ("deleting") a fraction of the training
documents from the counts and maximising their likelihood with expectation-maximisation (EM). The
final model then uses all training counts. See Jelinek and Mercer, 1980.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    get,
    lit,
    log,
    pmod,
    xxhash64,
)

from farspan.limits import require_positive
from farspan.llm.batches import lengths_to_offsets
from farspan.llm.ngram_counts import CountedBlock, NgramCounts, count_ngrams
from farspan.llm.text import sanitize_text
from farspan.plans.arrow import create_local_df

# Number of buckets per context length: one for each bit length of the context count.
_N_FREQUENCIES = 64
# Additive smoothing constant for the baseline unigram model.
_BASE_PSEUDO_COUNT = 0.1
# EM stops when the log-likelihood improves by less than this many nats per token.
_TOLERANCE = 1e-4


class CorpusSize(NamedTuple):
    """The size of a set of training documents."""

    n_docs: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class InterpolatedModel:
    """A fitted model, with the n-gram counts needed to score its input documents."""

    counts: NgramCounts
    size: CorpusSize
    #: Interpolation weights, one row per bucket: the uniform distribution, then orders 1 and up.
    weights: np.ndarray

    def scores(self, docs: DataFrame | None = None) -> DataFrame:
        """Return ``doc_id, is_training, n_tokens, n_known, base_score, score, perplexity`` per row.

        ``score`` is the log10 probability of the whole text, and ``base_score`` is the same under
        a unigram model with add-0.1 smoothing. ``perplexity`` is per token, so it is comparable
        across text lengths. ``n_known`` counts the tokens that were seen in training.

        Scores ``docs`` if given, otherwise the documents passed to ``fit_language_model``. ``docs``
        do not update the model, so their ``is_training`` is false, and edge cases are handled as
        during fitting. Each call with ``docs`` costs one pass over the stored training tokens.
        """
        size = self.size
        weights = self.weights
        counts = self.counts
        if docs is not None:
            counts = counts.applied_to(docs.select(*_id_and_text_columns()))

        def score_block(block: CountedBlock) -> dict:
            lengths = block.docs["n_tokens"].to_numpy()
            unigrams = block.counts[0]
            estimates, buckets = _estimate_probabilities(block, size)
            mixture = sum(
                weight[buckets] * probs for weight, probs in zip(weights.T, estimates)
            )
            smoothed_total = size.n_tokens + _BASE_PSEUDO_COUNT * (size.n_distinct + 1)
            per_token = {
                "n_known": (unigrams > 0).astype(np.int64),
                "base_score": np.log10(
                    (unigrams + _BASE_PSEUDO_COUNT) / smoothed_total
                ),
                "score": np.log10(mixture),
            }
            doc_starts = lengths_to_offsets(lengths)[:-1]
            sums = {
                name: np.add.reduceat(values, doc_starts)
                for name, values in per_token.items()
            }
            return {
                name: block.docs[name] for name in ("doc_id", "is_training", "n_tokens")
            } | sums

        scored = counts.map_blocks(
            score_block,
            "doc_id bigint, is_training boolean, n_tokens bigint, n_known bigint,"
            " base_score double, score double",
        )
        return scored.withColumn("perplexity", expr("pow(10, -score / n_tokens)"))


def fit_language_model(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    is_deleted: Column | None = None,
    max_iterations: int = 30,
) -> InterpolatedModel:
    """Fit a model on the documents matching ``is_training``, ready to score all of ``docs``.

    Texts are tokenized into ASCII-lowercased words plus an end-of-text token, which is the only
    token of a null or empty text. Rows are not deduplicated. All out-of-vocabulary words map to one
    extra token, and every score is 0 if there are no training documents. The weights are fitted on
    the training documents held out by ``is_deleted``, by default 10% of the texts along with all
    their duplicates. Texts are never truncated, other columns are ignored, and empty input yields
    no scores.
    """
    require_positive(order=order, max_iterations=max_iterations)
    if is_deleted is None:
        is_deleted = pmod(xxhash64(sanitize_text()), lit(10)) == 0
    flagged_docs = docs.select(
        *_id_and_text_columns(),
        is_training.eqNullSafe(True).alias("is_training"),
        (is_training & is_deleted).eqNullSafe(True).alias("is_deleted"),
    )
    counts = count_ngrams(flagged_docs, order)
    n_distinct = counts.vocabulary_size()

    def get_corpus_size(condition: str) -> CorpusSize:
        subset = counts.documents().filter(condition)
        n_docs, n_tokens = subset.agg(count("*"), F.sum("n_tokens")).first()
        return CorpusSize(n_docs, n_tokens or 0, n_distinct)

    events = _held_out_events(counts, get_corpus_size("is_training AND NOT is_deleted"))
    weights = _fit_weights(events, order, max_iterations)
    return InterpolatedModel(counts, get_corpus_size("is_training"), weights)


def _id_and_text_columns() -> tuple[Column, Column]:
    return col("doc_id").cast("bigint"), sanitize_text().alias("text")


def _estimate_probabilities(
    block: CountedBlock, size: CorpusSize
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each token's probability at every order, starting with uniform, and its bucket.

    Every context is followed by exactly one token, so its count equals that of the (n-1)-gram
    ending at the previous token.
    """
    n_tokens = block.counts.shape[1]
    doc_starts = lengths_to_offsets(block.docs["n_tokens"].to_numpy())[:-1]
    estimates = [np.full(n_tokens, 1 / (size.n_distinct + 1))]
    buckets = np.zeros(n_tokens, np.int32)
    context_counts = np.full(n_tokens, size.n_tokens)
    for order, ngram_counts in enumerate(block.counts, 1):
        estimates.append(ngram_counts / np.maximum(context_counts, 1))
        buckets = np.where(
            context_counts > 0,
            order * _N_FREQUENCIES + np.frexp(context_counts)[1],
            buckets,
        )
        context_counts = np.roll(ngram_counts, 1)
        context_counts[doc_starts] = size.n_docs
    return estimates, buckets


def _held_out_events(counts: NgramCounts, retained_size: CorpusSize) -> DataFrame:
    """Return ``bucket, p0, p1, ..., n`` for held-out tokens, estimated from retained documents."""
    columns = ["bucket", *(f"p{order}" for order in range(counts.order + 1))]

    def count_events(block: CountedBlock) -> dict:
        estimates, buckets = _estimate_probabilities(block, retained_size)
        rows = pa.table(
            [buckets, *(probs.astype(np.float32) for probs in estimates)], columns
        )
        grouped = rows.group_by(columns, use_threads=False).aggregate(
            [([], "count_all")]
        )
        return {name: grouped[name] for name in columns} | {"n": grouped["count_all"]}

    probability_ddl = ", ".join(f"{name} float" for name in columns[1:])
    return counts.map_blocks(
        count_events, f"bucket int, {probability_ddl}, n bigint", deleted=True
    )


def _fit_weights(events: DataFrame, order: int, max_iterations: int) -> np.ndarray:
    """Fit the interpolation weights with EM, using one aggregation over all events per iteration.

    Each bucket is smoothed with one pseudo-event equal to the average for its context length, so
    no usable order gets zero weight and empty buckets still get reasonable weights.
    """
    usable_orders = np.tri(order + 1)[:, None, :]
    uniform = usable_orders / usable_orders.sum(axis=2, keepdims=True)
    weights = np.repeat(uniform, _N_FREQUENCIES, axis=1).reshape(-1, order + 1)

    components = [get("weights", i) * col(f"p{i}") for i in range(order + 1)]
    n, mixture = col("n"), sum(components)
    agg_exprs = [
        F.sum(n * log(mixture)),
        *(F.sum(n * component / mixture) for component in components),
    ]
    log_likelihood = -np.inf
    for _ in range(max_iterations):
        rows = list(enumerate(weights.tolist()))
        weights_df = create_local_df(
            events.sparkSession, rows, "bucket int, weights array<double>"
        )
        bucket_stats = (
            events.join(broadcast(weights_df), "bucket")
            .groupBy("bucket")
            .agg(*agg_exprs)
            .collect()
        )
        if not bucket_stats:
            break
        buckets, log_sums, *responsibilities = np.transpose(bucket_stats)
        expected_counts = np.zeros_like(weights)
        expected_counts[buckets.astype(int)] = np.transpose(responsibilities)
        expected_counts = expected_counts.reshape(order + 1, _N_FREQUENCIES, order + 1)
        prior = _normalise(expected_counts.sum(axis=1, keepdims=True) + uniform)
        weights = _normalise(expected_counts + prior).reshape(weights.shape)

        prev_log_likelihood = log_likelihood
        log_likelihood = log_sums.sum() / expected_counts.sum()
        if log_likelihood - prev_log_likelihood < _TOLERANCE:
            break
    return weights


def _normalise(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)
