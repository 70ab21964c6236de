import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from farspan.llm.language_model import fit_language_model
from tests.helpers import nulls_last_key, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_lowercase_words

START, END = "<start of text>", "<end of text>"


class ReferenceTrigramModel:
    """In-memory reference implementation of an interpolated trigram model."""

    def __init__(self, texts):
        self.grams = Counter(
            g[-n:] for text in texts for g in extract_trigrams(text) for n in (1, 2, 3)
        )
        self.contexts = Counter()
        for gram, count in self.grams.items():
            self.contexts[gram[:-1]] += count
        self.vocabulary = [gram[0] for gram in self.grams if len(gram) == 1]

    def event(self, gram):
        seen_orders = [n for n in (1, 2, 3) if self.contexts[gram[-n:-1]]]
        bucket = (
            64 * seen_orders[-1]
            + self.contexts[gram[-seen_orders[-1] : -1]].bit_length()
        )
        estimates = [
            self.grams[gram[-n:]] / (self.contexts[gram[-n:-1]] or 1) for n in (1, 2, 3)
        ]
        return bucket, [1 / (len(self.vocabulary) + 1), *estimates]

    def probability(self, gram, weights):
        bucket, estimates = self.event(gram)
        return weights[bucket] @ estimates


def extract_trigrams(text):
    tokens = [START, START, *split_lowercase_words(text), END]
    return list(zip(tokens, tokens[1:], tokens[2:]))


def generate_markov_text(seed):
    """Generate synthetic text in which most words depend on the previous one or two."""
    rng = random.Random(seed)
    words = [rng.randrange(12), rng.randrange(12)]
    for _ in range(rng.randrange(80)):
        candidates = [
            (words[-1] + 1) % 12,
            (words[-1] + words[-2]) % 12,
            rng.randrange(300),
        ]
        words += rng.choices(candidates, [3, 4, 1])
    return " ".join(f"{rng.choice('wW')}{word}" for word in words)


ROWS = [(i, generate_markov_text(i), None) for i in range(300)]


def fit(spark, rows, **options):
    doc_id = col("doc_id")
    docs = documents(spark, rows)
    return fit_language_model(
        docs, doc_id % 10 != 0, is_deleted=doc_id % 5 == 1, **options
    )


def is_training(doc_id):
    return doc_id is not None and doc_id % 10 != 0


def test_scores_match_brute_force(spark, either_join):
    rows = ROWS + EDGE_CASE_ROWS
    model = fit(spark, rows, max_iterations=3)
    reference = ReferenceTrigramModel([text for i, text, _ in rows if is_training(i)])
    n_tokens = reference.contexts[()]
    n_distinct = len(reference.vocabulary)
    assert model.size[1:] == (n_tokens, n_distinct)

    def score_document(doc_id, text):
        counts = [reference.grams[gram[-1:]] for gram in extract_trigrams(text)]
        base_score = sum(
            math.log10((c + 0.1) / (n_tokens + 0.1 * (n_distinct + 1))) for c in counts
        )
        score = sum(
            math.log10(reference.probability(gram, model.weights))
            for gram in extract_trigrams(text)
        )
        return (
            doc_id,
            is_training(doc_id),
            len(counts),
            np.count_nonzero(counts),
            base_score,
            score,
        )

    expected = sorted(
        (score_document(i, text) for i, text, _ in rows), key=nulls_last_key
    )
    expected = [(*row, 10 ** (-row[-1] / row[2])) for row in expected]
    assert collect_sorted_rows(model.scores()) == [
        pytest.approx(row) for row in expected
    ]
    for context in [(START, START), ("w1", "w2"), ("unknown", "w2"), ("w1", "unknown")]:
        trigrams = [(*context, word) for word in [*reference.vocabulary, "unknown"]]
        assert sum(
            reference.probability(gram, model.weights) for gram in trigrams
        ) == pytest.approx(1)


def test_deleted_interpolation_weights_maximize_held_out_likelihood(spark):
    model = fit(spark, ROWS)
    reference = ReferenceTrigramModel(
        [text for i, text, _ in ROWS if is_training(i) and i % 5 != 1]
    )
    events = [
        reference.event(gram)
        for i, text, _ in ROWS
        if i % 5 == 1
        for gram in extract_trigrams(text)
    ]
    buckets, estimates = map(np.array, zip(*events))

    em_weights = np.full_like(model.weights, 0.25)
    for _ in range(300):
        weighted_probs = em_weights[buckets] * estimates
        em_weights = np.full_like(em_weights, 1e-12)
        np.add.at(
            em_weights,
            buckets,
            weighted_probs / weighted_probs.sum(axis=1, keepdims=True),
        )
        em_weights /= em_weights.sum(axis=1, keepdims=True)
    learned_loglik, optimal_loglik, uniform_loglik = (
        np.log((weights[buckets] * estimates).sum(axis=1)).mean()
        for weights in (model.weights, em_weights, np.full_like(em_weights, 0.25))
    )
    assert uniform_loglik + 0.1 < learned_loglik > optimal_loglik - 0.005

    held_out_df = model.scores().filter("NOT is_training")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.75 * base_score


def test_held_out_documents_do_not_affect_training_scores(spark):
    modified_rows = [
        (i, text if is_training(i) else "w1 " * 50, None) for i, text, _ in ROWS
    ]
    before, after = (
        collect_sorted_rows(
            fit(spark, rows, order=2, max_iterations=2).scores().filter("is_training")
        )
        for rows in (ROWS, modified_rows)
    )
    assert after == [pytest.approx(row) for row in before]


def test_scores_new_documents_using_only_training_counts(spark, either_join):
    model = fit(spark, ROWS, max_iterations=1)
    reference = ReferenceTrigramModel([text for i, text, _ in ROWS if is_training(i)])
    new_rows = [
        (i, generate_markov_text(1000 + i), None) for i in range(40)
    ] + EDGE_CASE_ROWS

    def score_document(doc_id, text):
        log_probs = [
            math.log10(reference.probability(gram, model.weights))
            for gram in extract_trigrams(text)
        ]
        return doc_id, False, len(log_probs), sum(log_probs)

    expected = sorted(
        (score_document(i, text) for i, text, _ in new_rows), key=nulls_last_key
    )
    scores = model.scores(documents(spark, new_rows))
    columns = "doc_id", "is_training", "n_tokens", "score"
    assert collect_sorted_rows(scores, *columns) == [
        pytest.approx(row) for row in expected
    ]


def test_partition_count_depends_on_token_count_not_session_config(spark, set_limits):
    set_limits(task_values=1024)
    counts = fit(spark, ROWS * 3, order=1, max_iterations=1).counts
    n_tokens = counts.documents().agg(F.sum("n_tokens")).first()[0]
    by_block = counts.route.grouped(counts.blocks, "block").count()
    assert by_block.rdd.getNumPartitions() >= n_tokens / 1024 > 30


def test_empty_training_set(spark):
    assert collect_sorted_rows(fit(spark, [(0, "a b", None)]).scores()) == [
        (0, False, 3, 0, 0.0, 0.0, 1.0)
    ]
    model = fit(spark, [])
    assert model.scores().isEmpty() and model.scores(documents(spark, [])).isEmpty()
