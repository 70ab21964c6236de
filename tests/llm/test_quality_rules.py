import random
from collections import Counter
from statistics import fmean, pvariance

import pytest

from farspan.llm.quality_rules import (
    evaluate_hosts,
    evaluate_documents,
    filter_passing_documents,
)
from tests.helpers import make_df, nulls_last_key, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words

METRIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(c in "#*$%&|<>" for c in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_counts_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        "".join(rng.choices("ab#é😀   \n\n\r", k=rng.randrange(300)))
        for _ in range(150)
    ]
    passage = generate_text(1, 15, 10**9)
    texts += [
        "a a a a",
        "a b",
        f"{passage} {generate_text(2, 30, 10**9)} {passage}",
        generate_text(3, 49),
        generate_text(3, 50),
    ]
    rows = EDGE_CASE_ROWS + [(i, text, "a") for i, text in enumerate(texts)]
    expected = sorted(
        ((i, *reference_metrics(text)) for i, text, _ in rows), key=nulls_last_key
    )
    assert (
        collect_sorted_rows(
            evaluate_documents(documents(spark, rows)), "doc_id", *METRIC_COLUMNS
        )
        == expected
    )


def test_drops_passing_documents_from_low_quality_host_but_not_small_sample_host(
    spark, either_join
):
    host_counts = {f"fine{i}": (2, 30) for i in range(8)} | {
        "farm": (54, 60),
        None: (2, 3),
    }
    rows, expected = [], []
    for host, (n_failed, n_docs) in host_counts.items():
        for i in range(n_docs):
            text = generate_text(len(rows))
            failing_text = [
                "too short",
                text.replace(" ", "!! "),
                text.replace(" ", " | "),
            ][i % 3]
            rows.append((len(rows), failing_text if i < n_failed else text, host))
            expected += [rows[-1]] * (i >= n_failed and host != "farm")
    docs = documents(spark, rows)
    assert collect_sorted_rows(evaluate_documents(docs).filter("kept"), "doc_id") == [
        row[:1] for row in expected
    ]
    assert collect_sorted_rows(filter_passing_documents(docs)) == collect_sorted_rows(
        documents(spark, expected)
    )


def test_host_evaluation_matches_reference_method_of_moments(spark):
    rng = random.Random(11)
    failure_probs = {
        f"host{i}": rng.choice([0.05, 0.2, 0.5, 0.9]) for i in range(24)
    } | {None: 0.9}
    failure_flags = {
        h: [rng.random() < p for _ in range(rng.randrange(1, 30))]
        for h, p in failure_probs.items()
    }
    rates = list(map(fmean, failure_flags.values()))
    mean = fmean(rates)
    mean_inverse_size = fmean(1 / len(flags) for flags in failure_flags.values())
    prior_strength = (1 - mean_inverse_size) / (
        pvariance(rates) / (mean * (1 - mean)) - mean_inverse_size
    ) - 1

    rows, expected = [], []
    for host, flags in failure_flags.items():
        rate = (sum(flags) + mean * max(2, prior_strength)) / (
            len(flags) + max(2, prior_strength)
        )
        for failed in flags:
            is_kept = not failed and 1 - rate >= (1 - mean) / 2
            expected.append((len(rows), pytest.approx(rate), is_kept))
            rows.append(
                (len(rows), "too short" if failed else generate_text(len(rows)), host)
            )
    evaluated_df = evaluate_documents(documents(spark, rows))
    assert collect_sorted_rows(evaluated_df, "doc_id", "host_rate", "kept") == expected
    assert not evaluated_df.filter("host_rejected AND NOT base_failed").isEmpty()


def test_host_rates_shrink_toward_true_beta_prior(spark):
    rng = random.Random(5)
    rates = [rng.betavariate(3, 9) for _ in range(1500)]
    rows = [
        (h, rng.random() < rate)
        for h, rate in enumerate(rates)
        for _ in range(1 + h % 40)
    ]
    for host in evaluate_hosts(
        make_df(spark, rows, "host int, failed boolean")
    ).collect():
        assert host.host_rate == pytest.approx(
            (host.n_failed + 3) / (host.n_docs + 12), abs=0.03
        )


def test_passing_edge_case_rows_are_unchanged(spark):
    expected = [row for row in EDGE_CASE_ROWS if not reference_metrics(row[1])[-1]]
    assert collect_sorted_rows(
        filter_passing_documents(documents(spark, EDGE_CASE_ROWS))
    ) == collect_sorted_rows(documents(spark, expected))


def test_no_documents(spark):
    assert evaluate_documents(documents(spark, [])).isEmpty()
