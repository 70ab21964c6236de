import math
import random
from collections import Counter
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from farspan.limits import Limits
from farspan.llm import near_duplicates
from farspan.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_classes,
)
from farspan.llm.prob_minhash import (
    Shingles,
    probability_jaccard,
    extract_shingles,
    similarity_upper_bounds,
    sketch,
)
from farspan.llm.queries import near_duplicate_classes
from tests.helpers import nulls_last_key, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    split_lowercase_words,
    generate_text,
    tables,
)


def compute_shingle_weights(text):
    words = split_lowercase_words(text)
    counts = Counter(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4)))
    return {shingle: 1 + math.log(n) for shingle, n in counts.items()}


def similarity(a, b):
    pairs = Counter((a.get(s, 0), b.get(s, 0)) for s in a.keys() | b.keys())
    return sum(
        n / sum(m * max(u / x, v / y) for (u, v), m in pairs.items())
        for (x, y), n in pairs.items()
        if x and y
    )


def brute_force_duplicate_clusters(rows):
    weights = [compute_shingle_weights(text) for _, text, _ in rows]
    labels = list(range(len(rows)))
    for i, j in combinations(labels.copy(), 2):
        is_candidate = labels[i] != labels[j] and not weights[i].keys().isdisjoint(
            weights[j].keys()
        )
        if is_candidate and similarity(weights[i], weights[j]) >= 0.8 - 1e-9:
            labels = [labels[i] if label == labels[j] else label for label in labels]
    members = [
        [row[0] for row, label in zip(rows, labels) if label == cluster]
        for cluster in labels
    ]
    min_ids = [min((i for i in ids if i is not None), default=None) for ids in members]
    return sorted(
        zip((row[0] for row in rows), min_ids, map(len, members)), key=nulls_last_key
    )


def make_corpus():
    """Build a corpus with duplicates, variants above and below the similarity threshold,
    a transitive chain of near-duplicates and shared boilerplate.
    """
    rng = random.Random(7)
    original = generate_text("original", 100)
    passage = generate_text("passage", 60)
    start = generate_text("chain", 100)
    texts = [generate_text("copied")] * 70 + [generate_text("copied").upper()]
    texts += [
        replace_words(original, *rng.sample(range(100), 1 + i % 4)) for i in range(60)
    ]
    texts += [
        replace_words(start, *range(5, 5 + 7 * steps, 7)) for steps in range(0, 14, 2)
    ]
    texts += [f"{generate_text(i, 2 + i)} {passage}" for i in range(30)]
    texts += [
        generate_text("edge", 44),
        generate_text("edge", 54),
        generate_text("short", 44),
        generate_text("short", 55),
    ]
    texts += [generate_text(f"alone {i}") for i in range(20)]
    rng.shuffle(texts)
    return [(i, text, "a") for i, text in enumerate(texts)]


def test_classes_match_brute_force(spark, either_join):
    rows = make_corpus() + EDGE_CASE_ROWS
    assert collect_sorted_rows(
        find_duplicate_classes(documents(spark, rows))
    ) == brute_force_duplicate_clusters(rows)


def test_pages_sharing_a_template_avoid_all_pairs_comparison(spark):
    template = generate_text("template", 165)
    rows = [
        (i, f"{template} {generate_text(i, 25 + i % 20, 10**9)}", "a")
        for i in range(1500)
    ]
    rows += [
        (2000 + i, replace_words(rows[i][1], 180), "a") for i in range(0, 1500, 30)
    ]
    patcher = mock.patch.object(near_duplicates, "tiled", wraps=near_duplicates.tiled)
    with patcher as tiled_spy:
        actual = collect_sorted_rows(
            find_duplicate_classes(documents(spark, rows)), "doc_id", "class_id"
        )
    assert actual == [(i, i % 2000) for i, _, _ in rows]
    n_pairs = 0
    max_probes = Limits().tile_rows * near_duplicates._CROWD_SHARE
    for call in tiled_spy.call_args_list:
        assignments = call.args[0].select("cell", "is_guest").collect()
        probes_per_cell = Counter(cell for cell, is_probe in assignments if is_probe)
        assert max(probes_per_cell.values(), default=0) <= max_probes
        n_pairs += sum(probes_per_cell[cell] for cell, _ in assignments)
    assert n_pairs < len(rows) ** 2 / 10


def test_hot_bucket_search_excludes_unrelated_texts_from_join(spark, set_limits):
    set_limits(tile_rows=64)
    template = generate_text("template", 165)
    pages = [f"{template} {generate_text(i, 25 + i % 20, 10**9)}" for i in range(40)]
    pages += [replace_words(page, 180) for page in pages[::8]]
    unrelated = [
        replace_words(generate_text(f"other {i}"), *positions)
        for i in range(20)
        for positions in ([], [79])
    ]
    rows = [(i, text, "a") for i, text in enumerate(pages + unrelated)]
    rows += [
        rows[0],
        (1, pages[2], "a"),
        (None, replace_words(pages[3], 182), "a"),
        *EDGE_CASE_ROWS,
    ]
    verify = near_duplicates._verified_links
    with mock.patch.object(
        near_duplicates, "_verified_links", wraps=verify
    ) as verify_spy:
        actual = collect_sorted_rows(find_duplicate_classes(documents(spark, rows)))
    assert actual == brute_force_duplicate_clusters(rows)
    joined_texts = [
        {row.text for row in call.args[1].table.collect()}
        for call in verify_spy.call_args_list
    ]
    assert [texts.isdisjoint(unrelated) for texts in joined_texts] == [
        False,
        False,
        True,
        True,
    ]


def test_near_duplicate_query_matches_brute_force(spark):
    records = pq.read_table(f"{tables()}/documents.parquet").to_pylist()
    rows = [(row["doc_id"], row["text"], None) for row in records]
    assert collect_sorted_rows(
        near_duplicate_classes(spark, tables())
    ) == brute_force_duplicate_clusters(rows)


def test_deduplication_keeps_exactly_one_row_per_class(spark):
    null_id_rows = [
        (None, replace_words(generate_text("nameless"), pos), "a") for pos in (0, 79)
    ]
    rows = (
        EDGE_CASE_ROWS
        + [(5, replace_words(generate_text("repeated row"), 0), "c")]
        + null_id_rows
    )
    docs = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    actual = collect_sorted_rows(deduplicated_df, "doc_id", "text", "source")
    expected = {row for row in EDGE_CASE_ROWS if row[1]}
    assert (
        len(actual) == len(expected) + 1 and set(actual) - set(null_id_rows) == expected
    )


def test_no_documents(spark):
    assert find_duplicate_classes(documents(spark, [])).isEmpty()


@pytest.mark.parametrize("seed", range(6))
def test_exact_similarity_upper_bound_and_minhash_estimate(seed):
    text = generate_text(seed, 5 * 3**seed, vocabulary=3)
    texts = [
        text,
        f"{replace_words(text, 9, 30)} {generate_text(-seed, 4**seed, vocabulary=2)}",
    ]
    a, b = extract_shingles(pa.array(texts), 5)
    exact = similarity(*map(compute_shingle_weights, texts))
    assert probability_jaccard(a, b) == pytest.approx(exact)
    assert similarity_upper_bounds(a, [b, a])[0] >= exact - 1e-12
    assert np.mean(sketch(a, 20_000) == sketch(b, 20_000)) == pytest.approx(
        exact, abs=0.015
    )


def test_early_stopping_preserves_minimum_in_each_register():
    (shingles,) = extract_shingles(pa.array([generate_text(1, 3000, vocabulary=6)]), 5)
    half_sketches = [
        sketch(Shingles(shingles.hashes[i::2], shingles.weights[i::2]), 192)
        for i in (0, 1)
    ]
    assert (sketch(shingles, 192) == half_sketches).any(axis=0).all()
    assert (
        sketch(shingles, 192)
        == sketch(Shingles(shingles.hashes, 8 * shingles.weights), 192)
    ).all()


def test_rejects_invalid_n_bands():
    with pytest.raises(ValueError, match="n_bands"):
        SimilarityConfig(n_bands=65)
