import random
from collections import Counter
from itertools import combinations

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import col

from farspan.llm.queries import fingerprint_components
from farspan.llm.simhash import (
    as_hex,
    compute_fingerprints,
    with_fingerprint_components,
    find_simhash_components,
)
from tests.helpers import (
    check_in_parallel,
    make_df,
    nulls_last_key,
    collect_sorted_rows,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    split_lowercase_words,
    generate_text,
    tables,
)


def reference_fingerprint(text):
    words = split_lowercase_words(text)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(bool(words), len(words) - 2))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_components(rows, radius=2):
    labels = {value: value for _, value in rows}
    for a, b in combinations(list(labels), 2):
        if (a ^ b).bit_count() <= radius:
            labels = {
                value: labels[a] if label == labels[b] else label
                for value, label in labels.items()
            }
    sizes = Counter(labels[value] for _, value in rows)
    min_ids = {}
    for i, value in sorted(rows, key=nulls_last_key):
        min_ids.setdefault(labels[value], i)
    component_rows = [
        (i, f"{value:016x}", min_ids[labels[value]], sizes[labels[value]])
        for i, value in rows
    ]
    return sorted(component_rows, key=nulls_last_key)


def collect_hex_fingerprint_rows(df):
    return collect_sorted_rows(df.withColumn("fingerprint", as_hex(col("fingerprint"))))


def test_text_components_match_brute_force(spark, either_join):
    original = generate_text("original", 400)
    texts = [replace_words(original, i, 7 * i) for i in range(50)] + [
        original,
        original.upper(),
    ] * 20
    texts += ["a b", "a  b\n", "a b c", "a b c d", "a a a a a b", "É", "é"]
    rows = EDGE_CASE_ROWS + [(i, text, "a") for i, text in enumerate(texts)]
    expected = brute_force_components(
        [(i, reference_fingerprint(text)) for i, text, _ in rows]
    )
    assert (
        collect_hex_fingerprint_rows(find_simhash_components(documents(spark, rows)))
        == expected
    )


def test_chains_and_dense_clusters_match_brute_force_at_every_radius(spark):
    rng = random.Random(5)
    fingerprints = [1 << bit for bit in range(64)]
    for step in range(120):
        base = fingerprints[-1] if step % 12 else rng.getrandbits(64)
        fingerprints.append(
            base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        )
    rows = list(zip(rng.sample(range(1000), len(fingerprints)), fingerprints))
    signed_rows = [(i, value - (value >> 63 << 64)) for i, value in rows]

    def check(radius):
        df = make_df(spark, signed_rows, "doc_id bigint, fingerprint bigint")
        assert collect_hex_fingerprint_rows(
            with_fingerprint_components(df, radius)
        ) == brute_force_components(rows, radius)

    check_in_parallel(check, range(5))


def test_fingerprint_components_query_matches_brute_force(spark):
    records = pq.read_table(f"{tables()}/documents.parquet").to_pylist()
    rows = [(row["doc_id"], reference_fingerprint(row["text"])) for row in records]
    assert collect_sorted_rows(
        fingerprint_components(spark, tables())
    ) == brute_force_components(rows)


def test_blank_text_empty_input_and_invalid_radius(spark):
    assert (
        collect_sorted_rows(
            compute_fingerprints(documents(spark, EDGE_CASE_ROWS[:3])), "fingerprint"
        )
        == [(0,)] * 3
    )
    assert find_simhash_components(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="radius"):
        find_simhash_components(documents(spark, []), radius=5)
