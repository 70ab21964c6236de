from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, collect_list, lit, struct

from farspan.llm.batches import factorize_hashes, split_batch, hash_words
from farspan.llm.staging import TILE_KEY_COLUMNS, tiled
from farspan.llm.text import digest
from farspan.plans.cluster import get_task_count
from tests.helpers import make_df
from tests.llm.corpus import EDGE_CASE_ROWS, split_lowercase_words


@pytest.mark.parametrize("guests_meet", [False, True])
def test_tiles_cover_each_candidate_pair_exactly_once(spark, guests_meet):
    rows = [
        (cell, i, i % 3 == 0) for cell, n in enumerate([60, 2, 1]) for i in range(n)
    ]
    df = make_df(spark, rows, "cell int, i int, is_guest boolean")
    tiles = tiled(df, col("i"), lit(1 / 8), guests_meet).groupBy(*TILE_KEY_COLUMNS)
    actual_pairs = []
    for cell, left_block, right_block, members in tiles.agg(
        collect_list(struct("i", "block"))
    ).collect():
        assert len(members) < 30
        pairs = combinations(sorted(members), 2)
        actual_pairs += [
            (cell, a.i, b.i)
            for a, b in pairs
            if {a.block, b.block} == {left_block, right_block}
        ]
    expected_pairs = [
        (cell, i, j)
        for (cell, i, i_is_guest), (other_cell, j, j_is_guest) in combinations(rows, 2)
        if cell == other_cell
        and (i_is_guest != j_is_guest or guests_meet and i_is_guest)
    ]
    assert sorted(actual_pairs) == expected_pairs


def test_skewed_cell_is_split_across_all_tasks(spark):
    df = spark.range(2000).selectExpr("0 AS cell", "id", "id = 0 AS is_guest")
    tiles = tiled(df, col("id"), lit(1 / 2000), min_load=1 / 2000)
    assert tiles.select(*TILE_KEY_COLUMNS).distinct().count() == get_task_count(spark)


def test_digest_distinguishes_null_from_empty_and_preserves_column_boundaries(spark):
    pairs = [
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("a", ""),
        ("-", None),
        (None, None),
        ("", ""),
    ]
    digests_df = make_df(spark, pairs, "x string, y string").select(digest("x", "y"))
    assert digests_df.distinct().count() == 7


def test_split_batch_limits_size_and_preserves_rows():
    batch = pa.record_batch(
        {"text": ["a" * n for n in [5, 900, 0, 40, 40, 40, 40, 3] * 5]}
    )
    chunks = list(split_batch(batch, 100))
    assert pa.Table.from_batches(chunks).to_pydict() == batch.to_pydict()
    assert all(len(chunk) == 1 or 0 < chunk.nbytes <= 100 for chunk in chunks)


def test_words_map_one_to_one_to_hashes():
    texts = ["skipped", "A a  b\n", *(text or "" for _, text, _ in EDGE_CASE_ROWS)]
    hashes, offsets = hash_words(pa.array(texts)[1:])
    words_per_text = [split_lowercase_words(text) for text in texts[1:]]
    assert list(offsets[1:] - offsets[:-1]) == list(map(len, words_per_text))
    all_words = [word for words in words_per_text for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


@pytest.mark.parametrize(
    ("n_hashes", "bound"), [(0, 1), (1, 1), (4096, 2**64), (5000, 9000)]
)
def test_factorize_distinguishes_hashes_differing_only_in_low_bits(n_hashes, bound):
    rng = np.random.default_rng(0)
    hashes = rng.choice(rng.integers(bound, size=2000, dtype=np.uint64), n_hashes)
    for actual, expected in zip(
        factorize_hashes(hashes), np.unique(hashes, return_inverse=True)
    ):
        assert np.array_equal(actual, expected)
