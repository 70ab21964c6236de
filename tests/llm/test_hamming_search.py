import random
from unittest import mock

import pytest

from farspan.llm import hamming_search
from farspan.llm.hamming_search import find_nearest_codes, encode_sign_bits
from tests.helpers import make_df, collect_sorted_rows, make_vector_df


def make_code_df(spark, rows, n_bytes):
    packed = [
        (i, None if code is None else code.to_bytes(n_bytes), 0, 0) for i, code in rows
    ]
    return make_df(spark, packed, "id bigint, code binary, distance int, cell int")


def brute_force_top_k(queries, codes, k):
    queries, codes = (
        {row for row in rows if None not in row} for rows in (queries, codes)
    )
    return [
        (query_id, rank, i, distance)
        for query_id, query in sorted(queries)
        for rank, (distance, i) in enumerate(
            sorted(((query ^ code).bit_count(), i) for i, code in codes)[:k]
        )
    ]


def check_top_k(spark, queries, codes, k, n_bytes):
    result_df = find_nearest_codes(
        make_code_df(spark, queries, n_bytes), make_code_df(spark, codes, n_bytes), k
    )
    assert collect_sorted_rows(result_df) == brute_force_top_k(queries, codes, k)


def test_neighbours_match_brute_force_with_ties_and_skew(spark, either_join):
    rng = random.Random(2)
    hot_code = rng.getrandbits(32)
    generators = [
        lambda: hot_code,
        lambda: hot_code ^ rng.getrandbits(9),
        lambda: rng.getrandbits(32),
    ]
    codes = [(i - 50, generators[i % 3]()) for i in range(900)]
    codes += [*codes[:30], (None, hot_code), (5000, None)]
    check_top_k(
        spark,
        [*codes[::7], codes[0], (None, 1), (7000, ~hot_code % 2**32)],
        codes,
        5,
        4,
    )


def test_handles_fewer_than_k_codes_and_maximum_distance(spark):
    check_top_k(spark, [(0, 0)], [(1, 255), (2, 1)], 3, 1)


def test_finds_close_neighbours_without_expanding_radius(spark):
    rng = random.Random(4)
    centers = [rng.getrandbits(128) for _ in range(100)]
    codes = [(i, centers[i % 100] ^ 1 << rng.randrange(128)) for i in range(300)]
    with mock.patch.object(
        hamming_search, "_probed", wraps=hamming_search._probed
    ) as probe_spy:
        check_top_k(spark, codes[::20], codes, 3, 16)
    assert probe_spy.call_count == 1


def test_handles_empty_inputs_and_rejects_mismatched_code_lengths(spark):
    check_top_k(spark, [(1, 1)], [], 2, 1)
    check_top_k(spark, [], [(1, 1)], 2, 1)
    with pytest.raises(ValueError, match="one length"):
        find_nearest_codes(
            make_code_df(spark, [(1, 1)], 1), make_code_df(spark, [(1, 1)], 2), 1
        )


def test_encode_sign_bits_sets_bits_for_positive_values(spark):
    points = make_vector_df(spark, {1: (0.5, -1.0, 0.0), 2: (-0.0, 2.0, 1e-300)})
    assert collect_sorted_rows(encode_sign_bits(points)) == [(1, b"\x80"), (2, b"\x60")]


def test_encode_sign_bits_handles_edge_case_vectors(spark):
    vectors = [None, [1.0] * 9, [], [None, float("nan"), 1.0], [1.0]]
    codes = encode_sign_bits(
        make_df(spark, enumerate(vectors), "id bigint, v array<double>").coalesce(1)
    )
    assert collect_sorted_rows(codes) == list(
        enumerate([b"", b"\xff\x80", b"", b"\x20", b"\x80"])
    )


def test_only_queries_are_shuffled_at_each_radius(spark):
    original_probe = hamming_search._probed
    right_plans = []

    def get_node_names(plan):
        children = map(plan.children().apply, range(plan.children().size()))
        return [
            plan.nodeName(),
            *(name for child in children for name in get_node_names(child)),
        ]

    def probe_and_capture_plan(*args):
        result_df = original_probe(*args)
        right_plans.append(
            get_node_names(
                result_df._jdf.queryExecution().executedPlan().executedPlan().right()
            )
        )
        return result_df

    codes = list(enumerate(random.Random(3).sample(range(2**16), 300)))
    with mock.patch.object(hamming_search, "_probed", probe_and_capture_plan):
        check_top_k(spark, codes[::20], codes, 3, 2)
    assert len(right_plans) > 1
    assert all(
        nodes[-1] == "InMemoryTableScan" and "Exchange" not in nodes
        for nodes in right_plans
    )
