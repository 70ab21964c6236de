"""Tests for the prefix trie and list ranking. All conversations are synthetic."""

import random
from collections import defaultdict
from itertools import accumulate
from unittest import mock

import pytest

from farspan.llm import list_ranking
from farspan.llm.list_ranking import prefix_sums
from farspan.llm.prefix_trie import build_prefix_trie
from farspan.plans import cluster
from tests.helpers import make_df, collect_sorted_rows
from tests.llm.by_hand import (
    hash_length_prefixed,
    nulls_first_key,
    sha256,
    build_trie_nodes,
)
from tests.llm.corpus import EDGE_CASE_ROWS

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string, node int, depth int, copy int"
COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens".split()
)
ITEMS_SCHEMA = "item bigint, next bigint, weight bigint"


def make_conversations():
    """Generate turn rows with a skewed first turn, duplicate conversations, long shared prefixes and edge cases."""
    rng = random.Random(1)
    conversations = [
        ["hello there", *rng.choices(["a", "b c", "d e f"], k=i % 5)] for i in range(60)
    ]
    conversations += [["the same", "all over"]] * 50 + [
        [f"alone {i}"] for i in range(20)
    ]
    conversations += [["on and on"] * 200 + [last] for last in ("left", "right")]
    conversations += [["a", "b c"], ["b c", "a"], ["a", "a"]]
    ids = rng.sample(range(-200_000, 200_000), len(conversations))
    rows = [
        (conv_id, 3 * turn, "ua"[turn % 2], text)
        for conv_id, texts in zip(ids, conversations)
        for turn, text in enumerate(texts)
    ]
    for conv_id in (10**12, 10**12 + 1, None):
        rows += [(conv_id, turn, role, text) for turn, text, role in EDGE_CASE_ROWS]
    rows += [(7, 0, None, ""), (8, 0, "", None), (9, 0, "ab", "c"), (10, 0, "a", "bc")]
    rng.shuffle(rows)
    return rows


def make_turn_df(spark, rows):
    return make_df(spark, [(*row, 0, 0, 0) for row in rows], TURNS_SCHEMA)


def test_trie_matches_brute_force(spark, either_join):
    rows = make_conversations()
    conversations = defaultdict(list, {-(10**9): []})
    turns = [
        (conv_id, turn, role or "", text or "") for conv_id, turn, role, text in rows
    ]
    for conv_id, _, *content in sorted(
        turns, key=lambda r: (nulls_first_key(r[1]), hash_length_prefixed(*r[2:]))
    ):
        conversations[conv_id].append(tuple(content))
    del conversations[None]

    conv_ids_df = make_df(spark, [(-(10**9),), (7,), (7,), (None,)], "conv_id bigint")
    trie = build_prefix_trie(make_turn_df(spark, rows), conv_ids_df)
    nodes = trie.nodes.join(trie.end_digests(), "node", "left").fillna(
        {"ends_sha256": sha256("")}
    )
    actual = collect_sorted_rows(nodes, *COLUMNS, "ends_sha256", "enter", "exit")
    assert [node[:-2] for node in actual] == build_trie_nodes(conversations)

    spans = {node[:2]: node[-2:] for node in actual}
    assert sorted(pos for span in spans.values() for pos in span) == list(
        range(2 * len(actual))
    )
    for _, depth, parent, *_, enter_pos, exit_pos in actual:
        parent_span = spans[parent, depth - 1] if depth else (-1, 2 * len(actual))
        assert parent_span[0] < enter_pos < exit_pos < parent_span[1]


def test_euler_tour_preserves_child_order_when_fanout_exceeds_task_limit(
    spark, set_limits
):
    set_limits(task_values=900)
    conversations = {
        i: ["hello there", f"reply {i}"][i % 2 :] for i in range(-150, 150)
    }
    rows = [
        (i, turn, "u", text)
        for i in conversations
        for turn, text in enumerate(conversations[i])
    ]
    actual = collect_sorted_rows(
        build_prefix_trie(make_turn_df(spark, rows)).nodes, *COLUMNS, "enter"
    )
    expected = build_trie_nodes(
        {i: [("u", text) for text in texts] for i, texts in conversations.items()}
    )
    assert [node[:-1] for node in actual] == [node[:-1] for node in expected]
    preorder_ids = [node[0] for node in sorted(actual, key=lambda node: node[-1])]
    assert preorder_ids == [-150, -150, *range(-150, 150, 2), *range(-149, 150, 2)]


def test_trie_materialization_count_is_bounded(spark):
    with mock.patch.object(
        cluster, "fresh_folder", wraps=cluster.fresh_folder
    ) as fresh_folder_spy:
        build_prefix_trie(
            make_turn_df(spark, [(i, 0, "u", f"hello {i % 9}") for i in range(30)])
        )
    assert fresh_folder_spy.call_count <= 7


def test_empty_input_and_conversations_without_turns(spark):
    assert build_prefix_trie(make_turn_df(spark, [])).nodes.isEmpty()
    trie = build_prefix_trie(make_turn_df(spark, []), spark.range(4, 6).toDF("conv_id"))
    assert collect_sorted_rows(trie.nodes, *COLUMNS) == [(4, 0, None, 2, 0, 1, 0)]


def test_ranks_randomly_ordered_list_with_bounded_recursion(spark, set_limits):
    set_limits(task_values=900)
    rng = random.Random(2)
    order = rng.sample(range(-5000, 5000), 800)
    weights = rng.choices(range(-3, 9), k=800)
    items = make_df(
        spark, sorted(zip(order, [*order[1:], None], weights)), ITEMS_SCHEMA
    )
    with mock.patch.object(
        list_ranking, "prefix_sums", wraps=prefix_sums
    ) as recursion_spy:
        actual = collect_sorted_rows(prefix_sums(items, ["weight"]))
    assert actual == sorted(zip(order, accumulate(weights, initial=0)))
    assert 1 < recursion_spy.call_count < 7


def test_list_that_fits_one_task_recurses_once_regardless_of_shuffle_partitions(spark):
    order = random.Random(3).sample(range(40), 40)
    items = make_df(
        spark, sorted(zip(order, [*order[1:], None], [1] * 40)), ITEMS_SCHEMA
    )
    repartition = type(items).repartition

    def repartition_with_minimum(df, n_partitions, *keys):
        return repartition(df, max(n_partitions, 8) if keys else n_partitions, *keys)

    with (
        mock.patch.object(type(items), "repartition", repartition_with_minimum),
        mock.patch.object(
            list_ranking, "prefix_sums", wraps=prefix_sums
        ) as recursion_spy,
    ):
        actual = collect_sorted_rows(prefix_sums(items, ["weight"]))
    assert actual == sorted(zip(order, range(40))) and recursion_spy.call_count == 1


@pytest.mark.parametrize(
    ("links", "message"),
    [
        ([(1, 2), (2, 1)], "cycle"),
        ([(1, None), (2, None)], "single"),
        ([(1, 2), (2, 9)], "single"),
    ],
)
def test_rejects_malformed_linked_list(spark, links, message):
    with pytest.raises(Exception, match=message):
        prefix_sums(
            make_df(spark, [(*link, 1) for link in links], ITEMS_SCHEMA), ["weight"]
        )
