import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import explode

from farspan.llm.mixing import assign_cyclic_weights, plan_mix, with_training_positions
from tests.helpers import make_df, nulls_last_key, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, split_words

SOURCES = ["hot"] * 6 + ["Z", "a", "a", "😀", "\uffff", None]
ROWS = [
    (i, generate_text(i, random.Random(i).randrange(60)), SOURCES[i % 12])
    for i in range(600)
]


def reference_targets(sizes, weights, budget, max_epochs):
    targets = {}
    while uncapped := sizes.keys() - targets.keys():
        scale = (budget - sum(targets.values())) / sum(weights[s] for s in uncapped)
        over_cap = [s for s in uncapped if weights[s] * scale > max_epochs * sizes[s]]
        if not over_cap:
            return targets | {s: weights[s] * scale for s in uncapped}
        targets |= {s: max_epochs * sizes[s] for s in over_cap}
    return targets


def make_weight_df(spark, weights):
    return make_df(spark, weights.items(), "source string, weight double")


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    weights = dict(assign_cyclic_weights(documents(spark, ROWS), [5, 2, 1]).collect())
    assert weights == {"Z": 5, "a": 2, "hot": 1, "\uffff": 5, "😀": 2, None: 1}


def test_schedule_follows_fair_queueing_up_to_budget(spark, either_join):
    weights = {"Z": 5.0, "a": 2.0, "hot": 3.0, "\uffff": 5.0, "😀": 0.5, None: 0.1}
    mix = plan_mix(documents(spark, ROWS), make_weight_df(spark, weights), 1.5, 2)
    sizes = Counter()
    for _, text, source in ROWS:
        sizes[source] += len(split_words(text))
    budget = 1.5 * sizes.total()
    targets = reference_targets(sizes, weights, budget, 2)

    source_tokens = Counter()
    doc_tokens = Counter()
    epochs = defaultdict(int)
    virtual_time = 0
    schedule = mix.schedule.orderBy("offset").collect()
    quotas = Counter()
    for entry in schedule:
        quotas[ROWS[entry.doc_id][2]] += entry.size
    for entry in schedule:
        source = ROWS[entry.doc_id][2]
        assert entry.offset == source_tokens.total() and entry.finish >= virtual_time
        assert (
            entry.epoch
            == source_tokens[source] // sizes[source]
            == epochs[entry.doc_id]
        )
        source_tokens[source] += entry.size
        doc_tokens[entry.doc_id] += entry.size
        epochs[entry.doc_id] += 1
        virtual_time = entry.finish
        assert virtual_time == pytest.approx(source_tokens[source] / quotas[source])
    assert abs(source_tokens.total() - budget) < 60
    assert all(
        abs(source_tokens[source] - target) < 30 for source, target in targets.items()
    )
    assert collect_sorted_rows(
        mix.report(), "doc_id", "size", "source_size", "target", "taken"
    ) == [
        (
            i,
            len(split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
            doc_tokens[i],
        )
        for i, text, source in ROWS
    ]
    sampled_df = mix.take_from(documents(spark, ROWS))
    assert collect_sorted_rows(sampled_df, "doc_id") == collect_sorted_rows(
        mix.schedule, "doc_id"
    )
    positions = with_training_positions(sampled_df).select(
        explode("positions"), "doc_id"
    )
    assert collect_sorted_rows(positions) == list(
        enumerate(entry.doc_id for entry in schedule)
    )


def test_samples_long_document_when_it_reduces_distance_to_target(spark):
    sizes = {
        "a": [100] * 600,
        "b": [100] * 200,
        "c": [20_000],
        "d": [9000],
        "e": [1000],
    }
    weights = {"a": 93_750.0, "b": 37_500.0, "c": 18_750.0, "d": 4400.0, "e": 600.0}
    texts = [
        ("w " * n, source) for source, doc_sizes in sizes.items() for n in doc_sizes
    ]
    docs = documents(spark, [(i, *row) for i, row in enumerate(texts)])
    mix = plan_mix(
        docs, make_weight_df(spark, weights), sum(weights.values()) / 110_000, 2
    )
    source_tokens = dict(mix.report().groupBy("source").sum("taken").collect())
    assert all(abs(source_tokens[s] - weights[s]) <= max(sizes[s]) / 2 for s in sizes)
    assert [source_tokens[source] for source in "cde"] == [20_000, 0, 1000]
    n_copies = mix.take_from(docs).groupBy("doc_id").count()
    assert collect_sorted_rows(n_copies) == collect_sorted_rows(
        mix.report().filter("taken > 0"), "doc_id", "n_copies"
    )


def test_positions_of_repeated_document_are_split_into_bounded_arrays(spark):
    rows = [(1, "hot", "a")] * 2500 + ROWS[:9]
    actual = with_training_positions(documents(spark, rows)).collect()
    assert max(len(row.positions) for row in actual) == 1024 and len(actual) == 3 + 9
    assert sorted(pos for row in actual for pos in row.positions) == list(range(2509))


def test_mix_depends_on_seed_not_row_order_or_partitioning(spark, configure):
    def collect_schedule(rows, seed):
        mix = plan_mix(
            documents(spark, rows), make_weight_df(spark, {"hot": 1.0}), 0.1, 1, seed
        )
        return collect_sorted_rows(mix.schedule, "offset", "doc_id")

    baseline = collect_schedule(ROWS, 0)
    assert {ROWS[i][2] for _, i in baseline} == {"hot"}
    configure({"spark.sql.shuffle.partitions": 19})
    assert baseline == collect_schedule(ROWS[::-1], 0) != collect_schedule(ROWS, 1)


def test_budget_above_epoch_caps_samples_each_nonblank_edge_case_row_twice(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = plan_mix(docs, assign_cyclic_weights(docs, [1]), 5, 2)
    nonblank_rows = [row for row in EDGE_CASE_ROWS if split_words(row[1])]
    assert collect_sorted_rows(mix.take_from(docs)) == collect_sorted_rows(
        documents(spark, 2 * nonblank_rows)
    )
    sizes = [(i, len(split_words(text))) for i, text, _ in EDGE_CASE_ROWS]
    expected = sorted(((i, size, 2 * size) for i, size in sizes), key=nulls_last_key)
    assert collect_sorted_rows(mix.report(), "doc_id", "size", "taken") == expected


def test_no_documents(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, [1]), 1.5, 2).report().isEmpty()
