from collections import Counter

import pytest
from pyspark.sql.functions import expr

from farspan.operators import frequency, partitioning
from tests.helpers import make_df, collect_sorted_rows

COUNTS = [("C", 1), ("a", 2), ("b", 2)]


@pytest.fixture
def records(spark):
    rows = [(0, "b"), (1, "a"), (2, "b"), (None, "a"), (4, "C")]
    return make_df(spark, rows, "record_id bigint, label string")


def test_class_counts_per_bucket(records):
    result_df = frequency.bucket_class_counts(records, 2)
    assert collect_sorted_rows(result_df) == [
        (0, "C", 1),
        (0, "b", 2),
        (1, "a", 1),
        (None, "a", 1),
    ]


@pytest.mark.parametrize("n_buckets", [1, 2, 101])
def test_class_counts_are_independent_of_bucket_count(records, n_buckets):
    assert collect_sorted_rows(frequency.class_counts(records)) == COUNTS
    assert (
        collect_sorted_rows(frequency.class_counts_bucketed(records, n_buckets))
        == COUNTS
    )


def test_most_frequent_class_breaks_ties_by_smallest_label(records):
    counts_df = frequency.class_counts(records)
    assert collect_sorted_rows(frequency.most_frequent_class(counts_df)) == [
        ("a", 2, 5)
    ]
    assert (
        collect_sorted_rows(frequency.most_frequent_class(counts_df.filter("n > 9")))
        == []
    )
    marked_df = frequency.mark_most_frequent(counts_df)
    assert collect_sorted_rows(marked_df) == [
        ("C", 1, False),
        ("a", 2, True),
        ("b", 2, False),
    ]


def test_top_classes_per_group_include_null_group_key(spark):
    rows = [(None, "b", 3), (None, "a", 3), (None, "c", 4), ("g", "z", 1)]
    result_df = frequency.top_classes(
        make_df(spark, rows, "g string, label string, n bigint"), ["g"], 2
    )
    assert collect_sorted_rows(result_df) == [
        ("g", 0, "z", 1, 1.0),
        (None, 0, "c", 4, 0.4),
        (None, 1, "a", 3, 0.3),
    ]


def test_label_filters_are_literal_and_case_sensitive(spark):
    counts_df = make_df(
        spark, [("a_", 1), ("ab", 1), ("A_", 1), ("", 1)], "label string, n bigint"
    )
    assert collect_sorted_rows(frequency.filter_labels(counts_df, "a_")) == [("a_", 1)]
    excluded_df = make_df(
        spark, [("",), (None,), ("a_",), ("a_",), ("AB",)], "label string"
    )
    assert collect_sorted_rows(frequency.exclude_labels(counts_df, excluded_df)) == [
        ("A_", 1),
        ("ab", 1),
    ]


def test_finds_frequent_labels_when_cardinality_exceeds_sketch_capacity(spark):
    label_expr = expr(
        "CASE WHEN id < 2000 THEN '' WHEN id % 10 = 0 THEN 'common'"
        " WHEN id % 250 = 1 THEN 'scarce' ELSE string(id) END"
    )
    records_df = spark.range(200_000).select(label_expr.alias("label"))
    assert collect_sorted_rows(frequency.approx_frequent_classes(records_df, 0.01)) == [
        ("", pytest.approx(2000, abs=250), 200_000),
        ("common", pytest.approx(19_800, abs=250), 200_000),
    ]


def test_distinct_labels_accumulate_over_periods(spark):
    records_df = spark.range(90_000).selectExpr(
        "id div 30000 AS day", "string(id % 50000) AS label"
    )
    assert collect_sorted_rows(
        frequency.approx_distinct_classes(records_df, "day")
    ) == [
        (
            day,
            30_000,
            pytest.approx(30_000, rel=0.05),
            pytest.approx(cumulative_count, rel=0.05),
        )
        for day, cumulative_count in enumerate([30_000, 50_000, 50_000])
    ]


def test_modulo_buckets_are_non_negative(spark):
    result_df = partitioning.modulo_bucket(spark.range(-1, 9, 4), 7)
    assert collect_sorted_rows(result_df) == [(-1, 6), (3, 3), (7, 0)]


@pytest.mark.parametrize(
    ("n_rows", "n_tasks", "n_parts"), [(7001, 1, 7), (320, 320, 8), (999, 5, 4)]
)
def test_partitions_are_balanced_regardless_of_input_partitioning(
    spark, n_rows, n_tasks, n_parts
):
    ids_df = spark.range(0, n_rows * n_parts, n_parts, n_tasks)
    assignments = collect_sorted_rows(partitioning.balanced_partition(ids_df, n_parts))
    sizes = Counter(partition_id for _, partition_id in assignments)
    assert [i for i, _ in assignments] == list(range(0, n_rows * n_parts, n_parts))
    assert sorted(sizes) == list(range(n_parts))
    assert max(sizes.values()) - min(sizes.values()) <= 2


def test_partition_sizes_count_labels_not_lines(spark):
    lines_df = make_df(
        spark, [("1 a b c",), (None,), ("",), ("2 d",)], "line_text string"
    ).coalesce(1)
    assert collect_sorted_rows(partitioning.partition_sizes(lines_df, 2)) == [
        (0, 2, 4, 5, 4),
        (1, 2, 1, 5, 4),
    ]
    assert collect_sorted_rows(partitioning.max_partition_size(lines_df, 2)) == [(4,)]


def test_empty_buckets_count_towards_skew(spark):
    result_df = partitioning.bucket_skew(spark.range(0, 12, 2), [4, 3])
    assert collect_sorted_rows(result_df) == [(3, 3, 2, 2, 1.0), (4, 2, 0, 3, 2.0)]


@pytest.mark.parametrize(
    "assign",
    [
        partitioning.modulo_bucket,
        partitioning.hashed_bucket,
        partitioning.balanced_partition,
    ],
)
def test_rejects_partition_count_below_one(spark, assign):
    with pytest.raises(ValueError, match="at least 1"):
        assign(spark.range(1), 0)
