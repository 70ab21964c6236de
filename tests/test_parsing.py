import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, get, lit, struct

from farspan.functions import geometry
from farspan.operators import parsing
from farspan.points import as_planar, as_vectors, dimension, project_xy
from tests import brute_force
from tests.helpers import make_df, nulls_last_key, collect_sorted_rows
from tests.made_up_tables import INVALID_NUMBERS, CLASS_LINES


def lines(spark, texts):
    return make_df(spark, enumerate(texts), "line_id bigint, line_text string")


def test_label_uses_last_preceding_id_on_same_line(spark):
    result_df = parsing.labeled_records(
        lines(spark, ["5 a 8 b c", "d", "7", "1  f ", "", "  "])
    )
    assert collect_sorted_rows(result_df) == [
        (0, 5, "a"),
        (0, 8, "b"),
        (0, 8, "c"),
        (1, 0, "d"),
        (3, 1, ""),
        (3, 1, "f"),
        (4, 0, ""),
    ]


def test_labeled_records_handles_edge_cases_and_long_lines(spark):
    texts = [*CLASS_LINES, "12\n a", " ".join(f"{i} w{i % 7}" for i in range(20_000))]
    expected = [
        (i, *record)
        for i, text in enumerate(texts)
        for record in brute_force.records(text)
    ]
    assert collect_sorted_rows(parsing.labeled_records(lines(spark, texts))) == sorted(
        expected, key=nulls_last_key
    )


@pytest.mark.parametrize("line", ["9223372036854775808 a", "a 9223372036854775808"])
def test_strict_parsing_raises_when_id_overflows_bigint(spark, line):
    max_id_df = lines(spark, ["9223372036854775807 a"])
    assert parsing.labeled_records(max_id_df, strict=True).count() == 1
    with pytest.raises(PySparkException, match="overflows bigint"):
        parsing.labeled_records(lines(spark, [line]), strict=True).select(
            "label"
        ).collect()


def test_token_positions_exclude_ids(spark):
    lines_df = lines(spark, ["1 a 2 3\n  b", None, "4"])
    assert collect_sorted_rows(parsing.class_tokens(lines_df, numbered=True)) == [
        (0, 0, "a"),
        (0, 1, "3\n"),
        (0, 2, ""),
        (0, 3, "b"),
    ]
    assert collect_sorted_rows(parsing.class_tokens(lines_df), "label") == [
        ("",),
        ("3\n",),
        ("a",),
        ("b",),
    ]


def test_validate_class_lines_counts_lines_by_format(spark):
    texts = [
        "1 a",
        "1 a ",
        "1  a",
        "a 1",
        "1 2",
        None,
        "",
        "0002147483647 a",
        "2147483648",
    ]
    [counts] = parsing.validate_class_lines(lines(spark, texts), []).collect()
    assert counts.asDict() == {
        "n_lines": 9,
        "n_regular": 3,
        "n_no_label": 3,
        "n_many_labels": 1,
        "n_no_id": 2,
        "n_wide_id": 1,
    }


def test_parses_points_with_nonstandard_formatting(spark):
    texts = ["1,2", "1,2,,", "1e0, 2 ", "+1.,.2E+1", "0001.000,20e-1"]
    assert collect_sorted_rows(
        parsing.parse_point_lines(lines(spark, texts), 2), "v", "reason"
    ) == [([1.0, 2.0], None)] * len(texts)


def test_invalid_points_report_first_matching_reason(spark):
    # Synthetic malformed lines.
    expected = {None: "missing", "": "blank", " , ,": "blank", "1,2, ": "bad_number"}
    expected |= {f"{token},2": "bad_number" for token in [*INVALID_NUMBERS, "9" * 400]}
    expected |= {
        "x": "bad_number",
        "1,": "wrong_dimension",
        "1," * 20_000: "wrong_dimension",
    }
    rows = parsing.parse_point_lines(lines(spark, expected), 2).collect()
    assert {row.line_text: row.reason for row in rows} == expected
    assert all(row.v is None for row in rows)
    mixed_df = lines(spark, [*expected, "1,-2.5", " 1e3,2,"])
    assert (
        dict(
            collect_sorted_rows(
                parsing.find_invalid_point_lines(mixed_df, 2), "line_text", "reason"
            )
        )
        == expected
    )


def test_validates_high_dimensional_point_lines(spark):
    lines_df = lines(spark, [",".join(["-1.5"] * n) for n in (9999, 10_000)])
    assert collect_sorted_rows(
        parsing.find_invalid_point_lines(lines_df, 10_000), "line_id"
    ) == [(0,)]


def test_infers_most_common_dimension_of_parseable_lines(spark):
    assert (
        parsing.infer_dimension(lines(spark, ["a,b"] * 5 + ["1", "1,2,3", "4,5,6,"]))
        == 3
    )


def test_keeps_only_finite_points_with_expected_dimension(spark):
    invalid_vectors = [
        [1.0, 2.0, value] for value in (None, math.nan, math.inf, -math.inf)
    ]
    vectors = [
        [1.0, 2.0, 3.0],
        *invalid_vectors,
        [1.0, 2.0],
        [math.nan, 2.0, 3.0],
        [1.0],
        [],
        None,
    ]
    vectors_df = make_df(spark, enumerate(vectors), "id bigint, v array<double>")
    assert collect_sorted_rows(as_vectors(vectors_df, 3), "id") == [(0,)]
    assert collect_sorted_rows(project_xy(vectors_df)) == [
        (i, 1.0, 2.0) for i in range(6)
    ]
    planar_df = vectors_df.select("id", get("v", 0).alias("x"), get("v", 2).alias("y"))
    assert collect_sorted_rows(as_planar(planar_df)) == [(0, 1.0, 3.0)]


def test_dimension_is_inferred_when_metadata_is_missing(spark):
    assert (
        dimension(make_df(spark, [(1, [1.0] * 5)], "id bigint, v array<double>")) == 5
    )


def test_distance_between_array_columns(spark):
    pairs = [
        ([0.1, 0.2, 0.7], [0.4, 0.6, 1.9]),
        ([1.0], [1.0]),
        ([1.0], [1.0, 2.0]),
        (None, [1.0]),
    ]
    a, b = col("a"), col("b")
    result_df = make_df(spark, pairs, "a array<double>, b array<double>").select(
        geometry.euclidean_distance(a, b),
        geometry.euclidean_distance(a, b, squared=True),
    )
    expected_first = (brute_force.distance(*pairs[0]), pytest.approx(1.69))
    assert list(map(tuple, result_df.collect())) == [
        expected_first,
        (0.0, 0.0),
        (None, None),
        (None, None),
    ]


def test_orientation_and_planar_distance(spark):
    def make_point(x, y):
        return struct(lit(x).alias("x"), lit(y).alias("y"))

    orientations = [
        geometry.orientation(
            make_point(1.0, 1.0), make_point(3.0, 1.0), make_point(5.0, y)
        )
        for y in (2.0, 1.0, 0.0)
    ]
    result_df = spark.range(1).select(
        *orientations,
        geometry.planar_distance(make_point(1.0, 1.0), make_point(4.0, 5.0)),
    )
    assert tuple(result_df.first()) == (2.0, 0.0, -2.0, 5.0)
