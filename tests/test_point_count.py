import math

from pyspark.sql.functions import expr, lit

from farspan.operators.sampling import point_count
from tests.helpers import make_df, collect_sorted_rows

SCHEMA = "id bigint, x double, y double"
# Covers duplicate rows, one ID at two locations, null IDs, signed zeros and invalid coordinates.
EDGE_CASE_ROWS = [
    (1, 1.0, 2.0),
    (1, 1.0, 2.0),
    (1, 3.0, 2.0),
    (2, 1.0, 2.0),
    (None, 1.0, 2.0),
    (None, 4.0, 5.0),
    (3, -0.0, 1.0),
    (3, 0.0, 1.0),
    (4, None, 1.0),
    (5, math.nan, 1.0),
    (6, 1.0, math.inf),
]


def count_shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_counts_edge_case_rows_in_one_shuffle(spark):
    result_df = point_count(make_df(spark, EDGE_CASE_ROWS, SCHEMA))
    assert count_shuffles(result_df) == 1
    (row,) = collect_sorted_rows(result_df)
    assert row == (11, 4, 4, 0.0, 4.0, 1.0, 5.0, 2) and math.copysign(1, row[3]) == 1


def test_empty_input(spark):
    assert collect_sorted_rows(point_count(make_df(spark, [], SCHEMA))) == [
        (0, 0, 0, *[None] * 4, 0)
    ]


def test_skewed_locations_are_partitioned_by_id(spark):
    skewed_df = spark.range(60_000).select(expr("id div 2"), lit(1.0), lit(2.0))
    invalid_df = spark.range(60_000).select("id", lit(None), lit(2.0))
    result_df = point_count(
        make_df(spark, EDGE_CASE_ROWS, SCHEMA).union(skewed_df).union(invalid_df)
    )
    assert count_shuffles(result_df) == 3
    assert collect_sorted_rows(result_df) == [
        (120_011, 30_002, 4, 0.0, 4.0, 1.0, 5.0, 173)
    ]
