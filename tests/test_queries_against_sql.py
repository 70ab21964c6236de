"""Check that each query with a reference SQL statement matches its result in DuckDB."""

import importlib
import inspect
import pkgutil
from pathlib import Path

import duckdb
import pytest

import farspan.queries
from farspan.queries import labels
from tests.helpers import (
    check_in_parallel,
    approx_if_float,
    nulls_last_key,
    collect_sorted_rows,
)


def discover_queries_with_sql():
    yield pytest.param(
        labels.class_counts_bucketed, labels.CLASS_COUNTS_SQL, id="bucketed"
    )
    for module_info in pkgutil.iter_modules(
        farspan.queries.__path__, "farspan.queries."
    ):
        module = importlib.import_module(module_info.name)
        for name, query in inspect.getmembers(module, inspect.isfunction):
            if statement := getattr(module, f"{name.upper()}_SQL", None):
                yield pytest.param(query, statement, id=name)


@pytest.mark.parametrize(("query", "statement"), list(discover_queries_with_sql()))
def test_query_matches_reference_sql(spark, folders, query, statement):
    def check_dataset(folder):
        result_df = query(spark, folder)
        with duckdb.connect() as conn:
            for table_path in Path(folder).glob("*.parquet"):
                conn.read_parquet(str(table_path)).create_view(table_path.stem)
            sql_result = conn.sql(statement)
            assert result_df.columns == sql_result.columns
            expected = sorted(sql_result.fetchall(), key=nulls_last_key)
        actual = collect_sorted_rows(result_df)
        assert len(actual) == len(expected), folder
        for row, expected_row in zip(actual, expected):
            assert row == expected_row or row == tuple(
                map(approx_if_float, expected_row)
            ), folder

    check_in_parallel(check_dataset, folders)
