"""End-to-end tests of the built-in corpus queries on full tables."""

import math
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farspan.llm import queries
from tests.helpers import nulls_last_key, collect_sorted_rows
from tests.llm.by_hand import sha256
from tests.llm.corpus import (
    write_documents_table,
    needs_tokenizers,
    tables,
    split_words,
)


def read_document_texts():
    rows = pq.read_table(f"{tables()}/documents.parquet").to_pylist()
    return sorted((row["doc_id"], row["text"] or "") for row in rows)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        pytest.param(queries.source_mix, queries.SOURCE_SIZES_SQL, id="mix"),
        pytest.param(queries.url_verdicts, queries.FITTING_RULES_SQL, id="urls"),
        pytest.param(
            queries.hamming_neighbours, queries.NEAREST_SIGNS_SQL, id="neighbours"
        ),
        pytest.param(queries.secret_spans, queries.SECRET_COUNTS_SQL, id="secrets"),
        pytest.param(queries.quality_verdicts, queries.RULE_COUNTS_SQL, id="rules"),
    ],
)
def test_query_matches_reference_sql_on_selected_columns(spark, query, statement):
    with duckdb.connect() as conn:
        for name in ("documents", "pages", "embeddings"):
            conn.read_parquet(f"{tables()}/{name}.parquet").create_view(name)
        expected = conn.sql(statement)
        actual = collect_sorted_rows(query(spark, tables()), *expected.columns)
        assert actual == sorted(expected.fetchall(), key=nulls_last_key)


@needs_tokenizers
def test_bpe_round_trip_preserves_text(spark):
    actual = collect_sorted_rows(
        queries.bpe_round_trip(spark, tables()), "doc_id", "decoded_sha256"
    )
    assert actual == [(i, sha256(text)) for i, text in read_document_texts()]


def test_language_model_beats_baseline_on_held_out_documents(spark):
    scores = queries.language_model_scores(spark, tables())
    assert collect_sorted_rows(scores, "doc_id", "held_out", "n_tokens") == [
        (i, zlib.crc32(b"%d" % i) % 10 == 0, len(split_words(text)) + 1)
        for i, text in read_document_texts()
    ]
    assert (
        scores.filter("held_out").agg(F.sum("score") > F.sum("base_score")).first()[0]
    )
    row = scores.first()
    assert row.n_tokens * math.log10(row.perplexity) == pytest.approx(-row.score)


@needs_tokenizers
def test_reports_secret_spans_and_documents_over_token_limit(spark, tmp_path):
    # The credentials are fake test data.
    rows = [(0, f"é token={'ab' * 16} x://me:madeup@host", None), (1, None, None)]
    rows += [(i, " ".join(["the"] * i), None) for i in (4096, 4097)]
    data_dir = write_documents_table(spark, tmp_path, rows)
    base_spans = "assign:2:40,hex:8:40"
    assert collect_sorted_rows(queries.secret_spans(spark, data_dir))[:2] == [
        (0, 1, 0, 1, sha256(base_spans), f"{base_spans},url_password:48:54"),
        (1, 0, 0, 0, sha256(""), ""),
    ]
    over_limit_df = queries.token_counts(spark, data_dir).filter("over_limit")
    assert collect_sorted_rows(over_limit_df, "doc_id", "n_tokens") == [(4097, 4097)]
