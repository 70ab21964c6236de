from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from farspan.llm import queries
from farspan.llm.byte_bpe import decode_ids
from farspan.plans.cluster import materialize_parquet
from tests.helpers import check_in_parallel, nulls_last_key, collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    write_documents_table,
    needs_tokenizers,
    generate_text,
    split_words,
)

pytestmark = needs_tokenizers


def collect_decoded_rows(encoded_df):
    decoded_df = decode_ids(
        encoded_df, queries.load_default_vocabulary(), ["doc_id", "source"]
    )
    return collect_sorted_rows(
        decoded_df.selectExpr("doc_id", "string(decoded)", "source")
    )


def test_every_stage_takes_effect(spark):
    # The passwords are fake test data.
    clean = [
        (i, f"{generate_text(i)} password=madeup{i:04}", "abc"[i % 3])
        for i in range(60)
    ]
    low_quality = [
        (100, generate_text(100).replace(" ", "### "), "a"),
        (101, "again and " * 90, "b"),
    ]
    duplicates = [(102, clean[0][1], "b"), (103, replace_words(clean[1][1], 40), "c")]
    docs = documents(
        spark,
        clean + low_quality + duplicates + EDGE_CASE_ROWS[6:] + EDGE_CASE_ROWS[:5],
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize_parquet(stage(spark, docs, ""))
        results[name] = docs
        assert name == "bpe_encode" or docs.dtypes == input_df.dtypes

    def count_ids(name):
        return Counter(row.doc_id for row in results[name].select("doc_id").collect())

    assert count_ids("quality_rules") == Counter(
        [*range(60), 102, 103, -8, -8, -8, None]
    )
    assert (
        count_ids("near_dedup")
        == count_ids("secret_scan")
        == Counter([*range(60), -8, -8, None])
    )
    assert (
        results["secret_scan"].filter("text LIKE '%password=[REDACTED]'").count() == 60
    )
    n_copies = count_ids("source_mix")
    assert {n_copies[i] for i in range(60)} == {0, 1, 2}
    assert collect_decoded_rows(docs) == collect_sorted_rows(
        results["source_mix"], "doc_id", "text", "source"
    )


def test_each_stage_handles_edge_case_rows_in_isolation(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    results = {}

    def run_stage(named_stage):
        results[named_stage[0]] = materialize_parquet(named_stage[1](spark, docs, ""))

    check_in_parallel(run_stage, corpus_pipeline.STAGES)
    encoded_df = results.pop("bpe_encode")
    assert all(result.dtypes == docs.dtypes for result in results.values())
    actual = {
        name: Counter(collect_sorted_rows(df, "doc_id", "text", "source"))
        for name, df in results.items()
    }
    input_rows = Counter(EDGE_CASE_ROWS)
    nonblank_rows = Counter(row for row in EDGE_CASE_ROWS if split_words(row[1]))

    assert actual["quality_rules"] == Counter(
        row for row in EDGE_CASE_ROWS if len(split_words(row[1])) >= 50
    )
    assert actual["near_dedup"] == Counter([*nonblank_rows, EDGE_CASE_ROWS[2]])
    assert actual["secret_scan"] == input_rows
    assert (
        Counter([EDGE_CASE_ROWS[5]])
        <= actual["source_mix"]
        <= nonblank_rows + nonblank_rows
    )
    expected_decoded = [(i, text or "", source) for i, text, source in EDGE_CASE_ROWS]
    assert collect_decoded_rows(encoded_df) == sorted(
        expected_decoded, key=nulls_last_key
    )
    assert collect_sorted_rows(encoded_df, "position") == [
        (pos,) for pos in range(len(EDGE_CASE_ROWS))
    ]


def test_each_stage_handles_empty_input(spark):
    def assert_empty_output(named_stage):
        assert named_stage[1](spark, documents(spark, []), "").isEmpty()

    check_in_parallel(assert_empty_output, corpus_pipeline.STAGES)


def test_pipeline_completes_when_all_documents_are_filtered_out(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_documents_table(spark, tmp_path, EDGE_CASE_ROWS[:3])
    ).isEmpty()


def test_pipeline_assigns_training_order_and_writes_reusable_ledger(spark, tmp_path):
    rows = [(i, generate_text(i), "aaaaabbc"[i % 8]) for i in range(320)]
    data_dir = write_documents_table(spark, tmp_path, rows)
    ledger_path = str(tmp_path / "ledger")
    result = corpus_pipeline.run(spark, data_dir, ledger=ledger_path)
    positions, sources = zip(*collect_sorted_rows(result, "position", "source"))
    assert positions == tuple(range(480))
    for n_rows in range(1, 480):
        source_counts = Counter(sources[:n_rows])
        assert all(
            abs(source_counts[s] - n_rows * weight / 8) < 2
            for s, weight in zip("abc", (5, 2, 1))
        )

    assert pq.read_table(ledger_path).num_rows == len(rows)
    corpus_pipeline.mask_secrets(
        spark, documents(spark, rows), data_dir, ledger=ledger_path
    )
    queries.secret_spans(spark, data_dir, ledger=ledger_path)
    assert pq.read_table(ledger_path).num_rows == len(rows)
