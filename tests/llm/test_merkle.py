import pytest
from pyspark.sql.functions import col, explode, lit, size, struct, when

from farspan.llm.merkle import (
    FIELDS,
    audit_changes,
    build_manifest,
    find_unshared_nodes,
)
from farspan.plans.cluster import materialize_parquet
from tests.helpers import (
    check_in_parallel,
    make_df,
    nulls_last_key,
    collect_sorted_rows,
)
from tests.llm.by_hand import build_audit_rows, hash_length_prefixed
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
RESULT_COLUMNS = "doc_id", "leaf", "subroot", "root", "siblings", "version_root"


def table(spark, rows):
    extra_columns = [
        *CONFLICTING_COLUMNS,
        "tree",
        "leaf",
        "position",
        "shard",
        "digest",
        "copy",
        "root",
    ]
    return make_df(spark, rows, SCHEMA).withColumns(
        {name: lit("extra") for name in extra_columns}
    )


def make_shard_rows(sizes):
    """Generate synthetic rows, one per leaf, from a mapping of lang to leaf count."""
    langs = [lang for lang, n in sizes.items() for _ in range(n)]
    return [
        (-7 * i % 1000, "s", lang, i or None, f"text {i}")
        for i, lang in enumerate(langs)
    ]


def check_audit(spark, rows, block_levels):
    def apply_change(row):
        return (*row[:4], "forged") if row[0] is not None and row[0] % 3 == 0 else row

    changes = when(col("doc_id") % 3 == 0, struct(lit("forged").alias("text")))
    actual = audit_changes(
        table(spark, rows).withColumn("changes", changes), block_levels=block_levels
    )
    expected = [
        (*row, row[3] == row[5], row[3] != row[5])
        for row in build_audit_rows(rows, apply_change)
    ]
    actual = collect_sorted_rows(
        actual, *RESULT_COLUMNS, "verified", size("copies") > 0
    )
    assert actual == sorted(expected, key=nulls_last_key)


def test_proofs_and_versions_match_rebuilt_trees(spark, either_join):
    sizes = {"hot": 129, None: 16, "": 1, "Z": 2, "é": 5, "￿": 17, "😀": 4}
    edge_case_rows = [
        (i, source, "hot", None, text) for i, text, source in EDGE_CASE_ROWS
    ]
    check_audit(
        spark,
        make_shard_rows(sizes) + edge_case_rows + [(3, "s", "hot", 1, "copy")] * 70,
        block_levels=3,
    )


def test_single_leaf_single_shard_multiple_shards_and_empty_input(spark):
    cases = [({"a": 1}, 10), ({"a": 37}, 10), (dict.fromkeys("abcde", 1), 1), ({}, 10)]
    check_in_parallel(
        lambda case: check_audit(spark, make_shard_rows(case[0]), case[1]), cases
    )


def test_version_copies_one_path_and_shares_all_other_nodes(spark, set_limits):
    set_limits(tile_rows=8)
    rows = make_shard_rows({"a": 21, "b": 3, "c": 1})
    changed_row = (*rows[9][:4], "forged")
    manifest = build_manifest(table(spark, rows), block_levels=3)
    rebuilt = build_manifest(table(spark, [*rows[:9], changed_row, *rows[10:]]))

    leaf = manifest.leaves.filter(col("doc_id") == changed_row[0]).select(
        "tree", "position"
    )
    digests = [
        hash_length_prefixed(*changed_row),
        *map(hash_length_prefixed, range(40)),
    ]
    edits = leaf.withColumn("digest", explode(lit(digests)))
    out_of_range_edits = leaf.select(
        "tree", explode(lit([21, 99, -1])), lit("no such leaf")
    )
    versions = materialize_parquet(manifest.versions(edits.union(out_of_range_edits)))
    assert (
        versions.select("version_root").distinct().count()
        == versions.count()
        == len(digests)
    )

    version = versions.filter(col("version_root") == rebuilt.root)
    assert collect_sorted_rows(manifest.nodes_of(version)) == collect_sorted_rows(
        rebuilt.nodes()
    )
    unshared = collect_sorted_rows(find_unshared_nodes(version).drop("version_root"))
    assert (
        unshared == collect_sorted_rows(rebuilt.nodes().subtract(manifest.nodes()))
        and len(unshared) == 6 + 3
    )


def test_rejects_invalid_block_levels(spark):
    with pytest.raises(ValueError, match="block_levels"):
        build_manifest(table(spark, []), FIELDS, block_levels=0)
