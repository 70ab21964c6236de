import gzip
from unittest import mock

import pyarrow.parquet as pq
import pytest

from farspan.jobs.loading import load_points
from farspan.plans.ranking import write_ranked
from farspan.sources import text
from farspan.sources.sinks import replace_table
from farspan.sources.text import (
    MalformedInputError,
    read_labeled_text,
    read_lines,
    read_locations,
    read_points,
    store_points,
    write_lines,
)
from tests.helpers import make_df, collect_sorted_rows


@pytest.mark.parametrize("split_bytes", [300, 1 << 27])
def test_line_numbers_are_contiguous_across_files_and_splits(
    spark, configure, tmp_path, split_bytes
):
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    configure({"spark.sql.files.openCostInBytes": 1})
    lines = ["lat,lon" if i % 50 == 3 else f"{i},{-i}" for i in range(300)]
    source = tmp_path / "source"
    source.mkdir()
    (source / "a.csv").write_text("\n".join(lines[:7]))
    (source / "b.csv").write_text("")
    (source / "c.csv").write_text("\r\n".join(lines[7:250]) + "\r\n")
    (source / "d.csv.gz").write_bytes(gzip.compress("\n".join(lines[250:]).encode()))

    points_df = read_points(spark, str(source), quarantine=str(tmp_path / "bad"))
    assert collect_sorted_rows(points_df) == [
        (i, [i, -i]) for i in range(300) if i % 50 != 3
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "bad"))
    assert collect_sorted_rows(quarantine_df, "line_no", "reason", "line_text") == [
        (i, "bad_number", "lat,lon") for i in range(3, 300, 50)
    ]


def test_load_writes_numbered_points_once(spark, configure, either_plan, tmp_path):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 1}
    )
    line_templates = [
        "{0},{0}",
        " +{0}. , {0}e0,,",
        "{0}",
        ".{0:03}e003,{0}",
        "{0},1e999",
    ]
    source = tmp_path / "points.csv"
    target = tmp_path / "out"
    source.write_text(
        "".join(line_templates[i % 5].format(i) + "\n" for i in range(400))
    )
    with mock.patch.object(
        text, "replace_table", wraps=replace_table
    ) as replace_table_spy:
        load_points(spark, str(source), str(target))
    assert replace_table_spy.call_count == 2
    assert sorted(path.name for path in target.iterdir()) == ["points", "quarantine"]
    assert pq.read_table(target / "points").sort_by("id").to_pylist() == [
        {"id": i, "v": [i, i]} for i in range(400) if i % 5 in (0, 1, 3)
    ]
    quarantined_line_numbers = sorted(
        pq.read_table(target / "quarantine")["line_no"].to_pylist()
    )
    assert quarantined_line_numbers == [i for i in range(400) if i % 5 in (2, 4)]


def test_rerun_overwrites_points_only_on_success(spark, tmp_path):
    source = tmp_path / "points.csv"
    table_path = str(tmp_path / "points")
    for content, n_points in [("1,2\n3,4\n", 2), ("", 0), ("x,y\n5,6\n", 1)]:
        source.write_text(content)
        assert store_points(spark, str(source), table_path, 2).n_points == n_points
    source.write_text("7,8\n9\n")
    with pytest.raises(MalformedInputError):
        store_points(spark, str(source), table_path, 2, strict=True)
    assert pq.read_table(table_path).to_pylist() == [{"id": 1, "v": [5, 6]}]


def test_load_fails_when_splits_change_between_scans(spark, configure, tmp_path):
    (tmp_path / "points.csv").write_text("1,2\n" * 100)
    original_factory = text.LineNumbering.of

    def change_splits_and_build_numbering(*args):
        configure({"spark.sql.files.maxPartitionBytes": 100})
        return original_factory(*args)

    with (
        mock.patch.object(text.LineNumbering, "of", change_splits_and_build_numbering),
        pytest.raises(Exception, match="split differently"),
    ):
        read_points(spark, str(tmp_path), 2)


@pytest.mark.parametrize("read", [read_points, read_locations])
def test_strict_read_fails_only_on_malformed_lines(spark, tmp_path, read):
    source = tmp_path / "points.csv"
    source.write_text("1,2\n3,4,\n")
    assert read(spark, str(source), strict=True).count() == 2
    source.write_text("1,2\n3,4\n5\n")
    with pytest.raises(
        MalformedInputError, match="wrong_dimension in .*points.csv: '5'"
    ):
        read(spark, str(source), quarantine=str(tmp_path / "bad"), strict=True)
    assert pq.read_table(tmp_path / "bad")["line_text"].to_pylist() == ["5"]


def test_id_does_not_carry_over_to_next_line(spark, tmp_path):
    (tmp_path / "labels.txt").write_text("5 é\n7\nb\n", encoding="utf-8")
    assert collect_sorted_rows(read_labeled_text(spark, str(tmp_path))) == [
        (0, "b"),
        (5, "é"),
    ]


def test_points_round_trip_through_text(spark, tmp_path):
    vectors = [[i / 7, 5e-324 * i, -1.7e308 / (i + 1)] for i in range(200)]
    rows = [(-i, ",".join(map(repr, v))) for i, v in enumerate(reversed(vectors))] + [
        (-50.5, None)
    ]
    output_dir = tmp_path / "text"
    write_lines(
        make_df(spark, rows, "place double, line_text string"),
        str(output_dir),
        order="place",
    )
    assert len(list(output_dir.glob("part-*"))) > 1
    assert collect_sorted_rows(
        read_points(spark, str(output_dir), 3, strict=True)
    ) == list(enumerate(vectors))


def test_round_trip_preserves_leading_byte_order_mark(spark, tmp_path):
    rows = [(f"\ufeff{i} a",) for i in range(10)]
    write_lines(make_df(spark, rows, "line_text string"), str(tmp_path / "text"))
    assert collect_sorted_rows(read_lines(spark, str(tmp_path / "text"))) == rows


def test_replace_table_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "points.csv").write_text("1,2")
    with pytest.raises(FileExistsError, match="points.csv"):
        replace_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "points.csv").read_text() == "1,2"


def test_write_ranked_sorts_by_code_point_across_part_files(spark, tmp_path):
    labels = ["", "Z", "a", "～", "\U0001f600", *(f"w{i}" for i in range(300))]
    labels_df = make_df(spark, [(label,) for label in labels], "label string")
    written_df = write_ranked(labels_df, ["label"], str(tmp_path), "pos")
    files = sorted(tmp_path.glob("part-*"))
    assert len(files) > 1
    assert sum(
        (pq.read_table(file)["label"].to_pylist() for file in files), []
    ) == sorted(labels)
    assert collect_sorted_rows(written_df, "pos", "label") == list(
        enumerate(sorted(labels))
    )


def test_replace_table_removes_stale_partitions(spark, configure, tmp_path):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for n in (3, 1):
        df = spark.range(n).selectExpr("id AS bucket", "id")
        written_df = replace_table(df, str(tmp_path), folder_by="bucket")
    assert [partition_dir.name for partition_dir in tmp_path.glob("bucket=*")] == [
        "bucket=0"
    ]
    assert collect_sorted_rows(written_df) == [(0, 0)]
