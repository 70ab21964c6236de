from datetime import date, datetime
from unittest import mock

import pytest
from pyspark.sql.functions import col, transform

from farspan.jobs import clustering, incremental
from farspan.sources.snapshots import get_latest_snapshot, write_next_snapshot
from tests import brute_force
from tests.helpers import (
    cloud,
    make_df,
    make_planar_df,
    collect_sorted_rows,
    interrupt_after_snapshots,
    make_vector_df,
)

POINTS = cloud(90, 2)


def day_for_id(i):
    return date(2024, 3, 1 + i % 5)


def make_dated_df(df_factory, spark, days):
    points = {i: v for i, v in POINTS.items() if day_for_id(i).day in days}
    df = df_factory(spark, points, lambda i: str(day_for_id(i)))
    return df.withColumn("day", col("g").cast("date"))


def test_snapshots_rotate_through_fixed_number_of_directories(spark, tmp_path):
    for version in range(5):
        with write_next_snapshot(get_latest_snapshot(spark, str(tmp_path))) as writer:
            writer.write("numbers", spark.range(version, version + 1, numPartitions=1))
    assert collect_sorted_rows(
        get_latest_snapshot(spark, str(tmp_path)).table("numbers")
    ) == [(4,)]
    assert len(list(tmp_path.iterdir())) == 3


def test_truncated_manifest_is_ignored(spark, tmp_path):
    with write_next_snapshot(get_latest_snapshot(spark, str(tmp_path))) as writer:
        writer.write("numbers", spark.range(1))
    (tmp_path / "slot-1").mkdir()
    # Simulate a partially written manifest.
    (tmp_path / "slot-1" / "manifest.json").write_text('{"version": 1, "sch')
    assert get_latest_snapshot(spark, str(tmp_path)).version == 0


def test_files_are_counted_exactly_once_across_interruptions_and_reruns(
    spark, tmp_path
):
    early_ts = datetime(2024, 3, 1)
    late_ts = datetime(2024, 3, 9)
    rows = [
        ("one", late_ts, "1 a a"),
        ("one", late_ts, "2 b"),
        ("two", early_ts, "a c"),
        ("none", late_ts, None),
    ]
    lines_df = make_df(
        spark, rows, "file_name string, landed_at timestamp_ntz, line_text string"
    )
    path = str(tmp_path)

    incremental.merge_class_counts(lines_df.filter("file_name = 'one'"), path)
    with interrupt_after_snapshots():
        incremental.merge_class_counts(lines_df, path)
    unchanged_df = get_latest_snapshot(spark, path).table("counts")
    assert collect_sorted_rows(unchanged_df, "label", "n") == [("a", 2), ("b", 1)]

    snapshot = incremental.merge_class_counts(lines_df, path)
    assert (
        incremental.merge_class_counts(lines_df, path).version == snapshot.version == 1
    )
    assert collect_sorted_rows(snapshot.table("files")) == [
        ("none",),
        ("one",),
        ("two",),
    ]
    assert collect_sorted_rows(snapshot.table("counts")) == [
        ("a", 3, 2, early_ts, late_ts),
        ("b", 1, 1, late_ts, late_ts),
        ("c", 1, 1, early_ts, early_ts),
    ]


def test_daily_hull_merge_handles_out_of_order_days(spark, tmp_path):
    incremental.merge_daily_hulls(
        make_dated_df(make_planar_df, spark, [2, 4]), str(tmp_path)
    )
    with interrupt_after_snapshots():
        incremental.merge_daily_hulls(
            make_dated_df(make_planar_df, spark, [1]), str(tmp_path)
        )
    for days in ([3, 4, 5], [1], [1, 2]):
        snapshot = incremental.merge_daily_hulls(
            make_dated_df(make_planar_df, spark, days), str(tmp_path)
        )

    expected = []
    for day in sorted(set(map(day_for_id, POINTS))):
        coords = [v for i, v in POINTS.items() if day_for_id(i) <= day]
        vertices = brute_force.hull(coords)
        expected.append((day, len(coords), len(vertices), brute_force.diameter(coords)))
    assert collect_sorted_rows(snapshot.table("history")) == expected
    assert [
        row[1:] for row in collect_sorted_rows(snapshot.table("hull"))
    ] == brute_force.hull(POINTS.values())
    assert snapshot.version == 2


def test_reprocessing_day_overwrites_its_centers(spark, tmp_path):
    incorrect_df = make_dated_df(make_vector_df, spark, [2]).withColumn(
        "v", transform("v", lambda x: -x)
    )
    initial_df = incorrect_df.union(make_dated_df(make_vector_df, spark, [4]))
    incremental.merge_daily_coresets(initial_df, str(tmp_path), 4)
    with interrupt_after_snapshots():
        incremental.merge_daily_coresets(
            make_dated_df(make_vector_df, spark, [1]), str(tmp_path), 4
        )
    updates_df = make_dated_df(make_vector_df, spark, [1, 2, 3, 5])
    snapshot = incremental.merge_daily_coresets(updates_df, str(tmp_path), 4)

    expected, coreset = [], {}
    for day, day_points in sorted(brute_force.grouped(POINTS, day_for_id).items()):
        coreset |= brute_force.centers(day_points, 4)
        score = brute_force.mean_distance(
            [POINTS[i] for i in brute_force.matching(coreset, 4)]
        )
        expected.append((day, len(coreset), pytest.approx(score)))
    assert collect_sorted_rows(snapshot.table("history")) == expected


def test_reprocessing_empty_day_deletes_it_without_recomputing_earlier_days(
    spark, tmp_path
):
    def run_merge(name, input_days, **options):
        points_df = make_dated_df(make_vector_df, spark, input_days)
        return incremental.merge_daily_coresets(
            points_df, str(tmp_path / name), 4, **options
        )

    run_merge("mended", [1, 2, 3])
    original_fn = incremental.diverse_subset_per_group
    with mock.patch.object(
        incremental, "diverse_subset_per_group", wraps=original_fn
    ) as spy:
        reprocessed_snapshot = run_merge("mended", [], days=[date(2024, 3, 2)])
    assert incremental.collect_distinct_days(spy.call_args.args[0]) == [
        date(2024, 3, 3)
    ]
    expected_snapshot = run_merge("fresh", [1, 3])
    for name in ("coreset", "selection", "history"):
        assert collect_sorted_rows(
            reprocessed_snapshot.table(name)
        ) == collect_sorted_rows(expected_snapshot.table(name))


def test_resumed_traversal_matches_uninterrupted_run(spark, tmp_path):
    points_df = make_vector_df(spark, POINTS)
    path = str(tmp_path)
    with interrupt_after_snapshots(after=2):
        clustering.resume_k_center(points_df, path, k=7, save_every=2)
    assert get_latest_snapshot(spark, path).table("centers").count() == 4

    for _ in range(2):
        centers_df = clustering.resume_k_center(points_df, path, k=7, save_every=2)
        assert get_latest_snapshot(spark, path).version == 3
        steps = [
            row[1:] for row in collect_sorted_rows(centers_df, "rnk", "id", "radius")
        ]
        assert steps == brute_force.farthest_first_traversal(POINTS, 7)
