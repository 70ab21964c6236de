"""Tests for streaming job failure recovery and state size."""

from datetime import datetime, timedelta
from functools import partial

import pytest

from farspan.points import as_vectors
from farspan.sources.snapshots import get_latest_snapshot
from farspan.streaming import diameters, ingest, labels, selection
from farspan.streaming.sinks import read_appended_table
from tests import brute_force
from tests.helpers import (
    cloud,
    make_df,
    lattice,
    collect_sorted_rows,
    interrupt_after_snapshots,
    make_vector_df,
)

LINES_SCHEMA = "landed_at timestamp_ntz, line_text string"
PLANAR_SCHEMA = "id bigint, x double, y double"
VECTOR_SCHEMA = "id bigint, v array<double>"
MONDAY = datetime(2024, 3, 4, 12)
TUESDAY = datetime(2024, 3, 5, 12)


class FileStreamSource:
    """A Parquet directory read as a stream, with one micro-batch per `deliver` call."""

    def __init__(self, spark, folder, schema, start):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.start = start
        self.path = str(folder / "job")

    def deliver(self, rows):
        make_df(self.spark, rows, self.schema).write.mode("append").parquet(
            str(self.folder / "feed")
        )
        self.run()

    def run(self):
        stream_df = self.spark.readStream.schema(self.schema).parquet(
            str(self.folder / "feed")
        )
        self.start(stream_df, self.path).awaitTermination()

    def repeat_last_batch(self):
        """Replay the last batch, simulating a crash between the write and the checkpoint commit."""
        commits_dir = self.folder / "job" / "checkpoint" / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
        self.run()

    def table(self, name):
        return get_latest_snapshot(self.spark, self.path).table(name)

    def counts(self):
        return labels.read_running_counts(get_latest_snapshot(self.spark, self.path))


def test_counts_recover_from_failure_before_and_after_snapshot(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, LINES_SCHEMA, labels.start_class_counts)
    source.deliver([(MONDAY, "1 b b a")])
    assert collect_sorted_rows(source.table("top")) == [("b", 2, 3)]
    with interrupt_after_snapshots():
        source.deliver([(MONDAY, "2 a"), (MONDAY, None)])
    assert collect_sorted_rows(source.counts()) == [("a", 1), ("b", 2)]
    source.run()
    source.repeat_last_batch()
    source.deliver([(MONDAY, "")])
    assert collect_sorted_rows(source.counts()) == [("", 1), ("a", 2), ("b", 2)]
    assert collect_sorted_rows(source.table("top")) == [("a", 2, 5)]


def test_batch_writes_only_changed_counts(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, LINES_SCHEMA, labels.start_class_counts)
    for text in (" ".join(f"label{i}" for i in range(500)), "label1", "label1 new"):
        source.deliver([(MONDAY, text)])
    last_written_df = spark.read.parquet(f"{source.path}/counts/tier-0")
    assert collect_sorted_rows(last_written_df) == [
        ("label1", 3),
        ("new", 1),
        (None, 503),
    ]
    assert collect_sorted_rows(source.counts().groupBy("n").count()) == [
        (1, 500),
        (3, 1),
    ]
    assert list(tmp_path.glob("job/checkpoint/state/0/*/*.changelog"))


def test_default_local_session_uses_one_state_store_per_core(
    spark, configure, tmp_path
):
    configure({"spark.sql.shuffle.partitions": 200})
    spark.conf.unset("spark.sql.shuffle.partitions")
    FileStreamSource(spark, tmp_path, LINES_SCHEMA, labels.start_class_counts).deliver(
        [(MONDAY, "a")]
    )
    state_stores = list(tmp_path.glob("job/checkpoint/state/0/[0-9]*"))
    assert len(state_stores) == spark.sparkContext.defaultParallelism
    assert spark.conf.get("spark.sql.shuffle.partitions", None) is None


def test_late_data_updates_daily_top_label(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path, LINES_SCHEMA, labels.start_daily_top_class
    )
    source.deliver([(MONDAY, "b b a"), (TUESDAY, "x x y")])
    source.repeat_last_batch()
    source.deliver([(MONDAY, "a"), (TUESDAY, "a")])
    assert collect_sorted_rows(source.table("days")) == [
        (MONDAY.date(), "a", 2, 4),
        (TUESDAY.date(), "x", 2, 4),
    ]


def test_ingest_writes_each_line_exactly_once(spark, tmp_path):
    source = FileStreamSource(
        spark, tmp_path, LINES_SCHEMA, partial(ingest.start_point_ingest, dim=2)
    )
    source.deliver([(MONDAY, "1,2"), (MONDAY, "1;2")])
    source.repeat_last_batch()
    source.deliver([(TUESDAY, "1,2"), (TUESDAY, None)])
    points_df = read_appended_table(spark, source.path, "points")
    assert collect_sorted_rows(points_df) == [(MONDAY, [1, 2]), (TUESDAY, [1, 2])]
    assert collect_sorted_rows(
        read_appended_table(spark, source.path, "quarantine")
    ) == [
        (MONDAY, "1;2", "bad_number"),
        (TUESDAY, None, "missing"),
    ]


def test_coverage_alerts_are_deduplicated_per_point(spark, either_plan, tmp_path):
    centers_df = make_vector_df(spark, {i: (float(i), 0.0) for i in range(12)})

    def start_query(stream_df, path):
        return ingest.start_coverage_alerts(
            as_vectors(stream_df, 2), centers_df, path, max_dist=1.0
        )

    source = FileStreamSource(spark, tmp_path, VECTOR_SCHEMA, start_query)
    source.deliver([(1, [3.0, 2.0]), (1, [3.0, 2.0]), (2, [11.0, 1.0])])
    source.repeat_last_batch()
    source.deliver([(1, [3.0, 2.0]), (3, [-3.0, 4.0])])
    assert collect_sorted_rows(read_appended_table(spark, source.path, "alerts")) == [
        (1, 3, 2.0),
        (3, 0, 5.0),
    ]


def test_only_hull_vertices_are_retained_between_batches(spark, tmp_path):
    def start_query(stream_df, path):
        return diameters.start_group_diameters(
            stream_df.selectExpr("id % 3 AS g", "*"), ["g"], path
        )

    rows = sorted((i, *v) for i, v in cloud(120, 2).items())
    source = FileStreamSource(spark, tmp_path, PLANAR_SCHEMA, start_query)
    source.deliver(rows[:70])
    with interrupt_after_snapshots():
        source.deliver(rows[60:])
    source.run()
    groups = sorted(brute_force.grouped(cloud(120, 2), lambda i: i % 3).items())
    hulls = {key: brute_force.hull(group.values()) for key, group in groups}
    assert collect_sorted_rows(source.table("outlines").drop("n_points")) == [
        (key, len(hull), brute_force.diameter(hull)) for key, hull in hulls.items()
    ]
    assert collect_sorted_rows(source.table("vertices"), "g", "pos", "x", "y") == [
        (key, pos, *vertex)
        for key, hull in hulls.items()
        for pos, vertex in enumerate(hull)
    ]


@pytest.mark.parametrize("forget_after", [None, "7 days"])
def test_hourly_diameter_deduplicates_pickups_in_any_time_zone(
    spark, configure, tmp_path, forget_after
):
    def start_query(stream_df, path):
        return diameters.start_hourly_diameter(
            stream_df, path, timedelta(hours=2), None, forget_after
        )

    def make_pickup(pickup_id, x, minute, delay_seconds):
        picked_at = dst_gap_hour + timedelta(minutes=minute)
        return (
            pickup_id,
            x,
            0.0,
            picked_at,
            picked_at + timedelta(seconds=delay_seconds),
        )

    configure({"spark.sql.session.timeZone": "America/New_York"})
    dst_gap_hour = datetime(2024, 3, 10, 2)
    schema = f"{PLANAR_SCHEMA}, picked_at timestamp_ntz, received_at timestamp_ntz"
    source = FileStreamSource(spark, tmp_path, schema, start_query)
    source.deliver([make_pickup(1, 0.0, 0, 7200), make_pickup(2, 9.0, 59, 7201)])
    source.repeat_last_batch()
    source.deliver(
        [
            make_pickup(1, 0.0, 0, 7200),
            make_pickup(3, 2.0, 5, -60),
            make_pickup(4, 1.0, 60, 9000),
        ]
    )
    assert collect_sorted_rows(source.table("hours")) == [
        (dst_gap_hour, 2, 1, 2.0),
        (dst_gap_hour + timedelta(hours=1), 0, 1, None),
    ]


def test_batch_prunes_unrelated_seen_id_partitions(spark, tmp_path):
    schema = f"{PLANAR_SCHEMA}, picked_at timestamp_ntz, received_at timestamp_ntz"
    start_query = partial(
        diameters.start_hourly_diameter, allowed_delay=timedelta(hours=2)
    )
    source = FileStreamSource(spark, tmp_path, schema, start_query)
    source.deliver([(1, 0.0, 0.0, MONDAY, MONDAY), (2, 0.0, 0.0, TUESDAY, TUESDAY)])
    # Corrupt Monday's partition of seen ids so that any read of it fails.
    for file in min(tmp_path.glob("job/seen/day_no=*")).glob("*.parquet"):
        file.write_text("corrupted")
    with interrupt_after_snapshots():
        source.deliver(
            [(2, 0.0, 0.0, TUESDAY, TUESDAY), (3, 4.0, 0.0, TUESDAY, TUESDAY)]
        )
    source.run()
    assert collect_sorted_rows(source.table("hours")) == [
        (MONDAY, 1, 0, 0.0),
        (TUESDAY, 2, 0, 4.0),
    ]
    assert not (tmp_path / "job" / "checkpoint" / "state").exists()


def test_k_center_covers_drifting_stream_with_bounded_state(spark, tmp_path):
    points = {i: (1.01**i, float(i % 17)) for i in range(900)}
    rows = [(i, *v) for i, v in points.items()]
    source = FileStreamSource(
        spark, tmp_path, PLANAR_SCHEMA, partial(selection.start_k_center, k=3)
    )
    for offset in (0, 300, 600):
        source.deliver(rows[offset : offset + 300])
        assert source.table("grid").count() <= 64 * 3
    center_rows = source.table("centers").collect()
    centers = {row.id: (row.x, row.y) for row in center_rows}
    radius = max(brute_force.nearest(v, centers)[0] for v in points.values())
    assert len(centers) == 3 and centers.items() <= points.items()
    assert (
        radius
        <= center_rows[0].radius_bound
        <= 3 * brute_force.farthest_first_traversal(points, 3)[-1][1]
    )


def test_streaming_selection_maintains_diversity_with_bounded_state(spark, tmp_path):
    def start_query(stream_df, path):
        return selection.start_diversity(as_vectors(stream_df, 4), path, 4)

    points = lattice(600, dim=4, side=9)
    rows = sorted(((i, list(v)) for i, v in points.items()), key=lambda row: row[1])
    source = FileStreamSource(spark, tmp_path, VECTOR_SCHEMA, start_query)
    for offset in (0, 200, 400):
        source.deliver(rows[offset : offset + 200])
        assert source.table("coreset").count() == 16 * 4
    source.repeat_last_batch()
    actual = collect_sorted_rows(
        source.table("selection"), "rnk", "id", "n_points", "avg_dist"
    )
    ids = sorted({row[1] for row in actual})
    avg_dist = brute_force.mean_distance([points[i] for i in ids])
    assert actual == [
        (rank, ids[rank], 600, pytest.approx(avg_dist)) for rank in range(4)
    ]
    assert avg_dist >= 0.8 * brute_force.mean_distance(
        brute_force.centers(points, 4).values()
    )
