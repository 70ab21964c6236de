"""Check queries with no SQL equivalent against brute-force results or their error bounds."""

import math
from collections import Counter
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from farspan.queries import (
    centers,
    diameters,
    distances,
    diversity,
    hulls,
    ingest,
    labels,
    streams,
)
from tests import brute_force
from tests.helpers import check_in_parallel, collect_sorted_rows


def table(folder, table_name):
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def is_valid_vector(v, dim):
    return (
        v is not None
        and len(v) == dim
        and all(x is not None and math.isfinite(x) for x in v)
    )


def read_locations(folder, table_name="pickups", id_col="pickup_id"):
    locations = {row[id_col]: (row["x"], row["y"]) for row in table(folder, table_name)}
    return {
        i: location for i, location in locations.items() if is_valid_vector(location, 2)
    }


def read_feature_vectors(folder):
    rows = table(folder, "feature_vectors")
    return {
        row["vector_id"]: tuple(row["v"])
        for row in rows
        if is_valid_vector(row["v"], 32)
    }


def read_line_points(folder, table_name, dim):
    lines = table(folder, table_name)
    points = {
        row["line_id"]: brute_force.parse_point(row["line_text"], dim) for row in lines
    }
    return {i: point for i, point in points.items() if point}


def read_dated_labels(folder):
    return [
        (row["landed_at"].date(), label)
        for row in table(folder, "class_lines")
        for _, label in brute_force.records(row["line_text"])
    ]


def count_labels(folder):
    return Counter(label for _, label in read_dated_labels(folder))


def class_count_report(spark, folder):
    counts = count_labels(folder)
    rows = collect_sorted_rows(labels.class_count_report(spark, folder))
    top_label = min(counts, key=lambda label: (-counts[label], label), default=None)
    expected = [
        (label, pos, counts[label], label == top_label)
        for pos, label in enumerate(sorted(counts))
    ]
    assert [row[:4] for row in rows] == expected
    assert all(
        counts.total() / 7 <= row[4] == rows[0][4] <= counts.total() for row in rows
    )


def approx_frequent_classes(spark, folder):
    counts = count_labels(folder)
    rows = collect_sorted_rows(labels.approx_frequent_classes(spark, folder))
    total = counts.total()
    assert {label for label, n in counts.items() if n >= 0.002 * total} <= {
        row[0] for row in rows
    }
    for label, estimate, n_total in rows:
        assert counts[label] >= 0.001 * total
        assert (estimate, n_total) == (
            pytest.approx(counts[label], abs=0.0005 * total),
            total,
        )


def approx_distinct_classes(spark, folder):
    dated_labels = read_dated_labels(folder)
    expected = []
    for day in sorted({day for day, _ in dated_labels}):
        daily_labels = [
            label for landed_date, label in dated_labels if landed_date == day
        ]
        cumulative_labels = {
            label for landed_date, label in dated_labels if landed_date <= day
        }
        estimates = (
            pytest.approx(n, rel=0.05, abs=2)
            for n in (len(set(daily_labels)), len(cumulative_labels))
        )
        expected.append((day, len(daily_labels), *estimates))
    assert (
        collect_sorted_rows(labels.approx_distinct_classes(spark, folder)) == expected
    )


def even_parts(spark, folder):
    lines = {row["line_id"]: row["line_text"] for row in table(folder, "class_lines")}
    assignments = collect_sorted_rows(labels.balanced_partition(spark, folder))
    assert [line_id for line_id, _ in assignments] == sorted(lines)
    partitions = brute_force.grouped(lines, dict(assignments).get)
    assert all(
        0 <= partition_id < 7 and abs(len(rows) - len(lines) / 7) < 1
        for partition_id, rows in partitions.items()
    )

    record_counts = Counter(
        partition_id
        for i, partition_id in assignments
        for _ in brute_force.records(lines[i])
    )
    max_size = max(record_counts.values(), default=None)
    assert collect_sorted_rows(labels.partition_sizes(spark, folder)) == [
        (
            partition_id,
            len(partitions[partition_id]),
            record_counts[partition_id],
            record_counts.total(),
            max_size,
        )
        for partition_id in sorted(partitions)
    ]
    assert collect_sorted_rows(labels.max_partition_size(spark, folder)) == [
        (max_size,)
    ]


def sample_points(spark, folder):
    points = read_locations(folder)
    rows = collect_sorted_rows(ingest.sample_points(spark, folder))
    assert [row[0] for row in rows] == list(range(min(1000, len(points))))
    assert len({row[1] for row in rows}) == len(rows)
    assert all(points[i] == (x, y) for _, i, x, y in rows)


def approx_coverage_quantiles(spark, folder):
    depots = read_locations(folder, "depots", "depot_id")
    pickup_times = {
        row["pickup_id"]: row["picked_at"] for row in table(folder, "pickups")
    }
    nearest_distances = {
        i: brute_force.nearest(v, depots)[0]
        for i, v in read_locations(folder).items()
        if pickup_times[i]
    }
    distances_by_day = brute_force.grouped(
        nearest_distances, lambda i: pickup_times[i].date()
    )
    rows = collect_sorted_rows(distances.approx_coverage_quantiles(spark, folder))
    assert [row[0] for row in rows] == sorted(distances_by_day)
    for day, n, *quantiles, max_distance in rows:
        daily_distances = np.array(list(distances_by_day[day].values()))
        assert (n, max_distance) == (len(daily_distances), daily_distances.max())
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            assert value in daily_distances
            assert sum(daily_distances < value) <= (probability + 0.005) * n + 1
            assert sum(daily_distances <= value) >= (probability - 0.005) * n - 1


def check_diameter_report(query, spark, folder, points):
    if len(points) < 100:
        with pytest.raises(ValueError, match="square root"):
            query(spark, folder)
        return
    [(n, k, exact_diameter, sampled_diameter, *start_coords, centers_diameter)] = query(
        spark, folder
    ).collect()
    start_id = min(i for i in points if points[i] == tuple(np.ravel(start_coords)))
    assert (n, k, exact_diameter) == (
        len(points),
        10,
        brute_force.diameter(points.values()),
    )
    assert exact_diameter / 2 <= sampled_diameter <= exact_diameter
    center_points = brute_force.centers(points, 10, start=start_id)
    assert centers_diameter == brute_force.diameter(center_points.values())


def diameter_report(spark, folder):
    points = read_line_points(folder, "point_lines", 2)
    check_diameter_report(diameters.diameter_report, spark, folder, points)


def diameter_report_vectors(spark, folder):
    points = read_line_points(folder, "vector_lines", 24)
    check_diameter_report(diameters.diameter_report_vectors, spark, folder, points)


def point_count(spark, folder):
    locations = list(read_locations(folder).values())
    extent = [
        agg((v[axis] for v in locations), default=None)
        for axis in (0, 1)
        for agg in (min, max)
    ]
    counts = len(table(folder, "pickups")), len(locations), len(set(locations))
    max_k = math.isqrt(len(locations))
    assert collect_sorted_rows(ingest.point_count(spark, folder)) == [
        (*counts, *extent, max_k)
    ]


def diversity_parameter_sweep(spark, folder):
    points = read_feature_vectors(folder)
    expected = []
    for k, n_buckets in product([4, 10, 20], [1, 4, 16, 64]):
        coreset = brute_force.coreset(points, k, n_buckets)
        score = brute_force.mean_distance(
            [points[i] for i in brute_force.matching(coreset, k)]
        )
        expected.append((k, n_buckets, len(coreset), pytest.approx(score)))
    assert (
        collect_sorted_rows(diversity.diversity_parameter_sweep(spark, folder))
        == expected
    )


def diversity_method_comparison(spark, folder):
    rows = table(folder, "embeddings")
    points = {
        row["vec_id"]: row["embedding"]
        for row in rows
        if is_valid_vector(row["embedding"], 64)
    }
    ids_by_method = {
        "coreset": brute_force.matching(brute_force.coreset(points, 10, 3), 10),
        "k_center": brute_force.centers(points, 10),
        "matching": brute_force.matching(points, 10),
    }
    expected = []
    for method, ids in ids_by_method.items():
        selected_points = [points[i] for i in ids]
        min_distance = min(brute_force.all_distances(selected_points), default=None)
        score = brute_force.mean_distance(selected_points)
        expected.append(pytest.approx((method, len(ids), score, min_distance)))
    assert (
        collect_sorted_rows(diversity.diversity_method_comparison(spark, folder))
        == expected
    )


def approx_cluster_silhouette(spark, folder):
    points = read_feature_vectors(folder)
    center_ids = list(brute_force.centers(points, 20))
    center_points = dict(enumerate(points[i] for i in center_ids))
    scores = brute_force.silhouette_scores(
        points, lambda i: brute_force.nearest(points[i], center_points)[1]
    )
    assert collect_sorted_rows(centers.approx_cluster_silhouette(spark, folder)) == [
        (cluster_no, center_ids[cluster_no], size, pytest.approx(score, abs=0.01))
        for cluster_no, size, score in scores
    ]


def diameter_two_approx(spark, folder):
    points = read_feature_vectors(folder)
    rows = collect_sorted_rows(diameters.diameter_two_approx(spark, folder))
    assert [row[0] for row in rows] == list(range(min(10, len(points))))
    for _, sampled_id, farthest_id, dist, estimate in rows:
        assert (dist, farthest_id) == brute_force.find_farthest(
            points[sampled_id], points
        )
        assert estimate == max(row[3] for row in rows)


def enclosing_ball(spark, folder):
    points = np.array(list(read_feature_vectors(folder).values()))
    [(n, center, radius)] = diameters.enclosing_ball(spark, folder).collect()
    assert n == len(points)
    assert radius == max(
        (brute_force.distance(center, v) for v in points), default=None
    )
    if n:
        ref_center = points[0]
        for step in range(2, 5000):
            ref_center = (
                ref_center
                + (
                    points[np.linalg.norm(points - ref_center, axis=1).argmax()]
                    - ref_center
                )
                / step
            )
        assert radius <= 1.01 * np.linalg.norm(points - ref_center, axis=1).max()


def principal_plane_diameter(spark, folder):
    points = np.array(list(read_feature_vectors(folder).values()))
    expected = (0, None, None, None)
    if len(points):
        _, singular_values, components = np.linalg.svd(points - points.mean(axis=0))
        variance_ratio = (
            sum(singular_values[:2] ** 2) / sum(singular_values**2)
            if singular_values.any()
            else None
        )
        projections = points @ components[:2].T, points[:, :2]
        expected = (
            len(points),
            variance_ratio,
            *map(brute_force.diameter, projections),
        )
    assert collect_sorted_rows(diameters.principal_plane_diameter(spark, folder)) == [
        pytest.approx(expected)
    ]


def approx_pair_distance_quantiles(spark, folder):
    points = read_locations(folder)
    pair_distances = np.array(brute_force.all_distances(points.values()))
    rows = collect_sorted_rows(diameters.approx_pair_distance_quantiles(spark, folder))
    assert [row[0] for row in rows] == [10, 25, 50, 75, 90, 99]
    for pct, value, n_points in rows:
        assert n_points == len(points)
        if len(points) < 2:
            assert value is None
        else:
            assert (
                100 * np.mean(pair_distances < value) - 0.5
                <= pct
                <= 100 * np.mean(pair_distances <= value) + 0.5
            )


def hull_peeling(spark, folder):
    expected = brute_force.hull_layers(read_locations(folder).values(), 10)
    assert collect_sorted_rows(hulls.hull_peeling(spark, folder)) == expected


def k_center_random_start(spark, folder):
    points = read_locations(folder)
    rows = collect_sorted_rows(centers.k_center_random_start(spark, folder))
    start_ids = [i for _, rnk, i, *_ in rows if rnk == 0]
    trials = [
        brute_force.farthest_first_traversal(points, 10, start=start_id)
        for start_id in start_ids
    ]
    radii = [steps[-1][1] for steps in trials]
    assert len(set(start_ids)) == min(4, len(points))
    assert rows == [
        (trial, rnk, i, radii[trial], trial == radii.index(min(radii)))
        for trial, steps in enumerate(trials)
        for rnk, (i, _) in enumerate(steps)
    ]


def k_center_with_outliers(spark, folder):
    points = read_locations(folder)
    rows = centers.k_center_with_outliers(spark, folder).collect()
    center_points = {row.rnk: points[row.pickup_id] for row in rows}
    assignments = [brute_force.nearest(v, center_points) for v in points.values()]
    assert len(rows) <= 10 and sum(row.n_outliers for row in rows) <= 0.01 * len(points)
    for row in rows:
        coverage_counts = Counter(
            dist <= row.radius for dist, rnk in assignments if rnk == row.rnk
        )
        assert (row.n_points, row.n_outliers) == (
            coverage_counts[True],
            coverage_counts[False],
        )
        assert row.radius <= brute_force.farthest_first_traversal(points, 10)[-1][1]


def doubling_dimension_estimate(spark, folder):
    steps = brute_force.farthest_first_traversal(read_feature_vectors(folder), 128)
    radii = {2**i: steps[2**i - 1][1] for i in range(len(steps).bit_length())}
    rows = collect_sorted_rows(centers.doubling_dimension_estimate(spark, folder))
    assert [row[:2] for row in rows] == list(radii.items())
    log_pairs = np.log2([item for item in radii.items() if item[1] > 0])
    expected_dim = (
        pytest.approx(-1 / np.polyfit(*log_pairs.T, 1)[0])
        if len(log_pairs) > 1
        else None
    )
    assert all(row[3] == expected_dim for row in rows)


def kmeans_from_k_center(spark, folder):
    points = read_feature_vectors(folder)
    expected = brute_force.k_means(points, brute_force.centers(points, 10).values(), 10)
    assert collect_sorted_rows(centers.kmeans_from_k_center(spark, folder)) == [
        (cluster_no, pytest.approx(list(mean)), size, pytest.approx(cost))
        for cluster_no, (mean, size, cost) in enumerate(expected)
    ]


def diversity_swap_refine(spark, folder):
    points = read_feature_vectors(folder)
    initial_centers = brute_force.centers(points, 10)
    refined_ids, n_swaps = brute_force.swap_search(points, initial_centers, 1e-4)
    initial_score, refined_score = (
        brute_force.mean_distance([points[i] for i in ids])
        for ids in (initial_centers, refined_ids)
    )
    assert collect_sorted_rows(diversity.diversity_swap_refine(spark, folder)) == [
        (i, pytest.approx(initial_score), pytest.approx(refined_score), n_swaps)
        for i in sorted(refined_ids)
    ]


def check_diversity(points, ids, scores):
    expected_score = brute_force.mean_distance([points[i] for i in ids])
    assert len(ids) == len(set(ids)) == min(10, len(set(points.values())))
    assert scores == [pytest.approx(expected_score)] * len(ids)
    if expected_score is not None:
        assert expected_score >= 0.8 * brute_force.mean_distance(
            brute_force.centers(points, 10).values()
        )


def diversity_any_split(spark, folder):
    points = read_locations(folder)
    rows = collect_sorted_rows(diversity.diversity_any_split(spark, folder))
    assert [(row[0], row[2:4]) for row in rows] == list(
        enumerate(points[row[1]] for row in rows)
    )
    check_diversity(points, [row[1] for row in rows], [row[4] for row in rows])


def stream_diversity(spark, folder):
    points = read_feature_vectors(folder)
    rows = collect_sorted_rows(streams.stream_diversity(spark, folder))
    ids = sorted(row[1] for row in rows)
    assert [row[:3] for row in rows] == [
        (rnk, i, len(points)) for rnk, i in enumerate(ids)
    ]
    check_diversity(points, ids, [row[3] for row in rows])


def stream_k_center(spark, folder):
    points = read_locations(folder)
    rows = collect_sorted_rows(streams.stream_k_center(spark, folder))
    center_points = {i: (x, y) for i, x, y, _ in rows}
    assert (
        center_points.items() <= points.items()
        and len(set(center_points.values())) == len(rows) <= 100
    )
    if points:
        [radius_bound] = {row[3] for row in rows}
        radius = max(brute_force.nearest(v, center_points)[0] for v in points.values())
        assert (
            radius
            <= radius_bound
            <= 3 * brute_force.farthest_first_traversal(points, 100)[-1][1]
        )


@pytest.mark.parametrize(
    "law",
    [
        class_count_report,
        approx_frequent_classes,
        approx_distinct_classes,
        even_parts,
        sample_points,
        approx_coverage_quantiles,
        diameter_report,
        diameter_report_vectors,
        point_count,
        diversity_parameter_sweep,
        diversity_method_comparison,
        approx_cluster_silhouette,
        diameter_two_approx,
        enclosing_ball,
        principal_plane_diameter,
        approx_pair_distance_quantiles,
        hull_peeling,
        k_center_random_start,
        k_center_with_outliers,
        doubling_dimension_estimate,
        kmeans_from_k_center,
        diversity_swap_refine,
        diversity_any_split,
        stream_diversity,
        stream_k_center,
    ],
)
def test_query_satisfies_invariants(spark, folders, law):
    check_in_parallel(lambda folder: law(spark, folder), folders)
