"""Brute-force reference implementations of the operators. Points are dicts of id to coordinates."""

import math
from itertools import combinations

import numpy as np


def distance(a, b):
    total = 0.0
    for p, q in zip(a, b, strict=True):
        total += (p - q) * (p - q)
    return math.sqrt(total)


def all_distances(vectors):
    return [distance(a, b) for a, b in combinations(vectors, 2)]


def diameter(vectors):
    return max(all_distances(set(map(tuple, vectors))), default=0.0)


def mean_distance(vectors):
    distances = all_distances(vectors)
    return math.fsum(distances) / len(distances) if distances else None


def nearest(point, centers):
    """Return the (distance, key) of the nearest center."""
    return min((distance(point, center), key) for key, center in centers.items())


def find_farthest(point, candidates):
    """Return the (distance, key) of the farthest candidate."""
    farthest_key = min(
        candidates, key=lambda key: (-distance(point, candidates[key]), key)
    )
    return distance(point, candidates[farthest_key]), farthest_key


def farthest_first_traversal(points, k, radius=0.0, given=(), start=None):
    """Return the (id, radius) of each center selected by farthest-first traversal."""
    min_dists = {
        i: min((distance(v, c) for c in given), default=math.inf)
        for i, v in points.items()
    }
    selected = []
    while min_dists and len(selected) != k and max(min_dists.values()) > radius:
        center_id = (
            min(min_dists, key=lambda i: (-min_dists[i], i))
            if selected or start is None
            else start
        )
        min_dists = {
            i: min(dist, distance(points[i], points[center_id]))
            for i, dist in min_dists.items()
        }
        selected.append((center_id, max(min_dists.values())))
    return selected


def centers(points, k, **options):
    return {i: points[i] for i, _ in farthest_first_traversal(points, k, **options)}


def grouped(points, key):
    groups = {}
    for i, v in points.items():
        groups.setdefault(key(i), {})[i] = v
    return groups


def coreset(points, k, n_buckets):
    buckets = grouped(points, lambda i: i % n_buckets).values()
    return {i: v for bucket in buckets for i, v in centers(bucket, k).items()}


def greedy_matching_ids(points, n_pairs, owner=lambda i: i):
    """Return the ids of greedily matched pairs, farthest first, using each owner at most once."""
    pairs = [
        (-distance(points[a], points[b]), a, b)
        for a, b in combinations(sorted(points), 2)
    ]
    matched_ids = []
    for _, a, b in sorted(pairs):
        if (
            len(matched_ids) < 2 * n_pairs
            and len(set(map(owner, [*matched_ids, a, b]))) == len(matched_ids) + 2
        ):
            matched_ids += [a, b]
    return matched_ids


def matching(points, k):
    matched_ids = greedy_matching_ids(points, k // 2) if len(points) > k else []
    return (matched_ids + sorted(points.keys() - set(matched_ids)))[:k]


def swap_search(points, chosen, min_gain):
    """Run swap-based local search and return the selected ids and the number of swaps."""

    def score(ids):
        return mean_distance([points[i] for i in ids])

    chosen, n_swaps = set(chosen), 0
    while len(chosen) > 1 and points.keys() - chosen:
        swaps = [(new, old) for new in points.keys() - chosen for old in chosen]
        neg_score, new, old = min(
            (-score(chosen - {old} | {new}), new, old) for new, old in swaps
        )
        if -neg_score <= (1 + min_gain) * score(chosen):
            break
        chosen, n_swaps = chosen - {old} | {new}, n_swaps + 1
    return chosen, n_swaps


def k_means(points, start, n_steps):
    """Run Lloyd's algorithm and return the (center, size, cost) of each cluster."""
    centroids = dict(enumerate(start))
    for step in range(n_steps + 1):
        clusters = grouped(points, lambda i: nearest(points[i], centroids)[1])
        for cluster_id, members in clusters.items() if step < n_steps else ():
            centroids[cluster_id] = [
                math.fsum(axis) / len(axis) for axis in zip(*members.values())
            ]
    members = {
        cluster_id: clusters.get(cluster_id, {}).values() for cluster_id in centroids
    }
    return [
        (
            centroid,
            len(members[cluster_id]),
            sum(distance(v, centroid) ** 2 for v in members[cluster_id]),
        )
        for cluster_id, centroid in centroids.items()
    ]


def silhouette_scores(points, get_cluster):
    """Return the (key, size, mean silhouette score) of each cluster."""
    groups = sorted(grouped(points, get_cluster).items())
    clusters = {key: np.array(list(members.values())) for key, members in groups}

    def score(v, key):
        totals = {
            other: np.linalg.norm(members - v, axis=1).sum()
            for other, members in clusters.items()
        }
        if len(clusters) == 1 or len(clusters[key]) == 1:
            return 0.0
        a = totals.pop(key) / (len(clusters[key]) - 1)
        b = min(total / len(clusters[other]) for other, total in totals.items())
        return (b - a) / (max(a, b) or 1)

    return [
        (key, len(members), np.mean([score(v, key) for v in members]))
        for key, members in clusters.items()
    ]


def parse_point(line, dim):
    """Parse a line of text as a point, or return None if it is invalid."""
    fields = (line or "").rstrip(",").split(",")
    if len(fields) != dim or set("".join(fields)) - set("0123456789+-.eE "):
        return None
    try:
        point = tuple(map(float, fields))
    except ValueError:
        return None
    return point if all(map(math.isfinite, point)) else None


def cross_product(origin, a, b):
    ratios = [value.as_integer_ratio() for value in (*origin, *a, *b)]
    scale = max(denominator for _, denominator in ratios)
    ox, oy, ax, ay, bx, by = (
        numerator * (scale // denominator) for numerator, denominator in ratios
    )
    return (ax - ox) * (by - oy) - (ay - oy) * (bx - ox)


def hull(spots):
    """Return the convex hull vertices counter-clockwise, starting from the smallest point.

    Uses gift wrapping with exact arithmetic and excludes collinear points.
    """
    spots = sorted(set(map(tuple, spots)))
    vertices = spots[:1]
    while len(spots) > 1:
        current = vertices[-1]
        next_vertex, *candidates = (point for point in spots if point != current)
        for point in candidates:
            orientation = cross_product(current, next_vertex, point)
            if orientation < 0 or (
                orientation == 0
                and min(current, point) < next_vertex < max(current, point)
            ):
                next_vertex = point
        if next_vertex == vertices[0]:
            break
        vertices.append(next_vertex)
    return vertices


def hull_layers(spots, n_layers):
    """Return the (index, vertex count, removed point count, diameter) of each convex layer."""
    spots, layers = list(map(tuple, spots)), []
    while spots and len(layers) < n_layers:
        vertices = hull(spots)
        remaining = [point for point in spots if point not in vertices]
        layers.append(
            (
                len(layers),
                len(vertices),
                len(spots) - len(remaining),
                diameter(vertices),
            )
        )
        spots = remaining
    return layers


def records(line):
    """Parse a line into (record id, label) pairs."""
    if line is None or (line and not line.strip(" ")):
        return []
    parsed, record_id = [], 0
    for token in line.rstrip(" ").split(" "):
        if token.isascii() and token.isdigit():
            record_id = int(token) if int(token) < 2**63 else None
        else:
            parsed.append((record_id, token))
    return parsed
