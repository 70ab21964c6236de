"""Test helpers for building small DataFrames and point sets."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from unittest import mock

import pytest

from farspan.plans.arrow import create_local_df
from farspan.points import as_vectors
from farspan.sources import snapshots


def make_df(spark, rows, schema):
    """Create a DataFrame with at most three partitions."""
    return create_local_df(spark, list(rows), schema).coalesce(3)


def make_vector_df(spark, points, group=lambda i: None):
    """Create a randomly ordered vector DataFrame from a point dict, with a string column ``g``."""
    rows = [(i, list(v), group(i)) for i, v in points.items()]
    random.Random(0).shuffle(rows)
    dim = len(rows[0][1]) if rows else 3
    return as_vectors(
        make_df(spark, rows, "id bigint, v array<double>, g string"), dim, keep=["g"]
    )


def make_planar_df(spark, points, group=lambda i: None):
    """Create a randomly ordered planar DataFrame from a point dict, with a string column ``g``."""
    rows = [(i, x, y, group(i)) for i, (x, y) in points.items()]
    random.Random(0).shuffle(rows)
    return make_df(spark, rows, "id bigint, x double, y double, g string")


def collect_sorted_rows(df, *columns):
    """Collect rows as sorted tuples, with nulls last."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=nulls_last_key)


def nulls_last_key(row):
    return [(value is None, 0 if value is None else value) for value in row]


def approx_if_float(value):
    """Wrap floats for comparison to ten significant digits; return other values unchanged."""
    return pytest.approx(value, rel=1e-10, abs=0) if isinstance(value, float) else value


def collect_ranked_ids(df):
    """Return ids in rank order, asserting that ranks are consecutive from 0."""
    rows = collect_sorted_rows(df, "rnk", "id")
    assert [rank for rank, _ in rows] == list(range(len(rows)))
    return [i for _, i in rows]


def check_in_parallel(check, cases):
    """Run a check on several cases concurrently, since small Spark jobs are mostly idle."""
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(check, cases))


@contextmanager
def interrupt_after_snapshots(after=0):
    """Allow ``after`` snapshots to commit, then inject a failure just before the next commit."""
    side_effects = [mock.DEFAULT] * after + [OSError("stopped by the test")]
    failing_write = mock.Mock(wraps=snapshots.write_note, side_effect=side_effects)
    with (
        mock.patch.object(snapshots, "write_note", failing_write),
        pytest.raises(Exception, match="stopped by the test"),
    ):
        yield


def lattice(n, dim=3, side=4, seed=0):
    """Generate points on a small grid, so duplicates and ties are common.

    Ids are non-consecutive and include negative values.
    """
    rng = random.Random(seed)
    return {
        3 * i - 30: tuple(float(rng.randrange(side)) for _ in range(dim))
        for i in range(n)
    }


def cloud(n, dim=3, seed=0):
    """Generate two clusters far from the origin, with a few outliers.

    A third of the points share the same coordinates.
    """
    rng = random.Random(seed)

    def sample_point(i):
        stddev = 9.0 if i % 29 == 1 else 1.0
        return tuple(1e4 + 5 * (i % 2) + rng.gauss(0, stddev) for _ in range(dim))

    duplicate_point = sample_point(1)
    return {
        4 * i + 2: duplicate_point if i % 3 == 2 else sample_point(i) for i in range(n)
    }


def ring(n):
    """Generate points on the unit circle, so every point is a convex hull vertex."""
    return {
        i: (math.cos(math.tau * i / n), math.sin(math.tau * i / n)) for i in range(n)
    }


def skewed_group_key(i):
    """Return a skewed group key; values include a hot key, null and several single-point keys."""
    return ["hot", "hot", None, "hot", "warm", None, f"lone-{i}"][i % 7]


# Four vertices, an interior point, a point on an edge and a duplicate of the first vertex.
RECTANGLE = dict(
    enumerate(
        [
            (0.0, 0.0),
            (4.0, 0.0),
            (4.0, 3.0),
            (0.0, 3.0),
            (2.0, 1.0),
            (2.0, 0.0),
            (0.0, 0.0),
        ]
    )
)
