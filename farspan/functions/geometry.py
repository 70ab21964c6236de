"""Distance, orientation and validation expressions for coordinate columns."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_max,
    coalesce,
    lit,
    sqrt,
    zip_with,
)


def is_finite(value: Column) -> Column:
    """Return whether a double is finite, or null for null input.

    Uses two comparisons so that the predicate is pushed down to Parquet scans. This also excludes
    NaN, which Spark orders above infinity.
    """
    return (value > -math.inf) & (value < math.inf)


def all_finite(vector: Column) -> Column:
    """Return whether an array is non-null and has only non-null, finite values. Never null."""
    # array_contains returns null instead of false if there is no match and an element is null.
    is_bounded = ~array_contains(vector, -math.inf) & (array_max(vector) < math.inf)
    return coalesce(is_bounded, lit(False))


def euclidean_distance(a: Column, b: Column, squared: bool = False) -> Column:
    """Return the Euclidean distance between two arrays as a double, or null if lengths differ."""
    diffs = zip_with(
        a.cast("array<double>"), b.cast("array<double>"), lambda p, q: p - q
    )
    squared_dist = aggregate(diffs, lit(0.0), lambda acc, diff: acc + diff * diff)
    return squared_dist if squared else sqrt(squared_dist)


def planar_distance(a: Column, b: Column, squared: bool = False) -> Column:
    """Return the Euclidean distance between two structs with fields ``x`` and ``y``."""
    dx, dy = a["x"] - b["x"], a["y"] - b["y"]
    squared_dist = dx * dx + dy * dy
    return squared_dist if squared else sqrt(squared_dist)


def orientation(origin: Column, a: Column, b: Column) -> Column:
    """Return twice the signed area of the triangle formed by three ``x``/``y`` structs.

    Positive if the path ``origin`` -> ``a`` -> ``b`` turns left, negative if it turns right.
    """
    x, y = origin["x"], origin["y"]
    return (a["x"] - x) * (b["y"] - y) - (a["y"] - y) * (b["x"] - x)
