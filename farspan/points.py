"""The two point set schemas, and functions that convert other tables to them.

A *vector frame* has ``id bigint`` and a fixed-length ``v array<double>``. A *planar frame* has
``id bigint``, ``x double`` and ``y double``. In both, coordinates are finite and ids are not null.
Operators rely on this, so pass raw tables through ``as_vectors`` or ``as_planar`` first. Ids must
also be unique, unless an operator documents how it handles duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, get, size

from farspan.functions.geometry import all_finite, is_finite
from farspan.limits import require_positive


def vector_column(v: Column, dim: int) -> Column:
    """Alias an array column as ``v`` with ``dim`` in its metadata, so operators can skip a read."""
    return v.alias("v", metadata={"dim": dim})


def dimension(points: DataFrame) -> int:
    """Return the dimension of a vector frame, or 1 if it is empty and has no ``dim`` metadata."""
    metadata_dim = points.schema["v"].metadata.get("dim")
    if metadata_dim:
        return metadata_dim
    first_row = points.select(size("v")).first()
    return first_row[0] if first_row else 1


def as_vectors(
    df: DataFrame,
    dim: int,
    id_col: str = "id",
    vector_col: str = "v",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert rows with exactly ``dim`` finite values to a vector frame, plus ``keep`` columns."""
    require_positive(dim=dim)
    v = col(vector_col).cast("array<double>")
    valid_df = df.filter((size(v) == dim) & all_finite(v))
    return valid_df.select(
        col(id_col).cast("bigint").alias("id"), vector_column(v, dim), *keep
    )


def as_planar(
    df: DataFrame,
    id_col: str = "id",
    x_col: str = "x",
    y_col: str = "y",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Convert rows with finite x and y coordinates to a planar frame, plus ``keep`` columns."""
    planar_df = df.select(
        col(id_col).cast("bigint").alias("id"),
        col(x_col).cast("double").alias("x"),
        col(y_col).cast("double").alias("y"),
        *keep,
    )
    return planar_df.filter(is_finite(col("x")) & is_finite(col("y")))


def project_xy(
    df: DataFrame, id_col: str = "id", keep: Sequence[str] = ()
) -> DataFrame:
    """Build a planar frame from the first two elements of ``v``, where both are finite."""
    return as_planar(
        df.withColumns({"x": get("v", 0), "y": get("v", 1)}), id_col, keep=keep
    )


def planar_to_vectors(points: DataFrame) -> DataFrame:
    """Convert a planar frame to a two-dimensional vector frame, preserving other columns."""
    return points.select("*", vector_column(array("x", "y"), 2)).drop("x", "y")
