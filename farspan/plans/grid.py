"""Spatial join of nearby planar points using two nested grids.

*Cells* are small enough that all points in one are neighbours. *Blocks* of four by four cells are
wider than the neighbour distance, so each right-side row is replicated to about four blocks to
match all its neighbours.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    explode,
    floor,
    sqrt,
    struct,
    when,
)

from farspan.plans.joins import lookup_join

CELL_COLS = ["cell_x", "cell_y"]
_BLOCK_COLS = ["block_x", "block_y"]
_CELLS_PER_BLOCK = 4
# Relative tolerance for floating-point rounding in distances.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Grid:
    """Nested grids for finding neighbours, which are points at most ``max_dist`` apart."""

    max_dist: float

    def __post_init__(self) -> None:
        if not 0 < self.max_dist < math.inf:
            raise ValueError(
                f"max_dist must be positive and finite, got {self.max_dist}"
            )

    @property
    def side(self) -> float:
        """The cell side length: a power of two, so rounding never assigns the wrong cell."""
        return 2.0 ** math.floor(math.log2(0.7 * self.max_dist))

    def with_cells(self, points: DataFrame) -> DataFrame:
        """Add the ``CELL_COLS`` columns, the lower left corner of each point's cell."""
        return points.withColumns(
            {f"cell_{axis}": _floor_to_multiple(col(axis), self.side) for axis in "xy"}
        )

    def within(self, dx: Column, dy: Column) -> Column:
        """Return whether points offset by ``dx`` and ``dy`` are within ``max_dist``."""
        return sqrt(dx * dx + dy * dy) <= self.max_dist

    def meet(
        self,
        left: DataFrame,
        right: DataFrame,
        min_cols: tuple[str, str] = ("x", "y"),
        max_cols: tuple[str, str] = ("x", "y"),
    ) -> DataFrame:
        """Join each ``left`` row once to each candidate neighbour in ``right``, as ``visitor``.

        Rows are points, or bounding boxes within one cell whose corners are ``min_cols`` and
        ``max_cols``. ``left`` may be arbitrarily skewed, but ``right`` must have few rows per cell.
        """
        block_size = _CELLS_PER_BLOCK * self.side
        radius = self.max_dist * (1 + _ROUNDING_TOLERANCE)
        replicated = right.select(struct("*").alias("visitor"))
        for block_col, min_col, max_col in zip(_BLOCK_COLS, min_cols, max_cols):
            low, high = col("visitor")[min_col], col("visitor")[max_col]
            blocks = array(
                *(
                    _floor_to_multiple(coord, block_size)
                    for coord in (low - radius, low, high + radius)
                )
            )
            replicated = replicated.withColumn(
                block_col, explode(array_distinct(blocks))
            )
            left = left.withColumn(
                block_col, _floor_to_multiple(col(min_col), block_size)
            )
        return lookup_join(left, replicated, _BLOCK_COLS).drop(*_BLOCK_COLS)


def _floor_to_multiple(value: Column, step: float) -> Column:
    """Round ``value`` down to a multiple of ``step``. Very large doubles are already multiples."""
    return when(F.abs(value) < step * 2.0**52, floor(value / step) * step).otherwise(
        value
    )
