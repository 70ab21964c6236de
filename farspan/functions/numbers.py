"""Parsing for the point text format: comma-separated decimals, with trailing commas ignored."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, rtrim, size, split, when

from farspan.functions.geometry import all_finite

# Allows only decimal number characters, spaces and commas. Without this check, Spark's cast would
# also accept hexadecimal numbers, type suffixes, control characters, NaN and Infinity.
_DECIMAL_TEXT = r"\A[0-9.,\- +eE]*+\z"
# Matches a number whose digit count and exponent are small enough that it cannot overflow.
_PLAIN_NUMBER = r" *+[-+]?+[0-9]{1,99}+(?:\.[0-9]*+)?+(?:[eE][-+]?+[0-9]{1,2}+)?+ *+"


def is_simple_point_line(line: Column, dim: int) -> Column:
    """Fast-path check that accepts most valid lines and no invalid ones. Null for null input."""
    return line.rlike(rf"\A{_PLAIN_NUMBER}(?:,{_PLAIN_NUMBER}){{{dim - 1}}}+\z")


def parse_numbers(line: Column) -> Column:
    """Parse a line into an array of doubles. Malformed input yields null or null elements."""
    fields = split(rtrim(line, lit(",")), ",")
    return when(line.rlike(_DECIMAL_TEXT), fields.try_cast("array<double>"))


def get_rejection_reason(line: Column, numbers: Column, dim: int) -> Column:
    """Return the reason a line is not a valid ``dim``-dimensional point, or null if it is valid.

    ``numbers`` must be ``parse_numbers(line)``. Reasons are checked in order: ``missing``,
    ``blank``, ``bad_number``, ``wrong_dimension``.
    """
    return (
        when(line.isNull(), "missing")
        .when(ltrim(line, lit(", ")) == "", "blank")
        .when(~all_finite(numbers), "bad_number")
        .when(size(numbers) != dim, "wrong_dimension")
    )
