"""Read and write UTF-8 text files of labelled lines and comma-separated points."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    get,
    lit,
    struct,
    when,
)

from farspan.operators.parsing import (
    find_invalid_point_lines,
    infer_dimension,
    with_rejection_reason,
    labeled_records,
    parse_point_lines,
)
from farspan.plans.cluster import cached, fresh_folder, run_concurrently
from farspan.plans.ranking import row_index_in_partition, sort_for_write
from farspan.sources.lines import (
    SPLIT_COLS,
    LineNumbering,
    read_lines_with_position,
    with_stable_splits,
    split_count_exprs,
)
from farspan.sources.sinks import replace_table

_BYTE_ORDER_MARK = "\ufeff"


class MalformedInputError(ValueError):
    """Raised in strict mode when a line cannot be parsed as a point."""


class StoredPoints(NamedTuple):
    """A stored vector DataFrame and its row count."""

    points: DataFrame
    n_points: int


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or a directory of text files, into a ``line_text`` column."""
    return spark.read.text(path).select(col("value").alias("line_text"))


def read_labeled_text(
    spark: SparkSession, path: str, strict: bool = False
) -> DataFrame:
    """Return one ``record_id, label`` row per label in the files; see ``labeled_records``."""
    return labeled_records(read_lines(spark, path), strict=strict)


def read_points(
    spark: SparkSession,
    path: str,
    dim: int | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Read points as a vector DataFrame, staged in the shared directory by ``store_points``."""
    return store_points(
        spark, path, fresh_folder(spark, "points"), dim, quarantine, strict
    ).points


def store_points(
    spark: SparkSession,
    path: str,
    table: str,
    dim: int | None = None,
    quarantine: str | None = None,
    strict: bool = False,
) -> StoredPoints:
    """Parse points from text files and overwrite the table at ``table`` with ``id, v`` rows.

    A point's ``id`` is its zero-based line number across all files in filename order, regardless
    of how Spark splits them. ``dim`` defaults to the most common field count. Invalid lines are
    numbered but excluded from the output. They are written to ``quarantine`` if it is set, and a
    ``strict`` read then raises ``MalformedInputError`` and leaves ``table`` unchanged.

    The first scan counts the lines in each split and identifies invalid ones. The second can then
    assign ids while parsing, so points are written once and never shuffled.
    """
    lines = read_lines_with_position(spark, path)
    dim = infer_dimension(lines) if dim is None else dim
    with with_stable_splits(spark), cached(_profile_lines(lines, dim)) as profile:
        splits = profile.filter("defect IS NULL").drop("defect").toArrow()
        numbering = LineNumbering.of(splits)

        def handle_bad_lines() -> None:
            defects = profile.filter("defect IS NOT NULL").select(
                "split", "file", "defect.*"
            )
            bad_lines = numbering.apply(defects).select(
                "line_no", "file", "reason", "line_text"
            )
            _quarantine_bad_lines(bad_lines, quarantine, strict)

        def write_points() -> DataFrame:
            valid_df = parse_point_lines(numbering.apply(lines), dim).filter(
                "reason IS NULL"
            )
            return replace_table(
                valid_df.select(col("line_no").alias("id"), "v"), table
            )

        _, points = (
            (handle_bad_lines(), write_points())
            if strict
            else run_concurrently(spark, handle_bad_lines, write_points)
        )
    return StoredPoints(points, int(splits["n_points"].to_numpy().sum()))


def read_locations(
    spark: SparkSession, path: str, quarantine: str | None = None, strict: bool = False
) -> DataFrame:
    """Read planar points as ``x`` and ``y`` columns, for jobs that do not need line numbers.

    Invalid lines are handled as in ``read_points``.
    """
    lines = spark.read.text(path).select(
        col("value").alias("line_text"), col("_metadata.file_path").alias("file")
    )
    _quarantine_bad_lines(
        find_invalid_point_lines(lines, 2).select("file", "reason", "line_text"),
        quarantine,
        strict,
    )
    valid_df = parse_point_lines(lines, 2).filter(col("reason").isNull())
    return valid_df.select(get("v", 0).alias("x"), get("v", 1).alias("y"))


def write_lines(lines: DataFrame, path: str, order: str | None = None) -> None:
    """Write non-null ``line_text`` values as text files in the new directory ``path``.

    If ``order`` is set, reading the files in filename order yields lines sorted by that column.
    """
    non_null_df = lines.filter(col("line_text").isNotNull())
    if order is not None:
        non_null_df = sort_for_write(non_null_df.select(order, "line_text"), [order])
    # Readers strip a file's leading byte order mark, so add another if the first line has one.
    text = col("line_text")
    needs_extra_bom = (row_index_in_partition() == 0) & text.startswith(
        _BYTE_ORDER_MARK
    )
    non_null_df.select(
        concat(when(needs_extra_bom, _BYTE_ORDER_MARK).otherwise(""), text)
    ).write.text(path)


def _profile_lines(lines: DataFrame, dim: int) -> DataFrame:
    """Return one row of counts per split, plus one row with a ``defect`` per invalid line."""
    is_invalid = col("reason").isNotNull()
    defect = struct("place", "reason", "line_text")
    entries = when(is_invalid, array(lit(None), defect)).otherwise(array(lit(None)))
    exploded_df = with_rejection_reason(lines, dim).withColumn(
        "defect", explode(entries)
    )
    count_exprs = *split_count_exprs(), count_if(~is_invalid).alias("n_points")
    return exploded_df.groupBy(*SPLIT_COLS, "defect").agg(*count_exprs)


def _quarantine_bad_lines(
    bad_lines: DataFrame, quarantine: str | None, strict: bool
) -> None:
    if quarantine is not None:
        bad_lines = replace_table(bad_lines, quarantine)
    if strict and (line := bad_lines.first()):
        raise MalformedInputError(f"{line.reason} in {line.file}: {line.line_text!r}")
