"""Load text files into tables. Each run overwrites the previous output."""

from pyspark.sql import DataFrame, SparkSession

from farspan.sources.sinks import replace_table
from farspan.sources.text import StoredPoints, read_labeled_text, store_points


def load_records(
    spark: SparkSession, source: str, target: str, strict: bool = False
) -> DataFrame:
    """Load labelled records from text files into ``<target>/records``.

    If ``strict`` is set, an id that overflows bigint fails the job instead of becoming null. The
    files are validated in a separate pass first, so a failure leaves the existing table unchanged.
    """
    if strict:
        read_labeled_text(spark, source, strict=True).count()
    return replace_table(read_labeled_text(spark, source), f"{target}/records")


def load_points(
    spark: SparkSession,
    source: str,
    target: str,
    dim: int | None = None,
    strict: bool = False,
) -> DataFrame:
    """Load points from text files into ``<target>/points``, using line numbers as ids.

    Invalid lines are written to ``<target>/quarantine`` and then fail the job if ``strict`` is
    set, leaving the existing points table unchanged.
    """
    return load_job_points(spark, source, target, dim, strict).points


def load_job_points(
    spark: SparkSession, source: str, target: str, dim: int | None, strict: bool
) -> StoredPoints:
    """Call ``store_points`` with the ``points`` and ``quarantine`` paths under ``target``."""
    return store_points(
        spark, source, f"{target}/points", dim, f"{target}/quarantine", strict
    )
