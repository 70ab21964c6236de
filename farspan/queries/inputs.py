"""Read source tables and convert them to the record and point DataFrames that operators expect."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, to_date

from farspan.operators.parsing import class_tokens, labeled_records, parse_point_lines
from farspan.points import as_planar, as_vectors, planar_to_vectors
from farspan.sources.tables import read_table

FEATURE_DIM = 32
EMBEDDING_DIM = 64
VECTOR_LINE_DIM = 24
SEED = 7


def read_line_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per label occurrence in ``class_lines``."""
    return class_tokens(read_table(spark, folder, "class_lines"))


def read_line_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per label occurrence in ``class_lines``, with its record id."""
    return labeled_records(read_table(spark, folder, "class_lines"))


def parse_line_points(lines: DataFrame, dim: int) -> DataFrame:
    """Parse lines into a vector DataFrame with their arrival ``day``, dropping invalid lines."""
    valid_df = parse_point_lines(lines, dim).filter(col("reason").isNull())
    return valid_df.select(
        col("line_id").alias("id"), "v", to_date("landed_at").alias("day")
    )


def pickups(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Read pickups with valid coordinates as a planar DataFrame, without deduplicating."""
    return as_planar(read_table(spark, folder, "pickups"), "pickup_id", keep=extra_cols)


def read_pickup_vectors(
    spark: SparkSession, folder: str, *extra_cols: str
) -> DataFrame:
    """Read ``pickups`` as a vector DataFrame, for operators that are unaffected by duplicates."""
    return planar_to_vectors(pickups(spark, folder, *extra_cols))


def read_distinct_pickup_vectors(
    spark: SparkSession, folder: str, *extra_cols: str
) -> DataFrame:
    """Read ``pickups`` as a deduplicated vector DataFrame. This requires a shuffle."""
    return planar_to_vectors(pickups(spark, folder, *extra_cols).distinct())


def pickup_columns() -> list[Column]:
    """Return expressions that select ``pickup_id``, ``x`` and ``y`` from a vector DataFrame."""
    return [
        col("id").alias("pickup_id"),
        get("v", 0).alias("x"),
        get("v", 1).alias("y"),
    ]


def depots(spark: SparkSession, folder: str) -> DataFrame:
    """Read depots with valid coordinates as a planar DataFrame."""
    return as_planar(read_table(spark, folder, "depots"), "depot_id")


def read_depot_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``depots`` as a vector DataFrame."""
    return planar_to_vectors(depots(spark, folder))


def read_features(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Read the valid rows of ``feature_vectors`` as a vector DataFrame."""
    df = read_table(spark, folder, "feature_vectors")
    return as_vectors(df, FEATURE_DIM, "vector_id", keep=extra_cols)


def read_collections(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid feature vectors that belong to a candidate set, with its ``collection_id``."""
    return read_features(spark, folder, "collection_id").filter(
        col("collection_id").isNotNull()
    )


def read_probes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the valid rows of ``probe_vectors`` as a vector DataFrame."""
    return as_vectors(
        read_table(spark, folder, "probe_vectors"), FEATURE_DIM, "probe_id"
    )


def embeddings(spark: SparkSession, folder: str, *extra_cols: str) -> DataFrame:
    """Read the valid rows of ``embeddings`` as a vector DataFrame."""
    df = read_table(spark, folder, "embeddings")
    return as_vectors(df, EMBEDDING_DIM, "vec_id", "embedding", extra_cols)
