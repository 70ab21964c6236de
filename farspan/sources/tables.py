"""Parquet source tables for the built-in queries, with schemas covering the columns they use."""

from pyspark.sql import DataFrame, SparkSession

_LINES_SCHEMA = (
    "line_id bigint, file_name string, landed_at timestamp_ntz, line_text string"
)

SCHEMAS = {
    "class_lines": _LINES_SCHEMA,
    "point_lines": _LINES_SCHEMA,
    "vector_lines": _LINES_SCHEMA,
    "pickups": (
        "pickup_id bigint, depot_id bigint, vehicle_id bigint,"
        " picked_at timestamp_ntz, received_at timestamp_ntz, x double, y double"
    ),
    "depots": "depot_id bigint, x double, y double",
    "feature_vectors": "vector_id bigint, collection_id bigint, label string, v array<double>",
    "probe_vectors": "probe_id bigint, v array<double>",
    "embeddings": "vec_id bigint, embedding array<double>, label bigint",
    "blocked_labels": "label string",
    "events": "event_id bigint, user_id bigint, event_type string",
    "documents": "doc_id bigint, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
