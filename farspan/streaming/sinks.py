"""Streaming sinks that commit each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farspan.plans.cluster import with_streaming_conf
from farspan.sources.sinks import replace_table
from farspan.sources.snapshots import Snapshot, get_latest_snapshot, write_next_snapshot


def start_snapshot_sink(
    stream: DataFrame,
    path: str,
    update_snapshot: Callable[[DataFrame, Snapshot, Snapshot], None],
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write a new snapshot for each batch by calling ``update_snapshot(batch, current, draft)``.

    The snapshot version is the batch id, which distinguishes new batches from those that Spark
    replays after a restart.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        current = get_latest_snapshot(batch.sparkSession, path)
        if batch_id == current.version:
            # Upstream stateful operators commit their state only if the batch is fully consumed.
            batch.write.format("noop").mode("overwrite").save()
        elif batch_id == current.version + 1:
            with write_next_snapshot(current) as draft:
                update_snapshot(batch, current, draft)
        else:
            raise RuntimeError(
                f"{path}: batch {batch_id} cannot follow snapshot {current.version}"
            )

    return _start_query(stream, path, process_batch, every, output_mode)


def start_append_sink(
    stream: DataFrame,
    path: str,
    build_outputs: Callable[[DataFrame], dict[str, DataFrame]],
    every: str | None,
) -> StreamingQuery:
    """Append each DataFrame from ``build_outputs(batch)`` to its named table under ``path``.

    Writes are idempotent: each batch overwrites only its own partition of each table.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        for name, df in build_outputs(batch).items():
            replace_table(df, f"{path}/{name}/batch={batch_id}")

    return _start_query(stream, path, process_batch, every, "append")


def read_appended_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read all rows that ``start_append_sink`` has written to a table."""
    return spark.read.parquet(f"{path}/{name}").drop("batch")


def _start_query(
    stream: DataFrame,
    path: str,
    process_batch: Callable[[DataFrame, int], None],
    every: str | None,
    output_mode: str,
) -> StreamingQuery:
    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(process_batch)
        .trigger(**trigger)
    )
    with with_streaming_conf(stream.sparkSession):
        return writer.option("checkpointLocation", f"{path}/checkpoint").start()
