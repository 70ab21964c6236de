"""Replay a stored table through a streaming job, for backfills or testing on historical data."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from farspan.limits import require_positive
from farspan.operators.partitioning import balanced_partition
from farspan.plans.cluster import fresh_folder
from farspan.sources.files import ensure_dir, move, list_visible_names


def replay(
    df: DataFrame,
    start_query: Callable[[DataFrame], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Stream ``df`` in ``n_batches`` micro-batches to the query created by ``start_query``.

    Rows are assigned round-robin, so timestamps, files and duplicates are spread across all
    batches. The query exhausts its input and stops before the last batch arrives, and is then
    restarted from its checkpoint.
    """
    require_positive(n_batches=n_batches)
    spark = df.sparkSession
    staging_dir = fresh_folder(spark, "replay")
    balanced_partition(df, n_batches).write.parquet(
        staging_dir, partitionBy="partition_id"
    )
    batch_paths = [
        f"{staging_dir}/partition_id={batch_id}" for batch_id in range(n_batches)
    ]
    n_files = [len(list_visible_names(spark, batch_path)) for batch_path in batch_paths]

    ensure_dir(spark, f"{staging_dir}/landed")
    reader = spark.readStream.schema(df.schema).option(
        "maxFilesPerTrigger", max(1, *n_files)
    )
    stream = reader.parquet(f"{staging_dir}/landed/*")
    for batch_id, batch_path in enumerate(batch_paths):
        if n_files[batch_id]:
            move(spark, batch_path, f"{staging_dir}/landed/{batch_id}")
        else:
            df.filter(lit(False)).write.parquet(f"{staging_dir}/landed/{batch_id}")
        if batch_id >= n_batches - 2:
            start_query(stream).awaitTermination()
