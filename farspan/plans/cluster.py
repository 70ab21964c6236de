"""Spark cluster helpers for parallelism, checkpoint storage and caching."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

#: Maximum number of tasks planned for any stage.
MAX_TASKS = 1 << 20

_SMALL_FILES_PER_TASK = 32
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
}


def get_task_count(spark: SparkSession, per_core: int = 1) -> int:
    """Return the number of tasks that the session is configured to use for a large stage."""
    parallelism = per_core * spark.sparkContext.defaultParallelism
    if _is_untuned_and_local(spark):
        return parallelism
    return max(parallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS)))


@contextmanager
def with_default_conf(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the ``settings`` that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def with_streaming_conf(spark: SparkSession) -> AbstractContextManager[None]:
    """Default streams started in the block to the RocksDB state store, off the JVM heap.

    An untuned local session also gets one partition per core. A stream's state store count is
    fixed once it starts, and each store writes files in every micro-batch.
    """
    partition_conf = (
        {_SHUFFLE_PARTITIONS: get_task_count(spark)} if _is_local(spark) else {}
    )
    return with_default_conf(spark, _STATE_ON_DISK | partition_conf)


def estimate_scan_tasks(df: DataFrame) -> int:
    """Estimate the number of scan tasks for ``df`` from its plan, without executing it."""
    split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    n_tasks = len(df._jdf.inputFiles()) // _SMALL_FILES_PER_TASK
    for source in map(sources.apply, range(sources.size())):
        if source.nodeName() == "LogicalRDD":
            n_tasks += source.rdd().getNumPartitions()
        else:
            n_tasks += source.computeStats().sizeInBytes() // split_bytes
    return min(n_tasks, MAX_TASKS)


def spread(df: DataFrame) -> DataFrame:
    """Rebalance a scan with too few files and splits for all cores, before costly per-row work."""
    n_splits = max(len(df._jdf.inputFiles()), estimate_scan_tasks(df))
    needs_rebalance = n_splits < df.sparkSession.sparkContext.defaultParallelism
    return df.hint("rebalance") if needs_rebalance else df


def to_single_partition(df: DataFrame) -> DataFrame:
    """Move a small DataFrame to one partition, without a shuffle for direct small-table scans."""
    source = df._jdf.queryExecution().analyzed()
    while source.nodeName() == "Project":
        source = source.child()
    is_table_scan = source.nodeName() in ("LocalRelation", "LogicalRelation")
    return (
        df.coalesce(1)
        if is_table_scan and not estimate_scan_tasks(df)
        else df.repartition(1)
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, falling back to the SparkContext's checkpoint directory.

    If neither is set, only a local session gets a temporary directory, since the executors on a
    cluster would not share it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="farspan-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def fresh_folder(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/farspan-{name}-{uuid.uuid4().hex}"


def checkpoint_df(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_parquet(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a Parquet table in the checkpoint directory.

    Unlike a checkpoint, the table is compressed and supports column pruning. Cleanup of upstream
    shuffle files is enabled, since nothing reads them again.
    """
    spark = df.sparkSession
    path = fresh_folder(spark, "table")
    with with_default_conf(spark, {_RELEASE_SHUFFLES: True}):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metric(
    df: DataFrame,
    total: Column,
    materialize_fn: Callable[[DataFrame], DataFrame] = materialize_parquet,
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with ``total``, a count or sum observed during the write."""
    observation = Observation()
    table = materialize_fn(df.observe(observation, total.alias("total")))
    # A busy session may delay or drop the metrics event, so wait for it only briefly.
    metrics = observation._jo.getRowOrEmpty()
    has_metrics = metrics.isDefined() and metrics.get().length() > 0
    return (
        table,
        (observation.get["total"] if has_metrics else table.agg(total).first()[0]) or 0,
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a block. An already cached DataFrame stays cached."""
    level = df.storageLevel
    if level.useMemory or level.useDisk:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def _is_untuned_and_local(spark: SparkSession) -> bool:
    """Return whether the session is local and uses the cluster-sized default of 200 partitions."""
    return _is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None
