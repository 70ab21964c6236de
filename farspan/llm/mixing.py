"""Mix sources to target weights by weighted fair queueing.

Each source is a queue of its documents, reshuffled every epoch. A document's virtual finish time is
its queue's cumulative word count up to and including it, divided by the source's *quota*: its
target, rounded to the nearest document boundary. The mix merges all queues by finish time and is
truncated at the sum of the quotas, so any contiguous range holds the sources in roughly their
target proportions. Only ids and sizes are sorted, never texts.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    first,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from farspan.limits import Limits, require_positive
from farspan.llm.text import (
    WORD_PATTERN,
    digest,
    wrap_rows_in_struct,
    sanitize_text,
    word_count,
)
from farspan.plans.cluster import (
    MAX_TASKS,
    materialize_parquet,
    get_task_count,
    with_default_conf,
)
from farspan.plans.joins import Lookup, lookup_join

_TRAINING_ORDER = ("finish", "key", "epoch")
# Maximum number of a document's copies whose positions are stored in one row.
_COPIES_PER_ROW = 1024


@dataclass(frozen=True)
class Mix:
    """A mix plan. Rows with the same id, source and text share a ``key`` and form one unit."""

    #: ``key, doc_id, queue, size`` for every row.
    documents: DataFrame
    #: ``queue, source, source_size, target`` for every source.
    sources: DataFrame
    #: ``key, doc_id, queue, epoch, size, finish, offset`` for every sampled key and epoch.
    #: ``offset`` is the number of preceding words, so it defines the training order.
    schedule: DataFrame
    seed: int

    def report(self) -> DataFrame:
        """Return ``doc_id, size, source_size, target, taken, n_copies, source`` for every row."""
        sampled_words = (col("n_copies") * col("size")).alias("taken")
        rows = self._with_copies(self.documents, col("size") > 0)
        return rows.select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_words,
            "n_copies",
            "source",
        )

    def take_from(self, docs: DataFrame) -> DataFrame:
        """Return the scheduled rows with all their columns, repeated once per sampled copy."""
        has_words = sanitize_text().rlike(WORD_PATTERN)
        rows = wrap_rows_in_struct(
            docs, key=_document_key(), queue=_source_key(), has_words=has_words
        )
        copies = array_repeat(lit(True), col("n_copies").cast("int"))
        with_counts = self._with_copies(rows, col("has_words"))
        return with_counts.select("row", explode(copies)).select("row.*")

    def _with_copies(self, rows: DataFrame, has_words: Column) -> DataFrame:
        """Add ``n_copies`` and the per-source columns.

        The schedule holds a prefix of each queue, so a row only needs comparing with its source's
        last scheduled entry. This avoids joining the texts with the full schedule.
        """
        scheduled = self.schedule.withColumn("draw", _random_sort_key(self.seed))
        cutoffs = scheduled.groupBy("queue").agg(
            F.max(struct("epoch", "draw", "key")).alias("last")
        )
        rows = lookup_join(rows, self.sources.join(cutoffs, "queue", "left"), ["queue"])
        with_sort_key = rows.withColumn("epoch", col("last.epoch")).withColumn(
            "draw", _random_sort_key(self.seed)
        )
        in_last_epoch = (struct("epoch", "draw", "key") <= col("last")).cast("bigint")
        n_copies = when(
            has_words & col("last").isNotNull(), col("epoch") + in_last_epoch
        )
        return with_sort_key.withColumn("n_copies", n_copies.otherwise(0))


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_ratio: float,
    max_epochs: int,
    seed: int = 0,
) -> Mix:
    """Allocate ``budget_ratio`` times the total word count using ``source, weight`` rows.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed
    by weight. Documents are never split. One that crosses the target is included if that gets
    closer to the target, so no source misses its target by more than half its largest document.

    Ties on finish time are broken by document hash. Duplicate rows all count, and are sampled
    together as one document. Null is treated as a regular source. Sources without a positive weight
    and documents without words are never sampled. Other columns are ignored, and an empty table
    produces an empty mix. The plan is deterministic given the rows and ``seed``.
    """
    require_positive(max_epochs=max_epochs)
    keys = _document_key().alias("key"), "doc_id", _source_key().alias("queue")
    documents = materialize_parquet(
        docs.select(*keys, word_count(sanitize_text()).alias("size"), "source")
    )
    n_rows, n_words = documents.agg(count("*") * max_epochs, F.sum("size")).first()
    sources = _targets(documents, weights, budget_ratio * (n_words or 0), max_epochs)

    entries = documents.filter("size > 0").groupBy("key", "doc_id", "queue")
    entries = entries.agg(
        F.sum("size").alias("size"), lit(max_epochs).alias("n_copies")
    )
    queued = _enqueue_epochs(entries, sources.select("queue", "target"), seed, n_rows)
    within_quota = queued.filter("ahead + size / 2 <= target").groupBy("queue")
    quotas = Lookup.store(within_quota.agg(F.sum("size").alias("quota")))
    budget = quotas.table.agg(F.sum("quota")).first()[0] or 0

    eligible = quotas.attach_to(queued.filter("ahead < target"), ["queue"])
    eligible = eligible.select(
        "key",
        "doc_id",
        "queue",
        "size",
        "epoch",
        _virtual_finish_time().alias("finish"),
    )
    ordered = _with_offsets(eligible, _TRAINING_ORDER, "size", n_rows)
    schedule = ordered.filter(col("offset") + col("size") <= budget)
    return Mix(documents.drop("source"), sources, schedule, seed)


def with_training_positions(mixed: DataFrame, seed: int = 0) -> DataFrame:
    """Return ``doc_id, source, text, positions``: each document and the positions of its copies.

    The order can be recomputed from the output of ``Mix.take_from``, because a source's quota is
    its total sampled word count. The zero-based positions therefore follow ``Mix.schedule`` if
    ``seed`` is the same and the mix had no duplicate rows. Per-text work, such as encoding, can
    then run once for all copies.

    Any rows are accepted: duplicates count as copies, rows without words add no virtual time, and
    other columns are ignored. A document with over 1,024 copies spans several rows. An empty table
    returns no rows.
    """
    fields = "doc_id", "source", "text"
    copy_counts = mixed.groupBy(_document_key().alias("key")).agg(
        *(first(name).alias(name) for name in fields), count("*").alias("n_copies")
    )
    with_sizes = copy_counts.withColumns(
        {"queue": _source_key(), "size": word_count(sanitize_text())}
    )
    # Downstream text processing is expensive, so write small files to keep its tasks short.
    small_files_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
    with with_default_conf(mixed.sparkSession, small_files_conf):
        distinct = materialize_parquet(with_sizes)
    n_rows, max_copies = distinct.agg(F.sum("n_copies"), F.max("n_copies")).first()

    quotas = distinct.groupBy("queue").agg(expr("sum(size * n_copies) AS quota"))
    queued = _enqueue_epochs(distinct.drop(*fields), quotas, seed, n_rows or 0)
    finish_times = queued.select(
        "key", "epoch", _virtual_finish_time().alias("finish"), lit(1).alias("one")
    )
    ordered = _with_offsets(finish_times, _TRAINING_ORDER, "one", n_rows or 0)
    batches = ordered.groupBy(
        "key", floor(col("epoch") / _COPIES_PER_ROW).alias("batch")
    )
    positions = batches.agg(sort_array(collect_list("offset")).alias("positions"))
    texts = distinct.select("key", *fields)
    if (max_copies or 0) > _COPIES_PER_ROW:
        return (
            Lookup.of(texts)
            .attach_to(materialize_parquet(positions), ["key"])
            .select(*fields, "positions")
        )
    return lookup_join(texts, positions.drop("batch"), ["key"]).select(
        *fields, "positions"
    )


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``cycle`` round-robin in code point order, null last."""
    sources = docs.select(
        "source", isnull("source").alias("is_null"), lit(1).alias("one")
    )
    ranked = _with_offsets(
        materialize_parquet(sources.distinct()), ["is_null", "source"], "one"
    )
    cycle_index = (col("offset") % len(cycle)).cast("int")
    return ranked.select(
        "source", get(lit([float(w) for w in cycle]), cycle_index).alias("weight")
    )


def _document_key() -> Column:
    return digest("doc_id", "source", "text")


def _source_key() -> Column:
    return digest("source")


def _random_sort_key(seed: int) -> Column:
    """Return the seeded hash that orders each ``key`` within an ``epoch``."""
    return xxhash64(lit(seed), "epoch", "key")


def _virtual_finish_time() -> Column:
    return try_divide(col("ahead") + col("size"), col("quota"))


def _enqueue_epochs(
    entries: DataFrame, queues: DataFrame, seed: int, n_rows: int
) -> DataFrame:
    """Explode each entry into ``n_copies`` epochs and join its queue's columns.

    Also adds ``ahead``, the number of words that precede the entry in its queue.
    """
    epochs = explode(sequence(lit(0), (col("n_copies") - 1).cast("int")))
    shuffled = (
        entries.withColumn("epoch", epochs)
        .drop("n_copies")
        .withColumn("draw", _random_sort_key(seed))
    )
    ordered = _with_offsets(shuffled, ["queue", "epoch", "draw", "key"], "size", n_rows)
    queue_starts = ordered.groupBy("queue").agg(F.min("offset").alias("queue_start"))
    queued = lookup_join(ordered, queue_starts.join(queues, "queue"), ["queue"])
    return queued.withColumn("ahead", col("offset") - col("queue_start"))


def _targets(
    documents: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Compute per-source word targets by water-filling.

    Raises the words per unit of weight until the uncapped sources absorb the remaining budget.
    """
    sizes = documents.groupBy("queue", "source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_source_key().alias("queue")).agg(
        F.max("weight").alias("weight")
    )
    sources = materialize_parquet(sizes.join(source_weights, "queue", "left"))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * max_epochs

    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight >= cap
        n_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            break
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_n_capped = n_capped
    target = least(weight * words_per_weight, cap.cast("double"))
    return sources.select("queue", "source", "source_size", target.alias("target"))


def _with_offsets(
    df: DataFrame, order_by: Sequence[str], value_col: str, n_rows: int = 0
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``value_col`` over the unique key ``order_by``.

    Rows are range-partitioned and materialized, which fixes the sampled boundaries. Each partition
    then computes its own running sum. Only the partition totals, at most ``MAX_TASKS`` of them, are
    broadcast. ``n_rows``, an upper bound on the row count, lets the partitions grow in number
    instead of size.
    """
    n_partitions = min(
        max(get_task_count(df.sparkSession), n_rows // Limits.of(df).task_values),
        MAX_TASKS,
    )
    partitioned = df.repartitionByRange(n_partitions, *order_by)
    partitioned = materialize_parquet(
        partitioned.withColumn("range", spark_partition_id())
    )
    totals = partitioned.groupBy("range").agg(F.sum(value_col).alias("total"))
    base_offset = F.sum("total").over(Window.orderBy("range")) - col("total")
    window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = col("before") + F.sum(value_col).over(window) - col(value_col)
    joined = partitioned.join(
        broadcast(totals.select("range", base_offset.alias("before"))), "range"
    )
    repartitioned = joined.repartitionById(n_partitions, "range")
    return materialize_parquet(
        repartitioned.select(*df.columns, offset.alias("offset"))
    )
