"""Running label counts over a stream of lines with ``line_text`` and ``landed_at``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnull,
    lit,
    min_by,
    struct,
    to_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from farspan.operators.frequency import class_counts
from farspan.operators.parsing import class_tokens
from farspan.sources.sinks import replace_table
from farspan.sources.snapshots import Snapshot
from farspan.streaming.sinks import start_snapshot_sink


def start_class_counts(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain label counts for ``read_running_counts``, along with the ``top`` snapshot table.

    The state store emits only the counts updated by each batch. These are stored in tiers that are
    compacted like carries in a binary counter, so write amplification is logarithmic and a batch
    never modifies the tiers that the current snapshot reads.
    """

    def update_snapshot(
        updated_counts: DataFrame, current: Snapshot, draft: Snapshot
    ) -> None:
        [new_tier_path] = _get_tier_paths(draft) - _get_tier_paths(current)
        counts_to_compact = _read_tier_counts(
            current, _get_tier_paths(current) - _get_tier_paths(draft)
        )
        compacted_counts = replace_table(
            _get_latest_counts(counts_to_compact.unionByName(updated_counts)),
            new_tier_path,
        )
        top = current.plus("top", _with_total_column(compacted_counts)).agg(
            *_top_label_aggregates()
        )
        draft.write("top", top.dropna(subset="label"))

    labels = class_tokens(lines).select(_explode_labels_with_total())
    return start_snapshot_sink(
        class_counts(labels), path, update_snapshot, every, "update"
    )


def read_running_counts(snapshot: Snapshot) -> DataFrame:
    """Return ``label, n`` as of a ``start_class_counts`` snapshot.

    The result for version N remains readable until version N + 2 is written.
    """
    return _get_latest_counts(
        _read_tier_counts(snapshot, _get_tier_paths(snapshot)).dropna(subset="label")
    )


def start_daily_top_class(
    lines: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the ``days`` snapshot table: top ``label``, its ``n`` and ``n_total`` per ``day``.

    Late lines always count toward their day. Counts never decrease, so a day's top label is either
    the previous one or a label updated by the batch, and the state store emits only those updates.
    """

    def update_snapshot(
        updated_counts: DataFrame, current: Snapshot, draft: Snapshot
    ) -> None:
        candidates = current.plus("days", _with_total_column(updated_counts))
        draft.write("days", candidates.groupBy("day").agg(*_top_label_aggregates()))

    labels = class_tokens(lines).select(
        to_date("landed_at").alias("day"), _explode_labels_with_total()
    )
    return start_snapshot_sink(
        class_counts(labels, ["day"]), path, update_snapshot, every, "update"
    )


def _explode_labels_with_total() -> Column:
    """Emit each label plus a null row, so the null group holds the total across all labels."""
    return explode(array("label", lit(None))).alias("label")


def _with_total_column(counts: DataFrame) -> DataFrame:
    n = col("n")
    return counts.withColumns(
        {"n": when(isnull("label"), 0).otherwise(n), "n_total": n}
    )


def _top_label_aggregates() -> list[Column]:
    label = min_by("label", struct(-col("n"), "label")).alias("label")
    return [label, F.max("n").alias("n"), F.max("n_total").alias("n_total")]


def _get_tier_paths(snapshot: Snapshot) -> set[str]:
    """Return one tier path for each set bit in the number of batches processed."""
    n_batches = snapshot.version + 1
    set_bits = (bit for bit in range(n_batches.bit_length()) if n_batches >> bit & 1)
    return {f"{snapshot.path}/counts/tier-{bit}" for bit in set_bits}


def _read_tier_counts(snapshot: Snapshot, tier_paths: set[str]) -> DataFrame:
    return snapshot.spark.read.schema("label string, n bigint").parquet(*tier_paths)


def _get_latest_counts(counts: DataFrame) -> DataFrame:
    """Return each label's latest count, which is its maximum because counts never decrease."""
    return counts.groupBy("label").agg(F.max("n").alias("n"))
