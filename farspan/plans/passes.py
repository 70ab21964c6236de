"""Exact farthest-first traversals of large point sets, using far fewer scans than centers.

A point's *gap* is its distance to the nearest center. Each pass shortlists the points with the
largest gaps. Gaps never increase, so the traversal can continue within the shortlist while its
largest gap exceeds the shortlist's cutoff; no other point can be selected before then. Each pass
therefore yields at least one center, and usually many.

Very large inputs apply the same idea at a second level: one scan caches a *pool* of points whose
gap exceeds a threshold, and passes read only that pool until the gaps fall to the threshold.
"""

import math
from collections.abc import Callable, Collection, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_overlap, col, lit, percentile_approx

from farspan.kernels.tables import concat, rows_by_code, to_vector_matrix, with_columns
from farspan.kernels.traversal import (
    picks_to_centers,
    update_min_distances,
    farthest_first,
    select_farthest_rows,
)
from farspan.limits import Limits
from farspan.plans.arrow import Kernel, map_tables, build_schema
from farspan.plans.cluster import cached
from farspan.plans.summaries import combine, finalize_summaries
from farspan.points import dimension

# Approximate ratio of total points to pooled points.
_POOL_RATIO = 16
# Points sampled per traversal to estimate a pool's gap threshold.
_FLOOR_SAMPLE = 2000
_NO_FLOOR = -1.0


class Traversals:
    """Independent traversals that share scans, each identified by a small integer *slot*.

    ``points`` is a vector DataFrame. If it has a ``slot`` column or a ``slots`` array column, each
    traversal reads only its own rows; otherwise it reads all rows. With ``slots``, any task may
    hold rows of every traversal, so they share its shortlist budget. Pass existing centers as the
    matrix ``given``, or as a ``gap`` column of distances to them. A traversal starts at its row in
    ``first``, if any, and stops at ``k`` centers or once no gap exceeds ``radius``.
    """

    def __init__(
        self,
        points: DataFrame,
        slots: Collection[int],
        k: int,
        radius: float = 0.0,
        given: np.ndarray | None = None,
        first: pa.Table | None = None,
    ):
        dim, limits = dimension(points), Limits.of(points)
        self._points = points
        self._slots = list(slots)
        self._k = k
        self._radius = radius
        self._schema = build_schema(points, ["id", "v"], "slot int, gap double")
        self._given = np.empty((0, dim)) if given is None else given
        self._shortlist = _get_shortlist_size(
            points, len(slots) if "slots" in points.columns else 1
        )
        self._rows_worth_a_pool = _POOL_RATIO // 2 * limits.task_rows(dim + 1)
        self._picks: dict[int, pa.Table] = {}
        if first is not None:
            self._record(with_columns(first, gap=np.full(len(first), np.inf)))

    def run(self, rows_per_slot: float) -> pa.Table | None:
        """Return all centers as ``slot``, ``rnk``, ``id``, ``v``, ``gap`` and ``radius``, or None.

        ``rows_per_slot`` only determines whether pools are used and their sampling fraction.
        """
        if rows_per_slot > self._rows_worth_a_pool:
            self._run_on_pools(min(1.0, _FLOOR_SAMPLE / rows_per_slot))
        else:
            self._exhaust(self._points, dict.fromkeys(self._slots, _NO_FLOOR))
        return (
            concat(list(map(picks_to_centers, self._picks.values())))
            if self._picks
            else None
        )

    def _run_on_pools(self, fraction: float) -> None:
        gap_quantile = percentile_approx("gap", 1 - 1 / _POOL_RATIO)
        sample_df = self._points.sample(fraction, seed=0).repartition(
            math.ceil(len(self._slots) / 16)
        )
        with cached(sample_df) as cached_sample:
            active_slots = self._slots
            while active_slots:
                sample_gaps = self._above(
                    cached_sample, dict.fromkeys(active_slots, _NO_FLOOR)
                )
                thresholds = dict(
                    sample_gaps.groupBy("slot").agg(gap_quantile).collect()
                )
                prev_remaining = {slot: self._picks_left(slot) for slot in active_slots}
                with cached(self._above(self._points, thresholds)) as pool:
                    self._exhaust(
                        pool,
                        {
                            slot: threshold
                            for slot, threshold in thresholds.items()
                            if threshold < np.inf
                        },
                    )
                # Many tied gaps can leave a pool empty. A full scan always makes progress.
                stalled_slots = [
                    slot
                    for slot in active_slots
                    if self._picks_left(slot) == prev_remaining[slot]
                ]
                if stalled_slots:
                    self._pass(self._points, dict.fromkeys(stalled_slots, _NO_FLOOR))
                active_slots = [
                    slot
                    for slot in active_slots
                    if slot in self._picks and self._picks_left(slot)
                ]

    def _exhaust(self, points: DataFrame, thresholds: dict[int, float]) -> None:
        """Run passes until each traversal in ``thresholds`` finishes or reaches its threshold."""
        while thresholds:
            thresholds = {
                slot: thresholds[slot] for slot in self._pass(points, thresholds)
            }

    def _pass(self, points: DataFrame, thresholds: dict[int, float]) -> list[int]:
        """Scan once, record the picks above the thresholds, and return the slots still active."""
        shortlist_size = self._shortlist
        stop_criteria = {
            slot: (self._picks_left(slot), max(self._radius, thresholds[slot]))
            for slot in thresholds
        }

        def merge_shortlists(table: pa.Table) -> pa.Table:
            return concat(
                [
                    select_farthest_rows(rows, shortlist_size)
                    for _, rows in _split_by_slot(table)
                ]
            )

        def select_centers(shortlists: pa.Table) -> pa.Table:
            slot_tables = _split_by_slot(shortlists)
            return concat(
                [
                    farthest_first(
                        rows, *stop_criteria[slot], len(rows) == shortlist_size
                    )
                    for slot, rows in slot_tables
                ]
            )

        build_shortlists = self._measuring(
            thresholds, lambda _, rows: select_farthest_rows(rows, shortlist_size)
        )
        shortlists = combine(
            self._only(points, thresholds),
            merge_shortlists,
            ["slot"],
            build_shortlists,
            self._schema,
        )
        candidates = finalize_summaries(
            shortlists, merge_shortlists, ["slot"], select_centers
        ).toArrow()
        active_slots = []
        for slot, picks in _split_by_slot(
            candidates.sort_by([("gap", "descending"), ("id", "ascending")])
        ):
            above_threshold = picks["gap"].to_numpy() > thresholds[slot]
            self._record(picks.filter(above_threshold))
            if above_threshold.all() and self._picks_left(slot):
                active_slots.append(slot)
        return active_slots

    def _above(self, points: DataFrame, thresholds: dict[int, float]) -> DataFrame:
        """Return the points whose current gap exceeds the threshold, for each slot in ``thresholds``."""
        filter_by_gap = self._measuring(
            thresholds,
            lambda slot, rows: rows.filter(rows["gap"].to_numpy() > thresholds[slot]),
        )
        return map_tables(self._only(points, thresholds), filter_by_gap, self._schema)

    def _measuring(
        self, slots: Collection[int], keep: Callable[[int, pa.Table], pa.Table]
    ) -> Kernel:
        """Build a kernel that updates each traversal's gaps and filters its rows with ``keep``."""
        centers = dict.fromkeys(slots, self._given)
        for slot in centers.keys() & self._picks.keys():
            centers[slot] = np.vstack(
                [self._given, to_vector_matrix(self._picks[slot])]
            )

        def update_and_filter(table: pa.Table) -> pa.Table:
            results = []
            for slot, rows in _iter_slot_tables(table, centers):
                filtered = keep(slot, update_min_distances(rows, centers[slot]))
                results.append(
                    with_columns(filtered, slot=np.full(len(filtered), slot, np.int32))
                )
            return concat(results)

        return update_and_filter

    def _only(self, points: DataFrame, slots: Collection[int]) -> DataFrame:
        if len(slots) < len(self._slots):
            if "slot" in points.columns:
                return points.filter(col("slot").isin(list(slots)))
            if "slots" in points.columns:
                return points.filter(arrays_overlap("slots", lit(list(slots))))
        return points

    def _record(self, picks: pa.Table) -> None:
        for slot, rows in _split_by_slot(picks.select(self._schema.names)):
            self._picks[slot] = (
                concat([self._picks[slot], rows]) if slot in self._picks else rows
            )

    def _picks_left(self, slot: int) -> int:
        """Count the remaining picks, including the extra final pick that determines the radius."""
        if slot not in self._picks:
            return self._k + 1
        gaps = self._picks[slot]["gap"]
        return 0 if gaps[-1].as_py() <= self._radius else self._k + 1 - len(gaps)


def can_share_tasks(points: DataFrame, n_slots: int) -> bool:
    """Return whether ``n_slots`` traversals can share tasks and still get large enough shortlists."""
    return _get_shortlist_size(points, n_slots) >= max(
        2, Limits.of(points).shortlist_rows // 128
    )


def _get_shortlist_size(points: DataFrame, slots_per_task: int) -> int:
    limits = Limits.of(points)
    return min(
        limits.shortlist_rows,
        limits.task_rows(4 * (dimension(points) + 3) * slots_per_task),
    )


def _iter_slot_tables(
    table: pa.Table, slots: Collection[int]
) -> Iterator[tuple[int, pa.Table]]:
    if "slot" in table.column_names:
        yield from _split_by_slot(table)
    elif "slots" in table.column_names:
        slot_lists = table["slots"].combine_chunks()
        memberships = pa.table(
            {"slot": slot_lists.flatten(), "row": pc.list_parent_indices(slot_lists)}
        )
        points = table.drop_columns("slots")
        yield from (
            (slot, points.take(members["row"]))
            for slot, members in _split_by_slot(memberships)
            if slot in slots
        )
    else:
        yield from ((slot, table) for slot in slots)


def _split_by_slot(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    slots = table["slot"].to_numpy()
    for indices in rows_by_code(slots):
        yield int(slots[indices[0]]), (
            table if len(indices) == len(table) else table.take(indices)
        )
