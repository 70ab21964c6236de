from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farspan.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    Route,
    PartialCounts,
    aggregate_partial_counts,
    align_totals,
    pack_ints,
    unpack_ints,
)
from tests.helpers import make_df


def make_hash_counts(sender):
    """Generate random counts for the min and max hash, hashes shared across senders and rare hashes."""
    rng = np.random.default_rng(sender)
    shared_keys = np.random.default_rng(99).integers(2**64, size=60, dtype=np.uint64)
    keys = [
        0,
        2**64 - 1,
        *rng.choice(shared_keys, 20),
        *rng.integers(2**64, size=9, dtype=np.uint64),
    ]
    keys = np.unique(np.array(keys, np.uint64))
    training_counts = rng.integers(4, size=len(keys)) * 100
    return PartialCounts(
        keys, training_counts, rng.integers(training_counts // 100 + 1)
    )


@pytest.mark.parametrize("max_fan", [100, 4], ids=["directly", "through two relays"])
def test_each_sender_receives_global_totals_for_its_keys(spark, max_fan):
    partial_counts = list(map(make_hash_counts, range(40)))
    route = Route.of(40, 27, max_fan)
    training_totals = Counter()
    deleted_totals = Counter()
    for counts in partial_counts:
        training_totals.update(dict(zip(counts.keys, counts.training)))
        deleted_totals.update(dict(zip(counts.keys, counts.deleted)))

    rows = [
        row.values()
        for i, counts in enumerate(partial_counts)
        for row in counts.split(i, route.fan_out)
    ]
    totals = aggregate_partial_counts(
        make_df(spark, rows, PARTIAL_COUNTS_SCHEMA), route
    ).toArrow()
    assert totals["n_distinct"].to_numpy().sum() == len(+training_totals)
    for sender, counts in enumerate(partial_counts):
        actual = align_totals(totals.filter(totals["sender"].to_numpy() == sender))
        assert list(actual[0]) == [training_totals[key] for key in counts.keys]
        assert list(actual[1]) == [
            n and deleted_totals[key] for key, n in zip(counts.keys, counts.deleted)
        ]


@pytest.mark.parametrize(
    ("n_senders", "n_shards"), [(0, 1), (1024, 8), (5, 1025), (10**8, 10**7)]
)
def test_route_covers_all_shards_within_fan_in_and_fan_out_limits(n_senders, n_shards):
    n_levels, fan_in, fan_out = Route.of(n_senders, n_shards, 1024)
    assert max(fan_in, fan_out) <= 1024 and n_levels <= 3
    assert fan_in**n_levels >= n_senders and fan_out**n_levels >= n_shards


@pytest.mark.parametrize("largest", [0, 255, 256, 2**32, 2**64 - 1])
def test_pack_ints_round_trip(largest):
    values = np.array([largest, 0, largest // 3], np.uint64)
    assert list(unpack_ints(pa.scalar(pack_ints(values)))) == list(values)
