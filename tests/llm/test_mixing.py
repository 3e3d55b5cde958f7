import math
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rakewell.llm.mixing import (
    earliest_deadline_first,
    mix_sources,
    compute_temperature_weights,
)
from rakewell.llm.queries import source_mix
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def assert_proportional_mix(schedule, weights):
    """Assert that after every slot, each source is less than one block from its target share."""
    block_counts = Counter()
    for num_slots, scheduled_source in enumerate(schedule, 1):
        block_counts[scheduled_source] += 1
        assert all(
            abs(block_counts[source] - weight * num_slots) < 1 - 1e-9
            for source, weight in weights.items()
        )


def sources_by_slot(rows):
    slots = sorted({(row.slot, row.block, row.source) for row in rows if row.selected})
    assert [slot for slot, _, _ in slots] == list(range(len(slots)))
    return [source for _, _, source in slots]


@given(st.lists(st.integers(1, 40), min_size=1, max_size=8))
def test_each_source_stays_within_one_block_of_target_share(shares):
    schedule = [source for source, _ in earliest_deadline_first(shares)]
    assert_proportional_mix(
        schedule * 2,
        {source: share / sum(shares) for source, share in enumerate(shares)},
    )


def test_mix_of_edge_case_rows_follows_weights_until_a_source_is_exhausted(spark):
    weights = {"hot": 0.5, "cold": 0.3, None: 0.2}
    rows = [
        (n, f"text {n}", source)
        for n, source in enumerate(["hot"] * 600 + ["cold"] * 60 + [None] * 80)
    ]
    rows += [
        (None, None, "hot"),
        (1, "", "hot"),
        (1, "", "hot"),
        (2, "x" * 10**6, "hot"),
    ]
    rows += [(3, "a", "muted"), (4, "b", "new")]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA), "slot")
    mixed = mix_sources(docs, weights | {"muted": 0}, block_size=2).collect()

    assert Counter(row[:3] for row in mixed) == Counter(rows)
    assert Counter(row.source for row in mixed if row.selected) == {
        "hot": 100,
        "cold": 60,
        None: 40,
    }
    assert_proportional_mix(sources_by_slot(mixed), weights)
    scheduled = [row for row in mixed if row.slot is not None]
    assert len({row.position for row in scheduled}) == len(scheduled) == len(rows) - 2
    assert all(
        row.release <= row.slot < row.deadline
        and row.target_weight == weights[row.source]
        for row in scheduled
    )
    assert_conflicting_columns_preserved(mixed)
    repartitioned = mix_sources(docs.repartition(5), weights, block_size=2).collect()
    assert Counter((*row[:3], row.position) for row in repartitioned) == Counter(
        (*row[:3], row.position) for row in mixed
    )


def test_source_with_under_one_slot_per_period_does_not_truncate_mix(spark):
    docs = table(spark, [(n, "", "main" if n else "rare") for n in range(100)], SCHEMA)
    assert (
        mix_sources(docs, {"main": 99, "rare": 1}, block_size=1, max_period=10)
        .filter("selected")
        .count()
        == 100
    )


def test_long_mix_follows_weights_and_fully_includes_small_sources(spark):
    sizes = {"large": 110_003, "medium": 70_001, "small": 3, "tiny": 1}
    docs = table(
        spark,
        [(n, "text", source) for source, size in sizes.items() for n in range(size)],
        SCHEMA,
    )
    weights = compute_temperature_weights(docs, block_size=1)
    total = sum(weights.values())
    mixed = (
        mix_sources(docs, weights, block_size=1)
        .filter("selected")
        .toArrow()
        .sort_by("slot")
    )
    schedule = mixed["source"].to_numpy()
    num_slots = np.arange(1, len(mixed) + 1)
    max_deviation = max(
        abs(np.cumsum(schedule == source) - num_slots * n / total).max()
        for source, n in weights.items()
    )

    assert total > 100_000 and weights["small"] == sizes["small"]
    assert max_deviation < 1
    assert Counter(schedule) == weights
    assert mixed["slot"].to_pylist() == list(range(total))


@pytest.mark.parametrize(
    "weights",
    [{"a": 37, "b": 11, "c": 2}, {"a": math.pi, "b": 1 / 3, "c": math.e * 1e-9}],
)
def test_splitting_period_across_tasks_gives_same_result(spark, cluster_plans, weights):
    docs = table(
        spark,
        [
            (n, "", source)
            for n, source in enumerate("a" * 60 + "b" * 30 + "c" * 9 + "d")
        ],
        SCHEMA,
    )
    baseline, split = (
        sorted(mix_sources(docs, weights, block_size=1, max_period=n).collect())
        for n in (1_000, 13)
    )
    assert split == baseline and len({row.slot for row in split}) == 100
    assert all(
        row.release <= row.slot < row.deadline for row in split if row.source in weights
    )
    assert_proportional_mix(
        sources_by_slot(split),
        {source: weight / sum(weights.values()) for source, weight in weights.items()},
    )


def test_rejects_weights_that_would_overflow_positions(spark):
    with pytest.raises(ValueError, match="too far apart"):
        mix_sources(
            table(spark, [(1, "", "a"), (2, "", "b")], SCHEMA), {"a": 1, "b": 1e-30}
        )


def test_temperature_weights_downsample_only_large_sources(spark):
    rows = [(n, "text", "hot") for n in range(160)] + [
        (n, "text", f"small {n % 4}") for n in range(40)
    ]
    weights = compute_temperature_weights(table(spark, rows, SCHEMA), block_size=1)
    assert weights == {"hot": 80} | {f"small {n}": 10 for n in range(4)}


def test_empty_table_and_invalid_weights(spark):
    empty_df = table(spark, [], SCHEMA)
    assert mix_sources(empty_df, compute_temperature_weights(empty_df)).collect() == []
    with pytest.raises(ValueError):
        mix_sources(empty_df, {"a": -1})


def test_query_interleaves_sources_proportionally(spark, small):
    mixed = source_mix(spark, small.folder).collect()
    assert len(mixed) == spark.read.parquet(small.path("documents")).count()
    assert_proportional_mix(
        sources_by_slot(mixed), {row.source: row.target_weight for row in mixed}
    )
