"""Compute one period of an earliest-deadline-first (EDF) schedule in parallel over slot ranges.

A range depends on earlier ranges only through their backlog of pending blocks, at most one per source.
The first pass therefore schedules each range assuming no backlog. Pending blocks are eligible for any
slot in the range, and can only fill idle slots or displace the blocks with the latest deadlines. This
determines how many blocks each source has been served at the start of each range. A second pass starts
from those counts and produces the same slots as a sequential run.
"""

import heapq
from collections.abc import Iterator, Sequence
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Soft limit on the number of ranges, because the driver collects one count per range and source.
_MAX_RANGES = 1_000
_BATCH_ROWS = 10_000
_COLUMNS = ("index", "turn", "slot", "release", "deadline")


class SchedulePeriod:
    """A period of ``sum(shares)`` slots. Source ``i`` is allocated ``shares[i]`` and can fill the first ``turns[i]``."""

    def __init__(self, shares: Sequence[int], turns: Sequence[int]):
        self.shares = shares
        self.turns = turns
        self.length = sum(shares)

    def release(self, source: int, block: int) -> int:
        return block * self.length // self.shares[source]

    def deadline(self, source: int, block: int) -> int:
        return -(-(block + 1) * self.length // self.shares[source])

    def released_before(self, slot: int) -> list[int]:
        return [
            min(turns, -(-slot * share // self.length))
            for share, turns in zip(self.shares, self.turns)
        ]

    def run(
        self, start: int, end: int, served_counts: Sequence[int]
    ) -> Iterator[tuple[int, int, int]]:
        """Yield ``(source, block, slot)`` for each block scheduled in a range, given ``served_counts`` at ``start``."""
        release_queue = sorted(
            (self.release(i, n), i, n)
            for i, n in enumerate(served_counts)
            if n < self.turns[i]
        )
        ready_queue: list[tuple[int, int, int]] = []
        slot = start
        while ready_queue or release_queue:
            if not ready_queue:
                slot = max(slot, release_queue[0][0])
            if slot >= end:
                return
            while release_queue and release_queue[0][0] <= slot:
                _, source, block = heapq.heappop(release_queue)
                heapq.heappush(
                    ready_queue, (self.deadline(source, block), source, block)
                )
            _, source, block = heapq.heappop(ready_queue)
            yield source, block, slot
            if block + 1 < self.turns[source]:
                heapq.heappush(
                    release_queue, (self.release(source, block + 1), source, block + 1)
                )
            slot += 1

    def ranges(self, n_blocks: int) -> list[tuple[int, int]]:
        """Split the period into slot ranges that each release at most ``n_blocks`` blocks plus one per source."""
        bounds = [0]
        while bounds[-1] < self.length:
            counts = zip(self.shares, self.turns, self.released_before(bounds[-1]))
            rate = sum(share for share, turns, released in counts if released < turns)
            bounds.append(
                min(self.length, bounds[-1] + n_blocks * self.length // max(1, rate))
            )
        return list(pairwise(bounds))

    def reach(self, start: int, end: int) -> list[int]:
        """Return the number of blocks served per source at ``end``, assuming no backlog at ``start``."""
        served_counts = self.released_before(start)
        for source, block, _ in self.run(start, end, tuple(served_counts)):
            served_counts[source] = block + 1
        return served_counts

    def carry(
        self,
        start: int,
        end: int,
        served_counts: Sequence[int],
        no_backlog_counts: Sequence[int],
    ) -> list[int]:
        """Return the served counts at ``end``, given ``served_counts`` at ``start`` and the result of ``reach``."""
        due_counts = (
            min(turns, end * share // self.length)
            for share, turns in zip(self.shares, self.turns)
        )
        end_counts = list(map(max, served_counts, due_counts))
        free_slots = end - start - (sum(end_counts) - sum(served_counts))
        candidates = sorted(
            (self.deadline(source, n), source)
            for source, n in enumerate(end_counts)
            if n < no_backlog_counts[source]
        )
        for _, source in candidates[:free_slots]:
            end_counts[source] += 1
        return end_counts


def build_schedule(
    spark: SparkSession, period: SchedulePeriod, blocks_per_range: int
) -> DataFrame:
    """Return one row per source ``index`` and ``turn``, with its ``slot``, ``release`` and ``deadline``."""
    ranges = period.ranges(max(blocks_per_range, sum(period.turns) // _MAX_RANGES))

    def create_range_ids(count: int) -> DataFrame:
        return spark.range(count, numPartitions=max(1, count))

    def simulate_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "reach",
                pa.array(
                    period.reach(*ranges[range_id])
                    for range_id in batch["id"].to_pylist()
                ),
            )

    served_counts = [[0] * len(period.shares)]
    if len(ranges) > 1:
        first_pass = create_range_ids(len(ranges) - 1).mapInArrow(
            simulate_ranges, "id long, reach array<long>"
        )
        for range_id, no_backlog_counts in sorted(first_pass.collect()):
            served_counts.append(
                period.carry(
                    *ranges[range_id], served_counts[range_id], no_backlog_counts
                )
            )

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for range_id in batch["id"].to_pylist():
                assignments = period.run(*ranges[range_id], served_counts[range_id])
                rows = (
                    (i, turn, slot, period.release(i, turn), period.deadline(i, turn))
                    for i, turn, slot in assignments
                )
                while chunk := list(islice(rows, _BATCH_ROWS)):
                    yield pa.record_batch(dict(zip(_COLUMNS, zip(*chunk))))

    return create_range_ids(len(ranges)).mapInArrow(
        assign_slots, ", ".join(f"{name} long" for name in _COLUMNS)
    )
