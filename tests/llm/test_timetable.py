from hypothesis import given, settings
from hypothesis import strategies as st

from rakewell.llm.timetable import SchedulePeriod


def brute_force_schedule(shares, block_counts):
    period_length = sum(shares)
    pending = [
        (source, block)
        for source, count in enumerate(block_counts)
        for block in range(count)
    ]
    pending.sort(key=lambda job: -(-(job[1] + 1) * period_length // shares[job[0]]))
    for slot in range(period_length):
        if job := next(
            (
                job
                for job in pending
                if job[1] * period_length // shares[job[0]] <= slot
            ),
            None,
        ):
            pending.remove(job)
            yield *job, slot


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.tuples(st.integers(1, 40), st.integers(0, 80)), min_size=1, max_size=8),
    st.integers(1, 30),
)
def test_scheduling_by_range_matches_single_pass(sources, blocks_per_range):
    shares = [share for share, _ in sources]
    block_counts = [min(source) for source in sources]
    period = SchedulePeriod(shares, block_counts)
    scheduled_counts = [0] * len(shares)
    assignments = []
    for start, end in period.ranges(blocks_per_range):
        assignments += period.run(start, end, scheduled_counts)
        scheduled_counts = period.carry(
            start, end, scheduled_counts, period.reach(start, end)
        )
    assert assignments == list(brute_force_schedule(shares, block_counts))
