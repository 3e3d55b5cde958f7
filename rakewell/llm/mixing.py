"""Mix sources to target weights using proportionate-fair scheduling (Baruah, Cohen, Plaxton and Varvel, 1996).

Each source's documents are shuffled and split into blocks, and the mix is a sequence of slots holding one
block each. Block ``j`` of a source with weight ``w`` is released at slot ``floor(j / w)`` and is due
before slot ``ceil((j + 1) / w)``. Each slot is assigned the released block with the earliest deadline, so
after any ``t`` slots each source's block count differs from ``w * t`` by less than one.

The source order repeats with a period that depends only on the weights. The schedule is computed for
one period, regardless of its length, and each block's slot is derived from its block number.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    xxhash64,
    zeroifnull,
)

from rakewell.llm.documents import text_or_empty, unpack_rows
from rakewell.llm.expressions import create_broadcast_df, int_divide
from rakewell.llm.shuffled_ranks import assign_shuffled_ranks
from rakewell.llm.staging import keep
from rakewell.llm.timetable import SchedulePeriod, build_schedule
from rakewell.operators.joins import join_lookup, null_safe_join
from rakewell.session import collect_bounded

BLOCK_SIZE = 4
MAX_SOURCES = 10_000

SourceWeights = Mapping[str | None, float]


def mix_sources(
    docs: DataFrame,
    weights: SourceWeights,
    block_size: int = BLOCK_SIZE,
    key: Sequence[str] = ("doc_id", "text"),
    seed: int = 0,
    max_period: int = 100_000,
) -> DataFrame:
    """Assign each row a position in a mix where each ``source`` gets blocks in proportion to ``weights``.

    Adds or overwrites these columns: ``target_weight``; the row's ``block`` within its source and that
    block's ``release``, ``deadline`` and ``slot``; ``position``, the read order; and ``selected``. The mix
    ends when a source is scheduled but has no blocks left, and rows in later slots are not selected.
    A source's last block may be partial. Within a source, rows are ordered by a hash of ``seed`` and
    ``key``. The input is scanned more than once.

    Null is a valid source, keyed by None in ``weights``. Rows of a source without a positive weight have
    no slot and are not selected. Duplicate rows each get a position, and null ids and texts get no special
    handling. Weights are never rounded, and are rejected if they are so skewed that a position would
    overflow 64 bits. A period longer than ``max_period`` blocks is distributed across tasks, with the same result.
    """
    if (
        block_size < 1
        or max_period < 1
        or not all(0 <= weight < math.inf for weight in weights.values())
    ):
        raise ValueError(
            "block_size and max_period must be positive, and weights finite and not negative"
        )
    row_counts = dict(_collect_source_sizes(docs))
    blocks_by_source = {
        source: -(-n_rows // block_size) for source, n_rows in row_counts.items()
    }
    positive_weights = {
        source: weight for source, weight in weights.items() if weight > 0
    }
    sources = sorted(positive_weights, key=lambda source: (source is None, source))
    shares = _to_integer_shares([positive_weights[source] for source in sources])
    block_counts = [blocks_by_source.get(source, 0) for source in sources]
    period = SchedulePeriod(shares, list(map(min, shares, block_counts)))
    n_slots = min(
        (period.release(index, n) for index, n in enumerate(block_counts)), default=0
    )
    last_deadline = max(
        (period.deadline(index, n - 1) for index, n in enumerate(block_counts)),
        default=0,
    )
    if last_deadline * block_size >= 2**63:
        raise ValueError("The weights lie too far apart for positions of 64 bits")

    spark = docs.sparkSession
    quota_rows = zip(
        sources,
        range(len(sources)),
        period.turns,
        (share / period.length for share in shares),
    )
    quotas = create_broadcast_df(
        spark, quota_rows, "group string, index long, turns long, weight double"
    )
    rank = col("rank")
    turns = col("turns")
    block = col("block")
    ranked = assign_shuffled_ranks(
        docs, col("source").cast("string"), xxhash64(lit(seed), *key), row_counts
    )
    with_blocks = (
        null_safe_join(ranked, quotas, ["group"])
        .withColumn("block", int_divide(rank, lit(block_size)))
        .withColumn("turn", block % turns)
    )
    scheduled = join_lookup(
        with_blocks,
        keep(build_schedule(spark, period, max_period), "timetable"),
        ["index", "turn"],
    )
    # Cap the period length: a period that extends past the last deadline never repeats and may overflow 64 bits.
    period_start = int_divide(block, turns) * min(period.length, last_deadline)
    slot = period_start + col("slot")
    output_columns = {
        "target_weight": zeroifnull("weight"),
        "block": block,
        "release": period_start + col("release"),
        "deadline": period_start + col("deadline"),
        "slot": slot,
        "position": slot * block_size + rank % block_size,
        "selected": coalesce(slot < n_slots, lit(False)),
    }
    return unpack_rows(scheduled, output_columns)


def compute_temperature_weights(
    docs: DataFrame, temperature: float = 2.0, block_size: int = BLOCK_SIZE
) -> SourceWeights:
    """Compute weights that use small sources in full and downsample large ones, so no data is repeated.

    A source with ``r`` times the mean text size, for ``r > 1``, is downsampled to
    ``r ** (1 / temperature)`` times the mean. The weights are block counts.
    """
    if temperature < 1:
        raise ValueError("temperature must be at least 1")
    sizes = _collect_source_sizes(
        docs, F.sum(octet_length(text_or_empty())).alias("volume")
    )
    mean_bytes = sum(size.volume for size in sizes) / max(1, len(sizes))

    def compute_target_blocks(size: Row) -> int:
        sample_fraction = (
            (mean_bytes / size.volume) ** (1 - 1 / temperature)
            if size.volume > mean_bytes
            else 1
        )
        return math.ceil(sample_fraction * size.rows / block_size)

    return {size.source: compute_target_blocks(size) for size in sizes}


def earliest_deadline_first(shares: Sequence[int]) -> Iterator[tuple[int, int]]:
    """Yield the source index and block number assigned to each slot of one period."""
    for source, block, _ in SchedulePeriod(shares, shares).run(
        0, sum(shares), [0] * len(shares)
    ):
        yield source, block


def _to_integer_shares(weights: Sequence[float]) -> list[int]:
    """Convert weights to the smallest integers with the same ratios."""
    fractions = [_as_fraction(weight) for weight in weights]
    scale = math.lcm(*(fraction.denominator for fraction in fractions))
    shares = [int(fraction * scale) for fraction in fractions]
    divisor = math.gcd(*shares)
    return [share // divisor for share in shares]


def _as_fraction(weight: float) -> Fraction:
    """Convert a weight's decimal form to a fraction, preferring a simple one such as 1/3 if it gives the same float."""
    exact = Fraction(str(weight))
    simplified = exact.limit_denominator()
    return simplified if float(simplified) == weight else exact


def _collect_source_sizes(docs: DataFrame, *extra_aggs: Column) -> list[Row]:
    sizes = docs.groupBy(col("source").cast("string").alias("source")).agg(
        count("*").alias("rows"), *extra_aggs
    )
    return collect_bounded(sizes, MAX_SOURCES, "sources")
