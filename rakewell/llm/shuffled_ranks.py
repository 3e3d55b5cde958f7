"""Rank rows within arbitrarily large groups in a seeded pseudorandom order."""

from collections.abc import Hashable, Iterator, Mapping, Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number, shiftright, struct

from rakewell.llm.expressions import create_broadcast_df
from rakewell.operators.joins import null_safe_join
from rakewell.session import shuffle_partitions

_SHARDS_PER_PARTITION = 16


def assign_shuffled_ranks(
    df: DataFrame,
    group_key: Column,
    sort_hash: Column,
    group_sizes: Mapping[Hashable, int],
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``group`` and zero-based ``rank`` within that group.

    Rows are ranked by ascending ``sort_hash``, a 64-bit hash. ``group_sizes`` holds the row count of every
    group, including null. The hash's leading bits split each group into a number of shards proportional
    to its row count. Shards are ranked independently, then offset by the sizes of the preceding shards.
    There are at most 16 shards per shuffle partition plus one per group, which bounds the data collected
    and broadcast. ``df`` is read twice and shuffled once.
    """
    spark = df.sparkSession
    rows = df.select(
        struct("*").alias("row"), group_key.alias("group"), sort_hash.alias("draw")
    )
    rows_per_shard = 1 + sum(group_sizes.values()) // (
        _SHARDS_PER_PARTITION * shuffle_partitions(spark)
    )
    n_shards = [-(-size // rows_per_shard) for size in group_sizes.values()]
    group_bounds = list(accumulate(n_shards, initial=0))
    schema = f"group {rows.schema['group'].dataType.simpleString()}, first_shard long, n_shards long"
    shard_layout = create_broadcast_df(
        spark, zip(group_sizes, group_bounds, n_shards), schema
    )

    leading_bits = shiftright("draw", 32) + 2**31
    shard = col("first_shard") + shiftright(leading_bits * col("n_shards"), 32)
    sharded = null_safe_join(rows, shard_layout, ["group"]).withColumn("shard", shard)
    shard_sizes = dict(sharded.groupBy("shard").count().collect())
    offsets = create_broadcast_df(
        spark,
        _compute_shard_offsets(group_bounds, shard_sizes),
        "shard long, earlier long",
    )
    rank = (
        col("earlier")
        + row_number().over(Window.partitionBy("shard").orderBy("draw"))
        - 1
    )
    return sharded.join(offsets, "shard", "left").select(
        "row", "group", rank.alias("rank")
    )


def _compute_shard_offsets(
    group_bounds: Sequence[int], shard_sizes: Mapping[int, int]
) -> Iterator[tuple[int, int]]:
    """Yield each shard with the total row count of the preceding shards in its group."""
    for start, end in pairwise(group_bounds):
        offset = 0
        for shard in range(start, end):
            yield shard, offset
            offset += shard_sizes.get(shard, 0)
