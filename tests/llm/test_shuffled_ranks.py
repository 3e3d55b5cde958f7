from collections import Counter

from pyspark.sql.functions import col, spark_partition_id, when, xxhash64

from rakewell.llm.shuffled_ranks import assign_shuffled_ranks
from rakewell.session import shuffle_partitions


def test_ranks_follow_sort_key_within_each_group(spark):
    sort_keys = [-(2**63), -1, 0, 0, 2**63 - 1, *range(-(2**62), 2**62, 2**56)]
    rows = [("large", sort_key) for sort_key in sort_keys] + [
        (None, 7),
        (None, -7),
        ("single", 2**63 - 1),
    ]
    group_sizes = Counter(name for name, _ in rows)
    df = spark.createDataFrame(rows, "name string, rank long")
    ranked = assign_shuffled_ranks(df, col("name"), col("rank"), group_sizes).collect()
    for name in group_sizes:
        expected = list(
            enumerate(sorted(sort_key for group, sort_key in rows if group == name))
        )
        assert (
            sorted((row.rank, row.row.rank) for row in ranked if row.group == name)
            == expected
        )


def test_skewed_group_is_balanced_across_partitions(spark, cluster_plans):
    group_sizes = {0: 9_000} | dict.fromkeys(range(9_000, 9_100), 1)
    group = when(col("id") < 9_000, 0).otherwise(col("id"))
    ranked = assign_shuffled_ranks(
        spark.range(9_100), group, xxhash64("id"), group_sizes
    )
    rows = ranked.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.rank for row in rows if row.group == 0) == list(range(9_000))
    assert max(Counter(row.task for row in rows).values()) < 2 * len(
        rows
    ) / shuffle_partitions(spark)


def test_empty_table(spark):
    assert assign_shuffled_ranks(spark.range(0), col("id"), col("id"), {}).isEmpty()
