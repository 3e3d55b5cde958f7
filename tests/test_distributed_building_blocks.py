"""Joins, rankings and percentiles give exact results on skewed data and distribute hot keys across tasks."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, spark_partition_id

from rakewell import session
from rakewell.operators import joins, quantiles, ranking
from tests.comparing import assert_same_rows

PERCENTILES = {"p0": 0.0, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p100": 1.0}


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where 50% of keys are 0 and 10% are null. Values vary in magnitude and sign, with ties."""
    return spark.range(0, 4000, 1, 8).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 != 1 THEN id % 97 END AS key",
        "if(id % 7 = 0, 0, round(sin(id) * exp(id % 11), 1)) AS value",
        "id % 4 + 1 AS n",
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_anti"])
def test_join_lookup_matches_null_safe_join(spark, skewed, both_plans, how):
    lookup_df = spark.range(-1, 50).selectExpr(
        "nullif(id, -1) AS key", "string(id) AS label"
    )
    expected = skewed.join(
        lookup_df.toDF("other", "label"), expr("key <=> other"), how
    ).drop("other")
    assert_same_rows(joins.join_lookup(skewed, lookup_df, ["key"], how), expected)


def test_large_lookup_is_not_broadcast_and_hot_key_is_split(
    spark, skewed, cluster_plans
):
    joined = joins.join_lookup(
        skewed, spark.range(97).selectExpr("id AS key", "id AS label"), ["key"]
    )
    tasks_per_key = (
        joined.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("key")
        .task.nunique()
    )
    assert tasks_per_key[0] > 2
    assert tasks_per_key.median() == 1


def test_size_in_bytes_counts_variable_length_values(spark):
    wide_df = spark.range(10).selectExpr(
        "id", "repeat('x', 1000) AS text", "array_repeat(id, 500) AS numbers"
    )
    assert joins.size_in_bytes(wide_df) > 20_000


def test_join_lookup_without_keys_adds_constant_columns(spark, skewed):
    stats = skewed.agg(F.max("id").alias("last"))
    assert (
        joins.join_lookup(skewed, stats, []).select("last").distinct().collect()[0][0]
        == 3999
    )
    assert joins.join_lookup(skewed, stats.limit(0), []).first().last is None
    counts = [
        joins.join_lookup(skewed, stats.limit(n), [], how).count()
        for how in ("inner", "left_anti")
        for n in (0, 1)
    ]
    assert counts == [0, 4000, 4000, 0]


@pytest.mark.parametrize("by", [["key"], []])
def test_running_totals(skewed, both_plans, by):
    pdf = skewed.toPandas()
    groups = pdf.n.groupby(pdf.key.fillna(-1) if by else np.zeros(len(pdf)))
    expected = pdf.assign(before=groups.cumsum() - pdf.n, total=groups.transform("sum"))
    assert_same_rows(ranking.running_totals(skewed, "n", ["id"], by), expected)


def test_running_totals_split_hot_key_across_partitions(skewed, cluster_plans):
    totals = ranking.running_totals(skewed, "n", ["id"], ["key"]).withColumn(
        "task", spark_partition_id()
    )
    assert totals.toPandas().task.value_counts().max() < 4000 / 4


def test_with_previous_crosses_partition_boundaries(skewed, both_plans):
    pdf = skewed.toPandas()
    actual = ranking.with_previous(skewed, ["value"], ["id"], ["key"]).select(
        "id", "previous.value"
    )
    assert_same_rows(
        actual, pdf[["id"]].assign(value=pdf.groupby("key", dropna=False).value.shift())
    )


def test_ids_are_consecutive_and_not_truncated(spark, both_plans):
    numbered = ranking.assign_ids(spark.range(10_050), [desc("id")], "label").toPandas()
    assert (numbered.ordinal == 10_049 - numbered.id).all()
    assert {"R0000", "R0042", "R10049"} <= set(numbered.label)


@pytest.mark.parametrize("frequency", [None, "n"])
def test_percentiles_match_numpy(skewed, both_plans, frequency):
    pdf = skewed.toPandas()
    groups = (
        (pdf.loc[pdf.index.repeat(pdf.n)] if frequency else pdf)
        .groupby("key", dropna=False)
        .value
    )
    expected = pd.DataFrame(
        {name: groups.quantile(p) for name, p in PERCENTILES.items()}
    ).reset_index()
    assert_same_rows(
        quantiles.percentiles(skewed, "value", PERCENTILES, ["key"], frequency),
        expected,
    )


def test_percentiles_with_all_values_in_one_bucket(spark, cluster_plans):
    narrow_range_df = spark.range(1000).selectExpr("1e9 + id AS value")
    actual = quantiles.percentiles(narrow_range_df, "value", PERCENTILES).first()
    assert list(actual) == pytest.approx(
        [1e9 + 999 * p for p in PERCENTILES.values()], rel=1e-14
    )


def test_approx_percentiles_of_hot_key_are_within_rank_error(spark):
    size = 400_000
    df = spark.range(size).selectExpr("1 AS key", f"id * 7919 % {size} AS value")
    actual = quantiles.approx_percentiles(df, "value", PERCENTILES, "key").collect()
    assert {(row.key, row.n) for row in actual} == {(1, size), (None, size)}
    for row in actual:
        assert list(row[2:]) == pytest.approx(
            [size * p for p in PERCENTILES.values()], abs=0.001 * size
        )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_is_under_shared_root():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: "hdfs:///shared/app"
    )
    cluster_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert session.new_scratch_path(cluster_session, "job").startswith(
        "hdfs:///shared/job-"
    )


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="at most 5 rows"):
        session.collect_bounded(spark.range(6), 5, "margins")
