"""Consolidation and screening match a reference that selects interviews row by row, then weights and validates them."""

import shutil

import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql.functions import expr, spark_partition_id

from rakewell.jobs import intake
from rakewell.plans import inputs, sql
from rakewell.sources.tables import SCHEMAS
from tests.comparing import Tables, assert_same_rows

KEY = ["wave_id", "respondent_id"]


def with_responses(tables: Tables, query: str, folder) -> Tables:
    """Copy the tables to `folder`, replacing the responses table with the result of a SQL query."""
    shutil.copytree(tables.folder, folder)
    pq.write_table(
        tables.query(sql.expand_includes(query)), folder / "responses.parquet"
    )
    return Tables(str(folder))


def test_flag_interviews_shuffles_full_rows_once_and_splits_large_wave(
    spark, awkward, cluster_plans, shuffles
):
    # Simulate skew by assigning half of all interviews to one person.
    skewed_person_id = expr("if(pmod(hash(respondent_id), 2) = 0, -1, person_id)")
    responses = inputs.responses(spark, awkward.folder).withColumn(
        "person_id", skewed_person_id
    )
    flagged = intake.flag_interviews(responses)
    assert sum("q2_worry" in columns for columns in shuffles(flagged)) == 1

    repeat_person_sql = """person_id IS NOT NULL AND row_number() OVER (
        PARTITION BY wave_id, person_id ORDER BY completed_at NULLS LAST, respondent_id) > 1 AS repeat_person"""
    assert_same_rows(
        flagged.select(*KEY, "repeat_person"),
        responses.distinct().selectExpr(*KEY, repeat_person_sql),
    )
    task_assignments = flagged.select(
        "wave_id", "person_id", spark_partition_id().alias("task")
    ).toPandas()
    assert (
        task_assignments[task_assignments.person_id == -1]
        .groupby("wave_id")
        .task.nunique()
        .max()
        > 1
    )
