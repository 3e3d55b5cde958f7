"""Tests for the physical plan properties that queries need in order to scale."""

import re

import pytest

from rakewell.plans.catalog import QUERIES
from rakewell.sources import tables


@pytest.fixture
def final_plan(spark, small, capsys):
    def run_and_explain(name):
        result = QUERIES[name](spark, small.folder)
        result.collect()
        result.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return run_and_explain


@pytest.mark.parametrize(
    "name", ["design_matrix", "score_frame", "poisson_sample", "check_target_files"]
)
def test_row_wise_queries_have_no_shuffles_or_python_udfs(final_plan, name):
    assert not re.search("Exchange|Python", final_plan(name))


@pytest.mark.parametrize(
    "name", ["rake_cell_weights", "calibration_table", "trim_sensitivity"]
)
def test_raked_summaries_scan_and_rake_once(final_plan, cluster_plans, name):
    plan = final_plan(name)
    assert (plan.count("FileScan"), plan.count("ArrowEvalPython")) == (1, 1)
    assert not re.search("SinglePartition|Broadcast|Cartesian|BatchEvalPython", plan)


def test_top_k_limit_is_applied_before_shuffle(final_plan):
    assert re.search(r"WindowGroupLimit .*Partial", final_plan("top_worries"))


@pytest.mark.parametrize(
    "name", ["score_auc", "spearman_item_matrix", "assign_member_ids", "exact_sample"]
)
def test_global_rankings_avoid_single_partition(final_plan, name):
    assert "SinglePartition" not in final_plan(name)


@pytest.mark.parametrize(
    ("name", "table", "scans"),
    [
        ("trim_base_weights", "responses", 3),
        ("weight_diagnostics", "responses", 2),
        ("quota_sample", "panel_members", 3),
        ("score_auc", "responses", 1),
        ("score_auc", "member_scores", 1),
    ],
)
def test_queries_avoid_redundant_table_scans(
    spark, small, cluster_plans, monkeypatch, name, table, scans
):
    rows_read = spark.sparkContext.accumulator(0)
    read_parquet = tables.read_parquet

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def read_and_count_rows(session, path, table_name):
        df = read_parquet(session, path, table_name)
        return df.mapInArrow(count_rows, df.schema) if table_name == table else df

    monkeypatch.setattr(tables, "read_parquet", read_and_count_rows)
    QUERIES[name](spark, small.folder).collect()
    assert rows_read.value == scans * len(small.frame(table))
