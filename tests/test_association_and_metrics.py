from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from rakewell.operators import estimation, metrics
from rakewell.plans import models, tabulations
from rakewell.questionnaire import CONFIDENCE, DEMOGRAPHICS, RANGES, STRESS, SUPPORT
from tests import brute_force
from tests.comparing import assert_same_rows


def correlation_test(pairs: pd.DataFrame, method: str) -> tuple:
    complete_cases = pairs[np.isfinite(pairs).all(axis=1)]
    r = complete_cases.corr(method).iloc[0, 1]
    t_stat, p_value = brute_force.t_test(r, len(complete_cases))
    return len(complete_cases), r, t_stat, p_value and round(p_value, 6)


def test_pearson_stress_support(spark, awkward):
    waves = awkward.frame("responses").groupby("wave_id")[[STRESS, SUPPORT]]
    expected = [
        (wave_id, *correlation_test(pairs, "pearson")) for wave_id, pairs in waves
    ]
    actual = tabulations.pearson_stress_support(spark, awkward.folder)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_spearman_confidence_stress_preserves_precision_of_small_p_values(
    spark, awkward
):
    actual = tabulations.spearman_confidence_stress(spark, awkward.folder)
    waves = awkward.frame("responses").groupby("wave_id")[[CONFIDENCE, STRESS]]
    expected = [
        (wave_id, *correlation_test(pairs, "spearman")[:3]) for wave_id, pairs in waves
    ]
    assert_same_rows(
        actual.drop("p_value"), pd.DataFrame(expected, columns=actual.columns[:-1])
    )
    for row in actual.dropna(subset="t_stat").collect():
        # Under the null hypothesis, asin(rho) has a density proportional to a power of its cosine.
        angles = np.linspace([np.arcsin(abs(row.rho)), 0], np.pi / 2, 2_000_000)
        tail_area, total_area = np.trapezoid(
            np.cos(angles) ** (row.n - 3), angles, axis=0
        )
        assert row.p_value == pytest.approx(tail_area / total_area, rel=1e-6, abs=0)


def test_spearman_item_matrix(spark, awkward, both_plans):
    responses = awkward.frame("responses")
    pairs = combinations([*RANGES, "support_prob"], 2)
    expected = [
        (a, b, *correlation_test(responses[[a, b]], "spearman")) for a, b in pairs
    ]
    actual = tabulations.spearman_item_matrix(spark, awkward.folder)
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))


def test_auc_and_brier_match_hand_computed_values(spark):
    df = spark.createDataFrame(
        [(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9), (9, 0.2), (1, None)], "y int, p double"
    )
    row = metrics.score_accuracy(
        metrics.score_counts(metrics.label_counts(df, "y"), {"m": "p"}), ["model_name"]
    ).first()
    assert (row.n, row.auc, row.brier) == pytest.approx((4, 0.875, 0.13))


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_approx_score_auc(spark, request, tables):
    tables = request.getfixturevalue(tables)
    responses = tables.frame("responses").query(
        f"{SUPPORT} in (0, 1) and 0 <= support_prob <= 1"
    )
    expected = [
        (
            name,
            category,
            sum(group[SUPPORT] == 1),
            sum(group[SUPPORT] == 0),
            brute_force.auc(group[SUPPORT], group.support_prob),
        )
        for name in DEMOGRAPHICS
        for category, group in responses.groupby(name)
    ]
    actual = models.approx_score_auc(spark, tables.folder)
    assert_same_rows(
        actual, pd.DataFrame(expected, columns=actual.columns), tolerance=0.002
    )


def test_approx_auc_ranks_exactly_when_all_scores_share_a_bin(spark):
    df = spark.range(400).selectExpr(
        "'crowded' AS kind", "int(id >= 200) AS y", "0.5D + id * 1e-9 AS score"
    )
    assert (
        metrics.approx_auc(metrics.label_counts(df, "y"), ["kind"]).collect()[0].auc
        == 1
    )


def test_approx_panel_reach(spark, medium):
    responses = medium.frame("responses").dropna(subset="person_id").assign(all="all")
    person_ids = {
        (name, category): group
        for name in (*DEMOGRAPHICS, "all")
        for category, group in responses.groupby(name).person_id
    }
    actual = tabulations.approx_panel_reach(spark, medium.folder).collect()
    assert {(row.var_name, row.category): row.n_rows for row in actual} == {
        key: len(ids) for key, ids in person_ids.items()
    }
    for row in actual:
        assert row.n_people == pytest.approx(
            person_ids[row.var_name, row.category].nunique(), rel=0.05
        )
        assert row.rows_per_person == row.n_rows / row.n_people


def test_cells_with_fewer_than_ten_rows_are_suppressed(spark):
    df = spark.range(19).selectExpr("if(id < 9, 'nine', 'ten') AS area", "id % 2 AS y")
    (cell,) = estimation.cell_estimates(df, ["area"], "y", lit(0.9), lit(2.0)).collect()
    assert (cell.area, cell.n, cell.ci_hi) == ("ten", 10, 1.0)
    assert cell.ci_lo == pytest.approx(0.9 - 1.96 * (0.09 / 10) ** 0.5)
