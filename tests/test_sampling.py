import json
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, count_if

from rakewell.jobs import sampling as sampling_job
from rakewell.operators import sampling
from rakewell.operators.margins import Margins
from rakewell.plans import samples
from rakewell.questionnaire import (
    BIAS_PRONE_VARIABLES,
    DEMOGRAPHICS,
    INCOMES,
    RAKING_VARIABLES,
)
from tests import brute_force
from tests.comparing import assert_same_rows, read_csv_files, read_text_files


def assert_binomial(successes: pd.Series, probability: pd.Series | float) -> None:
    p = pd.Series(probability, index=successes.index)
    assert p.sum() < 30 or abs(successes.sum() - p.sum()) <= 5 * math.sqrt(
        (p * (1 - p)).sum()
    )


def with_members(flags_df, tables) -> pd.DataFrame:
    members = tables.frame("panel_members")
    joined = members.merge(
        flags_df.toPandas(), on="person_id", suffixes=("", "_returned"), validate="1:1"
    )
    assert len(joined) == len(members)
    return joined


def slices(members: pd.DataFrame) -> list[pd.DataFrame]:
    """Return the full DataFrame, each person_id decile, and each demographic group."""
    keys = [pd.qcut(members.person_id, 10, labels=False), *DEMOGRAPHICS]
    return [
        members,
        *(group for key in keys for _, group in members.groupby(key, dropna=False)),
    ]


def test_poisson_sample_matches_selection_probabilities(spark, medium):
    for group in slices(
        with_members(samples.poisson_sample(spark, medium.folder), medium)
    ):
        assert_binomial(group.selected, group.sel_prob)


def test_split_ballot_matches_shares_in_panel_and_sample(spark, medium):
    ballots = samples.split_ballot(spark, medium.folder).join(
        samples.poisson_sample(spark, medium.folder), "person_id"
    )
    members = with_members(ballots, medium)
    for group in [*slices(members), members[members.selected]]:
        for ballot, share in samples.BALLOT_SHARES.items():
            assert_binomial(group.ballot == ballot, share)


def test_only_non_null_incomes_are_masked(spark, medium):
    members = with_members(samples.mask_income(spark, medium.folder), medium)
    assert not members.masked[members.income.isna()].any()
    assert members.masked_income.equals(members.income.mask(members.masked, None))
    for group in slices(members.dropna(subset="income")):
        assert_binomial(group.masked, 0.08)


def test_exact_sample_has_requested_size_and_is_uniform(spark, medium, both_plans):
    members = with_members(samples.exact_sample(spark, medium.folder), medium)
    assert (
        {members.selected.sum()}
        == set(members.sample_size)
        == {math.ceil(len(members) / 25)}
    )
    for group in slices(members):
        assert_binomial(group.selected, 1 / 25)


def test_sample_depends_only_on_seed_and_key(spark, request):
    def sample_ids(df, seed):
        return {
            row.id for row in sampling.sample_exact(df, 100, ["id"], seed).collect()
        }

    baseline_ids = sample_ids(spark.range(1000), 1)
    assert len(baseline_ids) == 100
    assert len(baseline_ids & sample_ids(spark.range(1000), 2)) < 30
    request.getfixturevalue("cluster_plans")
    assert sample_ids(spark.range(999, -1, -1, 3), 1) == baseline_ids
    assert sample_ids(spark.range(70), 1) == set(range(70))


def test_quota_sampler_handles_null_zero_partial_and_oversized_quotas(spark):
    df = spark.range(400).selectExpr(
        "id", "array(NULL, 0, 1, 79, 80, 500)[int(id % 5 + id DIV 399)] AS wanted"
    )
    flagged_df = sampling.QuotaSampler(df, ["id"], ["wanted"]).fill(col("wanted"))
    assert dict(flagged_df.groupBy("wanted").agg(count_if("selected")).collect()) == {
        None: 0,
        0: 0,
        1: 1,
        79: 79,
        80: 79,
        500: 1,
    }


@pytest.mark.parametrize("tables", ["medium", "awkward"])
def test_quota_sample_fills_each_cell(spark, request, tables, tmp_path):
    tables = request.getfixturevalue(tables)
    members = with_members(
        samples.quota_sample(spark, tables.folder, str(tmp_path)), tables
    )
    share = math.prod(
        members[name].map(targets)
        for name, targets in tables.shares(*RAKING_VARIABLES).items()
    )
    np.testing.assert_array_equal(
        members.quota, np.ceil(math.ceil(len(members) / 25) * share)
    )
    assert not members.selected[share.isna()].any()
    assert members.available[share.isna()].isna().all()
    for _, cell in members[share.notna()].groupby(list(RAKING_VARIABLES)):
        assert set(cell.available) == {len(cell)}
        assert cell.selected.sum() == min(cell.quota.iloc[0], len(cell))


def test_quota_just_above_an_integer_is_rounded_up(spark):
    quota = sampling_job.cell_quota(
        Margins({"x": {"a": 0.1750000002, "b": 0.8249999998}}), 1_000
    )
    assert [row[0] for row in spark.range(3).toDF("cell").select(quota).collect()] == [
        None,
        176,
        825,
    ]


def test_unfilled_quotas_are_reported_even_for_empty_cells(spark, tmp_path, caplog):
    members = spark.range(10).selectExpr("id AS person_id", "if(id < 8, 'a', 'b') AS x")
    margins = Margins({"x": {"a": 0.5, "b": 0.25, "c": 0.25}})
    sampling_job.select_quota_sample(members, margins, 12, str(tmp_path))
    unfilled = read_csv_files(tmp_path / "unfilled_quotas")
    assert sorted(zip(unfilled.x, unfilled.quota, unfilled.available)) == [
        ("b", 3, 2),
        ("c", 3, 0),
    ]
    assert "2 cells cannot fill" in caplog.text


def test_folds_are_balanced_deterministic_and_seed_dependent(spark, medium, request):
    folds = samples.stratified_folds(spark, medium.folder).toPandas()
    interviews = (
        medium.frame("labelled_features")[["wave_id", "respondent_id", "label"]]
        .dropna()
        .drop_duplicates()
    )
    assert_same_rows(folds.drop(columns="fold"), interviews)
    sizes = pd.crosstab(folds.label, folds.fold)
    assert list(sizes) == [0, 1, 2, 3, 4]
    assert np.ptp(sizes.to_numpy(), axis=1).max() <= 1
    for _, wave in folds.groupby("wave_id"):
        assert_binomial(wave.fold == 0, 0.2)

    paired_folds = folds.merge(
        samples.stratified_folds(spark, medium.folder, seed=7).toPandas(),
        on=["wave_id", "respondent_id"],
    )
    assert_binomial(paired_folds.fold_x == paired_folds.fold_y, 0.2)
    request.getfixturevalue("cluster_plans")
    assert_same_rows(samples.stratified_folds(spark, medium.folder), folds)


def test_sampling_job_returns_requested_size_and_writes_outputs(
    spark, medium, tmp_path
):
    sample_df = sampling_job.run(
        spark,
        medium.path("panel_members"),
        medium.path("pop_targets"),
        str(tmp_path),
        size=500,
    )
    sample = sample_df.toPandas()
    panel = medium.frame("panel_members").merge(medium.frame("inclusion_probabilities"))
    assert sorted(sample.respondent_id) == [f"R{n:04d}" for n in range(500)]
    assert_same_rows(
        sample_df.drop("respondent_id"),
        panel[panel.person_id.isin(sample.person_id)].drop(columns="area_id"),
    )
    for category, probability in (
        panel.groupby("age").sel_prob.sum() / panel.sel_prob.sum()
    ).items():
        assert_binomial(sample.age == category, probability)

    for name, variables in (
        ("pop_targets", RAKING_VARIABLES),
        ("pop_targets_full", DEMOGRAPHICS),
    ):
        assert json.dumps(json.loads(read_text_files(tmp_path / name))) == json.dumps(
            medium.shares(*variables)
        )
    biased_categories = {
        category
        for name, targets in medium.shares(*BIAS_PRONE_VARIABLES).items()
        for category, share in targets.items()
        if abs((sample[name] == category).mean() - share) > 0.05
    }
    assert (
        set(read_csv_files(tmp_path / "biased_categories").category)
        == biased_categories
    )


def test_shortfall_keeps_all_selected_members_and_is_logged(spark, small, caplog):
    sample_df = samples.draw_panel_sample(spark, small.folder).select("person_id")
    assert_same_rows(
        sample_df,
        samples.poisson_sample(spark, small.folder)
        .where("selected")
        .select("person_id"),
    )
    assert f"{1200 - sample_df.count()} short" in caplog.text


def test_imputation_holdout(spark, awkward):
    members = with_members(samples.mask_income(spark, awkward.folder), awkward)
    members = members[members.income.isin(INCOMES)]
    by_area = (
        members.masked_income.map(INCOMES.index, na_action="ignore")
        .astype(float)
        .groupby(members.area_id, dropna=False)
    )
    imputed = by_area.transform(
        lambda codes: codes.quantile(0.5, interpolation="lower")
    ).map(dict(enumerate(INCOMES)))
    holdout = members.assign(true_income=members.income, imputed_income=imputed)[
        members.masked
    ]
    counts = (
        holdout.groupby(["true_income", "imputed_income"]).size().reset_index(name="n")
    )
    counts["share"] = counts.n / counts.groupby("true_income").n.transform("sum")
    assert_same_rows(samples.imputation_holdout(spark, awkward.folder), counts)


def test_bias_recovery(spark, medium):
    panel = with_members(
        samples.poisson_sample(spark, medium.folder), medium
    ).set_index("person_id")
    eligible = panel[
        np.all(
            [
                panel[name].isin(levels)
                for name, levels in medium.shares(*RAKING_VARIABLES).items()
            ],
            axis=0,
        )
    ]
    assert 0 < len(eligible) < len(panel)
    sample = panel[panel.selected]
    weight = brute_force.trim(
        brute_force.rake(
            sample,
            {
                name: eligible[name].value_counts(True).to_dict()
                for name in RAKING_VARIABLES
            },
        )
    )
    scores = medium.frame("score_frame").pivot(
        index="person_id", columns="model_name", values="probability"
    )

    actual = samples.bias_recovery(spark, medium.folder).collect()
    assert {row.model_name for row in actual} == set(scores)
    for row in actual:
        true_rate = scores[row.model_name].mean()
        sample_scores = scores[row.model_name][sample.index]
        expected = (
            len(sample),
            true_rate,
            sample_scores.mean() - true_rate,
            np.average(sample_scores, weights=weight) - true_rate,
        )
        assert (
            row.n_sampled,
            row.true_rate,
            row.bias_before,
            row.bias_after,
        ) == pytest.approx(expected)
