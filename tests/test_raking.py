import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col, count, count_if

from rakewell.operators import cell_arrays, raking, weights
from rakewell.operators.cell_arrays import CellBatch, RakingRule
from rakewell.operators.estimation import subgroup_estimates
from rakewell.operators.margins import Margins
from rakewell.plans import weighting
from rakewell.questionnaire import DEMOGRAPHICS, RAKING_VARIABLES, SUPPORT
from tests import awkward_tables, brute_force
from tests.comparing import assert_same_rows

EQUAL_SHARES = {"a": 0.5, "b": 0.5}
TWO_WAY_MARGINS = {"x": {"a": 0.2, "b": 0.8}, "y": {"a": 0.5, "b": 0.3, "c": 0.2}}


def rake_labels(spark, labels, shares, rule=raking.DEFAULT_RULE):
    margins = Margins({"x": shares})
    cells = raking.count_cells(
        spark.createDataFrame([(label,) for label in labels], "x string"), margins
    )
    return {
        row.x: row for row in raking.rake_cells(cells, margins, rule=rule).collect()
    }


def test_single_variable_converges_on_second_iteration(spark):
    cells = rake_labels(spark, "aaab", EQUAL_SHARES)
    assert (cells["a"].raked, cells["b"].raked, cells["a"].iters) == pytest.approx(
        (2 / 3, 2, 2)
    )


def test_unsampled_category_is_skipped(spark):
    cell = rake_labels(spark, "ab", {"a": 0.4, "b": 0.4, "c": 0.2})["a"]
    assert (cell.raked, cell.weight, cell.max_gap) == pytest.approx((0.8, 1, 0.2))
    assert cell.converged


def test_null_category_keeps_weight_and_counts_toward_sample_size(spark):
    assert {
        x: cell.raked
        for x, cell in rake_labels(spark, ["a", "b", None], EQUAL_SHARES).items()
    } == {"a": 1.5, "b": 1.5, None: 1}


def test_convergence_is_detected_on_last_allowed_iteration(spark):
    assert rake_labels(spark, "aaab", EQUAL_SHARES, RakingRule(max_sweeps=2))[
        "a"
    ].converged
    assert not rake_labels(spark, "aaab", EQUAL_SHARES, RakingRule(max_sweeps=1))[
        "a"
    ].converged


def test_empty_input_returns_no_cells(spark):
    assert rake_labels(spark, [], EQUAL_SHARES) == {}


@pytest.mark.parametrize(
    "shares",
    [{}, {"x": {}}, {"x": {"a": None}}, {"x": {"a": -0.1}}, {"x": {"a": 51.0}}],
)
def test_invalid_margins_are_rejected(shares):
    with pytest.raises(ValueError):
        Margins(shares)


@settings(deadline=None, max_examples=25, database=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.integers(0, 2), st.integers(0, 3)), min_size=1, max_size=30
        ),
        min_size=1,
        max_size=3,
    )
)
def test_batched_raking_matches_row_level_reference(samples):
    cell_counts = [
        np.unique([4 * x + y for x, y in sample], return_counts=True)
        for sample in samples
    ]
    cell_ids, n = map(np.concatenate, zip(*cell_counts))
    batch = CellBatch(np.array([len(cells) for cells, _ in cell_counts]), cell_ids, n)
    shares = [list(targets.values()) for targets in TWO_WAY_MARGINS.values()]
    raked, _ = cell_arrays.rake(batch, np.ones(len(n)), shares, raking.DEFAULT_RULE)

    labels = np.array([None, "a", "b", "c"])
    cells = pd.DataFrame(
        {"wave_id": batch.sample, "x": labels[cell_ids // 4], "y": labels[cell_ids % 4]}
    )
    expected = brute_force.compute_wave_weights(
        cells.loc[cells.index.repeat(n)].reset_index(), TWO_WAY_MARGINS
    )
    np.testing.assert_allclose(
        cell_arrays.trim(batch, raked, 0.05)[0].repeat(n), expected, atol=1e-9
    )


def test_shuffle_raking_matches_in_task_raking(spark, monkeypatch):
    margins = Margins(TWO_WAY_MARGINS)
    rule = RakingRule(max_sweeps=3, trim=0.1, max_cycles=2, gap_tolerance=0.01)
    df = spark.range(150).selectExpr(
        "int(id < 60) AS wave",
        "array('a', 'b', 'b', 'b', NULL)[int(id % if(wave = 1, 2, 5))] AS x",
        "array('a', 'b', 'c', 'c', 'c', 'c', 'stray')[int(id % if(wave = 1, 3, 7))] AS y",
    )
    cells = raking.count_cells(df, margins, ["wave"])
    in_task_pdf = raking.rake_cells(cells, margins, ["wave"], rule).toPandas()
    assert set(zip(in_task_pdf.cycles, in_task_pdf.iters)) == {(1, 2), (2, 3)}
    trace = raking.rake_trace(cells, margins, ["wave"], rule).toPandas()
    monkeypatch.setattr(raking, "MAX_CELLS_PER_TASK", 5)
    assert_same_rows(raking.rake_trace(cells, margins, ["wave"], rule), trace)
    assert_same_rows(
        raking.rake_cells(cells, margins, ["wave"], rule).select(*in_task_pdf.columns),
        in_task_pdf,
    )


def test_large_sparse_grid_uses_in_task_raking(spark, monkeypatch):
    shares = {
        f"v{index}": dict(zip("01234", (0.1, 0.15, 0.2, 0.25, 0.3)))
        for index in range(7)
    }
    margins = Margins(shares)
    assert margins.grid_size > raking.MAX_CELLS_PER_TASK
    monkeypatch.setattr(
        raking, "rake_cells_by_shuffle", lambda *_: pytest.fail("raked by shuffles")
    )
    df = spark.range(1_200).selectExpr(
        *[f"string(pmod(hash(id, '{name}'), 5)) AS {name}" for name in shares]
    )
    weighted = raking.rake(df, margins).toPandas()
    np.testing.assert_allclose(
        weighted.weight, brute_force.trim(brute_force.rake(weighted, shares)), atol=1e-7
    )

    cells = raking.count_cells(
        df, margins, n_answered=count("*"), n_positive=count_if(col("v0") == "4")
    )
    assert raking.rake_trace(cells, margins).where("converged").count() == 1
    rate = (
        raking.bootstrap_raked_rate(cells, margins, replicates=20)
        .agg(avg("rate"))
        .first()[0]
    )
    assert rate == pytest.approx(0.3, abs=0.03)


def test_raking_and_estimation_support_arbitrary_schemas(spark):
    responses = spark.range(2000).selectExpr(
        "id % 2 AS month",
        "if(id % 5 < 2, 'own', 'rent') AS tenure",
        "if(id % 7 < 4, 'town', 'country') AS place",
        "int(tenure = 'own') AS satisfied",
    )
    margins = Margins(
        {"tenure": {"own": 0.65, "rent": 0.35}, "place": {"town": 0.8, "country": 0.2}}
    )
    weighted = raking.rake(responses, margins, by=["month"])
    estimates = subgroup_estimates(
        weighted, "satisfied", "weight", ["tenure", "place"], by=["month"]
    ).collect()
    expected = {"own": 1, "rent": 0, "town": 0.65, "country": 0.65}
    assert len(estimates) == 8
    assert [row.rate for row in estimates] == pytest.approx(
        [expected[row.category] for row in estimates], abs=0.01
    )


def test_trim_weights_matches_hand_computed_values(spark):
    trimmed = weights.trim_weights(
        spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "w double"), "w"
    ).toPandas()
    assert (
        trimmed.trim_lo[0],
        trimmed.trim_hi[0],
        trimmed.trimmed.sum(),
    ) == pytest.approx((0.2875, 2.2375, 2))
    assert trimmed.weight.max() == pytest.approx(2.370861)


def test_design_effect_matches_hand_computed_values(spark):
    row = weights.design_effect(
        spark.createDataFrame([(2 / 3,)] * 3 + [(2.0,)], "w double"), "w"
    ).first()
    assert (row.deff, row.eff_n, row.efficiency) == pytest.approx((4 / 3, 3, 0.75))


def test_rake_with_income(spark, awkward, cluster_plans):
    pdf = awkward.frame("responses")
    shares = awkward.shares(*DEMOGRAPHICS)
    brackets = dict(enumerate(shares["income"]))
    ordinal = pdf.income.map({label: index for index, label in brackets.items()})
    median = ordinal.groupby(pdf.wave_id).transform(
        lambda values: values.quantile(0.5, interpolation="lower")
    )
    pdf = pdf.assign(
        income_used=ordinal.fillna(median).map(brackets),
        imputed=ordinal.isna() & median.notna(),
    )
    pdf["weight"] = brute_force.compute_wave_weights(
        pdf.assign(income=pdf.income_used), shares
    )
    actual = weighting.rake_with_income(spark, awkward.folder)
    assert_same_rows(actual, pdf[actual.columns])


def test_rake_pooled_to_areas(spark, awkward, tmp_path):
    population = awkward.frame("population_cells").query("persons > 0")
    pdf = awkward.frame("responses")
    shares = {}
    for name in weighting.AREA_VARIABLES:
        shares[name] = (
            population.groupby(name).persons.sum() / population.persons.sum()
        ).to_dict()
        pdf = pdf[pdf[name].isin(shares[name])]
    raked = brute_force.rake(pdf, shares)
    pdf = pdf.assign(weight=raked / raked.mean())

    cells = (
        pdf.groupby(["area_id", "age", "gender", "educ"])
        .weight.agg(n="size", weight="first")
        .reset_index()
    )
    assert_same_rows(
        weighting.rake_pooled_to_areas(spark, awkward.folder, str(tmp_path)), cells
    )
    columns = ["wave_id", "respondent_id", "weight"]
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "weighted_survey")).select(columns),
        pdf[columns],
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_rake_trim_cycles(spark, request, tables, tmp_path):
    tables = request.getfixturevalue(tables)
    pdf = tables.frame("responses")
    shares = tables.shares(*RAKING_VARIABLES)
    expected = []
    for wave_id, wave in pdf.groupby("wave_id"):
        wave_weights, errors = 1.0, []
        while not errors or (errors[-1] >= 0.005 and len(errors) < 10):
            wave_weights = brute_force.trim(
                brute_force.rake(wave, shares, wave_weights)
            )
            errors.append(brute_force.max_margin_error(wave, wave_weights, shares))
        pdf.loc[wave.index, "weight"] = wave_weights
        expected.append(
            (
                wave_id,
                len(errors),
                errors[0],
                errors[-1],
                errors[-1] < 0.005,
                1 + wave_weights.var(ddof=0),
            )
        )

    actual = weighting.rake_trim_cycles(spark, tables.folder, str(tmp_path))
    assert_same_rows(actual, pd.DataFrame(expected, columns=actual.columns))
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "weights")),
        pdf[["wave_id", "respondent_id", "weight"]],
    )


def test_bootstrap_matches_row_resampling_and_is_deterministic(spark, awkward, request):
    actual = (
        weighting.bootstrap_raked_interval(spark, awkward.folder)
        .toPandas()
        .set_index("wave_id")
    )
    pdf = awkward.frame("responses")
    shares = awkward.shares(*RAKING_VARIABLES)
    answer_counts = pdf[SUPPORT].isin([0, 1]).groupby(pdf.wave_id).sum()
    assert set(actual.index) == set(answer_counts[answer_counts >= 50].index)
    assert actual.boot_se[awkward_tables.UNREGISTERED] == 0
    np.testing.assert_allclose(actual.ci_hi - actual.support, 1.96 * actual.boot_se)

    hot_wave = pdf[pdf.wave_id == awkward_tables.HOT]
    resamples = (
        hot_wave.sample(frac=1, replace=True, random_state=seed, ignore_index=True)
        for seed in range(150)
    )
    rates = [
        np.average(
            sample[SUPPORT], weights=brute_force.compute_wave_weights(sample, shares)
        )
        for sample in resamples
    ]
    assert actual.boot_se[awkward_tables.HOT] == pytest.approx(
        np.std(rates, ddof=1), rel=0.25
    )

    request.getfixturevalue("cluster_plans")
    assert_same_rows(
        weighting.bootstrap_raked_interval(spark, awkward.folder), actual.reset_index()
    )


def test_approx_trim_bounds(spark, medium):
    pdf = medium.frame("supplier_weighted")
    actual = weighting.approx_trim_bounds(spark, medium.folder).collect()
    assert len(actual) == pdf.wave_id.nunique() + 1
    for row in actual:
        values = np.sort(
            pdf.w if row.wave_id is None else pdf.w[pdf.wave_id == row.wave_id]
        )
        assert row.n == len(values)
        for name, p in weighting.WEIGHT_PERCENTILES.items():
            low, high = np.clip(
                [np.floor((p - 0.001) * row.n) - 1, np.ceil((p + 0.001) * row.n)],
                0,
                row.n - 1,
            )
            assert values[int(low)] <= row[name] <= values[int(high)]
