import numpy as np
import pandas as pd
import pytest

from rakewell.jobs import modelling
from rakewell.operators import features
from rakewell.operators.features import Feature
from rakewell.operators.model_settings import ModelSettings
from rakewell.plans import inputs, samples
from rakewell.plans import models as queries
from rakewell.questionnaire import (
    DEMOGRAPHIC_FEATURES,
    FEATURE_NAMES,
    INCOMES,
    RAKING_VARIABLES,
)
from tests import brute_force
from tests.comparing import assert_same_rows, read_csv_files, read_json_files

FEATURE_COLUMNS = list(FEATURE_NAMES)
KEY = ["wave_id", "respondent_id"]
FAST_MODEL_SETTINGS = ModelSettings(trees=20)
SYNTHETIC_FEATURES = [
    Feature(name, name) for name in ("signal", "scale", "noise", "constant")
]
SYNTHETIC_FEATURE_NAMES = features.feature_names(SYNTHETIC_FEATURES)


def load_weighted_features(tables) -> pd.DataFrame:
    return tables.frame("weighted_interviews").merge(
        tables.frame("labelled_features").drop_duplicates(), on=KEY
    )


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic data whose label depends strongly on `signal`, weakly on `scale` and on no other feature."""
    return spark.range(3000).selectExpr(
        "id",
        "id % 2 AS signal",
        "nullif(pmod(hash(id), 6), 0) AS scale",
        "pmod(hash(id, 1), 7) AS noise",
        "1 AS constant",
        "int(pmod(hash(id, 2), 100) < 10 + 50 * signal + 5 * coalesce(scale, 3)) AS y",
        "1 + y AS w",
    )


def test_impute_median_averages_middle_values_for_even_count(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (1.0,), (1.0,), (None,)], "x double")
    assert features.impute_median(df, ["x"]).where("n_filled = 1").first().x == 0.5


def test_constant_and_all_null_features_standardize_to_zero(spark):
    train = spark.range(7).selectExpr("0.1D AS constant", "double(NULL) AS empty")
    test = spark.range(1).selectExpr("5D AS constant", "5D AS empty")
    assert tuple(
        features.standardize(
            test, features.fit_feature_stats(train, train.columns)
        ).first()
    ) == (0, 0)


def test_logit_coefficients_match_reference(spark, awkward):
    pdf = load_weighted_features(awkward)
    actual = (
        queries.logit_coefficients(spark, awkward.folder)
        .toPandas()
        .sort_values("coef_rank")
    )
    assert_same_rows(
        actual[["feature", "coef"]],
        brute_force.ReferenceLogisticRegression(
            pdf[FEATURE_COLUMNS], pdf.label, pdf.weight
        ).coefs,
        1e-5,
    )
    assert actual.coef.is_monotonic_decreasing
    assert list(actual.direction) == [
        "up" if coef > 0 else "down" for coef in actual.coef
    ]
    np.testing.assert_allclose(actual.odds_ratio, np.exp(actual.coef))


def test_later_interviews_are_scored_by_model_trained_before_cutoff(
    spark, awkward, tmp_path
):
    pdf = load_weighted_features(awkward)
    is_before_cutoff = pdf.received_at < queries.TRAINING_CUTOFF
    train = pdf[is_before_cutoff]
    test = pdf[~is_before_cutoff]
    model = brute_force.ReferenceLogisticRegression(
        train[FEATURE_COLUMNS],
        train.label,
        brute_force.compute_wave_weights(train, awkward.shares(*RAKING_VARIABLES)),
    )
    actual = queries.score_later_interviews(spark, awkward.folder, str(tmp_path))
    assert_same_rows(
        actual, test[KEY].assign(probability=model.predict(test[FEATURE_COLUMNS])), 1e-6
    )
    assert (tmp_path / "logistic_model" / "stages").is_dir()


def test_poststratified_model_estimates(spark, awkward):
    pdf = load_weighted_features(awkward)
    cells = awkward.frame("population_cells")
    encoded = pd.DataFrame(
        {f.name: cells[f.column] == f.level for f in DEMOGRAPHIC_FEATURES}, dtype=float
    )
    cells["supporters"] = cells.persons * brute_force.ReferenceLogisticRegression(
        pdf[list(encoded)], pdf.label, pdf.weight
    ).predict(encoded)
    areas = cells.groupby(["area_id", "income"], as_index=False)[
        ["persons", "supporters"]
    ].sum()
    areas["predicted"] = areas.pop("supporters") / areas.persons
    assert_same_rows(
        queries.poststratified_model_estimates(spark, awkward.folder), areas, 1e-6
    )


@pytest.mark.parametrize("tables", ["small", "awkward"])
def test_logit_per_wave(spark, request, tables):
    tables = request.getfixturevalue(tables)
    expected = pd.concat(
        brute_force.ReferenceLogisticRegression(
            wave[FEATURE_COLUMNS], wave.label, wave.weight
        ).coefs.assign(wave_id=wave_id, n=wave.label.count())
        for wave_id, wave in load_weighted_features(tables).groupby("wave_id")
        if wave.label.count() >= 50 and wave.label.nunique() == 2
    )
    actual = queries.logit_per_wave(spark, tables.folder)
    assert_same_rows(
        actual, expected.assign(odds_ratio=np.exp(expected.coef))[actual.columns], 1e-7
    )


def test_cross_validation_excludes_test_fold_from_training(spark, small):
    actual = modelling.cross_validate_pooled(
        inputs.responses(spark, small.folder), FAST_MODEL_SETTINGS
    ).toPandas()
    pdf = (
        small.frame("labelled_features")
        .drop_duplicates()
        .merge(samples.stratified_folds(spark, small.folder).toPandas())
    )
    assert len(actual) == 10
    for _, metrics in actual.groupby("model_name"):
        assert (metrics.mean_auc.iloc[0], metrics.std_auc.iloc[0]) == pytest.approx(
            (metrics.auc.mean(), metrics.auc.std(ddof=0))
        )
        assert metrics.auc.mean() > 0.55
    for row in actual[actual.model_name == "logit"].itertuples():
        train = pdf[pdf.fold != row.fold]
        test = pdf[pdf.fold == row.fold]
        auc = brute_force.auc(
            test.label,
            brute_force.ReferenceLogisticRegression(
                train[FEATURE_COLUMNS], train.label
            ).predict(test[FEATURE_COLUMNS]),
        )
        assert (row.n_test, row.auc) == pytest.approx((len(test), auc), abs=1e-4)


def test_forest_importance_finds_strongest_indicator(spark, medium):
    actual = (
        queries.forest_importance(spark, medium.folder).toPandas().set_index("feature")
    )
    pdf = medium.frame("labelled_features")
    top_indicator = (
        pdf[FEATURE_COLUMNS]
        .drop(columns=["financial_stress", "econ_confidence"])
        .corrwith(pdf.label)
        .abs()
        .idxmax()
    )
    assert actual.importance_rank[top_indicator] <= 4
    assert (
        actual.importance.sum(),
        actual.relative_to_top.max(),
        actual.top_eight.sum(),
    ) == pytest.approx((1, 1, 8))


def test_model_results_report(spark, small, tmp_path):
    actual = {
        row.model_name: row
        for row in queries.model_results_report(
            spark, small.folder, str(tmp_path)
        ).collect()
    }
    pdf = load_weighted_features(small).dropna(subset="label")
    p = brute_force.ReferenceLogisticRegression(
        pdf[FEATURE_COLUMNS], pdf.label, pdf.weight
    ).predict(pdf[FEATURE_COLUMNS])
    logit = actual["logit"]
    assert logit[1:] == pytest.approx(
        (len(pdf), brute_force.auc(pdf.label, p), ((p - pdf.label) ** 2).mean()),
        abs=1e-4,
    )
    for name in ("rf", "ensemble"):
        assert actual[name].auc >= logit.auc - 0.03
        assert actual[name].brier <= logit.brier + 0.01

    (report,) = read_json_files(tmp_path / "model_results")
    assert report["metrics"] == {
        name: {"auc": row.auc, "brier": row.brier} for name, row in actual.items()
    }
    for section, sort_column in (
        ("feature_importance", "importance"),
        ("logit_coefs", "coef"),
    ):
        entries = pd.DataFrame(report[section])
        assert sorted(entries.feature) == sorted(FEATURE_COLUMNS)
        assert entries[sort_column].is_monotonic_decreasing


def test_region_income_estimates(spark, small, tmp_path):
    actual = queries.region_income_estimates(
        spark, small.folder, str(tmp_path)
    ).toPandas()
    pdf = load_weighted_features(small)
    group_keys = ["wave_id", "region", "income"]
    pdf["p"] = brute_force.ReferenceLogisticRegression(
        pdf[FEATURE_COLUMNS], pdf.label, pdf.weight
    ).predict(pdf[FEATURE_COLUMNS])
    cells = [
        (
            *key_values,
            len(cell),
            *np.average(cell[["label", "p"]], axis=0, weights=cell.weight),
        )
        for key_values, cell in pdf[
            pdf.label.notna() & pdf.income.isin(INCOMES)
        ].groupby(group_keys)
        if len(cell) >= 10
    ]
    expected = pd.DataFrame(cells, columns=[*group_keys, "n", "observed", "predicted"])
    assert_same_rows(
        actual[[*group_keys, "n", "observed"]], expected.drop(columns="predicted")
    )
    assert_same_rows(
        actual[[*group_keys, "predicted"]],
        expected[[*group_keys, "predicted"]],
        tolerance=0.15,
    )

    deff = actual.wave_id.map(
        small.frame("weight_stats_report").set_index("wave_id").deff.round(4)
    )
    margin_of_error = 1.96 * np.sqrt(
        actual.predicted * (1 - actual.predicted) / np.maximum(actual.n / deff, 1)
    )
    np.testing.assert_allclose(
        actual.ci_lo, np.maximum(actual.predicted - margin_of_error, 0), atol=1e-12
    )
    assert_same_rows(read_csv_files(tmp_path / "region_estimates"), actual.round(4))
