"""Check every value plotted on the dashboard against SQL queries or row-by-row reference implementations."""

import numpy as np
import pandas as pd
import pytest

from rakewell.jobs import dashboard, modelling
from rakewell.operators.model_settings import ModelSettings
from rakewell.plans import sql
from rakewell.questionnaire import INCOMES, SUPPORT, WORRY
from rakewell.sources.tables import read_margins, read_table
from tests import brute_force
from tests.comparing import assert_same_rows

FAST_MODEL_SETTINGS = ModelSettings(trees=10)
CATEGORY_LABEL_SQL = "var_name || '=' || category"

# Reference query for each chart, returning wave, label, value, interval bounds and note.
EXPECTED_CHART_QUERIES = {
    (
        "headline",
        "support",
    ): """
        WITH waves_rates AS (
            SELECT wave_id, unweighted, weighted, moe_95, benchmark_rate,
                   (SELECT count(*) FROM responses r WHERE r.wave_id = s.wave_id AND q1_support_binary IN (0, 1)) AS k
            FROM {{weight_stats_report}} s LEFT JOIN waves USING (wave_id))
        SELECT wave_id, label, rate, rate - moe, rate + moe, NULL FROM waves_rates, (VALUES
            ('unweighted', unweighted, 1.96 * sqrt(unweighted * (1 - unweighted) / k)), ('weighted', weighted, moe_95),
            ('benchmark', nullif(benchmark_rate, 'NaN'), NULL)) AS rates(label, rate, moe)""",
    (
        "headline",
        "top_worries",
    ): f"""
        SELECT wave_id, {WORRY}, count(*) / sum(count(*)) OVER (PARTITION BY wave_id), NULL, NULL, NULL
        FROM responses WHERE {WORRY} IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY wave_id ORDER BY count(*) DESC, {WORRY}) <= 8""",
    (
        "sampling",
        "composition",
    ): f"SELECT wave_id, {CATEGORY_LABEL_SQL}, gap, NULL, NULL, if(flagged, direction, NULL)"
    " FROM {{composition_bias}}",
    (
        "sampling",
        "weights",
    ): """
        SELECT wave_id, label, figure, NULL, NULL, NULL
        FROM (SELECT *, eff_n / n AS efficiency FROM {{weight_stats_report}})
        UNPIVOT (figure FOR label IN (n, eff_n, efficiency, deff, iters, weight_min, weight_max))""",
    (
        "subgroups",
        "income_gap",
    ): "SELECT wave_id, 'overall', gap, NULL, NULL, NULL FROM {{overall_income_gap}}",
    (
        "subgroups",
        "stress_correlation",
    ): "SELECT wave_id, 'pearson', stress_support_r, NULL, NULL, NULL"
    " FROM {{wave_verdicts}}",
    ("quality", "verdict"): """
        SELECT wave_id, label, figure, NULL, NULL, status FROM {{wave_verdicts}}
        UNPIVOT (figure FOR label IN (n_passed, n_warnings, n_errors))""",
    ("quality", "findings"): """
        SELECT wave_id, check_name || ': ' || subject, measured, NULL, NULL, severity
        FROM {{graded_findings}} WHERE severity != 'info'""",
    (
        "quality",
        "calibration",
    ): f"SELECT wave_id, {CATEGORY_LABEL_SQL}, gap, NULL, NULL, if(ok, NULL, 'warning')"
    " FROM {{calibration_table}}",
    ("quality", "convergence"): """
        SELECT wave_id, 'last_change', max_by(delta, sweep), NULL, NULL, if(bool_or(converged), NULL, 'warning')
        FROM {{rake_trace}} GROUP BY wave_id""",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("dashboard")


@pytest.fixture(scope="module")
def figures(spark, small, folder):
    responses, waves = (
        read_table(spark, small.folder, name) for name in ("responses", "waves")
    )
    return dashboard.write_tables(
        responses,
        waves,
        read_margins(spark, small.folder),
        str(folder),
        FAST_MODEL_SETTINGS,
    ).toPandas()


@pytest.fixture(scope="module")
def refitted(spark, folder, figures):
    """Refit the models and return predictions for interviews with a valid support answer, plus feature effects."""
    weighted = spark.read.parquet(str(folder / "weighted_interviews"))
    fitted = modelling.fit_pooled(weighted, FAST_MODEL_SETTINGS)
    return (
        fitted.predict(weighted).where(f"{SUPPORT} IN (0, 1)").toPandas(),
        fitted.effects.toPandas(),
    )


def get_chart_data(figures: pd.DataFrame, panel: str, chart: str) -> pd.DataFrame:
    return figures[(figures.panel == panel) & (figures.chart == chart)].drop(
        columns=["panel", "chart"]
    )


def test_heatmap(figures, small, refitted):
    predictions = refitted[0]
    deff = small.frame("weight_stats_report").set_index("wave_id").deff.round(4)
    expected, predicted_rates = [], {}
    for (wave_id, region, income), cell in predictions[
        predictions.income.isin(INCOMES)
    ].groupby(["wave_id", "region", "income"]):
        if len(cell) >= 10:
            rate = predicted_rates[wave_id, region, income] = np.average(
                cell.prob_ensemble, weights=cell.weight
            )
            margin = 1.96 * np.sqrt(
                rate * (1 - rate) / max(len(cell) / deff[wave_id], 1)
            )
            expected.append(
                (
                    wave_id,
                    f"{region} / {income}",
                    rate,
                    max(rate - margin, 0),
                    min(rate + margin, 1),
                )
            )
    actual = get_chart_data(figures, "heatmap", "region_income").drop(columns="note")
    assert_same_rows(actual, pd.DataFrame(expected, columns=list(actual)), 1e-6)
    for row in get_chart_data(figures, "heatmap", "income_gap").itertuples():
        low, _, high = (
            predicted_rates.get((row.wave_id, row.label, income), np.nan)
            for income in INCOMES
        )
        assert row.value == pytest.approx(low - high, abs=1e-6, nan_ok=True)


def test_model_accuracy_and_importance(figures, refitted):
    predictions, effects = refitted
    for row in (
        get_chart_data(figures, "models", "accuracy")
        .dropna(subset="value")
        .itertuples()
    ):
        model, metric = row.label.split()
        labels, scores = (
            predictions[predictions.wave_id == row.wave_id][name]
            for name in (SUPPORT, f"prob_{model}")
        )
        expected = (
            brute_force.auc(labels, scores)
            if metric == "auc"
            else ((scores - labels) ** 2).mean()
        )
        assert row.value == pytest.approx(expected, abs=1e-4)
    top_features = effects.nlargest(8, "importance")
    for _, wave in get_chart_data(figures, "models", "importance").groupby("wave_id"):
        assert dict(zip(wave.label, wave.value)) == pytest.approx(
            dict(zip(top_features.feature, top_features.importance))
        )
