"""Dashboard job: build per-wave tables for six panels from a single weighting run and one pair of models."""

from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, inline, lit

from rakewell.functions.statistics import margin_of_error
from rakewell.jobs import modelling, quality, weighting
from rakewell.operators import association, calibration, estimation, metrics, tabulate
from rakewell.operators.margins import Margins
from rakewell.operators.model_settings import DEFAULT_SETTINGS, ModelSettings
from rakewell.operators.models import PROBABILITIES
from rakewell.operators.raking import apply_weights, rake_trace
from rakewell.operators.ranking import get_latest_rows
from rakewell.questionnaire import (
    ANSWERS,
    BIAS_PRONE_VARIABLES,
    CONFIDENCE,
    DEMOGRAPHICS,
    HIGH_INCOME,
    INCOME_PREFIXES,
    LOW_INCOME,
    RAKING_VARIABLES,
    REPORTING_VARIABLES,
    STRESS,
    SUPPORT,
    WAVE_KEY,
    WORRY,
    valid_answer,
)
from rakewell.session import run_concurrently, materialize
from rakewell.sources import tables

TOP_N = 8
_CATEGORY_LABEL = "concat_ws('=', var_name, category)"


@dataclass(frozen=True)
class Chart:
    """A chart's source table and the SQL expressions that map each row to a data point."""

    name: str
    table: DataFrame
    label: str
    value: str
    low: str = "NULL"
    high: str = "NULL"
    note: str = "NULL"


def write_tables(
    responses: DataFrame,
    waves: DataFrame,
    margins: Margins,
    output: str,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Write each chart's table to ``output/<panel>/<chart>``.

    Returns the data points read back from those tables: wave, ``panel``, ``chart``, ``label`` and ``value``,
    plus the interval bounds ``low`` and ``high`` and a ``note`` for charts that display them.
    """
    spark = responses.sparkSession
    raking_margins = margins.only(*RAKING_VARIABLES)
    cells = materialize(weighting.weighted_cells(responses, raking_margins))
    stats = materialize(weighting.compute_weight_statistics(cells))
    projected = responses.select(*WAVE_KEY, *DEMOGRAPHICS, *ANSWERS)
    weighted = tables.write_table(
        apply_weights(projected, cells, raking_margins, WAVE_KEY),
        output,
        "weighted_interviews",
    )

    def write_panel(panel: str, charts: list[Chart]) -> list[DataFrame]:
        return run_concurrently(
            spark, *[partial(_write_chart, chart, output, panel) for chart in charts]
        )

    def write_model_panels() -> list[DataFrame]:
        fitted_models = modelling.fit_pooled(weighted, settings)
        predictions = fitted_models.predict(weighted)
        heatmap_dfs, model_dfs = run_concurrently(
            spark,
            lambda: write_panel("heatmap", _build_heatmap_charts(predictions, stats)),
            lambda: write_panel(
                "models", _build_model_charts(predictions, fitted_models, stats)
            ),
        )
        return heatmap_dfs + model_dfs

    panels = run_concurrently(
        spark,
        write_model_panels,
        lambda: write_panel("headline", _build_headline_charts(weighted, stats, waves)),
        lambda: write_panel(
            "sampling", _build_sampling_charts(weighted, stats, margins)
        ),
        lambda: write_panel("subgroups", _build_subgroup_charts(weighted)),
        lambda: write_panel(
            "quality", _build_quality_charts(weighted, stats, cells, raking_margins)
        ),
    )
    return reduce(
        DataFrame.unionByName, [chart_df for panel in panels for chart_df in panel]
    )


def _build_headline_charts(
    weighted: DataFrame, stats: DataFrame, waves: DataFrame
) -> list[Chart]:
    comparison = estimation.compare_estimates(stats, waves, "benchmark_rate", WAVE_KEY)
    rates = comparison.withColumn(
        "unweighted_moe", margin_of_error("unweighted", "n_answered")
    ).selectExpr(
        *WAVE_KEY,
        "shift",
        "benchmark_gap",
        """stack(3, 'unweighted', unweighted, unweighted_moe,
                    'weighted', weighted, moe_95,
                    'benchmark', nanvl(benchmark_rate, NULL), NULL) AS (estimate, rate, moe)""",
    )
    return [
        Chart("support", rates, "estimate", "rate", "rate - moe", "rate + moe"),
        Chart(
            "top_worries",
            tabulate.top_answers(weighted, WORRY, TOP_N, WAVE_KEY),
            WORRY,
            "share",
        ),
    ]


def _build_sampling_charts(
    weighted: DataFrame, stats: DataFrame, margins: Margins
) -> list[Chart]:
    bias = calibration.composition_bias(
        weighted, margins.only(*BIAS_PRONE_VARIABLES), WAVE_KEY
    )
    metric_cols = [
        "n",
        "eff_n",
        "efficiency",
        "deff",
        "iters",
        "weight_min",
        "weight_max",
    ]
    diagnostics = stats.withColumn("efficiency", expr("eff_n / n")).unpivot(
        list(WAVE_KEY), metric_cols, "figure", "value"
    )
    return [
        Chart(
            "composition",
            bias,
            _CATEGORY_LABEL,
            "gap",
            note="if(flagged, direction, NULL)",
        ),
        Chart("weights", diagnostics, "figure", "value"),
    ]


def _build_subgroup_charts(weighted: DataFrame) -> list[Chart]:
    cleaned = weighted.withColumn(STRESS, valid_answer(STRESS))
    support = estimation.subgroup_estimates(
        cleaned,
        valid_answer(SUPPORT),
        "weight",
        [*REPORTING_VARIABLES, STRESS],
        WAVE_KEY,
    )
    gap = estimation.overall_gap(
        weighted,
        valid_answer(SUPPORT),
        "weight",
        "income",
        (LOW_INCOME, HIGH_INCOME),
        WAVE_KEY,
    )
    return [
        Chart("income_gap", gap, "'overall'", "gap"),
        Chart("support", support, _CATEGORY_LABEL, "rate", "rate - moe", "rate + moe"),
        Chart(
            "stress_correlation",
            association.pearson(weighted, STRESS, SUPPORT, WAVE_KEY),
            "'pearson'",
            "r",
        ),
    ]


def _build_heatmap_charts(predictions: DataFrame, stats: DataFrame) -> list[Chart]:
    cells = materialize(modelling.estimate_support_by_region_income(predictions, stats))
    matrix = estimation.estimate_matrix(
        cells, [*WAVE_KEY, "region"], "income", INCOME_PREFIXES
    )
    return [
        Chart(
            "region_income",
            cells,
            "concat_ws(' / ', region, income)",
            "predicted",
            "ci_lo",
            "ci_hi",
        ),
        Chart(
            "income_gap",
            matrix.withColumn("gap", expr("low_est - high_est")),
            "region",
            "gap",
        ),
    ]


def _build_model_charts(
    predictions: DataFrame, fitted_models: modelling.FittedModels, stats: DataFrame
) -> list[Chart]:
    counts = metrics.score_counts(
        metrics.label_counts(predictions, SUPPORT), PROBABILITIES, WAVE_KEY
    )
    accuracy = metrics.score_accuracy(counts, [*WAVE_KEY, "model_name"])
    scores = accuracy.unpivot(
        [*WAVE_KEY, "model_name", "n"], ["auc", "brier"], "metric", "value"
    )
    top_features = fitted_models.effects.filter(col("importance_rank") <= TOP_N)
    top_features_array = top_features.agg(
        expr("collect_list((feature, importance, importance_rank, relative_to_top))")
    ).scalar()
    return [
        Chart("accuracy", scores, "concat_ws(' ', model_name, metric)", "value"),
        Chart(
            "importance",
            stats.withColumn("top", top_features_array).select(
                *WAVE_KEY, inline("top")
            ),
            "feature",
            "importance",
        ),
    ]


def _build_quality_charts(
    weighted: DataFrame, stats: DataFrame, cells: DataFrame, margins: Margins
) -> list[Chart]:
    findings = materialize(quality.run_checks(weighted, stats, margins, cells=cells))
    count_cols = ["n_passed", "n_warnings", "n_errors"]
    summary = quality.summarize(findings, stats).unpivot(
        [*WAVE_KEY, "status"], count_cols, "figure", "value"
    )
    issues = findings.filter("severity != 'info'")
    totals = tabulate.category_totals(cells, margins.variables, WAVE_KEY, "weight", "n")
    gaps = calibration.calibration_table(totals, margins, WAVE_KEY)
    final_iterations = get_latest_rows(
        rake_trace(cells.select(*WAVE_KEY, "cell", "n"), margins, WAVE_KEY),
        WAVE_KEY,
        ["sweep"],
    )
    stress_support = association.pearson(
        weighted, STRESS, SUPPORT, WAVE_KEY
    ).withColumn("link", lit("stress_support"))
    confidence_stress = association.spearman_of_ratings(
        weighted, CONFIDENCE, STRESS, WAVE_KEY
    )
    correlations = stress_support.unionByName(
        confidence_stress.withColumn("link", lit("confidence_stress"))
    )
    return [
        Chart(
            "convergence",
            final_iterations,
            "'last_change'",
            "delta",
            note=_build_warning_expr("converged"),
        ),
        Chart(
            "p_values", association.with_significance(correlations), "link", "p_value"
        ),
        Chart("verdict", summary, "figure", "value", note="status"),
        Chart(
            "findings",
            issues,
            "concat_ws(': ', check_name, subject)",
            "measured",
            note="severity",
        ),
        Chart(
            "calibration", gaps, _CATEGORY_LABEL, "gap", note=_build_warning_expr("ok")
        ),
    ]


def _build_warning_expr(pass_condition: str) -> str:
    return f"if({pass_condition}, NULL, 'warning')"


def _write_chart(chart: Chart, output: str, panel: str) -> DataFrame:
    return tables.write_table(chart.table, f"{output}/{panel}", chart.name).selectExpr(
        *WAVE_KEY,
        f"'{panel}' AS panel",
        f"'{chart.name}' AS chart",
        f"{chart.label} AS label",
        f"double({chart.value}) AS value",
        f"double({chart.low}) AS low",
        f"double({chart.high}) AS high",
        f"string({chart.note}) AS note",
    )
