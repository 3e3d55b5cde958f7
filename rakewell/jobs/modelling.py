"""Modelling job: train policy support models, score all interviews and estimate support in small cells."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, struct

from rakewell.functions.nested import collect_sorted_array
from rakewell.functions.scalars import reported
from rakewell.jobs import weighting
from rakewell.operators import models
from rakewell.operators.estimation import cell_estimates
from rakewell.operators.features import (
    Feature,
    feature_names,
    feature_sources,
    source_codebook,
)
from rakewell.operators.group_models import (
    MIN_TRAINING_ROWS,
    repartition_patterns,
    score_per_group,
)
from rakewell.operators.metrics import score_accuracy, score_counts
from rakewell.operators.model_settings import DEFAULT_SETTINGS, ModelSettings
from rakewell.operators.models import PROBABILITIES, TrainingSet, feature_patterns
from rakewell.operators.sampling import stratified_folds
from rakewell.questionnaire import (
    FEATURE_NAMES,
    FEATURES,
    INCOMES,
    INTERVIEW_KEY,
    SUPPORT,
    WAVE_KEY,
)
from rakewell.session import (
    run_concurrently,
    materialize,
    repartition_for_compute,
    tasks_for_rows,
)
from rakewell.sources import csv_files, documents, files

log = logging.getLogger(__name__)

PREDICTIONS = "predictions"
ESTIMATES = "region_estimates"
RESULTS = "model_results"
SAVED_MODEL = "logistic_model"

_SPLIT_COLUMNS = (*WAVE_KEY, "fold")
_ESTIMATE_COLUMNS = ("observed", "predicted", "ci_lo", "ci_hi")


@dataclass(frozen=True)
class FittedModels:
    """Results of a pooled logistic regression and random forest, or of one logistic regression per ``by`` group.

    ``scored`` holds the predicted probabilities for each feature pattern. ``effects`` holds each
    feature's ``coef``, plus its ``importance`` if a random forest was fitted. ``tasks`` is the number
    of tasks used to evaluate per-group models.
    """

    scored: DataFrame
    effects: DataFrame
    by: Sequence[str] = ()
    tasks: int | None = None

    def predict(self, interviews: DataFrame) -> DataFrame:
        return models.apply_scores(interviews, self.scored, FEATURES, self.by)

    def metrics(self) -> DataFrame:
        """Return unweighted in-sample ``auc`` and ``brier`` for each model and the ensemble, rounded for reporting."""
        group_keys = [*self.by, "model_name"]
        counts = score_counts(
            self.scored, models.probabilities_in(self.scored), self.by, self.tasks
        )
        return score_accuracy(counts, group_keys).select(
            *group_keys, "n", reported("auc"), reported("brier")
        )


def run(
    spark: SparkSession,
    weighted: str,
    output: str,
    per_wave: bool = False,
    table_format: str = "csv",
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    """Fit models on the weighting job's output at ``weighted``, overwriting any previous results.

    Writes predictions, region-by-income estimates and model results, and returns the predictions and
    model results. With ``per_wave``, each wave gets its own logistic regression, cross-validation and
    results document, and no random forest is fitted. Waves with too few rows to train on get null
    probabilities and no document.
    """
    interviews = weighting.load(spark, weighted).interviews
    fit, validate = (
        (fit_per_wave, cross_validate_per_wave)
        if per_wave
        else (fit_pooled, cross_validate_pooled)
    )

    def fit_and_predict() -> tuple[FittedModels, DataFrame]:
        fitted = fit(interviews, settings)
        predictions = fitted.predict(interviews)
        probability_col = PROBABILITIES["logit" if per_wave else "ensemble"]
        estimates = estimate_support_by_region_income(
            predictions, weighting.read_stats_reports(spark, weighted), probability_col
        )
        write_predictions = partial(
            weighting.WRITERS[table_format], predictions, output, PREDICTIONS
        )
        run_concurrently(
            spark, write_predictions, partial(write_estimates, estimates, output)
        )
        return fitted, predictions

    def cross_validate() -> DataFrame:
        cv_metrics = materialize(validate(interviews, settings))
        for model_name, auc in cv_metrics.groupBy("model_name").avg("auc").collect():
            log.info("Cross-validated AUC of %s: %s", model_name, auc)
        return cv_metrics

    (fitted, predictions), cv_metrics = run_concurrently(
        spark, fit_and_predict, cross_validate
    )
    return predictions, write_results(
        fitted.metrics(), fitted.effects, output, cv_metrics, fitted.by
    )


def build_training_set(
    weighted: DataFrame, features: Sequence[Feature] = FEATURES
) -> TrainingSet:
    """Build a training set of labelled feature patterns, pooled across all waves."""
    return TrainingSet.of(
        materialize(feature_patterns(weighted, features, SUPPORT, "weight")),
        feature_names(features),
    )


def fit_pooled(
    weighted: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> FittedModels:
    spark = weighted.sparkSession
    patterns = materialize(feature_patterns(weighted, FEATURES, SUPPORT, "weight"))
    fitted = models.fit_both(TrainingSet.of(patterns, FEATURE_NAMES), settings)
    coefs = models.coefficient_table(spark, fitted["logit"], FEATURE_NAMES)
    effects = coefs.join(
        models.feature_importance(spark, fitted["rf"], FEATURE_NAMES), "feature"
    )
    return FittedModels(
        materialize(
            models.score_patterns(
                repartition_for_compute(patterns, FEATURE_NAMES), fitted
            )
        ),
        effects,
    )


def fit_per_wave(
    weighted: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> FittedModels:
    n_tasks = tasks_for_rows(weighted)
    patterns = feature_patterns(weighted, FEATURES, SUPPORT, "weight", WAVE_KEY).drop(
        "n"
    )
    patterns = repartition_patterns(patterns, FEATURES, WAVE_KEY, n_tasks)
    scored = score_per_group(
        patterns, FEATURE_NAMES, WAVE_KEY, settings=settings, gathered=True
    )
    scored = materialize(scored.drop(*FEATURE_NAMES, "w_pos", "w_neg"))
    return FittedModels(
        scored, scored.select(*WAVE_KEY, inline("effects")), WAVE_KEY, n_tasks
    )


def assign_interview_folds(
    responses: DataFrame,
    features: Sequence[Feature] = (),
    settings: ModelSettings = DEFAULT_SETTINGS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Assign a ``fold`` to each labelled interview, deduplicating to prevent train/test leakage."""
    labelled = responses.filter(col(SUPPORT).isin(0, 1))
    interviews = labelled.select(*INTERVIEW_KEY, SUPPORT, *feature_sources(features))
    codebook = source_codebook(features)
    packed = codebook.pack(interviews)
    with_folds = stratified_folds(
        packed, SUPPORT, INTERVIEW_KEY, settings.folds, settings.seed, by, distinct=True
    )
    return codebook.unpack(with_folds).select(*interviews.columns, "fold")


def cross_validate_pooled(
    responses: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    return models.cross_validate(
        assign_interview_folds(responses, FEATURES, settings),
        FEATURES,
        SUPPORT,
        settings,
    )


def cross_validate_per_wave(
    responses: DataFrame, settings: ModelSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cross-validate each wave, fitting every (wave, fold) pair independently.

    The minimum training size is scaled down so that any wave large enough to model is evaluated on all folds.
    """
    patterns = feature_patterns(
        assign_interview_folds(responses, FEATURES, settings, WAVE_KEY),
        FEATURES,
        SUPPORT,
        by=_SPLIT_COLUMNS,
    )
    n_tasks = tasks_for_rows(responses)
    patterns = repartition_patterns(
        patterns.drop("n", "w_pos", "w_neg"), FEATURES, WAVE_KEY, n_tasks
    )
    splits = models.hold_out_folds(patterns, FEATURE_NAMES, settings.folds, WAVE_KEY)
    min_rows = MIN_TRAINING_ROWS * (settings.folds - 1) // settings.folds
    scored = score_per_group(
        splits, FEATURE_NAMES, _SPLIT_COLUMNS, min_rows, settings, gathered=True
    )
    return models.held_out_auc(scored, WAVE_KEY, n_tasks)


def save_and_reload(
    spark: SparkSession, model: PipelineModel, output: str
) -> PipelineModel:
    """Save a pipeline model, including its imputation medians and scaling, under ``output`` and reload it."""
    path = files.output_path(spark, output, SAVED_MODEL)
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def estimate_support_by_region_income(
    predictions: DataFrame,
    design_effects: DataFrame,
    probability_col: str = PROBABILITIES["ensemble"],
) -> DataFrame:
    """Compute observed and predicted support by modelled wave, region and income group in ``INCOMES``."""
    labelled = predictions.filter(
        col(SUPPORT).isin(0, 1) & col("income").isin(*INCOMES)
    )
    complete_cases = labelled.dropna(subset=["region", probability_col])
    cell_cols = ["region", "income"]
    return cell_estimates(
        complete_cases,
        cell_cols,
        SUPPORT,
        probability_col,
        "weight",
        WAVE_KEY,
        design_effects=design_effects,
    )


def write_estimates(estimates: DataFrame, output: str) -> DataFrame:
    rounded = estimates.withColumns(
        {name: reported(name) for name in _ESTIMATE_COLUMNS}
    )
    return csv_files.write_csv(rounded, output, ESTIMATES)


def read_estimates(spark: SparkSession, output: str) -> DataFrame:
    estimate_fields = ", ".join(f"{name} double" for name in _ESTIMATE_COLUMNS)
    schema = (
        f"wave_id bigint, region string, income string, n bigint, {estimate_fields}"
    )
    return csv_files.read_csv(spark, f"{output}/{ESTIMATES}", schema)


def write_results(
    metrics: DataFrame,
    effects: DataFrame,
    output: str,
    cv_metrics: DataFrame | None = None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Write one JSON document per fit with model metrics, coefficients and any random forest importances.

    Entries for all sections are unioned and collected in a single aggregation. Each document has only
    a few dozen entries.
    """
    section_dfs = [
        metrics.selectExpr(*by, "n", "(model_name, (auc, brier)) AS metric"),
        effects.selectExpr(*by, "(feature, coef, exp(coef) AS odds_ratio) AS logit"),
    ]
    aggregates = {
        "n": F.max("n"),
        "metrics": F.expr("map_from_entries(sort_array(collect_list(metric)))"),
        "logit_coefs": collect_sorted_array(
            col("logit"), F.expr("(-logit.coef, logit.feature)")
        ),
    }
    if "importance" in effects.columns:
        section_dfs.append(effects.selectExpr(*by, "(feature, importance) AS forest"))
        aggregates["feature_importance"] = collect_sorted_array(
            col("forest"), F.expr("(-forest.importance, forest.feature)")
        )
    if cv_metrics is not None:
        summary = struct(reported("mean_auc"), reported("std_auc"))
        section_dfs.append(
            cv_metrics.select(*by, struct("model_name", summary).alias("validation"))
        )
        aggregates["cross_validation"] = F.expr(
            "map_from_entries(sort_array(collect_set(validation)))"
        )
    entries = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )
    results = entries.groupBy(*by).agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    )
    return documents.write_reports(results.dropna(subset="n"), output, RESULTS)
