"""Queries that train support models and evaluate scores."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from rakewell.jobs import modelling, weighting
from rakewell.operators import group_models, metrics, models
from rakewell.operators.estimation import poststratify
from rakewell.operators.features import encode
from rakewell.operators.model_settings import DEFAULT_SETTINGS, ModelSettings
from rakewell.operators.raking import rake
from rakewell.operators.tabulate import melt
from rakewell.plans import inputs
from rakewell.questionnaire import (
    DEMOGRAPHIC_FEATURES,
    DEMOGRAPHICS,
    FEATURE_NAMES,
    FEATURES,
    INTERVIEW_KEY,
    MEMBER_KEY,
    SUPPORT,
    WAVE_KEY,
)
from rakewell.session import materialize, new_scratch_path
from rakewell.sources.tables import read_table, table_path

TOP_FEATURES = 8
TRAINING_CUTOFF = datetime(2025, 7, 1, tzinfo=UTC)
SUPPLIER_SCORES = {name: name for name in ("score_a", "score_b", "ensemble")}


def model_survey(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run the weighting and modelling jobs and return the predicted probabilities for each interview."""
    predictions, _ = _weight_and_model(
        spark, data_dir, output, per_wave=False, settings=settings
    )
    return predictions.select(*INTERVIEW_KEY, "weight", *models.PROBABILITIES.values())


def wave_model_accuracy(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the modelling job, fitting a logistic model for each wave with at least 50 answers and both classes.

    Returns each wave's in-sample and cross-validated metrics from the written results, along with
    the feature that has the largest absolute coefficient.
    """
    _, results = _weight_and_model(spark, data_dir, output, per_wave=True)
    return results.selectExpr(
        *WAVE_KEY,
        "n",
        "metrics.logit.auc AS auc",
        "metrics.logit.brier AS brier",
        "cross_validation.logit.mean_auc AS cv_mean_auc",
        "cross_validation.logit.std_auc AS cv_std_auc",
        "array_max(transform(logit_coefs, c -> (abs(c.coef), c.feature AS feature))).feature AS top_feature",
    )


def model_results_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return in-sample AUC and Brier score for both models and their ensemble, and write them with feature effects."""
    pooled_models = modelling.fit_pooled(inputs.raked_responses(spark, data_dir))
    model_metrics = materialize(pooled_models.metrics())
    modelling.write_results(
        model_metrics,
        pooled_models.effects,
        output or new_scratch_path(spark, "model-results"),
    )
    return model_metrics


def region_income_estimates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return observed and predicted support by wave, region and income, and write it as CSV."""
    output = output or new_scratch_path(spark, "cell-estimates")
    survey = weighting.weight_survey(
        inputs.responses(spark, data_dir), inputs.read_raking_margins(spark, data_dir)
    )
    published_stats = weighting.write_stats_reports(survey.stats, output)
    predictions = modelling.fit_pooled(survey.interviews).predict(survey.interviews)
    estimates = materialize(
        modelling.estimate_support_by_region_income(predictions, published_stats)
    )
    modelling.write_estimates(estimates, output)
    return estimates


def logit_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a survey-weighted logistic model of support fitted on all waves."""
    model = models.fit_logistic(
        modelling.build_training_set(inputs.raked_responses(spark, data_dir))
    )
    return models.coefficient_table(spark, model, FEATURE_NAMES)


def forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank features by importance in a survey-weighted random forest fitted on all waves."""
    model = models.fit_forest(
        modelling.build_training_set(inputs.raked_responses(spark, data_dir))
    )
    ranked = models.feature_importance(spark, model, FEATURE_NAMES)
    return ranked.withColumn("top_eight", col("importance_rank") <= TOP_FEATURES)


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' held-out AUC from stratified five-fold cross-validation on deduplicated interviews."""
    fold_metrics = modelling.cross_validate_pooled(inputs.responses(spark, data_dir))
    n_total = F.sum("n_test").over(Window.partitionBy("model_name")).alias("n_total")
    return fold_metrics.select(
        "model_name", "fold", n_total, "n_test", "auc", "mean_auc", "std_auc"
    )


def logit_per_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a weighted logistic model per wave to compare predictors of support across waves."""
    patterns = models.feature_patterns(
        inputs.raked_responses(spark, data_dir), FEATURES, SUPPORT, "weight", WAVE_KEY
    )
    return group_models.logistic_per_group(
        materialize(patterns), FEATURE_NAMES, WAVE_KEY
    )


def score_later_interviews(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF,
) -> DataFrame:
    """Train and save the logistic model on interviews received before ``cutoff``, and score the rest with it."""
    output = output or new_scratch_path(spark, "model")
    interviews = inputs.responses(spark, data_dir)
    is_before_cutoff = col("received_at") < cutoff
    training_set = modelling.build_training_set(
        rake(
            interviews.filter(is_before_cutoff),
            inputs.read_raking_margins(spark, data_dir),
            WAVE_KEY,
        )
    )
    model = modelling.save_and_reload(spark, models.fit_logistic(training_set), output)
    scoring_set = encode(interviews.filter(~is_before_cutoff), FEATURES).select(
        *INTERVIEW_KEY, *FEATURE_NAMES
    )
    return models.predict_proba(scoring_set, model, "probability").select(
        *INTERVIEW_KEY, "probability"
    )


def poststratified_model_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model support from demographics, score each population cell, and poststratify by area and income."""
    model = models.fit_logistic(
        modelling.build_training_set(
            inputs.raked_responses(spark, data_dir), DEMOGRAPHIC_FEATURES
        )
    )
    population = encode(
        read_table(spark, data_dir, "population_cells"), DEMOGRAPHIC_FEATURES
    )
    estimates = poststratify(
        models.predict_proba(population, model, "rate"),
        "rate",
        "persons",
        ["area_id", "income"],
    )
    return estimates.selectExpr("area_id", "income", "persons", "rate AS predicted")


def score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the two supplier scores and their ensemble against answers from all waves."""
    label_counts = metrics.label_counts(inputs.responses(spark, data_dir), SUPPORT)
    member_counts = label_counts.groupBy(*MEMBER_KEY).agg(
        expr("sum(n_pos) AS n_pos"), expr("sum(n_neg) AS n_neg")
    )
    # Both sides have one row per person, so the join needs no skew detection.
    score_counts = metrics.score_counts(
        member_counts.join(
            inputs.read_supplier_scores(spark, data_dir), list(MEMBER_KEY)
        ),
        SUPPLIER_SCORES,
    )
    model_metrics = metrics.score_accuracy(score_counts, ["model_name"]).select(
        "model_name", "n_pos", "n_neg", "auc"
    )
    all_models = spark.tvf.explode(lit(list(SUPPLIER_SCORES))).toDF("model_name")
    return all_models.join(model_metrics, "model_name", "left").fillna(
        0, ["n_pos", "n_neg"]
    )


def score_accuracy_by_wave(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate supplier scores per wave: mean prediction versus observed rate, Brier score and AUC."""
    scored = inputs.join_supplier_scores(
        metrics.label_counts(inputs.responses(spark, data_dir), SUPPORT), data_dir
    )
    score_counts = metrics.score_counts(scored, SUPPLIER_SCORES, WAVE_KEY)
    return metrics.score_accuracy(score_counts, [*WAVE_KEY, "model_name"]).drop(
        "n_pos", "n_neg"
    )


def approx_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the AUC of the suppliers' support probability per demographic group, to within 0.002."""
    label_counts = metrics.label_counts(
        inputs.responses(spark, data_dir).filter("support_prob BETWEEN 0 AND 1"),
        SUPPORT,
    )
    unpivoted = melt(
        label_counts,
        DEMOGRAPHICS,
        ["n_pos", "n_neg", col("support_prob").alias("score")],
    )
    return metrics.approx_auc(
        unpivoted.dropna(subset="category"), ["var_name", "category"]
    )


def _weight_and_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    per_wave: bool,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> tuple[DataFrame, DataFrame]:
    output = output or new_scratch_path(spark, "modelling")
    responses_path = table_path(data_dir, "responses")
    targets_path = table_path(data_dir, "pop_targets")
    weighting.run(
        spark,
        responses_path,
        targets_path,
        f"{output}/weighting",
        table_format="parquet",
    )
    return modelling.run(
        spark, f"{output}/weighting", f"{output}/modelling", per_wave, settings=settings
    )
