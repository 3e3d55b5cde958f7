"""Queries that select, recode and encode interviews and frame members."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from rakewell.functions import recoding
from rakewell.operators import features
from rakewell.plans import inputs
from rakewell.questionnaire import (
    DEMOGRAPHICS,
    FEATURE_NAMES,
    FEATURES,
    INTERVIEW_KEY,
    LIKERT_CUTS,
    LIKERT_LABELS,
    MEMBER_KEY,
    MID_INCOME,
    SUPPORT,
    WAVE_KEY,
    WORRY,
)
from rakewell.sources.tables import read_table

# Dummy variables for the sampling frame. West and Northeast together form the reference category for region.
FRAME_INDICATORS = (
    "age_35_49",
    "age_50_64",
    "age_65plus",
    "gender_man",
    "educ_some_coll",
    "educ_bach_plus",
    "region_south",
    "region_midwest",
    "income_mid",
    "income_high",
)
SKIPPABLE_FEATURES = (
    "income_mid",
    "income_high",
    "financial_stress",
    "econ_confidence",
)


def domain_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one analysis domain: middle-income respondents in the South who answered the policy question."""
    in_domain = (
        (col("region") == "South") & (col("income") == MID_INCOME) & isnotnull(SUPPORT)
    )
    domain = inputs.responses(spark, data_dir).filter(in_domain)
    return domain.select(
        *INTERVIEW_KEY,
        "age",
        "gender",
        "educ",
        WORRY,
        col(SUPPORT).alias("supports_policy"),
    )


def recode_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode the supplier probability as a five-point Likert label, reverse-coded stress rating and confidence rating."""
    probability = col("support_prob")
    return inputs.responses(spark, data_dir).select(
        *INTERVIEW_KEY,
        recoding.ordinal_level(probability, LIKERT_CUTS).alias("likert_level"),
        recoding.ordinal_bin(probability, LIKERT_CUTS, LIKERT_LABELS).alias(
            "likert_label"
        ),
        recoding.rating_scale(1 - probability, slope=3, offset=2).alias(
            "stress_rating"
        ),
        recoding.rating_scale(probability, slope=3, offset=1).alias(
            "confidence_rating"
        ),
    )


def dummy_encode_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dummy-encode each frame member's demographics and add an intercept. Nulls map to the reference category."""
    features_by_name = dict(zip(FEATURE_NAMES, FEATURES))
    indicators = [
        replace(features_by_name[name], keep_null=False) for name in FRAME_INDICATORS
    ]
    encoded = features.encode(
        read_table(spark, data_dir, "panel_members"), indicators, intercept=True
    )
    return encoded.select(*MEMBER_KEY, "intercept", *FRAME_INDICATORS)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the fifteen model features for each interview, leaving skipped income and ratings null."""
    return features.encode(inputs.responses(spark, data_dir), FEATURES).select(
        *INTERVIEW_KEY, *FEATURE_NAMES
    )


def impute_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the skippable features with per-wave medians."""
    skippable = design_matrix(spark, data_dir).select(
        *INTERVIEW_KEY, *SKIPPABLE_FEATURES
    )
    return features.impute_median(skippable, SKIPPABLE_FEATURES, WAVE_KEY)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, centre and scale all interviews' features using statistics fitted on those with a policy answer."""
    encoded = features.encode(inputs.responses(spark, data_dir), FEATURES)
    feature_stats = features.fit_feature_stats(
        inputs.filter_answered(encoded), FEATURE_NAMES
    )
    return features.standardize(encoded, feature_stats).select(
        *INTERVIEW_KEY, *FEATURE_NAMES
    )


def score_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every frame member's probability of support with each supplied logistic model."""
    models = features.load_linear_scores(
        read_table(spark, data_dir, "score_coefs"), DEMOGRAPHICS
    )
    scored = features.logistic_scores(
        read_table(spark, data_dir, "panel_members"), models
    )
    return scored.select(*MEMBER_KEY, "model_name", "log_odds", "probability")
