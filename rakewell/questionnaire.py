"""Questionnaire and sample design definitions: the columns and category levels used by the jobs."""

from pyspark.sql import Column

from rakewell.functions.scalars import null_if_out_of_range
from rakewell.operators.features import Feature
from rakewell.operators.quality import ExpectedCorrelation

WAVE_KEY = ("wave_id",)
INTERVIEW_KEY = ("wave_id", "respondent_id")
MEMBER_KEY = ("person_id",)

DEMOGRAPHICS = ("age", "gender", "educ", "region", "income")
# Income is missing too often to rake on without imputation.
RAKING_VARIABLES = ("age", "gender", "educ", "region")
REPORTING_VARIABLES = ("age", "educ", "income", "region")
# Demographics with known selection bias in opt-in panels.
BIAS_PRONE_VARIABLES = ("age", "educ", "income")

LIKERT = "q1_policy_likert"
SUPPORT = "q1_support_binary"
WORRY = "q2_worry"
STRESS = "q3_financial_stress"
CONFIDENCE = "q4_econ_confidence"
ANSWERS = (LIKERT, SUPPORT, WORRY, STRESS, CONFIDENCE)

# Valid code ranges for the numeric answers (inclusive).
RANGES = {SUPPORT: (0, 1), STRESS: (1, 5), CONFIDENCE: (1, 5)}
KEY_COLUMNS = (*DEMOGRAPHICS, *RANGES)

# Income brackets in ascending order. The middle label has an en dash.
INCOMES = LOW_INCOME, MID_INCOME, HIGH_INCOME = ("Under $40k", "$40k–$80k", "Over $80k")
INCOME_PREFIXES = {LOW_INCOME: "low", MID_INCOME: "mid", HIGH_INCOME: "high"}

# Five-point Likert labels and the support probability thresholds between them.
LIKERT_LABELS = (
    "Strongly oppose",
    "Somewhat oppose",
    "Neither",
    "Somewhat support",
    "Strongly support",
)
LIKERT_CUTS = (0.18, 0.38, 0.58, 0.78)

# Stress should correlate positively with support and negatively with confidence.
EXPECTED_CORRELATIONS = {
    "stress_support": ExpectedCorrelation(STRESS, SUPPORT, "pearson", sign=1),
    "confidence_stress": ExpectedCorrelation(CONFIDENCE, STRESS, "spearman", sign=-1),
}

# Panel member selection probability: a base rate and multipliers by demographic level.
SELECTION_RATE = 0.04
SELECTION_MULTIPLIERS = {
    "age": {"18-34": 3.5, "35-49": 1.8, "65+": 0.5},
    "educ": {"No college": 0.6, "Bachelor+": 2.0},
    "income": {LOW_INCOME: 0.5, HIGH_INCOME: 2.2},
}

# Model features. Each demographic's first level is the reference category.
DEMOGRAPHIC_FEATURES = (
    Feature("age_35_49", "age", "35-49"),
    Feature("age_50_64", "age", "50-64"),
    Feature("age_65plus", "age", "65+"),
    Feature("gender_man", "gender", "Man"),
    Feature("educ_some_coll", "educ", "Some college"),
    Feature("educ_bach_plus", "educ", "Bachelor+"),
    Feature("region_midwest", "region", "Midwest"),
    Feature("region_south", "region", "South"),
    Feature("region_west", "region", "West"),
    Feature("income_mid", "income", MID_INCOME, keep_null=True),
    Feature("income_high", "income", HIGH_INCOME, keep_null=True),
)
FEATURES = (
    *DEMOGRAPHIC_FEATURES,
    Feature("financial_stress", STRESS),
    Feature("econ_confidence", CONFIDENCE),
    Feature("worry_wages", WORRY, "Wages not keeping up"),
    Feature("worry_jobs", WORRY, "Job loss / automation"),
)
FEATURE_NAMES = tuple(feature.name for feature in FEATURES)


def valid_answer(answer_col: str) -> Column:
    """Return a numeric answer column with out-of-range codes replaced by null."""
    return null_if_out_of_range(answer_col, *RANGES[answer_col])
