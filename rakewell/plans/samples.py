"""Queries that sample from the frame and split rows at random. All are deterministic for a given seed."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, count_if, expr, lit

from rakewell.functions.randomness import DEFAULT_SEED
from rakewell.functions.statistics import weighted_mean
from rakewell.jobs import sampling as sampling_job
from rakewell.jobs.modelling import assign_interview_folds
from rakewell.jobs.targets import margins_from_population_counts
from rakewell.operators import sampling
from rakewell.operators.calibration import impute_median_category
from rakewell.operators.features import load_linear_scores, logistic_scores
from rakewell.operators.model_settings import ModelSettings
from rakewell.operators.raking import rake_counts
from rakewell.operators.ranking import assign_ids
from rakewell.plans import inputs
from rakewell.questionnaire import DEMOGRAPHICS, MEMBER_KEY, RAKING_VARIABLES, SUPPORT
from rakewell.session import materialize, new_scratch_path
from rakewell.sources.tables import read_margins, read_table, table_path

MEMBERS_PER_INVITATION = 25
BALLOT_SHARES = {"A": 0.5, "B": 0.3, "C": 0.2}
INCOME_HOLD_OUT = 0.08


def draw_panel_sample(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the sampling job and return the sample with its assigned IDs."""
    output = output or new_scratch_path(spark, "sample")
    return sampling_job.run(
        spark,
        table_path(data_dir, "panel_members"),
        table_path(data_dir, "pop_targets"),
        output,
    )


def inclusion_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each frame member's selection probability from a base rate and demographic multipliers."""
    members = read_table(spark, data_dir, "panel_members")
    return sampling_job.with_selection_probability(members).select(
        *MEMBER_KEY, "sel_prob"
    )


def poisson_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag an unequal-probability sample of the frame, with one independent Bernoulli trial per member."""
    return sampling.poisson_sample(
        inclusion_probabilities(spark, data_dir), "sel_prob", MEMBER_KEY, seed
    )


def exact_sample(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Flag a fixed-size simple random sample of one in 25 members, rounded up."""
    members = read_table(spark, data_dir, "panel_members").select(*MEMBER_KEY)
    sampler = sampling.QuotaSampler(members, MEMBER_KEY, seed=seed)
    flagged = sampler.fill(lit(_invitation_count(sampler.frame_rows())))
    return flagged.selectExpr(*MEMBER_KEY, "quota AS sample_size", "selected")


def quota_sample(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Flag members to invite to the next wave using population quotas, and write the cells with a shortfall."""
    members = read_table(spark, data_dir, "panel_members")
    margins = inputs.read_raking_margins(spark, data_dir)
    output = output or new_scratch_path(spark, "quotas")
    flagged = sampling_job.select_quota_sample(
        members, margins, _invitation_count, output, seed
    )
    return flagged.select(*MEMBER_KEY, "quota", "available", "selected")


def split_ballot(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign every frame member to a questionnaire version."""
    members = read_table(spark, data_dir, "panel_members").select(*MEMBER_KEY)
    return sampling.assign_category(members, "ballot", BALLOT_SHARES, MEMBER_KEY, seed)


def mask_income(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Mask a fraction of the frame's non-null incomes as a holdout set for evaluating imputation."""
    members = read_table(spark, data_dir, "panel_members").select(*MEMBER_KEY, "income")
    return sampling.mask_values(members, "income", INCOME_HOLD_OUT, MEMBER_KEY, seed)


def imputation_holdout(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute masked incomes with the area's median bracket and return the confusion matrix.

    Members whose income is not a target category are excluded, as they have no bracket to evaluate or impute from.
    """
    margins = read_margins(spark, data_dir).only("income")
    members = read_table(spark, data_dir, "panel_members").filter(
        margins.lists_every_value()
    )
    masked = sampling.mask_values(members, "income", INCOME_HOLD_OUT, MEMBER_KEY, seed)
    imputation_input = masked.selectExpr(
        "area_id", "masked", "income AS true_income", "masked_income AS income"
    )
    imputed = impute_median_category(
        imputation_input, margins, "income", ["area_id"]
    ).filter("masked")
    counts = imputed.groupBy("true_income", col("income").alias("imputed_income")).agg(
        count("*").alias("n")
    )
    return counts.withColumn(
        "share", expr("n / sum(n) OVER (PARTITION BY true_income)")
    )


def bias_recovery(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Measure how much selection bias raking removes, using a known ground truth.

    Each pretrained model scores the full frame to give a ``true_rate``. The unequal-probability sample
    is raked to margins computed from frame members whose values are all target categories, and its
    rate is compared with ``true_rate`` before and after raking.
    """
    has_target_categories = inputs.read_raking_margins(
        spark, data_dir
    ).lists_every_value()
    members = sampling_job.with_selection_probability(
        read_table(spark, data_dir, "panel_members")
    )
    cell_counts = materialize(
        sampling.poisson_sample(members, "sel_prob", MEMBER_KEY, seed)
        .groupBy(*DEMOGRAPHICS)
        .agg(count("*").alias("persons"), count_if("selected").alias("n"))
    )
    raked = rake_counts(
        cell_counts.filter("n > 0"),
        margins_from_population_counts(
            cell_counts.filter(has_target_categories), RAKING_VARIABLES
        ),
    )
    models = load_linear_scores(
        read_table(spark, data_dir, "score_coefs"), DEMOGRAPHICS
    )
    scored = logistic_scores(
        raked.unionByName(cell_counts.filter("n = 0"), allowMissingColumns=True), models
    )
    rates = scored.groupBy("model_name").agg(
        F.sum("n").alias("n_sampled"),
        weighted_mean("probability", "persons").alias("true_rate"),
        weighted_mean("probability", "n").alias("unweighted"),
        weighted_mean("probability", expr("n * weight")).alias("weighted"),
    )
    return rates.selectExpr(
        "*",
        "unweighted - true_rate AS bias_before",
        "weighted - true_rate AS bias_after",
    )


def stratified_folds(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Assign deduplicated, labelled interviews to five folds, stratified by label."""
    fold_assignments = assign_interview_folds(
        inputs.responses(spark, data_dir), settings=ModelSettings(seed=seed)
    )
    return fold_assignments.withColumnRenamed(SUPPORT, "label")


def assign_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive respondent IDs to all frame members, ordered by area (nulls last) and member key."""
    members = read_table(spark, data_dir, "panel_members").select(
        *MEMBER_KEY, "area_id"
    )
    return assign_ids(
        members, [asc_nulls_last("area_id"), *MEMBER_KEY], "respondent_id"
    ).drop("area_id")


def _invitation_count(n_members: int) -> int:
    return math.ceil(n_members / MEMBERS_PER_INVITATION)
