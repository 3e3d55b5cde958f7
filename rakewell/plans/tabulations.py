"""Queries that compute descriptive statistics for interviews: counts, shares, means and correlations."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    when,
)

from rakewell.functions.nested import explode_structs, make_struct
from rakewell.functions.scalars import round_even
from rakewell.operators import association, calibration, estimation, tabulate
from rakewell.operators.joins import join_lookup
from rakewell.plans import inputs
from rakewell.questionnaire import (
    ANSWERS,
    BIAS_PRONE_VARIABLES,
    CONFIDENCE,
    DEMOGRAPHICS,
    INCOMES,
    LIKERT,
    RANGES,
    STRESS,
    SUPPORT,
    WAVE_KEY,
    WORRY,
    valid_answer,
)
from rakewell.sources.tables import read_margins, read_table

TOP_WORRIES = 8
P_VALUE_PLACES = 6
NEGLIGIBLE_P_VALUE = 1e-300


def fieldwork_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each registered wave: rows, distinct interviews versus target, raw support and missing income."""
    support = valid_answer(SUPPORT)
    count_exprs = {
        "n_rows": count("*"),
        "n_interviews": count_distinct("respondent_id"),
        "n_answered": count(support),
        "n_support": count_if(support == 1),
        "n_without_income": count_if(isnull("income")),
    }
    wave_counts = (
        inputs.responses(spark, data_dir)
        .groupBy(*WAVE_KEY)
        .agg(*[expr.alias(name) for name, expr in count_exprs.items()])
    )
    waves = (
        read_table(spark, data_dir, "waves")
        .join(wave_counts, list(WAVE_KEY), "left")
        .fillna(0, list(count_exprs))
    )
    return waves.selectExpr(
        *WAVE_KEY,
        "n_rows",
        "n_interviews",
        "n_answered",
        "n_support",
        "try_divide(n_support, n_answered) AS support_rate",
        "try_divide(n_without_income, n_rows) AS income_missing_rate",
        "n_interviews >= target_n AS target_met",
    )


def answer_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each observed demographic and answer value per wave."""
    return tabulate.frequencies(
        inputs.responses(spark, data_dir), [*DEMOGRAPHICS, *ANSWERS], WAVE_KEY
    )


def top_worries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each study's top eight worries, including write-ins, with frequencies relative to the top answer."""
    worry_counts = (
        inputs.responses(spark, data_dir)
        .groupBy(*WAVE_KEY, col(WORRY).alias("worry"))
        .count()
    )
    by_study = join_lookup(
        worry_counts,
        read_table(spark, data_dir, "waves").select(*WAVE_KEY, "study_id"),
        WAVE_KEY,
        "inner",
    )
    top_answers = tabulate.top_answers(
        by_study, "worry", TOP_WORRIES, ["study_id"], "count"
    )
    return top_answers.selectExpr(
        "study_id", "rank AS worry_rank", "worry", "n", "share", "relative_to_top"
    )


def weighted_item_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute unweighted and supplier-weighted means of the numeric answers per wave, overall and by region."""
    items = {name: valid_answer(name) for name in RANGES}
    means = tabulate.item_means(
        inputs.supplier_weighted(spark, data_dir),
        items,
        "base_weight",
        "region",
        WAVE_KEY,
    )
    return means.select(
        *WAVE_KEY, "item", "is_total", "region", "n", "raw_mean", "weighted_mean"
    )


def weighted_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each wave's banner tables: supplier-weighted crosstabs of three questions by demographic group."""
    interviews = inputs.supplier_weighted(spark, data_dir)
    return estimation.weighted_crosstab(
        interviews, DEMOGRAPHICS, [LIKERT, STRESS, CONFIDENCE], "base_weight", WAVE_KEY
    )


def composition_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wave's unweighted composition with the population and flag over- and under-represented groups."""
    margins = read_margins(spark, data_dir).only(*BIAS_PRONE_VARIABLES)
    return calibration.composition_bias(
        inputs.responses(spark, data_dir), margins, WAVE_KEY
    )


def cell_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each wave's full region-by-income grid and flag cells that meet the minimum reporting size."""
    incomes = list(read_margins(spark, data_dir).shares["income"])
    grid = tabulate.cell_grid(
        inputs.responses(spark, data_dir), "region", "income", incomes, WAVE_KEY
    )
    return grid.withColumn("reportable", col("n") >= estimation.MIN_CELL_ROWS)


def approx_panel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the distinct count of people interviewed per demographic group to detect panel overuse."""
    interviews = inputs.responses(spark, data_dir).withColumn("all", lit("all"))
    reach = tabulate.approx_reach(interviews, "person_id", [*DEMOGRAPHICS, "all"])
    return reach.withColumn("rows_per_person", F.expr("n_rows / n_people"))


def pearson_stress_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation of financial stress and support per wave, with its p-value."""
    return _with_rounded_significance(
        association.pearson(
            inputs.responses(spark, data_dir), STRESS, SUPPORT, WAVE_KEY
        )
    )


def spearman_confidence_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Spearman correlation of confidence and stress per wave, with its unrounded p-value."""
    correlations = association.spearman_of_ratings(
        inputs.responses(spark, data_dir), CONFIDENCE, STRESS, WAVE_KEY
    )
    p_value = when(col("p_value") < NEGLIGIBLE_P_VALUE, 0.0).otherwise(col("p_value"))
    return (
        association.with_significance(correlations)
        .withColumn("p_value", p_value)
        .withColumnRenamed("r", "rho")
    )


def spearman_item_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact pairwise Spearman correlations and p-values for the four numeric items across all waves."""
    pairs = list(combinations([*RANGES, "support_prob"], 2))
    key_cols = ["item_a", "item_b"]
    pair_structs = [
        make_struct(
            item_a=a, item_b=b, x=col(a).cast("double"), y=col(b).cast("double")
        )
        for a, b in pairs
    ]
    correlations = association.spearman(
        inputs.responses(spark, data_dir).select(explode_structs(pair_structs)),
        "x",
        "y",
        key_cols,
    )
    all_pairs = spark.tvf.inline(
        array(*[make_struct(item_a=a, item_b=b) for a, b in pairs])
    )
    return _with_rounded_significance(
        all_pairs.join(correlations, key_cols, "left").fillna(0, "n")
    ).withColumnRenamed("r", "rho")


def stress_support_given_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of stress and support per wave, before and after controlling for income."""
    valid_income_interviews = inputs.responses(spark, data_dir).filter(
        col("income").isin(*INCOMES)
    )
    return association.partial_correlation(
        valid_income_interviews,
        valid_answer(STRESS),
        valid_answer(SUPPORT),
        "income",
        WAVE_KEY,
    )


def _with_rounded_significance(correlations: DataFrame) -> DataFrame:
    return association.with_significance(correlations).withColumn(
        "p_value", round_even("p_value", P_VALUE_PLACES)
    )
