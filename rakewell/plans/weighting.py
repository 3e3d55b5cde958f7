"""Queries that compute survey weights and weighting diagnostics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, stddev_samp, when

from rakewell.functions.statistics import Z_95
from rakewell.jobs import weighting
from rakewell.jobs.targets import margins_from_population_counts
from rakewell.operators import calibration, quantiles, raking, tabulate, weights
from rakewell.operators.cell_arrays import RakingRule
from rakewell.plans import inputs
from rakewell.questionnaire import INTERVIEW_KEY, RAKING_VARIABLES, WAVE_KEY
from rakewell.session import materialize, new_scratch_path
from rakewell.sources.tables import read_margins, read_table, table_path, write_table

WEIGHT_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
TRIM_PERCENTS = (0, 1, 2, 5, 10)
NEGLIGIBLE_GAP = 1e-6
MAX_CYCLES = 10
MIN_BOOTSTRAP_ANSWERS = 50
AREA_VARIABLES = ("age", "gender", "educ", "area_id")


def weight_survey(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the weighting job and return every interview's final weight."""
    output = output or new_scratch_path(spark, "weighting")
    survey = weighting.run(
        spark,
        table_path(data_dir, "responses"),
        table_path(data_dir, "pop_targets"),
        output,
    )
    return survey.interviews.select(*INTERVIEW_KEY, "weight")


def weight_stats_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each wave's rounded weighting statistics as JSON and return the unrounded values."""
    cells = weighting.weighted_cells(
        inputs.responses(spark, data_dir), inputs.read_raking_margins(spark, data_dir)
    )
    stats = materialize(weighting.compute_weight_statistics(cells))
    weighting.write_stats_reports(
        stats, output or new_scratch_path(spark, "weight-stats")
    )
    trim_cols = ("n_trimmed", "trim_lo", "trim_hi")
    distribution_cols = ("deff", "eff_n", "weight_min", "weight_max", "weight_std")
    return stats.select(
        *WAVE_KEY,
        "n",
        "iters",
        *trim_cols,
        *distribution_cols,
        "unweighted",
        "weighted",
        "true_pop",
        "moe_95"
    )


def rake_cell_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reusable, untrimmed weights for each wave's observed demographic cells."""
    margins = inputs.read_raking_margins(spark, data_dir)
    cell_counts = (
        inputs.responses(spark, data_dir)
        .groupBy(*WAVE_KEY, *RAKING_VARIABLES)
        .agg(count("*").alias("n"))
    )
    raked = raking.rake_counts(
        cell_counts, margins, WAVE_KEY, columns=["raked", "iters", "converged"]
    )
    return raked.withColumnRenamed("raked", "weight")


def rake_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wave's raking convergence trace: the maximum weight change per iteration."""
    margins = inputs.read_raking_margins(spark, data_dir)
    return raking.rake_trace(
        raking.count_cells(inputs.responses(spark, data_dir), margins, WAVE_KEY),
        margins,
        WAVE_KEY,
    )


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare raw, weighted and target shares for each raked category and flag gaps left by trimming."""
    margins = inputs.read_raking_margins(spark, data_dir)
    cells = raking.rake_cells(
        raking.count_cells(inputs.responses(spark, data_dir), margins, WAVE_KEY),
        margins,
        WAVE_KEY,
    )
    return calibration.calibration_table(
        tabulate.category_totals(cells, RAKING_VARIABLES, WAVE_KEY, "weight", "n"),
        margins,
        WAVE_KEY,
    )


def rake_with_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing income with each wave's median bracket, then rake on all five demographics."""
    margins = read_margins(spark, data_dir)
    imputed = calibration.impute_median_category(
        inputs.responses(spark, data_dir), margins, "income", WAVE_KEY
    )
    return raking.rake(imputed, margins, WAVE_KEY).selectExpr(
        *INTERVIEW_KEY, "income AS income_used", "imputed", "weight"
    )


def rake_pooled_to_areas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Pool all waves and rake to demographic and area totals without trimming.

    Writes the interviews that have a target for every variable, with their weights, and returns the cell weights.
    """
    margins = margins_from_population_counts(
        read_table(spark, data_dir, "population_cells"), AREA_VARIABLES
    )
    interviews = inputs.responses(spark, data_dir).filter(margins.lists_every_value())
    cells = materialize(
        raking.rake_cells(
            raking.count_cells(interviews, margins), margins, rule=RakingRule(trim=0)
        )
    )
    weighted = raking.apply_weights(interviews, cells, margins)
    write_table(
        weighted,
        output or new_scratch_path(spark, "area-weights"),
        weighting.WEIGHTED_TABLE,
    )
    return cells.select(
        col("area_id").cast("long"), "age", "gender", "educ", "n", "weight"
    )


def rake_trim_cycles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rake and trim each wave until calibrated, up to ``MAX_CYCLES``. Write the weights and return diagnostics."""
    margins = inputs.read_raking_margins(spark, data_dir)
    interviews = inputs.responses(spark, data_dir)
    rule = RakingRule(max_cycles=MAX_CYCLES)
    cells = materialize(
        raking.rake_cells(
            raking.count_cells(interviews, margins, WAVE_KEY), margins, WAVE_KEY, rule
        )
    )
    weighted = raking.apply_weights(interviews, cells, margins, WAVE_KEY).select(
        *INTERVIEW_KEY, "weight"
    )
    write_table(
        weighted, output or new_scratch_path(spark, "cycled-weights"), "weights"
    )
    diagnostics = cells.withColumn("calibrated", col("max_gap") < rule.gap_tolerance)
    deff = expr("1 + sum(n * pow(weight - 1, 2)) / sum(n) AS deff")
    return diagnostics.groupBy(
        *WAVE_KEY, "cycles", "first_gap", "max_gap", "calibrated"
    ).agg(deff)


def trim_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wave's design effect, calibration gap and support at five trim levels."""
    margins = inputs.read_raking_margins(spark, data_dir)
    cell_counts = raking.count_cells(
        inputs.responses(spark, data_dir),
        margins,
        WAVE_KEY,
        **weighting.answer_count_aggregates()
    )
    cells = raking.rake_cells(cell_counts, margins, WAVE_KEY)
    max_gap = when(col("max_gap") < NEGLIGIBLE_GAP, 0.0).otherwise(col("max_gap"))
    sensitivity = calibration.trim_sensitivity(cells, margins, TRIM_PERCENTS, WAVE_KEY)
    return sensitivity.withColumn("max_gap", max_gap).withColumnRenamed(
        "rate", "support"
    )


def bootstrap_raked_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each wave's design-effect margin of error with a bootstrap that rakes and trims every replicate."""
    margins = inputs.read_raking_margins(spark, data_dir)
    cells = materialize(
        weighting.weighted_cells(inputs.responses(spark, data_dir), margins)
    )
    replicates = raking.bootstrap_raked_rate(
        cells, margins, WAVE_KEY, MIN_BOOTSTRAP_ANSWERS
    )
    standard_errors = replicates.groupBy(*WAVE_KEY).agg(
        stddev_samp("rate").alias("boot_se")
    )
    estimates = weighting.compute_weight_statistics(cells).selectExpr(
        *WAVE_KEY, "n", "weighted AS support", "moe_95"
    )
    support = col("support")
    bootstrap_moe = Z_95 * col("boot_se")
    return estimates.join(standard_errors, list(WAVE_KEY)).withColumns(
        {"ci_lo": support - bootstrap_moe, "ci_hi": support + bootstrap_moe}
    )


def trim_base_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise and trim the suppliers' design weights in each wave. Invalid weights become null."""
    trimmed = weights.trim_weights(
        inputs.responses(spark, data_dir), weights.valid_weight("base_weight"), WAVE_KEY
    )
    return trimmed.select(*INTERVIEW_KEY, "normalized", "weight", "trimmed")


def weight_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each wave's design weights: distribution, exact percentiles, design effect and effective sample size."""
    interviews = inputs.responses(spark, data_dir)
    stats = weights.describe_weights(
        interviews, weights.valid_weight("base_weight"), WEIGHT_PERCENTILES, WAVE_KEY
    )
    distribution_cols = ("weight_min", "weight_max", "weight_mean", "weight_std")
    return stats.select(
        *WAVE_KEY,
        "n",
        "n_unusable",
        *distribution_cols,
        *WEIGHT_PERCENTILES,
        "deff",
        "eff_n",
        "efficiency"
    )


def approx_trim_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the trim bounds and median of the design weights, per wave and overall (null ``wave_id``)."""
    interviews = inputs.supplier_weighted(spark, data_dir)
    return quantiles.approx_percentiles(
        interviews, "base_weight", WEIGHT_PERCENTILES, "wave_id"
    )
