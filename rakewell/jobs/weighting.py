"""Weighting job: rake and trim the weights for each wave, and write the weighted table and its statistics."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from rakewell.functions.scalars import is_finite
from rakewell.functions.statistics import effective_n, margin_of_error
from rakewell.operators.cell_arrays import RakingRule
from rakewell.operators.margins import Margins
from rakewell.operators.raking import (
    DEFAULT_RULE,
    apply_weights,
    count_cells,
    rake_cells,
)
from rakewell.operators.weights import is_trimmed
from rakewell.questionnaire import RAKING_VARIABLES, SUPPORT, WAVE_KEY, valid_answer
from rakewell.session import run_concurrently, materialize
from rakewell.sources import csv_files, documents, files, tables

log = logging.getLogger(__name__)

WEIGHTED_TABLE = "weighted_survey"
STATS_REPORTS = "weight_stats"
EXACT_STATS = "weight_stats_exact"
UNCONVERGED = "unconverged_waves"

WRITERS = {"csv": csv_files.write_csv, "parquet": tables.write_table}
# Input without a wave_id column is treated as a single wave with this ID.
DEFAULT_WAVE_ID = 1


@dataclass(frozen=True)
class WeightedSurvey:
    """Interviews with a ``weight`` column, and one row of unrounded statistics per wave."""

    interviews: DataFrame
    stats: DataFrame


def run(
    spark: SparkSession,
    responses: str,
    targets: str,
    output: str,
    table_format: str = "csv",
    rule: RakingRule = DEFAULT_RULE,
) -> WeightedSurvey:
    """Weight the interviews at ``responses`` to the margins at ``targets``, overwriting any previous output.

    CSV is the client delivery format. Parquet is faster if only downstream jobs read the table.
    Waves that do not converge are reported and logged, and keep the weights from the last iteration.
    """
    survey = weight_survey(
        read_interviews(spark, responses), read_raking_margins(spark, targets), rule
    )
    return write(survey, output, table_format)


def write(survey: WeightedSurvey, output: str, table_format: str) -> WeightedSurvey:
    """Write the weighted interviews and statistics, and return the survey with its statistics read from storage."""
    spark = survey.stats.sparkSession
    write_interviews = partial(
        WRITERS[table_format], survey.interviews, output, WEIGHTED_TABLE
    )

    def write_statistics() -> DataFrame:
        stats = tables.write_table(survey.stats, output, EXACT_STATS)
        write_stats_reports(stats, output)
        unconverged = stats.filter("NOT converged").select(*WAVE_KEY, "n", "iters")
        if n_unconverged := documents.write_reports(
            unconverged, output, UNCONVERGED
        ).count():
            log.warning(
                "Raking did not converge in %d waves; see %s/%s",
                n_unconverged,
                output,
                UNCONVERGED,
            )
        return stats

    _, stats = run_concurrently(spark, write_interviews, write_statistics)
    return WeightedSurvey(survey.interviews, stats)


def load(spark: SparkSession, output: str) -> WeightedSurvey:
    """Load the weighted survey that ``run`` wrote under ``output``."""
    path = f"{output}/{WEIGHTED_TABLE}"
    interviews = (
        spark.read.parquet(path)
        if files.contains_parquet(spark, path)
        else read_interviews(spark, path)
    )
    return WeightedSurvey(interviews, spark.read.parquet(f"{output}/{EXACT_STATS}"))


def read_interviews(spark: SparkSession, path: str) -> DataFrame:
    """Read interviews from Parquet or from CSV with a header, using the declared schema."""
    if files.contains_parquet(spark, path):
        return tables.read_parquet(spark, path, "responses")
    interviews = csv_files.read_declared_csv(
        spark, path, tables.SCHEMAS["responses"] | {"weight": "double"}
    )
    if "wave_id" not in interviews.columns:
        interviews = interviews.withColumn("wave_id", lit(DEFAULT_WAVE_ID).cast("long"))
    return interviews


def read_target_table(spark: SparkSession, path: str) -> DataFrame:
    """Read population margins in long format from Parquet or from a nested JSON document."""
    if files.contains_parquet(spark, path):
        return tables.read_parquet(spark, path, "pop_targets")
    return documents.read_targets(spark, path)


def read_raking_margins(spark: SparkSession, path: str) -> Margins:
    """Read the margins for the raking variables from ``path``, preserving the source order."""
    margins = Margins.from_table(read_target_table(spark, path))
    return margins.only(
        *[variable for variable in margins.variables if variable in RAKING_VARIABLES]
    )


def weight_survey(
    responses: DataFrame, margins: Margins, rule: RakingRule = DEFAULT_RULE
) -> WeightedSurvey:
    """Rake and trim each wave once, reusing the result for both the weights and the statistics."""
    cells = materialize(weighted_cells(responses, margins, rule))
    return WeightedSurvey(
        apply_weights(responses, cells, margins, WAVE_KEY),
        compute_weight_statistics(cells),
    )


def answer_count_aggregates() -> dict[str, Column]:
    """Return aggregate expressions that count valid and positive answers to the policy support question."""
    support = valid_answer(SUPPORT)
    return {"n_answered": count(support), "n_positive": count_if(support == 1)}


def compute_cell_totals(responses: DataFrame, margins: Margins) -> DataFrame:
    """Compute the totals per wave and cell that ``compute_weight_statistics`` needs.

    The totals are additive across batches.
    """
    probability = when(is_finite("support_prob"), col("support_prob"))
    aggregates = answer_count_aggregates() | {
        "n_probabilities": count(probability),
        "sum_probabilities": F.sum(probability),
    }
    return count_cells(responses, margins, WAVE_KEY, **aggregates)


def weighted_cells(
    responses: DataFrame, margins: Margins, rule: RakingRule = DEFAULT_RULE
) -> DataFrame:
    """Return the cells from ``compute_cell_totals`` with raked and trimmed weights."""
    return rake_cells(
        compute_cell_totals(responses, margins),
        margins,
        WAVE_KEY,
        rule,
        with_factors=True,
    )


def compute_weight_statistics(cells: DataFrame) -> DataFrame:
    """Compute per-wave statistics from the output of ``weighted_cells``.

    Covers raking iterations, trimming, design effect, weight dispersion and the overall support estimate.
    ``true_pop`` is the mean of the supplier-provided probabilities, used as a benchmark for the estimate.
    """
    stats = cells.groupBy(*WAVE_KEY, "iters", "converged", "trim_lo", "trim_hi").agg(
        expr("sum(n) AS n"),
        expr("sum(n_answered) AS n_answered"),
        F.sum(
            when(is_trimmed(expr("raked / raked_mean")), col("n")).otherwise(0)
        ).alias("n_trimmed"),
        expr("min(weight) AS weight_min"),
        expr("max(weight) AS weight_max"),
        expr("sqrt(sum(n * pow(weight - 1, 2)) / sum(n)) AS weight_std"),
        expr("try_divide(sum(n_positive), sum(n_answered)) AS unweighted"),
        expr(
            "try_divide(sum(weight * n_positive), sum(weight * n_answered)) AS weighted"
        ),
        expr("try_divide(sum(sum_probabilities), sum(n_probabilities)) AS true_pop"),
    )
    deff = expr("1 + weight_std * weight_std")
    eff_n = effective_n("n", deff)
    return stats.withColumns(
        {"deff": deff, "eff_n": eff_n, "moe_95": margin_of_error("weighted", eff_n)}
    )


def write_stats_reports(stats: DataFrame, output: str) -> DataFrame:
    """Write one JSON report of rounded statistics per wave, and return the reports."""
    return documents.write_reports(
        documents.build_weight_reports(stats, WAVE_KEY), output, STATS_REPORTS
    )


def read_stats_reports(spark: SparkSession, output: str) -> DataFrame:
    return documents.read_reports(
        spark,
        f"{output}/{STATS_REPORTS}",
        f"wave_id bigint, {documents.WEIGHT_REPORT_SCHEMA}",
    )
