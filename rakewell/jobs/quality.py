"""Data quality job: run seven checks on each weighted wave and write a report that can block its release."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, lit, struct

from rakewell.functions.scalars import reported
from rakewell.jobs import weighting
from rakewell.operators import quality
from rakewell.operators.margins import Margins
from rakewell.operators.quality import DEFAULT_THRESHOLDS, Thresholds
from rakewell.operators.tabulate import category_totals
from rakewell.questionnaire import DEMOGRAPHICS, EXPECTED_CORRELATIONS, RANGES, WAVE_KEY
from rakewell.session import run_concurrently, materialize
from rakewell.sources import documents, tables

log = logging.getLogger(__name__)

FINDINGS = "qa_findings"
REPORTS = "qa_report"

_MESSAGE_COLUMNS = ("passed", "warnings", "errors")
_METRICS = ("deff", "eff_n", "moe_95", "target_moe", "stress_support_r")

# Check name -> (metric column, number format, message template).
_MESSAGE_TEMPLATES = {
    "missingness": ("missing_rate", "percent", "%s is missing in %s of rows"),
    "range": ("n_bad", "thousands", "%s has %s values out of range"),
    "consistency": ("correlation", "decimal", "%s correlation is %s"),
    "weights": ("deff", "decimal", "%s is %s"),
    "cell_size": ("n", "thousands", "%s has only %s rows"),
    "precision": ("moe_95", "percent", "%s is %s"),
    "calibration": ("gap", "percent", "%s is %s from its target after weighting"),
}


def run(
    spark: SparkSession,
    weighted: str,
    targets: str,
    output: str,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Validate the weighting job's output at ``weighted``, and write the findings and one report per wave.

    Returns the reports with flat, unrounded columns. Failed checks log a warning and never raise.
    """
    survey = weighting.load(spark, weighted)
    margins = weighting.read_raking_margins(spark, targets)
    findings = tables.write_table(
        run_checks(survey.interviews, survey.stats, margins, limits), output, FINDINGS
    )
    reports = materialize(summarize(findings, survey.stats, limits))
    metrics = struct(*map(reported, _METRICS)).alias("metrics")
    documents.write_reports(
        reports.select(*WAVE_KEY, "status", "n", *_MESSAGE_COLUMNS, metrics),
        output,
        REPORTS,
    )
    if n_failed := reports.filter("status = 'FAIL'").count():
        log.warning(
            "%d waves failed their checks; see %s/%s", n_failed, output, REPORTS
        )
    return reports


def read_statuses(spark: SparkSession, output: str) -> DataFrame:
    return documents.read_reports(
        spark, f"{output}/{REPORTS}", "wave_id bigint, status string"
    )


def run_checks(
    interviews: DataFrame,
    stats: DataFrame,
    margins: Margins,
    limits: Thresholds = DEFAULT_THRESHOLDS,
    cells: DataFrame | None = None,
) -> DataFrame:
    """Run all seven checks and return their findings.

    The checks share two pre-aggregated tables, demographic counts and answer counts, so each column is
    scanned once. ``interviews`` does not need a ``weight`` column if weighted ``cells`` are provided.
    """

    def check_demographics() -> DataFrame:
        totals = materialize(
            category_totals(
                interviews, DEMOGRAPHICS, WAVE_KEY, "weight" if cells is None else None
            )
        )
        return _check_demographics(totals, margins, limits, cells)

    findings = run_concurrently(
        interviews.sparkSession,
        check_demographics,
        lambda: _check_answers(materialize(count_answers(interviews)), limits),
        lambda: _check_statistics(stats, limits),
    )
    return quality.union_findings(*findings)


def run_checks_from_counts(
    category_counts: DataFrame,
    answer_counts: DataFrame,
    cells: DataFrame,
    stats: DataFrame,
    margins: Margins,
    limits: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Like ``run_checks``, but use stored ``category_totals``, ``count_answers`` and cells instead of interviews."""
    demographic_findings = _check_demographics(category_counts, margins, limits, cells)
    return quality.union_findings(
        demographic_findings,
        _check_answers(answer_counts, limits),
        _check_statistics(stats, limits),
    )


def count_answers(interviews: DataFrame) -> DataFrame:
    return interviews.groupBy(*WAVE_KEY, *RANGES).agg(count("*").alias("n"))


def summarize(
    findings: DataFrame, stats: DataFrame, limits: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return one row per wave with its status, messages and statistics."""
    stress_support_r = expr(
        "max(measured) FILTER (WHERE check_name = 'consistency' AND subject = 'stress_support')"
    )
    summaries = quality.summarize_findings(
        findings, WAVE_KEY, stress_support_r=stress_support_r
    )
    return summaries.join(stats, list(WAVE_KEY)).withColumn(
        "target_moe", lit(limits.target_moe)
    )


def _check_demographics(
    totals: DataFrame, margins: Margins, limits: Thresholds, cells: DataFrame | None
) -> DataFrame:
    missing_counts = totals.groupBy(*WAVE_KEY, col("var_name").alias("subject")).agg(
        expr("sum(if(category IS NULL, n, 0)) AS n_missing"), expr("sum(n) AS n")
    )
    weighted = (
        totals
        if cells is None
        else category_totals(cells, margins.variables, WAVE_KEY, "weight", "n")
    )
    subject = concat_ws("=", "var_name", "category")
    return _combine_findings(
        missingness=quality.grade_missingness(missing_counts, limits),
        cell_size=quality.check_cell_sizes(totals, limits).withColumn(
            "subject", subject
        ),
        calibration=quality.check_calibration(
            weighted, margins, WAVE_KEY, limits
        ).withColumn("subject", subject),
    )


def _check_answers(answer_counts: DataFrame, limits: Thresholds) -> DataFrame:
    return _combine_findings(
        missingness=quality.check_missingness(
            answer_counts, list(RANGES), WAVE_KEY, limits, "n"
        ),
        range=quality.check_ranges(answer_counts, RANGES, WAVE_KEY, "n"),
        consistency=quality.check_consistency(
            answer_counts, EXPECTED_CORRELATIONS, WAVE_KEY, limits, "n"
        ),
    )


def _check_statistics(stats: DataFrame, limits: Thresholds) -> DataFrame:
    return _combine_findings(
        weights=quality.check_weights(stats, limits).withColumn("subject", lit("deff")),
        precision=quality.check_moe(stats, limits).withColumn("subject", lit("moe_95")),
    )


def _combine_findings(**checks: DataFrame) -> DataFrame:
    findings = [
        quality.to_findings(df, name, *_MESSAGE_TEMPLATES[name], WAVE_KEY)
        for name, df in checks.items()
    ]
    return quality.union_findings(*findings)
