"""Data-quality checks and their roll-up to a pass/fail status per sample.

A check assigns each subject a ``severity``: ``error`` blocks a release, ``warning`` needs review,
``pass`` is reported as passed, and ``info`` is excluded from summary counts. Each check reads all its
columns in one aggregation, over raw rows or pre-aggregated counts with a ``frequency`` column.
Failed checks are returned as rows rather than raised as exceptions.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    format_string,
    isnotnull,
    isnull,
    lit,
    size,
    try_divide,
    when,
)

from rakewell.functions.nested import explode_structs, make_struct
from rakewell.functions.scalars import (
    ColumnOrName,
    as_column,
    format_value,
    nan_to_null,
    reported,
)
from rakewell.functions.statistics import row_frequency
from rakewell.operators.association import pearson, spearman_of_ratings
from rakewell.operators.calibration import calibration_table
from rakewell.operators.margins import Margins

PASS = "pass"
INFO = "info"
WARNING = "warning"
ERROR = "error"
_METHODS = {"pearson": pearson, "spearman": spearman_of_ratings}


@dataclass(frozen=True)
class Thresholds:
    """Warning and error thresholds for the data-quality checks."""

    missing_warning: float = 0.05
    missing_error: float = 0.15
    min_correlation: float = 0.05
    deff_warning: float = 1.5
    deff_error: float = 2.0
    min_subgroup_rows: int = 50
    target_moe: float = 0.04
    calibration_gap: float = 0.005


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class ExpectedCorrelation:
    """Two items that should correlate, positively (``sign`` 1) or negatively (-1)."""

    x: str
    y: str
    method: str
    sign: int


def check_missingness(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    frequency: str | None = None,
) -> DataFrame:
    """Count each column's nulls as ``n_missing`` and assign a severity."""
    null_conditions = {name: isnull(name) for name in columns}
    return grade_missingness(
        _count_where(df, null_conditions, "n_missing", by, frequency), thresholds
    )


def grade_missingness(
    counts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``missing_rate`` (``n_missing / n``) and ``severity``. A rate at a threshold gets the lower severity."""
    rate = try_divide("n_missing", "n")
    severity = (
        when(rate > thresholds.missing_error, ERROR)
        .when(rate > thresholds.missing_warning, WARNING)
        .otherwise(INFO)
    )
    return counts.withColumns({"missing_rate": rate, "severity": severity})


def out_of_range(ranges: Mapping[str, tuple[float, float]]) -> dict[str, Column]:
    """Return a predicate per column that flags values outside its inclusive range. Null and NaN are not flagged."""
    return {
        name: ~nan_to_null(name).between(*bounds) for name, bounds in ranges.items()
    }


def check_ranges(
    df: DataFrame,
    ranges: Mapping[str, tuple[float, float]],
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Count each column's out-of-range values as ``n_bad``. Any such value is an error."""
    counts = _count_where(df, out_of_range(ranges), "n_bad", by, frequency).drop("n")
    return counts.withColumn("severity", when(col("n_bad") > 0, ERROR).otherwise(PASS))


def check_consistency(
    df: DataFrame,
    expectations: Mapping[str, ExpectedCorrelation],
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    frequency: str | None = None,
) -> DataFrame:
    """Check that each ``correlation`` exceeds the threshold in the expected direction. Warn if not, or if undefined."""

    def check_correlation(subject: str, expected: ExpectedCorrelation) -> DataFrame:
        corr_df = _METHODS[expected.method](df, expected.x, expected.y, by, frequency)
        severity = (
            when(col("r") * expected.sign > thresholds.min_correlation, PASS)
            .otherwise(WARNING)
            .alias("severity")
        )
        return corr_df.select(
            *by,
            lit(subject).alias("subject"),
            "n",
            col("r").alias("correlation"),
            severity,
        )

    return union_findings(
        *[
            check_correlation(subject, expected)
            for subject, expected in expectations.items()
        ]
    )


def check_cell_sizes(
    counts: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return a warning for each non-null ``category`` whose count ``n`` is too small to report."""
    small_cells = counts.filter(
        isnotnull("category") & (col("n") < thresholds.min_subgroup_rows)
    )
    return small_cells.withColumn("severity", lit(WARNING))


def grade_deff(
    deff: ColumnOrName, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> Column:
    """Return the severity of a design effect. A null value is a warning."""
    deff = as_column(deff)
    return (
        when(deff > thresholds.deff_error, ERROR)
        .when(deff <= thresholds.deff_warning, PASS)
        .otherwise(WARNING)
    )


def grade_moe(moe: ColumnOrName, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Return the severity of a margin of error. A null value is a warning."""
    return when(as_column(moe) <= thresholds.target_moe, PASS).otherwise(WARNING)


def check_weights(
    stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign a severity to each sample's ``deff``, rounded to reporting precision."""
    return stats.withColumn("severity", grade_deff(reported("deff"), thresholds))


def check_moe(
    stats: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Assign a severity to each sample's ``moe_95``, rounded to reporting precision."""
    return stats.withColumn("severity", grade_moe(reported("moe_95"), thresholds))


def check_calibration(
    totals: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Warn about each target that the weighted ``category_totals`` miss."""
    return calibration_table(
        totals, margins, by, thresholds.calibration_gap
    ).withColumn("severity", _warn_unless("ok"))


def check_convergence(
    cells: DataFrame, margins: Margins, by: Sequence[str] = ()
) -> DataFrame:
    """Warn about samples in the ``rake_cells`` output that did not converge, and count the common causes.

    ``n_unmatched`` counts rows with a null or unknown category; ``n_empty`` counts categories with no rows.
    """
    is_unmatched = reduce(lambda a, b: a | b, map(isnull, margins.variables))
    n_empty = sum(
        len(shares) - size(collect_set(variable))
        for variable, shares in margins.shares.items()
    )
    diagnostics = cells.groupBy(*by, "iters", "converged").agg(
        F.sum(when(is_unmatched, col("n")).otherwise(0)).alias("n_unmatched"),
        n_empty.cast("long").alias("n_empty"),
    )
    return diagnostics.withColumn("severity", _warn_unless("converged"))


def to_findings(
    results: DataFrame,
    check_name: str,
    metric_col: str,
    style: str,
    template: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Convert check results with ``subject`` and ``severity`` to the common findings schema.

    ``template`` is a printf-style format for the message, taking the subject and the formatted metric.
    """
    message = format_string(template, "subject", format_value(metric_col, style))
    columns = {
        "check_name": lit(check_name),
        "measured": col(metric_col).cast("double"),
        "message": message,
    }
    return results.withColumns(columns).select(
        *by, "check_name", "subject", "measured", "severity", "message"
    )


def union_findings(*findings: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, findings)


def summarize_findings(
    findings: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Count and list each sample's findings by severity, with a ``status`` of FAIL only if it has an error.

    ``extra_aggs`` are additional aggregations over the findings.
    """
    severities = {"passed": PASS, "warnings": WARNING, "errors": ERROR}
    return findings.groupBy(*by).agg(
        expr(f"if(bool_or(severity = '{ERROR}'), 'FAIL', 'PASS') AS status"),
        *[
            expr(f"count_if(severity = '{severity}') AS n_{name}")
            for name, severity in severities.items()
        ],
        *[
            expr(
                f"sort_array(collect_list(message) FILTER (WHERE severity = '{severity}')) AS {name}"
            )
            for name, severity in severities.items()
        ],
        *[agg.alias(name) for name, agg in extra_aggs.items()],
    )


def _warn_unless(flag: str) -> Column:
    return when(col(flag), INFO).otherwise(WARNING)


def _count_where(
    df: DataFrame,
    conditions: Mapping[str, Column],
    count_col: str,
    by: Sequence[str],
    frequency: str | None,
) -> DataFrame:
    """Count all rows (``n``) and rows matching the condition (``count_col``) per sample and ``subject``."""
    row_count = row_frequency(frequency)
    n = F.sum(row_count)
    counts = [
        make_struct(
            subject=subject,
            n=n,
            **{count_col: F.sum(when(condition, row_count).otherwise(0))},
        )
        for subject, condition in conditions.items()
    ]
    return df.groupBy(*by).agg(explode_structs(counts))
