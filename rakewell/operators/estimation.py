"""Weighted estimates with design-adjusted confidence intervals.

Subgroups use the design effect of their full sample. It is aggregated from the subgroup totals,
so the input is scanned once and window functions process only one row per category.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    hypot,
    isnotnull,
    least,
    lit,
    rank,
    try_divide,
    try_element_at,
    when,
)

from rakewell.functions.nested import nested_literal
from rakewell.functions.scalars import (
    REPORT_PLACES,
    ColumnOrName,
    as_column,
    clamp,
    nan_to_null,
    round_even,
)
from rakewell.functions.statistics import (
    Z_95,
    effective_n,
    kish_deff,
    margin_of_error,
    row_frequency,
    standard_error,
    subgroup_margin,
    weighted_mean,
)
from rakewell.operators.joins import add_global_stats, null_safe_join
from rakewell.operators.ranking import with_previous
from rakewell.operators.tabulate import melt
from rakewell.session import materialize

MIN_CELL_ROWS = 10


def proportion_ci(
    df: DataFrame,
    outcome: ColumnOrName,
    weight: ColumnOrName,
    by: Sequence[str] = (),
    z: float = Z_95,
) -> DataFrame:
    """Compute each sample's unweighted and weighted rate, with a Wald interval based on effective sample size."""
    answered_df = df.filter(as_column(outcome).isNotNull())
    rates = answered_df.groupBy(*by).agg(
        avg(outcome).alias("unweighted"),
        weighted_mean(outcome, weight).alias("weighted"),
        *_weight_totals(weight),
    )
    eff_n = effective_n("_rows", kish_deff(col("_rows"), col("_mass"), col("_squares")))
    se = standard_error("weighted", eff_n)
    moe = z * se
    return rates.select(
        *by,
        col("_rows").alias("n"),
        "unweighted",
        margin_of_error("unweighted", "_rows", z).alias("unweighted_moe"),
        "weighted",
        eff_n.alias("eff_n"),
        se.alias("se"),
        moe.alias("moe"),
        (col("weighted") - moe).alias("ci_lo"),
        (col("weighted") + moe).alias("ci_hi"),
    )


def compare_estimates(
    estimates: DataFrame, benchmarks: DataFrame, benchmark: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add ``shift`` (weighted minus unweighted) and ``benchmark_gap`` (weighted minus benchmark)."""
    weighted = col("weighted")
    differences = {
        "shift": weighted - col("unweighted"),
        "benchmark_gap": weighted - nan_to_null(benchmark),
    }
    return null_safe_join(estimates, benchmarks.select(*by, benchmark), by).withColumns(
        differences
    )


def subgroup_estimates(
    df: DataFrame,
    outcome: ColumnOrName,
    weight: ColumnOrName,
    variables: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the weighted ``rate`` and ``moe`` of a 0/1 outcome for each category of each variable.

    Rows with a null outcome or category are excluded from the estimates but count toward the design effect.
    """
    count_columns = {
        "n": lit(1),
        "n_answered": isnotnull(outcome).cast("int"),
        "n_positive": as_column(outcome),
    }
    return subgroup_estimates_from_counts(
        df.withColumns({**count_columns, "weight": as_column(weight)}), variables, by
    )


def subgroup_estimates_from_counts(
    counts: DataFrame, variables: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``subgroup_estimates`` from ``n``, ``n_answered`` and ``n_positive``, pre-aggregated per ``weight``."""
    groups = (
        melt(counts, variables, [*by, "n", "n_answered", "n_positive", "weight"])
        .groupBy(*by, "var_name", "category")
        .agg(
            *_weight_totals("weight", "n"),
            expr(
                "try_divide(sum(weight * n_positive), sum(weight * n_answered)) AS rate"
            ),
            expr("nullif(sum(n_answered), 0) AS n"),
        )
    )
    estimates = _with_deff(groups, [*by, "var_name"]).dropna(subset=["category", "n"])
    return estimates.select(
        *by,
        "var_name",
        "category",
        "n",
        "rate",
        subgroup_margin("rate", "n", "deff").alias("moe"),
    )


def item_profile(
    df: DataFrame,
    outcome: ColumnOrName,
    weight: ColumnOrName,
    item: Column,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the weighted ``rate`` and ``moe`` for each ``level`` of a rating item."""
    estimates = subgroup_estimates(
        df.withColumn("_item", item), outcome, weight, ["_item"], by
    )
    return estimates.select(
        *by, col("category").cast("int").alias("level"), "n", "rate", "moe"
    )


def weighted_crosstab(
    df: DataFrame,
    variables: Sequence[str],
    questions: Sequence[str],
    weight: ColumnOrName,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build banner tables with the weighted ``share`` of each answer per category, excluding null answers."""
    long_df = melt(df, variables, [*by, *questions, as_column(weight).alias("_w")])
    answer_totals = (
        melt(
            long_df,
            questions,
            [*by, "var_name", "category", "_w"],
            ("question", "answer"),
        )
        .groupBy(*by, "var_name", "category", "question", "answer")
        .agg(*_weight_totals("_w"))
    )
    base_window = Window.partitionBy(*by, "var_name", "question", "category")
    shares = (
        _with_deff(answer_totals, [*by, "var_name", "question"])
        .dropna(subset=["category", "answer"])
        .withColumnRenamed("_rows", "n")
        .withColumns(
            {
                "base_n": F.sum("n").over(base_window),
                "share": try_divide("_mass", F.sum("_mass").over(base_window)),
            }
        )
    )
    return shares.withColumn("moe", subgroup_margin("share", "base_n", "deff")).drop(
        "_mass", "_squares", "deff"
    )


def cell_estimates(
    df: DataFrame,
    cell_keys: Sequence[str],
    outcome: ColumnOrName,
    prediction: ColumnOrName,
    weight: ColumnOrName,
    by: Sequence[str] = (),
    min_n: int = MIN_CELL_ROWS,
    design_effects: DataFrame | None = None,
    deff_places: int | None = REPORT_PLACES,
) -> DataFrame:
    """Compute ``observed`` and ``predicted`` weighted means per cell, with a confidence interval for ``predicted``.

    Cells with fewer than ``min_n`` rows are suppressed. Each sample's ``deff`` comes from ``design_effects``
    if given, otherwise from all of ``df``, and is rounded to ``deff_places`` to match the published value.
    """
    cells = df.groupBy(*by, *cell_keys).agg(
        weighted_mean(outcome, weight).alias("observed"),
        weighted_mean(prediction, weight).alias("predicted"),
        *_weight_totals(weight),
    )
    cells = (
        _with_deff(cells, by)
        if design_effects is None
        else null_safe_join(cells, design_effects.select(*by, "deff"), by)
    )
    moe = subgroup_margin(
        "predicted",
        "_rows",
        "deff" if deff_places is None else round_even("deff", deff_places),
    )
    return cells.filter(col("_rows") >= min_n).select(
        *by,
        *cell_keys,
        col("_rows").alias("n"),
        "observed",
        "predicted",
        clamp(col("predicted") - moe, low=0.0).alias("ci_lo"),
        clamp(col("predicted") + moe, high=1.0).alias("ci_hi"),
    )


def estimate_matrix(
    cells: DataFrame,
    row_keys: Sequence[str],
    pivot_column: str,
    prefixes: Mapping[str, str],
    min_n: int = MIN_CELL_ROWS,
) -> DataFrame:
    """Pivot ``cell_estimates`` to columns ``<prefix>_est``, ``_lo`` and ``_hi``, with nulls for cells under ``min_n``."""
    prefix = try_element_at(
        nested_literal(dict(prefixes), "map<string,string>"), pivot_column
    )
    return (
        cells.withColumn("_prefix", when(col("n") >= min_n, prefix))
        .groupBy(*row_keys)
        .pivot("_prefix", list(prefixes.values()))
        .agg(
            F.max("predicted").alias("est"),
            F.max("ci_lo").alias("lo"),
            F.max("ci_hi").alias("hi"),
        )
    )


def overall_gap(
    df: DataFrame,
    outcome: ColumnOrName,
    weight: ColumnOrName,
    variable: str,
    levels: tuple[str, str],
    by: Sequence[str] = (),
    frequency: str | None = None,
) -> DataFrame:
    """Compute each sample's counts and rates at a low and a high level, and their ``gap`` (null if either is empty)."""
    row_count = row_frequency(frequency)
    outcomes = {
        side: when(col(variable) == level, as_column(outcome))
        for side, level in zip(("low", "high"), levels)
    }
    counts = [
        F.sum(when(value.isNull(), 0).otherwise(row_count)).alias(f"n_{side}")
        for side, value in outcomes.items()
    ]
    rates = [
        weighted_mean(value, row_count * as_column(weight)).alias(f"rate_{side}")
        for side, value in outcomes.items()
    ]
    return (
        df.groupBy(*by)
        .agg(*counts, *rates)
        .withColumn("gap", expr("rate_low - rate_high"))
    )


def estimate_gap(
    df: DataFrame,
    outcome: ColumnOrName,
    weight: ColumnOrName,
    variable: str,
    levels: tuple[str, str],
    subgroup_column: str,
    by: Sequence[str] = (),
    min_n: int = MIN_CELL_ROWS,
) -> DataFrame:
    """Compute and rank the ``overall_gap`` for each value of ``subgroup_column``.

    Both levels need at least ``min_n`` rows. Gaps equal to nine decimal places get the same ``gap_rank``.
    """
    filtered_df = df.filter(col(variable).isin(*levels)).dropna(subset=subgroup_column)
    gaps = overall_gap(
        filtered_df, outcome, weight, variable, levels, [*by, subgroup_column]
    )
    gap_rank = rank().over(Window.partitionBy(*by).orderBy(round_even("gap", 9).desc()))
    return gaps.filter(least("n_low", "n_high") >= min_n).withColumn(
        "gap_rank", gap_rank
    )


def poststratify(
    population: DataFrame, rate: ColumnOrName, count_column: str, by: Sequence[str]
) -> DataFrame:
    """Compute the population-weighted mean of cell rates, over the ``covered_persons`` with a non-null rate."""
    covered_count = when(as_column(rate).isNotNull(), col(count_column)).otherwise(0)
    return population.groupBy(*by).agg(
        F.sum(count_column).alias(count_column),
        F.sum(covered_count).alias("covered_persons"),
        weighted_mean(rate, count_column).alias("rate"),
    )


def track_changes(
    estimates: DataFrame, sample: str, rate: str, moe: str, series: str, order_by: str
) -> DataFrame:
    """Compare each sample's rate and ``deff`` with those of the previous sample in its series.

    Samples are independent, so a change is ``significant`` if it exceeds the root sum of squares of both margins of error.
    """
    previous = col("previous")
    change = col(rate) - previous[rate]
    change_moe = hypot(moe, previous[moe])
    differences = {
        f"prev_{sample}": previous[sample],
        f"{rate}_change": change,
        "deff_change": col("deff") - previous["deff"],
        "change_moe": change_moe,
        "significant": F.abs(change) > change_moe,
    }
    lagged_df = with_previous(
        estimates, [sample, rate, moe, "deff"], [order_by], [series]
    )
    return lagged_df.withColumns(differences).drop("previous")


def _weight_totals(weight: ColumnOrName, frequency: str | None = None) -> list[Column]:
    weight = as_column(weight)
    row_count = row_frequency(frequency)
    weighted_count = row_count * weight
    return [
        F.sum(row_count).alias("_rows"),
        F.sum(weighted_count).alias("_mass"),
        F.sum(weighted_count * weight).alias("_squares"),
    ]


def _with_deff(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add each sample's ``deff``, computed from the ``_weight_totals`` of groups that cover the full sample."""
    totals = [F.sum(name) for name in ("_rows", "_mass", "_squares")]
    if by:
        sample_window = Window.partitionBy(*by)
        return groups.withColumn(
            "deff", kish_deff(*[total.over(sample_window) for total in totals])
        )
    groups = materialize(groups)
    return add_global_stats(groups, groups.agg(kish_deff(*totals).alias("deff")))
