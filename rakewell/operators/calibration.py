"""Calibration diagnostics that compare a sample with population targets, before and after weighting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    bool_and,
    col,
    count,
    expr,
    get,
    nullifzero,
    percentile,
    posexplode,
    try_divide,
    when,
)

from rakewell.functions.nested import nested_literal
from rakewell.functions.scalars import clamp
from rakewell.operators.joins import join_lookup
from rakewell.operators.margins import Margins
from rakewell.operators.tabulate import join_targets, target_shares
from rakewell.session import materialize


def composition_bias(
    df: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    threshold: float = 0.05,
    frequency: str | None = None,
) -> DataFrame:
    """Compare each category's unweighted share with its target, setting ``flagged`` for gaps beyond ``threshold``."""
    gap = col("raw_share") - col("pop_share")
    return target_shares(df, margins, by, frequency=frequency).select(
        *by,
        "var_name",
        "category",
        "n",
        col("raw_share").alias("sample_share"),
        "pop_share",
        gap.alias("gap"),
        try_divide("raw_share", "pop_share").alias("ratio"),
        when(gap > 0, "over").otherwise("under").alias("direction"),
        (F.abs(gap) > threshold).alias("flagged"),
    )


def calibration_table(
    totals: DataFrame,
    margins: Margins,
    by: Sequence[str] = (),
    tolerance: float = 0.005,
) -> DataFrame:
    """Return raw, weighted and target shares from weighted ``category_totals``. Trimming usually leaves a ``gap``."""
    gap = col("weighted_share") - col("pop_share")
    in_tolerance = F.abs(gap) < tolerance
    shares = join_targets(totals, margins, by).drop("n", "var_pos", "cat_pos")
    return shares.withColumns(
        {
            "gap": gap,
            "ok": in_tolerance,
            "all_ok": bool_and(in_tolerance).over(Window.partitionBy(*by)),
        }
    )


def trim_sensitivity(
    cells: DataFrame, margins: Margins, trim_pcts: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``deff``, ``max_gap`` and outcome ``rate`` for each trim percentage.

    ``cells`` is the output of ``rake_cells`` with the counts ``n_answered`` and ``n_positive``. The raked weights
    are reused for every percentage, and each window partition holds only one sample's bounded set of cells.
    """
    probabilities = [percent / 100 for percent in trim_pcts] + [
        (100 - percent) / 100 for percent in trim_pcts
    ]
    bounds = percentile(
        "raked", nested_literal(probabilities, "array<double>"), col("n")
    ).over(Window.partitionBy(*by))
    trimmed_weight = clamp(
        "raked", expr("bounds[at]"), expr(f"bounds[at + {len(trim_pcts)}]")
    )
    trimmed_cells = (
        cells.withColumn("bounds", bounds)
        .select(
            "*",
            posexplode(nested_literal(list(trim_pcts), "array<int>")).alias(
                "at", "trim_pct"
            ),
        )
        .withColumn("w", trimmed_weight)
    )
    weighted_count = expr("n * w")
    gaps = [
        F.abs(
            F.sum(when(col(variable) == category, weighted_count).otherwise(0.0))
            / F.sum(weighted_count)
            - share
        )
        for variable, shares in margins.shares.items()
        for category, share in shares.items()
    ]
    return trimmed_cells.groupBy(*by, "trim_pct").agg(
        expr("sum(n) * sum(n * w * w) / pow(sum(n * w), 2) AS deff"),
        array_max(array(*gaps)).alias("max_gap"),
        expr("try_divide(sum(w * n_positive), sum(w * n_answered)) AS rate"),
    )


def impute_median_category(
    df: DataFrame, margins: Margins, variable: str, by: Sequence[str] = ()
) -> DataFrame:
    """Impute null and unknown values of an ordinal variable with the sample's median category.

    Ties resolve to the lower category, and ``imputed`` flags the filled rows. A sample with no
    category listed in ``margins`` gets null. The median's aggregation buffer holds one count per category.
    """
    encoded_df = df.withColumn("_level", nullifzero(margins.level(variable)))
    median = expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _level) AS _median")
    medians = materialize(encoded_df.groupBy(*by).agg(median, count("*").alias("n")))
    imputed_columns = {
        variable: get(
            margins.categories(variable), expr("int(coalesce(_level, _median)) - 1")
        ),
        "imputed": expr("_level IS NULL AND _median IS NOT NULL"),
    }
    return (
        join_lookup(encoded_df, medians.drop("n"), by, key_sizes=medians)
        .withColumns(imputed_columns)
        .drop("_level", "_median")
    )
